import base64
import sys
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfsmith.llm import byte_bpe, queries
from shelfsmith.llm.merging import BpeMerger
from tests.llm.support import EDGE_CASE_ROWS, documents, vocabulary_path
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import create_df

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_tiktoken_encoding(ranks, pattern=byte_bpe.SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def load_tiktoken_encoding(name):
    lines = map(bytes.split, Path(vocabulary_path(name)).read_bytes().splitlines())
    return build_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=40),
    st.lists(
        st.tuples(
            st.text("abc", min_size=1, max_size=30), st.sampled_from([1, 1, 1, 9, 300])
        ),
        max_size=8,
    ),
)
def test_merges_match_tiktoken_for_arbitrary_ranks(tokens, piece_repeats):
    ranks = BYTE_RANKS | {
        token.encode(): 256 + rank for rank, token in enumerate(tokens)
    }
    pieces = [piece * repeats for piece, repeats in piece_repeats]
    expected = list(map(build_tiktoken_encoding(ranks, ".+").encode_ordinary, pieces))
    assert (
        BpeMerger(ranks).encode(pa.array(pieces, pa.binary())).to_pylist() == expected
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_rows_match_tiktoken_and_round_trip(spark, name):
    vocabulary = byte_bpe.Vocabulary.from_file(vocabulary_path(name))
    encode = load_tiktoken_encoding(name).encode_ordinary
    decoded_df = byte_bpe.decode(
        byte_bpe.encode(documents(spark, EDGE_CASE_ROWS), vocabulary), vocabulary
    )
    expected = [
        (doc_id, encode(text or ""), (text or "").encode(), "a.b")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(decoded_df.select("doc_id", "ids", "decoded", "`a.b`"), expected)
    assert_same_rows(
        byte_bpe.round_trip(documents(spark, EDGE_CASE_ROWS), vocabulary), decoded_df
    )
    assert (
        byte_bpe.decode(
            byte_bpe.encode(documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


@pytest.mark.parametrize("before, after", [("a", "'s"), ("1", "'s")])
def test_pretokenization_matches_tiktoken_for_every_code_point(before, after):
    # With these ranks, two characters share a token if and only if they are in the same pre-tokenized piece.
    merges = [before.encode() + bytes([byte]) for byte in range(256)] + [after.encode()]
    ranks = BYTE_RANKS | {merge: rank for rank, merge in enumerate(merges, 256)}
    code_points = [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]
    text = "\n".join(before + chr(code_point) + after for code_point in code_points)
    actual_ids = byte_bpe.Vocabulary(ranks).to_ids(pa.array([text])).flatten()
    assert np.array_equal(
        actual_ids, build_tiktoken_encoding(ranks).encode_ordinary(text)
    )


def test_decode_skips_null_ids_and_raises_on_unknown_ids(spark):
    def decode_ids(*id_lists):
        return collect_sorted_rows(
            byte_bpe.decode(
                create_df(spark, "ids array<int>", zip(id_lists)),
                byte_bpe.Vocabulary(BYTE_RANKS),
            ),
            "decoded",
        )

    assert decode_ids(None, [], [0xC3, None]) == [(b"",), (b"",), (b"\xc3",)]
    with pytest.raises(Exception, match="out of bounds"):
        decode_ids([256])


def test_sample_corpus_round_trips(spark, sample_dir, sample_rows):
    encode = load_tiktoken_encoding("byte_bpe_50k.tiktoken").encode_ordinary
    expected = []
    for doc_id, text in sample_rows:
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, encode(text))), text)
        )
        expected.append((doc_id, len(encode(text)), *digests))
    assert_same_rows(queries.byte_bpe_round_trip(spark, sample_dir), expected)
