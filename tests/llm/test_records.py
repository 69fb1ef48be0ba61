import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfsmith.llm import queries, records
from shelfsmith.llm.framing import CorruptRecord, crc32c, encode_frames, decode_frames
from shelfsmith.llm.tokenizer import Tokenizer
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ids_to_bytes,
    generate_corpus,
    documents,
    reference_token_ids,
    vocabulary_path,
)
from tests.support.compare import assert_same_rows

ROWS = sorted(
    [*EDGE_CASE_ROWS, *generate_corpus(1, 60)],
    key=lambda row: (row[0] is not None, row[0]),
)


def plain_crc32c(data):
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ 0x82F63B78 * (crc & 1)
    return crc ^ 0xFFFFFFFF


def expected_token_stream(rows, end_id):
    ids = reference_token_ids([text for _, text in rows], end_id)
    return list(
        zip((doc_id for doc_id, _ in rows), accumulate(map(len, ids), initial=0), ids)
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.binary(max_size=70), st.integers(0, 40)), min_size=1, max_size=6
    )
)
def test_crc32c_matches_bitwise_reference(chunk_repeats):
    messages = [chunk * repeats for chunk, repeats in chunk_repeats]
    assert crc32c([b"123456789", *messages]).tolist() == [
        0xE3069283,
        *map(plain_crc32c, messages),
    ]


def test_frames_use_masked_checksums_and_detect_corruption():
    def pack_masked_crc(data):
        crc = plain_crc32c(data)
        return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)

    (frame,), length = encode_frames([b"payload"]), struct.pack("<Q", 7)
    assert frame == length + pack_masked_crc(length) + b"payload" + pack_masked_crc(
        b"payload"
    )
    assert decode_frames([frame]) == [b"payload"]
    for offset in range(len(frame)):
        for corrupted_frame in (
            frame[:offset],
            frame[:offset] + bytes([frame[offset] ^ 1]) + frame[offset + 1 :],
        ):
            with pytest.raises(CorruptRecord):
                decode_frames([corrupted_frame])


@settings(max_examples=30, deadline=None)
@given(
    st.lists(st.text() | st.text("aAéÉßÿ1 \n'.,!<|>́\xa0s"), min_size=1, max_size=30)
)
def test_encoding_word_by_word_equals_encoding_whole_texts(tokenizer, texts):
    ids, lengths = tokenizer.encode(pa.array(texts), 2)
    expected = reference_token_ids(texts, 2)
    assert ids.tolist() == sum(expected, []) and lengths.tolist() == list(
        map(len, expected)
    )


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("shelfsmith.llm.tokenizer._MEMORY_BYTES", 500)
    small_cache_tokenizer = queries.load_word_tokenizer()
    texts = [text for _, text in generate_corpus(2, 10)]
    assert [
        small_cache_tokenizer.encode(pa.array([text]), 2)[0].tolist() for text in texts
    ] == reference_token_ids(texts, 2)


def test_whitespace_encoding_tokenizer_requires_whole_texts():
    path = vocabulary_path("byte_bpe_50k.json")
    texts = ["Two  words\n", ""]
    assert Tokenizer(path).encode(pa.array(texts), 9)[0].tolist() == sum(
        reference_token_ids(texts, 9, path), []
    )
    with pytest.raises(ValueError, match="word by word"):
        Tokenizer(path, by_words=True)


@pytest.mark.parametrize("end_id, file_bytes", [(2, 1 << 28), (70_000, 2000)])
def test_edge_case_rows_round_trip_in_order_and_shuffled(
    spark, tokenizer, tmp_path, end_id, file_bytes
):
    output_dir = str(tmp_path / "token records")
    records.write_records(
        documents(spark, ROWS), output_dir, tokenizer, end_id, file_bytes
    )
    expected = [
        (doc_id, start, ids_to_bytes(ids))
        for doc_id, start, ids in expected_token_stream(ROWS, end_id)
    ]
    assert_same_rows(records.read_records(spark, output_dir), expected)

    shuffled_rows, same_seed_rows, other_seed_rows = (
        list(map(tuple, records.read_shuffled(spark, output_dir, seed).collect()))
        for seed in (1, 1, 2)
    )
    assert (
        expected != shuffled_rows == same_seed_rows != other_seed_rows
        and sorted(shuffled_rows, key=lambda row: row[1]) == expected
    )

    data = b"".join(
        path.read_bytes() for path in sorted(Path(output_dir).glob("*.records"))
    )
    actual_doc_ids = []
    while data:
        length, _, doc_id, has_id = struct.unpack_from("<QIq?", data)
        data = data[16 + length :]
        actual_doc_ids = [*actual_doc_ids, doc_id if has_id else None]
    assert actual_doc_ids == [doc_id for doc_id, _ in ROWS]


def test_rejects_truncated_file_and_non_empty_output_dir(spark, tokenizer, out):
    records.write_records(documents(spark, generate_corpus(1, 5)), out, tokenizer, 2)
    path = next(Path(out).glob("*.records"))
    path.write_bytes(path.read_bytes()[:-1])
    with pytest.raises(Exception, match="damaged or cut short"):
        records.read_records(spark, out).collect()
    with pytest.raises(FileExistsError):
        records.write_records(documents(spark, []), out, tokenizer, 2)


def test_empty_input_writes_no_records(spark, tokenizer, out):
    records.write_records(documents(spark, []), out, tokenizer, 2)
    assert records.read_records(spark, out).collect() == []


def test_sample_corpus_round_trips(spark, sample_dir, sample_rows):
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids_to_bytes(ids)))
        for doc_id, start, ids in expected_token_stream(sample_rows, 2)
    ]
    assert_same_rows(queries.token_records_round_trip(spark, sample_dir), expected)
