"""Test that a document larger than any chunk is processed in full without affecting adjacent rows."""

import pytest
from pyspark.sql import functions as F

from shelfsmith.llm import bm25, byte_bpe
from shelfsmith.llm.language_model import fit_and_score
from shelfsmith.llm.packing import pack_documents
from shelfsmith.llm.simhash import with_fingerprints
from shelfsmith.llm.tasks import MB
from shelfsmith.sources.workspace import materialize
from tests.support.compare import collect_sorted_rows
from tests.support.tables import create_df

FILLER = "responsibilities "
REPEATS = 9 * MB // 17


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, "before"), (2, FILLER * REPEATS + "needle"), (3, FILLER * 5)]
    return materialize(
        create_df(spark, "doc_id bigint, text string", rows).coalesce(1), "long_text"
    )


def test_search_finds_last_word_of_long_text(spark, docs):
    queries_df = create_df(spark, "query_id bigint, text string", [(7, "needle")])
    assert collect_sorted_rows(
        bm25.search(bm25.build_index(docs), queries_df), "doc_id"
    ) == [(2,)]


def test_language_model_scores_every_token(docs):
    actual = collect_sorted_rows(
        fit_and_score(docs, F.col("doc_id") == 2), "doc_id", "n_tokens", "n_known"
    )
    assert actual == [(1, 2, 1), (2, REPEATS + 2, REPEATS + 2), (3, 6, 6)]


def test_encoding_and_packing_preserve_long_text(docs, tokenizer):
    vocabulary = byte_bpe.Vocabulary({bytes([byte]): byte for byte in range(256)})
    assert (
        byte_bpe.round_trip(docs, vocabulary)
        .filter(F.col("decoded") == F.col("text"))
        .count()
        == 3
    )
    pieces_df = pack_documents(docs, tokenizer, 1).pieces
    assert collect_sorted_rows(pieces_df.groupBy("doc_id").sum("length")) == [
        (1, 2),
        (2, REPEATS + 2),
        (3, 6),
    ]


def test_long_text_fingerprint_matches_most_frequent_shingle(docs):
    other_hash, long_hash, short_hash = (
        row[1]
        for row in collect_sorted_rows(with_fingerprints(docs), "doc_id", "fingerprint")
    )
    assert other_hash != long_hash == short_hash
