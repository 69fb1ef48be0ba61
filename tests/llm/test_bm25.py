import math
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from shelfsmith.llm import bm25, queries
from shelfsmith.llm.block_max import BlockMaxIndex
from tests.llm.support import (
    EDGE_CASE_ROWS,
    generate_corpus,
    documents,
    reference_terms,
)
from tests.support.compare import assert_same_rows


def count_terms(text):
    return Counter(reference_terms(text))


def brute_force_bm25(doc_rows, query_rows, k):
    docs = [
        (doc_id, count_terms(text)) for doc_id, text in doc_rows if doc_id is not None
    ]
    lengths = [terms.total() for _, terms in docs]
    doc_freqs = Counter(term for _, terms in docs for term in terms)
    idf = {
        term: math.log(1 + (len(docs) - count + 0.5) / (count + 0.5))
        for term, count in doc_freqs.items()
    }
    for query_id, text in {row for row in query_rows if row[0] is not None}:
        query_terms, scores = count_terms(text), []
        for (doc_id, terms), length in zip(docs, lengths):
            norm = 1.2 * (0.25 + 0.75 * length * len(docs) / sum(lengths))
            if term_scores := [
                idf[term] * tf * 2.2 / (tf + norm)
                for term, tf in terms.items()
                if term in query_terms
            ]:
                scores.append((-math.fsum(term_scores), doc_id))
        yield from (
            (query_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)
        )


def create_queries_df(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "query_id")


@pytest.mark.parametrize(
    "k, floor", [(1, -math.inf), (10, -math.inf), (10, 9000.0), (5000, -math.inf)]
)
def test_pruning_skips_most_documents_and_returns_exact_top_k(k, floor):
    rng = np.random.default_rng(0)
    density = 0.8 / (1 + np.arange(120))[:, None]
    term_freqs = (rng.random((120, 4000)) < density) * rng.integers(1, 4, (120, 4000))
    weights = term_freqs * np.ceil(-700 * np.log(density))
    ids, (term, doc) = rng.permutation(4000), np.nonzero(weights)
    index = BlockMaxIndex(ids, np.bincount(term), doc, weights[term, doc])
    num_matches = 0
    for size in (1, 2, 3, 5, 20, 120):
        terms = rng.permutation(size * 3 if size < 40 else size)[:size]
        scores = weights[terms].sum(axis=0)
        top_k = np.lexsort([ids, -scores])[
            : min(k, np.count_nonzero(scores >= max(floor, 1)))
        ]
        assert [list(actual) for actual in index.top(terms, k, floor)] == [
            list(ids[top_k]),
            list(scores[top_k]),
        ]
        num_matches += np.count_nonzero(scores)
    assert k > 10 or index.scored < num_matches / 5


@pytest.mark.parametrize("shard_bytes, block_terms", [(10**7, 10**6), (6000, 600)])
def test_search_matches_brute_force_regardless_of_sharding(
    spark, shard_bytes, block_terms
):
    doc_rows = [
        *EDGE_CASE_ROWS,
        *generate_corpus(1, 500),
        *((900 + i, "kalo mi") for i in range(12)),
    ]
    query_rows = [
        *EDGE_CASE_ROWS,
        *generate_corpus(2, 20),
        (50, "Kalo!"),
        (51, "unheard of"),
    ]
    index = bm25.build_index(documents(spark, doc_rows), shard_bytes)
    result_df = bm25.search(
        index, create_queries_df(spark, query_rows), k=5, block_terms=block_terms
    )
    assert_same_rows(result_df, list(brute_force_bm25(doc_rows, query_rows, 5)))


def test_job_count_does_not_grow_with_query_blocks(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    index = bm25.build_index(documents(spark, generate_corpus(1, 100)))
    job_counts = []
    for block_terms in (10**6, 100):
        spark.sparkContext.setLocalProperty(
            "spark.jobGroup.id", job_group := f"blocks of {block_terms}"
        )
        result_df = bm25.search(
            index,
            create_queries_df(spark, generate_corpus(2, 60)),
            k=1,
            block_terms=block_terms,
        )
        assert result_df.count() == 60
        job_counts.append(
            len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))
        )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < job_counts[1] <= job_counts[0]


@pytest.mark.parametrize(
    "rows, asked",
    [([], EDGE_CASE_ROWS), (EDGE_CASE_ROWS[:3], EDGE_CASE_ROWS), (EDGE_CASE_ROWS, [])],
)
def test_empty_corpus_or_queries_return_no_rows(spark, rows, asked):
    assert (
        bm25.search(
            bm25.build_index(documents(spark, rows)), create_queries_df(spark, asked)
        ).collect()
        == []
    )


def test_sample_corpus_matches_sql_reference(spark, sample_dir):
    db = duckdb.connect()
    db.sql(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
    expected = pa.table(db.sql(queries.BM25_BEST_DOCUMENTS_SQL).arrow())
    assert_same_rows(queries.bm25_best_documents(spark, sample_dir), expected)


@pytest.mark.parametrize("k", [1, 10, 2000])
def test_batched_search_applies_min_score_and_tie_breaking_per_query(k):
    rng = np.random.default_rng(1)
    density = 0.9 / (1 + np.arange(300))[:, None] ** 0.7
    weights = (rng.random((300, 1500)) < density) * np.ceil(-700 * np.log(density))
    ids, (term, doc) = rng.permutation(1500), np.nonzero(weights)
    query_lengths = rng.choice([1, 2, 30, 300], 400)
    min_scores = rng.choice([-math.inf, 9000, 1e9], 400)
    query_terms = [rng.permutation(300)[:length] for length in query_lengths]
    index = BlockMaxIndex(ids, np.bincount(term), doc, weights[term, doc])
    batches = list(
        index.top_of_each(np.concatenate(query_terms), query_lengths, k, min_scores)
    )
    query_ids, actual_ids, actual_scores = map(np.concatenate, zip(*batches))
    assert 1 < len(batches) < 10
    for query_id, (terms, min_score) in enumerate(zip(query_terms, min_scores)):
        scores = weights[terms].sum(axis=0)
        top_k = np.lexsort([ids, -scores])[
            : min(k, np.count_nonzero(scores >= max(min_score, 1)))
        ]
        assert list(actual_ids[query_ids == query_id]) == list(ids[top_k])
        assert list(actual_scores[query_ids == query_id]) == list(scores[top_k])


def test_each_shard_is_scored_once_across_query_blocks(spark, monkeypatch):
    build_count = spark.sparkContext.accumulator(0)

    def build_index_spy(*args):
        build_count.add(1)
        return BlockMaxIndex(*args)

    monkeypatch.setattr(bm25, "BlockMaxIndex", build_index_spy)
    doc_rows = generate_corpus(1, 100)
    query_rows = generate_corpus(2, 6)
    index = bm25.build_index(documents(spark, doc_rows).coalesce(1))
    # There are more blocks than queries, so some are empty.
    result_df = bm25.search(
        index, create_queries_df(spark, query_rows), k=3, block_terms=10
    )
    assert_same_rows(result_df, list(brute_force_bm25(doc_rows, query_rows, 3)))
    assert build_count.value == index.shards.count()
