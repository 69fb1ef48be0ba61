import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfsmith.llm import queries
from shelfsmith.llm.forest import Forest, build_forest
from shelfsmith.llm.neighbours import (
    build_forests,
    measure_leaves_needed,
    nearest_neighbours,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import create_df


def create_embeddings_df(spark, rows):
    df = create_df(spark, "vec_id bigint, embedding array<double>", rows)
    return df.withColumns(
        {name: F.lit(name) for name in ("items", "shard", "score", "rank", "query_id")}
    )


def brute_force_knn(vectors, query_ids, k):
    for query_id in query_ids:
        candidate_ids = (
            vec_id
            for vec_id, vector in vectors.items()
            if vec_id != query_id and len(vector) == len(vectors[query_id])
        )
        top_k = sorted(
            (-float(np.dot(vectors[query_id], vectors[vec_id])), vec_id)
            for vec_id in candidate_ids
        )[:k]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        )


def recall_at_k(neighbours_df, vectors, query_ids, k):
    rows = collect_sorted_rows(neighbours_df)
    assert [row[:2] for row in rows] == [
        (query_id, rank + 1) for query_id in query_ids for rank in range(k)
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3], row[2]))
    assert [row[3] for row in rows] == pytest.approx(
        [
            np.dot(vectors[query_id], vectors[match_id])
            for query_id, _, match_id, _ in rows
        ],
        rel=1e-12,
    )
    return len(
        {row[::2] for row in rows}
        & {row[::2] for row in brute_force_knn(vectors, query_ids, k)}
    ) / len(rows)


def test_searching_few_leaves_finds_neighbours_in_clustered_data():
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((200, 16)).repeat(
        20, axis=0
    ) + 0.1 * rng.standard_normal((4000, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = Forest(
        build_forest(np.arange(4000), vectors, trees=8, leaf_rows=32, seed=0)
    )
    hits = sum(
        np.count_nonzero(
            forest.search(vectors[row], row, 10, leaves=8)[0] // 20 == row // 20
        )
        for row in range(0, 4000, 40)
    )
    assert hits > 980


def test_measured_leaf_counts_predict_recall_for_unnormalized_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = dict(
        enumerate(rng.standard_normal((3000, 24)) * rng.lognormal(0, 0.4, (3000, 1)))
    )
    embeddings_df = create_embeddings_df(
        spark, [(vec_id, list(vector)) for vec_id, vector in vectors.items()]
    )
    forests = build_forests(embeddings_df, trees=8, leaf_rows=8, shard_values=6000)
    query_ids = range(0, 3000, 60)
    queries_df = embeddings_df.filter("vec_id % 60 = 0")
    low_budget_recall = recall_at_k(
        nearest_neighbours(forests, queries_df, 10, leaves=4, block_values=800),
        vectors,
        query_ids,
        10,
    )
    assert (
        measure_leaves_needed(forests, queries_df, 10) <= 4
    ).mean() == pytest.approx(low_budget_recall, abs=0.01)
    assert (
        low_budget_recall < 0.8
        and recall_at_k(
            nearest_neighbours(forests, queries_df, 10), vectors, query_ids, 10
        )
        >= 0.95
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_vectors = {vec_id: [1.0, 2.0] for vec_id in range(10, 200)} | {
        1: [-1.0, 0.0],
        2: [1e-200, 0.0],
        3: [1.0],
        4: [-2.0],
        5: [1.0] * 3,
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 9.0],
        [math.inf, 9.0],
        [9.0, -math.inf],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 300),
        (None, [9.0, 9.0]),
        (10, [1.0, 2.0]),
        (11, [5.0, 5.0]),
    ]
    embeddings_df = create_embeddings_df(spark, rows)
    assert_same_rows(
        nearest_neighbours(build_forests(embeddings_df), embeddings_df, 4, recall=1),
        list(brute_force_knn(valid_vectors, valid_vectors, 4)),
    )


def test_deduplicates_ids_before_sharding(spark):
    rows = [(vec_id, [1.0, float(vec_id)]) for vec_id in range(100)] + [
        (7, [2.0, float(n)]) for n in range(5000)
    ]
    forests = build_forests(
        create_embeddings_df(spark, rows), trees=2, shard_values=100
    )
    assert forests.count() == 4
    assert collect_sorted_rows(forests.select(F.explode("ids"))) == list(
        zip(range(100))
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = create_embeddings_df(spark, [])
    single_row_df = create_embeddings_df(spark, [(1, [1.0])])
    for embeddings_df, queries_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert (
            nearest_neighbours(build_forests(embeddings_df), queries_df, 3).collect()
            == []
        )


def test_recall_on_sample_embeddings(spark, data_dir):
    table = pq.read_table(f"{data_dir}/sf0.1/embeddings.parquet").sort_by("vec_id")
    vectors = dict(
        zip(table["vec_id"].to_pylist(), np.array(table["embedding"].to_pylist()))
    )
    neighbours_df = queries.nearest_embeddings(spark, f"{data_dir}/sf0.1")
    assert (
        recall_at_k(
            neighbours_df,
            vectors,
            [vec_id for vec_id in vectors if vec_id % 20 == 0],
            20,
        )
        >= 0.9
    )
