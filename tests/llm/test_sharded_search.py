import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfsmith.llm.sharded_search import (
    assign_query_blocks,
    search_shards,
    store_blocks,
    store_shards,
)
from tests.support.compare import collect_sorted_rows

SHARDS = 70


@pytest.fixture(scope="module")
def shards(spark):
    return store_shards(
        spark.range(SHARDS, numPartitions=2).select(F.array("id").alias("ids")),
        "numbers",
    )


@pytest.mark.parametrize("blocks", [1, 37])
def test_searches_each_block_shard_pair_exactly_once(shards, blocks):
    def match_all(shard, block_id, get_thresholds):
        yield block_id, shard["ids"], np.zeros(1)

    matches_df = search_shards(shards, blocks, match_all, k=2 * SHARDS)
    assert collect_sorted_rows(matches_df, "query_id", "match_id") == list(
        np.ndindex(blocks, SHARDS)
    )


def test_blocks_start_on_different_shards_and_propagate_score_thresholds(shards):
    def score_above_threshold(shard, block_id, get_thresholds):
        yield block_id, shard["ids"], np.maximum(
            get_thresholds(np.array([block_id])), 0
        ) + 1

    assert set(
        collect_sorted_rows(
            search_shards(shards, 16, score_above_threshold, k=1), "score"
        )
    ) <= {(2,), (3,)}

    def score_initial_shards_highest(shard, block_id, get_thresholds):
        yield block_id, shard["ids"], np.isinf(
            get_thresholds(np.array([block_id]))
        ).astype(float)

    assert (
        len(
            set(
                collect_sorted_rows(
                    search_shards(shards, 16, score_initial_shards_highest, k=1),
                    "match_id",
                )
            )
        )
        > 12
    )


def test_blocks_round_trip_and_missing_block_is_empty(spark):
    queries_df = spark.range(300).select(
        F.col("id").alias("query_id"), F.array("id", "id").alias("items")
    )
    assigned_df, num_blocks = assign_query_blocks(queries_df, 200)
    block_store = store_blocks(assigned_df, "blocks")
    ids_by_block = [
        block_store.read(block_id)["query_id"].to_pylist()
        for block_id in range(num_blocks + 1)
    ]
    assert (
        num_blocks == 3
        and ids_by_block[-1] == []
        and sorted(sum(ids_by_block, [])) == list(range(300))
    )
