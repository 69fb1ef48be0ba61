import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfsmith.operators import joins, ranking
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import create_df

MANY_PARTITIONS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with about half its rows in one group, a null group key, null values and many ties."""
    rng = random.Random(1)
    groups = ["hot"] * 5 + ["a", "b", "c", "", None]
    rows = [
        (row_id, rng.choice(groups), rng.choice([None, *map(float, range(40))]))
        for row_id in range(4000)
    ]
    return create_df(spark, "id int, grp string, value double", rows)


def rank_with_window(df):
    return df.withColumn(
        "n",
        F.row_number().over(Window.partitionBy("grp").orderBy(F.desc("value"), "id")),
    )


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_matches_window_function(skewed, k):
    actual = ranking.top_k(skewed, ["grp"], [F.desc("value"), "id"], k, "n")
    assert_same_rows(actual, rank_with_window(skewed).filter(F.col("n") <= k))


def test_row_numbers_across_partitions_match_window_function(skewed, configure):
    configure(MANY_PARTITIONS)
    numbered = ranking.add_row_numbers(skewed, ["grp"], [F.desc("value"), "id"], "n")
    assert len(numbered.inputFiles()) == 8
    assert_same_rows(numbered, collect_sorted_rows(rank_with_window(skewed)))


def test_add_row_numbers_handles_empty_input(skewed):
    assert ranking.add_row_numbers(skewed.limit(0), ["grp"], ["id"], "n").count() == 0


def test_exact_quantiles_match_numpy(spark, configure):
    configure(MANY_PARTITIONS)
    rng = np.random.default_rng(2)
    groups = {size: rng.normal(size=size).round(1).tolist() for size in (1, 2, 5, 900)}
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    probabilities = {"low": 0.0, "p25": 0.25, "p50": 0.5, "high": 1.0}
    assert_same_rows(
        ranking.compute_exact_quantiles(
            create_df(spark, "grp int, value double", rows),
            ["grp"],
            "value",
            probabilities,
        ),
        [
            (size, size, *np.quantile(values, list(probabilities.values())).tolist())
            for size, values in groups.items()
        ],
    )


def test_as_of_join_returns_latest_value_at_event_time(spark):
    events = create_df(
        spark,
        "key int, day int",
        [(1, 1), (1, 2), (1, 2), (1, 4), (1, 9), (2, 9), (None, 9)],
    )
    changes = create_df(
        spark,
        "key int, day int, price int",
        [(1, 2, 20), (1, 5, 50), (3, 1, 7), (None, 1, 8)],
    )
    assert_same_rows(
        joins.join_as_of(events, changes, ["key"], "day", "price"),
        [
            (1, 1, None),
            (1, 2, 20),
            (1, 2, 20),
            (1, 4, 20),
            (1, 9, 50),
            (2, 9, None),
            (None, 9, None),
        ],
    )


def test_salted_join_matches_plain_join_and_distributes_hot_key(skewed, configure):
    configure(MANY_PARTITIONS)
    left = skewed.filter("id < 400")
    right = skewed.filter("id < 200").select("grp", F.col("id").alias("other"))
    joined = joins.salted_join(
        left.repartition("grp"), right.repartition("grp"), ["grp"], "id", fan_out=10
    )
    assert_same_rows(joined, left.join(right, "grp"))
    with_partition_id = joined.withColumn("task", F.spark_partition_id())
    assert (
        len(
            {
                partition_id
                for group, partition_id in collect_sorted_rows(
                    with_partition_id, "grp", "task"
                )
                if group == "hot"
            }
        )
        > 3
    )


def test_facts_are_preaggregated_only_when_dimension_cannot_be_broadcast(
    spark, configure
):
    facts = create_df(spark, "key int, units bigint", [(1, 2), (1, 3), (2, 4)])
    dimension = create_df(spark, "key int, name string", [(1, "a")])
    assert_same_rows(
        joins.lookup_for_sum(facts, dimension, "key", "units"),
        [(1, 2, "a"), (1, 3, "a")],
    )
    configure(NO_BROADCAST)
    assert_same_rows(
        joins.lookup_for_sum(facts, dimension, "key", "units", "left"),
        [(1, 5, "a"), (2, 4, None)],
    )
