"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from shelfsmith.operators import joins, members, ranges
from shelfsmith.plans.candidates import CandidatePlan
from shelfsmith.plans.history import HistoryPlan
from shelfsmith.plans.scope import Scope
from shelfsmith.queries.catalog import QUERIES
from tests.support.compare import assert_same_rows

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    "name",
    [
        "weekly_store_ranges",
        "own_elasticity_best_window",
        "eligible_new_products",
        "price_in_force_at_sale",
    ],
)
def test_joins_need_no_broadcast_cartesian_product_or_single_partition(
    spark, warehouse, configure, plan_of, name
):
    configure(NO_BROADCAST)
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition",
        plan_of(QUERIES[name](spark, warehouse.folder)),
    )


def test_pos_lines_scan_uses_predicate_pushdown_and_column_pruning(
    spark, warehouse, plan_of
):
    plan = plan_of(QUERIES["class_week_demand"](spark, warehouse.folder), "formatted")
    (scan,) = (node for node in plan.split("\n\n") if "pos_lines.parquet" in node)
    assert (
        "EqualTo(chain_code,S)" in scan
        and "GreaterThanOrEqual(tran_date,2017-04-02)" in scan
    )
    assert "member_id" not in scan and "_amt" not in scan


def test_store_filter_is_pushed_down_to_scan(warehouse, plan_of):
    assert "EqualTo(store_id,1001)" in plan_of(
        CandidatePlan(warehouse, scope=Scope(1001)).positions, "formatted"
    )


def test_screening_imputing_and_fitting_share_one_shuffle(spark, warehouse, plan_of):
    plan = plan_of(QUERIES["own_elasticity_best_window"](spark, warehouse.folder))
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*div_group", plan)) == 1


def test_top_members_adds_merge_level_with_more_shuffle_partitions(
    warehouse, configure, plan_of
):
    assert (
        plan_of(members.top_members(warehouse["store_members"])).count("Exchange") == 2
    )
    configure({"spark.sql.shuffle.partitions": "20000"})
    assert (
        plan_of(members.top_members(warehouse["store_members"])).count("Exchange") == 3
    )


def test_lookup_splits_hot_key_when_broadcast_is_disabled(warehouse, configure):
    configure(
        NO_BROADCAST
        | {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    lines = warehouse["pos_lines"]
    products = warehouse["products"].select("product_id")
    assert largest_task_share(lines.join(products, "product_id")) > 0.3
    assert (
        largest_task_share(joins.look_up(lines, products, "product_id", ["ticket_id"]))
        < 0.1
    )


def test_sliced_lookup_splits_hot_key_and_matches_left_join(warehouse, configure):
    configure(
        NO_BROADCAST
        | {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    lines = warehouse["pos_lines"].select("product_id", "ticket_id")
    products = warehouse["products"]
    actual = joins.look_up_in_slices(
        lines, products.select("product_id", "bu_no"), "product_id", "ticket_id"
    )
    assert largest_task_share(actual.filter(F.coalesce("bu_no", F.lit(0)) >= 0)) < 0.1
    assert_same_rows(
        actual, lines.join(products, "product_id", "left").select(actual.columns)
    )


def test_shelf_join_partitions_hot_key_by_fiscal_week(spark, configure, plan_of):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    shelf_keys = dict.fromkeys(ranges.STORE_SHELF_KEYS, F.col("id") * 0)
    lines = spark.range(5200).withColumns(
        {**shelf_keys, "fiscal_week": F.col("id") % 52}
    )
    states = (
        spark.range(1)
        .withColumns({**shelf_keys, "fiscal_weeks": F.sequence("id", F.lit(51))})
        .drop("id")
    )
    joined = ranges.join_shelves(lines, states)
    assert re.search(r"SortMergeJoin \[[^]]*fiscal_week", plan_of(joined))
    assert joined.count() == 5200 and largest_task_share(joined) < 0.15


def test_prunes_shelf_weeks_without_purchases(spark):
    shelf_keys = dict.fromkeys(ranges.STORE_SHELF_KEYS, F.col("id") % 2)
    lines = spark.range(0, 60, 2).withColumns(
        {**shelf_keys, "fiscal_week": F.col("id") % 6}
    )
    states = spark.range(2).withColumns(
        {**shelf_keys, "fiscal_weeks": F.sequence(F.col("id") + 1, F.lit(51))}
    )
    assert_same_rows(
        ranges.prune_shelf_weeks(states, lines).select("id", "fiscal_weeks"),
        [(0, [2, 4])],
    )


def test_range_shuffle_keys_exclude_members_and_fingerprints(
    warehouse, configure, plan_of
):
    configure(NO_BROADCAST)
    states = ranges.store_ranges(HistoryPlan(warehouse).carried)
    tags = ranges.range_tags(
        states,
        states.select(
            *ranges.RANGE_KEYS, F.lit(1).alias("range_no"), F.lit("").alias("prefix")
        ),
    )
    assert not re.search(r"hashpartitioning\([^)]*(members|fingerprint)", plan_of(tags))


@pytest.mark.parametrize(
    "name",
    [
        "class_week_trips",
        "pool_purchases_elsewhere",
        "tag_member_purchases",
        "stream_tag_purchases",
    ],
)
def test_results_are_the_same_without_broadcasts(
    spark, warehouse, expected, configure, name
):
    configure(NO_BROADCAST)
    assert_same_rows(QUERIES[name](spark, warehouse.folder), expected[name])


def test_each_tag_is_looked_up_once_per_purchase(warehouse):
    plan = (
        HistoryPlan(warehouse).tagged._jdf.queryExecution().optimizedPlan().toString()
    )
    assert plan.count("element_at(tags") == 4
