from datetime import date

import pytest

from shelfsmith import Warehouse
from shelfsmith.sources.batch_log import BatchLog
from shelfsmith.sources.stored_table import PartitionedTable
from shelfsmith.streaming import sales, supply
from shelfsmith.streaming.loads import for_each_load, replay_history
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.faults import stopped_at
from tests.support.tables import create_df, table


@pytest.fixture(scope="module")
def masters(spark):
    tables = {
        name: table(spark, name, {}) for name in ("product_attrs", "fiscal_calendar")
    }
    tables["products"] = table(
        spark, "products", {}, {"product_id": 10, "class_no": None}
    )
    tables["similar_stores"] = table(spark, "similar_stores", (2, 1, 1), (2, 1, 5))
    return Warehouse(spark, "", tables)


def test_replays_full_history_in_multiple_batches(warehouse, out):
    batch_sizes = []
    stream = replay_history(
        warehouse,
        "daily_receipts",
        f"{out}/landing",
        [date(2018, 1, 1), date(2017, 10, 1)],
    )
    for_each_load(
        stream,
        f"{out}/checkpoint",
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
    )
    assert (
        len(batch_sizes) == 3
        and sum(batch_sizes) == warehouse["daily_receipts"].count()
    )


@pytest.mark.parametrize("step", ["_write", "merge"])
def test_units_sold_stream_resumes_after_failure(land, out, step):
    stream = land(
        "pos_lines", [{"units": 2}, {"sku_id": 7002, "units": None}], [{"units": 0}]
    )
    with stopped_at(PartitionedTable, step, call=2, after=True):
        sales.maintain_units_sold(stream, out)
    totals_df = sales.maintain_units_sold(land("pos_lines", [{"units": 4}]), out)
    assert_same_rows(totals_df, [(1, 201719, 7001, 3, 7), (1, 201719, 7002, 1, None)])


def test_class_demand_upserts_rows_with_null_class_no(land, masters, out):
    stream = land(
        "pos_lines",
        [{"product_id": 10}],
        [{"tran_type": "R"}],
        [{"product_id": 10, "units": 2}],
    )
    demand_df = sales.maintain_class_demand(stream, masters, out)
    assert collect_sorted_rows(demand_df, "store_id", "class_no", "units") == [
        (2, None, 3)
    ]


def test_each_batch_joins_precomputed_master_data_once(
    spark, land, masters, out, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans = []
    original_tag_lines = sales.purchases.tag_lines

    def tag_and_record_plan(*args):
        result_df = original_tag_lines(*args)
        plans.append(result_df._jdf.queryExecution().optimizedPlan().toString())
        return result_df

    monkeypatch.setattr(sales.purchases, "tag_lines", tag_and_record_plan)
    schema = """store_id bigint, fiscal_weeks array<int>, level string, div_no int, product_type string,
        season string, season_status string, range_tag string"""
    tags_df = create_df(
        spark,
        schema,
        [(1, [201719, 201720], "prd", 41, "Top", "fall", "current", "tag")],
    )
    stream = land(
        "pos_lines",
        [{}, {"product_id": 99}],
        [{"fiscal_week": 201720}, {"fiscal_week": 201721}],
    )
    tagged_df = sales.append_tagged_lines(stream, masters, tags_df, out)
    assert collect_sorted_rows(tagged_df, "fiscal_week", "type_tag") == [
        (201719, "tag"),
        (201720, "tag"),
        (201721, None),
    ]
    # Expect one join each for the products, the weeks in the batch and the range tags.
    assert [plan.count("Join ") for plan in plans] == [3, 3]


def test_tagged_lines_are_appended_once(spark, land, masters, out):
    schema = """store_id bigint, fiscal_weeks array<int>, level string, div_no int, product_type string,
        season string, season_status string, range_tag string"""
    tags_df = create_df(
        spark, schema, [(1, [201719], "prd", 41, "Top", "fall", "current", "tag")]
    )
    sales.append_tagged_lines(land("pos_lines", [{}, {}]), masters, tags_df, out)
    tagged_df = sales.append_tagged_lines(
        land("pos_lines", [{"store_id": 2}, {"product_id": 10}]), masters, tags_df, out
    )
    assert collect_sorted_rows(tagged_df, "product_type", "type_tag") == [
        (None, None),
        ("Top", None),
        ("Top", "tag"),
        ("Top", "tag"),
    ]


def test_deduplicates_receipts_with_nulls_across_restart(land, masters, out):
    with_nulls = {"units": None, "week_end": None}
    outside_calendar = {"receipt_date": date(2030, 1, 1)}
    stream = land(
        "daily_receipts", [with_nulls, with_nulls, outside_calendar], [{}, with_nulls]
    )
    with stopped_at(BatchLog, "add", call=2, after=True):
        supply.append_distinct_receipts(stream, masters, out)
    stored_df = supply.append_distinct_receipts(
        land("daily_receipts", [], [outside_calendar, {}]), masters, out
    )
    assert collect_sorted_rows(stored_df, "units", "fiscal_week") == [
        (None, 201719),
        (1, None),
        (1, 201719),
    ]


def test_on_hand_uses_only_latest_week(land, out):
    latest_week = {"fiscal_week": 201720}
    batches = [{"units": 50}, latest_week | {"stock_type": "I"}], [
        latest_week | {"units": 2},
        {"units": 9},
        latest_week | {"units": -1},
    ]
    assert_same_rows(
        supply.maintain_latest_on_hand(land("weekly_stock", *batches), out),
        [(1, 7, 201720, 2)],
    )


def test_late_negative_rows_shrink_or_remove_stocked_range(land, masters, out):
    initial_rows = [{}, {"sku_id": 10001}, {"fiscal_week": 201720}]
    corrections = [
        {"units": -1},
        {"fiscal_week": 201720, "units": -1},
    ]
    ranges_df = supply.maintain_stocked_ranges(
        land("weekly_stock", initial_rows), masters, out
    )
    assert_same_rows(
        ranges_df,
        [(1, 201719, 41, 2, "41-10-F7,41-7-F7"), (1, 201720, 41, 1, "41-7-F7")],
    )
    with stopped_at(PartitionedTable, "replace_partitions"):
        supply.maintain_stocked_ranges(land("weekly_stock", corrections), masters, out)
    assert_same_rows(
        supply.maintain_stocked_ranges(land("weekly_stock"), masters, out),
        [(1, 201719, 41, 1, "41-10-F7")],
    )
