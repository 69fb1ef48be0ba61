from dataclasses import replace
from datetime import date, datetime

import pytest

from shelfsmith import Warehouse
from shelfsmith.jobs import tagging, upkeep
from shelfsmith.operators import ranges, reports
from shelfsmith.plans.history import HistoryPlan
from shelfsmith.settings import DEFAULTS, HistoryConfig
from shelfsmith.sources import schemas
from shelfsmith.sources.stored_table import PartitionedTable
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.faults import list_parquet_files, stopped_at
from tests.support.tables import DEFAULT_ROWS, create_df, table

CARRIED_SCHEMA = """store_id bigint, fiscal_week int, product_id bigint, div_no int, product_type string,
    attr_type string, class_path string, line_path string, season string, season_status string,
    product_label string"""
DEFAULT_CARRIED_ROW = dict(
    store_id=1,
    fiscal_week=1,
    div_no=41,
    product_type="Top",
    attr_type="Slim",
    class_path="41_1_2",
    line_path="41_1",
    season="fall",
    season_status="current",
)


def create_minimal_warehouse(spark, **rows_by_table):
    """Create a warehouse from the given rows, using one default row for each unspecified table."""
    return Warehouse(
        spark,
        "",
        {
            name: table(spark, name, *rows_by_table.get(name, [{}]))
            for name in DEFAULT_ROWS
        },
    )


def build_store_ranges(spark, *rows):
    return ranges.store_ranges(
        create_df(spark, CARRIED_SCHEMA, [DEFAULT_CARRIED_ROW | row for row in rows])
    )


def test_excludes_skus_outside_configured_business_units(spark):
    assert HistoryPlan(create_minimal_warehouse(spark)).skus.count() == 1
    assert (
        HistoryPlan(
            create_minimal_warehouse(spark, products=[{"bu_name": "Apparel"}])
        ).skus.count()
        == 0
    )


def test_fact_handles_sku_with_multiple_hierarchy_rows(spark):
    warehouse = create_minimal_warehouse(
        spark,
        sku_hier=[{}, {"sku_desc": "again"}, {"div_no": 43}],
        daily_receipts=[{"units": 3}, {"units": 3, "loaded_at": datetime(2017, 9, 1)}],
        pos_lines=[
            {"units": 0},
            {"units": 4},
            {"units": None},
            {"fiscal_week": 201720},
        ],
    )
    actual = collect_sorted_rows(
        HistoryPlan(warehouse).fact,
        "div_no",
        "product_type",
        "sold_units",
        "received_units",
    )
    assert actual == [(41, "Top", 5, 6), (43, None, 5, 6)]


@pytest.mark.parametrize(
    "only_fiscal_year, products", [(False, [1, 3, 5]), (True, [1])]
)
def test_filters_carried_products_by_activity_and_fiscal_year(
    spark, only_fiscal_year, products
):
    rows = [
        {"product_id": 1, "fiscal_week": 201753, "on_hand": 1},
        {"product_id": 2, "fiscal_week": 201801, "on_hand": 1},
        {"product_id": 3, "fiscal_week": 201801, "sold_units": 1},
        {"product_id": 4, "fiscal_week": 201701, "received_units": 1},
        {"product_id": 5, "fiscal_week": 201652, "received_units": 2},
    ]
    settings = replace(
        DEFAULTS, history=HistoryConfig(only_fiscal_year=only_fiscal_year)
    )
    carried = ranges.get_carried_products(
        create_df(spark, schemas.WEEKLY_FACT_SCHEMA, rows),
        table(spark, "products"),
        settings,
    )
    assert collect_sorted_rows(carried, "product_id", "season") == [
        (product, "special") for product in products
    ]


def test_fingerprints_are_deduplicated_sorted_lexicographically_and_null_when_empty(
    spark,
):
    actual = build_store_ranges(
        spark,
        {"product_label": "41-9-F7"},
        {"product_label": "41-9-F7", "attr_type": None},
        {"product_label": "41-10-F7", "class_path": "41_1_3"},
        {"product_label": None, "attr_type": "Wide"},
        {"product_label": "41-5-F7", "product_type": None},
    )
    assert_same_rows(
        actual.select("product_type", "level", "level_key", "fingerprint"),
        [
            ("Top", "prd", "", "41-10-F7,41-9-F7"),
            ("Top", "ln", "41_1", "41-10-F7,41-9-F7"),
            ("Top", "cls", "41_1_2", "41-9-F7"),
            ("Top", "cls", "41_1_3", "41-10-F7"),
            ("Top", "ima", "Slim", "41-10-F7,41-9-F7"),
            ("Top", "ima", None, "41-9-F7"),
            ("Top", "ima", "Wide", None),
            (None, "prd", "", "41-5-F7"),
            (None, "ima", "Slim", "41-5-F7"),
        ],
    )


def test_extend_dictionary_preserves_existing_range_numbers(spark, out):
    def extend(batch_id, *labels):
        rows = (
            {"fiscal_week": week, "product_label": label}
            for week, label in enumerate(labels)
        )
        dictionary = upkeep.extend_dictionary(
            build_store_ranges(spark, *rows), out, batch_id
        ).filter("level = 'prd'")
        return collect_sorted_rows(dictionary, "range_no", "fingerprint", "is_new")

    assert extend("first", "d", "b") == [(1, "b", True), (2, "d", True)]
    expected_rows = [(1, "b", False), (2, "d", False), (3, "a", True), (4, "c", True)]
    assert (
        extend("second", "c", "b", "a")
        == extend("second", "c", "b", "a")
        == expected_rows
    )
    assert extend("third", "c", "a") == [
        (range_no, fingerprint, False) for range_no, fingerprint, _ in expected_rows
    ]


def test_churn_skips_missing_weeks_and_counts_reintroduced_products_as_added(spark):
    carried = [
        (1, 201752, 1),
        (1, 201752, 2),
        (1, 201802, 3),
        (1, 201803, 1),
        (1, 201803, 3),
        (1, 201803, 3),
    ]
    churn = reports.compute_range_churn(
        create_df(spark, "store_id bigint, fiscal_week int, product_id bigint", carried)
    )
    assert_same_rows(
        churn,
        [
            (1, 201752, None, 2, 2, 0),
            (1, 201802, 201752, 1, 1, 2),
            (1, 201803, 201802, 2, 1, 0),
        ],
    )


def test_backfill_merges_late_rows_idempotently(spark, out):
    late_arrival = {"loaded_at": datetime(2017, 11, 1)}
    warehouse = create_minimal_warehouse(
        spark,
        weekly_stock=[{"fiscal_week": 201718}, late_arrival | {"units": 8}],
        pos_lines=[{"units": 2}, late_arrival | {"units": 3}],
        daily_receipts=[{"units": 6}, late_arrival | {"units": 6}],
    )
    cutoffs = [date(2017, 10, 1)]
    with stopped_at(PartitionedTable, "replace_partitions", call=2):
        upkeep.backfill_fact(warehouse, out, cutoffs)
    assert collect_sorted_rows(upkeep.fact_table(spark, out).read(), "fiscal_week") == [
        (201718,)
    ]
    files_before = list_parquet_files(f"{out}/current_sku_fact/fiscal_week=201718")

    for _ in range(2):
        fact = upkeep.backfill_fact(warehouse, out, cutoffs)
        actual = collect_sorted_rows(
            fact, "fiscal_week", "on_hand", "sold_units", "received_units"
        )
        assert actual == [(201718, 1, 0, 0), (201719, 8, 5, 6)]
    assert (
        list_parquet_files(f"{out}/current_sku_fact/fiscal_week=201718") == files_before
    )
    with pytest.raises(ValueError, match="overlaps"):
        upkeep.merge_into_fact(warehouse, out, date(2017, 9, 1), date(2017, 9, 2))


def test_interrupted_tagging_job_resumes_from_completed_tables(
    warehouse, expected, out
):
    with stopped_at(ranges, "range_dictionary"):
        tagging.tag_member_purchases(warehouse, out)
    files_before = list_parquet_files(out)
    assert {"weekly_stock", "weekly_receipts", "weekly_sku_fact"} < {
        path.parent.name for path in files_before
    }
    assert_same_rows(
        tagging.tag_member_purchases(warehouse, out), expected["tag_member_purchases"]
    )
    assert files_before < list_parquet_files(out)


def test_appending_weeks_preserves_existing_purchases_and_tags(spark, out):
    # Product 10 is added to the shelf in the next week, and the new range sorts before the old one.
    next_week = {"fiscal_week": 201720}
    warehouse = create_minimal_warehouse(
        spark,
        products=[{}, {"product_id": 10}],
        product_attrs=[{}, {"product_ref": "10"}],
        sku_hier=[{}, {"sku_id": 10001}],
        weekly_stock=[{}, next_week, next_week | {"sku_id": 10001}],
        pos_lines=[{}, next_week],
    )

    def append_weeks(first_week, last_week):
        return collect_sorted_rows(
            tagging.append_tagged_purchases(warehouse, out, first_week, last_week),
            "run_no",
            "type_tag",
        )

    assert append_weeks(0, 201719) == [(1, "prd_41_Top_fall_current_1")]
    files_before = list_parquet_files(out)
    with stopped_at(tagging, "extend_dictionary", after=True):
        append_weeks(201720, 201730)
    expected_rows = [(1, "prd_41_Top_fall_current_1"), (2, "prd_41_Top_fall_current_2")]
    assert append_weeks(201720, 201730) == append_weeks(
        0, 201719
    ) == expected_rows and files_before < list_parquet_files(out)
    with pytest.raises(ValueError, match="overlaps"):
        append_weeks(201730, 201740)
