from datetime import date
from itertools import permutations

import pytest

from shelfsmith import Warehouse
from shelfsmith.jobs import upkeep, validation
from shelfsmith.operators import prices
from shelfsmith.settings import Period
from shelfsmith.sources.warehouse import SchemaMismatchError
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import table


def test_malformed_feed_rows_are_quarantined_with_raw_values(spark, out):
    # Synthetic field values, deliberately malformed.
    malformed_values = {
        "store_nbr": [None, "", "-1", "1.0", "1" * 19, "١", "1\n", "\t1"],
        "start_date": ["2017-02-30", "2017-6-5", "2017-06-05 10:00", "0000-01-01"],
        "price": ["NaN", "1e2", "12,99", ".5", "5.", "+5"],
    }
    invalid_cases = [
        (field, value) for field, values in malformed_values.items() for value in values
    ]
    valid_rows = [
        {"store_nbr": " 001 "},
        {"price": "-0.50"},
        {"price": "0"},
        {"start_date": " 2016-02-29"},
    ]
    valid_rows += [{"price": "1" + "0" * 308}, {"price": "1" * 400}]
    feed = table(
        spark,
        "price_feed",
        *valid_rows,
        *({field: value} for field, value in invalid_cases),
    )
    result = validation.validate_price_feed(
        Warehouse(spark, "", {"price_feed": feed}), out
    )

    assert_same_rows(
        result.select("bad_field"),
        [(None,)] * len(valid_rows) + [(field,) for field, _ in invalid_cases],
    )
    assert result.filter("product_id = 7").count() == feed.count()
    quarantined = spark.read.parquet(f"{out}/price_quarantine").collect()
    assert {(row.bad_field, row[row.bad_field]) for row in quarantined} == set(
        invalid_cases
    )


def test_class_price_is_averaged_over_skus_not_stores(spark):
    feed = table(
        spark,
        "price_feed",
        {"price": "0.5"},
        {"price": "9", "start_date": "2017-06-06"},
        {"price": "0.5", "sku_nbr": "2"},
        {"price": "2", "store_nbr": "2"},
        {"price": "1", "start_date": "2018-01-01"},
        {"price": "0", "start_date": "2017-08-01"},
    )
    min_prices = prices.compute_sku_week_min_price(
        prices.get_valid_prices(feed), table(spark, "products", {})
    )
    intervals = prices.build_class_price_intervals(
        min_prices, table(spark, "similar_stores", (5, 1, 1), (5, 1, 2), (5, 2, 1))
    )
    actual = collect_sorted_rows(
        intervals, "store_id", "start_week", "next_week", "log_price"
    )
    assert actual == [(5, 201723, 201800, 0.0), (5, 201800, 999999, 0.0)]


def test_price_upsert_is_independent_of_batch_order(spark, out):
    batches = {
        "old": [{"start_date": "2017-01-01", "price": "1"}, {"price": "7"}],
        "new": [{"price": "8"}, {"start_date": "2018-01-01", "price": "0"}],
    }
    for order in permutations(batches):
        for batch_id in order:
            upkeep.upsert_prices(
                prices.get_valid_prices(table(spark, "price_feed", *batches[batch_id])),
                out + order[0],
                batch_id,
            )
        assert_same_rows(
            upkeep.price_table(spark, out + order[0]).read(),
            [(1, 7, 1, date(2017, 6, 5), 7.0)],
        )


def create_warehouse_with_lines(spark, *lines):
    calendar = table(spark, "fiscal_calendar", {}, {"cal_date": date(2017, 8, 1)})
    tables = {"products": table(spark, "products", {}), "fiscal_calendar": calendar}
    return Warehouse(
        spark, "", {"pos_lines": table(spark, "pos_lines", *lines), **tables}
    )


def test_pos_validation_reports_first_failed_check_and_rerun_overwrites_both_outputs(
    spark, out
):
    lines = [
        {},
        {"tran_date": date(2017, 8, 1)},
        {"product_id": None, "sku_id": None},
        {"sku_id": 8001, "units": None},
    ]
    lines += [
        {"units": None},
        {"unit_price": None},
        {"fiscal_week": None},
        {"tran_date": date(2030, 1, 1)},
    ]
    counts = validation.validate_pos_lines(
        create_warehouse_with_lines(spark, *lines), out
    )
    expected_counts = {
        "ok": 2,
        "unknown_product": 1,
        "bad_sku": 1,
        "no_units": 1,
        "no_price": 1,
        "wrong_week": 2,
    }
    assert dict(collect_sorted_rows(counts, "status", "line_count")) == expected_counts
    period_lines = validation.read_valid_lines(
        spark, out, Period(date(2017, 6, 6), date(2017, 8, 1))
    )
    assert collect_sorted_rows(period_lines, "tran_date") == [(date(2017, 8, 1),)]
    assert_same_rows(
        validation.validate_pos_lines(create_warehouse_with_lines(spark, {}), out),
        [(1, "ok", 1, 1)],
    )


def test_missing_pos_column_raises_schema_mismatch(spark, out):
    warehouse = Warehouse(
        spark, "", {"pos_lines": table(spark, "pos_lines", {}).drop("units")}
    )
    with pytest.raises(SchemaMismatchError):
        validation.validate_pos_lines(warehouse, out)
