import random
from collections import Counter
from datetime import date, timedelta

import pytest

from shelfsmith import Warehouse
from shelfsmith.jobs.stock import balance_ledger
from shelfsmith.operators.stock_flow import compute_weeks_of_cover
from shelfsmith.sources.warehouse import SchemaMismatchError
from tests.support.compare import assert_same_rows
from tests.support.tables import table


def day(offset):
    """Return the date `offset` days after a fixed Saturday."""
    return date(2017, 6, 3) + timedelta(offset)


def make_dated_rows(date_col, *rows):
    return [
        {date_col: day(offset), "units": units, **dict(*overrides)}
        for offset, units, *overrides in rows
    ]


@pytest.fixture(scope="module")
def ledger_sources(spark):
    unknown_sku = {"sku_id": -1}
    stock_counts = make_dated_rows(
        "week_end",
        (0, 10),
        # A Friday count rolls up to the week-ending Saturday, and damaged stock is still on hand.
        *((6, 4), (7, 4), (7, 1, {"stock_subtype": "D"})),
        # Neither row is a valid on-hand count, so the next ledger row spans two weeks.
        *((14, 50, {"stock_type": "I"}), (14, None)),
        *((21, 3), (0, 1, unknown_sku), (7, 2, unknown_sku)),
    )
    duplicate_fields = {"cost_amt": None, "week_end": day(14)}
    receipts = make_dated_rows(
        "receipt_date",
        (0, 99),
        (1, 5, {"cost_amt": None}),
        (1, 5, duplicate_fields),
        (7, -1),
        (22, 99),
    )
    return_fields = {"tran_type": "R", "chain_code": None}
    sales = make_dated_rows(
        "tran_date",
        (0, 99),
        (7, 2),
        (7, 2),
        (8, 9),
        (15, -3, return_fields),
        (16, None),
        (22, 99),
    )
    rows_by_table = {
        "weekly_stock": stock_counts,
        "daily_receipts": receipts,
        "pos_lines": sales,
        "products": [{}],
    }
    return {name: table(spark, name, *rows) for name, rows in rows_by_table.items()}


def test_ledger_assigns_each_movement_to_one_stock_count_interval(
    spark, ledger_sources, out
):
    expected_rows = [
        (1, 7001, day(7), day(0), 10, 4, 4, 9, -1, -4.0),
        (1, 7001, day(21), day(7), 9, 0, 6, 3, 0, 0.0),
        (1, -1, day(7), day(0), 1, 0, 0, 2, 1, None),
    ]
    spark.range(3).write.parquet(f"{out}/stock_ledger")
    assert_same_rows(
        balance_ledger(Warehouse(spark, "", ledger_sources), out), expected_rows
    )

    invalid_sources = ledger_sources | {
        "pos_lines": ledger_sources["pos_lines"].drop("sku_id")
    }
    with pytest.raises(SchemaMismatchError, match="sku_id is missing"):
        balance_ledger(Warehouse(spark, "", invalid_sources), out)
    assert_same_rows(spark.read.parquet(f"{out}/stock_ledger"), expected_rows)


def test_weeks_of_cover_uses_28_day_window_despite_missing_weeks(spark):
    on_order = {"stock_type": "O", "sku_id": 7002}
    reserved = {"stock_subtype": "R"}
    stock_counts = make_dated_rows(
        "week_end",
        (0, 6),
        (-1, 3, on_order),
        (35, -2),
        (35, 5, on_order),
        (70, 9, reserved),
    )
    stock_counts += make_dated_rows("week_end", (77, None))
    sales = make_dated_rows("tran_date", (-28, 99), (-27, 1), (0, 2), (1, 99), (8, 4))
    sales += make_dated_rows("tran_date", (0, 9, {"tran_type": "R"}), (9, -4))
    actual_df = compute_weeks_of_cover(
        table(spark, "weekly_stock", *stock_counts), table(spark, "pos_lines", *sales)
    )
    expected_rows = [
        (day(0), 6, 3, 3, 8.0, 12.0),
        (day(35), -2, 5, 4, 0.0, 3.0),
        (day(70), 0, 0, 0, None, None),
    ]
    assert_same_rows(actual_df, [(1, 7, *row) for row in expected_rows])


@pytest.mark.parametrize("rate_weeks", [1, 4])
def test_weeks_of_cover_matches_brute_force(spark, rate_weeks):
    rng = random.Random(1)
    on_hand = Counter()
    expected_rows = []
    stock_counts = [
        (rng.randrange(200), rng.randrange(-3, 9), rng.randrange(3)) for _ in range(70)
    ]
    sales = [
        (rng.randrange(200), rng.randrange(1, 5), rng.randrange(3)) for _ in range(90)
    ]
    for offset, units, store in stock_counts:
        on_hand[store, offset + -offset % 7] += units
    for (store, week_end), stock in on_hand.items():
        window = range(week_end, week_end - 7 * rate_weeks, -1)
        units_sold = sum(
            units
            for offset, units, sale_store in sales
            if sale_store == store and offset in window
        )
        cover = rate_weeks * max(stock, 0) / units_sold if units_sold else None
        expected_rows.append(
            (store, 7, day(week_end), stock, 0, units_sold, cover, cover)
        )

    def create_source_df(name, date_col, rows):
        return table(
            spark,
            name,
            *make_dated_rows(
                date_col, *((*row[:2], {"store_id": row[2]}) for row in rows)
            ),
        )

    stock_df = create_source_df("weekly_stock", "week_end", stock_counts)
    lines_df = create_source_df("pos_lines", "tran_date", sales)
    assert_same_rows(
        compute_weeks_of_cover(stock_df, lines_df, rate_weeks), expected_rows
    )
