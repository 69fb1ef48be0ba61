import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from shelfsmith.sources.batch_log import BatchLog
from shelfsmith.sources.folded_log import UpsertTable
from shelfsmith.streaming.sku_histories import (
    maintain_first_sales,
    maintain_stock_out_alerts,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.faults import stopped_at


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


def saturday(week):
    return date(2017, 6, 3) + timedelta(weeks=week)


def count(week, units, sku_id=7001):
    return {"sku_id": sku_id, "week_end": saturday(week), "units": units}


def reference_alerts(rows):
    stock_by_sku, alerts = defaultdict(Counter), []
    for row in rows:
        if row["units"] is not None:
            stock_by_sku[row["sku_id"]][row["week_end"]] += row["units"] * (
                row["stock_type"] == "H"
            )
    for sku_id, stock_by_week in stock_by_sku.items():
        prev_on_hand, alert = 0, None
        for week_end, on_hand in sorted(stock_by_week.items()):
            if on_hand <= 0 < prev_on_hand:
                alerts.append(
                    alert := {
                        "opened": week_end,
                        "closed": None,
                        "before": prev_on_hand,
                        "empty": 0,
                    }
                )
                alert["sku_id"] = sku_id
            if alert and on_hand <= 0:
                alert["empty"] += 1
            elif alert:
                alert["closed"], alert = week_end, None
            prev_on_hand = on_hand
    return [(1, alert.pop("sku_id"), *alert.values()) for alert in alerts]


def reference_first_sales(receipts, sales):
    received_units = Counter()
    for sku_id, receipt_date, units, _ in {tuple(row.values()) for row in receipts}:
        received_units[sku_id, receipt_date] += max(units or 0, 0)
    for (sku_id, receipt_date), units in (+received_units).items():
        sale_dates = (
            row["tran_date"]
            for row in sales
            if row["sku_id"] == sku_id and row["units"] > 0
        )
        first_sale_date = min(
            (sale_date for sale_date in sale_dates if sale_date >= receipt_date),
            default=None,
        )
        yield 1, sku_id, receipt_date, units, first_sale_date, first_sale_date and (
            first_sale_date - receipt_date
        ).days


def test_late_rows_close_split_and_retract_alerts_for_affected_sku_only(
    spark, land, out
):
    def process_batch(*rows):
        return collect_sorted_rows(
            maintain_stock_out_alerts(land("weekly_stock", rows), out).filter(
                "sku_id = 7001"
            )
        )

    history = (
        count(0, 5),
        count(1, 0),
        count(2, 0),
        count(4, -1),
        count(0, 1, 7002),
        count(1, 0, 7002),
    )
    assert process_batch(*history) == [(1, 7001, saturday(1), None, 5, 3)]
    split_alerts = [
        (1, 7001, saturday(1), saturday(2), 5, 1),
        (1, 7001, saturday(4), saturday(9), 2, 1),
    ]
    assert process_batch(count(2, 1), count(2, 1), count(9, 3)) == split_alerts
    assert process_batch(count(0, -5), count(4, 2)) == []

    rewritten_df = spark.read.parquet(f"{out}/stock_out_alerts/changes").filter(
        "version > 1"
    )
    assert set(collect_sorted_rows(rewritten_df, "sku_id")) == {(7001,)}


@pytest.mark.parametrize(
    "owner, step, after",
    [(BatchLog, "add", True), (UpsertTable, "replace_where", False)],
)
def test_alerts_are_independent_of_arrival_order_and_restarts(
    land, out, owner, step, after
):
    rng = random.Random(step)
    rows = [
        count(rng.randrange(15), rng.choice([None, -2, 0, 0, 1, 3]), rng.randrange(12))
        | {"stock_type": rng.choice("HHHI")}
        for _ in range(300)
    ]
    with stopped_at(owner, step, call=2, after=after):
        maintain_stock_out_alerts(land("weekly_stock", rows[:200], rows[200:220]), out)
    actual_df = maintain_stock_out_alerts(land("weekly_stock", rows[220:]), out)
    assert len(reference_alerts(rows)) > 15
    assert_same_rows(actual_df, reference_alerts(rows))


def test_first_sales_handle_late_receipts_and_late_sales(land, out):
    def process_batch(receipts, sales):
        first_sales_df = maintain_first_sales(
            land("daily_receipts", receipts), land("pos_lines", sales), out
        )
        return collect_sorted_rows(
            first_sales_df, "receipt_date", "received_units", "days_to_sale"
        )

    assert (
        process_batch(
            [],
            [{"tran_date": saturday(2)}, {"tran_date": saturday(0), "tran_type": "R"}],
        )
        == []
    )
    receipts = [{"receipt_date": saturday(week)} for week in (0, 1, 3)]
    assert process_batch(receipts, []) == [
        (saturday(0), 1, 14),
        (saturday(1), 1, 7),
        (saturday(3), 1, None),
    ]
    duplicate_receipt = receipts[0] | {"week_end": None}
    new_receipt = receipts[1] | {"cost_amt": None}
    actual_rows = process_batch(
        [duplicate_receipt, new_receipt], [{"tran_date": saturday(0)}]
    )
    assert actual_rows == [
        (saturday(0), 1, 0),
        (saturday(1), 2, 7),
        (saturday(3), 1, None),
    ]


def test_first_sales_are_independent_of_arrival_order_and_restarts(land, out):
    rng = random.Random(1)

    def make_event(date_col, units):
        return {
            "sku_id": rng.randrange(15),
            date_col: saturday(rng.randrange(9)),
            "units": rng.choice(units),
        }

    receipts = [
        make_event("receipt_date", [None, -1, 2, 3]) | {"cost_amt": None}
        for _ in range(150)
    ]
    sales = [make_event("tran_date", [0, 1]) for _ in range(90)]
    streams = land("daily_receipts", receipts[:10], receipts[10:99]), land(
        "pos_lines", sales[:60]
    )
    with stopped_at(UpsertTable, "replace_where", call=2, after=True):
        maintain_first_sales(*streams, out)
    actual_df = maintain_first_sales(
        land("daily_receipts", receipts[80:]), land("pos_lines", sales[60:]), out
    )
    assert_same_rows(actual_df, list(reference_first_sales(receipts, sales)))
