import random
from collections import Counter
from datetime import date, datetime, timedelta

from shelfsmith import Warehouse
from shelfsmith.jobs.validation import reconcile_deliveries
from shelfsmith.operators.feeds import (
    detect_late_load_bursts,
    count_late_rows_by_window,
    reconcile,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import table


def day(offset):
    return date(2017, 6, 1) + timedelta(offset)


def make_pos_line(load_day, delay_days, store_id=1, hour=3):
    loaded_at = datetime(2017, 6, 1, hour) + timedelta(load_day)
    return {
        "store_id": store_id,
        "loaded_at": loaded_at,
        "tran_date": day(load_day - delay_days),
    }


def test_row_is_counted_in_every_sliding_window_containing_its_load_date(
    spark, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    rng = random.Random(1)
    row_counts = Counter()
    late_counts = Counter()
    loads = [tuple(map(rng.randrange, (40, 5, 3, 24))) for _ in range(60)]
    for load_day, delay_days, store_id, _ in loads:
        windows = [
            (store_id, day(start), day(start + 2))
            for start in range(load_day - 2, load_day + 1)
        ]
        row_counts.update(windows)
        late_counts.update(windows * (delay_days > 2))
    lines = table(spark, "pos_lines", *(make_pos_line(*load) for load in loads))
    actual = count_late_rows_by_window(lines, "tran_date", days=3)
    assert_same_rows(
        actual,
        [(*window, count, late_counts[window]) for window, count in row_counts.items()],
    )


def test_late_load_bursts_are_detected_against_store_baseline(spark):
    on_time = [make_pos_line(load_day, 1) for load_day in range(200)]
    # Neither day 20 nor day 23 triggers a burst alone, but windows containing both do.
    late = (
        [make_pos_line(20, 9)] * 3
        + [make_pos_line(23, 4)] * 3
        + [make_pos_line(90, 30)] * 7
        + [make_pos_line(150, 9)] * 4
    )
    always_late = [make_pos_line(load_day, 5, store_id=2) for load_day in range(50)]
    windows = count_late_rows_by_window(
        table(spark, "pos_lines", *on_time, *late, *always_late), "tran_date"
    )
    expected_rows = [(1, day(17), day(26), 6, 6 / 13), (1, day(84), day(96), 7, 0.5)]
    assert_same_rows(detect_late_load_bursts(windows), expected_rows)


def test_reconciliation_handles_duplicates_and_nulls(spark, out):
    rng = random.Random(2)
    prices = [
        rng.choices([None, "", "9.99", " 9.99", "N/A", "5"], k=12) + ["1"]
        for _ in range(2)
    ]
    first, second = (
        table(
            spark,
            "price_feed",
            *({"price": price, "loaded_at": datetime(2017, 6, n)} for price in batch)
        )
        for n, batch in enumerate(prices, start=1)
    )
    before, after = map(Counter, prices)
    outcomes = before & after, before - after, after - before
    expected_rows = [
        (price, *(counts[price] for counts in outcomes)) for price in before | after
    ]
    columns = "price", "confirmed", "withdrawn", "added"
    assert_same_rows(reconcile(first, second).select(*columns), expected_rows)

    warehouses = (Warehouse(spark, "", {"price_feed": df}) for df in (first, second))
    written_rows = collect_sorted_rows(
        reconcile_deliveries(*warehouses, "price_feed", out), *columns
    )
    assert (
        set(written_rows)
        == {row for row in expected_rows if any(row[2:])}
        < set(expected_rows)
    )
