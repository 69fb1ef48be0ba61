import random
from datetime import date, datetime, time, timedelta

import pytest

from shelfsmith.sources.batch_log import BatchLog
from shelfsmith.sources.folded_log import UpsertTable
from shelfsmith.streaming.overdue import maintain_overdue_counts
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.faults import stopped_at

SATURDAY = date(2017, 6, 3)


@pytest.fixture(autouse=True)
def few_state_partitions_far_from_greenwich(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )


def day(number):
    return SATURDAY + timedelta(days=number)


def count(store_id, week, days_late=1, units=1):
    loaded_at = datetime.combine(day(7 * week + days_late), time(2))
    return {
        "store_id": store_id,
        "week_end": day(7 * week),
        "loaded_at": loaded_at,
        "units": units,
    }


def reference_alerts(rows, max_age_days):
    """Yield the expected alerts by checking the age of each store's latest stock count on every day."""
    arrivals = [
        (row["store_id"], row["loaded_at"].date(), row["week_end"])
        for row in rows
        if row["units"]
    ]
    last_load_date = max(loaded_on for _, loaded_on, _ in arrivals)
    for store_id in {row["store_id"] for row in rows}:
        open_alert = None
        for as_of in map(day, range((last_load_date - SATURDAY).days + 1)):
            count_dates = [
                min(week_end, loaded_on)
                for store, loaded_on, week_end in arrivals
                if store == store_id and loaded_on <= as_of
            ]
            if count_dates and (as_of - max(count_dates)).days > max_age_days:
                open_alert = open_alert or (as_of, max(count_dates))
            elif open_alert:
                yield store_id, open_alert[0], as_of, open_alert[1]
                open_alert = None
        if open_alert and open_alert[0] < last_load_date:
            yield store_id, open_alert[0], None, open_alert[1]


def test_alerts_on_overdue_store_without_new_stock_counts(land, out):
    def process_batch(*rows):
        return collect_sorted_rows(
            maintain_overdue_counts(land("weekly_stock", rows), out)
        )

    assert process_batch(count(1, 0), count(2, 0), count(2, 1, days_late=4)) == []
    assert process_batch(count(2, 1, days_late=5), count(1, 1, units=None)) == [
        (1, day(11), None, day(0))
    ]
    stale = count(1, 1, days_late=12)
    fresh = count(1, 3)
    assert process_batch(count(2, 2), count(2, 3), stale, fresh) == [
        (1, day(11), day(22), day(0))
    ]
    assert process_batch(count(1, 1), count(1, 2)) == []


@pytest.mark.parametrize(
    "owner, step, after",
    [(BatchLog, "add", True), (UpsertTable, "replace_where", True)],
)
def test_alerts_are_independent_of_batch_order_and_restarts(
    land, out, owner, step, after
):
    rng = random.Random(step)
    rows = [
        count(store_id, week, rng.choice([-3, 1, 1, 2, 9, 30]))
        for store_id in range(12)
        for week in rng.sample(range(1, 20), rng.randrange(1, 18))
    ]
    rows.sort(
        key=lambda row: row["loaded_at"] + timedelta(days=rng.choice([0, 0, 0, 60]))
    )
    with stopped_at(owner, step, call=2, after=after):
        maintain_overdue_counts(
            land("weekly_stock", rows[:40], [], rows[40:70]), out, max_age_days=8
        )
    actual = maintain_overdue_counts(
        land("weekly_stock", rows[70:]), out, max_age_days=8
    )
    expected_rows = list(reference_alerts(rows, 8))
    assert (
        5
        < sum(closed_on is None for _, _, closed_on, _ in expected_rows)
        < len(expected_rows) - 15
    )
    assert_same_rows(actual, expected_rows)
