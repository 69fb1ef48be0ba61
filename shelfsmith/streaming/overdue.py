"""Alerts for stores whose stock counts have stopped arriving.

Stock-out alerts, stock cover and sell-through all use a store's latest count, so they cannot detect a store
that stops reporting. As there is no input row to trigger an alert, each store's state has an event-time
timeout on its count's due date. Data from other stores advances the watermark that fires the timeout.

Each batch is reduced to one row per store and day before the stateful operator. The state retains the days on
which a newer count arrived, about one per week, so batches may arrive out of order.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import partial

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfsmith.functions.calendar import SECONDS_PER_DAY, utc_midnight
from shelfsmith.operators.availability import get_latest_count_dates
from shelfsmith.sources.batch_log import BatchLog
from shelfsmith.sources.folded_log import UpsertTable
from shelfsmith.sources.workspace import temporarily
from shelfsmith.streaming.loads import catch_up, for_each_load, read_log_stream

# Pickle this module by value so that executors do not need to import it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ARRIVALS_SCHEMA = "store_id bigint, loaded_on date, count_date date, today date"
OVERDUE_COUNTS_SCHEMA = (
    "store_id bigint, opened_on date, closed_on date, last_count_date date"
)
_DATES = ["opened_on", "closed_on", "last_count_date"]
_DAY_MS = 1000 * SECONDS_PER_DAY


def maintain_overdue_counts(
    stock_stream: DataFrame, out: str, max_age_days: int = 10
) -> DataFrame:
    """Process new input and return each period when a store's latest count was over ``max_age_days`` old.

    ``opened_on`` is the first overdue day, and ``last_count_date`` is the date of the latest count at that
    time. ``closed_on`` is the day a fresh count is loaded, or null until then; a late count that is already
    stale does not close the alert. An alert is emitted once any store has loaded a count on a later day.
    Stores are monitored from their first load. Do not change ``max_age_days`` for an existing checkpoint.
    """
    spark = stock_stream.sparkSession
    arrivals = BatchLog(spark, f"{out}/count_arrivals", ARRIVALS_SCHEMA)
    table = UpsertTable(
        spark, f"{out}/overdue_counts", OVERDUE_COUNTS_SCHEMA, ["store_id"]
    )

    def log_arrivals(batch_df: DataFrame, batch_id: str) -> None:
        # Event time is the latest load date seen so far. It never decreases, so no row is dropped as late.
        new_df = get_latest_count_dates(batch_df)
        today = (
            arrivals.read()
            .select("today")
            .union(new_df.select("loaded_on"))
            .agg(F.max("today"))
            .first()[0]
        )
        arrivals.add(
            batch_id, lambda: new_df.withColumn("today", F.lit(today).cast("date"))
        )

    def upsert_alerts(updates_df: DataFrame, _: int) -> None:
        # Materialize the batch: it is read twice, but the state must be updated only once.
        with temporarily(updates_df, "overdue") as stores:
            alerts = stores.select("store_id", F.explode("alerts").alias("days"))
            date_cols = (
                F.date_from_unix_date(alerts.days[i]).alias(name)
                for i, name in enumerate(_DATES)
            )
            table.replace_where(alerts.select("store_id", *date_cols), stores)

    for_each_load(stock_stream, f"{out}/checkpoints/count_arrivals", log_arrivals)
    if arrivals.batches():
        writer = _track_overdue_alerts(
            read_log_stream(arrivals), max_age_days
        ).writeStream.outputMode("update")
        catch_up(
            writer.foreachBatch(upsert_alerts), f"{out}/checkpoints/overdue_counts"
        )
    return table.read()


def _track_overdue_alerts(arrivals: DataFrame, max_age_days: int) -> DataFrame:
    """Emit all ``alerts`` for each store that has new data or has just timed out. Dates are epoch days."""
    epoch_day_cols = (
        F.unix_date(name).alias(name) for name in ("loaded_on", "count_date", "today")
    )
    event_time_df = arrivals.select(
        "store_id", *epoch_day_cols, utc_midnight("today").alias("time")
    )
    return (
        event_time_df.withWatermark("time", "1 hour")
        .groupBy("store_id")
        .applyInPandasWithState(
            partial(_update_store_state, max_age_days),
            "store_id bigint, alerts array<array<int>>",
            "renewals array<array<int>>",
            "update",
            GroupStateTimeout.EventTimeTimeout,
        )
    )


def _update_store_state(
    max_age: int, key: tuple[int], loads: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    arrivals = list(state.get[0]) if state.exists else []
    today = state.getCurrentWatermarkMs() // _DAY_MS + 1
    for pdf in () if state.hasTimedOut else loads:
        arrivals += pdf[["loaded_on", "count_date"]].to_numpy().tolist()
        today = max([today, *pdf["today"].tolist()])

    renewals = []
    for loaded_on, count_date in sorted(
        arrivals, key=lambda arrival: (arrival[0], -arrival[1])
    ):
        if not renewals or count_date > renewals[-1][1]:
            renewals.append([loaded_on, count_date])
    state.update((renewals,))
    if (due_on := renewals[-1][1] + max_age + 1) >= today:
        state.setTimeoutTimestamp(due_on * _DAY_MS)
    yield pd.DataFrame(
        {"store_id": key, "alerts": [_compute_alerts(renewals, today, max_age)]}
    )


def _compute_alerts(
    renewals: list[list[int]], today: int, max_age: int
) -> list[list[int | None]]:
    alerts = []
    for (loaded_on, count_date), renewed_on in zip(
        renewals, [day for day, _ in renewals[1:]] + [None]
    ):
        opened_on = max(loaded_on, count_date + max_age + 1)
        if alerts and alerts[-1][1] == opened_on:
            alerts[-1][1] = renewed_on
        elif opened_on < (today if renewed_on is None else renewed_on):
            alerts.append([opened_on, renewed_on, count_date])
    return alerts
