"""Source feed monitoring: detect bursts of late-arriving rows and reconcile resent loads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsmith.functions.keys import STORE_SKU_KEY

_COUNT_COLS = ("row_count", "late_count")


def count_late_rows_by_window(
    df: DataFrame, date_col: str, days: int = 7, grace_days: int = 2
) -> DataFrame:
    """Compute ``row_count`` and ``late_count`` per store and non-empty sliding window of ``days`` days.

    Windows slide by one day, so they overlap. A row is late if it was loaded more than ``grace_days``
    after its date in ``date_col``. Rows are pre-aggregated by day, so only the daily counts are replicated
    across windows.
    """
    is_late = F.datediff("loaded_at", date_col) > grace_days
    daily = df.groupBy("store_id", F.window("loaded_at", "1 day").alias("day"))
    daily = daily.agg(
        F.count("*").alias("row_count"), F.count_if(is_late).alias("late_count")
    )
    by_window = daily.groupBy(
        "store_id", F.window("day.start", f"{days} days", "1 day").alias("span")
    )
    first_day = F.col("span.start").cast("date")
    return by_window.agg(*(F.sum(name).alias(name) for name in _COUNT_COLS)).select(
        "store_id",
        first_day.alias("first_day"),
        F.date_add(first_day, days - 1).alias("last_day"),
        *_COUNT_COLS,
    )


def detect_late_load_bursts(
    window_counts: DataFrame, min_late: int = 5, min_ratio: float = 3
) -> DataFrame:
    """Find periods with an unusually high late-row rate per store, from ``count_late_rows_by_window``.

    A window is anomalous if it has at least ``min_late`` late rows and at least ``min_ratio`` times the store's
    overall late rate. Overlapping or adjacent anomalous windows are merged into one burst, reported with
    their maximum late count and late share.
    """
    store_window = Window.partitionBy("store_id")
    ordered_window = store_window.orderBy("first_day")
    # Every row falls in the same number of windows, so the ratio of these sums is the store's overall late rate.
    total_rows, total_late = (
        F.sum(name).over(store_window).cast("double") for name in _COUNT_COLS
    )
    is_unusual = F.col("late_count") * total_rows >= min_ratio * total_late * F.col(
        "row_count"
    )
    starts_new_burst = (
        F.datediff("first_day", F.lag("last_day").over(ordered_window)) > 1
    )
    return (
        window_counts.withColumn("is_unusual", is_unusual)
        .filter(F.col("is_unusual") & (F.col("late_count") >= min_late))
        .withColumn("is_apart", starts_new_burst)
        .withColumn("burst", F.count_if("is_apart").over(ordered_window))
        .groupBy("store_id", "burst")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.max("late_count").alias("peak_late_count"),
            F.max(F.col("late_count") / F.col("row_count")).alias("peak_late_share"),
        )
        .drop("burst")
    )


def reconcile(first_load: DataFrame, second_load: DataFrame) -> DataFrame:
    """Compare two loads of a table as multisets, ignoring ``loaded_at`` and treating nulls as equal.

    For each distinct row, count the occurrences ``confirmed`` by both loads and those ``withdrawn`` or ``added``
    by the second. This is equivalent to ``intersectAll`` and two ``exceptAll`` calls, but takes one shuffle.
    """
    compare_cols = first_load.drop("loaded_at").columns
    tagged_loads = [
        df.select(*compare_cols, F.lit(side).alias("_side"))
        for side, df in enumerate((first_load, second_load))
    ]
    first_count, second_count = (
        F.count_if(F.col("_side") == side) for side in range(2)
    )
    common_count = F.least(first_count, second_count)
    agg_exprs = (
        common_count.alias("confirmed"),
        (first_count - common_count).alias("withdrawn"),
        (second_count - common_count).alias("added"),
    )
    return tagged_loads[0].union(tagged_loads[1]).groupBy(compare_cols).agg(*agg_exprs)


def reconcile_resent(daily_receipts: DataFrame) -> DataFrame:
    """Reconcile the first and latest loads of each store, SKU and receipt date that was loaded more than once."""
    receipt_keys = [*STORE_SKU_KEY, "receipt_date"]
    load_times = F.min("loaded_at").alias("first"), F.max("loaded_at").alias("latest")
    resent = (
        daily_receipts.groupBy(receipt_keys)
        .agg(*load_times)
        .filter(F.col("first") < F.col("latest"))
    )
    resent_receipts = daily_receipts.join(resent, receipt_keys)
    loads = (
        resent_receipts.filter(F.col("loaded_at") == F.col(name))
        for name in ("first", "latest")
    )
    return reconcile(*(load.select(daily_receipts.columns) for load in loads))
