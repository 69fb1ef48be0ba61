"""Purchase sessionization: when members lapse, when they return, and how many stores they use."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsmith.functions.numeric import to_cents, total
from shelfsmith.functions.sales import is_sale
from shelfsmith.operators.joins import add_up
from shelfsmith.settings import DEFAULTS, Settings

_TRIP_KEYS = ["member_id", "tran_date"]
_SESSION_COLS = [
    "member_id",
    "spell_no",
    "first_date",
    "last_date",
    "days_away",
    "trips",
]


def sessionize_purchases(
    pos_lines: DataFrame, max_gap_days: int = 28, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group each member's purchases into sessions separated by gaps of more than ``max_gap_days``.

    ``days_away`` is the gap before a session (null for the first), and ``trips`` counts its days with purchases.

    Sessions are derived from each member's distinct purchase dates, so there is at most one row per day.
    Purchases are then joined back on member and date, which avoids skew from a card used in every store.
    """
    purchases = pos_lines.filter(
        is_sale(settings.chain) & (F.col("units") > 0) & F.isnotnull("member_id")
    )
    store_visits = add_up(
        purchases.select(*_TRIP_KEYS, "store_id", "units", "net_amt"),
        ["units", "net_amt"],
    )
    return (
        store_visits.join(
            _assign_trip_sessions(
                purchases.select(_TRIP_KEYS).distinct(), max_gap_days
            ),
            _TRIP_KEYS,
        )
        .groupBy(_SESSION_COLS)
        .agg(
            F.count_distinct("store_id").alias("store_count"),
            total("units").alias("units"),
            to_cents(total("net_amt")).alias("net_amt"),
        )
    )


def _assign_trip_sessions(trips: DataFrame, max_gap_days: int) -> DataFrame:
    # timestamp_ntz avoids DST shifts. The extra hour keeps a gap of exactly max_gap_days in the same session.
    session = F.session_window(
        F.col("tran_date").cast("timestamp_ntz"), f"{24 * max_gap_days + 1} hours"
    )
    member_window = Window.partitionBy("member_id").orderBy("first_date")
    return (
        trips.groupBy("member_id", session)
        .agg(F.collect_list("tran_date").alias("days"), F.count("*").alias("trips"))
        .withColumns(
            {"first_date": F.array_min("days"), "last_date": F.array_max("days")}
        )
        .withColumn("spell_no", F.row_number().over(member_window))
        .withColumn(
            "days_away",
            F.datediff("first_date", F.lag("last_date").over(member_window)),
        )
        .select(*_SESSION_COLS, F.explode("days").alias("tran_date"))
    )
