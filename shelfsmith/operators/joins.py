"""Join patterns that Spark has no single operator for."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsmith.session import get_shuffle_partitions
from shelfsmith.sources.workspace import materialize

NUM_SALT_BUCKETS = 16


def join_as_of(
    events: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Add to each event the ``value_col`` of the latest change with the same keys at or before its ``time_col``.

    Both sides are unioned into one sorted timeline per key and values are forward-filled, which takes one
    shuffle and avoids joining an event to every earlier change. ``changes`` must have one row per key
    and time. Null keys never match. Aggregate events first, so that a timeline is bounded by the
    number of time periods even for a hot key.
    """
    timeline = events.withColumn("_is_event", F.lit(True)).unionByName(
        changes.select(
            *keys, time_col, value_col, F.lit(False).alias("_is_event")
        ).dropna(subset=[*keys, time_col]),
        allowMissingColumns=True,
    )
    fill_window = (
        Window.partitionBy(*keys)
        .orderBy(time_col, "_is_event")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = timeline.withColumn(
        value_col, F.last(value_col, ignorenulls=True).over(fill_window)
    )
    return forward_filled.filter("_is_event").drop("_is_event")


def add_up(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum ``measures``, grouping by all other columns."""
    grain = [column for column in rows.columns if column not in measures]
    return rows.groupBy(grain).agg(
        *(F.sum(measure).alias(measure) for measure in measures)
    )


def can_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def look_up(
    facts: DataFrame,
    master: DataFrame,
    key: str | list[str],
    salt: list[str],
    how: str = "inner",
) -> DataFrame:
    """Join a stream, or facts that cannot be pre-aggregated, to a master table.

    The master table is broadcast if it is small enough. Otherwise it is replicated ``NUM_SALT_BUCKETS`` times and
    the facts are salted by hashing the ``salt`` columns. Adaptive query execution handles any remaining skew.
    """
    if can_broadcast(master):
        return facts.join(F.broadcast(master), key, how)
    salted_facts = facts.withColumn("_copy", _salt_bucket(salt))
    replicated_master = master.withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
    )
    join_keys = [key] if isinstance(key, str) else key
    return salted_facts.join(replicated_master, [*join_keys, "_copy"], how).drop(
        "_copy"
    )


def aggregate_for_lookups(
    facts: DataFrame,
    grain: list[str],
    totals: Sequence[Column],
    key: str,
    salt: list[str],
) -> DataFrame:
    """Aggregate ``totals`` at a ``grain`` that barely reduces the row count and includes ``key`` and ``salt``.

    The result uses the same partitioning as ``look_up``, so lookups on that key and salt do not reshuffle it.
    """
    salt_bucket = _salt_bucket(salt)
    return (
        facts.repartition(key, salt_bucket)
        .groupBy(*grain, salt_bucket.alias("_copy"))
        .agg(*totals)
        .drop("_copy")
    )


def _salt_bucket(salt: list[str]) -> Column:
    return F.pmod(F.hash(*salt), F.lit(NUM_SALT_BUCKETS))


def look_up_in_slices(
    facts: DataFrame, lookup: DataFrame, key: str, salt: str
) -> DataFrame:
    """Left-join facts with hot keys to a lookup table that has one row per key and is too large to replicate.

    The facts are salted by hashing the ``salt`` column, and each lookup row is copied only to the salt buckets
    that contain its key. ``facts`` is read twice, so materialize it first if it is expensive to compute.
    """
    salted_facts = facts.withColumn(
        "_slice",
        F.pmod(F.xxhash64(salt), F.lit(get_shuffle_partitions(facts.sparkSession))),
    )
    salted_lookup = salted_facts.select(key, "_slice").distinct().join(lookup, key)
    return salted_facts.join(salted_lookup, [key, "_slice"], "left").drop("_slice")


def lookup_for_sum(
    facts: DataFrame, master: DataFrame, key: str, measure: str, how: str = "inner"
) -> DataFrame:
    """Join facts to a master table ahead of a downstream sum of ``measure``.

    The master table is broadcast if it is small enough, so the facts are not shuffled. Otherwise the facts are
    pre-aggregated by their other columns, which reduces hot-key skew before the join.
    """
    if can_broadcast(master):
        return facts.join(F.broadcast(master), key, how)
    return add_up(facts, [measure]).join(master, key, how)


def salted_join(
    left: DataFrame, right: DataFrame, keys: list[str], salt: str, fan_out: int = 32
) -> DataFrame:
    """Inner-join on keys that may be skewed on both sides.

    Such a key has small input but huge join output, so adaptive skew handling does not detect it. A key gets
    one salt bucket per ``fan_out`` right rows. Its left rows are assigned to buckets by hashing the ``salt``
    column, and its right rows are replicated to every bucket. ``right`` is read twice, so materialize it first
    if it is expensive to compute.
    """
    target_buckets = F.least(
        F.ceil(F.count("*") / fan_out), F.lit(get_shuffle_partitions(left.sparkSession))
    )
    hot_keys = (
        right.groupBy(keys)
        .agg(target_buckets.alias("_slices"))
        .filter(F.col("_slices") > 1)
    )
    if hot_keys.isEmpty():
        return left.join(right, keys)

    hot_keys = materialize(hot_keys, "hot_keys")
    num_buckets = F.coalesce("_slices", F.lit(1))
    salted_left = left.join(hot_keys, keys, "left").withColumn(
        "_slice", F.pmod(F.xxhash64(salt), num_buckets)
    )
    replicated_right = right.join(hot_keys, keys, "left").withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    # Force a sort-merge join: a broadcast join would not redistribute a hot key's rows across tasks.
    return salted_left.join(replicated_right.hint("merge"), [*keys, "_slice"]).drop(
        "_slice", "_slices"
    )
