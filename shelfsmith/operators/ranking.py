"""Skew-tolerant ranking within groups.

A plain window function processes each group in a single task. These operators return the same results
but still scale when one group holds a large share of all rows.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsmith.session import get_shuffle_partitions
from shelfsmith.sources.workspace import materialize

Ordering = Sequence[str | Column]
# Maximum number of salt buckets whose top rows are merged in one task.
_FAN_IN = 256


def top_k(
    df: DataFrame, group_by: Sequence[str], order_by: Ordering, k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in ``rank_col``.

    For a small ``k``, Spark's window group limit prunes each input partition before the shuffle.
    Above that optimization's threshold, groups are salted, pruned per bucket and merged by tree reduction.
    """
    spark = df.sparkSession

    def keep_top_rows(candidates: DataFrame, keys: Ordering) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return candidates.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)

    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = F.xxhash64(*df.columns)
        num_buckets = get_shuffle_partitions(spark)
        while num_buckets > 1:
            df = keep_top_rows(df, [*group_by, F.pmod(salt, F.lit(num_buckets))])
            num_buckets = math.ceil(num_buckets / _FAN_IN)
    return keep_top_rows(df, group_by)


def add_row_numbers(
    df: DataFrame, group_by: Sequence[str], order_by: Ordering, output_col: str
) -> DataFrame:
    """Add 1-based row numbers within each group, using a distributed sort instead of one task per group.

    Rows are range-partitioned, so a large group spans many partitions. A row's number is its position
    in its partition plus the group's row count in earlier partitions. The sorted rows are materialized to keep
    counts and positions consistent across task retries. ``order_by`` must be a total order. Sampling the
    partition bounds scans ``df`` an extra time, so materialize an expensive input first.
    """
    sort_cols = [*group_by, *order_by]
    sorted_df = materialize(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        ),
        "sorted",
    )
    cumulative_count = F.sum("_size").over(
        Window.partitionBy(*group_by).orderBy("_slice")
    )
    # Wrapping the keys in a struct makes the join null-safe.
    join_key = F.struct(*group_by, "_slice").alias("_part")
    offsets = (
        sorted_df.groupBy(*group_by, "_slice")
        .agg(F.count("*").alias("_size"), F.max("_position").alias("_last"))
        .select(join_key, (cumulative_count - F.col("_last")).alias("_shift"))
    )
    with_offsets = sorted_df.select("*", join_key).join(offsets, "_part")
    return with_offsets.select(
        *df.columns, (F.col("_position") + F.col("_shift")).alias(output_col)
    )


def compute_exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute linearly interpolated quantiles per group, ignoring null values and groups with null keys.

    ``quantiles`` maps output columns to probabilities; ``value_count`` is the number of non-null values.
    Avoids Spark's ``percentile``, which holds all distinct values of a group in one task's memory.
    """
    values = materialize(
        df.select(*group_by, value_col).filter(F.col(value_col).isNotNull()), "values"
    )
    ranked = add_row_numbers(values, group_by, [value_col], "_number")
    counts = ranked.groupBy(*group_by).agg(F.count("*").alias("value_count"))

    def interpolate_quantile(probability: float) -> Column:
        position = 1 + probability * (F.col("value_count") - 1)
        weight = 1 - F.abs(F.col("_number") - position)
        return F.sum(F.when(weight > 0, weight * F.col(value_col)))

    return (
        ranked.join(counts, list(group_by))
        .groupBy(*group_by, "value_count")
        .agg(
            *(
                interpolate_quantile(probability).alias(name)
                for name, probability in quantiles.items()
            )
        )
    )
