"""Helpers for duplicate ids. Duplicates are usually rare, but a null or default id can dominate a table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsmith.sources.workspace import materialize


def transform_duplicates(
    df: DataFrame, key: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to rows with a duplicate ``key`` and pass the other rows through unchanged.

    Only key hashes are counted, so an expensive ``transform`` runs on just the duplicates. It must preserve
    the schema and be safe for unique rows, since hashes can collide. Null is treated as a regular key.
    """
    key_hash = F.xxhash64(*key)
    counts = df.select(key_hash.alias("digest")).groupBy("digest").count()
    dup_hashes = materialize(
        counts.filter(F.col("count") > 1).select("digest"), "repeated_keys"
    )
    if dup_hashes.isEmpty():
        return df
    unique, duplicates = (
        df.join(dup_hashes, key_hash == dup_hashes["digest"], how)
        for how in ("anti", "semi")
    )
    return unique.union(transform(duplicates))


def with_duplicate_index(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add a ``serial`` column that is unique within each ``key`` and 0 for rows without duplicates.

    Duplicates are materialized with their serials so that the values are stable across task retries.
    """

    def assign_serials(duplicates: DataFrame) -> DataFrame:
        return materialize(
            duplicates.withColumn("serial", F.monotonically_increasing_id()), "repeats"
        )

    return transform_duplicates(
        df.withColumn("serial", F.lit(0).cast("long")), key, assign_serials
    )
