"""Stratified sharding: shards with equal row counts that each preserve the corpus's source distribution.

The rows of each source are ranked in a seeded random order. Dividing the rank by the source's size spreads
every source evenly from 0 to 1, so any contiguous range of rows sorted by that fraction has the same source
mix as the corpus. Both rankings are distributed sorts of the keys only, so sources may be of any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsmith.llm.repeats import with_duplicate_index
from shelfsmith.operators.joins import look_up
from shelfsmith.operators.ranking import add_row_numbers
from shelfsmith.sources.workspace import materialize

_PHASES = 1 << 30
_ROW_KEY = ("stratum", "doc_id", "serial")


def assign_shards(
    docs: DataFrame, num_shards: int, stratum_col: str = "source", seed: int = 0
) -> DataFrame:
    """Add a zero-based ``shard`` and a ``slot`` (consecutive from 0 within each shard) to every row.

    Shard sizes differ by at most one row. The assignment depends only on ``doc_id``, ``stratum_col`` and
    ``seed``; texts may be null, duplicated or of any length. Null strata and ids are treated as regular values.
    Any number of rows may share a stratum and id; each gets its own slot, in nondeterministic order. Existing
    ``shard`` and ``slot`` columns are replaced, and empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    # Wrap the stratum in a struct for null-safe equality.
    stratum_key = F.struct(F.col(stratum_col).alias("name")).alias("stratum")
    keyed_df = docs.drop("shard", "slot").select(
        stratum_key, "doc_id", F.struct("*").alias("row")
    )
    keyed_df = with_duplicate_index(keyed_df, ["stratum", "doc_id"])
    keys = keyed_df.select(*_ROW_KEY, F.xxhash64(F.lit(seed), "doc_id").alias("lot"))
    stratum_sizes = materialize(
        keys.groupBy("stratum").agg(F.count("*").alias("size")), "strata"
    )
    total_rows = stratum_sizes.agg(F.sum("size")).first()[0] or 1

    ranked = add_row_numbers(keys, ["stratum"], ["lot", "doc_id", "serial"], "rank")
    # Offset each stratum by its own phase; otherwise all tiny strata would land in the middle shard.
    phase = F.pmod(F.xxhash64(F.lit(seed), "stratum"), F.lit(_PHASES)) / _PHASES
    fractions = look_up(ranked, stratum_sizes, "stratum", ["rank"]).select(
        *_ROW_KEY, ((F.col("rank") - phase) / F.col("size")).alias("fraction")
    )
    interleaved = add_row_numbers(
        materialize(fractions, "fractions"), [], ["fraction", "stratum"], "number"
    )

    position = F.col("number") - 1
    join_key = F.struct(*_ROW_KEY).alias("key")
    shard = _int_div(position * num_shards, total_rows)
    slot = position - _int_div(shard * total_rows + num_shards - 1, num_shards)
    assignments = interleaved.select(
        join_key, shard.cast("int").alias("shard"), slot.alias("slot")
    )
    return (
        keyed_df.select(join_key, "row")
        .join(assignments, "key", "left")
        .select("row.*", "shard", "slot")
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write a new Parquet table partitioned by ``shard``. A shard's files, sorted by name, are in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)


def _int_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
