"""Append-only, merge-on-read tables whose write cost is proportional to the number of changed rows.

Each change appends one batch and is committed atomically by that batch's completion marker. Existing files
are never rewritten. After a number of batches, the table is compacted into a new base snapshot, and
readers skip all earlier batches. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsmith.sources import files
from shelfsmith.sources.batch_log import BatchLog, validate_batch_name
from shelfsmith.sources.schemas import column_names, parse_column_types

_ALL_KEYS = "all_keys"


class CompactedLog:
    """A batch log merged on read by ``merge_fn``, whose output must be mergeable again with later rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        compact_after: int = 16,
    ) -> None:
        self._schema = schema
        self._fold = merge_fn
        self._compact_after = compact_after
        self._bases = BatchLog(spark, f"{path}/bases", schema)
        self._changes = BatchLog(spark, f"{path}/changes", schema)

    @property
    def version(self) -> int:
        """The sequence number of the latest change batch or base snapshot."""
        return max(
            map(_parse_batch_number, self._bases.batches() + self._changes.batches()),
            default=0,
        )

    def add(self, batch_name: str, df: DataFrame) -> None:
        """Append the pre-merged rows in ``df`` exactly once per ``batch_name``, compacting if needed."""
        if validate_batch_name(batch_name) not in (
            name.partition("_")[2] for name in self._changes.batches()
        ):
            self._changes.add(
                f"{self.version + 1:010d}_{batch_name}", lambda: self._typed(df)
            )
        if len(self._current()[1]) >= self._compact_after:
            self.rebase(self.read())

    def rebase(self, df: DataFrame) -> None:
        """Overwrite the table by writing the pre-merged rows in ``df`` as a new base snapshot."""
        self._bases.add(f"{self.version + 1:010d}", lambda: self._typed(df))

    def read(self) -> DataFrame:
        """Return a snapshot that is unaffected by later writes. It is empty if the table was never written."""
        base_batches, change_batches = self._current()
        df = self._bases.read_batches(base_batches).union(
            self._changes.read_batches(change_batches)
        )
        return (
            self._typed(self._fold(df))
            if len(base_batches + change_batches) > 1
            else df
        )

    def _current(self) -> tuple[list[str], list[str]]:
        base_batches = self._bases.batches()[-1:]
        return base_batches, [
            name
            for name in self._changes.batches()
            if not base_batches or name > base_batches[0]
        ]

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.select(
            *(
                F.col(name).cast(dtype)
                for name, dtype in parse_column_types(self._schema).items()
            )
        )


class UpsertTable:
    """A table backed by a ``CompactedLog``, where an upsert replaces all rows for a key, such as a store."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> None:
        self._spark = spark
        self._path = path
        self._columns = column_names(schema)
        self._keys = list(keys)
        self._log = CompactedLog(
            spark, path, f"{schema}, version bigint, is_erasure boolean", self._latest
        )

    def read(self) -> DataFrame:
        """Return all current rows, or an empty DataFrame if the table was never written."""
        return self._log.read().filter(~F.col("is_erasure")).select(self._columns)

    def read_existing(self) -> DataFrame:
        """Return all current rows, raising ``FileNotFoundError`` if no upstream job has written the table."""
        if not files.exists(self._spark, self._path):
            raise FileNotFoundError(f"{self._path} has not been written yet")
        return self.read()

    def covered_keys(self) -> DataFrame | None:
        """Return the keys written so far, including those without rows, or None if all keys are covered."""
        if files.exists(self._spark, f"{self._path}/{_ALL_KEYS}"):
            return None
        return self._log.read().filter("is_erasure").select(self._keys)

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._log.rebase(self._stamped(df, is_erasure=False))
        files.touch(self._spark, f"{self._path}/{_ALL_KEYS}")

    def replace_where(self, df: DataFrame, keys_df: DataFrame) -> None:
        """Replace all rows for the keys in ``keys_df``, which must include every key in ``df``.

        Keys in ``keys_df`` that have no rows in ``df`` are deleted.
        """
        tombstones_df = self._stamped(keys_df.select(self._keys), is_erasure=True)
        changes_df = self._stamped(df, is_erasure=False).unionByName(
            tombstones_df, allowMissingColumns=True
        )
        self._log.add(uuid.uuid4().hex, changes_df)

    def _stamped(self, df: DataFrame, is_erasure: bool) -> DataFrame:
        return df.withColumns(
            {"version": F.lit(self._log.version + 1), "is_erasure": F.lit(is_erasure)}
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        latest_tombstones_df = (
            df.filter("is_erasure")
            .groupBy(self._keys)
            .agg(F.max("version").alias("erased"))
        )
        joined_df = df.join(latest_tombstones_df, self._keys, "left")
        return joined_df.filter(
            F.col("erased").isNull() | (F.col("version") >= F.col("erased"))
        )


def _parse_batch_number(name: str) -> int:
    return int(name.partition("_")[0])
