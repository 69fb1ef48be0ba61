"""Week-partitioned Parquet tables, updated incrementally by rewriting only the affected partitions."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsmith.sources import files
from shelfsmith.sources.batch_log import validate_batch_name
from shelfsmith.sources.schemas import column_names
from shelfsmith.sources.workspace import temporarily

_TOMBSTONE = "is_tombstone"


@dataclass(frozen=True, eq=False)
class PartitionedTable:
    """A single-writer Parquet table partitioned by a non-null week column.

    Writes use dynamic partition overwrite, which cannot empty a partition. A partition that loses all
    its rows therefore keeps one row flagged ``is_tombstone``, which ``read`` filters out.

    A write that depends on existing rows is first staged in full under ``_staged``, then copied into
    place, then recorded under ``_applied``. If a run is interrupted at any point, the next write
    recovers it first, so no rows are lost or double-counted.
    """

    spark: SparkSession
    path: str
    schema: str
    partition: str = "fiscal_week"

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read all rows, or only the given partitions. The result is empty if the table was never written."""
        selected_partitions = self._stored_partitions()
        if partitions is not None:
            selected_partitions &= set(partitions)
        if not selected_partitions:
            return files.create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(f"{self.schema}, {_TOMBSTONE} boolean").option(
            "basePath", self.path
        )
        df = reader.parquet(*map(self._folder, sorted(selected_partitions)))
        return df.filter(~F.col(_TOMBSTONE)).select(column_names(self.schema))

    def read_existing(self) -> DataFrame:
        """Recover any interrupted write and read all rows. Raise if no upstream job has written the table."""
        if not files.exists(self.spark, self.path):
            raise FileNotFoundError(f"{self.path} has not been written yet")
        self._finish_stopped_change()
        return self.read()

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Collect the distinct partition values in ``df``. The result is bounded by the number of weeks."""
        return df.agg(F.collect_set(self.partition)).first()[0]

    def replace_partitions(self, df: DataFrame, partitions: Collection[int]) -> None:
        """Overwrite ``partitions`` with ``df``, which must not read from this table."""
        self._finish_stopped_change()
        self._overwrite(df, partitions)

    def merge(
        self,
        batch_name: str,
        delta_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge ``delta_df`` into the table, exactly once per ``batch_name``.

        ``merge_fn`` receives the union of ``delta_df`` and the existing rows of the affected partitions,
        and reduces it to one row per key.
        """
        if self.is_applied(batch_name):
            return
        with temporarily(delta_df, "delta") as df:
            affected = self._stored_partitions_of(df)
            stored_df = self.read(affected)
            self._stage_and_publish(
                batch_name,
                merge_fn(stored_df.union(df.select(stored_df.columns))),
                affected,
            )

    def is_applied(self, batch_name: str) -> bool:
        """Recover any interrupted write, then return whether the batch has been applied."""
        self._finish_stopped_change()
        return files.exists(self.spark, self._marker(batch_name))

    def mark_applied(self, batch_name: str) -> None:
        """Record that the batch has been applied."""
        files.touch(self.spark, self._marker(batch_name))

    def _marker(self, batch_name: str) -> str:
        return f"{self.path}/_applied/{validate_batch_name(batch_name)}"

    def _folder(self, partition: int) -> str:
        return f"{self.path}/{self.partition}={partition}"

    def _stored_partitions(self) -> set[int]:
        prefix = f"{self.partition}="
        names = files.list_dir(self.spark, self.path)
        return {
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        }

    def _stored_partitions_of(self, df: DataFrame) -> set[int]:
        existing = self._stored_partitions()
        return existing.intersection(self.partitions_of(df)) if existing else existing

    def _stage_and_publish(
        self, batch_name: str, df: DataFrame, partitions: Collection[int]
    ) -> None:
        staging_dir = files.ProcessTempDir(
            self.spark, f"{self.path}/_staged", batch_name
        )
        df.select(column_names(self.schema)).write.parquet(f"{staging_dir.path}/rows")
        files.write_json(
            self.spark, f"{staging_dir.path}/replaces.json", sorted(partitions)
        )
        self._publish(batch_name, staging_dir.path)
        staging_dir.remove()

    def _finish_stopped_change(self) -> None:
        for name in files.list_dir(self.spark, f"{self.path}/_staged"):
            batch_name = name.partition(".")[0]
            staging_path = f"{self.path}/_staged/{name}"
            is_fully_staged = files.exists(self.spark, f"{staging_path}/replaces.json")
            if is_fully_staged and not files.exists(
                self.spark, self._marker(batch_name)
            ):
                self._publish(batch_name, staging_path)

    def _publish(self, batch_name: str, staging_path: str) -> None:
        staged_df = self.spark.read.schema(self.schema).parquet(f"{staging_path}/rows")
        self._overwrite(
            staged_df, files.read_json(self.spark, f"{staging_path}/replaces.json")
        )
        self.mark_applied(batch_name)

    def _overwrite(self, df: DataFrame, partitions: Collection[int]) -> None:
        paths = {
            value: self._folder(value)
            for value in self._stored_partitions().intersection(partitions)
        }
        old_files = {
            value: files.find_any_file(self.spark, path)
            for value, path in paths.items()
        }
        output_df = df.select(
            *column_names(self.schema), F.lit(False).alias(_TOMBSTONE)
        )
        self._write(output_df.hint("rebalance", self.partition))

        # A partition that still has an old file received no rows, so overwrite it with a tombstone.
        if emptied := [
            value
            for value, file in old_files.items()
            if file and files.exists(self.spark, file)
        ]:
            schema = f"{self.partition} int, {_TOMBSTONE} boolean"
            tombstones_df = self.spark.createDataFrame(
                [(value, True) for value in emptied], schema
            )
            self._write(
                output_df.limit(0).unionByName(tombstones_df, allowMissingColumns=True)
            )

    def _write(self, df: DataFrame) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(self.partition).parquet(self.path)
