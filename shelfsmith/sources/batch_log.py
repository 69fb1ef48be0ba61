"""Append-only Parquet tables with idempotent writes, keyed by batch name."""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfsmith.sources import files


@dataclass(frozen=True)
class BatchLog:
    """A table with one ``batch=<name>`` directory per batch. A batch is visible once its write commits."""

    spark: SparkSession
    path: str
    schema: str | StructType

    def add(self, batch_name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Append ``build()`` unless the batch is already committed, and return the stored batch."""
        return files.read_or_create_table(
            self.spark, f"{self.path}/batch={validate_batch_name(batch_name)}", build
        )

    def batches(self) -> list[str]:
        """Return the names of the committed batches."""
        names = (
            name.removeprefix("batch=")
            for name in files.list_dir(self.spark, self.path)
        )
        return [
            name
            for name in names
            if files.is_complete(self.spark, f"{self.path}/batch={name}")
        ]

    def read(self, without: str | None = None) -> DataFrame:
        """Read all committed batches, optionally excluding the batch named by ``without``."""
        return self.read_batches([name for name in self.batches() if name != without])

    def read_batches(self, batch_names: list[str]) -> DataFrame:
        """Read the given committed batches."""
        paths = [f"{self.path}/batch={name}" for name in batch_names]
        if not paths:
            return files.create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


def validate_batch_name(batch_name: str) -> str:
    """Check that the batch name is safe to use in a path, and return it."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", batch_name):
        raise ValueError(
            f"a batch name has only letters, digits, '_' and '-', unlike {batch_name!r}"
        )
    return batch_name


def validate_no_overlap(
    batch_name: str, existing_batches: Iterable[str], end_included: bool
) -> None:
    """Raise if the interval of a batch named ``<start>_<end>`` overlaps that of a different batch."""
    for other in set(existing_batches) - {batch_name}:
        starts, ends = zip(batch_name.split("_"), other.split("_"))
        if max(starts) < min(ends) or (end_included and max(starts) == min(ends)):
            raise ValueError(
                f"the batch {batch_name} overlaps the batch {other}, whose rows would count twice"
            )
