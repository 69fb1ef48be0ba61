"""The chain's source tables, read with declared schemas."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsmith.settings import Season
from shelfsmith.sources import schemas


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a source table or has a different type."""


@dataclass(frozen=True)
class Warehouse:
    """A directory with one Parquet file or subdirectory ``<table>.parquet`` per source table.

    ``warehouse["pos_lines"]`` reads a table. ``overrides`` supplies tables stored elsewhere, for
    instance in a catalog.
    """

    spark: SparkSession
    folder: str
    overrides: Mapping[str, DataFrame] = field(default_factory=dict)
    loaded_from: date | None = None
    loaded_before: date | None = None

    def __getitem__(self, name: str) -> DataFrame:
        schema = schemas.WAREHOUSE_SCHEMAS[name]
        if name in self.overrides:
            df = self.overrides[name].select(schemas.column_names(schema))
        else:
            df = self.spark.read.schema(schema).parquet(self._path(name))
        if "loaded_at" in schemas.column_names(schema):
            if self.loaded_from:
                df = df.filter(F.col("loaded_at") >= F.lit(self.loaded_from))
            if self.loaded_before:
                df = df.filter(F.col("loaded_at") < F.lit(self.loaded_before))
        return df

    def of_season(self, name: str, season: Season) -> DataFrame:
        """Read one of the ``LOOK_ALIKE_TABLES`` for the given season."""
        if not season.look_alikes:
            return self[name]
        return (
            self[f"season_{name}"]
            .filter(F.col("season") == season.look_alikes)
            .drop("season")
        )

    def loaded_between(self, start: date | None, end: date | None) -> "Warehouse":
        """Return a copy that filters fact tables to ``start <= loaded_at < end``; dimensions are unfiltered."""
        return replace(self, loaded_from=start, loaded_before=end)

    def check_schema(self, name: str) -> None:
        """Raise if a declared column is missing or has the wrong type.

        A plain read would silently fill missing columns with nulls.
        """
        source_df = (
            self.overrides[name]
            if name in self.overrides
            else self.spark.read.parquet(self._path(name))
        )
        actual_types = dict(source_df.dtypes)
        mismatches = [
            f"{column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
            for column, expected_type in schemas.parse_column_types(
                schemas.WAREHOUSE_SCHEMAS[name]
            ).items()
            if actual_types.get(column) != expected_type
        ]
        if mismatches:
            raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)}")

    def sql(self, text: str, **parameters: object) -> DataFrame:
        """Run a Spark SQL query in which ``{table}`` is a source table and ``:name`` is a bound parameter."""
        tables = {
            name: self[name]
            for name in schemas.WAREHOUSE_SCHEMAS
            if f"{{{name}}}" in text
        }
        return self.spark.sql(text, args=parameters, **tables)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
