"""Store and division filters that define the scope of a run."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scope:
    """Filters on a run's output. Out-of-scope stores are still used as similar stores and donors.

    ``stores`` is either a single ID, which is pushed down to the scans as a filter, or a DataFrame of
    ``store_id``. None means all stores, or all divisions.
    """

    stores: int | DataFrame | None = None
    divisions: tuple[int, ...] | None = None

    @property
    def is_one_store(self) -> bool:
        """Whether the scope is a single store ID, in which case facts are worth filtering before aggregation."""
        return isinstance(self.stores, int)

    def store_ids(self, spark: SparkSession) -> DataFrame | None:
        """Return the in-scope store IDs as a DataFrame, or None for all stores."""
        if self.is_one_store:
            return spark.range(self.stores, self.stores + 1, numPartitions=1).toDF(
                "store_id"
            )
        return self.stores

    def of_stores(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``store_id`` is in scope."""
        if self.stores is None:
            return df
        if isinstance(self.stores, DataFrame):
            return df.join(self.stores, "store_id", "left_semi")
        return df.filter(F.col("store_id") == self.stores)

    def nearby(self, df: DataFrame, similar_stores: DataFrame) -> DataFrame:
        """For a single-store scope, filter to that store and its similar stores; otherwise return all rows."""
        if not self.is_one_store:
            return df
        similar_store_ids = self.of_stores(similar_stores).select("similar_store_id")
        return df.join(
            self.store_ids(df.sparkSession).union(similar_store_ids),
            "store_id",
            "left_semi",
        )

    def of_divisions(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``div_no`` is in scope."""
        return (
            df
            if self.divisions is None
            else df.filter(F.col("div_no").isin(*self.divisions))
        )


WHOLE_CHAIN = Scope()
