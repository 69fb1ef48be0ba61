"""Progress tracking for the scoring jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsmith.sources import files

STARTED, FINISHED = "started", "finished"
SCHEMA = "store_id bigint, div_group string, bu_no int, season string, event string, logged_at timestamp"


@dataclass(frozen=True)
class ProgressLog:
    """An append-only table with a timestamped entry whenever a store's scoring starts or finishes."""

    spark: SparkSession
    path: str
    div_group: str
    bu_no: int
    season: str

    def record(self, event: str, stores: DataFrame) -> None:
        """Append an entry for every ``store_id``."""
        fields = {**self._labels(), "event": event}
        entries = stores.select(
            "store_id", *(F.lit(value).alias(name) for name, value in fields.items())
        )
        entries.withColumn("logged_at", F.current_timestamp()).write.mode(
            "append"
        ).parquet(self.path)

    def unfinished(self, stores: DataFrame) -> DataFrame:
        """Return the stores with no ``FINISHED`` entry for this division group, business unit and season."""
        if not files.exists(self.spark, self.path):
            return stores
        finished_entries = self.spark.read.schema(SCHEMA).parquet(self.path)
        for name, value in {**self._labels(), "event": FINISHED}.items():
            finished_entries = finished_entries.filter(F.col(name) == value)
        return stores.join(finished_entries, "store_id", "left_anti")

    def _labels(self) -> dict[str, object]:
        return {"div_group": self.div_group, "bu_no": self.bu_no, "season": self.season}
