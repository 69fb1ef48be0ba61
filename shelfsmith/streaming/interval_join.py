"""Stream-stream interval join with bounded state that does not drop late rows.

Spark's stream-stream join evicts state behind the watermark and silently drops rows that arrive behind it.
Each micro-batch is therefore first aggregated into a log, which also reduces a hot key to one row per day.
Rows that may be behind the watermark are flagged with ``is_aside``, as are rows dated far ahead of their load
date, which would advance the watermark prematurely.

The streaming join reads the unflagged rows of both logs. A pair involving a flagged row is produced when its
second row arrives, by a fallback batch join that scans only the relevant dates. Both outputs are persisted.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfsmith.functions.calendar import utc_midnight
from shelfsmith.session import get_compute_parallelism, setting
from shelfsmith.sources.batch_log import BatchLog
from shelfsmith.sources.files import exists
from shelfsmith.streaming.loads import catch_up, for_each_load


@dataclass(frozen=True)
class StreamSource:
    """A stream with a ``loaded_at`` column. ``summarize`` aggregates a batch by key and date column ``day``."""

    name: str
    rows: DataFrame
    summarize: Callable[[DataFrame], DataFrame]
    day: str

    @cached_property
    def logged(self) -> StructType:
        """The log schema: the aggregated columns, the batch id ``load`` and the ``is_aside`` flag."""
        return (
            self.summarize(self.rows)
            .withColumns({"load": F.lit(0), "is_aside": F.lit(False)})
            .schema
        )


@dataclass(frozen=True)
class IntervalJoin:
    """Joins each key and date in ``anchors`` to the ``events`` from ``first`` to ``last`` days after it.

    ``lateness_days`` does not affect the result. Higher values retain more state; lower values route more
    rows to the batch join.
    """

    anchors: StreamSource
    events: StreamSource
    keys: Sequence[str]
    first: int
    last: int
    folder: str
    lateness_days: int = 7

    def catch_up(self) -> None:
        """Process all available input. Call again to resume after an interruption."""
        spark = self.anchors.rows.sparkSession
        for source in (self.anchors, self.events):
            for_each_load(
                source.rows,
                f"{self.folder}/checkpoints/{source.name}",
                partial(self._take, source),
            )
        if self.log(self.anchors).batches() and self.log(self.events).batches():
            pairs = self._join(*map(self._follow, (self.anchors, self.events)))
            writer = pairs.writeStream.format("parquet").option(
                "path", f"{self.folder}/pairs"
            )
            # Each partition commits four state stores per batch, so use only a few partitions per core.
            with setting(
                spark, "spark.sql.shuffle.partitions", get_compute_parallelism(spark)
            ):
                catch_up(writer, f"{self.folder}/checkpoints/pairs")

    def log(self, source: StreamSource) -> BatchLog:
        """Return the log of a source's aggregated batches."""
        return BatchLog(
            source.rows.sparkSession, f"{self.folder}/{source.name}", source.logged
        )

    def pairs(self) -> DataFrame:
        """Return one row per logged event and matching anchor date."""
        late_log = self._late_pairs
        path = f"{self.folder}/pairs"
        pairs = late_log.read()
        if exists(late_log.spark, path):
            pairs = pairs.union(
                late_log.spark.read.schema(late_log.schema).parquet(path)
            )
        # Deduplicate: an anchor may be in several batches, and after a restart both sides may emit a pair.
        return pairs.distinct()

    @cached_property
    def _late_pairs(self) -> BatchLog:
        logs = self.log(self.anchors), self.log(self.events)
        empty_dfs = (
            _with_event_time(log.read_batches([]), source)
            for log, source in zip(logs, (self.anchors, self.events))
        )
        return BatchLog(
            logs[0].spark, f"{self.folder}/late_pairs", self._join(*empty_dfs).schema
        )

    def _take(self, source: StreamSource, batch_df: DataFrame, batch_id: str) -> None:
        flagged_df = self.log(source).add(
            batch_id, partial(self._mark, source, batch_df, int(batch_id))
        )
        self._late_pairs.add(
            f"{source.name}_{batch_id}", partial(self._pair_aside, source, flagged_df)
        )

    def _mark(
        self, source: StreamSource, batch_df: DataFrame, batch_id: int
    ) -> DataFrame:
        max_event_date = (
            self.log(source)
            .read()
            .filter("NOT is_aside")
            .agg(F.max(source.day))
            .first()[0]
        )
        loaded_on = batch_df.agg(F.max(F.to_date("loaded_at"))).first()[0]
        days_late = F.datediff(F.lit(max_event_date), source.day)
        days_ahead = F.datediff(source.day, F.lit(loaded_on))
        meta_cols = {
            "load": F.lit(batch_id),
            "is_aside": F.greatest(days_late, days_ahead, F.lit(0))
            > self.lateness_days,
        }
        return (
            source.summarize(batch_df)
            .withColumns(meta_cols)
            .sortWithinPartitions("is_aside", source.day)
        )

    def _pair_aside(self, source: StreamSource, batch_df: DataFrame) -> DataFrame:
        """Batch-join new rows to the other source's log to get the pairs that the streaming join misses."""
        other = self.events if source is self.anchors else self.anchors
        max_offset = max(-self.first, self.last)
        other_df = self.log(other).read()
        pairs = self._late_pairs.read_batches([])
        day = F.unix_date(source.day)
        for is_aside, *bounds in (
            batch_df.groupBy("is_aside")
            .agg(F.min(day) - max_offset, F.max(day) + max_offset)
            .collect()
        ):
            in_range_df = other_df.filter(
                F.col(other.day).between(
                    *map(F.date_from_unix_date, map(F.lit, bounds))
                )
            )
            new_df = _with_event_time(
                batch_df.filter(F.col("is_aside") == is_aside), source
            )
            logged_df = _with_event_time(
                in_range_df if is_aside else in_range_df.filter("is_aside"), other
            )
            pairs = pairs.union(
                self._join(new_df, logged_df)
                if source is self.anchors
                else self._join(logged_df, new_df)
            )
        return pairs

    def _follow(self, source: StreamSource) -> DataFrame:
        # Read whole logged batches, since a partial one could advance the watermark past its remaining rows.
        log = self.log(source)
        stream = (
            log.spark.readStream.schema(log.schema)
            .option("recursiveFileLookup", True)
            .parquet(log.path)
        )
        event_time_df = _with_event_time(stream.filter("NOT is_aside"), source)
        return event_time_df.withWatermark(
            f"{source.day}_time", f"{self.lateness_days + 1} days"
        )

    def _join(self, anchors: DataFrame, events: DataFrame) -> DataFrame:
        anchor_time_col, event_time_col = (
            f"{source.day}_time" for source in (self.anchors, self.events)
        )

        def offset_anchor_time(days: int) -> Column:
            return F.col(anchor_time_col) + F.expr(f"INTERVAL {days} DAYS")

        # The time bounds let Spark evict state. They are padded by a day to allow for daylight saving changes.
        in_time_bounds = F.col(event_time_col).between(
            offset_anchor_time(self.first - 1), offset_anchor_time(self.last + 1)
        )
        in_interval = F.datediff(self.events.day, self.anchors.day).between(
            self.first, self.last
        )
        key_conditions = [
            F.col(f"anchor.{key}") == F.col(f"event.{key}") for key in self.keys
        ]
        anchor_dates = anchors.select(
            *self.keys, self.anchors.day, anchor_time_col
        ).alias("anchor")
        pairs = anchor_dates.join(
            events.drop("is_aside").alias("event"),
            [*key_conditions, in_time_bounds, in_interval],
        )
        return pairs.select(self.anchors.day, "event.*").drop(event_time_col)


def _with_event_time(df: DataFrame, source: StreamSource) -> DataFrame:
    return df.withColumn(f"{source.day}_time", utc_midnight(source.day))
