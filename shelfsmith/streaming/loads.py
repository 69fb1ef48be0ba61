"""Helpers for reading landed files as streams and processing all available input."""

from collections.abc import Callable, Iterator, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelfsmith.sources import schemas
from shelfsmith.sources.batch_log import BatchLog
from shelfsmith.sources.warehouse import Warehouse


def read_loads(
    spark: SparkSession, table_name: str, landing_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a warehouse table's Parquet files from ``landing_dir``, oldest first."""
    reader = spark.readStream.schema(schemas.WAREHOUSE_SCHEMAS[table_name])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).parquet(landing_dir)


def read_log_stream(log: BatchLog) -> DataFrame:
    """Stream a log at roughly one batch per trigger. Requires at least one batch and no incomplete ones."""
    files_per_batch = max(1, len(log.read().inputFiles()) // len(log.batches()))
    reader = log.spark.readStream.schema(log.schema)
    return reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).parquet(log.path)


def replay_history(
    warehouse: Warehouse, table_name: str, landing_dir: str, cutoffs: Sequence[date]
) -> DataFrame:
    """Backfill: land a table's rows in arrival order, split at ``cutoffs``, and stream them batch by batch."""
    *_, stream = replay_in_steps(warehouse, table_name, landing_dir, cutoffs)
    return stream


def replay_in_steps(
    warehouse: Warehouse, table_name: str, landing_dir: str, cutoffs: Sequence[date]
) -> Iterator[DataFrame]:
    """Like ``replay_history``, but yield the stream after each batch is written."""
    log = BatchLog(warehouse.spark, landing_dir, schemas.WAREHOUSE_SCHEMAS[table_name])
    for batch_id, (start, end) in enumerate(pairwise([None, *sorted(cutoffs), None])):
        log.add(str(batch_id), lambda: warehouse.loaded_between(start, end)[table_name])
        yield read_log_stream(log)


def catch_up(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process all input that has arrived since the last run with this checkpoint, then stop."""
    writer.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    ).start().awaitTermination()


def for_each_load(
    stream: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, str], None],
) -> None:
    """Run ``catch_up``, passing ``process_batch`` each micro-batch and an id that is stable across replays."""
    catch_up(
        stream.writeStream.foreachBatch(
            lambda df, batch_id: process_batch(df, str(batch_id))
        ),
        checkpoint_dir,
    )
