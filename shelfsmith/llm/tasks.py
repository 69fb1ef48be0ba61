"""Utilities for batching text and broadcasting models to Python workers."""

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from shelfsmith.llm.arrays import lengths_to_offsets, run_starts
from shelfsmith.session import get_shuffle_partitions

MB = 1 << 20
# Importing numpy and pyarrow alone creates more objects than this.
_GC_FREEZE_THRESHOLD = 10_000


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = 8 * MB
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into even chunks of about ``chunk_bytes`` of text to bound task memory."""
    for batch in filter(len, batches):
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy() + 1)
        chunk_ids = offsets[:-1] * math.ceil(offsets[-1] / chunk_bytes) // offsets[-1]
        for start, stop in pairwise([*run_starts(chunk_ids), len(batch)]):
            yield batch[start:stop]
            # Arrow and numpy use separate allocators, so Arrow's pooled memory would add to numpy's peak.
            pa.default_memory_pool().release_unused()


def freeze_worker_gc() -> None:
    """Freeze existing objects so that garbage collection skips the worker's imported libraries.

    A Python worker runs GC after every task, and scanning those objects often takes longer than a short
    task. Only the first call in a worker has an effect.
    """
    if gc.get_freeze_count() < _GC_FREEZE_THRESHOLD:
        gc.freeze()


def map_text(
    func: Callable[[pa.Array], pa.Array], return_type: str, chunk_bytes: int = 2 * MB
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, about ``chunk_bytes`` of whole texts at a time."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunks(
            (pa.record_batch({"text": texts}) for texts in batches), chunk_bytes
        ):
            yield func(chunk["text"])

    # Mark the UDF nondeterministic so the optimizer does not inline it into every expression that uses it.
    return F.arrow_udf(apply, return_type).asNondeterministic()(text_or_empty())


def repartition_and_group(df: DataFrame, num_groups: int, *keys: str) -> GroupedData:
    """Repartition and group by ``keys`` so Spark does not coalesce small, compute-heavy data into few tasks."""
    return df.repartition(
        min(num_groups, get_shuffle_partitions(df.sparkSession)), *keys
    ).groupBy(*keys)


class _PickleByValue:
    """Wrapper that uses cloudpickle to serialize a value together with its class definitions."""

    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size. Each Python worker caches its copy across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
