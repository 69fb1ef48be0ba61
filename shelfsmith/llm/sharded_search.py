"""Batch top-k search across all shards of an index.

The index is never shuffled. Queries are written in blocks to the shared directory, and each shard's task
streams them from there. They never pass through the driver, and more queries do not mean more Spark jobs.

Each block is searched in rounds whose shard coverage grows fourfold, and each round receives every query's
k-th best score so far. Later shards can therefore prune more, returning about k matches per round in total
instead of k each. Blocks start at different shards, so that all shards have work even in the first round.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shelfsmith.llm.arrays import index_in
from shelfsmith.operators.ranking import top_k
from shelfsmith.session import setting
from shelfsmith.sources.files import ProcessTempDir, create_empty_df, to_uri
from shelfsmith.sources.workspace import (
    IterationCheckpointer,
    materialize,
    get_shared_root,
)

Shard = dict[str, np.ndarray]
# Maps query ids to the minimum score that a match must reach.
ScoreThresholdFn = Callable[[np.ndarray], np.ndarray]
# Tuples of (query id, match ids, scores). The query id is a scalar or an array with one entry per match.
Matches = Iterator[tuple[int | np.ndarray, np.ndarray, np.ndarray]]
# Preprocesses a shard for all the query blocks assigned to it in a round.
PrepareFn = Callable[[Shard, list[int]], Any]
# Runs one block of queries against a prepared shard.
SearchFn = Callable[[Any, int, ScoreThresholdFn], Matches]

_MATCH_SCHEMA = "query_id long, match_id long, score double, block long"
_FIRST_WAVE, _WAVE_GROWTH = 8, 4
# Shards are assigned random positions on a ring of this size.
_RING_SIZE = _WAVE_GROWTH**12


class BlockTable(NamedTuple):
    """A table in the shared directory, partitioned so that a task can read one block at a time."""

    uri: str
    schema: pa.Schema

    def read(self, block: int) -> pa.Table:
        """Read a block, returning an empty table if it has no files."""
        fs, root = FileSystem.from_uri(self.uri)
        entries = fs.get_file_info(
            FileSelector(f"{root}/block={block}", allow_not_found=True)
        )
        paths = [entry.path for entry in entries if entry.extension == "parquet"]
        parts = (
            pq.ParquetFile(path, filesystem=fs).read(use_threads=False)
            for path in paths
        )
        return pa.concat_tables(
            [self.schema.empty_table(), *(part.cast(self.schema) for part in parts)]
        )

    def look_up(self, block: int, keys: np.ndarray, default: float) -> np.ndarray:
        """Look up ``keys`` in one block of a key-value table, using ``default`` for missing keys."""
        block_keys, values = map(np.asarray, self.read(block).columns)
        return np.append(values, default)[index_in(keys, block_keys)]


def store_blocks(df: DataFrame, label: str) -> BlockTable:
    """Write a table partitioned by ``block``, deleted on exit. pyarrow needs access to the shared directory."""
    temp_dir = ProcessTempDir(df.sparkSession, get_shared_root(df.sparkSession), label)
    df.repartition("block").write.partitionBy("block").parquet(temp_dir.path)
    temp_dir.remove_at_exit()
    return BlockTable(
        to_uri(df.sparkSession, temp_dir.path), to_arrow_schema(df.drop("block").schema)
    )


def assign_query_blocks(queries: DataFrame, block_items: int) -> tuple[DataFrame, int]:
    """Hash materialized ``query_id``, ``items`` rows into blocks of about ``block_items`` items.

    Return the queries with a ``block`` column, and the number of blocks.
    """
    num_blocks = math.ceil(
        (queries.agg(F.sum(F.size("items"))).first()[0] or 1) / block_items
    )
    return (
        queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(num_blocks))),
        num_blocks,
    )


def shard_to_batch(shard: Shard) -> pa.RecordBatch:
    """Convert a shard to a single-row batch with one list column per array."""
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, array.size], array.ravel())
            for name, array in shard.items()
        }
    )


def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[Shard]:
    """Yield each stored shard as a dict of arrays."""
    for batch in batches:
        for row in range(len(batch)):
            yield {
                name: batch[name][row].values.to_numpy()
                for name in batch.column_names
                if name != "turn"
            }


def store_shards(df: DataFrame, label: str) -> DataFrame:
    """Add a random ring position (``turn``) and write one file per shard, so readers load one at a time."""
    return materialize(
        df.withColumn("turn", F.floor(F.rand(0) * _RING_SIZE)),
        label,
        maxRecordsPerFile=1,
    )


def top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return each query's ``k`` highest-scoring matches with their ``rank``, breaking ties by lowest id."""
    return top_k(matches, ["query_id"], [F.desc("score"), "match_id"], k, "rank")


def search_shards(
    shards: DataFrame,
    num_blocks: int,
    search: SearchFn,
    k: int,
    prepare: PrepareFn | None = None,
) -> DataFrame:
    """Return the ``query_id``, ``rank``, ``match_id`` and ``score`` of each query's top ``k`` matches.

    ``search`` runs on the executors, once per shard and query block. Work shared across blocks belongs in
    ``prepare``, which runs once per shard and round.
    """
    spark = shards.sparkSession
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    extra_rounds = math.floor(
        math.log(max(shards.count() / _FIRST_WAVE, 1) * 2, _WAVE_GROWTH)
    )
    distances = [
        0,
        *(
            _RING_SIZE // _WAVE_GROWTH**remaining
            for remaining in range(extra_rounds, -1, -1)
        ),
    ]
    checkpointer = IterationCheckpointer("matches")
    top_matches = top_k_matches(create_empty_df(spark, _MATCH_SCHEMA), k)
    for min_distance, max_distance in pairwise(distances):
        kth_scores = top_matches.where(F.col("rank") == k).select(
            "block", "query_id", "score"
        )
        thresholds = store_blocks(kth_scores, "floors") if min_distance else None
        start, stop = (
            _count_blocks_within(distance, num_blocks)
            for distance in (min_distance, max_distance)
        )
        active_shards = shards.where(start < stop).withColumn(
            "guests", F.array(start, stop)
        )
        new_matches = _run_search_round(
            active_shards, num_blocks, search, prepare, thresholds
        )
        # Shards are compute-heavy for their size. Packing by size would leave most cores waiting on stragglers.
        with setting(spark, "spark.sql.files.openCostInBytes", max_partition_bytes):
            top_matches = checkpointer.advance(
                top_k_matches(new_matches.unionByName(top_matches.drop("rank")), k)
            )
    return top_matches.select("query_id", "rank", "match_id", "score")


def _count_blocks_within(distance: int, num_blocks: int) -> Column:
    """Count the evenly spaced blocks from the ring's origin to ``distance`` past a shard, with wraparound."""
    return F.call_function(
        "div", (F.col("turn") + distance) * num_blocks, F.lit(_RING_SIZE)
    )


def _run_search_round(
    shards: DataFrame,
    num_blocks: int,
    search: SearchFn,
    prepare: PrepareFn | None,
    thresholds: BlockTable | None,
) -> DataFrame:
    def search_block(shard: Any, block: int) -> Iterator[pa.RecordBatch]:
        def get_thresholds(query_ids: np.ndarray) -> np.ndarray:
            return (
                thresholds.look_up(block, query_ids, -np.inf)
                if thresholds
                else np.full(len(query_ids), -np.inf)
            )

        if results := list(search(shard, block, get_thresholds)):
            query_ids, match_ids, scores = zip(*results)
            query_col = np.concatenate(
                [
                    np.full(len(ids), query_id)
                    for query_id, ids in zip(query_ids, match_ids)
                ]
            )
            columns = {
                "query_id": query_col,
                "match_id": np.concatenate(match_ids),
                "score": np.concatenate(scores),
            }
            yield pa.record_batch({**columns, "block": np.full(len(query_col), block)})

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in read_shards(batches):
            assigned_blocks = [i % num_blocks for i in range(*shard.pop("guests"))]
            shard = prepare(shard, assigned_blocks) if prepare else shard
            for block in assigned_blocks:
                yield from search_block(shard, block)

    return shards.mapInArrow(search_partition, _MATCH_SCHEMA)
