"""Approximate nearest neighbour search by inner product, using random-projection forests.

Vectors are hash-partitioned by id so that duplicates and clusters spread evenly across shards, and each shard
builds its own forest. Candidates from the visited leaves are reranked by exact score. The number of leaves a
query must visit depends on the data, so it is calibrated against a brute-force search.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsmith.llm.arrays import from_list_array, lengths_to_offsets
from shelfsmith.llm.forest import Forest, build_forest
from shelfsmith.llm.repeats import transform_duplicates
from shelfsmith.llm.sharded_search import (
    ScoreThresholdFn,
    Matches,
    Shard,
    top_k_matches,
    assign_query_blocks,
    read_shards,
    search_shards,
    shard_to_batch,
    store_blocks,
    store_shards,
)
from shelfsmith.llm.tasks import repartition_and_group
from shelfsmith.sources.workspace import materialize

_SHARD_SCHEMA = (
    "shape array<long>, ids array<long>, copies array<long>, vectors array<double>, "
    "directions array<double>, splits array<double>, members array<int>"
)
_MIN_SHARDS = 4


def build_forests(
    embeddings: DataFrame,
    trees: int = 32,
    leaf_rows: int = 32,
    shard_values: int = 2_000_000,
    seed: int = 0,
) -> DataFrame:
    """Build an index of ``vec_id`` and ``embedding``, stored in shards of about ``shard_values`` values.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero, or contain a null or
    non-finite component. Duplicate ids keep the lexicographically smallest vector. Other columns are ignored.
    Vectors of different dimensions are indexed separately and never match. Empty input produces an empty index.
    """
    vectors_df = transform_duplicates(
        _filter_valid_embeddings(embeddings), ["vec_id"], _deduplicate_vectors
    ).withColumn("dimension", F.size("items"))
    total_values = vectors_df.agg(F.sum(F.col("dimension") + trees)).first()[0] or 0
    num_shards = max(_MIN_SHARDS, math.ceil(total_values / shard_values))

    def build_shard(table: pa.Table) -> pa.Table:
        matrix = (
            table["items"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        )
        forest = build_forest(
            table["vec_id"].to_numpy(), matrix, trees, leaf_rows, seed
        )
        return pa.Table.from_batches([shard_to_batch(forest)])

    sharded_df = vectors_df.withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), F.lit(num_shards))
    )
    forests_df = repartition_and_group(
        sharded_df, num_shards, "shard", "dimension"
    ).applyInArrow(build_shard, _SHARD_SCHEMA)
    return store_shards(forests_df, "forests")


def measure_leaves_needed(
    forests: DataFrame,
    queries: DataFrame,
    k: int,
    sample_size: int = 200,
    exclude_own: bool = True,
) -> np.ndarray:
    """Return the number of leaf visits needed to find each true neighbour of up to ``sample_size`` queries.

    The true ``k`` nearest neighbours are computed by brute force over all shards. The fraction of returned
    values that are at most ``n`` is the recall when searching ``n`` leaves per shard.
    """
    sample_df = (
        _prepare_queries(queries).orderBy(F.xxhash64("query_id")).limit(sample_size)
    )
    query_ids, vectors = _ids_and_vectors(sample_df.toArrow())

    def evaluate_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for forest in map(Forest, read_shards(batches)):
            for query_id, vector in zip(query_ids, vectors):
                if len(vector) == forest.dimension:
                    ids, scores, leaves_needed = forest.audit(
                        vector, query_id if exclude_own else None, k
                    )
                    query_id_column = np.full(len(ids), query_id)
                    matches = {
                        "query_id": query_id_column,
                        "match_id": ids,
                        "score": scores,
                    }
                    yield pa.record_batch({**matches, "needed": leaves_needed})

    matches_df = forests.mapInArrow(
        evaluate_shards, "query_id long, match_id long, score double, needed long"
    )
    return top_k_matches(matches_df, k).toArrow()["needed"].to_numpy()


def nearest_neighbours(
    forests: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    leaves: int | None = None,
    exclude_own: bool = True,
    block_values: int = 2_000_000,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's approximate top ``k`` matches.

    Queries use the same columns, validation and deduplication as the embeddings. The score is the exact inner
    product in double precision, with ties broken by lowest id. ``exclude_own`` skips the vector with the
    query's id. Each query visits ``leaves`` leaves per shard; by default this is calibrated to the target
    ``recall`` using ``measure_leaves_needed``. The result is empty if there are no queries or no vectors.
    Each task loads queries in blocks of about ``block_values`` values.
    """
    prepared_df = materialize(_prepare_queries(queries), "vector_queries")
    if leaves is None:
        leaves_needed = measure_leaves_needed(
            forests, prepared_df.toDF("vec_id", "embedding"), k, exclude_own=exclude_own
        )
        leaves = (
            int(np.quantile(leaves_needed, recall, method="higher"))
            if len(leaves_needed)
            else 1
        )
    if leaves < 1:
        raise ValueError("a search must visit at least one leaf")

    assigned_df, blocks = assign_query_blocks(prepared_df, block_values)
    block_store = store_blocks(assigned_df, "vector_blocks")

    def search_block(
        shard: Shard, block_id: int, get_thresholds: ScoreThresholdFn
    ) -> Matches:
        forest, (query_ids, vectors) = Forest(shard), _ids_and_vectors(
            block_store.read(block_id)
        )
        for query_id, vector, threshold in zip(
            query_ids, vectors, get_thresholds(query_ids)
        ):
            if len(vector) == forest.dimension:
                ids, scores = forest.search(
                    vector, query_id if exclude_own else None, k, leaves
                )
                yield query_id, ids[scores >= threshold], scores[scores >= threshold]

    return search_shards(forests, blocks, search_block, k).withColumnRenamed(
        "match_id", "vec_id"
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    vectors_df = embeddings.select(F.col("vec_id").cast("long"), vector.alias("items"))
    # Spark sorts NaN above infinity, so array_max returns NaN if any component is NaN.
    max_abs = F.greatest(F.abs(F.array_max("items")), F.abs(F.array_min("items")))
    has_no_nulls = F.forall("items", lambda value: value.isNotNull())
    return vectors_df.filter(
        F.col("vec_id").isNotNull()
        & (max_abs > 0)
        & (max_abs < math.inf)
        & has_no_nulls
    )


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.min("items").alias("items"))


def _prepare_queries(queries: DataFrame) -> DataFrame:
    return _deduplicate_vectors(_filter_valid_embeddings(queries)).withColumnRenamed(
        "vec_id", "query_id"
    )


def _ids_and_vectors(queries: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    values, lengths = from_list_array(queries["items"].combine_chunks())
    return queries["query_id"].to_numpy(), np.split(
        values.to_numpy(), lengths_to_offsets(lengths)[1:-1]
    )
