"""Link 64-bit fingerprints within a small Hamming distance, using an inverted index of positional bytes.

Fingerprints at most ``d`` bits apart match in at least ``8 - d`` of their 8 bytes. Each is indexed by its
(position, byte) keys, the shared keys are counted per pair, and candidate pairs that reach that minimum are
verified by exact Hamming distance.

There are only 2,048 such posting lists, so they are intersected first: a *bucket* (the ``cell`` column) holds
the fingerprints that match in a few leading positions, and indexes only the later ones. A pair is compared in
the bucket of its first shared bytes.

Near-duplicates skew their buckets, and linking within small salted sub-buckets already connects most of a
skewed bucket. Its largest connected component is marked ``settled``: its members need no further comparison
with each other. The bucket is then split into tiles, and only the remaining members are compared against
them, in growing rounds, until they join that component or have been compared with every tile. None of this
changes which fingerprints end up connected.
"""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsmith.llm.arrays import (
    count_unique_rows,
    lengths_to_offsets,
    parent_indices,
    row_sums,
    slice_by_size,
    concat_ranges,
)
from shelfsmith.llm.tasks import repartition_and_group
from shelfsmith.operators.components import connected_components
from shelfsmith.operators.joins import look_up
from shelfsmith.session import get_compute_parallelism
from shelfsmith.sources.workspace import materialize

_FINGERPRINT_BYTES = 8
_USUAL_CELL = 64
# Comparisons grow by this factor each round: one salted sub-bucket, then one tile, then this many tiles, etc.
_ROUND_GROWTH_FACTOR = 16
_ROWS_PER_TASK = 100_000
_MAX_COUNTS_PER_BATCH = 1_000_000


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = 1024
) -> DataFrame:
    """Return edges that connect two ``fingerprint`` values iff a chain of pairs within ``max_distance`` does.

    The input must be deduplicated and materialized. Each task emits a spanning forest of its verified pairs,
    so the edge count of a dense cluster is linear in its size rather than quadratic.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError("only distances from 0 to 7 bits guarantee a shared byte")
    target_key_bytes = math.ceil(
        math.log(max(fingerprints.count(), 1) / _USUAL_CELL, 256)
    )
    leading = min(_FINGERPRINT_BYTES - max_distance - 1, max(1, target_key_bytes))
    members = _assign_buckets(fingerprints, max_distance, leading)
    bucket_sizes = members.groupBy("cell").agg(
        F.ceil(F.count("*") / tile_rows).alias("tiles")
    )
    skewed_buckets = materialize(
        bucket_sizes.filter(F.col("tiles") > 2), "crowded_cells"
    )

    edges = _link_cells(
        _split_skewed_buckets(members, skewed_buckets), max_distance, leading
    )
    tile_limit = 1
    while not skewed_buckets.isEmpty():
        roots = connected_components(edges)
        pending_members = look_up(
            members, skewed_buckets.select("cell"), "cell", ["fingerprint"]
        )
        tiled, unconnected = _tile_unconnected_buckets(
            pending_members, roots, tile_rows, seed=tile_limit
        )
        edges = _link_cells(
            _pair_tiles(tiled, tile_limit), max_distance, leading
        ).union(roots)
        skewed_buckets = unconnected.filter(F.col("tiles") > tile_limit)
        tile_limit = tile_limit * _ROUND_GROWTH_FACTOR
    return edges


def count_shared_bytes(
    fingerprints: np.ndarray,
    cells: np.ndarray,
    first_positions: np.ndarray,
    num_probe_rows: int | None = None,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield bounded batches of same-bucket row pairs that share indexed bytes, with the number shared.

    If ``num_probe_rows`` is given, yield only pairs that include one of the first ``num_probe_rows`` rows.
    """
    entry_counts = _FINGERPRINT_BYTES - first_positions
    row = parent_indices(entry_counts)
    position = concat_ranges(first_positions, entry_counts)
    bucket_ids = np.unique(cells, return_inverse=True)[1]
    keys = (bucket_ids[row] * _FINGERPRINT_BYTES + position) * 256 + (
        fingerprints[row] >> 8 * position & 255
    )
    order = np.argsort(keys, kind="stable")
    postings, sorted_keys = row[order], keys[order]
    # Pair each entry with the later entries in its posting list.
    match_starts = np.empty_like(order)
    match_counts = np.empty_like(order)
    match_starts[order] = np.arange(1, len(order) + 1)
    match_counts[order] = (
        np.searchsorted(sorted_keys, sorted_keys, "right") - match_starts[order]
    )
    offsets = lengths_to_offsets(entry_counts)
    for rows in slice_by_size(
        row_sums(match_counts, entry_counts)[:num_probe_rows], _MAX_COUNTS_PER_BATCH
    ):
        batch = slice(offsets[rows.start], offsets[rows.stop])
        yield count_unique_rows(
            np.repeat(row[batch], match_counts[batch]),
            postings[concat_ranges(match_starts[batch], match_counts[batch])],
        )


def _assign_buckets(
    fingerprints: DataFrame, max_distance: int, leading: int
) -> DataFrame:
    """Assign each fingerprint to one bucket per possible combination of a pair's first shared positions."""
    byte_cols = [
        F.shiftright("fingerprint", 8 * position).bitwiseAND(255)
        for position in range(_FINGERPRINT_BYTES)
    ]
    buckets = [
        F.struct(
            F.xxhash64(
                F.lit(combination_id), *(byte_cols[position] for position in positions)
            ).alias("cell"),
            F.lit(max(positions, default=-1) + 1).alias("first_position"),
        )
        for combination_id, positions in enumerate(
            combinations(range(max_distance + leading), leading)
        )
    ]
    return fingerprints.select("fingerprint", F.inline(F.array(*buckets)))


def _split_skewed_buckets(members: DataFrame, skewed_buckets: DataFrame) -> DataFrame:
    """Salt each skewed bucket into many small sub-buckets. Other buckets are not split."""
    salt = F.pmod(
        F.xxhash64("cell", "fingerprint"), F.col("tiles") * _ROUND_GROWTH_FACTOR
    )
    return look_up(
        members, skewed_buckets, "cell", ["fingerprint"], "left"
    ).withColumns({"cell": F.xxhash64("cell", salt), "settled": F.lit(False)})


def _tile_unconnected_buckets(
    members: DataFrame, roots: DataFrame, tile_rows: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return the members of buckets that are not fully connected, each assigned a ``tile``, and those buckets.

    A bucket's first ``settled_tiles`` tiles hold its largest component (the ``settled`` members), and the
    rest of its ``tiles`` hold the other members.
    """
    labeled = members.join(roots, F.col("fingerprint") == F.col("node"), "left")
    labeled = labeled.select(
        *members.columns, F.coalesce("root", "fingerprint").alias("root")
    )
    labeled = materialize(labeled, "crowds")
    settled_tiles = F.ceil(F.max("count") / tile_rows)
    other_tiles = F.ceil((F.sum("count") - F.max("count")) / tile_rows)
    component_sizes = labeled.groupBy("cell", "root").count()
    buckets = component_sizes.groupBy("cell").agg(
        F.max_by("root", "count").alias("largest"),
        settled_tiles.alias("settled_tiles"),
        (settled_tiles + other_tiles).alias("tiles"),
    )
    tile_offset = F.col("settled_tiles")
    num_tiles = F.col("tiles")
    unconnected = materialize(
        buckets.filter(num_tiles > tile_offset), "unsettled_cells"
    )

    in_largest = F.col("root") == F.col("largest")
    salt = F.xxhash64(F.lit(seed), "cell", "fingerprint")
    tile = F.when(in_largest, F.pmod(salt, tile_offset)).otherwise(
        tile_offset + F.pmod(salt, num_tiles - tile_offset)
    )
    tiled = look_up(labeled, unconnected, "cell", ["fingerprint"])
    return tiled.withColumns({"settled": in_largest, "tile": tile}), unconnected


def _pair_tiles(tiled: DataFrame, tile_limit: int) -> DataFrame:
    """Create a bucket per tile pair in which at least one is below ``tile_limit`` and at most one is ``settled``."""
    tile, other_tile = F.col("tile"), F.col("other")
    first = F.when(F.col("settled"), F.col("settled_tiles")).otherwise(0)
    last = F.when(tile < tile_limit, F.col("tiles")).otherwise(tile_limit) - 1
    return (
        tiled.withColumn(
            "other", F.explode(F.when(first <= last, F.sequence(first, last)))
        )
        .filter(tile != other_tile)
        .withColumn(
            "cell",
            F.xxhash64("cell", F.least(tile, other_tile), F.greatest(tile, other_tile)),
        )
    )


def _link_cells(members: DataFrame, max_distance: int, leading: int) -> DataFrame:
    """Return spanning forests of the matching pairs in each bucket, skipping pairs of two ``settled`` members."""
    min_shared = _FINGERPRINT_BYTES - max_distance - leading
    num_tasks = max(
        get_compute_parallelism(members.sparkSession),
        math.ceil(members.count() / _ROWS_PER_TASK),
    )

    def build_spanning_forest(table: pa.Table) -> pa.Table:
        fingerprints, buckets, first_positions, settled, _ = map(
            np.asarray, table.sort_by("settled").columns
        )
        distinct, node_ids = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(distinct))
        for left, right, num_shared in count_shared_bytes(
            fingerprints, buckets, first_positions, np.count_nonzero(~settled)
        ):
            left = left[num_shared >= min_shared]
            right = right[num_shared >= min_shared]
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            _union_sets(roots, node_ids[left[is_match]], node_ids[right[is_match]])
        has_parent = roots != np.arange(len(roots))
        return pa.table(
            {"one": distinct[has_parent], "other": distinct[roots[has_parent]]}
        )

    task = F.pmod("cell", F.lit(num_tasks)).alias("task")
    assigned = members.select("fingerprint", "cell", "first_position", "settled", task)
    return repartition_and_group(assigned, num_tasks, "task").applyInArrow(
        build_spanning_forest, "one long, other long"
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place, compressing paths so every node points to its set's smallest node."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
