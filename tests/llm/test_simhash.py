import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shelfsmith.llm import byte_index, queries
from shelfsmith.llm.byte_index import find_spanning_edges, count_shared_bytes
from shelfsmith.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_ROWS,
    generate_corpus,
    documents,
    reference_words,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import create_df


def reference_simhash(text, shingle_size=4):
    words = reference_words(text)
    shingles = [
        b" ".join(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_hamming_pairs(fingerprints, max_distance):
    bits = np.array(fingerprints, np.uint64)
    return [
        (a, b)
        for a in range(len(bits))
        for b in np.flatnonzero(np.bitwise_count(bits[:a] ^ bits[a]) <= max_distance)
    ]


def find_component_roots(num_nodes, edges):
    parents = list(range(num_nodes))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [find_root(node) for node in range(num_nodes)]


def brute_force_clusters(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    roots = find_component_roots(len(rows), find_hamming_pairs(fingerprints, 4))
    for (doc_id, _), fingerprint, root in zip(rows, fingerprints, roots):
        member_ids = (
            other_id
            for (other_id, _), other_root in zip(rows, roots)
            if other_root == root
        )
        yield doc_id, fingerprint, min(
            (other_id for other_id in member_ids if other_id is not None), default=None
        )


def generate_near_duplicates(seed, count, noise):
    """Generate distinct fingerprints by adding noise to the per-bit SimHash weights of one simulated text."""
    rng = np.random.default_rng(seed)
    bits = rng.standard_normal(64) + noise * rng.standard_normal((20 * count, 64)) > 0
    return np.array(
        list(dict.fromkeys(np.packbits(bits, axis=1).view(np.int64).ravel()))[:count]
    )


def find_linked_component_roots(spark, fingerprints, tile_rows):
    node_ids = {value: index for index, value in enumerate(fingerprints.tolist())}
    edges = collect_sorted_rows(
        find_spanning_edges(
            create_df(spark, "fingerprint bigint", zip(node_ids)), 4, tile_rows
        )
    )
    return find_component_roots(
        len(fingerprints), [(node_ids[src], node_ids[dst]) for src, dst in edges]
    )


def test_counts_shared_later_bytes_for_pairs_within_a_cell():
    fingerprints = np.array(
        [0x0102030405060708, 0x0102030405FFFF08, 0x7F7F7F7F7F060708, 0x0102030405060708]
    )
    (actual,) = count_shared_bytes(
        fingerprints, cells=np.array([9, 9, 9, 5]), first_positions=np.full(4, 1)
    )
    assert list(zip(*actual)) == [(0, 1, 5), (0, 2, 2)]


@pytest.mark.parametrize(
    "distance, strangers, tile_rows",
    [(0, 50, 1024), (4, 300, 16), (4, 17_000, 1024), (7, 300, 64)],
)
def test_connected_components_match_all_pairs_comparison(
    spark, distance, strangers, tile_rows
):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(8)]
    for _ in range(600):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 8)))
        )
    fingerprints = sorted(
        {*fingerprints, *(rng.getrandbits(64) for _ in range(strangers))}
    )
    node_ids = {
        value: index
        for index, value in enumerate(
            np.array(fingerprints, np.uint64).view(np.int64).tolist()
        )
    }
    edges = collect_sorted_rows(
        find_spanning_edges(
            create_df(spark, "fingerprint bigint", zip(node_ids)), distance, tile_rows
        )
    )
    actual = find_component_roots(
        len(fingerprints), [(node_ids[src], node_ids[dst]) for src, dst in edges]
    )
    assert actual == find_component_roots(
        len(fingerprints), find_hamming_pairs(fingerprints, distance)
    )


def test_three_byte_prefix_cells_preserve_connected_components(spark, monkeypatch):
    # Force a cell size that would otherwise be chosen only for millions of fingerprints.
    monkeypatch.setattr(byte_index, "_USUAL_CELL", 1e-4)
    fingerprints = generate_near_duplicates(2, 700, noise=0.35)
    expected = find_component_roots(
        len(fingerprints), find_hamming_pairs(fingerprints.view(np.uint64), 4)
    )
    assert find_linked_component_roots(spark, fingerprints, tile_rows=1024) == expected


def test_sparse_clusters_stay_connected_across_multiple_passes(spark):
    cluster = generate_near_duplicates(1, 700, noise=0.35)
    fingerprints = np.unique([*cluster, *cluster[:300] ^ 0x0F0F << 48])
    expected = find_component_roots(
        len(fingerprints), find_hamming_pairs(fingerprints.view(np.uint64), 4)
    )
    assert 20 < len(set(expected)) < len(fingerprints) - 200
    assert find_linked_component_roots(spark, fingerprints, tile_rows=4) == expected


def test_comparisons_scale_linearly_with_dense_cluster_size(spark, monkeypatch):
    original_link_cells = byte_index._link_cells
    comparison_counts = []

    def link_cells_spy(members_df, *args):
        cells_df = members_df.groupBy("cell").agg(
            (F.count("*") * F.count_if(~F.col("settled"))).alias("pairs")
        )
        comparison_counts[-1] += cells_df.agg(F.sum("pairs")).first()[0] or 0
        return original_link_cells(members_df, *args)

    monkeypatch.setattr(byte_index, "_link_cells", link_cells_spy)
    for count in (1000, 4000):
        comparison_counts.append(0)
        assert (
            find_linked_component_roots(
                spark, generate_near_duplicates(0, count, noise=0.15), tile_rows=64
            )
            == [0] * count
        )
    assert comparison_counts[1] < 6 * comparison_counts[0]


def test_edge_case_and_near_duplicate_clusters_match_brute_force(spark):
    long_text = dict(EDGE_CASE_ROWS)[6]
    rows = [
        *EDGE_CASE_ROWS,
        *generate_corpus(1, 30),
        (20, long_text.upper()[:900] + long_text[900:]),
        (21, f"{long_text} and more"),
    ]
    expected = [
        (doc_id, value - (value >> 63 << 64), min_id)
        for doc_id, value, min_id in brute_force_clusters(rows)
    ]
    assert_same_rows(near_duplicate_groups(documents(spark, rows)), expected)
    deduped_rows = [row for row in rows if row[0] not in (2, 3, 5, 20, 21)]
    assert_same_rows(
        drop_near_duplicates(documents(spark, rows + deduped_rows[-2:])),
        documents(spark, deduped_rows),
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_sample_corpus_clusters_match_brute_force(spark, sample_dir, sample_rows):
    expected = [
        (doc_id, f"{value:016x}", min_id)
        for doc_id, value, min_id in brute_force_clusters(sample_rows)
    ]
    assert_same_rows(queries.simhash_groups(spark, sample_dir), expected)
