import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from shelfsmith.operators import nearest_sets, similar_sets, store_similarity
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.tables import create_df, table


def random_sets(seed, num_sets):
    """Generate sets with skewed item frequencies, including many duplicates and near-duplicates."""
    rng, sets = random.Random(seed), {}
    for set_id in rng.sample(range(10 * num_sets), num_sets):
        new_set = set(
            rng.choices(
                range(80),
                [1 / (1 + item) for item in range(80)],
                k=rng.choice([2, 5, 9, 30]),
            )
        )
        base_sets = list(sets.values())[:6] or [new_set]
        sets[set_id] = rng.choice(
            [
                new_set,
                new_set,
                new_set,
                base_sets[0],
                rng.choice(base_sets) | {rng.randrange(80)},
            ]
        )
    return sets


def create_sets_df(spark, sets):
    return create_df(
        spark,
        "set_id bigint, item bigint",
        [(set_id, item) for set_id, items in sets.items() for item in items],
    )


@pytest.mark.parametrize("threshold", [0.6, 1.0])
def test_similar_pairs_match_brute_force(spark, threshold):
    sets = random_sets(1, 150)
    expected_rows = [
        (a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]))
        for (a, b), similarity in brute_force.pairwise_jaccard(sets).items()
        if a < b and similarity >= threshold
    ]
    assert_same_rows(
        similar_sets.find_similar_pairs(create_sets_df(spark, sets), threshold),
        expected_rows,
    )


def brute_force_nearest(sets, threshold, k):
    ranks, neighbours = Counter(), []
    for (a, b), similarity in sorted(
        brute_force.pairwise_jaccard(sets).items(), key=lambda pair: (-pair[1], pair[0])
    ):
        if similarity >= threshold and ranks[a] < k:
            ranks[a] += 1
            neighbours.append((a, b, similarity, ranks[a]))
    return neighbours


@pytest.mark.parametrize(
    "threshold, min_size, crowd, array_items",
    [(0.25, 3, 4, 128), (0.25, 1, 20, 12), (0.4, 1, 1, 128)],
)
def test_nearest_sets_match_brute_force(spark, threshold, min_size, crowd, array_items):
    sets, k = random_sets(2, 300), 3
    actual_df = nearest_sets.find_nearest_sets(
        create_sets_df(spark, sets), threshold, k, min_size, crowd, array_items
    )
    eligible_sets = {
        set_id: items for set_id, items in sets.items() if len(items) >= min_size
    }
    assert_same_rows(actual_df, brute_force_nearest(eligible_sets, threshold, k))


def test_nearest_sets_are_exact_across_set_sizes(spark):
    rng = random.Random(5)
    sizes = [32, 64, 65, 127, 128, 129, 255, 256, 257, 600, 1024] * 4
    sets = {
        set_id: set(rng.sample(range(size * 3 // 2), size))
        for set_id, size in enumerate(sizes)
    }
    sets |= {
        100: set(range(2000, 2064)),
        101: set(range(2000, 2256)),
        **dict.fromkeys(range(110, 120), sets[9]),
    }
    assert_same_rows(
        nearest_sets.find_nearest_sets(create_sets_df(spark, sets), 0.25, 3),
        brute_force_nearest(sets, 0.25, 3),
    )


def test_candidate_pairs_scale_linearly_when_all_members_share_products(spark):
    def count_candidate_pairs(num_members):
        sets = {set_id: {-1, -2, -3, set_id} for set_id in range(num_members)}
        items_df = create_sets_df(spark, sets).withColumn("size", F.lit(4))
        return nearest_sets.generate_candidate_pairs(
            items_df, threshold=0.25, k=10, crowd=256, array_items=128
        ).count()

    assert count_candidate_pairs(2000) < min(2.1 * count_candidate_pairs(1000), 100_000)


def test_counting_high_fanout_members_separately_preserves_ranking(spark):
    rng = random.Random(3)
    pairs = [(store, member) for store in range(30) for member in range(60)]
    lookalikes, shoppers = (
        [p for p in pairs if rng.random() < (0.7 if p[1] < 3 else 0.03)]
        for _ in range(2)
    )
    counts = Counter(
        (a, b)
        for a, member in lookalikes
        for b, shopper in shoppers
        if member == shopper and a != b
    )
    ranks, expected_rows = Counter(), []
    for (a, b), count in sorted(counts.items(), key=lambda pair: (-pair[1], pair[0])):
        if ranks[a] < 4:
            ranks[a] += 1
            expected_rows.append((a, b, count, ranks[a], False))

    actual_df = store_similarity.rank_stores_by_lookalikes(
        table(
            spark,
            "similar_members",
            *((store, 0, member, 0.5) for store, member in lookalikes * 2),
        ),
        table(
            spark,
            "store_members",
            *((store, member, None) for store, member in shoppers),
        ),
        table(spark, "similar_stores"),
        k=4,
        roaming=8,
    )
    assert_same_rows(actual_df, expected_rows)


def test_store_clusters_are_connected_components_of_mutual_edges(spark):
    chain = random.Random(4).sample(range(100, 400), 120)
    mutual_edges = [
        *pairwise(chain),
        *((50, leaf) for leaf in range(10, 30)),
        (1, 9300),
        (9300, 2),
        (1, 777),
        (777, 2),
    ]
    edges = [
        *mutual_edges,
        *(edge[::-1] for edge in mutual_edges),
        (1, 1),
        (1, 2),
        (1, 2),
        (50, chain[0]),
    ]
    clusters = [chain, [50, *range(10, 30)], [1], [2], [3], [9300]]

    stores_df = table(
        spark, "stores", *((store, None) for cluster in clusters for store in cluster)
    )
    actual_df = store_similarity.cluster_stores(
        stores_df, table(spark, "similar_stores", *((*edge, None) for edge in edges))
    )
    assert_same_rows(
        actual_df,
        [
            (store, min(cluster), len(cluster))
            for cluster in clusters
            for store in cluster
        ],
    )
