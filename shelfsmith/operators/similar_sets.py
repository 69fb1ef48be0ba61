"""Jaccard similarity joins for sets of any size.

Sets are represented as distinct ``(set_id, item)`` rows throughout, so no task holds a whole set in memory.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsmith.operators.joins import salted_join
from shelfsmith.session import get_compute_parallelism
from shelfsmith.sources.workspace import materialize

PAIR_COLS = ["set_id", "other_id", "size", "other_size"]
SIGNATURE_COLS = ["size", "digest1", "digest2"]
OTHER_ALIASES = {"set_id": "other_id", "size": "other_size"}
# Probability of missing a pair exactly at the threshold. It drops quickly for more similar pairs.
MAX_FALSE_NEGATIVE_RATE = 1e-4
# Bands are as selective as possible while a pair at the threshold still collides in a band with this probability.
_BAND_COLLISION_PROBABILITY = 0.06
_MAX_BAND_HASHES = 8
_ITEMS_PER_PART = 10_000


def jaccard_similarity() -> Column:
    """Compute the Jaccard similarity from ``size``, ``other_size`` and ``shared``; null for two empty sets."""
    return F.try_divide("shared", F.col("size") + F.col("other_size") - F.col("shared"))


def compute_set_sizes(items: DataFrame) -> DataFrame:
    """Return the ``size`` of each set."""
    return items.groupBy("set_id").agg(F.count("*").alias("size"))


def compute_set_signatures(items: DataFrame) -> DataFrame:
    """Compute each set's ``SIGNATURE_COLS``: its size and a 128-bit digest, used to detect identical sets."""
    digests = [
        F.bit_xor(F.xxhash64(F.lit(seed), "item")).alias(f"digest{seed}")
        for seed in (1, 2)
    ]
    return items.groupBy("set_id").agg(F.count("*").alias("size"), *digests)


def count_shared_items(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``shared``, the exact intersection size, to distinct pairs with the columns in ``PAIR_COLS``.

    Items of the smaller set are looked up in the larger, so a very large set in many pairs stays cheap.
    """
    first_is_smaller = F.col("size") <= F.col("other_size")
    ids_by_size = {
        "smaller": F.when(first_is_smaller, F.col("set_id")).otherwise(
            F.col("other_id")
        ),
        "larger": F.when(first_is_smaller, F.col("other_id")).otherwise(
            F.col("set_id")
        ),
    }
    item_lookup = items.select(
        F.col("set_id").alias("larger"), "item", F.lit(True).alias("found")
    )
    return (
        pairs.withColumns(ids_by_size)
        .join(items.withColumnRenamed("set_id", "smaller"), "smaller", "left")
        .join(item_lookup, ["larger", "item"], "left")
        .groupBy(PAIR_COLS)
        .agg(F.count("found").alias("shared"))
    )


def find_similar_pairs(items: DataFrame, threshold: float) -> DataFrame:
    """Find pairs with a similarity of at least ``threshold``, lower ID first, with their exact ``shared`` count.

    Candidates come from MinHash LSH, so false negatives are possible (``MAX_FALSE_NEGATIVE_RATE``) but false
    positives are not. Identical sets are deduplicated before the search.
    """
    signatures = compute_set_signatures(items)
    canonical_ids = signatures.groupBy(SIGNATURE_COLS).agg(
        F.min("set_id").alias("original")
    )
    canonical_mapping = materialize(
        signatures.join(canonical_ids, SIGNATURE_COLS).select(
            "set_id", "size", "original"
        ),
        "copies",
    )
    canonical_sets = canonical_mapping.filter(
        F.col("set_id") == F.col("original")
    ).drop("original")

    buckets = materialize(
        _build_lsh_buckets(items.join(canonical_sets, "set_id"), threshold), "bands"
    )
    is_ordered = F.array("size", "set_id") < F.array("other_size", "other_id")
    candidates = (
        salted_join(
            buckets, buckets.withColumnsRenamed(OTHER_ALIASES), ["bucket"], "set_id"
        )
        .filter(is_ordered & (F.col("size") / F.col("other_size") >= threshold))
        .select(PAIR_COLS)
        .distinct()
    )
    matches = (
        count_shared_items(candidates, items)
        .filter(jaccard_similarity() >= threshold)
        .drop("size", "other_size")
    )
    self_pairs = canonical_sets.select("set_id", "set_id", "size")
    return _expand_duplicate_sets(
        matches.union(self_pairs).toDF("original", "partner", "shared"),
        canonical_mapping,
    )


def _choose_lsh_params(threshold: float) -> tuple[int, int]:
    """Return the hashes per band and the number of bands that satisfy ``MAX_FALSE_NEGATIVE_RATE``."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the overlap threshold must lie above 0 and not above 1, unlike {threshold}"
        )
    if threshold == 1:
        return _MAX_BAND_HASHES, 1
    hashes_per_band = min(
        max(1, math.floor(math.log(_BAND_COLLISION_PROBABILITY, threshold))),
        _MAX_BAND_HASHES,
    )
    return hashes_per_band, math.ceil(
        math.log(MAX_FALSE_NEGATIVE_RATE, 1 - threshold**hashes_per_band)
    )


def _build_lsh_buckets(items: DataFrame, threshold: float) -> DataFrame:
    """Assign one bucket per set and band. Two sets collide with probability ``similarity ** hashes_per_band``."""
    hashes_per_band, num_bands = _choose_lsh_params(threshold)
    min_hashes = [
        F.min(F.xxhash64("band", F.lit(seed), "item"))
        for seed in range(hashes_per_band)
    ]
    # Co-locate each set's items so that partial aggregation reduces them early. Only very large sets are split.
    salt = F.pmod(F.xxhash64("item"), F.ceil(F.col("size") / _ITEMS_PER_PART))
    return (
        items.repartition(get_compute_parallelism(items.sparkSession), "set_id", salt)
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
        .groupBy("set_id", "size", "band")
        .agg(F.xxhash64("band", *min_hashes).alias("bucket"))
        .drop("band")
    )


def _expand_duplicate_sets(
    matches: DataFrame, canonical_mapping: DataFrame
) -> DataFrame:
    left = matches.join(canonical_mapping, "original")
    right = canonical_mapping.withColumnsRenamed(
        {**OTHER_ALIASES, "original": "partner"}
    )
    first = F.struct("set_id", "size")
    second = F.struct(
        *(F.col(other).alias(name) for name, other in OTHER_ALIASES.items())
    )
    return (
        salted_join(left, right, ["partner"], "set_id")
        .filter(
            (F.col("original") != F.col("partner"))
            | (F.col("set_id") < F.col("other_id"))
        )
        .select(
            F.least(first, second).alias("low"),
            F.greatest(first, second).alias("high"),
            "shared",
        )
        .select("low.set_id", "high.set_id", "low.size", "high.size", "shared")
        .toDF(*PAIR_COLS, "shared")
    )
