"""The k most similar sets of every set, exactly, when there are very many sets and some items are in most.

This is prefix filtering (Bayardo, Ma and Srikant, 2007) with adaptive prefixes. Items are ordered rarest
first, and a pair meets in the bucket of its first common item. A crowded bucket is not compared in full, but
split by the next common item, until no bucket is crowded. A split only loses pairs with nothing further in
common. Among those, smaller sets overlap more, so meeting the bucket's k+1 smallest sets finds every such
pair that can be in a top k.

Two sets that skipped the same item on their way to a bucket have met in an earlier one. So the sets with a
bucket's usual skipped item neither meet each other there nor make it crowded.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsmith.operators.joins import look_up, salted_join
from shelfsmith.operators.ranking import add_row_numbers, top_k
from shelfsmith.operators.similar_sets import (
    SIGNATURE_COLS,
    PAIR_COLS,
    count_shared_items,
    jaccard_similarity,
    compute_set_signatures,
)
from shelfsmith.session import get_compute_parallelism, get_shuffle_partitions
from shelfsmith.sources.workspace import materialize

# Keeps bounds that are exact in theory from being lost to floating-point rounding.
_EPSILON = 1e-9
# A bucket entry costs about as much as testing this many pairs.
_PAIRS_PER_ENTRY = 64
_OTHER_ALIASES = {
    "set_id": "other_id",
    **{name: f"other_{name}" for name in ("size", "items", "mask", "used")},
}


def find_nearest_sets(
    items: DataFrame,
    threshold: float,
    k: int,
    min_size: int = 1,
    crowd: int = 256,
    array_items: int = 128,
) -> DataFrame:
    """``set_id``, ``other_id``, ``overlap`` and ``rank`` of each set's ``k`` nearest within ``threshold``.

    ``items`` holds distinct ``(set_id, item)`` rows; sets below ``min_size`` take no part. The result is that
    of comparing all pairs, whatever the other two arguments are: a bucket of more than ``crowd`` sets is
    split, and the common items of a pair are counted in arrays up to ``array_items`` and in rows beyond.
    """
    items = materialize(items, "items")
    profiles = materialize(
        compute_set_signatures(items).filter(F.col("size") >= min_size), "profiles"
    )
    # Of identical sets only the k+1 lowest ids can be anyone's neighbour. The rest stay out of the search.
    searched = materialize(
        top_k(profiles, SIGNATURE_COLS, ["set_id"], k + 1, "copy"), "searched"
    )
    copied = searched.join(
        searched.filter(F.col("copy") > k).select(SIGNATURE_COLS),
        SIGNATURE_COLS,
        "left_semi",
    )
    content = F.struct(SIGNATURE_COLS).alias("content")
    twins = look_up(
        profiles.join(searched, "set_id", "left_anti").select("set_id", content),
        copied.select(F.col("set_id").alias("other_id"), content),
        "content",
        salt=["set_id"],
    ).select("set_id", "other_id", F.lit(1.0).alias("overlap"))

    sized = materialize(
        items.join(searched.select("set_id", "size"), "set_id"), "sized_items"
    )
    pairs = _verified(
        generate_candidate_pairs(sized, threshold, k, crowd, array_items),
        items,
        threshold,
    )
    mirrored = F.struct(
        F.col("other_id").alias("set_id"), F.col("set_id").alias("other_id")
    )
    directed = pairs.select(
        F.inline(F.array(F.struct("set_id", "other_id"), mirrored)), "overlap"
    )
    return top_k(
        directed.unionByName(twins),
        ["set_id"],
        [F.desc("overlap"), "other_id"],
        k,
        "rank",
    )


def generate_candidate_pairs(
    items: DataFrame, threshold: float, k: int, crowd: int, array_items: int
) -> DataFrame:
    """Every pair that the search looks at, given ``(set_id, item, size)`` rows."""
    entries = _build_bucket_entries(items, threshold, crowd, array_items)
    smallest = top_k(
        entries.filter("split"), ["bucket"], ["size", "set_id"], k + 1, "place"
    ).drop("place")
    renamed = [F.col(name).alias(other) for name, other in _OTHER_ALIASES.items()]
    hosts = (
        entries.filter("large AND hosts")
        .unionByName(smallest)
        .select("bucket", *renamed)
    )
    own, other = F.col("set_id"), F.col("other_id")
    once = F.when(F.col("hosts"), own < other).otherwise(own != other)
    in_large = salted_join(
        entries.filter("large"), hosts, ["bucket"], "set_id", fan_out=crowd
    ).filter(once)
    in_small = _generate_bucket_pairs(entries.filter("NOT large"))
    return in_small.unionByName(in_large.select(in_small.columns))


def _generate_bucket_pairs(entries: DataFrame) -> DataFrame:
    """The pairs within buckets of bounded size. Unlike in a self-join, an entry travels only once."""
    buckets = (
        entries.repartition(get_shuffle_partitions(entries.sparkSession), "bucket")
        .groupBy("bucket", "depth")
        .agg(F.collect_list(F.struct(*_OTHER_ALIASES)).alias("sets"))
        .filter(F.size("sets") > 1)
        .withColumn("first", F.explode(F.sequence(F.lit(1), F.size("sets") - 1)))
        .withColumn("second", F.explode(F.sequence(F.col("first") + 1, F.size("sets"))))
    )
    first, second = (
        F.element_at("sets", F.col(place)) for place in ("first", "second")
    )
    return buckets.select(
        "depth",
        *(first[name].alias(name) for name in _OTHER_ALIASES),
        *(second[name].alias(other) for name, other in _OTHER_ALIASES.items()),
    )


def _build_bucket_entries(
    items: DataFrame, threshold: float, crowd: int, array_items: int
) -> DataFrame:
    """A row for each set and ``bucket``, a hash of ``depth`` items that could be a pair's first common ones.

    ``used`` counts the set's items up to the bucket's last. ``large`` marks a bucket that may have over
    ``crowd`` sets, ``split`` a crowded one, and ``hosts`` a set that meets all others in its bucket.
    """
    popularity = materialize(items.groupBy("item").count(), "popularity")
    counted = look_up(items, popularity, "item", ["set_id"])
    in_array = F.col("size") <= array_items
    rarest_first = F.sort_array(
        F.collect_list(F.when(in_array, F.struct("count", "item")))
    )["item"]
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.hash("item"))
    sets = counted.groupBy("set_id", "size").agg(
        rarest_first.alias("items"), F.bit_xor(bit).alias("mask")
    )
    sets = materialize(sets, "sets")
    steps = (
        None if sets.filter(~in_array).isEmpty() else _steps(counted.filter(~in_array))
    )

    no_item = F.lit(None).cast(items.schema["item"].dataType)
    start = {"depth": F.lit(0), "used": F.lit(0).cast("bigint"), "skipped": no_item}
    bands = F.sequence(
        _size_band(F.col("size")), _size_band(F.col("size") / threshold + 1)
    )
    pending = sets.withColumns(start).withColumn("bucket", F.explode(bands))
    columns, levels = pending.columns, []
    for depth in count(1):
        level = _flag_bucket_entries(
            _extend_prefixes(pending, steps, threshold, depth).select(columns), crowd
        )
        levels.append(level)
        pending = level.filter("split").select(columns)
        entries, remaining = pending.agg(
            F.count("*"), F.count_distinct("set_id")
        ).first()
        if not entries:
            break
        if entries > remaining * max(_PAIRS_PER_ENTRY, remaining / _PAIRS_PER_ENTRY):
            # Sets that share most of their items multiply the buckets faster than splitting thins them out.
            roles = {"large": F.lit(True), "split": F.lit(False), "hosts": F.lit(True)}
            together = {"bucket": F.lit(-1), **roles, **start}
            levels.append(pending.dropDuplicates(["set_id"]).withColumns(together))
            break
    return reduce(DataFrame.unionByName, levels)


def _steps(counted: DataFrame) -> DataFrame:
    """For sets too large for arrays: each ``item`` by its place ``used``, and the ``previous`` one."""
    ordered = add_row_numbers(
        materialize(counted, "counted_items"), ["set_id"], ["count", "item"], "used"
    )
    ordered = materialize(ordered.drop("count", "size"), "ordered_items")
    earlier = ordered.select(
        "set_id", (F.col("used") + 1).alias("used"), F.col("item").alias("previous")
    )
    return materialize(ordered.join(earlier, ["set_id", "used"], "left"), "steps")


def _size_band(size: Column) -> Column:
    """Huge sets get buckets of their own, so that small ones, which cannot match them, do not crowd those."""
    return F.greatest(F.floor(F.log2(size) / 2) - 3, F.lit(0))


def _extend_prefixes(
    entries: DataFrame, steps: DataFrame | None, threshold: float, depth: int
) -> DataFrame:
    # A pair shares at least threshold * size items, which limits how late its depth-th can come.
    reach = F.least(
        "size", F.col("size") - F.ceil(F.col("size") * threshold - _EPSILON) + depth
    )
    skipped = F.when(F.col("used") > F.col("before") + 1, F.col("previous")).otherwise(
        F.col("skipped")
    )
    moved = (
        entries.filter(F.col("used") < reach)
        .withColumnRenamed("used", "before")
        .withColumn("used", F.explode(F.sequence(F.col("before") + 1, reach)))
    )
    place = F.col("used").cast("int") - 1
    in_array = F.size("items") > 0
    from_array = {"item": F.get("items", place), "previous": F.get("items", place - 1)}
    found = moved.filter(in_array).withColumns(from_array)
    if steps is not None:
        in_rows = moved.filter(~in_array).repartition(
            get_compute_parallelism(entries.sparkSession), "set_id", "used"
        )
        found = found.unionByName(in_rows.join(steps, ["set_id", "used"]))
    bucket = F.xxhash64("bucket", "item")
    return found.withColumns(
        {"bucket": bucket, "skipped": skipped, "depth": F.lit(depth)}
    )


def _flag_bucket_entries(entries: DataFrame, crowd: int) -> DataFrame:
    alike = F.when(F.col("skipped").isNotNull(), F.struct("count", "skipped"))
    large = (
        entries.groupBy("bucket", "skipped")
        .count()
        .groupBy("bucket")
        .agg(F.sum("count").alias("total"), F.max(alike).alias("usual"))
        .filter(F.col("total") > crowd)
    )
    split = F.coalesce(
        F.col("total") - F.coalesce("usual.count", F.lit(0)) > crowd, F.lit(False)
    )
    is_usual = F.coalesce(F.col("skipped") == F.col("usual.skipped"), F.lit(False))
    marked = look_up(
        entries, materialize(large, "large_buckets"), "bucket", ["set_id"], "left"
    )
    roles = (
        F.isnotnull("total").alias("large"),
        split.alias("split"),
        (~split & ~is_usual).alias("hosts"),
    )
    return materialize(marked.select(*entries.columns, *roles), "buckets")


def _verified(met: DataFrame, items: DataFrame, threshold: float) -> DataFrame:
    """The distinct pairs that reach the threshold, with their ``overlap``."""
    # Two cheap upper bounds on the common items spare most pairs the exact count.
    both_sizes = F.col("size") + F.col("other_size")
    needed = both_sizes * (threshold / (1 + threshold)) - _EPSILON
    unused = F.least(
        F.col("size") - F.col("used"), F.col("other_size") - F.col("other_used")
    )
    by_position = F.col("depth") + unused
    by_mask = (
        both_sizes - F.bit_count(F.col("mask").bitwiseXOR(F.col("other_mask")))
    ) / 2
    in_arrays = F.size("items") + F.size("other_items") == both_sizes
    common = F.when(in_arrays, F.array_intersect("items", "other_items"))
    # A pair may meet in the bucket of any of its common items. It is kept only in that of the first ones.
    last_of_bucket = F.get("items", F.col("used").cast("int") - 1)
    is_first = F.coalesce(
        F.get("common", F.col("depth") - 1) == last_of_bucket, F.lit(True)
    )
    likely = materialize(
        met.filter((by_position >= needed) & (by_mask >= needed))
        # As a generator, the intersection is computed once instead of once for each use below.
        .withColumn("common", F.explode(F.array(common)))
        .filter(is_first)
        .withColumn("shared", F.array_size("common"))
        .filter(F.col("shared").isNull() | (jaccard_similarity() >= threshold))
        .select(*PAIR_COLS, "shared"),
        "likely_pairs",
    )
    large = likely.filter(F.col("shared").isNull()).select(PAIR_COLS).distinct()
    counted = likely.dropna().unionByName(count_shared_items(large, items))
    ids = F.least("set_id", "other_id").alias("set_id"), F.greatest(
        "set_id", "other_id"
    ).alias("other_id")
    return (
        counted.select(*ids, jaccard_similarity().alias("overlap"))
        .filter(F.col("overlap") >= threshold)
        .distinct()
    )
