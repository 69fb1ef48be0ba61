"""Weekly store ranges: the sets of products carried together, and a short tag for each set.

A shelf is keyed by division, product type, season and season status. Its range in a store and week is
described at four levels: the whole shelf, and split by class, by line and by attribute type.

Shelves change slowly, so each store range is stored once with an array of the ``fiscal_weeks`` it applies to.
This cuts downstream data volume about tenfold. Use ``explode_weeks`` to get one row per week.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsmith.functions.keys import concat_ws_strict, product_label
from shelfsmith.functions.numeric import coalesce_zero
from shelfsmith.operators.masters import decode_seasons, with_season_status
from shelfsmith.operators.ranking import add_row_numbers
from shelfsmith.settings import DEFAULTS, Settings

# Maps each level code used in tags to the column that splits a shelf at that level.
LEVELS = {"prd": None, "cls": "class_path", "ln": "line_path", "ima": "attr_type"}
SHELF_LEVEL = "prd"

STORE_WEEK_KEYS = ["store_id", "fiscal_week"]
SHELF_KEYS = ["div_no", "product_type", "season", "season_status"]
STORE_SHELF_KEYS = ["store_id", *SHELF_KEYS]
RANGE_GROUP_KEYS = [
    "level",
    "div_no",
    "product_type",
    "level_key",
    "season",
    "season_status",
]
RANGE_KEYS = [*RANGE_GROUP_KEYS, "fingerprint"]
# Fingerprint length grows with shelf size, so ranges are grouped and joined on a digest instead.
_RANGE_DIGEST_KEYS = [*RANGE_GROUP_KEYS, "digest"]
OPTION_KEYS = ["type_tag", "product_id"]
_WEEKS_PER_BUCKET = 8
_SHELF_PRODUCT_COLS = ["product_label", *filter(None, LEVELS.values())]


def level_key(level: str) -> Column:
    """Return a product's grouping key at the given level, or an empty string at the whole-shelf level."""
    return F.col(LEVELS[level]) if LEVELS[level] else F.lit("")


def fingerprint(labels: Column) -> Column:
    """Concatenate the distinct labels of a sorted array with commas, or return null if there are none."""
    return F.nullif(F.concat_ws(",", F.array_distinct(labels)), F.lit(""))


def get_carried_products(
    fact: DataFrame, products: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the products carried per store and week: those on hand, sold or received.

    A single received unit is treated as a sample and does not count as a receipt.
    """
    history_settings = settings.history
    in_year = F.col("fiscal_week").between(
        history_settings.fiscal_year * 100 + 1, history_settings.fiscal_year * 100 + 99
    )
    has_stock = F.col("on_hand") > 0
    has_movement = (F.col("sold_units") > 0) | (F.col("received_units") > 1)
    is_carried = (
        in_year & (has_stock | has_movement)
        if history_settings.only_fiscal_year
        else (in_year & has_stock) | has_movement
    )

    grain = [
        *STORE_WEEK_KEYS,
        "product_id",
        "div_no",
        "product_type",
        "attr_type",
        "class_path",
        "line_path",
    ]
    seasons = decode_seasons(products.select("product_id", "season_code"))
    carried = with_season_status(
        fact.filter(is_carried).join(seasons, "product_id", "left")
    )
    # Apply distinct last so that Spark can optimize it away when the next step uses collect_set.
    return carried.select(
        *grain, "season", "season_status", product_label().alias("product_label")
    ).distinct()


def fingerprint_weekly_ranges(carried: DataFrame) -> DataFrame:
    """Fingerprint the weekly ranges in the output of ``get_carried_products`` at all four levels.

    Each shelf's products are collected once, as the whole-shelf fingerprint requires, and the finer levels
    are derived from that array.
    """
    return _explode_levels(_collect_weekly_shelves(carried), "fiscal_week")


def store_ranges(carried: DataFrame) -> DataFrame:
    """Like ``fingerprint_weekly_ranges``, but return each distinct shelf state once, with its ``fiscal_weeks``.

    Each product is shuffled once with all its weeks rather than once per week. A state is identified by a
    boolean mask of the products present.
    """
    product_weeks = carried.groupBy(*STORE_SHELF_KEYS, *_SHELF_PRODUCT_COLS).agg(
        F.collect_set("fiscal_week").alias("weeks")
    )
    product_entry = F.struct(F.struct(_SHELF_PRODUCT_COLS).alias("member"), "weeks")

    def presence_mask(week: Column) -> Column:
        return F.transform(
            "stays", lambda entry: F.array_contains(entry["weeks"], week)
        )

    state_products = F.filter("stays.member", lambda _, i: F.get("pattern", i))
    state_weeks = F.filter(
        "weeks", lambda _, i: F.get("patterns", i) == F.col("pattern")
    )
    states = (
        product_weeks.groupBy(STORE_SHELF_KEYS)
        .agg(F.sort_array(F.collect_list(product_entry)).alias("stays"))
        .withColumn("weeks", F.sort_array(F.array_distinct(F.flatten("stays.weeks"))))
        # Wrap the arrays in generators so that they are evaluated once instead of once per reference.
        .withColumn("patterns", F.explode(F.array(F.transform("weeks", presence_mask))))
        .withColumn("pattern", F.explode(F.array_distinct("patterns")))
        .select(
            *STORE_SHELF_KEYS,
            F.inline(F.array(F.struct(state_weeks, state_products))).alias(
                "fiscal_weeks", "members"
            ),
        )
    )
    return _explode_levels(states, "fiscal_weeks")


def explode_weeks(rows: DataFrame) -> DataFrame:
    """Explode the ``fiscal_weeks`` array into one row per ``fiscal_week``."""
    week = F.explode("fiscal_weeks").alias("fiscal_week")
    return rows.select(
        *(week if column == "fiscal_weeks" else column for column in rows.columns)
    )


def range_dictionary(ranges: DataFrame) -> DataFrame:
    """Number each group's distinct fingerprints in lexicographic order, so that reruns are deterministic."""
    return _assign_range_numbers(_deduplicate_ranges(ranges))


def build_new_dictionary_entries(ranges: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Build entries for ranges missing from ``dictionary``, continuing from each group's maximum ``range_no``."""
    new_ranges = _deduplicate_ranges(ranges).join(
        _with_digest(dictionary), _RANGE_DIGEST_KEYS, "left_anti"
    )
    max_range_numbers = dictionary.groupBy(RANGE_GROUP_KEYS).agg(
        F.max("range_no").alias("highest")
    )
    return (
        _assign_range_numbers(new_ranges)
        .join(max_range_numbers, RANGE_GROUP_KEYS, "left")
        .select(
            *RANGE_KEYS,
            (F.col("range_no") + coalesce_zero("highest")).alias("range_no"),
            "prefix",
        )
    )


def range_tags(ranges: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace fingerprints with short tags to avoid shuffling long strings with purchases."""
    tag = concat_ws_strict("_", "prefix", "range_no").alias("range_tag")
    tagged = _with_digest(ranges).join(_with_digest(dictionary), _RANGE_DIGEST_KEYS)
    return tagged.select("store_id", "fiscal_weeks", *RANGE_GROUP_KEYS, tag)


def get_shelf_tags(tags: DataFrame) -> DataFrame:
    """Select each store's whole-shelf tags, as ``type_tag``, and their weeks from the output of ``range_tags``."""
    whole_shelves = tags.filter(F.col("level") == SHELF_LEVEL)
    return whole_shelves.select(
        *STORE_SHELF_KEYS, "fiscal_weeks", F.col("range_tag").alias("type_tag")
    )


def prune_shelf_weeks(
    shelves: DataFrame, rows: DataFrame, join_keys: list[str] = STORE_SHELF_KEYS
) -> DataFrame:
    """Restrict each shelf state to the ``fiscal_weeks`` that have a match in ``rows`` on ``join_keys``."""
    active_weeks = rows.groupBy(join_keys).agg(
        F.collect_set("fiscal_week").alias("visited")
    )
    matching_weeks = F.array_intersect("fiscal_weeks", "visited")
    pruned = shelves.join(active_weeks, join_keys).withColumn(
        "fiscal_weeks", matching_weeks
    )
    return pruned.filter(F.size("fiscal_weeks") > 0).drop("visited")


def join_shelves(rows: DataFrame, shelves: DataFrame, how: str = "inner") -> DataFrame:
    """Join each row to its store's shelf state for that ``fiscal_week``.

    Including the week in the join key spreads a high-volume shelf across tasks. The merge hint prevents a
    broadcast, since Spark would estimate the exploded shelves at their pre-explode size.
    """
    return rows.join(
        explode_weeks(shelves).hint("merge"), [*STORE_WEEK_KEYS, *SHELF_KEYS], how
    )


def join_wide_shelves(rows: DataFrame, shelves: DataFrame) -> DataFrame:
    """Inner-join like ``join_shelves``, for shelf states that are too wide to replicate per week.

    Each state is replicated once per multi-week bucket that it overlaps. The buckets spread a high-volume
    shelf across tasks, and adaptive query execution splits any partitions that are still skewed.
    """
    week_buckets = F.array_distinct(F.transform("fiscal_weeks", _span))
    replicated = shelves.withColumn("_span", F.explode(week_buckets)).hint("merge")
    joined = rows.withColumn("_span", _span(F.col("fiscal_week"))).join(
        replicated, ["store_id", "_span", *SHELF_KEYS]
    )
    return joined.filter(F.array_contains("fiscal_weeks", F.col("fiscal_week"))).drop(
        "_span", "fiscal_weeks"
    )


def get_range_options(carried: DataFrame, tags: DataFrame) -> DataFrame:
    """Return the products in each whole-shelf range, keyed by ``type_tag``.

    A shelf state has the same products in all its weeks, so only its first week is joined.
    """
    labelled = carried.filter(F.col("product_label").isNotNull())
    states = get_shelf_tags(tags).withColumn(
        "fiscal_weeks", F.slice("fiscal_weeks", 1, 1)
    )
    return join_shelves(labelled, states).select(OPTION_KEYS).distinct()


def _span(week: Column) -> Column:
    return F.floor(week / _WEEKS_PER_BUCKET)


def _collect_weekly_shelves(carried: DataFrame) -> DataFrame:
    product = F.struct(_SHELF_PRODUCT_COLS)
    return carried.groupBy(*STORE_WEEK_KEYS, *SHELF_KEYS).agg(
        F.sort_array(F.collect_set(product)).alias("members")
    )


def _explode_levels(shelves: DataFrame, week_col: str) -> DataFrame:
    return (
        shelves.select(
            "*", F.inline(F.concat(*(_split_shelf_by_level(level) for level in LEVELS)))
        )
        .filter(F.col("product_type").isNotNull() | ~F.col("level").isin("cls", "ln"))
        .select(
            "store_id",
            week_col,
            *RANGE_GROUP_KEYS,
            fingerprint(F.col("labels")).alias("fingerprint"),
        )
    )


def _split_shelf_by_level(level: str) -> Column:
    """Group a shelf's ``members`` array at the given level, returning each group's key and labels."""

    def build_group(key: Column, products: Column) -> Column:
        labels = products["product_label"].alias("labels")
        return F.struct(F.lit(level).alias("level"), key.alias("level_key"), labels)

    if not (level_col := LEVELS[level]):
        return F.array(build_group(level_key(level), F.col("members")))
    return F.transform(
        F.array_distinct(f"members.{level_col}"),
        lambda key: build_group(
            key, F.filter("members", lambda product: product[level_col].eqNullSafe(key))
        ),
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _with_digest(ranges: DataFrame) -> DataFrame:
    return ranges.withColumn("digest", _digest(F.col("fingerprint")))


def _deduplicate_ranges(ranges: DataFrame) -> DataFrame:
    return _with_digest(ranges.select(RANGE_KEYS).dropna()).dropDuplicates(
        _RANGE_DIGEST_KEYS
    )


def _assign_range_numbers(ranges: DataFrame) -> DataFrame:
    # There are few groups and each scales with stores times weeks, so window partitions would be too large.
    division = F.col("div_no").cast("string")
    scope_key = F.when(F.col("level") == SHELF_LEVEL, division).otherwise(
        F.col("level_key")
    )
    prefix = concat_ws_strict(
        "_", "level", scope_key, "product_type", "season", "season_status"
    )
    numbered = add_row_numbers(
        ranges.select(RANGE_KEYS), RANGE_GROUP_KEYS, ["fingerprint"], "range_no"
    )
    return numbered.withColumn("prefix", prefix)
