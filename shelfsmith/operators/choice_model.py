"""A discrete choice model that accounts for product availability.

A member who buys from a shelf picks a product with probability proportional to its ``appeal`` times the
member's ``taste`` for its style: a multinomial logit over the range that the store carried that week. A
product is therefore neither penalized for weeks when it was unavailable nor rewarded for being the only option.

Store-weeks with the same range tag share a choice set. Fitting therefore iterates over distinct ranges
rather than purchases, and members are joined to styles rather than products.
"""

import math
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsmith.functions.numeric import coalesce_zero, total
from shelfsmith.operators import appeal_fit
from shelfsmith.operators.appeal_fit import APPEAL_PRIOR, fit_appeal_scores
from shelfsmith.operators.components import connected_components
from shelfsmith.operators.joins import look_up
from shelfsmith.operators.masters import get_product_attributes
from shelfsmith.operators.ranges import (
    OPTION_KEYS,
    SHELF_KEYS,
    STORE_SHELF_KEYS,
    get_shelf_tags,
)
from shelfsmith.operators.ranking import add_row_numbers
from shelfsmith.session import get_compute_parallelism
from shelfsmith.settings import DEFAULTS, PreferenceRules, Settings
from shelfsmith.sources.workspace import IterationCheckpointer, materialize

# Pickle the numerical solver module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(appeal_fit)

# Pseudo-count that shrinks taste estimates with few observations towards 1.
TASTE_PRIOR = 20.0


@dataclass(frozen=True)
class ChoiceData:
    """Choice sets and observed choices.

    ``shelves`` holds the ``get_shelf_tags`` output, ``options`` the products of each ``type_tag`` with their
    ``style``, and ``choices`` one row per member, store-week and product purchased from the choice set.
    """

    shelves: DataFrame
    options: DataFrame
    choices: DataFrame

    @classmethod
    def of(
        cls, tagged: DataFrame, tags: DataFrame, options: DataFrame, attrs: DataFrame
    ) -> "ChoiceData":
        """Build and materialize the tables from tagged purchases, range tags, options and product attributes."""
        styles = (
            get_product_attributes(attrs, "attr_type")
            .groupBy("product_id")
            .agg(F.min("attr_type").alias("style"))
        )
        purchases = tagged.filter(F.col("units") > 0).select(
            "member_id", "fiscal_week", *STORE_SHELF_KEYS, *OPTION_KEYS
        )
        return cls(
            shelves=get_shelf_tags(tags),
            options=materialize(
                options.join(styles, "product_id", "left").fillna({"style": ""}),
                "styled",
            ),
            # The join co-locates duplicate rows, so the following distinct needs no extra shuffle.
            choices=materialize(
                purchases.join(options, OPTION_KEYS, "left_semi").distinct(), "choices"
            ),
        )

    def before(self, week: int) -> "ChoiceData":
        """Return a copy with shelves and choices restricted to fiscal weeks before ``week``."""
        weeks = F.filter("fiscal_weeks", lambda fiscal_week: fiscal_week < week)
        choices = self.choices.filter(F.col("fiscal_week") < week)
        return replace(
            self,
            shelves=self.shelves.withColumn("fiscal_weeks", weeks),
            choices=choices,
        )


@dataclass(frozen=True)
class ChoiceModel:
    """Fitted ``appeal`` per product and ``taste`` per member and style. Missing entries default to 1."""

    appeal: DataFrame
    taste: DataFrame

    def with_appeal(self, df: DataFrame) -> DataFrame:
        """Add the ``appeal`` score for each row's product."""
        return _with_appeal(df, self.appeal)

    def with_taste(self, df: DataFrame) -> DataFrame:
        """Add the ``taste`` score for each row's member and style."""
        return df.join(self.taste, ["member_id", "style"], "left").fillna(
            {"taste": 1.0}
        )

    def with_tastes(self, df: DataFrame) -> DataFrame:
        """Add ``tastes``, a map from style to taste score for each row's member; null for unknown members."""
        tastes = F.map_from_entries(F.collect_list(F.struct("style", "taste"))).alias(
            "tastes"
        )
        by_member = self.taste.dropna(subset="style").groupBy("member_id").agg(tastes)
        return df.join(by_member, "member_id", "left")


def fit_choice_model(
    choices: DataFrame,
    options: DataFrame,
    settings: Settings = DEFAULTS,
    task_rows: int = 500_000,
) -> ChoiceModel:
    """Fit MAP appeal scores, then estimate tastes as each member's ratio of observed to expected choices.

    Products are only comparable within a connected component (``rivals``) of products linked by shared ranges,
    so appeal is normalized to a mean of 1 per component. Components with up to ``task_rows`` options are fitted
    within a single task; larger ones use a distributed version of the same algorithm. Raises ``RuntimeError``
    if the appeal scores do not converge.
    """
    range_counts = choices.groupBy("type_tag").agg(F.count("*").alias("entered"))
    option_counts = choices.groupBy(OPTION_KEYS).agg(F.count("*").alias("won"))
    choice_counts = (
        options.join(range_counts, "type_tag")
        .join(option_counts, OPTION_KEYS, "left")
        .fillna({"won": 0})
    )
    choice_counts = materialize(choice_counts, "contests")

    appeal = _fit_appeal_scores(choice_counts, settings.preferences, task_rows)
    return ChoiceModel(appeal, _fit_taste(choices, _with_appeal(choice_counts, appeal)))


def compute_choice_log_loss(
    model: ChoiceModel, choices: DataFrame, options: DataFrame
) -> DataFrame:
    """Compute mean log loss on ``choices`` per division for the model and for appeal-only and uniform baselines."""
    scored_options = model.with_appeal(options)
    styles = scored_options.groupBy("type_tag", "style").agg(
        F.sum("appeal").alias("appeal"), F.count("*").alias("size")
    )
    ranges = styles.groupBy("type_tag").agg(
        F.collect_list(F.struct("style", "appeal")).alias("styles"),
        F.sum("appeal").alias("range_appeal"),
        F.sum("size").alias("size"),
    )
    scored_choices = (
        choices.dropna(subset="member_id")
        .join(scored_options, OPTION_KEYS)
        .join(ranges, "type_tag")
    )
    weight = F.col("appeal") * _lookup_taste(F.col("style"))
    return (
        model.with_tastes(scored_choices)
        .groupBy("div_no")
        .agg(
            F.count("*").alias("choices"),
            F.avg(F.ln(_taste_weighted_sum("appeal") / weight)).alias("model_log_loss"),
            F.avg(F.ln(F.col("range_appeal") / F.col("appeal"))).alias(
                "appeal_log_loss"
            ),
            F.avg(F.ln("size")).alias("blind_log_loss"),
        )
    )


def propose_product_swaps(model: ChoiceModel, data: ChoiceData, week: int) -> DataFrame:
    """Propose replacing each shelf's lowest-appeal product with the best one carried only by other stores.

    Returns one row per product in the store's range for ``week`` (``current``) or in the updated range
    (``proposed``). Shelves that the swap would not improve are left unchanged.
    """
    current = data.shelves.filter(F.array_contains("fiscal_weeks", week)).join(
        data.options, "type_tag"
    )
    current = materialize(
        model.with_appeal(current.select(*STORE_SHELF_KEYS, "product_id", "style")),
        "current",
    )
    ranked_products = add_row_numbers(
        current.drop("store_id").distinct(),
        SHELF_KEYS,
        [F.desc("appeal"), "product_id"],
        "place",
    )
    store_ranks = (
        current.select(*STORE_SHELF_KEYS, "product_id")
        .join(ranked_products, [*SHELF_KEYS, "product_id"])
        .select(*STORE_SHELF_KEYS, "place")
    )
    store_ranks = materialize(store_ranks, "held")

    # The best rank missing from a store is either 1 or immediately follows a rank that it carries.
    candidate_ranks = store_ranks.withColumn(
        "place", F.explode(F.array(F.lit(1), F.col("place") + 1))
    )
    swaps = (
        candidate_ranks.join(store_ranks, [*STORE_SHELF_KEYS, "place"], "left_anti")
        .groupBy(STORE_SHELF_KEYS)
        .agg(F.min("place").alias("enters"), (F.max("place") - 1).alias("leaves"))
        .filter(F.col("enters") < F.col("leaves"))
    )
    is_kept = ~F.col("place").eqNullSafe(F.col("leaves"))
    existing = store_ranks.join(swaps, STORE_SHELF_KEYS, "left").select(
        *STORE_SHELF_KEYS, "place", F.lit(True), is_kept
    )
    added = swaps.select(*STORE_SHELF_KEYS, "enters", F.lit(False), F.lit(True))
    proposal_ranks = existing.union(added).toDF(
        *STORE_SHELF_KEYS, "place", "current", "proposed"
    )
    return proposal_ranks.join(ranked_products, [*SHELF_KEYS, "place"]).select(
        *STORE_SHELF_KEYS, "product_id", "style", "current", "proposed"
    )


def predict_demand(
    model: ChoiceModel,
    data: ChoiceData,
    proposal: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict weekly member purchases of each product in a proposal under the current and proposed ranges.

    POS data does not record no-purchase outcomes, so the share of interested members who buy from the current
    range is an assumption, the ``capture`` setting (Vulcano, van Ryzin and Ratliff, 2012). At 1, a change only
    shifts demand between products; below 1, a better range also increases total demand.
    """
    capture = settings.preferences.capture
    products = materialize(model.with_appeal(proposal), "proposal")
    styles = products.groupBy(*STORE_SHELF_KEYS, "style").agg(
        *(
            total(F.when(F.col(scenario), F.col("appeal"))).alias(scenario)
            for scenario in ("current", "proposed")
        )
    )
    # Join a shelf's styles to each shopper as one array, and replace the wide shelf key with a surrogate key.
    style_array = F.collect_list(F.struct("style", "current", "proposed")).alias(
        "styles"
    )
    shelves = (
        styles.groupBy(STORE_SHELF_KEYS)
        .agg(style_array)
        .withColumn("shelf_no", F.monotonically_increasing_id())
    )
    shelves = materialize(shelves, "shelf_styles")
    shoppers = (
        data.choices.groupBy(*STORE_SHELF_KEYS, "member_id")
        .count()
        .join(shelves, STORE_SHELF_KEYS)
    )
    weights = F.struct(
        _taste_weighted_sum("current").alias("before"),
        _taste_weighted_sum("proposed").alias("after"),
    )
    weighted_count = F.col("count") * _lookup_taste(F.col("style"))
    proposed_denominator = capture * F.col("after") + (1 - capture) * F.col("before")
    demand_per_appeal = (
        model.with_tastes(shoppers.drop(*STORE_SHELF_KEYS))
        # Use a generator so the weights are evaluated once per row rather than once per style.
        .select("*", F.inline(F.array(weights)))
        .select("*", F.inline("styles"))
        .groupBy("shelf_no", "style")
        .agg(
            F.sum(F.try_divide(weighted_count, "before")).alias("current_pull"),
            F.sum(F.try_divide(weighted_count, proposed_denominator)).alias(
                "proposed_pull"
            ),
        )
        .join(shelves.drop("styles"), "shelf_no")
    )
    demand_cols = {
        f"{scenario}_demand": coalesce_zero(
            F.when(
                F.col(scenario),
                F.try_divide(F.col("appeal") * F.col(f"{scenario}_pull"), "weeks"),
            )
        )
        for scenario in ("current", "proposed")
    }
    week_counts = data.shelves.groupBy(STORE_SHELF_KEYS).agg(
        F.sum(F.size("fiscal_weeks")).alias("weeks")
    )
    change = (
        F.when(~F.col("current"), "added")
        .when(~F.col("proposed"), "dropped")
        .otherwise("kept")
    )
    return (
        products.join(demand_per_appeal, [*STORE_SHELF_KEYS, "style"], "left")
        .join(week_counts, STORE_SHELF_KEYS, "left")
        .withColumns({**demand_cols, "change": change})
        .select(*STORE_SHELF_KEYS, "product_id", "change", "appeal", *demand_cols)
    )


def _lookup_taste(style: Column) -> Column:
    return F.coalesce(F.try_element_at("tastes", style), F.lit(1.0))


def _taste_weighted_sum(field: str) -> Column:
    """Sum ``field`` over the ``styles`` array, weighted by the member's ``tastes``."""
    return F.aggregate(
        "styles", F.lit(0.0), lambda acc, x: acc + x[field] * _lookup_taste(x["style"])
    )


def _fit_appeal_scores(
    choice_counts: DataFrame, rules: PreferenceRules, task_rows: int
) -> DataFrame:
    min_product_ids = choice_counts.groupBy("type_tag").agg(
        F.min("product_id").alias("first")
    )
    components = connected_components(
        choice_counts.join(min_product_ids, "type_tag").select("product_id", "first")
    )
    labeled = choice_counts.join(
        components.toDF("product_id", "rivals"), "product_id", "left"
    )
    labeled = materialize(
        labeled.withColumn("rivals", F.coalesce("rivals", "product_id")), "rivals"
    )
    large_components = materialize(
        labeled.groupBy("rivals").count().filter(F.col("count") > task_rows),
        "many_rivals",
    )
    tolerance = rules.tolerance
    max_steps = rules.max_steps

    def fit_group(table: pa.Table) -> pa.Table:
        return fit_appeal_scores(table, tolerance, max_steps)

    num_tasks = max(
        get_compute_parallelism(choice_counts.sparkSession),
        math.ceil(labeled.count() / task_rows),
    )
    flagged = look_up(labeled, large_components, "rivals", OPTION_KEYS, "left")
    scores = (
        flagged.filter(F.col("count").isNull())
        .withColumn("task", F.pmod(F.xxhash64("rivals"), F.lit(num_tasks)))
        .groupBy("task")
        .applyInArrow(fit_group, "product_id bigint, appeal double, change double")
    )
    if not large_components.isEmpty():
        scores = scores.unionByName(
            _fit_appeal_distributed(flagged.filter(F.col("count").isNotNull()), rules)
        )
    fitted = materialize(scores, "appeal")
    if not fitted.filter(F.col("change") > tolerance).isEmpty():
        raise RuntimeError(
            f"appeals still move by over {tolerance} after {max_steps} steps"
        )
    return fitted.drop("change")


def _fit_appeal_distributed(
    choice_counts: DataFrame, rules: PreferenceRules
) -> DataFrame:
    checkpointer = IterationCheckpointer("appeal_step")
    fitted = _update_appeal(
        choice_counts.withColumn("appeal", F.lit(1.0)), checkpointer
    )
    for _ in range(rules.max_steps - 1):
        if fitted.filter(F.col("change") > rules.tolerance).isEmpty():
            break
        fitted = _update_appeal(
            _with_appeal(choice_counts, fitted.drop("change")), checkpointer
        )
    return fitted


def _update_appeal(choice_counts: DataFrame, state: IterationCheckpointer) -> DataFrame:
    """Run one step of Newman's fixed-point iteration (2023), damped because all products update simultaneously."""
    weighted_wins = F.sum(F.col("won") * (1 - F.col("appeal") / F.col("range_appeal")))
    weighted_losses = F.sum((F.col("entered") - F.col("won")) / F.col("range_appeal"))
    target = (weighted_wins + APPEAL_PRIOR) / (weighted_losses + APPEAL_PRIOR)
    damped = F.cbrt(target * target * F.col("appeal")).alias("damped")
    by_product = _with_range_appeal(choice_counts).groupBy(
        "rivals", "product_id", "appeal"
    )
    updated = state.advance(by_product.agg(damped))
    normalized = F.col("damped") / F.col("mean")
    return updated.join(
        updated.groupBy("rivals").agg(F.avg("damped").alias("mean")), "rivals"
    ).select(
        "product_id",
        normalized.alias("appeal"),
        F.abs(F.ln(normalized / updated["appeal"])).alias("change"),
    )


def _fit_taste(choices: DataFrame, options: DataFrame) -> DataFrame:
    share = F.sum(F.col("appeal") / F.col("range_appeal")).alias("share")
    expected = (
        choices.groupBy("member_id", "type_tag")
        .count()
        .join(
            _with_range_appeal(options).groupBy("type_tag", "style").agg(share),
            "type_tag",
        )
        .select(
            "member_id", "style", (F.col("count") * F.col("share")).alias("expected")
        )
    )
    observed = choices.join(options, OPTION_KEYS).select(
        "member_id", "style", F.lit(1).alias("observed")
    )
    ratio = (total("observed") + TASTE_PRIOR) / (total("expected") + TASTE_PRIOR)
    combined = expected.unionByName(observed, allowMissingColumns=True)
    return materialize(
        combined.groupBy("member_id", "style").agg(ratio.alias("taste")), "taste"
    )


def _with_appeal(df: DataFrame, appeal: DataFrame) -> DataFrame:
    return df.join(appeal, "product_id", "left").fillna({"appeal": 1.0})


def _with_range_appeal(options: DataFrame) -> DataFrame:
    return options.join(
        options.groupBy("type_tag").agg(F.sum("appeal").alias("range_appeal")),
        "type_tag",
    )
