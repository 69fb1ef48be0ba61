"""Range selection with cross-effects, where products raise or lower each other's value.

Each product in a range multiplies another's value by the ``compute_pair_factors`` factor for their classes.
Factors are e^-sign, so a range's net cross-effect on a class is one integer, ``pressure``: the sum of the signs.
It is computed from product counts per class, which avoids a pairwise join of products.
"""

from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfsmith.functions.keys import RUN_KEY, STORE_PRODUCT_KEY
from shelfsmith.functions.numeric import coalesce_zero, total
from shelfsmith.operators import picking
from shelfsmith.operators.candidates import EXISTING, NEW
from shelfsmith.operators.ranking import add_row_numbers, top_k
from shelfsmith.session import get_compute_parallelism
from shelfsmith.settings import DEFAULTS, Settings
from shelfsmith.sources.workspace import IterationCheckpointer, materialize

# Pickle the sequential selection module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(picking)

RUN_CLASS_KEYS = [*RUN_KEY, "class_key"]


def select_range(
    candidates: DataFrame, factors: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fill each run's slots from the ``range_candidates`` output using the configured method."""
    if settings.choice.method == "seed":
        return select_by_seed(candidates, factors)
    return select_greedy(candidates, factors, settings)


def select_greedy(
    candidates: DataFrame, factors: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select products greedily, each time taking the highest-scoring one given those already selected.

    Runs are processed in parallel. A run with more than ``picks_per_pass`` candidates is split into passes:
    each sends a task only the products that could be among the next picks, and checkpoints the remaining
    candidates with their updated ``pressure``. The result does not depend on that setting.
    """
    limit = settings.choice.picks_per_pass
    state = candidates.select(
        *RUN_CLASS_KEYS, "product_id", "potential_profit", "slots"
    ).withColumns(
        {"picked": F.lit(0).cast("bigint"), "pressure": F.lit(0).cast("bigint")}
    )
    large_runs = state.groupBy(RUN_KEY).count().where(F.col("count") > limit)
    if large_runs.isEmpty():
        return _pick(state, factors, limit)

    picks = [_pick(state.join(large_runs, RUN_KEY, "left_anti"), factors, limit)]
    checkpointer = IterationCheckpointer("waiting")
    remaining = checkpointer.advance(state.join(large_runs, RUN_KEY, "left_semi"))
    factors = materialize(factors.join(large_runs, RUN_KEY, "left_semi"), "factors")
    while not remaining.isEmpty():
        picks.append(
            materialize(
                _pick(_prune_candidates(remaining, limit), factors, limit), "picks"
            )
        )
        remaining = checkpointer.advance(
            _get_remaining_candidates(remaining, picks[-1], factors)
        )
    return reduce(DataFrame.unionByName, picks)


def select_by_seed(candidates: DataFrame, factors: DataFrame) -> DataFrame:
    """Seed each run with its most profitable product and rank the rest by their score given only the seed."""
    seed_sort_key = F.struct(-F.round("potential_profit", 6), "product_id", "class_key")
    seeds = (
        candidates.groupBy(RUN_KEY)
        .agg(F.min(seed_sort_key).alias("seed"))
        .select(
            *RUN_KEY,
            F.col("seed.product_id").alias("seed_id"),
            F.col("seed.class_key").alias("price_class")
        )
    )
    is_non_seed = F.col("product_id") != F.col("seed_id")
    score = F.col("potential_profit") * F.coalesce(
        F.when(is_non_seed, F.col("factor")), F.lit(1.0)
    )
    scored = materialize(
        candidates.join(seeds, RUN_KEY)
        .join(factors, [*RUN_CLASS_KEYS, "price_class"], "left")
        .select(
            *RUN_CLASS_KEYS,
            "product_id",
            "slots",
            is_non_seed.alias("follows"),
            score.alias("score")
        )
        .withColumn("rounded", F.round("score", 6)),
        "scored",
    )
    return (
        add_row_numbers(
            scored, RUN_KEY, ["follows", F.desc("rounded"), "product_id"], "pick_rank"
        )
        .where(F.col("pick_rank") <= F.col("slots"))
        .select(
            *STORE_PRODUCT_KEY,
            "div_group",
            "class_key",
            F.col("pick_rank").cast("int"),
            "score"
        )
    )


def score_selected_products(
    picks: DataFrame, candidates: DataFrame, factors: DataFrame
) -> DataFrame:
    """Compute each greedy pick's log value at selection time and in the final range."""
    return (
        picks.join(
            candidates.select(*STORE_PRODUCT_KEY, "potential_profit"), STORE_PRODUCT_KEY
        )
        .join(_compute_cross_effects(picks, factors), RUN_CLASS_KEYS, "left")
        .withColumn("log_entry_value", F.col("log_score"))
        .withColumn(
            "log_final_value", F.ln("potential_profit") - coalesce_zero("on_insider")
        )
        .select(
            *STORE_PRODUCT_KEY,
            "div_group",
            "pick_rank",
            "log_entry_value",
            "log_final_value"
        )
    )


def score_additions(candidates: DataFrame, factors: DataFrame) -> DataFrame:
    """Compute each new product's log value given the current range, and the log of their combined value."""
    current = candidates.where(F.col("kind") == EXISTING)
    cross_effects = _compute_cross_effects(current, factors)
    # Use the log-sum-exp trick (subtract the largest term) to avoid overflow.
    current_value = (
        current.groupBy(RUN_CLASS_KEYS)
        .agg(F.sum("potential_profit").alias("profit"))
        .join(cross_effects, RUN_CLASS_KEYS, "left")
        .withColumn("term", F.ln("profit") - coalesce_zero("on_insider"))
        .withColumn("largest", F.max("term").over(Window.partitionBy(*RUN_KEY)))
        .groupBy(RUN_KEY)
        .agg(
            (
                F.max("term") + F.ln(F.sum(F.exp(F.col("term") - F.col("largest"))))
            ).alias("log_current")
        )
    )
    min_max_ratio = coalesce_zero(
        F.exp(-F.abs(F.col("log_value") - F.col("log_current")))
    )
    return (
        candidates.where(F.col("kind") == NEW)
        .join(cross_effects, RUN_CLASS_KEYS, "left")
        .join(current_value, RUN_KEY, "left")
        .withColumn(
            "log_value", F.ln("potential_profit") - coalesce_zero("on_outsider")
        )
        .withColumn(
            "log_range_value",
            F.greatest("log_value", "log_current") + F.log1p(min_max_ratio),
        )
        .select(*STORE_PRODUCT_KEY, "div_group", "log_value", "log_range_value")
    )


def _compute_cross_effects(members: DataFrame, factors: DataFrame) -> DataFrame:
    """Compute a range's cross-effect per class on products outside it and, excluding the self-effect, inside it."""
    counts = members.groupBy(*RUN_KEY, F.col("class_key").alias("price_class")).count()
    total_effect = F.sum(F.col("elasticity_sign") * F.col("count"))
    self_effect = total(
        F.when(F.col("class_key") == F.col("price_class"), F.col("elasticity_sign"))
    )
    return (
        factors.join(counts, [*RUN_KEY, "price_class"])
        .groupBy(RUN_CLASS_KEYS)
        .agg(
            total_effect.alias("on_outsider"),
            (total_effect - self_effect).alias("on_insider"),
        )
    )


def _pick(state: DataFrame, factors: DataFrame, limit: int) -> DataFrame:
    signs = factors.where(F.col("elasticity_sign") != 0).select(
        *RUN_CLASS_KEYS, "price_class", "elasticity_sign"
    )
    num_partitions = get_compute_parallelism(state.sparkSession)
    pick_next = picking.pick_next

    def pick_for_run(run_candidates: pa.Table, run_signs: pa.Table) -> pa.Table:
        return pick_next(run_candidates, run_signs, limit)

    by_run, signs_by_run = (
        df.repartition(num_partitions, *RUN_KEY).groupBy(RUN_KEY)
        for df in (state, signs)
    )
    return by_run.cogroup(signs_by_run).applyInArrow(
        pick_for_run, from_arrow_schema(picking.PICKS_SCHEMA)
    )


def _prune_candidates(remaining: DataFrame, limit: int) -> DataFrame:
    """Keep only the products that could be among a run's next ``limit`` picks.

    A product qualifies if it at least ties with the ``limit``-th most profitable in its class, and fewer than
    ``limit`` products in its class have the same profit and a lower ID.
    """
    top_products = top_k(
        remaining,
        RUN_CLASS_KEYS,
        [F.desc("potential_profit"), "product_id"],
        limit,
        "_rank",
    )
    threshold = (F.min("potential_profit") * (1 - 2 * picking.TIE_TOLERANCE)).alias(
        "floor"
    )
    eligible = remaining.join(
        top_products.groupBy(RUN_CLASS_KEYS).agg(threshold), RUN_CLASS_KEYS
    )
    eligible = eligible.where(F.col("potential_profit") >= F.col("floor")).drop("floor")
    return top_k(
        eligible, [*RUN_CLASS_KEYS, "potential_profit"], ["product_id"], limit, "_rank"
    ).drop("_rank")


def _get_remaining_candidates(
    remaining: DataFrame, picks: DataFrame, factors: DataFrame
) -> DataFrame:
    """Return the candidates still unselected after a pass, with updated state, for runs with open slots."""
    return (
        remaining.drop("picked")
        .join(
            picks.groupBy(RUN_KEY).agg(
                F.max("pick_rank").cast("bigint").alias("picked")
            ),
            RUN_KEY,
        )
        .where(F.col("picked") < F.col("slots"))
        .join(picks, STORE_PRODUCT_KEY, "left_anti")
        .join(_compute_cross_effects(picks, factors), RUN_CLASS_KEYS, "left")
        .withColumn("pressure", F.col("pressure") + coalesce_zero("on_outsider"))
        .select(remaining.columns)
    )
