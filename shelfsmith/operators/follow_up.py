"""Downstream outputs of range decisions: buyer-facing results, stock transfers and outcome evaluation."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsmith.functions.keys import RUN_KEY, STORE_PRODUCT_KEY
from shelfsmith.functions.numeric import to_cents, coalesce_zero, total
from shelfsmith.functions.sales import is_in_store, is_merchandise_sale
from shelfsmith.operators.candidates import NEW, PRODUCT_TEXT_COLS
from shelfsmith.operators.valuation import ADD, DROP, EPSILON, OUTCOME_COLS
from shelfsmith.settings import DEFAULTS, Settings
from shelfsmith.sources.schemas import RANGE_RESULTS_SCHEMA, column_names


def with_evidence(decisions: DataFrame, valuations: DataFrame) -> DataFrame:
    """Join each decision to its donor store and the ``estimate_potential_profit`` output it was based on."""
    evidence = valuations.drop("kind", *PRODUCT_TEXT_COLS).withColumn(
        "sell_through", F.col("own_sell_through")
    )
    return decisions.select(*STORE_PRODUCT_KEY, *OUTCOME_COLS).join(
        evidence, STORE_PRODUCT_KEY
    )


def build_range_results(
    decisions: DataFrame, products: DataFrame, season: str
) -> DataFrame:
    """Build the buyer-facing results by adding product names and the season to the ``with_evidence`` output."""
    enriched = decisions.join(
        products.select("product_id", *PRODUCT_TEXT_COLS), "product_id", "left"
    )
    return enriched.withColumn("season", F.lit(season)).select(
        column_names(RANGE_RESULTS_SCHEMA)
    )


def build_transfer_plan(decisions: DataFrame, positions: DataFrame) -> DataFrame:
    """Plan stock transfers from stores dropping a product to stores adding it; order shortfalls and clear surplus.

    A product's source and destination stores are each sorted by descending quantity, and the nth unit of supply
    is matched to the nth unit of demand. The store pair is constant between consecutive running totals from
    either side, so one pass over a product's stores gives the plan, with no cross join or per-unit explode.
    """
    is_source = F.col("decision") == DROP
    quantity = F.when(is_source, F.floor("on_hand")).otherwise(
        F.ceil(F.col("expected_units") - EPSILON)
    )
    allocation_window = Window.partitionBy("product_id", "gives").orderBy(
        F.desc("amount"), "store_id"
    )
    reverse_window = Window.partitionBy("product_id").orderBy(F.desc("through"))
    side_conditions = {"from_store_id": F.col("gives"), "to_store_id": ~F.col("gives")}
    action = F.when(F.isnull("from_store_id"), "order").when(
        F.isnull("to_store_id"), "clear"
    )
    return (
        decisions.filter(F.col("decision").isin(DROP, ADD))
        .join(
            positions.select(*STORE_PRODUCT_KEY, "on_hand"), STORE_PRODUCT_KEY, "left"
        )
        .select(*STORE_PRODUCT_KEY, is_source.alias("gives"), quantity.alias("amount"))
        .filter(F.col("amount") >= 1)
        .repartition("product_id")
        .withColumn("through", F.sum("amount").over(allocation_window))
        .groupBy("product_id", "through")
        .agg(
            *(
                F.max(F.when(condition, F.col("store_id"))).alias(name)
                for name, condition in side_conditions.items()
            )
        )
        .withColumns(
            {
                name: F.last(name, ignorenulls=True).over(reverse_window)
                for name in side_conditions
            }
        )
        .withColumn(
            "units",
            F.col("through") - F.lead("through", default=0).over(reverse_window),
        )
        .select(
            "product_id",
            *side_conditions,
            action.otherwise("transfer").alias("action"),
            "units",
        )
    )


def aggregate_sales_since(
    pos_lines: DataFrame, start_date: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum regular in-store units and margin per store and product, on or after ``start_date``."""
    chain = settings.chain
    is_regular_sale = is_merchandise_sale(chain) & F.col("sold_status").isin(
        *chain.regular_statuses
    )
    return (
        pos_lines.filter(
            is_regular_sale
            & is_in_store(chain)
            & (F.col("tran_date") >= F.lit(start_date))
        )
        .groupBy(STORE_PRODUCT_KEY)
        .agg(
            total("units").alias("later_units"),
            to_cents(total("margin_amt")).alias("later_margin"),
        )
    )


def decision_outcomes(
    decisions: DataFrame, valuations: DataFrame, later_sales: DataFrame
) -> DataFrame:
    """Compare expected units and margin with subsequent sales, per run and decision.

    A new product is evaluated on its donor store's ``aggregate_sales_since``, scaled by the same factor as
    its forecast.
    """
    scale = F.when(
        F.col("kind") == NEW, F.col("scaled_units") / F.col("units")
    ).otherwise(1.0)
    outcomes = {
        name: coalesce_zero(name) * scale for name in ("later_units", "later_margin")
    }
    return (
        decisions.filter(F.col("decision").isNotNull())
        .join(
            valuations.select(*STORE_PRODUCT_KEY, "donor_store_id"), STORE_PRODUCT_KEY
        )
        .join(
            later_sales.withColumnRenamed("store_id", "donor_store_id"),
            ["donor_store_id", "product_id"],
            "left",
        )
        .withColumns(outcomes)
        .groupBy(*RUN_KEY, "decision")
        .agg(
            F.count("*").alias("product_count"),
            F.count_if(F.col("later_units") <= 0).alias("unsold_count"),
            *(
                total(name).alias(name)
                for name in ("expected_units", "expected_margin", *outcomes)
            ),
        )
    )
