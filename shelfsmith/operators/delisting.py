"""Customer and basket margin risk of delisting a product from a store, beyond the product's own margin."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsmith.functions.calendar import is_in_period
from shelfsmith.functions.keys import STORE_PRODUCT_KEY, division_group
from shelfsmith.functions.numeric import (
    to_cents,
    coalesce_zero,
    total,
    zero_if_negligible,
)
from shelfsmith.functions.sales import is_apparel, is_in_store, is_merchandise_sale
from shelfsmith.operators.joins import look_up
from shelfsmith.operators.valuation import DROP
from shelfsmith.settings import DEFAULTS, Settings
from shelfsmith.sources.workspace import materialize

_TICKET_KEYS = ["store_id", "ticket_id"]
_SHOPPER_KEYS = ["store_id", "member_id", "div_group"]
# Upper bound on the floating-point error left when margin shares sum to zero.
_ROUNDING_TOLERANCE = 1e-6


def compute_delisting_risk(
    decisions: DataFrame,
    pos_lines: DataFrame,
    products: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the members and margin at risk for each product a store drops, from the season's sales.

    ``stranded_buyers`` counts the product's ``buyers`` who bought no retained product in the same store and
    division group. ``linked_margin`` is the margin its ``tickets`` earned on retained products of any division,
    split equally among each ticket's dropped products so that the column is additive. Any product that is not
    dropped counts as retained, even if it has no decision. Dropped products without sales get a row of zeros.
    """
    dropped = decisions.filter(F.col("decision") == DROP).select(
        *STORE_PRODUCT_KEY, "div_group"
    )
    dropped = materialize(dropped, "dropped")
    lines = materialize(
        _flag_dropped_product_lines(dropped, pos_lines, products, settings),
        "marked_lines",
    )
    risks = dropped.join(_aggregate_buyers(lines), STORE_PRODUCT_KEY, "left").join(
        _aggregate_tickets(lines), STORE_PRODUCT_KEY, "left"
    )
    return risks.withColumns(
        {name: coalesce_zero(name) for name in risks.drop(*dropped.columns).columns}
    )


def _flag_dropped_product_lines(
    dropped: DataFrame, pos_lines: DataFrame, products: DataFrame, settings: Settings
) -> DataFrame:
    """Return the season's regular in-store apparel sales, with a null ``product_id`` for retained products."""
    chain = settings.chain
    is_regular_sale = is_merchandise_sale(chain) & F.col("sold_status").isin(
        *chain.regular_statuses
    )
    is_in_scope = (
        is_regular_sale
        & is_in_store(chain)
        & is_in_period("tran_date", settings.season.sales)
        & (F.col("units") > 0)
    )
    lines = pos_lines.filter(is_in_scope).select(
        *STORE_PRODUCT_KEY, "ticket_id", "member_id", "margin_amt"
    )
    drop_flags = dropped.select(*STORE_PRODUCT_KEY, F.lit(True).alias("goes"))
    lines = look_up(lines, drop_flags, STORE_PRODUCT_KEY, ["ticket_id"], "left")

    div_group = division_group(chain.joint_divisions).alias("div_group")
    apparel = products.filter(is_apparel(chain)).select("product_id", div_group)
    lines = look_up(lines, apparel, "product_id", ["ticket_id"])
    return lines.withColumn(
        "product_id", F.when(F.col("goes"), F.col("product_id"))
    ).drop("goes")


def _aggregate_buyers(lines: DataFrame) -> DataFrame:
    purchases = (
        lines.filter(F.isnotnull("member_id"))
        .select(*_SHOPPER_KEYS, "product_id")
        .distinct()
    )
    retained_product_buyers = purchases.filter(F.isnull("product_id")).select(
        *_SHOPPER_KEYS, F.lit(True).alias("is_served")
    )
    return (
        purchases.filter(F.isnotnull("product_id"))
        .join(retained_product_buyers, _SHOPPER_KEYS, "left")
        .groupBy(STORE_PRODUCT_KEY)
        .agg(
            F.count("*").alias("buyers"),
            F.count_if(F.isnull("is_served")).alias("stranded_buyers"),
        )
    )


def _aggregate_tickets(lines: DataFrame) -> DataFrame:
    ticket_margins = lines.groupBy(*_TICKET_KEYS, "product_id").agg(
        total("margin_amt").alias("margin")
    )
    retained_margin = to_cents(total(F.when(F.isnull("product_id"), F.col("margin"))))
    shares = ticket_margins.groupBy(_TICKET_KEYS).agg(
        F.try_divide(retained_margin, F.count("product_id")).alias("share")
    )
    return (
        ticket_margins.filter(F.isnotnull("product_id"))
        .join(shares.filter(F.isnotnull("share")), _TICKET_KEYS)
        .groupBy(STORE_PRODUCT_KEY)
        .agg(
            F.count("*").alias("tickets"),
            to_cents(F.sum("margin")).alias("own_margin"),
            zero_if_negligible(F.sum("share"), _ROUNDING_TOLERANCE).alias(
                "linked_margin"
            ),
        )
    )
