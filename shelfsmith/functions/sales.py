"""Filter predicates for point-of-sale (POS) lines and products. Null codes never match."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfsmith.settings import ChainConfig, Season


def is_sale(chain: ChainConfig) -> Column:
    """Match the chain's sales, excluding returns, exchanges and sister chains' lines."""
    return (F.col("chain_code") == chain.code) & (F.col("tran_type") == chain.sale_type)


def is_merchandise_sale(chain: ChainConfig) -> Column:
    """Match sales recorded under a merchandise division."""
    return is_sale(chain) & ~F.col("div_no").isin(*chain.non_merchandise_divisions)


def is_retail_format(chain: ChainConfig) -> Column:
    """Match lines from a retail store format."""
    return F.col("format_code").isin(*chain.retail_formats)


def is_retail_sale(chain: ChainConfig) -> Column:
    """Match merchandise sales in a retail format, the basis of most demand metrics."""
    return is_merchandise_sale(chain) & is_retail_format(chain)


def is_in_store(chain: ChainConfig) -> Column:
    """Match lines that were neither credited to the web store nor paid there."""
    return (F.col("store_id") != chain.web_store) & (
        F.col("ringing_store_id") != chain.web_store
    )


def is_member_purchase(chain: ChainConfig) -> Column:
    """Match sales of at least one unit with non-null member and product ids."""
    has_ids = F.col("member_id").isNotNull() & F.col("product_id").isNotNull()
    return is_sale(chain) & (F.col("units") > 0) & has_ids


def is_apparel(chain: ChainConfig) -> Column:
    """Match products in an apparel business unit."""
    return F.col("bu_no").isin(*chain.apparel_units)


def is_in_season(season: Season) -> Column:
    """Match products in the given season."""
    return F.col("season_code").isin(*season.codes)
