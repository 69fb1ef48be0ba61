"""Stock status codes.

Types: H held, I in transit, O on order. Subtypes of held stock that cannot be sold: R reserved,
D damaged, N not for sale.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

STOCK_STATUSES = ["on_hand", "unsellable", "in_transit", "on_order"]


def is_held() -> Column:
    """Match stock that is in the store, sellable or not."""
    return F.col("stock_type") == "H"


def is_on_hand() -> Column:
    """Match held stock that is known to be sellable."""
    return is_held() & ~F.col("stock_subtype").isin("R", "D", "N")


def is_inbound() -> Column:
    """Match stock that is in transit or on order."""
    return F.col("stock_type").isin("I", "O")


def status_totals() -> list[Column]:
    """Return aggregate expressions that sum ``units`` for each of the four ``STOCK_STATUSES``."""
    conditions = {
        "on_hand": is_on_hand(),
        "unsellable": is_held() & F.col("stock_subtype").isin("D", "N"),
        "in_transit": F.col("stock_type") == "I",
        "on_order": F.col("stock_type") == "O",
    }
    return [
        F.sum(F.when(cond, F.col("units")).otherwise(0)).alias(name)
        for name, cond in conditions.items()
    ]
