"""Identifiers for SKUs, products, classes and division groups."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A SKU id is its product id followed by a three-digit SKU number.
SKUS_PER_PRODUCT = 1000

CLASS_PATH = ["div_no", "line_no", "class_no"]
CLASS_KEY = ["bu_no", *CLASS_PATH]
STORE_PRODUCT_KEY = ["store_id", "product_id"]
STORE_SKU_KEY = ["store_id", "sku_id"]
# A run (one store and division group) is the grain at which elasticities are fitted and ranges are chosen.
RUN_KEY = ["store_id", "div_group"]


def floor_div(column: str, divisor: int) -> Column:
    """Floor-divide an integer column, staying exact beyond the 53-bit precision of a double."""
    return F.call_function(
        "div", F.col(column) - F.pmod(column, F.lit(divisor)), F.lit(divisor)
    )


def product_id_from_sku(sku_col: str = "sku_id") -> Column:
    """Extract the product id from a SKU id."""
    return floor_div(sku_col, SKUS_PER_PRODUCT)


def sku_number(sku_col: str = "sku_id") -> Column:
    """Extract the last three digits of a SKU id."""
    return F.pmod(sku_col, F.lit(SKUS_PER_PRODUCT))


def parse_id(column: str) -> Column:
    """Parse a canonical decimal string as an id; return null for padding, whitespace or malformed input."""
    parsed_id = F.col(column).try_cast("bigint")
    return F.when(parsed_id.cast("string") == F.col(column), parsed_id)


def concat_ws_strict(separator: str, *cols: str | Column) -> Column:
    """Concatenate columns as strings with a separator. Unlike ``concat_ws``, return null if any is null."""
    parts = []
    for col in cols:
        parts += [
            F.lit(separator),
            (F.col(col) if isinstance(col, str) else col).cast("string"),
        ]
    return F.concat(*parts[1:])


def class_key() -> Column:
    """Build a key from business unit, division, line and class, e.g. ``104_41_1_2``."""
    return concat_ws_strict("_", *CLASS_KEY)


def class_path() -> Column:
    """Build a path from division, line and class, e.g. ``41_1_2``."""
    return concat_ws_strict("_", *CLASS_PATH)


def line_path() -> Column:
    """Build a path from division and line, e.g. ``41_1``."""
    return concat_ws_strict("_", "div_no", "line_no")


def product_label() -> Column:
    """Build the product label used in range fingerprints, e.g. ``41-7000123-F7``."""
    return concat_ws_strict("-", "div_no", "product_id", "season_code")


def parse_divisions(text: str) -> tuple[int, ...]:
    """Parse a list such as ``41_43`` into sorted division numbers."""
    if not isinstance(text, str) or not re.fullmatch(r"[0-9]{1,9}(_[0-9]{1,9})*", text):
        raise ValueError(
            f"divisions must be numbers joined by '_', such as '41_43', not {text!r}"
        )
    divisions = sorted(int(part) for part in text.split("_"))
    if len(set(divisions)) < len(divisions):
        raise ValueError(f"a division is listed twice in {text!r}")
    return tuple(divisions)


def format_group_name(divisions: Sequence[int]) -> str:
    """Format divisions as a group name, e.g. ``41_43``."""
    return "_".join(map(str, sorted(divisions)))


def get_division_group_name(
    division: int, joint_divisions: Sequence[Sequence[int]]
) -> str:
    """Return the group name for a single division, consistent with ``division_group``."""
    return format_group_name(
        next((group for group in joint_divisions if division in group), [division])
    )


def in_divisions(divisions: str | None) -> Column:
    """Return whether ``div_no`` is in a list such as ``41_43``. None matches any division."""
    return (
        F.lit(True)
        if divisions is None
        else F.col("div_no").isin(*parse_divisions(divisions))
    )


def division_group(joint_divisions: Sequence[Sequence[int]]) -> Column:
    """Map ``div_no`` to its group name, falling back to the division number if it is ungrouped."""
    cases = [
        F.when(F.col("div_no").isin(*group), format_group_name(group))
        for group in joint_divisions
    ]
    return F.coalesce(*cases, F.col("div_no").cast("string"))
