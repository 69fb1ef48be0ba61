"""Numeric helpers shared by the operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def coalesce_zero(value: str | Column) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: str | Column) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce_zero(F.sum(value))


def sum_where(condition: Column, value: str | Column) -> Column:
    """Sum over the rows matching ``condition``; return null if none has a value."""
    return F.sum(F.when(condition, F.col(value) if isinstance(value, str) else value))


def to_cents(amount: str | Column) -> Column:
    """Round a monetary amount to two decimal places."""
    return F.round(amount, 2)


def zero_if_negligible(value: Column, tolerance: float) -> Column:
    """Replace values whose magnitude is below ``tolerance`` with 0 to suppress floating-point noise."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)
