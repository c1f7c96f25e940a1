"""Arithmetic and date expressions shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    lit,
    month,
    rint,
    trunc,
    when,
    year,
)


def two_decimals(number: Column) -> Column:
    """Round to two decimals: multiply by 100, round half to even, then divide by 100.

    Published scores are defined this way. `bround` rounds a double's decimal representation instead
    and can differ in the last digit.
    """
    return rint(number * 100.0) / 100.0


def ratio_or_zero(dividend: Column, divisor: Column) -> Column:
    """Return the quotient, or 0 if the divisor is 0."""
    return when(divisor == 0, 0.0).otherwise(dividend / divisor)


def clamp(number: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp the number to the range [low, high]."""
    return least(greatest(number, lit(low)), lit(high))


def steady_mean(column: str) -> Column:
    """Compute the mean, clamped to the group's range so that it is exact for constant values.

    Otherwise min-max scaling would amplify a constant signal's floating-point error to span [0, 1].
    """
    return expr(f"least(greatest(avg({column}), min({column})), max({column}))")


def sum_where(condition: Column, count_column: str) -> Column:
    """Sum a count column over the group's rows matching the condition, or return 0 if none do."""
    return F.sum(when(condition, col(count_column)).otherwise(0))


def month_start(date_column: str) -> Column:
    """Return the first day of the calendar month, regardless of the session time zone."""
    return trunc(col(date_column).cast("date"), "month")


def month_index(date_column: str) -> Column:
    """Return a sequential index that increases by 1 each calendar month."""
    return year(date_column) * 12 + month(date_column)
