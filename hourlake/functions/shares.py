"""Percentages and conditional aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part: Column, total: Column) -> Column:
    return part * 100.0 / total


def rounded_percent(part: Column, total: Column) -> Column:
    """Return the ratio of two counts as a percentage, rounded half up to two decimals.

    Uses integer arithmetic in hundredths, because floating-point error can put a value just below an exact half.
    """
    decimal_part = part.cast("decimal(20, 0)")
    decimal_total = total.cast("decimal(20, 0)")
    return (
        F.call_function("div", decimal_part * 20_000 + decimal_total, decimal_total * 2)
        / 100.0
    )


def sum_or_zero(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the rows that match the condition, returning 0 if none match."""
    return sum_or_zero(
        F.when(condition, F.col(value) if isinstance(value, str) else value)
    )


def weighted_count(weight_column: str | None) -> Column:
    """Count rows, weighted by `weight_column` if given."""
    return F.sum(weight_column) if weight_column else F.count("*")
