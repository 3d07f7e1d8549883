"""Arithmetic helpers with the null handling and rounding used by the published metrics."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_fill(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, columns)


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return zero_fill(
        F.sum(F.when(condition, F.col(value) if isinstance(value, str) else value))
    )


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def truncating_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero. Exact even where a double would lose precision."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding up. The divisor must be positive."""
    return truncating_div(dividend, divisor) + (dividend % divisor > 0).cast("int")


def round_two_decimals(value: Column) -> Column:
    """Round to two decimals by scaling by 100, rounding half to even and scaling back.

    Spark's built-in rounding functions convert to decimal and give different results on some
    near-ties, which would make new report history rows inconsistent with existing ones.
    """
    return F.rint(value * 100) / 100


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total`` to two decimals; null if either is null."""
    return round_two_decimals(F.try_divide(part, total) * 100)
