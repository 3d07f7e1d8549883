"""Helpers for expressions over short arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expression: Column) -> Column:
    """Stop the optimiser from inlining a costly expression into downstream filters and lambdas."""
    return F.explode(F.array(expression))


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def first_positive_index(values: Column) -> Column:
    """Return the zero-based index of the first positive value, or -1 if there is none."""
    return F.array_position(F.transform(values, lambda x: x > 0), True).cast("int") - 1


def explode_range(start: Column | int, end: Column | int, step: int = 1) -> Column:
    """Generate one row per integer in an inclusive range. Requires ``start <= end``."""
    return F.explode(F.sequence(F.lit(start), F.lit(end), F.lit(step)))
