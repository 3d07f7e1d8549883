"""Feature engineering helpers for a store's daily ``series``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.arrays import array_sum
from tillwatch.functions.labels import is_good_day
from tillwatch.functions.numbers import zero_fill
from tillwatch.settings import Settings


def slice_days_ending_at(last_offset: Column, length: int) -> Column:
    """Return the ``length`` daily totals ending at ``last_offset``, inclusive.

    Negative totals caused by voids and days outside the series become 0.
    """
    offsets = F.sequence(last_offset - (length - 1), last_offset)
    return F.transform(
        offsets, lambda offset: F.greatest(F.get("series", offset), F.lit(0))
    )


def slice_last_days(daily_totals: Column, length: int, skip: int = 0) -> Column:
    """Return the last ``length`` totals after excluding the final ``skip`` days."""
    return F.slice(daily_totals, -(length + skip), length)


def count_selling_days(daily_totals: Column) -> Column:
    return F.size(F.filter(daily_totals, lambda trx: trx > 0))


def count_good_days(daily_totals: Column, settings: Settings) -> Column:
    return F.size(F.filter(daily_totals, lambda trx: is_good_day(trx, settings)))


def mean_log_orders(daily_totals: Column) -> Column:
    """Return the mean of ln(1 + orders). The log transform limits the effect of outliers."""
    return array_sum(F.transform(daily_totals, F.log1p)) / F.size(daily_totals)


def mean_log_selling_day_orders(daily_totals: Column) -> Column:
    """Return the mean of ln(1 + orders) over days with sales, or null if there are none."""
    return F.try_divide(
        array_sum(F.transform(daily_totals, F.log1p)), count_selling_days(daily_totals)
    )


def log_orders_change(current_totals: Column, previous_totals: Column) -> Column:
    """Return the change in mean log orders per selling day, or 0 if either period has no sales."""
    return zero_fill(
        mean_log_selling_day_orders(current_totals)
        - mean_log_selling_day_orders(previous_totals)
    )


def log_count(count: Column | str) -> Column:
    """Return ln(1 + count), treating null and negative counts as 0."""
    return F.log1p(F.greatest(count, F.lit(0)))
