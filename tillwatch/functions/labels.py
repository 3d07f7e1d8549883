"""Business rules for labelling sales days, merchants and onboarding timing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.settings import Settings

ACTIVE = "Active"
NON_ACTIVE = "Non active"


def first_match(rules: Mapping[str, Column], otherwise: str | None = None) -> Column:
    """Return the label of the first matching rule, or ``otherwise`` if none matches."""
    return F.coalesce(
        *(F.when(rule, label) for label, rule in rules.items()), F.lit(otherwise)
    )


def is_good_day(order_count: Column, settings: Settings) -> Column:
    return order_count > settings.max_low_sales


def low_sales_flag(order_count: Column, settings: Settings) -> Column:
    """Return 1 if the order count is at or below the low-sales threshold, or 0 if it is above."""
    return (order_count <= settings.max_low_sales).cast("int")


def status_label(is_active: Column) -> Column:
    """Return 'Active' if the condition is true, or 'Non active' if it is false or null."""
    return F.when(is_active, ACTIVE).otherwise(NON_ACTIVE)


def activity_status(low_days: Column, settings: Settings) -> Column:
    return status_label(low_days < settings.min_low_days)


def is_stocked(product_count: Column, settings: Settings) -> Column:
    """Check whether the product count exceeds the threshold. A null count returns false."""
    return product_count.isNotNull() & (product_count > settings.max_few_products)


def product_status(product_count: Column, settings: Settings) -> Column:
    return status_label(is_stocked(product_count, settings))


def store_id_exists(store_id: Column) -> Column:
    return F.when(store_id.isNull(), "no").otherwise("yes")


def onboard_timing(onboard_month: Column, acc_date: Column) -> Column:
    """Return 'early', 'regular' or 'late' by comparing month strings; null if either is null."""
    return first_match(
        {
            "early": onboard_month < acc_date,
            "regular": onboard_month == acc_date,
            "late": onboard_month > acc_date,
        }
    )
