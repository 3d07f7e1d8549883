"""Subscription renewal rates of active and inactive stores."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.dates import DateRange, month_label
from tillwatch.functions.labels import status_label
from tillwatch.plans.core.payments import GRACE_DAYS, expiries
from tillwatch.plans.core.sales import is_active_at, build_store_series
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources.tables import Tables


def compute_renewal_rates(
    payments: DataFrame, sales: DataFrame, settings: Settings
) -> DataFrame:
    """Compute renewal rates by expiry month and the store's activity status on the expiry date.

    Only expiries preceded by a full activity window and followed by a full grace period count.
    """
    expiry_range = DateRange(
        settings.run_dates.first, settings.run_date - timedelta(GRACE_DAYS)
    )
    sales_range = expiry_range.with_lead_in(settings.lookback_days)
    status = status_label(is_active_at(sales_range.offset_of("expire_date"), settings))
    return (
        expiries(payments)
        .filter(expiry_range.holds("expire_date"))
        .join(build_store_series(sales, sales_range), "store_id", "left")
        .groupBy(
            month_label("expire_date").alias("expiry_month"), status.alias("status")
        )
        .agg(F.count("*").alias("expiries"), F.count_if("renewed").alias("renewed"))
        .withColumn("renewal_rate", F.col("renewed") / F.col("expiries"))
    )


def renewal_rate_by_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return renewal rates by store activity status at subscription expiry."""
    tables = Tables(spark, data_dir)
    return compute_renewal_rates(tables.payments, tables.sales, settings)
