"""Merchant sales by onboarding path, and before and after the onboarding date."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.dates import DateRange
from tillwatch.functions.labels import ACTIVE, is_good_day, is_stocked, onboard_timing
from tillwatch.functions.numbers import sum_where
from tillwatch.plans.core.roster import get_onboarding_dates, prepare_roster
from tillwatch.plans.core.sales import compute_store_day_totals
from tillwatch.plans.core.window import with_status_by_day, merchant_windows
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources.tables import Tables

COMPARISON_DAYS = 14


def activity_by_path(
    roster: DataFrame, sales: DataFrame, stores: DataFrame, settings: Settings
) -> DataFrame:
    """Aggregate activity by cohort and onboarding path: early, regular, late, self or none."""
    fallback_path = F.when(
        is_stocked(F.col("product_count"), settings), "self"
    ).otherwise("none")
    onboard_path = F.coalesce(
        onboard_timing(F.col("onboard_month"), F.col("acc_date")), fallback_path
    )
    cohort_members = (
        prepare_roster(roster)
        .select("acc_date", onboard_path.alias("onboard_path"), "url_id")
        .na.drop(subset=["acc_date", "url_id"])
        .distinct()
    )
    return (
        with_status_by_day(
            cohort_members, merchant_windows(roster, sales, stores, settings), settings
        )
        .groupBy("acc_date", "onboard_path")
        .agg(
            F.count("*").alias("merchants"),
            F.count_if(F.col("status") == ACTIVE).alias("active_merchants"),
            (F.avg("window_trx") / settings.window_days).alias("mean_daily_trx"),
        )
    )


def sales_around_onboarding(
    roster: DataFrame, sales: DataFrame, settings: Settings
) -> DataFrame:
    """Count each store's orders and low-sales days in the two weeks before and after onboarding.

    Stores are excluded if either period extends outside the history range.
    """
    margin = timedelta(COMPARISON_DAYS)
    eligible_range = DateRange(
        settings.history_start + margin, settings.run_date - margin
    )
    offset = F.datediff("trx_date", "onboarded_on")
    is_before = offset.between(-COMPARISON_DAYS, -1)
    is_after = offset.between(1, COMPARISON_DAYS)
    above_threshold = is_good_day(F.col("trx"), settings)
    return (
        get_onboarding_dates(roster)
        .filter(eligible_range.holds("onboarded_on"))
        .join(compute_store_day_totals(sales, settings.history), "store_id", "left")
        .groupBy("store_id", "onboarded_on")
        .agg(
            sum_where(is_before, "trx").alias("before_trx"),
            sum_where(is_after, "trx").alias("after_trx"),
            (COMPARISON_DAYS - F.count_if(is_before & above_threshold)).alias(
                "before_low_days"
            ),
            (COMPARISON_DAYS - F.count_if(is_after & above_threshold)).alias(
                "after_low_days"
            ),
        )
        .withColumn(
            "ratio",
            F.when(F.col("before_trx") > 0, F.col("after_trx") / F.col("before_trx")),
        )
    )


def activity_by_onboarding_path(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return activity for merchants with early, on-time, late, self-service or no onboarding."""
    tables = Tables(spark, data_dir)
    return activity_by_path(tables.roster, tables.sales, tables.stores, settings)


def onboarding_before_after(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each store's sales in the two weeks before and after support onboarded it."""
    tables = Tables(spark, data_dir)
    return sales_around_onboarding(tables.roster, tables.sales, settings)
