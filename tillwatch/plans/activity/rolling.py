"""Rolling merchant scorecards for every run date in the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.labels import activity_status, low_sales_flag
from tillwatch.functions.numbers import sum_columns
from tillwatch.operators.day_blocks import to_series
from tillwatch.operators.timelines import explode_date_range
from tillwatch.plans.core.roster import merchants
from tillwatch.plans.core.sales import build_merchant_blocks, window_totals
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources.tables import Tables


def compute_rolling_status(
    roster: DataFrame, sales: DataFrame, stores: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the daily total, window total, low-sales days and status per merchant and run date.

    Rows are exploded from one series per merchant after the final shuffle and are never sorted.
    """
    date_range = settings.history
    blocks = build_merchant_blocks(roster, sales, stores, date_range)
    series = to_series(blocks, "url_id", F.lit(date_range.first), len(date_range))
    all_merchants = merchants(roster).join(series, "url_id", "left")

    daily_totals = window_totals(date_range.offset_of("run_date"), settings)
    low_days = sum_columns(low_sales_flag(trx, settings) for trx in daily_totals)
    return (
        explode_date_range(all_merchants, settings.run_dates, "run_date")
        .select(
            "url_id",
            "run_date",
            daily_totals[0].alias("trx_count"),
            sum_columns(daily_totals).alias("window_trx"),
            low_days.cast("bigint").alias("no_active_day"),
        )
        .withColumn("status", activity_status(F.col("no_active_day"), settings))
    )


def rolling_activity_status(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each merchant's trailing-window sales, low-sales days and status per run date."""
    tables = Tables(spark, data_dir)
    return compute_rolling_status(tables.roster, tables.sales, tables.stores, settings)
