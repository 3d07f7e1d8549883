"""Per-store sales metrics since the first sale: low-sales streaks and linear trend.

Days without sales count as 0 but are never materialized as rows: both metrics are derived from the
days that have sales and the gaps between them.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions.labels import is_good_day
from tillwatch.functions.numbers import sum_where
from tillwatch.plans.core.sales import selling_days, compute_store_day_totals
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources.tables import Tables

MIN_TREND_DAYS = 28


def compute_low_day_streaks(sales: DataFrame, settings: Settings) -> DataFrame:
    """Return the low-day streak count, longest streak and current streak per store with sales."""
    store_window = Window.partitionBy("store_id").orderBy("trx_date")
    is_good = is_good_day(F.col("trx"), settings)
    day_after_run = F.lit(settings.run_date + timedelta(1))
    # A streak can begin on the first sale or after a good day, and lasts until the next good day.
    gaps = (
        selling_days(sales, settings.history)
        .withColumn("is_first", F.row_number().over(store_window) == 1)
        .filter(is_good | F.col("is_first"))
        .withColumns(
            {
                "low_from": F.date_add("trx_date", is_good.cast("int")),
                "next_good": F.lead("trx_date").over(store_window),
            }
        )
        .withColumn(
            "days", F.datediff(F.coalesce("next_good", day_after_run), "low_from")
        )
    )
    days = F.col("days")
    longest_streak = F.min(F.when(days > 0, F.struct(-days, "low_from")))
    return gaps.groupBy("store_id").agg(
        F.min("trx_date").alias("first_sale_on"),
        F.count_if(days > 0).alias("streaks"),
        F.max(days).alias("longest_days"),
        longest_streak["low_from"].alias("longest_from"),
        sum_where(F.col("next_good").isNull(), days).cast("int").alias("current_days"),
    )


def fit_trends(sales: DataFrame, settings: Settings) -> DataFrame:
    """Fit a least-squares line to the daily totals of each store with enough history."""
    cumulative_window = (
        Window.partitionBy("store_id")
        .orderBy("trx_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    run_date = F.lit(settings.run_date)
    trx = F.col("trx").cast("double")
    n = F.col("day_count")
    first_sale_on = F.min(F.when(trx > 0, F.col("trx_date"))).over(cumulative_window)
    centred_day = (n - 1) / 2 - F.datediff(run_date, "trx_date")
    moments = (
        compute_store_day_totals(sales, settings.history)
        .withColumn("day_count", F.datediff(run_date, first_sale_on) + 1)
        .filter(n >= MIN_TREND_DAYS)
        .groupBy("store_id", n)
        .agg(
            F.count("*").alias("recorded"),
            F.sum("trx").alias("total"),
            F.var_pop(trx).alias("recorded_variance"),
            F.sum(centred_day * trx).alias("cross_products"),
        )
    )
    # Pooling the sum of squares of recorded and missing days gives exactly 0 for a constant series.
    recorded = F.col("recorded")
    total = F.col("total")
    ss_xy = F.col("cross_products")
    ss_yy = recorded * F.col("recorded_variance") + total**2 * (n - recorded) / (
        n * recorded
    )
    ss_xx = (n**3 - n) / 12
    return moments.select(
        "store_id",
        n,
        (total / n).alias("mean_trx"),
        (ss_xy / ss_xx).alias("slope"),
        F.try_divide(ss_xy**2, ss_xx * ss_yy).alias("r_squared"),
    )


def low_sales_streaks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each store's longest and current low-day streaks, to distinguish dips from churn."""
    return compute_low_day_streaks(Tables(spark, data_dir).sales, settings)


def store_sales_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each store's linear daily sales trend, to identify growing and declining stores."""
    return fit_trends(Tables(spark, data_dir).sales, settings)
