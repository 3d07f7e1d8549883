"""Approximate distinct selling stores, using HyperLogLog sketches merged across groups and days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.arrays import explode_range
from tillwatch.functions.dates import DateRange, month_label
from tillwatch.functions.numbers import sum_where
from tillwatch.operators.subtotals import ALL, ensure_grand_total
from tillwatch.operators.timelines import date_spine
from tillwatch.plans.core.payments import get_store_starts
from tillwatch.plans.core.sales import filter_positive_sales
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources.sinks import write_snapshot
from tillwatch.sources.tables import Tables
from tillwatch.sources.workspace import make_unique_path

# 2^14 registers: at most 16 KB per sketch with a 0.8% standard error, so a 5% tolerance is about
# six standard errors.
SKETCH_PRECISION = 14
TRAILING_DAYS = (1, 8, 30)


def _store_sketch() -> Column:
    return F.hll_sketch_agg("store_id", SKETCH_PRECISION).alias("stores")


def _estimate_sketch_union(sketch: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch, allowDifferentLgConfigK=False))


def estimate_reach_by_cohort(payments: DataFrame, sales: DataFrame) -> DataFrame:
    """Return exact orders and estimated selling stores by cohort and month, with 'all' subtotals.

    Stores with no payments get the cohort 'none'. Subtotals are computed by merging sketches
    instead of re-aggregating sales rows.
    """
    monthly_sketches = (
        filter_positive_sales(sales)
        .groupBy("store_id", F.trunc("trx_date", "month").alias("month"))
        .agg(F.sum("trx_count").alias("trx"))
        .join(get_store_starts(payments), "store_id", "left")
        .groupBy(F.coalesce("cohort", F.lit("none")).alias("cohort"), "month")
        .agg(F.sum("trx").alias("trx"), _store_sketch())
        .withColumn("trx_month", month_label("month"))
    )
    group_cols = ["cohort", "trx_month"]
    reach = monthly_sketches.cube(*group_cols).agg(
        F.sum("trx").alias("trx"),
        _estimate_sketch_union(F.col("stores")).alias("selling_stores"),
    )
    return ensure_grand_total(
        reach.na.fill(ALL, group_cols), group_cols, counts=["trx", "selling_stores"]
    )


def build_daily_sketches(sales: DataFrame, date_range: DateRange) -> DataFrame:
    """Return one bounded-size row per selling day, with an exact row count and a store sketch."""
    return (
        filter_positive_sales(sales, date_range)
        .groupBy("trx_date")
        .agg(F.count("*").alias("rows"), _store_sketch())
    )


def estimate_trailing_store_counts(
    daily_sketches: DataFrame, run_dates: DateRange
) -> DataFrame:
    """Estimate distinct stores over each trailing window using only the daily sketches."""
    age = F.col("age")
    counts = (
        daily_sketches.withColumn("age", explode_range(0, max(TRAILING_DAYS) - 1))
        .withColumn("run_date", F.date_add("trx_date", age))
        .filter(run_dates.holds("run_date"))
        .groupBy("run_date")
        .agg(
            sum_where(age == 0, "rows").alias("rows_1d"),
            *(
                _estimate_sketch_union(F.when(age < days, F.col("stores"))).alias(
                    f"stores_{days}d"
                )
                for days in TRAILING_DAYS
            ),
        )
    )
    calendar = date_spine(daily_sketches.sparkSession, run_dates, "run_date")
    return calendar.join(counts, "run_date", "left").na.fill(0)


def approx_cohort_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct selling stores per cohort and month, with subtotals."""
    tables = Tables(spark, data_dir)
    return estimate_reach_by_cohort(tables.payments, tables.sales)


def approx_rolling_selling_stores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate selling stores over the trailing 1, 8 and 30 days from stored daily sketches."""
    date_range = settings.history.with_lead_in(max(TRAILING_DAYS) - 1)
    daily_sketches = build_daily_sketches(Tables(spark, data_dir).sales, date_range)
    snapshot = write_snapshot(
        daily_sketches, make_unique_path(spark, "daily-store-sketches")
    )
    return estimate_trailing_store_counts(snapshot, settings.history)
