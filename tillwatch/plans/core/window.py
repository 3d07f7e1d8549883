"""Merchant sales aggregated over the activity window, and the resulting activity status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.labels import activity_status, low_sales_flag
from tillwatch.functions.numbers import sum_columns, round_two_decimals, zero_fill
from tillwatch.operators.joins import skew_join
from tillwatch.plans.core.roster import cohort_members, merchants, get_registered_urls
from tillwatch.plans.core.sales import filter_paid_sales
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources.tables import Tables


def day_columns(settings: Settings) -> list[str]:
    """Return the per-day column names, which depend on the run date."""
    return [f"trx_{day:%Y%m%d}" for day in settings.window]


def pivot_window(sales: DataFrame, key: str, settings: Settings) -> DataFrame:
    """Pivot the window's sales to one row per key.

    Each day column sums that day's ``trx_count`` and is null if the day has no rows. ``sales_rows``
    counts all rows and ``low_rows`` counts low-sales rows. A single conditional aggregation
    replaces a pivot, a second aggregation and a join between the two.
    """
    trx = F.col("trx_count")
    day_name_pairs = zip(settings.window, day_columns(settings), strict=True)
    return sales.groupBy(key).agg(
        *(
            F.sum(F.when(F.col("trx_date") == day, trx)).alias(name)
            for day, name in day_name_pairs
        ),
        F.count("*").alias("sales_rows"),
        F.sum(low_sales_flag(trx, settings)).alias("low_rows"),
    )


def pivot_store_windows(sales: DataFrame, settings: Settings) -> DataFrame:
    return pivot_window(filter_paid_sales(sales, settings.window), "store_id", settings)


def sum_by_merchant(
    store_metrics: DataFrame,
    roster: DataFrame,
    stores: DataFrame,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Sum metrics, given as one row per store, over the roster stores of each ``url_id``."""
    agg_exprs = [
        F.sum(name).alias(name) for name in store_metrics.columns if name != "store_id"
    ]
    url_lookup = get_registered_urls(roster, stores, group_cols)
    return (
        store_metrics.join(url_lookup, "store_id")
        .groupBy(*group_cols, "url_id")
        .agg(*agg_exprs)
    )


def merchant_windows(
    roster: DataFrame,
    sales: DataFrame,
    stores: DataFrame,
    settings: Settings,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the pivoted window per ``url_id``, aggregating sales by store before any join."""
    return sum_by_merchant(
        pivot_store_windows(sales, settings), roster, stores, group_cols
    )


def with_activity(windows: DataFrame, settings: Settings) -> DataFrame:
    """Zero-fill a pivoted window and add ``no_active_day``, ``avg_trx`` and ``status``.

    The classic rules flag and average individual sales rows, treating an empty day as one row of 0,
    so several rows on one day count separately. The corrected rules flag and average daily totals.
    For a key with no sales, whose columns are all null after a left join, every day is empty.
    """
    day_cols = day_columns(settings)
    totals = [zero_fill(name) for name in day_cols]
    if settings.corrected:
        low_count = sum_columns(low_sales_flag(trx, settings) for trx in totals).cast(
            "bigint"
        )
        observation_count = F.lit(settings.window_days)
    else:
        empty_days = sum_columns(F.col(name).isNull().cast("int") for name in day_cols)
        low_count = zero_fill("low_rows") + empty_days
        observation_count = zero_fill("sales_rows") + empty_days
    return windows.withColumns(
        {
            **dict(zip(day_cols, totals, strict=True)),
            "no_active_day": low_count,
            "avg_trx": round_two_decimals(sum_columns(totals) / observation_count),
            "status": activity_status(low_count, settings),
        }
    ).drop("sales_rows", "low_rows")


def with_status_by_day(
    members: DataFrame, windows: DataFrame, settings: Settings
) -> DataFrame:
    """Add each merchant's daily totals, ``window_trx`` and status under the corrected rules."""
    activity = with_activity(
        skew_join(members, windows, "url_id"), settings.with_corrections()
    )
    return activity.withColumn(
        "window_trx", sum_columns(map(F.col, day_columns(settings)))
    )


def cohort_activity(
    roster: DataFrame, sales: DataFrame, stores: DataFrame, settings: Settings
) -> DataFrame:
    """Return every cohort member with its daily totals, ``window_trx`` and status."""
    windows = merchant_windows(roster, sales, stores, settings)
    return with_status_by_day(cohort_members(roster), windows, settings)


def merchant_activity_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per merchant with the window's daily orders, low days, mean and status."""
    tables = Tables(spark, data_dir)
    windows = merchant_windows(tables.roster, tables.sales, tables.stores, settings)
    return with_activity(
        merchants(tables.roster).join(windows, "url_id", "left"), settings
    )
