"""Daily activity (first published table): paid sales per merchant for each day of the window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.labels import low_sales_flag
from tillwatch.functions.numbers import zero_fill
from tillwatch.operators.joins import skew_join
from tillwatch.operators.sizing import materialize_if_needed
from tillwatch.plans.core.roster import merchant_stores, merchants
from tillwatch.plans.core.sales import filter_paid_sales
from tillwatch.plans.core.window import day_columns, merchant_windows
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources.tables import Tables

DAILY_SCHEMA = "url_id string, trx_date date, trx_count bigint, flag_low_sales int"


def merchant_day_grid(
    roster: DataFrame, sales: DataFrame, stores: DataFrame, settings: Settings
) -> DataFrame:
    """Return the total ``trx_count`` per merchant and window day, null for days without sales rows.

    The grid is exploded from one row per merchant after the last join, so it is never shuffled.
    """
    windows = merchant_windows(roster, sales, stores, settings)
    exploded_days = F.posexplode(F.array(*day_columns(settings))).alias(
        "offset", "trx_count"
    )
    return (
        merchants(roster)
        .join(windows, "url_id", "left")
        .select("url_id", exploded_days)
        .select(
            "url_id", settings.window.day_at("offset").alias("trx_date"), "trx_count"
        )
    )


def sales_rows_and_gaps(
    roster: DataFrame, sales: DataFrame, stores: DataFrame, settings: Settings
) -> DataFrame:
    """Return each merchant's paid sales rows, plus a row with null ``trx_count`` per missing day.

    A large sales table is scanned only once: the window's rows and the store-to-merchant mapping
    are materialized and reused by both sides of the union.
    """
    paid_sales = filter_paid_sales(sales, settings.window).select(
        "store_id", "trx_date", "trx_count"
    )
    paid_sales = materialize_if_needed(paid_sales, "window-sales")
    merchant_lookup = materialize_if_needed(
        merchant_stores(roster, stores), "merchant-stores"
    )
    merchant_sales = skew_join(paid_sales, merchant_lookup, "store_id", "inner").select(
        "url_id", "trx_date", "trx_count"
    )

    date_coverage = merchant_sales.groupBy("url_id").agg(
        *(
            F.bool_or(F.col("trx_date") == day).alias(str(day))
            for day in settings.window
        )
    )
    gap_dates = (
        F.when(~F.col(str(day)).eqNullSafe(True), F.lit(day)) for day in settings.window
    )
    missing_days = (
        merchants(roster)
        .join(date_coverage, "url_id", "left")
        .select("url_id", F.explode(F.array(*gap_dates)).alias("trx_date"))
        .filter(F.col("trx_date").isNotNull())
    )
    return merchant_sales.unionByName(missing_days, allowMissingColumns=True)


def build_daily_activity(
    roster: DataFrame, sales: DataFrame, stores: DataFrame, settings: Settings
) -> DataFrame:
    """Build the daily activity table, zero-filling missing days and flagging low sales.

    The classic rules keep each sales row separate. The corrected rules aggregate to exactly one
    row per merchant and day.
    """
    fill_gaps = merchant_day_grid if settings.corrected else sales_rows_and_gaps
    daily_sales = fill_gaps(roster, sales, stores, settings)
    trx_count = zero_fill("trx_count")
    return daily_sales.withColumns(
        {"trx_count": trx_count, "flag_low_sales": low_sales_flag(trx_count, settings)}
    )


def daily_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each merchant's paid sales for every day of the window, with low sales flagged."""
    tables = Tables(spark, data_dir).for_reports
    return build_daily_activity(tables.roster, tables.sales, tables.stores, settings)


def daily_activity_corrected(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return daily activity with sales summed to one row per merchant and day before flagging."""
    return daily_activity(spark, data_dir, settings.with_corrections())
