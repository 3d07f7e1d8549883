"""Sales data quality checks: invalid rows, unreported rows and multiple rows per merchant-day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.labels import (
    activity_status,
    first_match,
    is_good_day,
    low_sales_flag,
)
from tillwatch.functions.numbers import zero_fill
from tillwatch.operators.joins import skew_join
from tillwatch.operators.sizing import materialize_if_needed
from tillwatch.plans.core.roster import get_roster_stores, merchant_stores
from tillwatch.plans.core.sales import filter_paid_sales, join_merchant_ids
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources.sinks import QuarantineSplit, write_with_quarantine
from tillwatch.sources.tables import Tables
from tillwatch.sources.workspace import make_unique_path

MAX_AGE_DAYS = 365


def with_rejection_reason(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the first failed validation rule, or null for valid rows.

    Sales are joined to the small set of unknown stores rather than the full register. As long as
    that set can be broadcast, the sales are not shuffled and stay ordered by date.
    """
    age_days = F.datediff(F.col("loaded_at").cast("date"), "trx_date")
    reason = first_match(
        {
            "no_store_id": F.col("store_id").isNull(),
            "unknown_store": F.col("is_unknown"),
            "no_date": F.col("trx_date").isNull(),
            "future_date": age_days < 0,
            "stale_date": age_days > MAX_AGE_DAYS,
            "bad_paid_flag": F.col("is_paid").isNull() | ~F.col("is_paid").isin(0, 1),
            "bad_count": F.col("trx_count").isNull() | (F.col("trx_count") < 0),
        }
    )
    unknown_ids = (
        sales.select("store_id").distinct().join(stores, "store_id", "left_anti")
    )
    unknown_stores = materialize_if_needed(unknown_ids, "unknown-stores").withColumn(
        "is_unknown", F.lit(True)
    )
    return skew_join(sales, unknown_stores, "store_id").select(
        *sales.columns, reason.alias("reason")
    )


def screen_sales(
    sales: DataFrame, stores: DataFrame, output_dir: str
) -> QuarantineSplit:
    """Write valid sales rows and quarantine the rest with all columns and a rejection reason."""
    validated = with_rejection_reason(sales, stores)
    return write_with_quarantine(
        validated, F.col("reason").isNotNull(), f"{output_dir}/screened_sales"
    )


def audit_unreported_sales(
    roster: DataFrame, sales: DataFrame, stores: DataFrame, settings: Settings
) -> DataFrame:
    """Count rows, stores and orders per window day and outcome (reported or exclusion reason)."""
    store_outcome = first_match(
        {
            "unknown_store": F.col("registered").isNull(),
            "url_not_on_roster": F.col("url_id").isNull(),
        },
        otherwise="reported",
    )
    roster_stores = (
        get_roster_stores(roster)
        .join(
            stores.select("store_id", F.lit(True).alias("registered")),
            "store_id",
            "left",
        )
        .join(merchant_stores(roster, stores), "store_id", "left")
        .select("store_id", store_outcome.alias("store_fate"))
    )
    row_outcome = first_match(
        {"not_paid": ~F.col("paid"), "no_store_id": F.col("store_id").isNull()}
    )
    return (
        sales.filter(settings.window.holds("trx_date"))
        .groupBy("store_id", "trx_date", F.col("is_paid").eqNullSafe(1).alias("paid"))
        .agg(
            F.count("*").alias("row_count"), F.sum(zero_fill("trx_count")).alias("trx")
        )
        .join(roster_stores, "store_id", "left")
        .groupBy(
            "trx_date",
            F.coalesce(row_outcome, "store_fate", F.lit("not_on_roster")).alias("fate"),
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("store_id").alias("store_count"),
            F.sum("trx").alias("trx"),
        )
    )


def compute_repeated_row_impact(
    roster: DataFrame, sales: DataFrame, stores: DataFrame, settings: Settings
) -> DataFrame:
    """Compare per-row and per-day low-sales counts for merchants with multiple paid rows on a day."""
    distinct_rows = (
        filter_paid_sales(sales, settings.window)
        .groupBy("store_id", "trx_date", "trx_count")
        .agg(F.count("*").alias("copies"))
    )
    trx_count = F.col("trx_count")
    occurrences = F.col("copies")
    daily_totals = (
        join_merchant_ids(distinct_rows, roster, stores)
        .groupBy("url_id", "trx_date")
        .agg(
            F.sum(occurrences).alias("rows"),
            F.sum(occurrences - 1).alias("equal_rows"),
            F.sum(low_sales_flag(trx_count, settings) * occurrences).alias("low_rows"),
            F.sum(trx_count * occurrences).alias("trx"),
        )
    )
    missing_days = settings.window_days - F.count("*")
    good_days = F.count_if(is_good_day(F.col("trx"), settings))
    status_by_row, status_by_day = (
        activity_status(F.col(name), settings) for name in ("low_by_row", "low_by_day")
    )
    return (
        daily_totals.groupBy("url_id")
        .agg(
            F.count_if(F.col("rows") > 1).alias("repeated_days"),
            F.sum("equal_rows").alias("equal_rows"),
            (F.sum("low_rows") + missing_days).alias("low_by_row"),
            (settings.window_days - good_days).alias("low_by_day"),
        )
        .filter(F.col("repeated_days") > 0)
        .withColumn("status_differs", status_by_row != status_by_day)
    )


def sales_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the sales table and return the quarantined rows with their rejection reason."""
    tables = Tables(spark, data_dir)
    result = screen_sales(
        tables.sales, tables.stores, make_unique_path(spark, "checks")
    )
    return result.quarantined.select("recap_id", "store_id", "trx_date", "reason")


def unreported_sales_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize which sales rows in the window are reported and why the rest are excluded."""
    tables = Tables(spark, data_dir)
    return audit_unreported_sales(tables.roster, tables.sales, tables.stores, settings)


def repeated_sales_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List merchants with multiple rows on a day and whether per-row flags change their status."""
    tables = Tables(spark, data_dir)
    return compute_repeated_row_impact(
        tables.roster, tables.sales, tables.stores, settings
    )
