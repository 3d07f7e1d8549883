"""Subscription coverage periods per store, and sales inside and outside those periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions.dates import month_label
from tillwatch.functions.labels import first_match
from tillwatch.operators.timelines import sessionize_intervals
from tillwatch.plans.core.payments import terms
from tillwatch.plans.core.sales import filter_paid_sales
from tillwatch.sources.tables import Tables


def merge_coverage_periods(payments: DataFrame) -> DataFrame:
    """Merge each store's overlapping, nested or adjacent terms into continuous coverage periods."""
    # Terms with the same start date always merge, so pre-aggregate to one row per store and date.
    terms_by_start = (
        terms(payments)
        .groupBy("store_id", "activated_date")
        .agg(
            F.max("expire_date").alias("expire_date"),
            F.count_distinct("invoice_no").alias("invoices"),
        )
    )
    return (
        sessionize_intervals(
            terms_by_start,
            ["store_id"],
            "activated_date",
            "expire_date",
            max_gap_days=0,
        )
        .groupBy("store_id", F.col("run_no").alias("period_no"))
        .agg(
            F.min("activated_date").alias("covered_from"),
            F.max("expire_date").alias("covered_to"),
            F.sum("invoices").alias("invoices"),
            F.max("gap_days").alias("gap_days"),
        )
    )


def sales_by_coverage(payments: DataFrame, sales: DataFrame) -> DataFrame:
    """Aggregate paid sales by month and the store's subscription state on the sale date.

    The state is covered, lapsed, trial or no_terms. Term starts and daily sales are unioned into
    one timeline per store, where a running maximum of the expiry date gives the end of coverage.
    This avoids joining a sales day to multiple terms and double-counting it.
    """
    daily_sales = (
        filter_paid_sales(sales)
        .groupBy("store_id", F.col("trx_date").alias("day"))
        .agg(F.count("*").alias("row_count"), F.sum("trx_count").alias("trx"))
    )
    term_starts = (
        terms(payments)
        .groupBy("store_id", F.col("activated_date").alias("day"))
        .agg(F.max("expire_date").alias("expire_date"))
    )
    # The default range frame includes all rows for the current day, so a term covers its start date.
    running_window = Window.partitionBy("store_id").orderBy("day")
    unbounded_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    state = first_match(
        {
            "covered": F.col("days_lapsed") <= 0,
            "lapsed": F.col("days_lapsed") > 0,
            "trial": F.col("has_terms"),
        },
        otherwise="no_terms",
    )
    sum_exprs = [F.sum("row_count").alias("row_count"), F.sum("trx").alias("trx")]
    per_store = (
        daily_sales.unionByName(term_starts, allowMissingColumns=True)
        .withColumns(
            {
                "days_lapsed": F.datediff(
                    "day", F.max("expire_date").over(running_window)
                ),
                "has_terms": F.count("expire_date").over(unbounded_window) > 0,
            }
        )
        .filter(F.col("row_count").isNotNull())
        .groupBy(
            "store_id", F.trunc("day", "month").alias("month"), state.alias("state")
        )
        .agg(*sum_exprs, F.max("days_lapsed").alias("days_lapsed"))
    )
    longest_lapse = F.max(F.when(F.col("state") == "lapsed", F.col("days_lapsed")))
    return (
        per_store.groupBy(month_label("month").alias("trx_month"), "state")
        .agg(
            *sum_exprs,
            F.count("*").alias("store_count"),
            longest_lapse.alias("max_days_lapsed"),
        )
        .select(
            "trx_month", "state", "row_count", "store_count", "trx", "max_days_lapsed"
        )
    )


def subscription_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's continuous subscription periods and the gaps between them."""
    return merge_coverage_periods(Tables(spark, data_dir).payments)


def sales_by_subscription_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales by subscription state: subscribed, lapsed, on trial or never paid."""
    tables = Tables(spark, data_dir)
    return sales_by_coverage(tables.payments, tables.sales)
