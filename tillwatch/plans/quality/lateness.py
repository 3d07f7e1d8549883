"""Arrival lag of sales rows and the impact of late-arriving data on historical statuses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions.dates import explode_date_range, month_label
from tillwatch.functions.numbers import sum_where
from tillwatch.operators.timelines import date_spine, build_state_intervals
from tillwatch.plans.core.status import (
    build_arrival_blocks,
    has_enough_good_days,
    find_good_day_revisions,
    window_exit_date,
)
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources.tables import Tables


def compute_arrival_lags(sales: DataFrame) -> DataFrame:
    """Aggregate paid sales by month and arrival lag in days, with the cumulative share of rows."""
    lag_days = F.datediff(F.col("loaded_at").cast("date"), "trx_date")
    lag_counts = (
        sales.filter((F.col("is_paid") == 1) & F.col("trx_date").isNotNull())
        .groupBy(
            F.trunc("trx_date", "month").alias("month"), lag_days.alias("lag_days")
        )
        .agg(
            F.count("*").alias("row_count"),
            F.coalesce(F.sum("trx_count"), F.lit(0)).alias("trx"),
        )
    )
    running_window = Window.partitionBy("month").orderBy("lag_days")
    month_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    arrived_share = F.sum("row_count").over(running_window) / F.sum("row_count").over(
        month_window
    )
    return lag_counts.select(
        month_label("month").alias("trx_month"),
        "lag_days",
        "row_count",
        "trx",
        arrived_share.alias("arrived_share"),
    )


def compute_status_restatements(
    roster: DataFrame, sales: DataFrame, stores: DataFrame, settings: Settings
) -> DataFrame:
    """Compare point-in-time and restated active merchant counts for each past run date.

    A revision affects the point-in-time status ("then") from its arrival date, and the restated
    status ("now") from its transaction date.
    """
    delta, zero = F.col("good_days"), F.lit(0)

    def make_event(day: Column, then_delta: Column, now_delta: Column) -> Column:
        return F.struct(
            day.alias("day"), then_delta.alias("good_then"), now_delta.alias("good_now")
        )

    events = F.array(
        make_event(F.col("known_on"), delta, zero),
        make_event(F.col("trx_date"), zero, delta),
        make_event(window_exit_date(settings), -delta, -delta),
    )
    sales_history = sales.filter(settings.history.holds("trx_date"))
    revisions = find_good_day_revisions(
        build_arrival_blocks(roster, sales_history, stores, settings), settings
    )
    status_flags = F.struct(
        has_enough_good_days("good_then", settings).alias("then"),
        has_enough_good_days("good_now", settings).alias("now"),
    )
    active_then = F.col("state")["then"]
    active_now = F.col("state")["now"]
    counts = (
        build_state_intervals(
            revisions.select("url_id", F.inline(events)),
            ["url_id"],
            settings.run_dates,
            status_flags,
        )
        .filter(active_then | active_now)
        .groupBy("state", "first_day", "last_day")
        .agg(F.count("*").alias("merchants"))
        .withColumn("run_date", explode_date_range("first_day", "last_day"))
        .groupBy("run_date")
        .agg(
            sum_where(active_then, "merchants").alias("active_then"),
            sum_where(active_now, "merchants").alias("active_now"),
            sum_where(active_now & ~active_then, "merchants").alias("missed_active"),
            sum_where(active_then & ~active_now, "merchants").alias("false_active"),
        )
    )
    run_dates = date_spine(sales.sparkSession, settings.run_dates, "run_date")
    return run_dates.join(counts, "run_date", "left").na.fill(0)


def sales_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales arrival lag distribution, to show when a day is complete enough to report."""
    return compute_arrival_lags(Tables(spark, data_dir).sales)


def late_sales_restatement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the merchants misclassified on each past run date because of late-arriving sales."""
    tables = Tables(spark, data_dir)
    return compute_status_restatements(
        tables.roster, tables.sales, tables.stores, settings
    )
