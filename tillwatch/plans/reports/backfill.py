"""Backfill the cohort report for a range of run dates in a single pass over the sales."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.dates import DateRange, explode_date_range
from tillwatch.functions.labels import low_sales_flag
from tillwatch.operators.day_blocks import repartition_by_key, pack_days, explode_blocks
from tillwatch.operators.distinct import count_distinct_where
from tillwatch.operators.joins import skew_join
from tillwatch.operators.timelines import build_state_intervals
from tillwatch.plans.core.sales import sum_blocks_by_merchant, filter_paid_sales
from tillwatch.plans.core.status import build_active_intervals, build_window_deltas
from tillwatch.plans.reports.cohorts import (
    RUN_DATE,
    finalize_report,
    onboarding_counts,
    store_key,
)
from tillwatch.plans.reports.publish import ReportFolder
from tillwatch.plans.reports.summary import label_roster_entries
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources.tables import Tables
from tillwatch.sources.workspace import make_unique_path

log = logging.getLogger(__name__)


def build_report_history(
    roster: DataFrame,
    sales: DataFrame,
    stores: DataFrame,
    run_dates: DateRange,
    settings: Settings,
) -> DataFrame:
    """Build the cohort report for every run date from the current input data.

    Only the two activity counts depend on the run date. The rest are computed once and reused.
    """
    entries = label_roster_entries(roster, settings).filter(
        F.col("acc_date").isNotNull()
    )
    active_intervals = _build_report_active_intervals(
        roster, sales, stores, run_dates, settings
    )
    daily_counts = _count_activity_by_date(
        entries, active_intervals, run_dates, settings
    )
    static_counts = count_distinct_where(
        entries, ["acc_date"], onboarding_counts(settings)
    )
    return finalize_report(daily_counts.join(static_counts, "acc_date"), settings)


def _build_report_active_intervals(
    roster: DataFrame,
    sales: DataFrame,
    stores: DataFrame,
    run_dates: DateRange,
    settings: Settings,
) -> DataFrame:
    """Return the date intervals in which each merchant is active.

    Each day contributes 1 minus its number of low-sales flags to ``good_days``. This can be
    negative under the classic rules, which flag each sales row separately.
    """
    trx_count = F.col("trx_count")
    daily_total = F.col("summed")
    if settings.corrected:
        row_value = trx_count
        low_flags = low_sales_flag(daily_total, settings)
    else:
        row_value = low_sales_flag(trx_count, settings)
        low_flags = daily_total
    paid_sales = filter_paid_sales(
        sales, run_dates.with_lead_in(settings.lookback_days)
    )
    blocks = sum_blocks_by_merchant(
        pack_days(paid_sales, ["store_id"], "trx_date", row_value), roster, stores
    )
    daily_scores = (
        explode_blocks(repartition_by_key(blocks, "url_id"), "trx_date", "summed")
        .select("url_id", "trx_date", (1 - low_flags).alias("good_days"))
        .filter(F.col("good_days") != 0)
    )
    return build_active_intervals(
        build_window_deltas(daily_scores, "url_id", settings), run_dates, settings
    )


def _count_activity_by_date(
    entries: DataFrame,
    active_intervals: DataFrame,
    run_dates: DateRange,
    settings: Settings,
) -> DataFrame:
    """Compute ``active_merchant`` and ``non_active_merchant`` per cohort and run date.

    A store id can map to multiple merchants. It counts as active while any of them is active, and
    as inactive while any is inactive, so each key tracks a running count of both.
    """
    keys = ["acc_date", "counted"]
    merchant_keys = entries.select(
        "acc_date", F.col(store_key(settings)).alias("counted"), "url_id"
    )
    merchant_keys = merchant_keys.distinct()

    def make_event(day: Column, active_delta: int, inactive_delta: int) -> Column:
        deltas = (
            F.lit(active_delta).alias("active"),
            F.lit(inactive_delta).alias("inactive"),
        )
        return F.struct(day.alias("day"), *deltas)

    initial_events = merchant_keys.select(
        *keys, F.inline(F.array(make_event(F.lit(run_dates.first), 0, 1)))
    )
    transitions = skew_join(merchant_keys, active_intervals, "url_id", "inner").select(
        *keys,
        F.inline(
            F.array(
                make_event(F.col("first_day"), 1, -1),
                make_event(F.date_add("last_day", 1), -1, 1),
            )
        ),
    )
    status_flags = F.struct(
        (F.col("active") > 0).alias("active"), (F.col("inactive") > 0).alias("inactive")
    )
    intervals = build_state_intervals(
        initial_events.unionByName(transitions), keys, run_dates, status_flags
    )

    # Null keys produce intervals with a count of 0, so a sum is null only when no entry matches.
    return (
        intervals.groupBy("acc_date", "state", "first_day", "last_day")
        .agg(F.count("counted").alias("keys"))
        .withColumn(RUN_DATE, explode_date_range("first_day", "last_day"))
        .groupBy("acc_date", RUN_DATE)
        .agg(
            F.sum(F.when(F.col("state.active"), F.col("keys"))).alias(
                "active_merchant"
            ),
            F.sum(F.when(F.col("state.inactive"), F.col("keys"))).alias(
                "non_active_merchant"
            ),
        )
    )


def backfill_history(
    tables: Tables, output_dir: str, run_dates: DateRange, settings: Settings
) -> DataFrame:
    """Overwrite only the history rows for ``run_dates`` and return the full history table."""
    history = ReportFolder(tables.spark, output_dir).history
    reports = build_report_history(
        tables.roster, tables.sales, tables.stores, run_dates, settings
    )
    history.replace(reports, run_dates)
    log.info("Rebuilt %s to %s in %s", run_dates.first, run_dates.last, history.path)
    return history.read()


def report_history_backfill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backfill the daily cohort report history from the first full window to the run date."""
    output_dir = make_unique_path(spark, "reports")
    return backfill_history(
        Tables(spark, data_dir), output_dir, settings.run_dates, settings
    )
