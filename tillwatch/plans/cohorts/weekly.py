"""Weekly active merchant trends per cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions.dates import week_end_date
from tillwatch.plans.core.roster import cohort_members
from tillwatch.plans.core.status import (
    count_active_by_cohort,
    build_active_intervals,
    build_good_day_deltas,
)
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources.tables import Tables

SMOOTHING_WEEKS = 4


def compute_weekly_activity(
    roster: DataFrame, sales: DataFrame, stores: DataFrame, settings: Settings
) -> DataFrame:
    """Compute weekly active merchant counts, status transitions and a moving average per cohort.

    Transitions are relative to the previous week, so they are null on the first run date.
    """
    run_dates = settings.weekly_run_dates
    deltas = build_good_day_deltas(roster, sales, stores, run_dates, settings)
    # Deltas apply on the next weekly run date, so changes that cancel out within a week are ignored.
    weekly_deltas = deltas.withColumn("day", week_end_date("day", run_dates.last))
    active_intervals = build_active_intervals(weekly_deltas, run_dates, settings)

    cohort_window = Window.partitionBy("acc_date").orderBy("run_date")
    active = F.col("active_merchants")
    became_active = F.col("became_active")
    previous_active = F.lag(active).over(cohort_window)
    return count_active_by_cohort(
        cohort_members(roster), active_intervals, run_dates, step_days=7
    ).withColumns(
        {
            "became_active": F.when(previous_active.isNotNull(), became_active),
            "became_non_active": previous_active + became_active - active,
            "active_mean_4w": F.avg(active).over(
                cohort_window.rowsBetween(1 - SMOOTHING_WEEKS, 0)
            ),
        }
    )


def cohort_weekly_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each cohort's weekly active merchant counts and status transitions."""
    tables = Tables(spark, data_dir)
    return compute_weekly_activity(tables.roster, tables.sales, tables.stores, settings)
