"""Nightly job that overwrites both snapshots, then adds the cohort report to its history table."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.dates import DateRange, timestamp_ntz_literal
from tillwatch.operators.joins import prefilter_by_keys
from tillwatch.plans.core.roster import (
    drop_blank_rows,
    filter_by_period,
    get_max_period,
)
from tillwatch.plans.core.window import pivot_window
from tillwatch.plans.reports.cohorts import REPORT_SCHEMA, RUN_DATE, summarize_cohorts
from tillwatch.plans.reports.daily import DAILY_SCHEMA, build_daily_activity
from tillwatch.plans.reports.summary import score_entries
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources.sinks import ReportHistoryTable, write_snapshot_with_count
from tillwatch.sources.tables import Tables
from tillwatch.sources.workspace import make_unique_path

log = logging.getLogger(__name__)

# Each edition has its own subdirectory, so jobs sharing an output directory cannot collide.
ALL_PERIODS = "all_periods"
LATEST_PERIOD = "latest_period"
NEW_MERCHANTS = "new_merchants"
EDITIONS = (ALL_PERIODS, LATEST_PERIOD, NEW_MERCHANTS)


class ReportFolder:
    """Paths and readers for one edition of the three published tables."""

    def __init__(
        self, spark: SparkSession, output_dir: str, edition: str = ALL_PERIODS
    ):
        self.spark = spark
        self.path = f"{output_dir}/{edition}"
        self.daily_path = f"{self.path}/daily_activity"
        self.summary_path = f"{self.path}/merchant_summary"
        self.history = ReportHistoryTable(
            spark, f"{self.path}/cohort_report", REPORT_SCHEMA, RUN_DATE
        )

    def read_daily(self) -> DataFrame:
        return self.spark.read.schema(DAILY_SCHEMA).parquet(self.daily_path)

    def read_summary(self) -> DataFrame:
        """Read the merchant summary snapshot. Its day columns depend on the run that wrote it."""
        return self.spark.read.parquet(self.summary_path)


@dataclass(frozen=True)
class RowsWritten:
    daily_activity: int
    merchant_summary: int
    cohort_report: int

    def snapshot_sizes(self) -> dict[str, Column]:
        return {
            "daily_rows": F.lit(self.daily_activity).cast("bigint"),
            "summary_rows": F.lit(self.merchant_summary).cast("bigint"),
        }


class PublishRun:
    """One run of the nightly job.

    Each table is built from the previous step's stored output, so all three reflect the same
    sales. The history is written last, so a run that fails earlier leaves it unchanged and is safe
    to retry. The constructor opens and validates all inputs before anything is written.

    Args:
        roster: A small set of entries to report on instead of the full roster. Most other stores'
            sales are then filtered out at the scan.
        loaded_before: Ignore sales rows loaded at or after this time.
        replace_history: Overwrite the run date's history rows, making the run idempotent. By
            default every run appends, so a rerun adds duplicate rows.
    """

    def __init__(
        self,
        tables: Tables,
        folder: ReportFolder,
        settings: Settings,
        *,
        roster: DataFrame | None = None,
        loaded_before: datetime | None = None,
        replace_history: bool = False,
    ):
        inputs = tables.for_reports
        self._roster = drop_blank_rows(inputs.roster if roster is None else roster)
        self._stores = inputs.stores
        if loaded_before is None:
            self._sales = inputs.sales
        else:
            self._sales = tables.sales.filter(
                F.col("loaded_at") < timestamp_ntz_literal(loaded_before)
            )
        if roster is not None:
            self._sales = prefilter_by_keys(self._sales, roster, ["store_id"])
        self._folder = folder
        self._settings = settings
        self._replace_history = replace_history

    def run(self) -> RowsWritten:
        row_counts = RowsWritten(
            self.write_daily(), self.write_summary(), self.write_history()
        )
        log.info(
            "Published %s to %s: %s",
            self._settings.run_date,
            self._folder.path,
            row_counts,
        )
        return row_counts

    def write_daily(self) -> int:
        daily = build_daily_activity(
            self._roster, self._sales, self._stores, self._settings
        )
        return write_snapshot_with_count(daily, self._folder.daily_path)

    def write_summary(self) -> int:
        windows = pivot_window(self._folder.read_daily(), "url_id", self._settings)
        summary = score_entries(self._roster, windows, self._settings)
        return write_snapshot_with_count(summary, self._folder.summary_path)

    def write_history(self) -> int:
        report = summarize_cohorts(self._folder.read_summary(), self._settings)
        if self._replace_history:
            run_date_range = DateRange.ending(self._settings.run_date, 1)
            return self._folder.history.replace(report, run_date_range)
        return self._folder.history.append(report)


def publish_all_periods(
    tables: Tables, output_dir: str, settings: Settings, replace_history: bool = False
) -> RowsWritten:
    """Publish the three tables for the full roster."""
    folder = ReportFolder(tables.spark, output_dir, ALL_PERIODS)
    return PublishRun(tables, folder, settings, replace_history=replace_history).run()


def publish_latest_period(
    tables: Tables, output_dir: str, settings: Settings, replace_history: bool = False
) -> tuple[str | None, RowsWritten]:
    """Publish the three tables for the latest roster period. Return the period and row counts."""
    period = get_max_period(tables.for_reports.roster)
    if period is None:
        tables.require("roster", ["period"])
    log.info("The latest roster period is %s", period)
    folder = ReportFolder(tables.spark, output_dir, LATEST_PERIOD)
    roster = filter_by_period(tables.for_reports.roster, period)
    job = PublishRun(
        tables, folder, settings, roster=roster, replace_history=replace_history
    )
    return period, job.run()


def publish_cohort_reports(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the nightly job in a new directory and return its history with snapshot row counts."""
    output_dir = make_unique_path(spark, "reports")
    row_counts = publish_all_periods(Tables(spark, data_dir), output_dir, settings)
    return (
        ReportFolder(spark, output_dir)
        .history.read()
        .withColumns(row_counts.snapshot_sizes())
    )


def publish_latest_period_reports(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the latest-period job in a new directory. Return its history with snapshot row counts."""
    output_dir = make_unique_path(spark, "reports")
    period, row_counts = publish_latest_period(
        Tables(spark, data_dir), output_dir, settings
    )
    history = ReportFolder(spark, output_dir, LATEST_PERIOD).history.read()
    return history.withColumns(
        {"period": F.lit(period).cast("string"), **row_counts.snapshot_sizes()}
    )
