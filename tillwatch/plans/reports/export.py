"""Export the published tables as sorted CSV with the headers downstream spreadsheets expect."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.names import resolve_name_collisions
from tillwatch.plans.reports.cohorts import PERCENTAGES, RUN_DATE, cohort_report
from tillwatch.plans.reports.publish import PublishRun, ReportFolder
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources.csv_files import read_cells, sort_for_export, write_csv
from tillwatch.sources.schemas import ROSTER_HEADERS
from tillwatch.sources.tables import Tables
from tillwatch.sources.workspace import make_unique_path

# Downstream spreadsheets depend on these exact headers, including the odd spelling and spacing.
DAILY_HEADERS = {"trx_date": "date_trx_days", "trx_count": "Number of Transaction"}
REPORT_HEADERS = {
    "data_collection_date": "Data Collection Date",
    "acc_date": "acc_date",
    "store_acq": "Store Acq",
    "total_onboard": "Total Onboard",
    "total_onboard_by_support": "total_onboard_by_support",
    "regular_onboard": "Reguler Onboard",
    "late_onboard": "Late Onboard",
    "self_onboard": "Self_onboard",
    "no_onboard_req": "No Onboard Req",
    "active_merchant": "Active Merchant",
    "non_active_merchant": "Non Active Merchant",
    "active_by_product": "Active Merchant By Product",
    "non_active_by_product": "Non active Merchant By Product",
    "merchant_not_found": "Merchant Not Found",
    "pct_onboard_acq": "% Onboard  Acq",
    "pct_cohort_merchant": "% Cohort Merchant",
}
_DAY_COLUMN = re.compile(r"trx_(\d{4})(\d\d)(\d\d)")


def export_report(report: DataFrame, output_dir: str) -> str:
    """Overwrite the export of a report or its history with one CSV file and return the directory.

    Writing a single partition is safe because the table has one row per run date and cohort.
    """
    export_dir = f"{output_dir}/cohort_report_csv"
    formatted = (
        report.repartition(1)
        .sortWithinPartitions(RUN_DATE, "acc_date")
        .withColumns({name: _cast_two_decimals(name) for name in PERCENTAGES})
        .select(*(F.col(name).alias(header) for name, header in REPORT_HEADERS.items()))
    )
    write_csv(formatted, export_dir)
    return export_dir


def export_snapshots(folder: ReportFolder) -> dict[str, str]:
    """Overwrite the CSV exports next to both snapshots and return their directories by table name.

    The snapshots grow with the roster, so each is sorted in parallel into multiple files.
    """
    export_dirs = {
        "daily_activity": f"{folder.daily_path}_csv",
        "merchant_summary": f"{folder.summary_path}_csv",
    }
    daily = folder.read_daily().withColumnsRenamed(DAILY_HEADERS)
    summary = folder.read_summary().withColumn("avg_trx", _cast_two_decimals("avg_trx"))
    renamed_summary = summary.toDF(*_summary_headers(summary.columns))
    for df, export_dir in zip(
        (daily, renamed_summary), export_dirs.values(), strict=True
    ):
        write_csv(sort_for_export(df), export_dir)
    return export_dirs


def export_published(folder: ReportFolder) -> None:
    """Overwrite the CSV exports next to the three published tables."""
    export_snapshots(folder)
    export_report(folder.history.read(), folder.path)


def _cast_two_decimals(column: str) -> Column:
    return F.col(column).cast("decimal(24, 2)")


def _summary_headers(columns: list[str]) -> list[str]:
    """Map summary columns to export headers. Extra columns keep their names unless they collide."""
    header_map = {**ROSTER_HEADERS, "onboard_month": ROSTER_HEADERS["onboard_date"]}
    extra_start = columns.index("store_id_exists") + 1
    headers = [
        header_map.get(name, _DAY_COLUMN.sub(r"\1-\2-\3", name))
        for name in columns[:extra_start]
    ]
    return [*headers, *resolve_name_collisions(columns[extra_start:], headers).values()]


def report_sheet_export(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export the cohort report to CSV and return one row per exported cell."""
    report = cohort_report(spark, data_dir, settings)
    return read_cells(spark, export_report(report, make_unique_path(spark, "reports")))


def snapshot_sheet_export(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export daily activity and the merchant summary to CSV and return one row per cell."""
    folder = ReportFolder(spark, make_unique_path(spark, "reports"))
    job = PublishRun(Tables(spark, data_dir), folder, settings)
    job.write_daily()
    job.write_summary()
    daily, summary = (
        read_cells(spark, export_dir).select(F.lit(sheet).alias("sheet"), "*")
        for sheet, export_dir in export_snapshots(folder).items()
    )
    return daily.union(summary)
