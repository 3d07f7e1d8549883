"""Ingest support worksheets into a typed roster, quarantine invalid rows and publish reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.plans.reports.publish import PublishRun, ReportFolder, RowsWritten
from tillwatch.plans.reports.summary import summary_columns
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources.schemas import REPORT_COLUMNS
from tillwatch.sources.sinks import QuarantineSplit, write_with_quarantine
from tillwatch.sources.tables import Tables
from tillwatch.sources.worksheets import VERDICT_OK, map_extra_columns, parse_worksheets
from tillwatch.sources.workspace import make_unique_path


def ingest_worksheets(
    sheets: DataFrame, output_dir: str, extra_columns: Mapping[str, str] | None = None
) -> QuarantineSplit:
    """Write valid rows as a roster and quarantine the rest with their verdict and raw cells."""
    is_rejected = F.col("verdict") != VERDICT_OK
    parsed = parse_worksheets(sheets, extra_columns).withColumn(
        "cells", F.when(is_rejected, F.col("cells"))
    )
    return write_with_quarantine(parsed, is_rejected, f"{output_dir}/ingested_sheets")


def publish_worksheets(
    tables: Tables, output_dir: str, settings: Settings, replace_history: bool = False
) -> tuple[dict[str, str], RowsWritten]:
    """Ingest the worksheets and publish the three report tables from their valid rows.

    The summary also includes each entry's ``sheet_id`` and ``row_no`` and the extra columns of all
    sheets. Returns the header-to-name mapping of those extra columns and the written row counts.
    """
    inputs = tables.for_reports
    sheets = inputs.roster_sheets
    sales = inputs.sales
    stores = inputs.stores
    extra_columns = map_extra_columns(sheets)
    roster = ingest_worksheets(sheets, output_dir, extra_columns).accepted.drop(
        "verdict", "cells"
    )
    ingested = Tables(tables.spark, roster=roster, sales_daily=sales, stores=stores)
    folder = ReportFolder(tables.spark, output_dir)
    return (
        extra_columns,
        PublishRun(ingested, folder, settings, replace_history=replace_history).run(),
    )


def publish_from_worksheets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish from the worksheets and return the summary with each entry's support desk."""
    inputs = Tables(spark, data_dir).for_reports
    output_dir = make_unique_path(spark, "reports")
    sales = inputs.sales.select(REPORT_COLUMNS["sales_daily"])
    stores = inputs.stores.select(REPORT_COLUMNS["stores"])
    projected_tables = Tables(spark, data_dir, sales_daily=sales, stores=stores)
    extra_columns, _ = publish_worksheets(projected_tables, output_dir, settings)
    desk = (
        F.col(extra_columns["Desk"])
        if "Desk" in extra_columns
        else F.lit(None).cast("string")
    )
    summary = ReportFolder(spark, output_dir).read_summary()
    return summary.select(
        "sheet_id", "row_no", *summary_columns(settings), desk.alias("desk")
    )


def roster_sheet_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the worksheets and return each row's report columns and validation verdict."""
    ingested = ingest_worksheets(
        Tables(spark, data_dir).roster_sheets, make_unique_path(spark, "sheets")
    )
    return ingested.accepted.unionByName(ingested.quarantined).select(
        "sheet_id",
        "row_no",
        "period",
        "store_id",
        "url_id",
        "payment_date",
        "product_count",
        "onboard_date",
        "verdict",
    )
