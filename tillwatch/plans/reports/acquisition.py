"""Acquisition job: extract a roster of merchants who first paid in the last three months."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.dates import DateRange, add_months, month_end, month_label
from tillwatch.plans.core.payments import get_first_payments
from tillwatch.plans.reports.publish import (
    NEW_MERCHANTS,
    PublishRun,
    ReportFolder,
    RowsWritten,
)
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources import schemas
from tillwatch.sources.sinks import RowCounter, write_snapshot
from tillwatch.sources.tables import Tables
from tillwatch.sources.workspace import make_unique_path

log = logging.getLogger(__name__)


def build_new_merchant_roster(
    payments: DataFrame, stores: DataFrame, end_date: date, months: int = 3
) -> DataFrame:
    """Build a roster of stores whose first-ever payment is in the ``months`` up to ``end_date``.

    Full payment rows, including their long notes, are read only for that range. Earlier payments
    are pruned to store ids, which is enough to exclude renewals.
    """
    date_range = DateRange(add_months(end_date, -months), end_date)
    existing_stores = (
        payments.filter(F.col("paid_on") < date_range.first)
        .select("store_id")
        .distinct()
    )
    formatted_dates = {
        "period": month_label(F.lit(end_date)),
        "payment_date": month_label("paid_on"),
        "expire_date": F.col("expire_date").cast("string"),
        "activated_date": F.col("activated_date").cast("string"),
    }
    return (
        get_first_payments(payments.filter(date_range.holds("paid_on")))
        .join(existing_stores, "store_id", "left_anti")
        .join(stores.select("store_id", "url_id"), "store_id", "left")
        .withColumns(formatted_dates)
        .select(schemas.ROSTER.names)
    )


def extract_new_merchants(tables: Tables, output_dir: str, end_date: date) -> DataFrame:
    """Overwrite the extracted roster under ``output_dir`` and return the written table."""
    path = f"{output_dir}/{NEW_MERCHANTS}/roster"
    roster = build_new_merchant_roster(
        tables.payments, tables.for_reports.stores, end_date
    )
    row_counter = RowCounter()
    snapshot = write_snapshot(row_counter.watch(roster), path)
    log.info(
        "Wrote %d merchants acquired up to %s to %s", row_counter.value, end_date, path
    )
    return snapshot


def extract_and_publish(
    tables: Tables, output_dir: str, settings: Settings, replace_history: bool = False
) -> RowsWritten:
    """Extract the merchants acquired up to the run date, then publish the three tables for them.

    The publish job reads the extract's output, so nothing is published if the extract fails.
    """
    roster = extract_new_merchants(tables, output_dir, settings.run_date)
    folder = ReportFolder(tables.spark, output_dir, NEW_MERCHANTS)
    job = PublishRun(
        tables, folder, settings, roster=roster, replace_history=replace_history
    )
    return job.run()


def acquisition_extract(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extract the merchants who first paid in the three months up to the end of the run month."""
    output_dir = make_unique_path(spark, "reports")
    return extract_new_merchants(
        Tables(spark, data_dir), output_dir, month_end(settings.run_date)
    )


def acquisition_to_cohort_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the month-end cohort report from payments, bypassing the manually maintained roster."""
    output_dir = make_unique_path(spark, "reports")
    month_end_settings = settings.on(month_end(settings.run_date))
    extract_and_publish(Tables(spark, data_dir), output_dir, month_end_settings)
    return ReportFolder(spark, output_dir, NEW_MERCHANTS).history.read()
