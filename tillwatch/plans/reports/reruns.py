"""Simulate how reruns affect the report history in append and replace modes."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.dates import midnight_after
from tillwatch.plans.reports.publish import PublishRun, ReportFolder
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources.tables import Tables
from tillwatch.sources.workspace import make_unique_path


def report_history_append(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the append-mode history after two nightly runs with a noon run in between.

    Each run reads only the sales loaded before it started. The run date appears twice, and
    late-arriving sales never update rows written by an earlier run.
    """
    tables = Tables(spark, data_dir)
    folder = ReportFolder(spark, make_unique_path(spark, "reports"))
    today = settings.run_date
    yesterday = settings.run_date - timedelta(1)
    runs = [
        (yesterday, midnight_after(yesterday)),
        (today, datetime.combine(today, time(12))),
        (today, midnight_after(today)),
    ]
    for run_date, started_at in runs:
        PublishRun(
            tables, folder, settings.on(run_date), loaded_before=started_at
        ).run()
    return folder.history.read()


def publish_restart_after_stop(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the replace-mode history after an interrupted run, a retry and a rerun.

    The result has one row per run date and cohort. ``snapshot_from`` and ``snapshot_to`` give the
    date range of the final daily snapshot.
    """
    tables = Tables(spark, data_dir)
    folder = ReportFolder(spark, make_unique_path(spark, "reports"))
    previous_day_settings = settings.on(settings.run_date - timedelta(1))
    PublishRun(tables, folder, previous_day_settings, replace_history=True).run()

    interrupted_job, retry_job, rerun_job = (
        PublishRun(tables, folder, settings, replace_history=True) for _ in range(3)
    )
    interrupted_job.write_daily()
    retry_job.run()
    rerun_job.run()

    min_date, max_date = (
        folder.read_daily().agg(F.min("trx_date"), F.max("trx_date")).first()
    )
    return folder.history.read().withColumns(
        {
            "snapshot_from": F.lit(min_date).cast("date"),
            "snapshot_to": F.lit(max_date).cast("date"),
        }
    )
