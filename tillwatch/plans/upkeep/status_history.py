"""Track merchant status in an SCD Type 2 table, since the overwritten snapshot keeps no history."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions.dates import DateRange
from tillwatch.functions.labels import status_label
from tillwatch.plans.core.roster import merchants
from tillwatch.plans.core.status import build_active_intervals, build_good_day_deltas
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources.tables import Tables
from tillwatch.sources.versioned import UpsertTable, version_to_date, date_to_version
from tillwatch.sources.workspace import make_unique_path

_SCHEMA = "url_id string, version_no int, status string, valid_from date, valid_to date"


class StatusHistory:
    """One row per merchant and status interval; the current version has a null ``valid_to``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = UpsertTable(spark, folder, _SCHEMA, ["url_id", "version_no"])

    def read(self) -> DataFrame:
        return self._table.read()

    def known_through(self) -> date | None:
        latest_version = self._table.latest_version()
        return None if latest_version is None else version_to_date(latest_version)

    def extend(self, tables: Tables, settings: Settings) -> None:
        """Extend the history to the run date, reading only sales within the new dates' windows.

        Stored dates are never recomputed, so the operation is idempotent.
        """
        last_processed = self.known_through()
        start_date = (
            settings.run_dates.first
            if last_processed is None
            else last_processed + timedelta(1)
        )
        new_dates = DateRange(start_date, settings.run_date)
        if not new_dates:
            return
        deltas = build_good_day_deltas(
            tables.roster, tables.sales, tables.stores, new_dates, settings
        )
        status_changes = _find_status_changes(
            merchants(tables.roster),
            build_active_intervals(deltas, new_dates, settings),
            new_dates,
        )
        current = self.read().filter(F.col("valid_to").isNull())
        self._table.upsert(
            _build_scd2_updates(current, status_changes),
            date_to_version(settings.run_date),
        )


def _find_status_changes(
    all_merchants: DataFrame, active_intervals: DataFrame, dates: DateRange
) -> DataFrame:
    """Return each merchant's status on the first date and on every date it changes."""

    def make_event(day: Column, is_active: bool) -> Column:
        return F.struct(day.alias("valid_from"), F.lit(is_active).alias("active"))

    events = F.array(
        make_event(F.col("first_day"), True),
        make_event(F.date_add("last_day", 1), False),
    )
    return (
        active_intervals.select("url_id", F.inline(events))
        .union(all_merchants.select("url_id", F.lit(dates.first), F.lit(False)))
        .filter(dates.holds("valid_from"))
        .repartition("url_id")
        .groupBy("url_id", "valid_from")
        .agg(status_label(F.bool_or("active")).alias("status"))
    )


def _build_scd2_updates(current: DataFrame, status_changes: DataFrame) -> DataFrame:
    """Return the rows to upsert: new versions and the current versions that they close."""
    merchant_window = Window.partitionBy("url_id").orderBy("valid_from")
    version_offset = (
        F.coalesce(F.first("version_no").over(merchant_window), F.lit(1)) - 1
    )
    return (
        current.unionByName(status_changes, allowMissingColumns=True)
        .withColumn(
            "continues",
            F.col("status").eqNullSafe(F.lag("status").over(merchant_window)),
        )
        .filter(~F.col("continues"))
        .withColumns(
            {
                "is_new": F.col("version_no").isNull(),
                "version_no": version_offset + F.row_number().over(merchant_window),
                "valid_to": F.date_sub(F.lead("valid_from").over(merchant_window), 1),
            }
        )
        .filter(F.col("is_new") | F.col("valid_to").isNotNull())
    )


def merchant_status_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each merchant's active and inactive periods as SCD Type 2 rows.

    The history is built up to a week before the run date and then extended to the run date.
    """
    tables = Tables(spark, data_dir)
    history = StatusHistory(spark, make_unique_path(spark, "status-history"))
    history.extend(tables, settings.on(settings.run_date - timedelta(weeks=1)))
    history.extend(tables, settings)
    return history.read()
