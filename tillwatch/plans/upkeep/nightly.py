"""Nightly batch pipeline: update the stored roster and sales, then publish the reports.

Every step is idempotent, so a failed run can be retried, and the next run catches up after a missed
one. A failed step aborts the run before anything is published.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.joins import skew_join
from tillwatch.plans.core.roster import merchants
from tillwatch.plans.reports.cohorts import RUN_DATE
from tillwatch.plans.reports.publish import (
    ReportFolder,
    RowsWritten,
    publish_all_periods,
)
from tillwatch.plans.upkeep.roster_merge import (
    apply_edits,
    read_current_roster,
    quarantine_edits,
    stored_roster,
    winning_edits,
)
from tillwatch.plans.upkeep.sales_merge import SalesCdcTable
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources import schemas
from tillwatch.sources.tables import Tables
from tillwatch.sources.versioned import UpsertTable, version_to_date, date_to_version
from tillwatch.sources.workspace import materialize, make_unique_path

# Default run dates for the named query: two consecutive days, then one after a gap.
SAMPLE_RUN_DATES = (date(2024, 2, 5), date(2024, 2, 6), date(2024, 2, 11))


def run_nightly_batch(
    tables: Tables, output_dir: str, settings: Settings
) -> RowsWritten:
    """Apply the edits and changes made through the run date, and publish the three report tables.

    The input roster and sales are read only on the first run, to initialize the stored tables.
    """
    stores = tables.for_reports.stores
    roster = update_roster(tables, f"{output_dir}/stored_roster", settings.run_date)
    sales = update_sales(tables, f"{output_dir}/merged_sales", settings.run_date)
    updated_tables = Tables(
        tables.spark, roster=roster, sales_daily=sales, stores=stores
    )
    return publish_all_periods(
        updated_tables, output_dir, settings, replace_history=True
    )


def update_roster(tables: Tables, folder: str, run_date: date) -> DataFrame:
    """Apply pending edits through ``run_date`` and return the stored roster.

    Applied edits are retained. A merchant with a new edit is patched from its full edit history, so
    a late-arriving edit cannot overwrite a newer one.
    """
    spark = tables.spark
    applied_edits = UpsertTable(
        spark, f"{folder}/applied_edits", schemas.ROSTER_EDITS, ["edit_id"]
    )
    run_version = date_to_version(run_date)
    latest_version = applied_edits.latest_version()
    if latest_version is not None and latest_version > run_version:
        raise ValueError(
            f"the stored tables have already moved on to {version_to_date(latest_version)}"
        )

    previous_edits = applied_edits.read(before=run_version)
    eligible_edits = tables.roster_edits.filter(
        F.col("edited_at").cast("date") <= run_date
    ).distinct()
    new_edits = materialize(
        eligible_edits.join(previous_edits, "edit_id", "left_anti"), "new-edits"
    )
    edits = previous_edits.unionByName(new_edits)
    latest_edits = winning_edits(
        skew_join(edits, merchants(new_edits), "url_id", "left_semi")
    )

    roster_table = stored_roster(spark, folder)
    quarantine_edits(edits, folder)
    roster_table.write(
        apply_edits(read_current_roster(roster_table, tables), latest_edits)
    )
    applied_edits.upsert(new_edits, run_version)
    return read_current_roster(roster_table, tables)


def update_sales(tables: Tables, folder: str, run_date: date) -> DataFrame:
    """Merge pending changes through ``run_date`` and return the stored sales."""
    sales_table = SalesCdcTable(tables.spark, folder)
    if not sales_table.exists():
        sales_table.initialize(tables.sales)
    sales_table.merge(
        tables.sales_changes.filter(F.col("changed_at").cast("date") <= run_date)
    )
    return sales_table.read()


def nightly_update_and_publish(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    nights: Sequence[date] = SAMPLE_RUN_DATES,
) -> DataFrame:
    """Run the batch for each date in a new directory and return the history with per-run totals."""
    tables = Tables(spark, data_dir)
    output_dir = make_unique_path(spark, "nightly")
    reports = ReportFolder(spark, output_dir)
    totals = {}
    for run_date in nights:
        rows_written = run_nightly_batch(tables, output_dir, settings.on(run_date))
        trx = reports.read_daily().agg(F.sum("trx_count")).first()[0]
        totals[run_date] = {
            **rows_written.snapshot_sizes(),
            "daily_trx": F.lit(trx).cast("bigint"),
        }
    history = reports.history.read()
    run_reports = (
        history.filter(F.col(RUN_DATE) == run_date).withColumns(totals[run_date])
        for run_date in totals
    )
    return reduce(DataFrame.unionByName, run_reports)
