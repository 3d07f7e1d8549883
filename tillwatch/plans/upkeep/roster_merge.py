"""Upsert the support team's edits and newly acquired merchants into the stored roster.

Every merge writes a new version of the roster, so the previous one stays readable if a job fails.
``merge_action`` records how the latest merge affected each row.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillwatch.functions.dates import month_end
from tillwatch.operators.joins import skew_join
from tillwatch.operators.sizing import materialize_if_needed
from tillwatch.plans.core.roster import drop_blank_rows, get_roster_stores, merchants
from tillwatch.plans.reports.acquisition import build_new_merchant_roster
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources import schemas
from tillwatch.sources.sinks import write_snapshot
from tillwatch.sources.tables import Tables
from tillwatch.sources.versioned import SnapshotTable
from tillwatch.sources.workspace import make_unique_path

EDITABLE_COLUMNS = ["store_id", "payment_date", "product_count", "onboard_date"]


def stored_roster(spark: SparkSession, folder: str) -> SnapshotTable:
    schema = schemas.extend_schema(schemas.ROSTER, merge_action=StringType())
    return SnapshotTable(spark, f"{folder}/roster", schema)


def winning_edits(edits: DataFrame) -> DataFrame:
    """Return the latest non-null value of each editable column for each edited merchant.

    Edits are ordered by ``edited_at`` and then ``edit_id``. ``edits`` may be a streaming DataFrame.
    """

    def latest_non_null(name: str) -> Column:
        candidate = F.when(
            F.col(name).isNotNull(), F.struct("edited_at", "edit_id", name)
        )
        return F.max(candidate)[name].alias(name)

    return (
        edits.filter(F.col("url_id").isNotNull())
        .groupBy("url_id")
        .agg(*map(latest_non_null, EDITABLE_COLUMNS))
    )


def apply_edits(roster: DataFrame, latest_edits: DataFrame) -> DataFrame:
    """Upsert edits by ``url_id``: update all matching entries and insert one per new merchant."""
    patches = latest_edits.select("url_id", F.struct(*EDITABLE_COLUMNS).alias("patch"))
    merged_columns = {
        name: F.coalesce(F.col("patch")[name], name) for name in EDITABLE_COLUMNS
    }
    is_unchanged = F.struct(*merged_columns.values()) == F.struct(*EDITABLE_COLUMNS)
    existing_entries = skew_join(
        drop_blank_rows(roster), patches, "url_id"
    ).withColumns(
        {
            **merged_columns,
            "merge_action": F.when(is_unchanged, "kept").otherwise("updated"),
        }
    )
    new_entries = latest_edits.join(merchants(roster), "url_id", "left_anti")
    return _append_new_entries(existing_entries, new_entries, roster.columns)


def upsert_acquisitions(roster: DataFrame, acquisitions: DataFrame) -> DataFrame:
    """Upsert acquisitions into the roster by ``invoice_no``, preserving values entered by support.

    Matching entries have their null columns filled. An unmatched acquisition is inserted unless
    its store is already in the roster.
    """
    acquisitions = materialize_if_needed(acquisitions, "acquired")
    fillable_columns = [name for name in schemas.ROSTER.names if name != "invoice_no"]
    patches = acquisitions.select(
        "invoice_no", F.struct(*fillable_columns).alias("patch")
    )
    merged_columns = {
        name: F.coalesce(name, F.col("patch")[name]) for name in fillable_columns
    }
    is_unchanged = F.struct(*merged_columns.values()) == F.struct(*fillable_columns)
    existing_entries = skew_join(
        drop_blank_rows(roster), patches, "invoice_no"
    ).withColumns(
        {
            **merged_columns,
            "merge_action": F.when(is_unchanged, "kept").otherwise("filled"),
        }
    )
    unmatched = acquisitions.join(
        roster.select("invoice_no").distinct(), "invoice_no", "left_anti"
    )
    new_entries = unmatched.join(get_roster_stores(roster), "store_id", "left_anti")
    return _append_new_entries(existing_entries, new_entries, roster.columns)


def _append_new_entries(
    existing_entries: DataFrame, new_entries: DataFrame, columns: list[str]
) -> DataFrame:
    inserted = new_entries.withColumn("merge_action", F.lit("inserted"))
    existing = existing_entries.select(*columns, "merge_action")
    return existing.unionByName(inserted, allowMissingColumns=True)


def read_current_roster(table: SnapshotTable, tables: Tables) -> DataFrame:
    """Read the stored roster, falling back to the input roster if no version exists."""
    roster = tables.roster if table.latest_version() is None else table.read()
    return roster.select(schemas.ROSTER.names)


def quarantine_edits(edits: DataFrame, folder: str) -> None:
    """Overwrite the quarantine table with the distinct edits that have a null ``url_id``."""
    write_snapshot(
        edits.filter(F.col("url_id").isNull()).distinct(), f"{folder}/quarantined_edits"
    )


def upsert_roster_edits(tables: Tables, folder: str) -> DataFrame:
    """Apply the edit log to the roster in ``folder``, quarantining edits with a null ``url_id``."""
    table = stored_roster(tables.spark, folder)
    edits = tables.roster_edits
    updated_roster = apply_edits(
        read_current_roster(table, tables), winning_edits(edits)
    )
    quarantine_edits(edits, folder)
    table.write(updated_roster)
    return table.read()


def merge_acquisitions(tables: Tables, folder: str, end_date: date) -> DataFrame:
    """Merge the merchants acquired in the three months up to ``end_date`` into the roster."""
    table = stored_roster(tables.spark, folder)
    acquisitions = build_new_merchant_roster(tables.payments, tables.stores, end_date)
    table.write(upsert_acquisitions(read_current_roster(table, tables), acquisitions))
    return table.read()


def roster_edits_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert support edits and return roster rows marked 'inserted', 'updated' or 'kept'."""
    return upsert_roster_edits(
        Tables(spark, data_dir), make_unique_path(spark, "roster")
    )


def roster_acquisition_merge(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge month-end acquisitions and return roster rows marked 'inserted', 'filled' or 'kept'."""
    folder = make_unique_path(spark, "roster")
    return merge_acquisitions(
        Tables(spark, data_dir), folder, month_end(settings.run_date)
    )
