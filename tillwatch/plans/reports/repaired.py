"""Build the cohort report after repairing the roster's identifiers and payment months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.dates import month_of_text
from tillwatch.functions.text import fold_name
from tillwatch.operators.joins import skew_join
from tillwatch.plans.reports.cohorts import build_cohort_report
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources.sinks import write_snapshot
from tillwatch.sources.tables import Tables
from tillwatch.sources.workspace import make_unique_path


def repair_roster(roster: DataFrame, stores: DataFrame) -> DataFrame:
    """Repair roster values that misclassify merchants as inactive or create spurious cohorts.

    1. Fill a null ``store_id`` if exactly one store matches the entry's ``url_id``, ignoring
       leading and trailing spaces and ASCII case.
    2. Replace the manually entered ``url_id`` with the canonical one from the stores table.
    3. Normalize ``payment_date`` to its month, or null if it is not a valid month or date.

    The repair is idempotent.
    """
    store_lookup = stores.select(
        "store_id", F.col("url_id").alias("registered_url")
    ).na.drop()
    unique_name_lookup = (
        store_lookup.groupBy(fold_name("registered_url").alias("folded_name"))
        .agg(F.min("store_id").alias("owner_id"), F.count("*").alias("owners"))
        .filter(F.col("owners") == 1)
        .drop("owners")
    )
    joined_by_name = skew_join(
        roster.withColumn("folded_name", fold_name("url_id")),
        unique_name_lookup,
        "folded_name",
    )
    with_store_ids = joined_by_name.withColumn(
        "store_id", F.coalesce("store_id", "owner_id")
    )
    repairs = {
        "url_id": F.coalesce("registered_url", "url_id"),
        "payment_date": month_of_text(F.trim("payment_date")),
    }
    joined_by_id = skew_join(
        with_store_ids.select(roster.columns), store_lookup, "store_id"
    )
    return joined_by_id.withColumns(repairs).select(roster.columns)


def write_repaired_roster(tables: Tables, output_dir: str) -> DataFrame:
    """Overwrite the ``repaired_roster`` table under ``output_dir`` and read it back."""
    repaired = repair_roster(tables.roster, tables.stores)
    return write_snapshot(repaired, f"{output_dir}/repaired_roster")


def cohort_report_repaired_roster(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the corrected cohort report after repairing the roster from the stores table."""
    tables = Tables(spark, data_dir)
    roster = write_repaired_roster(tables, make_unique_path(spark, "reports"))
    return build_cohort_report(
        roster, tables.sales, tables.stores, settings.with_corrections()
    )
