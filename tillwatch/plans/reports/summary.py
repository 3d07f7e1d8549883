"""Build the merchant summary, the second published table, with metrics for each roster entry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.labels import product_status, store_id_exists
from tillwatch.functions.names import column_named, resolve_name_collisions
from tillwatch.operators.joins import skew_join
from tillwatch.plans.core.roster import prepare_roster
from tillwatch.plans.core.window import day_columns, merchant_windows, with_activity
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources.schemas import ROSTER
from tillwatch.sources.tables import Tables


def _activity_columns(settings: Settings) -> list[str]:
    return ["url_id", *day_columns(settings), "no_active_day", "avg_trx", "status"]


def summary_columns(settings: Settings) -> list[str]:
    """Return the summary's column names for a roster that matches the declared schema exactly."""
    passthrough = [
        name for name in ROSTER.names if name not in ("url_id", "onboard_date")
    ]
    derived = ["onboard_month", "acc_date", "status_product", "store_id_exists"]
    return [*_activity_columns(settings), *passthrough, *derived]


def label_roster_entries(roster: DataFrame, settings: Settings) -> DataFrame:
    """Keep entries with a non-null ``url_id`` and add the labels that do not depend on sales."""
    return prepare_roster(roster.filter(F.col("url_id").isNotNull())).withColumns(
        {
            "status_product": product_status(F.col("product_count"), settings),
            "store_id_exists": store_id_exists(F.col("store_id")),
        }
    )


def score_entries(
    roster: DataFrame,
    windows: DataFrame,
    settings: Settings,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Prepend the merchant's pivoted sales and status to each roster entry, keeping duplicates.

    Columns outside the roster schema come last, numbered if they collide with a summary column.
    """
    declared = [
        name for name in roster.columns if name.lower() in (*ROSTER.names, *group_cols)
    ]
    extra_aliases = resolve_name_collisions(
        (n for n in roster.columns if n not in declared), summary_columns(settings)
    )
    if extra_aliases:
        # Nest the extra columns in a struct to avoid name collisions with intermediate columns.
        extras = F.struct(
            *(column_named(old).alias(new) for old, new in extra_aliases.items())
        )
        roster = roster.select(*declared, extras.alias("further"))
    entries = label_roster_entries(roster, settings)
    scored = with_activity(
        skew_join(entries, windows, [*group_cols, "url_id"]), settings
    )
    columns = [*_activity_columns(settings), *entries.drop("url_id", "further").columns]
    return scored.select(*columns, *(["further.*"] if extra_aliases else []))


def build_merchant_summary(
    roster: DataFrame,
    sales: DataFrame,
    stores: DataFrame,
    settings: Settings,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Build the merchant summary, passing through all roster columns, including undeclared ones.

    If ``group_cols`` is given, each group is processed as a separate roster.
    """
    windows = merchant_windows(roster, sales, stores, settings, group_cols)
    return score_entries(roster, windows, settings, group_cols)


def merchant_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return daily sales, low-sales day count, mean sales and activity labels per roster entry."""
    tables = Tables(spark, data_dir).for_reports
    return build_merchant_summary(tables.roster, tables.sales, tables.stores, settings)


def merchant_summary_corrected(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the summary with low-sales days and the mean based on daily totals, not sales rows."""
    return merchant_summary(spark, data_dir, settings.with_corrections())
