"""A stored table of daily merchant totals, refreshed incrementally one day at a time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.dates import timestamp_ntz_literal, midnight_after
from tillwatch.functions.labels import first_match
from tillwatch.functions.numbers import zero_fill
from tillwatch.operators.timelines import explode_date_range
from tillwatch.plans.core.roster import merchant_stores, merchants
from tillwatch.plans.core.sales import compute_store_day_totals
from tillwatch.plans.reports.daily import merchant_day_grid
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources.tables import Tables
from tillwatch.sources.versioned import SnapshotTable, UpsertTable, date_to_version
from tillwatch.sources.workspace import make_unique_path

_DAILY_TOTALS_SCHEMA = "url_id string, trx_date date, trx_count bigint"
_CHANGES_SCHEMA = (
    "url_id string, trx_date date, old_trx bigint, new_trx bigint, change_kind string"
)


def _is_loaded_by_run_date(settings: Settings) -> Column:
    return F.col("loaded_at") < timestamp_ntz_literal(midnight_after(settings.run_date))


class MerchantDailyTotals:
    """Totals per merchant and day of the window, as of the end of the run date.

    Versions are keyed by run date, so refreshes are idempotent. An incremental refresh always
    matches a full rebuild, even if the roster has changed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._days = UpsertTable(
            spark, f"{folder}/days", _DAILY_TOTALS_SCHEMA, ["url_id", "trx_date"]
        )
        self._links = SnapshotTable(
            spark, f"{folder}/stores", "store_id bigint, url_id string"
        )
        self._changes = SnapshotTable(spark, f"{folder}/refreshes", _CHANGES_SCHEMA)

    def read(self) -> DataFrame:
        return self._days.read()

    def can_refresh(self, settings: Settings) -> bool:
        """Return whether a version exists for the day before the run date."""
        previous_version = self._days.latest_version(
            before=date_to_version(settings.run_date)
        )
        return previous_version == date_to_version(settings.run_date - timedelta(1))

    def rebuild(self, tables: Tables, settings: Settings) -> None:
        version = date_to_version(settings.run_date)
        sales = tables.sales.filter(_is_loaded_by_run_date(settings))
        grid = merchant_day_grid(tables.roster, sales, tables.stores, settings)
        self._links.write(merchant_stores(tables.roster, tables.stores), version)
        self._days.overwrite(
            grid.withColumn("trx_count", zero_fill("trx_count")), version
        )

    def refresh(self, tables: Tables, settings: Settings) -> DataFrame:
        """Refresh from the previous day's version and return added, revised and expired rows."""
        if not self.can_refresh(settings):
            raise ValueError(
                f"the day before {settings.run_date} is not stored; rebuild instead"
            )
        version = date_to_version(settings.run_date)
        self._links.write(merchant_stores(tables.roster, tables.stores), version)

        previous = self._days.read(before=version).withColumnRenamed(
            "trx_count", "old_trx"
        )
        date_spine = explode_date_range(
            merchants(tables.roster), settings.window, "trx_date"
        )
        combined = previous.unionByName(
            date_spine.withColumn("wanted", F.lit(True)), allowMissingColumns=True
        )
        combined = combined.unionByName(
            self._gains(tables.sales, settings), allowMissingColumns=True
        )
        self._changes.write(_diff_daily_totals(combined), version)

        changes = self._changes.read(before=version + 1)
        self._days.upsert(
            changes.withColumnRenamed("new_trx", "trx_count"),
            version,
            remove=F.col("change_kind") == "expired",
        )
        return changes

    def _gains(self, sales: DataFrame, settings: Settings) -> DataFrame:
        """Return signed order count deltas for each merchant-day since the previous version."""
        version = date_to_version(settings.run_date)
        links = self._links.read(before=version + 1)
        old_links = self._links.read(before=version)
        # Rows dated on the run date are new to the table, even if loaded early due to clock skew.
        is_processed = _is_loaded_by_run_date(
            settings.on(settings.run_date - timedelta(1))
        ) & (F.col("trx_date") < settings.run_date)

        def compute_deltas(df: DataFrame, signed_links: DataFrame) -> DataFrame:
            totals = compute_store_day_totals(df, settings.window).join(
                signed_links, "store_id"
            )
            return totals.select(
                "url_id", "trx_date", (F.col("trx") * F.col("sign")).alias("gain")
            )

        links = links.withColumn("sign", F.lit(1))
        deltas = compute_deltas(
            sales.filter(_is_loaded_by_run_date(settings) & ~is_processed), links
        )
        changed_links = (
            links.unionByName(old_links.withColumn("sign", F.lit(-1)))
            .groupBy("store_id", "url_id")
            .agg(F.sum("sign").alias("sign"))
            .filter(F.col("sign") != 0)
        )
        # Reprocess earlier rows only if the store-to-merchant mapping changed since the day before.
        if changed_links.isEmpty():
            return deltas
        return deltas.unionByName(
            compute_deltas(sales.filter(is_processed), changed_links)
        )


def _diff_daily_totals(combined: DataFrame) -> DataFrame:
    new_trx = F.when(
        F.bool_or("wanted"), zero_fill(F.max("old_trx")) + zero_fill(F.sum("gain"))
    )
    change_kind = first_match(
        {"expired": F.col("new_trx").isNull(), "added": F.col("old_trx").isNull()},
        "revised",
    )
    return (
        combined.groupBy("url_id", "trx_date")
        .agg(F.max("old_trx").alias("old_trx"), new_trx.alias("new_trx"))
        .filter(~F.col("old_trx").eqNullSafe(F.col("new_trx")))
        .withColumn("change_kind", change_kind)
    )


def update_merchant_daily_totals(
    tables: Tables, folder: str, settings: Settings
) -> DataFrame:
    """Refresh the table in ``folder`` to the run date, falling back to a full rebuild."""
    table = MerchantDailyTotals(tables.spark, folder)
    if table.can_refresh(settings):
        table.refresh(tables, settings)
    else:
        table.rebuild(tables, settings)
    return table.read()


def daily_activity_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the previous day's totals, refresh them to the run date and return the changes."""
    tables = Tables(spark, data_dir)
    table = MerchantDailyTotals(spark, make_unique_path(spark, "merchant-days"))
    table.rebuild(tables, settings.on(settings.run_date - timedelta(1)))
    return table.refresh(tables, settings)
