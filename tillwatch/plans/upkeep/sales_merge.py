"""Merge the database's change data capture (CDC) log into a stored sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType

from tillwatch.sources import schemas
from tillwatch.sources.tables import Tables
from tillwatch.sources.versioned import UpsertTable
from tillwatch.sources.workspace import make_unique_path

_SCHEMA = schemas.extend_schema(
    schemas.SALES, change_id=LongType(), deleted=BooleanType()
)


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the change with the highest ``change_id`` for each ``recap_id``.

    The result has the sales columns, ``change_id`` and ``deleted``. Duplicates, arrival order and
    timestamps do not affect which change is selected. ``changes`` may be a streaming DataFrame.
    """
    change = F.struct(
        "change_id",
        (F.col("op") == "D").alias("deleted"),
        "store_id",
        "trx_date",
        "is_paid",
        "trx_count",
        F.col("changed_at").alias("loaded_at"),
    )
    return (
        changes.groupBy("recap_id")
        .agg(F.max(change).alias("last"))
        .select("recap_id", "last.*")
    )


class SalesCdcTable:
    """A sales table maintained from the CDC log.

    Each row stores its last applied ``change_id``, and deleted rows are kept as tombstones. Stale
    or duplicate changes are therefore ignored, and the log can be replayed idempotently in
    arbitrary batches. A merge is atomic and writes only the changed rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = UpsertTable(spark, folder, _SCHEMA, ["recap_id"])

    def exists(self) -> bool:
        return self._table.latest_version() is not None

    def initialize(self, sales: DataFrame) -> None:
        """Initialize the table from a full snapshot of the sales."""
        cdc_defaults = {
            "change_id": F.lit(None).cast("bigint"),
            "deleted": F.lit(False),
        }
        self._table.overwrite(sales.withColumns(cdc_defaults))

    def merge(self, changes: DataFrame) -> None:
        # Parquet statistics let this scan skip rows that have never changed.
        changed_rows = self._table.read().filter(F.col("change_id").isNotNull())
        applied_ids = changed_rows.select(
            "recap_id", F.col("change_id").alias("applied_id")
        )
        is_newer = F.col("applied_id").isNull() | (
            F.col("change_id") > F.col("applied_id")
        )
        self._table.upsert(
            get_latest_changes(changes)
            .join(applied_ids, "recap_id", "left")
            .filter(is_newer)
        )

    def compact(self) -> None:
        """Compact all merges into a single snapshot so that reads are a plain scan."""
        self._table.compact()

    def read(self) -> DataFrame:
        """Return the non-deleted rows. ``change_id`` is null for rows that never changed."""
        return self._table.read().filter(~F.col("deleted")).drop("deleted")


def merge_sales_changes(
    tables: Tables, folder: str, compact: bool = False
) -> DataFrame:
    """Apply the CDC log to the table in ``folder``, initializing it from the sales if needed."""
    table = SalesCdcTable(tables.spark, folder)
    if not table.exists():
        table.initialize(tables.sales)
    table.merge(tables.sales_changes)
    if compact:
        table.compact()
    return table.read()


def sales_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales table after applying all logged inserts, updates and deletes."""
    folder = make_unique_path(spark, "merged-sales")
    return merge_sales_changes(Tables(spark, data_dir), folder, compact=True).drop(
        "loaded_at"
    )
