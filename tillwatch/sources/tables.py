"""Read the input tables from Parquet with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.sources import schemas


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    available: Iterable[str], required: Iterable[str], source: str
) -> None:
    present = {name.lower() for name in available}
    missing = [name for name in required if name.lower() not in present]
    if missing:
        raise MissingColumnsError(
            f"{source} lacks the required columns {', '.join(missing)}"
        )


def read_partitions(
    spark: SparkSession, base_path: str, partitions: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given ``column=value`` partitions. The result is empty if none are given."""
    if not partitions:
        return create_empty_df(spark, schema)
    reader = spark.read.schema(schema).option("basePath", base_path)
    return reader.parquet(
        *(f"{base_path}/{partition}" for partition in partitions)
    ).select(schema.names)


def is_plain_file_read(df: DataFrame) -> bool:
    """Return whether ``df`` is a full file scan with no transformations applied."""
    plan = df._jdf.queryExecution().analyzed()
    return plan.children().isEmpty() and plan.metadataOutput().nonEmpty()


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as an empty relation."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(0).select(null_columns).filter(F.lit(False))


class Tables:
    """The input tables for a run.

    Each table is read from ``<data_dir>/<table>.parquet`` unless a keyword argument overrides it
    with a path or a DataFrame, as in ``Tables(spark, data_dir, roster=other_path)``. A table's
    files are listed once, on first use, so every step of a run sees the same rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None = None,
        **sources: str | DataFrame,
    ):
        unknown_tables = sorted(sources.keys() - schemas.BY_TABLE.keys())
        if unknown_tables:
            raise ValueError(f"unknown input tables: {', '.join(unknown_tables)}")
        self.spark = spark
        self.data_dir = data_dir
        self._sources = sources
        self._opened: dict[str, DataFrame] = {}

    def read(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._open(table)
        return self._opened[table]

    @cached_property
    def for_reports(self) -> Tables:
        """The same inputs with relaxed schema validation for reports. See ``ReportInputs``."""
        return ReportInputs(self.spark, self.data_dir, **self._sources)

    def require(self, table: str, columns: Iterable[str]) -> StructType:
        """Validate that a table has the given columns and return its actual schema.

        Spark would fill a missing column with nulls, which makes every merchant look inactive.
        """
        source = self._source(table)
        is_path = isinstance(source, str)
        actual_schema = (self.spark.read.parquet(source) if is_path else source).schema
        require_columns(actual_schema.names, columns, source if is_path else table)
        return actual_schema

    def _open(self, table: str) -> DataFrame:
        schema = schemas.BY_TABLE[table]
        source = self._source(table)
        self.require(table, schema.names)
        return (
            self.spark.read.schema(schema).parquet(source)
            if isinstance(source, str)
            else source
        )

    def _source(self, table: str) -> str | DataFrame:
        if table not in self._sources and self.data_dir is None:
            raise ValueError(f"no location is given for the {table} table")
        return self._sources.get(table, f"{self.data_dir}/{table}.parquet")

    @property
    def roster(self) -> DataFrame:
        """The manually maintained onboarding list, one row per entry."""
        return self.read("roster")

    @property
    def sales(self) -> DataFrame:
        """Order counts by store, day and payment status."""
        return self.read("sales_daily")

    @property
    def stores(self) -> DataFrame:
        """The store dimension table, one row per store."""
        return self.read("stores")

    @property
    def payments(self) -> DataFrame:
        """Subscription payments. Rows with the same invoice number are duplicates."""
        return self.read("payments")

    @property
    def roster_sheets(self) -> DataFrame:
        """Roster worksheets as raw cell grids."""
        return self.read("roster_sheets")

    @property
    def roster_edits(self) -> DataFrame:
        """The support team's partial updates to the roster."""
        return self.read("roster_edits")

    @property
    def sales_changes(self) -> DataFrame:
        """The change log of the sales table."""
        return self.read("sales_changes")

    @property
    def onboarding_trial(self) -> DataFrame:
        """The arm and outcome of each store in the randomised trial."""
        return self.read("onboarding_trial")


class ReportInputs(Tables):
    """Input tables that require only the columns used by the reports.

    Other declared columns are filled with nulls if missing, and undeclared columns are preserved.
    """

    def _open(self, table: str) -> DataFrame:
        schema = schemas.BY_TABLE[table]
        source = self._source(table)
        actual_schema = self.require(
            table, schemas.REPORT_COLUMNS.get(table, schema.names)
        )
        if isinstance(source, str):
            extra_fields = (
                field
                for field in actual_schema
                if field.name.lower() not in schema.names
            )
            return self.spark.read.schema(StructType([*schema, *extra_fields])).parquet(
                source
            )
        missing_fields = (
            field
            for field in schema
            if field.name not in map(str.lower, actual_schema.names)
        )
        return source.withColumns(
            {f.name: F.lit(None).cast(f.dataType) for f in missing_fields}
        )
