"""Read sales and stores directly from the production database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.dates import DateRange
from tillwatch.sources import schemas
from tillwatch.sources.tables import require_columns

CONFIG_PREFIX = "spark.tillwatch.database."


@dataclass(frozen=True)
class Database:
    """JDBC source for the input tables. The URL and properties are excluded from ``repr``.

    Attributes:
        url: The JDBC URL.
        sales_table: A table or view with the columns of ``schemas.SALES``, or an aliased subquery
            that renames columns to match. Only the columns used by the reports are required.
        stores_table: Like ``sales_table``, but for ``schemas.STORES``.
        connections: Number of parallel connections, each reading one ID range.
        properties: Additional JDBC options, such as ``user`` and ``password``.
    """

    url: str = field(repr=False)
    sales_table: str = "sales_daily"
    stores_table: str = "stores"
    connections: int = 8
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_config(cls, config: Mapping[str, str]) -> Database:
        """Create an instance from the ``spark.tillwatch.database.*`` session configuration."""
        options = {
            key.removeprefix(CONFIG_PREFIX): value
            for key, value in config.items()
            if key.startswith(CONFIG_PREFIX)
        }
        if "url" not in options:
            raise ValueError(f"{CONFIG_PREFIX}url is not set")
        return cls(
            url=options.pop("url"),
            sales_table=options.pop("salesTable", cls.sales_table),
            stores_table=options.pop("storesTable", cls.stores_table),
            connections=int(options.pop("connections", cls.connections)),
            properties=options,
        )

    def read_paid_sales(self, spark: SparkSession, date_range: DateRange) -> DataFrame:
        """Read paid sales within ``date_range``, pushing the filter down to the database."""
        predicate = f"is_paid = 1 AND trx_date BETWEEN '{date_range.first}' AND '{date_range.last}'"
        return self._read(spark, "sales_daily", self.sales_table, predicate)

    def read_stores(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "stores", self.stores_table)

    def _read(
        self, spark: SparkSession, schema_key: str, table: str, predicate: str = "1 = 1"
    ) -> DataFrame:
        """Read matching rows, partitioned by row ID if available and by store ID otherwise.

        Partition bounds come from the filtered rows, because whole-table bounds would put all
        recent rows in the last partition. The first and last partitions are unbounded, so rows
        inserted after the bounds query are not lost.
        """
        properties = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.properties,
        }
        source_columns = spark.read.jdbc(self.url, table, properties=properties).columns
        require_columns(source_columns, schemas.REPORT_COLUMNS[schema_key], table)
        fields = [
            f
            for f in schemas.BY_TABLE[schema_key]
            if f.name in map(str.lower, source_columns)
        ]
        source = f"{table} WHERE {predicate}"
        partition_column = fields[0].name
        bounds_query = f"(SELECT MIN({partition_column}) AS first_id, MAX({partition_column}) AS last_id FROM {source}) bounds"
        min_id, max_id = spark.read.jdbc(
            self.url, bounds_query, properties=properties
        ).first()
        df = spark.read.jdbc(
            self.url,
            f"(SELECT {', '.join(field.name for field in fields)} FROM {source}) wanted",
            column=partition_column,
            lowerBound=min_id or 0,
            upperBound=max_id or 0,
            numPartitions=self.connections,
            properties=properties,
        )
        return df.select(*(df[f.name].cast(f.dataType).alias(f.name) for f in fields))
