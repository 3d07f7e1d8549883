"""Incrementally load newly arrived sales rows into a date-partitioned table."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType

from tillwatch.functions.dates import timestamp_ntz_literal, midnight_after
from tillwatch.functions.numbers import sum_where
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources import schemas
from tillwatch.sources.tables import Tables, is_plain_file_read, read_partitions
from tillwatch.sources.versioned import SnapshotTable
from tillwatch.sources.workspace import make_unique_path

log = logging.getLogger(__name__)

_PROGRESS_SCHEMA = "newest array<timestamp_ntz>, finished_files array<bigint>"


@dataclass(frozen=True)
class LoadProgress:
    """Checkpoint state of the incremental load.

    Attributes:
        newest: The high-water mark (maximum ``loaded_at``) of each load, or None if it has none.
        finished_files: Fingerprints of the fully loaded source files.
    """

    newest: list[datetime | None]
    finished_files: list[int]

    @property
    def load_no(self) -> int:
        return len(self.newest)


def _file_fingerprint(sales: DataFrame) -> Column:
    """Hash the path, size and modification time of each row's source file.

    Returns null unless ``sales`` is a plain file scan: after a filter, a partially loaded file
    would be marked as finished.
    """
    if not is_plain_file_read(sales):
        return F.lit(None).cast("bigint")
    metadata = sales.metadataColumn("_metadata")
    return F.xxhash64(
        metadata.file_path, metadata.file_size, metadata.file_modification_time
    )


class IncrementalSalesTable:
    """Sales partitioned by ``load_no`` and ``trx_date`` to allow partition pruning by date.

    A load scans only new, modified or partially loaded source files and appends the rows that are
    not yet in the table. It makes no assumption about arrival order, so late-arriving rows are
    never missed, however old their ``loaded_at``. Each load writes its own partition and then
    commits its progress. Readers see only committed loads, and an uncommitted load is overwritten
    by the next one, so rows are never duplicated.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._rows_path = f"{folder}/rows"
        self._progress = SnapshotTable(spark, f"{folder}/progress", _PROGRESS_SCHEMA)

    def read(self) -> DataFrame:
        return self._read_loads(range(1, (self._progress.latest_version() or 0) + 1))

    def load(
        self, sales: DataFrame, loaded_before: datetime | None = None
    ) -> LoadProgress:
        """Load new rows that arrived before ``loaded_before``, or all new rows by default."""
        progress = self.write_rows(sales, loaded_before)
        self.record(progress)
        return progress

    def write_rows(
        self, sales: DataFrame, loaded_before: datetime | None = None
    ) -> LoadProgress:
        checkpoint = self._recorded()
        pending = sales.select(
            *schemas.SALES.names, _file_fingerprint(sales).alias("file")
        )
        if checkpoint.finished_files:
            # Spark pushes file metadata filters down to file listing.
            fingerprints = ", ".join(
                f"{fingerprint}L" for fingerprint in checkpoint.finished_files
            )
            pending = pending.where(f"file IS NULL OR file NOT IN ({fingerprints})")
        loaded_at = F.col("loaded_at")
        is_eligible = (
            F.lit(True)
            if loaded_before is None
            else loaded_at < timestamp_ntz_literal(loaded_before)
        )
        file_stats = pending.groupBy("file").agg(
            F.bool_and(is_eligible).alias("finished"),
            F.min(F.when(is_eligible, loaded_at)).alias("oldest"),
            F.max(F.when(is_eligible, loaded_at)).alias("newest"),
        )
        finished_expr = F.collect_list(F.when(F.col("finished"), F.col("file")))
        min_ts, max_ts, finished_files = file_stats.agg(
            F.min("oldest"), F.max("newest"), finished_expr
        ).first()

        # Deduplicate only against loads whose high-water mark is at or after the earliest eligible
        # row, since no other load can contain these rows.
        overlapping_loads = [
            load_no
            for load_no, watermark in enumerate(checkpoint.newest, start=1)
            if watermark and min_ts and watermark >= min_ts
        ]
        existing = self._read_loads(overlapping_loads).where(
            loaded_at >= timestamp_ntz_literal(min_ts)
        )
        new_rows = (
            pending.where(is_eligible)
            .join(existing, "recap_id", "left_anti")
            .drop("file")
        )
        progress = LoadProgress(
            [*checkpoint.newest, max_ts], [*checkpoint.finished_files, *finished_files]
        )
        # Rebalance to avoid small files while still splitting skewed date partitions.
        writer = new_rows.hint("rebalance", "trx_date").write.partitionBy("trx_date")
        writer.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.parquet(f"{self._rows_path}/load_no={progress.load_no}")
        return progress

    def record(self, progress: LoadProgress) -> None:
        arrow_table = pa.Table.from_pylist(
            [asdict(progress)], to_arrow_schema(self._progress.schema)
        )
        progress_df = self._spark.createDataFrame(arrow_table, self._progress.schema)
        self._progress.write(progress_df, progress.load_no)
        log.info(
            "Load %d copied the sales up to %s", progress.load_no, progress.newest[-1]
        )

    def _recorded(self) -> LoadProgress:
        if self._progress.latest_version() is None:
            return LoadProgress([], [])
        return LoadProgress(**self._progress.read().toArrow().to_pylist()[0])

    def _read_loads(self, load_nos: Iterable[int]) -> DataFrame:
        schema = schemas.extend_schema(schemas.SALES, load_no=IntegerType())
        return read_partitions(
            self._spark, self._rows_path, [f"load_no={n}" for n in load_nos], schema
        )


def summarize_loads(loaded_sales: DataFrame) -> DataFrame:
    """Count rows and paid orders per load and transaction date."""
    trx_day = F.coalesce(F.col("trx_date").cast("string"), F.lit("none"))
    return (
        loaded_sales.groupBy("load_no", "trx_date")
        .agg(
            F.count("*").alias("row_count"),
            sum_where(F.col("is_paid") == 1, "trx_count").alias("paid_trx"),
        )
        .select("load_no", trx_day.alias("trx_day"), "row_count", "paid_trx")
    )


def sales_incremental_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run three incremental sales loads and summarize the rows each added per day.

    The loads run a week before the run date, on it, and after the last row has arrived. The second
    simulates a failure before committing its progress and is then retried.
    """
    sales = Tables(spark, data_dir).sales
    table = IncrementalSalesTable(spark, make_unique_path(spark, "sales-copy"))
    cutoff = midnight_after(settings.run_date)
    table.load(sales, cutoff - timedelta(weeks=1))
    table.write_rows(sales, cutoff)
    table.load(sales, cutoff)
    table.load(sales)
    return summarize_loads(table.read())
