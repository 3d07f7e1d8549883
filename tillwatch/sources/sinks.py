"""Plain Parquet sinks readable by any tool: snapshot, history and quarantine tables."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.dates import DateRange
from tillwatch.sources import filesystem
from tillwatch.sources.tables import create_empty_df
from tillwatch.sources.workspace import cached

_HISTORY_WRITERS = 8


class RowCounter:
    """Counts rows during a write with an ``Observation``, avoiding a separate count job."""

    def __init__(self) -> None:
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        return df.observe(self._observation, F.count("*").alias("rows"))

    @property
    def value(self) -> int:
        return self._observation.get["rows"]


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the data and schema of the table at ``path`` and return the stored table.

    A replacement is written to a staging directory and swapped in only when complete, so a failed
    write leaves the previous snapshot readable. That snapshot is kept under ``<path>_replaced``.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    if filesystem.exists(spark, path):
        staging_dir = f"{path}_replaced/{uuid.uuid4().hex}"
        df.write.parquet(f"{staging_dir}/new")
        filesystem.rename(spark, path, f"{staging_dir}/old")
        try:
            filesystem.rename(spark, f"{staging_dir}/new", path)
        except Exception:
            filesystem.rename(spark, f"{staging_dir}/old", path)
            raise
    else:
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_snapshot_with_count(df: DataFrame, path: str) -> int:
    """Write ``df`` with ``write_snapshot`` and return the row count."""
    counter = RowCounter()
    write_snapshot(counter.watch(df), path)
    return counter.value


@dataclass(frozen=True)
class QuarantineSplit:
    """Accepted and quarantined rows, read back from storage."""

    accepted: DataFrame
    quarantined: DataFrame


def write_with_quarantine(
    df: DataFrame, is_rejected: Column, base_path: str
) -> QuarantineSplit:
    """Overwrite the ``outcome=accepted`` and ``outcome=quarantined`` tables under ``base_path``.

    A single write produces both, so the input is read once and each row goes to exactly one table.
    """
    outcome = F.when(is_rejected, "quarantined").otherwise("accepted")
    writer = df.withColumn("outcome", outcome).write.partitionBy("outcome")
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
        base_path
    )

    def read_or_create_partition(name: str) -> DataFrame:
        path = f"{base_path}/outcome={name}"
        if filesystem.exists(df.sparkSession, path):
            return df.sparkSession.read.schema(df.schema).parquet(path)
        return write_snapshot(df.filter(F.lit(False)), path)

    return QuarantineSplit(
        read_or_create_partition("accepted"), read_or_create_partition("quarantined")
    )


@dataclass(frozen=True)
class ReportHistoryTable:
    """A table of small reports, partitioned by run date. Columns are matched by name."""

    spark: SparkSession
    path: str
    schema: str
    date_column: str

    def read(self) -> DataFrame:
        """Read all rows with the date column first. The result is empty before the first write."""
        if not filesystem.exists(self.spark, self.path):
            return create_empty_df(self.spark, self.schema)
        df = self.spark.read.schema(self.schema).parquet(self.path)
        return df.select(self.date_column, *df.drop(self.date_column).columns)

    def append(self, df: DataFrame) -> int:
        """Append ``df`` and return its row count. Existing rows remain, even for the same date."""
        return self._write(df, "append")

    def replace(self, df: DataFrame, date_range: DateRange) -> int:
        """Overwrite only the partitions in ``date_range`` and return the number of rows written."""
        df = df.filter(date_range.holds(self.date_column))
        partitions = set(filesystem.list_names(self.spark, self.path))
        existing_dates = {
            day for day in date_range if f"{self.date_column}={day}" in partitions
        }
        if not existing_dates:
            return self._write(df, "overwrite")

        with cached(df):
            new_dates = {
                day for (day,) in df.select(self.date_column).distinct().collect()
            }
            row_count = self._write(df, "overwrite")
        # Dynamic partition overwrite skips dates with no new rows, so clear those explicitly.
        empty_df = df.drop(self.date_column).filter(F.lit(False))
        for day in sorted(existing_dates - new_dates):
            empty_df.write.mode("overwrite").parquet(
                f"{self.path}/{self.date_column}={day}"
            )
        return row_count

    def _write(self, df: DataFrame, mode: str) -> int:
        # Write one file per date. The fixed task count lets a backfill write its many small files
        # in parallel.
        counter = RowCounter()
        partitioned_df = counter.watch(
            df.repartition(_HISTORY_WRITERS, self.date_column)
        )
        writer = partitioned_df.write.partitionBy(self.date_column).mode(mode)
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)
        return counter.value
