"""Versioned tables that remain readable during writes.

Plain Parquet has no transactions, so each write goes to its own ``version=<n>`` directory and is
committed only once Spark writes the ``_SUCCESS`` marker. Partial writes are invisible to readers,
and a retry with the same version overwrites them. Streams version their writes by micro-batch ID
and daily jobs by date, which makes restarts idempotent.

``read(before=n)`` returns the table as it was before version ``n`` was written.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from tillwatch.operators.joins import rows_matching
from tillwatch.operators.sizing import has_small_inputs
from tillwatch.sources import filesystem
from tillwatch.sources.schemas import extend_schema
from tillwatch.sources.tables import read_partitions

_VERSION_COLUMN = "version"
_TOMBSTONE_COLUMN = "is_removed"


def date_to_version(day: date) -> int:
    """Convert a date to a YYYYMMDD version number, such as 20240128."""
    return day.year * 10_000 + day.month * 100 + day.day


def version_to_date(version: int) -> date:
    return date(version // 10_000, version // 100 % 100, version % 100)


def _next_version(latest: int | None) -> int:
    return 0 if latest is None else latest + 1


class _VersionedFolder:
    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def versions(self, before: int | None = None, min_version: int = 0) -> list[int]:
        """Return the committed versions in ascending order."""
        return [
            n
            for n in self._started(before)
            if n >= min_version and self._is_complete(n)
        ]

    def latest_version(self, before: int | None = None) -> int | None:
        return next(filter(self._is_complete, reversed(self._started(before))), None)

    def write(self, df: DataFrame, version: int | None = None) -> None:
        """Write ``df`` as ``version``, which defaults to the next version."""
        if version is None:
            version = _next_version(self.latest_version())
        writer = df.select(self.schema.names).to(self.schema).write.mode("overwrite")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.parquet(self._folder(version))

    def read_versions(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions, including the ``version`` column."""
        schema = extend_schema(self.schema, **{_VERSION_COLUMN: LongType()})
        return read_partitions(
            self.spark, self.path, [f"{_VERSION_COLUMN}={n}" for n in versions], schema
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/{_VERSION_COLUMN}={version}"

    def _started(self, before: int | None) -> list[int]:
        entries = (
            name.partition("=") for name in filesystem.list_names(self.spark, self.path)
        )
        versions = sorted(
            int(value) for prefix, _, value in entries if prefix == _VERSION_COLUMN
        )
        return [version for version in versions if before is None or version < before]

    def _is_complete(self, version: int) -> bool:
        return filesystem.exists(self.spark, f"{self._folder(version)}/_SUCCESS")


class SnapshotTable(_VersionedFolder):
    """A table in which each version is a full snapshot."""

    def read(self, before: int | None = None) -> DataFrame:
        latest = self.latest_version(before)
        return self.read_versions([] if latest is None else [latest]).drop(
            _VERSION_COLUMN
        )


class AppendTable(_VersionedFolder):
    """A table in which each version appends rows."""

    def read(self, before: int | None = None) -> DataFrame:
        return self.read_versions(self.versions(before)).drop(_VERSION_COLUMN)


class UpsertTable:
    """A merge-on-read table that supports upserts by key.

    A write stores only the changed keys, so its cost is independent of table size. Reads merge
    pending changes with the latest snapshot, and every ``compact_every`` writes are compacted into
    a new snapshot. Keys must be non-null. A key may have a few rows, which are always replaced
    together.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        compact_every: int = 12,
    ):
        self._keys = list(keys)
        self._compact_every = compact_every
        self._copies = SnapshotTable(spark, f"{path}/full", schema)
        change_schema = extend_schema(
            self._copies.schema, **{_TOMBSTONE_COLUMN: BooleanType()}
        )
        self._changes = AppendTable(spark, f"{path}/changes", change_schema)

    def latest_version(self, before: int | None = None) -> int | None:
        versions = (
            self._copies.latest_version(before),
            self._changes.latest_version(before),
        )
        return max(
            (version for version in versions if version is not None), default=None
        )

    def read(
        self, before: int | None = None, keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Read all rows, or only those with a key in ``keys_of``, without shuffling the rest."""

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return df if keys_of is None else rows_matching(df, keys_of, self._keys)

        snapshot_df = filter_by_keys(self._copies.read(before))
        pending_versions = self._pending(before)
        if not pending_versions:
            return snapshot_df
        changes_df = latest_df = filter_by_keys(
            self._changes.read_versions(pending_versions)
        )
        if len(pending_versions) > 1:
            version_rank = F.rank().over(
                Window.partitionBy(*self._keys).orderBy(F.desc(_VERSION_COLUMN))
            )
            latest_df = changes_df.withColumn("recency", version_rank).filter(
                F.col("recency") == 1
            )
        changed_keys_df = changes_df.select(self._keys)
        # Force a sort-merge join for large inputs: Spark estimates the keys' size as a fraction of
        # the compressed files, far below their in-memory size.
        if not has_small_inputs(changed_keys_df):
            changed_keys_df = changed_keys_df.hint("merge")
        unchanged_df = snapshot_df.join(changed_keys_df, self._keys, "left_anti")
        return (
            latest_df.filter(~F.col(_TOMBSTONE_COLUMN))
            .select(snapshot_df.columns)
            .unionByName(unchanged_df)
        )

    def rows_of(self, version: int) -> DataFrame:
        """Return the rows written in ``version``, excluding tombstones."""
        if self._changes.latest_version(before=version + 1) != version:
            return self._copies.read_versions([version]).drop(_VERSION_COLUMN)
        changes_df = self._changes.read_versions([version])
        return changes_df.filter(~F.col(_TOMBSTONE_COLUMN)).drop(
            _VERSION_COLUMN, _TOMBSTONE_COLUMN
        )

    def overwrite(self, df: DataFrame, version: int | None = None) -> None:
        """Replace all rows by writing a new snapshot."""
        if version is None:
            version = _next_version(self.latest_version())
        self._copies.write(df, version)

    def upsert(
        self, df: DataFrame, version: int | None = None, remove: Column | None = None
    ) -> None:
        """Upsert ``df`` by key, deleting the keys for which ``remove`` is true."""
        if version is None:
            version = _next_version(self.latest_version())
        changes_df = df.withColumn(
            _TOMBSTONE_COLUMN, F.lit(False) if remove is None else remove
        )
        if self.latest_version(before=version) is None:
            self.overwrite(changes_df.filter(~F.col(_TOMBSTONE_COLUMN)), version)
            return
        # Compact only earlier versions, because this write may still be retried.
        if len(self._pending(before=version)) >= self._compact_every:
            self.compact(before=version)
        self._changes.write(changes_df, version)

    def compact(self, before: int | None = None) -> None:
        """Compact the pending changes into a new snapshot."""
        pending_versions = self._pending(before)
        if pending_versions:
            self.overwrite(self.read(before), pending_versions[-1])

    def _pending(self, before: int | None = None) -> list[int]:
        return self._changes.versions(
            before, _next_version(self._copies.latest_version(before))
        )
