"""An append-only table written in batches and read by partition, such as by sales date."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwatch.sources import filesystem
from tillwatch.sources.tables import create_empty_df
from tillwatch.sources.versioned import SnapshotTable

_PART = "part"
_MANIFEST_SCHEMA = "part bigint, folder string"


class PartitionedLog:
    """A partitioned log that lets each batch read only the partitions it needs.

    Each write stores its rows by partition, compacts any partition that then spans more than
    ``compact_every`` directories, and finally commits a manifest of the current directories. As
    with other versioned tables, a write is invisible until committed and can be retried with the
    same version.

    Args:
        part: A non-null integer expression that gives each row's partition ID.
        combine: Reduces a partition's rows during compaction, such as by adding up partial sums.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        part: Column,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
        compact_every: int = 12,
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._part = part
        self._combine = combine
        self._compact_every = compact_every
        self._contents = SnapshotTable(spark, f"{path}/contents", _MANIFEST_SCHEMA)
        self._known: tuple[int | None, dict[int, list[str]]] = (None, {})

    def exists(self) -> bool:
        return self._contents.latest_version() is not None

    def add(self, df: DataFrame, version: int) -> tuple[DataFrame, set[int]]:
        """Append ``df`` as ``version`` and return the stored rows and their partition IDs."""
        manifest = dict(self._folders(before=version))
        added_dirs = self._store(df, f"added/{version}")
        for partition, subdir in added_dirs.items():
            manifest[partition] = [*manifest.get(partition, []), subdir]
        dirs_to_compact = [
            dirs for dirs in manifest.values() if len(dirs) > self._compact_every
        ]
        if dirs_to_compact:
            compacted_dirs = self._store(
                self._combine(self._read(chain(*dirs_to_compact))), f"merged/{version}"
            )
            manifest |= {
                partition: [subdir] for partition, subdir in compacted_dirs.items()
            }

        entries = [
            {_PART: partition, "folder": subdir}
            for partition in manifest
            for subdir in manifest[partition]
        ]
        table = pa.Table.from_pylist(
            entries, pa.schema({_PART: pa.int64(), "folder": pa.string()})
        )
        self._contents.write(self._spark.createDataFrame(table).coalesce(1), version)
        self._known = (version, manifest)
        return self._read(added_dirs.values()), set(added_dirs)

    def parts(self) -> set[int]:
        return set(self._folders())

    def read(self, partitions: Iterable[int], before: int | None = None) -> DataFrame:
        manifest = self._folders(before)
        return self._read(
            subdir
            for partition in set(partitions)
            for subdir in manifest.get(partition, [])
        )

    def read_parts_of(self, df: DataFrame, before: int | None = None) -> DataFrame:
        """Read the partitions that the rows of ``df`` map to."""
        if not self._folders(before):
            return self._read([])
        partitions = [
            partition for (partition,) in df.select(self._part).distinct().collect()
        ]
        return self.read(partitions, before)

    def _folders(self, before: int | None = None) -> dict[int, list[str]]:
        version = self._contents.latest_version(before)
        if version != self._known[0]:
            manifest: dict[int, list[str]] = {}
            for partition, subdir in self._contents.read(before).collect():
                manifest.setdefault(partition, []).append(subdir)
            self._known = (version, manifest)
        return self._known[1]

    def _store(self, df: DataFrame, subdir: str) -> dict[int, str]:
        output_df = (
            df.select(self._schema.names).to(self._schema).withColumn(_PART, self._part)
        )
        # Rebalance to avoid small files while still splitting very large partitions.
        writer = (
            output_df.hint("rebalance", _PART)
            .write.partitionBy(_PART)
            .mode("overwrite")
        )
        writer.option("partitionOverwriteMode", "static").parquet(
            f"{self._path}/{subdir}"
        )
        names = filesystem.list_names(self._spark, f"{self._path}/{subdir}")
        prefix = f"{_PART}="
        return {
            int(n.removeprefix(prefix)): f"{subdir}/{n}"
            for n in names
            if n.startswith(prefix)
        }

    def _read(self, subdirs: Iterable[str]) -> DataFrame:
        paths = [f"{self._path}/{subdir}" for subdir in subdirs]
        if not paths:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)
