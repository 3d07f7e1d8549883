"""Shared streaming job infrastructure: file sources, checkpointing and micro-batch writes."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import asdict
from datetime import date
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.session import session_options
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources import schemas
from tillwatch.sources.tables import Tables
from tillwatch.sources.versioned import SnapshotTable

# State is unbounded without a watermark, so keep it on disk in RocksDB rather than on the heap.
_STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_feed(
    spark: SparkSession, landing_dir: str, table: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read ``<landing_dir>/<table>`` as a Parquet file stream with the declared schema."""
    reader = spark.readStream.schema(schemas.BY_TABLE[table])
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(f"{landing_dir}/{table}")


class StreamJob(ABC):
    """A streaming query and the tables it maintains, all under one directory on shared storage.

    On restart, Spark retries the uncommitted batch with the same ID. ``process`` versions its
    writes by that ID and reads only the output of earlier batches, so retries are idempotent and
    no rows are lost or duplicated. A job can resume with any run date, but all other settings must
    match those of its first run.

    Attributes:
        feeds: Tables read as streams, in the order they are passed to ``plan``. All other tables
            are static and read from ``tables``.
        output_mode: 'update' if ``plan`` aggregates, so that each batch contains the updated groups.
        batch_bytes: Approximate size limit per batch; None processes a backlog in a single batch.
        partitions: Number of state partitions, defaulting to the session's shuffle partitions.
            Spark fixes this value when the query first starts.
    """

    feeds: ClassVar[tuple[str, ...]] = ("sales_daily",)
    output_mode: ClassVar[str] = "append"
    batch_bytes: ClassVar[int | None] = 256 * 2**30

    def __init__(
        self,
        tables: Tables,
        folder: str,
        settings: Settings = DEFAULT_SETTINGS,
        partitions: int | None = None,
    ):
        self.spark = tables.spark
        self.tables = tables
        self.folder = folder
        self.settings = settings
        self.partitions = partitions
        self._today: Callable[[], date] | None = None

    @abstractmethod
    def plan(self, *streams: DataFrame) -> DataFrame:
        """Build the job's streaming DataFrame from the input streams."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of the plan's output."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's stored result."""

    def prepare(self) -> None:
        """Run setup before the first batch of each start. No-op by default."""

    def finish(self) -> DataFrame:
        """Signal the end of the input streams and return the final result."""
        return self.read()

    def start(self, *streams: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query with a trigger such as ``processingTime="10 minutes"``."""
        self._insist_on_the_same_rules()
        self.prepare()
        writer = (
            self.plan(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._process_today)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
        )
        # Session config overrides the state store defaults. A query copies the config at startup.
        options = {
            key: self.spark.conf.get(key, value)
            for key, value in _STATE_STORE_OPTIONS.items()
        }
        if self.partitions is not None:
            options["spark.sql.shuffle.partitions"] = str(self.partitions)
        with session_options(self.spark, options):
            return writer.start()

    def catch_up(self, landing_dir: str) -> None:
        """Resume from the checkpoint, process all available files, and stop."""
        self.start(*self._open_feeds(landing_dir), availableNow=True).awaitTermination()

    def follow(
        self, landing_dir: str, interval: str, today: Callable[[], date] | None = None
    ) -> None:
        """Resume from the checkpoint and process new files until the query is stopped.

        If provided, ``today`` is called before each batch to get the run date.
        """
        self._today = today
        self.start(
            *self._open_feeds(landing_dir), processingTime=interval
        ).awaitTermination()

    def _open_feeds(self, landing_dir: str) -> list[DataFrame]:
        return [
            read_feed(self.spark, landing_dir, table, self.batch_bytes)
            for table in self.feeds
        ]

    def _process_today(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._today is not None:
            self.settings = self.settings.on(self._today())
        self.process(batch_df, batch_id)

    def _insist_on_the_same_rules(self) -> None:
        rules = {
            name: value
            for name, value in asdict(self.settings).items()
            if name != "run_date"
        }
        rules_json = json.dumps(rules, default=str)
        table = SnapshotTable(self.spark, f"{self.folder}/rules", "rules string")
        if table.latest_version() is None:
            table.write(
                self.spark.range(1, numPartitions=1).select(
                    F.lit(rules_json).alias("rules")
                )
            )
        elif (stored_json := table.read().first().rules) != rules_json:
            raise ValueError(
                f"{self.folder} was built under other rules: {stored_json}"
            )
