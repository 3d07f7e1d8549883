"""Sales feed monitoring: ingestion metrics and corrections from the database's CDC log."""

from __future__ import annotations

from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.dates import date_literal, hour_start
from tillwatch.functions.labels import is_good_day
from tillwatch.functions.numbers import truncating_div, zero_fill
from tillwatch.operators.day_blocks import (
    BLOCK_SCHEMA,
    block_number,
    block_start,
    get_day_value,
)
from tillwatch.operators.joins import rows_matching
from tillwatch.plans.core.sales import filter_paid_sales, build_store_blocks
from tillwatch.plans.upkeep.sales_merge import get_latest_changes
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources import schemas
from tillwatch.sources.ledger import PartitionedLog
from tillwatch.sources.versioned import AppendTable, UpsertTable
from tillwatch.sources.workspace import cached, materialize
from tillwatch.streaming.job import StreamJob
from tillwatch.streaming.replay import run_replay

_STORE_DAY_KEYS = ["store_id", "trx_date"]
_STORE_BLOCK_KEYS = ["store_id", "block"]
_VALUE_COLUMNS = [*_STORE_DAY_KEYS, "is_paid", "trx_count"]
_ROW_SCHEMA = "recap_id bigint, store_id bigint, trx_date date, trx_count bigint"


class ArrivalMonitor(StreamJob):
    """Counts rows and distinct stores per load hour, and records rows too late for any report."""

    _COUNTS = ("row_count", "incomplete_rows", "too_late_rows")

    @cached_property
    def _ledger(self) -> PartitionedLog:
        count_fields = ", ".join(f"{name} bigint" for name in self._COUNTS)
        schema = (
            f"load_day date, load_hour timestamp_ntz, store_id bigint, {count_fields}"
        )
        return PartitionedLog(
            self.spark, f"{self.folder}/ledger", schema, block_number("load_day")
        )

    @cached_property
    def _hours(self) -> UpsertTable:
        schema = (
            "load_hour timestamp_ntz, row_count bigint, store_count bigint, "
            "incomplete_rows bigint, too_late_rows bigint"
        )
        return UpsertTable(self.spark, f"{self.folder}/hours", schema, ["load_hour"])

    @cached_property
    def too_late(self) -> AppendTable:
        """Late-arriving rows whose transaction date was outside the lookback window at load time."""
        return AppendTable(self.spark, f"{self.folder}/too_late", schemas.SALES)

    def plan(self, sales: DataFrame) -> DataFrame:
        load_day = F.col("loaded_at").cast("date")
        return sales.withColumns(
            {
                "load_day": load_day,
                "load_hour": hour_start(F.col("loaded_at")),
                "is_incomplete": F.greatest(
                    *(F.col(name).isNull() for name in _VALUE_COLUMNS)
                ),
                "is_too_late": F.datediff(load_day, "trx_date")
                > self.settings.lookback_days,
            }
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.too_late.write(batch_df.filter("is_too_late"), batch_id)
        store_counts = batch_df.groupBy("load_day", "load_hour", "store_id").agg(
            F.count("*").alias("row_count"),
            F.count_if("is_incomplete").alias("incomplete_rows"),
            F.count_if("is_too_late").alias("too_late_rows"),
        )
        appended_rows, blocks = self._ledger.add(store_counts, batch_id)
        start_date, end_date = appended_rows.agg(
            F.min("load_day"), F.max("load_day")
        ).first()
        # An hour can span batches. Filtering on dates, unlike timestamp_ntz, prunes older files.
        hourly_counts = (
            self._ledger.read(blocks)
            .filter(
                F.col("load_day").between(
                    date_literal(start_date), date_literal(end_date)
                )
            )
            .groupBy("load_hour")
            .agg(
                F.count_distinct("store_id").alias("store_count"),
                *(F.sum(name).alias(name) for name in self._COUNTS),
            )
        )
        self._hours.upsert(hourly_counts, batch_id)

    def read(self) -> DataFrame:
        return self._hours.read()


class SalesCorrections(StreamJob):
    """Tracks store-days whose paid total differs from the static sales table after CDC changes.

    The latest change per row is stored in a table, so stale or duplicate changes are ignored and
    the query is stateless. Each batch subtracts its rows' previous values from the totals and adds
    their new values.

    The static table is scanned once, to store its paid rows by ID range and their totals in day
    blocks. Each batch reads only the affected ranges and blocks.

    Attributes:
        ids_per_part: Number of consecutive IDs stored in the same partition.
        id_parts: Maximum number of partitions. ID ranges wrap around, bounding the directory count.
    """

    feeds = ("sales_changes",)
    ids_per_part: ClassVar[int] = 2**24
    id_parts: ClassVar[int] = 2**14

    @cached_property
    def _original_rows(self) -> PartitionedLog:
        return PartitionedLog(
            self.spark, f"{self.folder}/original_rows", _ROW_SCHEMA, self._id_part()
        )

    @cached_property
    def _original_days(self) -> PartitionedLog:
        schema = f"store_id bigint, {BLOCK_SCHEMA}"
        return PartitionedLog(
            self.spark, f"{self.folder}/original_blocks", schema, block_number("block")
        )

    @cached_property
    def _changed_rows(self) -> UpsertTable:
        schema = f"{_ROW_SCHEMA}, is_paid int, change_id bigint"
        return UpsertTable(
            self.spark, f"{self.folder}/changed_rows", schema, ["recap_id"]
        )

    @cached_property
    def _changed_days(self) -> UpsertTable:
        schema = "store_id bigint, trx_date date, old_trx bigint, new_trx bigint, flag_changed boolean"
        return UpsertTable(
            self.spark, f"{self.folder}/changed_days", schema, _STORE_DAY_KEYS
        )

    def prepare(self) -> None:
        if not self._original_days.exists():
            paid_sales, _ = self._original_rows.add(
                filter_paid_sales(self.tables.sales), 0
            )
            self._original_days.add(
                build_store_blocks(paid_sales.withColumn("is_paid", F.lit(1))), 0
            )

    def plan(self, changes: DataFrame) -> DataFrame:
        return changes

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(get_latest_changes(batch_df)) as latest_changes:
            self._changed_rows.upsert(
                self._newer_changes(latest_changes, batch_id), batch_id
            )
        revised_totals = self._revised_days(
            materialize(self._shifts(batch_id), "shifts"), batch_id
        )
        self._changed_days.upsert(
            revised_totals, batch_id, remove=F.col("old_trx") == F.col("new_trx")
        )

    def read(self) -> DataFrame:
        return self._changed_days.read()

    def _id_part(self) -> Column:
        return F.pmod(
            truncating_div(F.col("recap_id"), self.ids_per_part), F.lit(self.id_parts)
        )

    def _newer_changes(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Return the changes that are newer than the last one applied to their row, if any."""
        previous_changes = self._changed_rows.read(before=batch_id, keys_of=changes)
        applied_ids = previous_changes.select(
            "recap_id", F.col("change_id").alias("applied_id")
        )
        # Treat deleted rows as unpaid, since neither counts toward the totals.
        return (
            changes.join(applied_ids, "recap_id", "left")
            .filter(
                F.col("applied_id").isNull()
                | (F.col("change_id") > F.col("applied_id"))
            )
            .withColumn("is_paid", F.when(~F.col("deleted"), F.col("is_paid")))
        )

    def _shifts(self, batch_id: int) -> DataFrame:
        """Return the batch's net change to each store-day total."""
        changes = self._changed_rows.rows_of(batch_id)
        previous_changes = self._changed_rows.read(before=batch_id, keys_of=changes)
        original_rows = rows_matching(
            self._original_rows.read_parts_of(changes), changes, ["recap_id"]
        )

        def select_deltas(df: DataFrame, delta: Column) -> DataFrame:
            return df.select(*_STORE_DAY_KEYS, delta.alias("shift"))

        trx = F.col("trx_count")
        return (
            select_deltas(
                original_rows.join(previous_changes, "recap_id", "left_anti"), -trx
            )
            .union(select_deltas(filter_paid_sales(previous_changes), -trx))
            .union(select_deltas(filter_paid_sales(changes), trx))
            .groupBy(*_STORE_DAY_KEYS)
            .agg(F.sum("shift").alias("shift"))
            .filter(F.col("shift") != 0)
        )

    def _revised_days(self, deltas: DataFrame, batch_id: int) -> DataFrame:
        deltas = deltas.withColumn("block", block_start("trx_date"))
        original_blocks = rows_matching(
            self._original_days.read_parts_of(deltas), deltas, _STORE_BLOCK_KEYS
        )
        previous_totals = self._changed_days.read(before=batch_id, keys_of=deltas)
        old_flag, new_flag = (
            is_good_day(F.col(name), self.settings) for name in ("old_trx", "new_trx")
        )
        return (
            deltas.join(original_blocks, _STORE_BLOCK_KEYS, "left")
            .join(
                previous_totals.select(*_STORE_DAY_KEYS, "new_trx"),
                _STORE_DAY_KEYS,
                "left",
            )
            .withColumn("old_trx", zero_fill(get_day_value("trx_date")))
            .withColumn("new_trx", F.coalesce("new_trx", "old_trx") + F.col("shift"))
            .withColumn("flag_changed", old_flag != new_flag)
        )


def stream_arrival_monitor(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Replay the sales stream and return hourly counts, including incomplete and late rows."""
    return run_replay(ArrivalMonitor, spark, data_dir, settings)


def stream_sales_corrections(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Replay the CDC log and return the store-days whose paid total changed."""
    return run_replay(SalesCorrections, spark, data_dir, settings)
