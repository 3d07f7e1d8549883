"""Per-store tables updated from the sales stream: daily totals, activations and sessions."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions.labels import is_good_day, low_sales_flag
from tillwatch.operators.day_blocks import (
    BLOCK_SCHEMA,
    block_number,
    expand_blocks,
    repartition_by_key,
    sum_blocks,
    explode_blocks,
)
from tillwatch.operators.joins import rows_matching, split_by_bloom_filter
from tillwatch.operators.timelines import sessionize_intervals
from tillwatch.plans.core.sales import (
    filter_paid_sales,
    filter_positive_sales,
    build_store_blocks,
    compute_store_day_totals,
)
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources.ledger import PartitionedLog
from tillwatch.sources.versioned import UpsertTable
from tillwatch.sources.workspace import cached, materialize
from tillwatch.streaming.job import StreamJob
from tillwatch.streaming.replay import run_replay

_STORE_DAY = ["store_id", "trx_date"]


def _aggregate_store_days(df: DataFrame) -> DataFrame:
    return df.groupBy(_STORE_DAY).agg(
        F.sum("trx_count").alias("trx_count"),
        F.sum("row_count").alias("row_count"),
        F.max("last_loaded_at").alias("last_loaded_at"),
        F.bool_and("is_first").alias("is_first"),
    )


def _latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision per store-day. ``row_count`` increases with every revision."""
    return revisions.groupBy(_STORE_DAY).agg(
        F.max_by("trx_count", "row_count").alias("trx_count"),
        F.max("row_count").alias("row_count"),
        F.max("last_loaded_at").alias("last_loaded_at"),
        F.lit(True).alias("is_first"),
    )


class DailyTotals(StreamJob):
    """Maintain the paid total and low-sales flag per store-day, updating them for late data.

    The table is the only state. Each batch looks up its store-days only for dates already stored,
    then upserts new and revised rows. Superseded rows are removed when their partition is next
    compacted. ``is_first`` marks a store-day's initial row, so reads only need to deduplicate
    revised store-days.
    """

    @cached_property
    def _totals(self) -> PartitionedLog:
        schema = (
            "store_id bigint, trx_date date, trx_count bigint, row_count bigint, "
            "last_loaded_at timestamp_ntz, is_first boolean"
        )
        partition_expr = block_number("trx_date")
        return PartitionedLog(
            self.spark,
            f"{self.folder}/totals",
            schema,
            partition_expr,
            _latest_revisions,
        )

    def plan(self, sales: DataFrame) -> DataFrame:
        return filter_paid_sales(sales).select(
            *_STORE_DAY,
            "trx_count",
            F.lit(1).alias("row_count"),
            F.col("loaded_at").alias("last_loaded_at"),
            F.lit(True).alias("is_first"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        partition_rows = self._totals.read_parts_of(batch, before=batch_id)
        stored_dates = F.broadcast(partition_rows.select("trx_date").distinct())
        late_rows = batch.join(stored_dates, "trx_date", "left_semi")
        with cached(late_rows.select(_STORE_DAY).distinct()) as late_keys:
            # Force a sort-merge join: cached keys are compressed, so Spark would otherwise
            # broadcast millions of them.
            stored_totals = _latest_revisions(
                rows_matching(partition_rows, late_keys.hint("merge"), _STORE_DAY)
            )
            combined_rows = stored_totals.withColumn(
                "is_first", F.lit(False)
            ).unionByName(batch)
            self._totals.add(_aggregate_store_days(combined_rows), batch_id)

    def read(self) -> DataFrame:
        log_rows = self._totals.read(self._totals.parts())
        revisions = log_rows.filter(~F.col("is_first").eqNullSafe(True))
        possibly_revised, unrevised = split_by_bloom_filter(
            log_rows, revisions, _STORE_DAY
        )
        totals = (
            _latest_revisions(possibly_revised).unionByName(unrevised).drop("is_first")
        )
        is_low = low_sales_flag(F.col("trx_count"), self.settings)
        return totals.withColumn("flag_low_sales", is_low)


def find_first_activations(totals: DataFrame, settings: Settings) -> DataFrame:
    """Return the first sale date and activation date (null if never active) per store with sales.

    A store activates on the first good day whose trailing ``window_days`` window contains at
    least ``min_good_days`` good days.
    """
    is_good = F.col("is_good")
    window_spec = Window.partitionBy("store_id", is_good).orderBy("trx_date")
    earliest_required_date = F.lag("trx_date", settings.min_good_days - 1).over(
        window_spec
    )
    is_active = is_good & (
        F.datediff("trx_date", earliest_required_date) < settings.window_days
    )
    return (
        totals.filter(F.col("trx") > 0)
        .withColumn("is_good", is_good_day(F.col("trx"), settings))
        .withColumn("active_on", F.when(is_active, F.col("trx_date")))
        .groupBy("store_id")
        .agg(
            F.min("trx_date").alias("first_sale_on"),
            F.min("active_on").alias("activated_on"),
        )
    )


def get_store_sales_log(job: StreamJob) -> PartitionedLog:
    """Return the log of each batch's paid orders per store, partitioned by day block."""
    schema = f"store_id bigint, {BLOCK_SCHEMA}"
    merge_fn = partial(sum_blocks, keys=["store_id"])
    return PartitionedLog(
        job.spark, f"{job.folder}/ledger", schema, block_number("block"), merge_fn
    )


class ActivationDates(StreamJob):
    """Maintain each store's first activation date. Late data can change or retract it.

    A store is recomputed only if a batch contains a date on or before its activation, and only
    over the windows around the batch's dates, since additional orders can only move its dates
    earlier. The rest of the sales log is scanned only when negative counts invalidate a stored
    date, starting from that point.
    """

    @cached_property
    def _ledger(self) -> PartitionedLog:
        return get_store_sales_log(self)

    @cached_property
    def _stores(self) -> UpsertTable:
        """State table of all stores with sales, including those that never activated."""
        schema = "store_id bigint, first_sale_on date, activated_on date"
        return UpsertTable(
            self.spark, f"{self.folder}/activations", schema, ["store_id"]
        )

    def plan(self, sales: DataFrame) -> DataFrame:
        return filter_paid_sales(sales).select(
            "store_id", "trx_date", "is_paid", "trx_count"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        arrived, affected_blocks = self._ledger.add(build_store_blocks(batch), batch_id)
        blocks = expand_blocks(
            affected_blocks, self.settings.lookback_days, self.settings.lookback_days
        )
        with cached(self._open_stores(arrived, batch_id)) as stores:
            updates = materialize(self._judge(stores, blocks), "judged-stores")
            rescan_start_block = updates.agg(block_number(F.min("lost_from"))).first()[
                0
            ]
            if rescan_start_block is not None:
                rescan_blocks = {
                    block
                    for block in self._ledger.parts()
                    if block >= rescan_start_block
                }
                updates = self._judge(stores, blocks | rescan_blocks)
            self._stores.upsert(
                updates, batch_id, remove=F.col("first_sale_on").isNull()
            )

    def read(self) -> DataFrame:
        activated = self._stores.read().filter(F.col("activated_on").isNotNull())
        return activated.withColumn(
            "days_to_activate", F.datediff("activated_on", "first_sale_on")
        )

    def _open_stores(self, arrived: DataFrame, batch_id: int) -> DataFrame:
        """Return the stores whose first sale or activation date may change in this batch.

        ``stored`` holds the current dates. The ``sure_*`` columns repeat them, or are null where
        negative counts may have invalidated them.
        """
        trx_date, first_sale, activation = map(
            F.col, ("trx_date", "first_sale_on", "activated_on")
        )
        in_window = trx_date >= F.date_sub(activation, self.settings.lookback_days)

        def null_if_negative_counts(
            stored_date: Column, date_condition: Column
        ) -> Column:
            return F.when(~F.bool_or((F.col("trx") < 0) & date_condition), stored_date)

        return (
            explode_blocks(repartition_by_key(arrived, "store_id"), "trx_date", "trx")
            .join(self._stores.read(before=batch_id), "store_id", "left")
            .filter(activation.isNull() | (trx_date <= activation))
            .groupBy("store_id", first_sale, activation)
            .agg(
                null_if_negative_counts(first_sale, trx_date == first_sale).alias(
                    "sure_first_sale"
                ),
                null_if_negative_counts(activation, in_window).alias("sure_activation"),
            )
            .withColumn("stored", F.struct(first_sale, activation))
            .drop("first_sale_on", "activated_on")
        )

    def _judge(self, stores: DataFrame, blocks: set[int]) -> DataFrame:
        """Recompute dates using only the given blocks and return the stores whose dates changed.

        If a stored date was invalidated, ``lost_from`` is the date to rescan the log from.
        """
        history = rows_matching(self._ledger.read(blocks), stores, ["store_id"])
        block_totals = sum_blocks(repartition_by_key(history, "store_id"), ["store_id"])
        daily_totals = explode_blocks(block_totals, "trx_date", "trx")

        def get_invalidated_date(col_name: str) -> Column:
            stored_date = F.col("stored")[col_name]
            return F.when(
                F.col(col_name).isNull() | (F.col(col_name) > stored_date), stored_date
            )

        invalidated_window_start = F.date_sub(
            get_invalidated_date("activated_on"), self.settings.lookback_days
        )
        return (
            stores.join(
                find_first_activations(daily_totals, self.settings), "store_id", "left"
            )
            .withColumn("first_sale_on", F.least("first_sale_on", "sure_first_sale"))
            .withColumn("activated_on", F.least("activated_on", "sure_activation"))
            .filter(F.struct("first_sale_on", "activated_on") != F.col("stored"))
            .withColumn(
                "lost_from",
                F.least(
                    get_invalidated_date("first_sale_on"), invalidated_window_start
                ),
            )
        )


class SellingSessions(StreamJob):
    """Sessionize each store's selling days. A session ends after a full window with no sales.

    Each stored session holds its dates and order counts, including dates after the run date,
    which are only filtered out on read. Each batch rebuilds the sessions of the affected stores,
    so a late row can extend a session or merge two.
    """

    @cached_property
    def _spells(self) -> UpsertTable:
        schema = "store_id bigint, days array<struct<trx_date: date, trx: bigint>>"
        return UpsertTable(self.spark, f"{self.folder}/spells", schema, ["store_id"])

    def plan(self, sales: DataFrame) -> DataFrame:
        return filter_positive_sales(sales).select(
            "store_id", "trx_date", "is_paid", "trx_count"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(compute_store_day_totals(batch)) as batch_totals:
            stores = batch_totals.select("store_id").distinct()
            stored_sessions = self._spells.read(before=batch_id, keys_of=stores)
            combined_rows = stored_sessions.union(
                batch_totals.select("store_id", F.array(F.struct("trx_date", "trx")))
            )
            daily_totals = (
                repartition_by_key(combined_rows, "store_id")
                .select("store_id", F.inline("days"))
                .groupBy("store_id", "trx_date")
                .agg(F.sum("trx").alias("trx"))
            )
            sessions = (
                sessionize_intervals(
                    daily_totals,
                    ["store_id"],
                    "trx_date",
                    "trx_date",
                    self.settings.lookback_days,
                )
                .groupBy("store_id", "run_no")
                .agg(F.collect_list(F.struct("trx_date", "trx")).alias("days"))
            )
            self._spells.upsert(sessions, batch_id)

    def read(self) -> DataFrame:
        days_through_run_date = F.filter(
            "days", lambda day: day.trx_date <= self.settings.run_date
        )
        last_day = F.array_max("days.trx_date")
        return (
            self._spells.read()
            .withColumn("days", days_through_run_date)
            .filter(F.size("days") > 0)
            .select(
                "store_id",
                F.array_min("days.trx_date").alias("first_day"),
                last_day.alias("last_day"),
                F.size("days").cast("bigint").alias("selling_days"),
                F.aggregate(
                    "days.trx", F.lit(0).cast("bigint"), lambda acc, x: acc + x
                ).alias("trx"),
                (last_day < self.settings.window.first).alias("ended"),
            )
        )


def stream_daily_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Replay the sales stream and return the paid total and low-sales flag per store-day."""
    return run_replay(DailyTotals, spark, data_dir, settings)


def stream_activation_dates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Replay the sales stream and return each store's activation date, corrected for late data."""
    return run_replay(ActivationDates, spark, data_dir, settings)


def stream_selling_spells(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Replay the sales stream and return each store's selling sessions.

    A session is marked as ended after a full window with no sales.
    """
    return run_replay(SellingSessions, spark, data_dir, settings)
