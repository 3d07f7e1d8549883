"""Per-cohort tables maintained from the sales stream and the support team's roster edits."""

from __future__ import annotations

from datetime import date, timedelta
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.dates import DateRange, parse_day_first
from tillwatch.functions.labels import ACTIVE, is_stocked
from tillwatch.operators.day_blocks import (
    BLOCK_SCHEMA,
    block_number,
    block_numbers,
    sum_blocks,
    explode_blocks,
)
from tillwatch.operators.joins import skew_join, prefilter_by_keys
from tillwatch.operators.sizing import materialize_if_needed
from tillwatch.plans.core.roster import cohort_members
from tillwatch.plans.core.sales import filter_paid_sales, build_store_blocks
from tillwatch.plans.core.status import (
    count_active_by_cohort,
    build_active_intervals,
    build_arrival_blocks,
    find_good_day_revisions,
    build_window_deltas,
)
from tillwatch.plans.core.window import (
    with_status_by_day,
    pivot_window,
    sum_by_merchant,
)
from tillwatch.plans.upkeep.roster_merge import (
    EDITABLE_COLUMNS,
    apply_edits,
    winning_edits,
)
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources.ledger import PartitionedLog
from tillwatch.sources.tables import Tables
from tillwatch.sources.versioned import (
    AppendTable,
    SnapshotTable,
    UpsertTable,
    version_to_date,
    date_to_version,
)
from tillwatch.streaming.job import StreamJob
from tillwatch.streaming.replay import run_replay
from tillwatch.streaming.store_days import get_store_sales_log


class CohortActivity(StreamJob):
    """Maintains active merchant counts per cohort for the run date as sales arrive.

    Daily totals are stored for all dates and filtered to the window on read, so any run date works.
    A day's batches affect nearly every store with sales, so the counts are fully recomputed.
    """

    @cached_property
    def _ledger(self) -> PartitionedLog:
        return get_store_sales_log(self)

    @cached_property
    def _cohorts(self) -> SnapshotTable:
        schema = (
            "run_date date, acc_date string, store_acq bigint, active_merchant bigint, "
            "non_active_merchant bigint, active_share double"
        )
        return SnapshotTable(self.spark, f"{self.folder}/cohorts", schema)

    def plan(self, sales: DataFrame) -> DataFrame:
        return filter_paid_sales(sales).select(
            "store_id", "trx_date", "is_paid", "trx_count"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._ledger.add(build_store_blocks(batch_df), batch_id)
        self._count()

    def prepare(self) -> None:
        """Recompute the counts if the run date has changed, even if no new sales have arrived."""
        is_outdated = F.col("run_date") != self.settings.run_date
        if not self._cohorts.read().filter(is_outdated).isEmpty():
            self._count()

    def read(self) -> DataFrame:
        return self._cohorts.read().drop("run_date")

    def _count(self) -> None:
        roster = self.tables.roster
        window = self.settings.window
        daily_totals = explode_blocks(
            self._ledger.read(block_numbers(window)), "trx_date", "trx_count"
        )
        store_windows = pivot_window(
            daily_totals.filter(window.holds("trx_date")), "store_id", self.settings
        )
        merchant_windows = sum_by_merchant(store_windows, roster, self.tables.stores)
        is_active = F.col("status") == ACTIVE
        cohorts = (
            with_status_by_day(cohort_members(roster), merchant_windows, self.settings)
            .groupBy("acc_date")
            .agg(
                F.count("*").alias("store_acq"),
                F.count_if(is_active).alias("active_merchant"),
                F.count_if(~is_active).alias("non_active_merchant"),
            )
            .withColumn("active_share", F.col("active_merchant") / F.col("store_acq"))
        )
        self._cohorts.write(
            cohorts.withColumn("run_date", F.lit(self.settings.run_date))
        )


class ReportHistory(StreamJob):
    """Appends each day's cohort activity once that day is finalized, replacing the nightly run.

    Input must arrive in ``loaded_at`` order: the first row of a new day finalizes all earlier days.
    Each day is computed from the rows loaded by the end of that day and is never revised. Each
    append is versioned by the last day it finalizes, so the latest version also tracks progress.

    Days are finalized for as long as the stream runs, up to ``last_date``. The run date only sets
    the last day that ``finish`` finalizes.
    """

    # Backlog files are unordered, so a partial batch could finalize a day that still has unread rows.
    batch_bytes = None

    def __init__(
        self,
        tables: Tables,
        folder: str,
        settings: Settings = DEFAULT_SETTINGS,
        partitions: int | None = None,
        last_date: date = date.max,
    ):
        super().__init__(tables, folder, settings, partitions)
        self._last_date = last_date

    @cached_property
    def _arrivals(self) -> PartitionedLog:
        schema = f"url_id string, delay int, {BLOCK_SCHEMA}"
        aggregate_fn = partial(sum_blocks, keys=["url_id", "delay"])
        return PartitionedLog(
            self.spark,
            f"{self.folder}/arrivals",
            schema,
            block_number("block"),
            aggregate_fn,
        )

    @cached_property
    def _history(self) -> AppendTable:
        schema = "data_collection_date date, acc_date string, store_acq bigint, active_merchant bigint"
        return AppendTable(self.spark, f"{self.folder}/history", schema)

    def plan(self, sales: DataFrame) -> DataFrame:
        return sales.drop("recap_id")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        arrivals = build_arrival_blocks(
            self.tables.roster, batch_df, self.tables.stores, self.settings
        )
        is_within_window = F.col("delay") < self.settings.window_days
        self._arrivals.add(arrivals.filter(is_within_window), batch_id)
        latest_load_date = batch_df.agg(F.max("loaded_at").cast("date")).first()[0]
        if (
            latest_load_date is not None
            and latest_load_date > self.settings.run_dates.first
        ):
            self._close_through(latest_load_date - timedelta(1))

    def finish(self) -> DataFrame:
        self._close_through(self.settings.run_date)
        return self.read()

    def read(self) -> DataFrame:
        return self._history.read()

    def _close_through(self, end_date: date) -> None:
        version = self._history.latest_version()
        start_date = (
            self.settings.run_dates.first
            if version is None
            else version_to_date(version) + timedelta(1)
        )
        date_range = DateRange(start_date, min(end_date, self._last_date))
        if date_range:
            self._history.write(
                self._activity_as_known(date_range), date_to_version(date_range.last)
            )

    def _activity_as_known(self, date_range: DateRange) -> DataFrame:
        settings = self.settings
        scan_range = date_range.with_lead_in(settings.lookback_days)
        arrivals = self._arrivals.read(block_numbers(scan_range))
        deltas = build_window_deltas(
            find_good_day_revisions(arrivals, settings), "url_id", settings, "known_on"
        )
        intervals = build_active_intervals(deltas, date_range, settings)
        return count_active_by_cohort(
            cohort_members(self.tables.roster), intervals, date_range
        ).withColumnsRenamed(
            {
                "run_date": "data_collection_date",
                "merchants": "store_acq",
                "active_merchants": "active_merchant",
            }
        )


def classify_onboarding_paths(
    roster: DataFrame, settings: Settings, weight: int = 1
) -> DataFrame:
    """Return weighted onboarding indicators for each cohort member.

    The first matching path applies: onboarded by support, self-onboarded, or not onboarded.
    """
    is_support_onboarded = F.bool_or(parse_day_first(F.col("onboard_date")).isNotNull())
    has_enough_products = F.bool_or(is_stocked(F.col("product_count"), settings))
    conditions = {
        "store_acq": F.lit(True),
        "by_support": is_support_onboarded,
        "self_onboard": ~is_support_onboarded & has_enough_products,
        "not_onboarded": ~is_support_onboarded & ~has_enough_products,
    }
    return (
        roster.na.drop(subset=["url_id", "payment_date"])
        .groupBy(F.col("payment_date").alias("acc_date"), "url_id")
        .agg(
            *(
                (condition.cast("bigint") * weight).alias(name)
                for name, condition in conditions.items()
            )
        )
        .drop("url_id")
    )


class OnboardingFunnel(StreamJob):
    """Maintains onboarding counts per cohort as the support team edits the roster.

    The streaming state holds each merchant's effective edits. The full roster is aggregated once;
    each batch then subtracts the edited merchants' previous contributions and adds their new ones.
    """

    feeds = ("roster_edits",)
    output_mode = "update"

    @cached_property
    def _winners(self) -> UpsertTable:
        schema = (
            "url_id string, store_id bigint, payment_date string, product_count bigint, "
            "onboard_date string"
        )
        return UpsertTable(
            self.spark, f"{self.folder}/winning_edits", schema, ["url_id"]
        )

    @cached_property
    def _cohorts(self) -> SnapshotTable:
        schema = (
            "acc_date string, store_acq bigint, by_support bigint, self_onboard bigint, "
            "not_onboarded bigint"
        )
        return SnapshotTable(self.spark, f"{self.folder}/cohorts", schema)

    def plan(self, edits: DataFrame) -> DataFrame:
        return winning_edits(edits)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._winners.upsert(batch_df, batch_id)
        current_edits = self._winners.rows_of(batch_id)
        previous_edits = self._winners.read(before=batch_id, keys_of=current_edits)
        roster = self.tables.roster.select("url_id", *EDITABLE_COLUMNS)
        candidates = prefilter_by_keys(roster, current_edits, ["url_id"])
        entries = materialize_if_needed(
            skew_join(candidates, current_edits, "url_id", "left_semi"),
            "edited-entries",
        )

        if self._cohorts.latest_version(before=batch_id) is None:
            base_counts = classify_onboarding_paths(roster, self.settings)
        else:
            base_counts = self._cohorts.read(before=batch_id)
        retractions = classify_onboarding_paths(
            apply_edits(entries, previous_edits), self.settings, -1
        )
        additions = classify_onboarding_paths(
            apply_edits(entries, current_edits), self.settings
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in base_counts.drop("acc_date").columns
        ]
        cohorts = (
            base_counts.union(retractions)
            .union(additions)
            .groupBy("acc_date")
            .agg(*sum_exprs)
        )
        self._cohorts.write(cohorts.filter(F.col("store_acq") > 0), batch_id)

    def read(self) -> DataFrame:
        return self._cohorts.read()


def stream_cohort_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Replay the sales stream and return the report's activity counts per cohort."""
    return run_replay(CohortActivity, spark, data_dir, settings)


def stream_report_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Replay the sales stream and return cohort activity as of the end of each day."""
    return run_replay(
        ReportHistory, spark, data_dir, settings, last_date=settings.run_date
    )


def stream_onboarding_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Replay the support team's roster edits and return onboarding counts per cohort."""
    return run_replay(OnboardingFunnel, spark, data_dir, settings)
