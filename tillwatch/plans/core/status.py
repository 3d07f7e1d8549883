"""Merchant status over many run dates, without materializing a row per merchant and date.

A good day counts towards the windows that end on it and on the following look-back days. It is
therefore encoded as a +1 delta when it becomes known and a -1 delta when it leaves the window. A
merchant is active while the running total of its deltas is at least ``min_good_days``. The cost
scales with the number of sales rows rather than with merchants times run dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.dates import DateRange, explode_date_range
from tillwatch.functions.labels import is_good_day
from tillwatch.functions.numbers import clamp, sum_where
from tillwatch.operators.day_blocks import repartition_by_key, pack_days, explode_blocks
from tillwatch.operators.joins import skew_join
from tillwatch.operators.timelines import build_state_intervals
from tillwatch.plans.core.sales import (
    sum_blocks_by_merchant,
    build_merchant_blocks,
    filter_paid_sales,
)
from tillwatch.settings import Settings


def window_exit_date(settings: Settings) -> Column:
    """Return the first run date whose window no longer includes ``trx_date``."""
    return F.date_add("trx_date", settings.window_days)


def has_enough_good_days(counter_col: str, settings: Settings) -> Column:
    return F.col(counter_col) >= settings.min_good_days


def build_window_deltas(
    df: DataFrame, key: str, settings: Settings, start_col: str = "trx_date"
) -> DataFrame:
    """Emit deltas that add each row's counters to the window and later subtract them.

    Counters are added on the ``start_col`` date and subtracted when ``trx_date`` leaves the window.
    Every column except the key and the dates is treated as a counter.
    """
    counter_cols = [
        name for name in df.columns if name not in (key, "trx_date", start_col)
    ]
    entry_delta = F.struct(F.col(start_col).alias("day"), *counter_cols)
    exit_delta = F.struct(
        window_exit_date(settings).alias("day"),
        *((-F.col(name)).alias(name) for name in counter_cols),
    )
    return df.select(key, F.inline(F.array(entry_delta, exit_delta)))


def build_good_day_deltas(
    roster: DataFrame,
    sales: DataFrame,
    stores: DataFrame,
    run_dates: DateRange,
    settings: Settings,
) -> DataFrame:
    """Build the per-merchant ``good_days`` deltas that affect ``run_dates``."""
    blocks = build_merchant_blocks(
        roster, sales, stores, run_dates.with_lead_in(settings.lookback_days)
    )
    good_days = (
        explode_blocks(repartition_by_key(blocks, "url_id"), "trx_date", "trx")
        .filter(is_good_day(F.col("trx"), settings))
        .select("url_id", "trx_date", F.lit(1).alias("good_days"))
    )
    return build_window_deltas(good_days, "url_id", settings)


def build_active_intervals(
    deltas: DataFrame, run_dates: DateRange, settings: Settings
) -> DataFrame:
    """Return (``url_id``, ``first_day``, ``last_day``) for each interval a merchant is active."""
    intervals = build_state_intervals(
        deltas, ["url_id"], run_dates, has_enough_good_days("good_days", settings)
    )
    return intervals.filter("state").drop("state")


def count_active_by_cohort(
    members: DataFrame,
    active_intervals: DataFrame,
    run_dates: DateRange,
    step_days: int = 1,
) -> DataFrame:
    """Count total, active and newly active merchants per ``acc_date`` and ``run_date``.

    Members with identical intervals are aggregated before the intervals are exploded into dates.
    """
    interval_counts = (
        skew_join(members, active_intervals, "url_id", "inner")
        .groupBy("acc_date", "first_day", "last_day")
        .agg(F.count("*").alias("active"))
    )
    cohort_sizes = (
        members.groupBy("acc_date")
        .agg(F.count("*").alias("listed"), F.lit(0).alias("active"))
        .withColumns(
            {"first_day": F.lit(run_dates.first), "last_day": F.lit(run_dates.last)}
        )
        .filter(F.lit(len(run_dates) > 0))
    )
    return (
        interval_counts.unionByName(cohort_sizes, allowMissingColumns=True)
        .withColumn("run_date", explode_date_range("first_day", "last_day", step_days))
        .groupBy("acc_date", "run_date")
        .agg(
            F.sum("listed").alias("merchants"),
            F.sum("active").alias("active_merchants"),
            sum_where(F.col("run_date") == F.col("first_day"), "active").alias(
                "became_active"
            ),
        )
    )


def build_arrival_blocks(
    roster: DataFrame, sales: DataFrame, stores: DataFrame, settings: Settings
) -> DataFrame:
    """Pack each merchant's orders into day blocks, grouped by ingestion ``delay`` in days.

    For rows that arrived too late for any window, the delay is capped at the window length.
    """
    lag_days = F.datediff(F.col("loaded_at").cast("date"), "trx_date")
    paid_sales = filter_paid_sales(sales).withColumn(
        "delay", clamp(lag_days, 0, settings.window_days)
    )
    blocks = pack_days(
        paid_sales, ["store_id", "delay"], "trx_date", F.col("trx_count")
    )
    return sum_blocks_by_merchant(blocks, roster, stores, apart_by=["delay"])


def find_good_day_revisions(arrival_blocks: DataFrame, settings: Settings) -> DataFrame:
    """Return the arrivals that changed a day's classification, with their ``known_on`` date.

    ``good_days`` is 1 where the day became good and -1 where a void made it low again.
    """
    cumulative_window = (
        Window.partitionBy("url_id", "trx_date")
        .orderBy("delay")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_good = is_good_day(F.col("running_trx"), settings).cast("int")
    was_good = is_good_day(F.col("running_trx") - F.col("trx"), settings).cast("int")
    return (
        explode_blocks(repartition_by_key(arrival_blocks, "url_id"), "trx_date", "trx")
        .withColumn("running_trx", F.sum("trx").over(cumulative_window))
        .select(
            "url_id",
            "trx_date",
            F.date_add("trx_date", "delay").alias("known_on"),
            (is_good - was_good).alias("good_days"),
        )
        .filter(F.col("good_days") != 0)
    )
