"""Merchant ranking and sampling within cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.labels import NON_ACTIVE
from tillwatch.functions.numbers import zero_fill
from tillwatch.operators.joins import skew_join
from tillwatch.operators.ordered import build_histogram, median, top_k
from tillwatch.operators.sizing import materialize_if_needed
from tillwatch.plans.core.roster import cohort_members
from tillwatch.plans.core.sales import compute_store_totals
from tillwatch.plans.core.window import (
    cohort_activity,
    with_status_by_day,
    pivot_store_windows,
    sum_by_merchant,
)
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources.tables import Tables


def rank_within_cohorts(
    roster: DataFrame, sales: DataFrame, stores: DataFrame, settings: Settings
) -> DataFrame:
    """Rank each cohort's merchants by orders in the window and add the exact cohort median.

    Ranks are computed per distinct total and joined back, so no task sorts an entire cohort.
    """
    activity = cohort_activity(roster, sales, stores, settings)
    members = materialize_if_needed(
        activity.select("acc_date", "url_id", "window_trx"), "cohort-members"
    )
    histogram = build_histogram(members, ["acc_date"], "window_trx")
    medians = histogram.groupBy("acc_date").agg(
        median("window_trx").alias("cohort_median")
    )
    cohort_size = F.col("group_size")
    count_below = F.col("below")
    rank_lookup = skew_join(histogram, medians, "acc_date").select(
        "acc_date",
        "window_trx",
        (cohort_size - count_below - F.col("frequency") + 1).alias("cohort_rank"),
        (count_below / cohort_size).alias("share_below"),
        "cohort_median",
    )
    ranked = skew_join(members, rank_lookup, ["acc_date", "window_trx"])
    return ranked.select(
        *members.columns, "cohort_rank", "share_below", "cohort_median"
    )


def find_steepest_declines(
    roster: DataFrame,
    sales: DataFrame,
    stores: DataFrame,
    settings: Settings,
    top_n: int = 10,
) -> DataFrame:
    """Return each cohort's inactive merchants with the largest order drop from the prior window."""
    previous_window = settings.window.shifted(-settings.window_days)
    previous_totals = compute_store_totals(sales, previous_window).withColumnRenamed(
        "trx", "previous_trx"
    )
    per_store = pivot_store_windows(sales, settings).join(
        previous_totals, "store_id", "full"
    )
    merchant_status = with_status_by_day(
        cohort_members(roster), sum_by_merchant(per_store, roster, stores), settings
    )
    decline = F.col("previous_trx") - F.col("current_trx")
    candidates = merchant_status.withColumns(
        {"previous_trx": zero_fill("previous_trx"), "current_trx": F.col("window_trx")}
    ).filter((F.col("status") == NON_ACTIVE) & (decline > 0))
    top_declines = top_k(
        candidates, ["acc_date"], [decline.desc(), "url_id"], top_n, "call_no"
    )
    return top_declines.select(
        "acc_date", "call_no", "url_id", "previous_trx", "current_trx"
    )


def stratified_sample(
    roster: DataFrame,
    sales: DataFrame,
    stores: DataFrame,
    settings: Settings,
    sample_size: int = 10,
) -> DataFrame:
    """Sample merchants from each (cohort, status) stratum and add sampling weights.

    Selection uses a hash of the run date and merchant, so the sample is deterministic for a given
    run date and is redrawn when the date changes.
    """
    stratum_cols = ["acc_date", "status"]
    activity = cohort_activity(roster, sales, stores, settings)
    members = materialize_if_needed(
        activity.select(*stratum_cols, "url_id"), "cohort-members"
    )
    sample_hash = F.sha2(F.concat(F.lit(f"{settings.run_date}:"), "url_id"), 256)
    stratum_size = F.col("stratum_size")
    return (
        top_k(members, stratum_cols, [sample_hash], sample_size, "draw_no")
        .join(
            members.groupBy(*stratum_cols).agg(F.count("*").alias("stratum_size")),
            stratum_cols,
        )
        .select(
            *stratum_cols,
            "draw_no",
            "url_id",
            stratum_size,
            (stratum_size / F.least(stratum_size, F.lit(sample_size))).alias("weight"),
        )
    )


def merchant_cohort_ranking(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank merchants within their monthly acquisition cohort by sales in the window."""
    tables = Tables(spark, data_dir)
    return rank_within_cohorts(tables.roster, tables.sales, tables.stores, settings)


def support_call_list(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top ten inactive merchants per cohort by sales decline from the prior window."""
    tables = Tables(spark, data_dir)
    return find_steepest_declines(tables.roster, tables.sales, tables.stores, settings)


def merchant_audit_sample(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a deterministic sample of ten merchants per cohort and status for audit calls."""
    tables = Tables(spark, data_dir)
    return stratified_sample(tables.roster, tables.sales, tables.stores, settings)
