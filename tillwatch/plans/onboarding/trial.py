"""Estimate the treatment effect in the randomised trial of support onboarding.

Each store is compared with its own four-week pre-trial baseline (difference-in-differences), which
removes most of the variance due to store size.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.dates import DateRange
from tillwatch.functions.labels import is_stocked
from tillwatch.functions.numbers import sum_columns, zero_fill
from tillwatch.operators.subtotals import ALL, ensure_grand_total
from tillwatch.plans.core.sales import compute_store_totals
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources.tables import Tables

TRIAL_DAYS = DateRange(date(2024, 2, 5), date(2024, 3, 3))
ARMS = ("onboarded", "waiting")


def compute_trial_changes(
    trial: DataFrame,
    roster: DataFrame,
    sales: DataFrame,
    days: DateRange,
    settings: Settings,
) -> DataFrame:
    """Return ``segment`` and ``change`` in daily orders for stores with a known arm and outcome."""
    baselines = compute_store_totals(
        sales, DateRange.ending(days.first - timedelta(1), len(days))
    )
    stocked = F.bool_or(is_stocked(F.col("product_count"), settings))
    segments = roster.groupBy("store_id").agg(
        F.when(stocked, "stocked").otherwise("unstocked").alias("segment")
    )
    trx_change = F.col("trx_count").cast("decimal(20, 0)") - zero_fill("trx")
    return (
        trial.filter(F.col("arm").isin(*ARMS) & F.col("trx_count").isNotNull())
        .join(baselines, "store_id", "left")
        .join(segments, "store_id", "left")
        .select(
            "store_id",
            "arm",
            F.coalesce("segment", F.lit("unlisted")).alias("segment"),
            (trx_change.cast("double") / len(days)).alias("change"),
        )
    )


def compare_arms(changes: DataFrame) -> DataFrame:
    """Compute arm sizes, the difference in means and its standard error, per segment and overall.

    The effect is null if an arm is empty. The standard error is null if an arm has fewer than two
    stores.
    """
    changes_by_arm = {
        f"{arm}_stores": F.when(F.col("arm") == arm, F.col("change")) for arm in ARMS
    }
    onboarded_change, waiting_change = changes_by_arm.values()
    variance = sum_columns(
        F.try_divide(F.var_samp(change), F.count(change))
        for change in changes_by_arm.values()
    )
    effects = changes.rollup("segment").agg(
        *(F.count(change).alias(name) for name, change in changes_by_arm.items()),
        (F.avg(onboarded_change) - F.avg(waiting_change)).alias("effect"),
        F.sqrt(variance).alias("std_error"),
    )
    return ensure_grand_total(
        effects.na.fill(ALL, ["segment"]), ["segment"], list(changes_by_arm)
    )


def onboarding_trial_effect(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    days: DateRange = TRIAL_DAYS,
) -> DataFrame:
    """Estimate onboarding's effect on daily orders in the trial, overall and by catalogue size."""
    tables = Tables(spark, data_dir)
    changes = compute_trial_changes(
        tables.onboarding_trial, tables.roster, tables.sales, days, settings
    )
    return compare_arms(changes)
