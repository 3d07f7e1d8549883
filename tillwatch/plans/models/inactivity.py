"""Predict which active stores will be inactive four weeks later."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.arrays import first_positive_index
from tillwatch.functions.dates import DateRange
from tillwatch.functions.labels import NON_ACTIVE
from tillwatch.functions.numbers import zero_fill
from tillwatch.operators.linear import LinearModel, fit_logistic
from tillwatch.plans.core.sales import is_active_at, build_store_series
from tillwatch.plans.core.window import pivot_store_windows, with_activity
from tillwatch.plans.models.features import (
    slice_days_ending_at,
    count_good_days,
    slice_last_days,
    log_orders_change,
    count_selling_days,
    mean_log_selling_day_orders,
)
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources.tables import Tables
from tillwatch.sources.workspace import make_unique_path

HORIZON_DAYS = 28
LOOKBACK_DAYS = 56
EXAMPLE_SPACING_DAYS = 14


def _build_features(settings: Settings) -> dict[str, Column]:
    """Build features for a store's sales level relative to the threshold, regularity and trend."""
    lookback = F.col("past")
    week = slice_last_days(lookback, 7)
    fortnight = slice_last_days(lookback, 14)
    month = slice_last_days(lookback, 28)
    days_open = LOOKBACK_DAYS - first_positive_index(lookback)
    level_cap = F.log1p(F.lit(3 * settings.max_low_sales))
    return {
        "level": zero_fill(mean_log_selling_day_orders(week)),
        "level_near_threshold": F.least(
            zero_fill(mean_log_selling_day_orders(fortnight)), level_cap
        ),
        "change_over_week": log_orders_change(
            week, slice_last_days(lookback, 7, skip=7)
        ),
        "change_over_fortnight": log_orders_change(
            fortnight, slice_last_days(lookback, 14, skip=14)
        ),
        "change_over_month": log_orders_change(
            fortnight, slice_last_days(lookback, 28, skip=28)
        ),
        "good_share_of_week": count_good_days(week, settings) / 7,
        "good_share_of_month": count_good_days(month, settings)
        / F.least(days_open, F.lit(28)),
        "selling_share": count_selling_days(lookback) / days_open,
    }


def _get_active_store_features(snapshots: DataFrame, settings: Settings) -> DataFrame:
    """Filter to stores active at their ``offset`` and add the features as of that day."""
    offset = F.col("offset")
    return (
        snapshots.filter(is_active_at(offset, settings))
        .withColumn("past", slice_days_ending_at(offset, LOOKBACK_DAYS))
        .withColumns(_build_features(settings))
    )


def train_inactivity_model(
    sales: DataFrame, settings: Settings, spacing_days: int = EXAMPLE_SPACING_DAYS
) -> LinearModel:
    """Fit a logistic regression on historical snapshots whose label is known by the run date.

    Each store is sampled once every ``spacing_days``, since closer examples would be largely
    redundant. Pass 1 to sample every day.
    """
    days = settings.history
    last_labelled_offset = len(days) - 1 - HORIZON_DAYS
    offsets = F.lit(list(range(last_labelled_offset, -1, -spacing_days))).cast(
        "array<int>"
    )
    snapshots = build_store_series(sales, days).withColumn("offset", F.explode(offsets))
    label = ~is_active_at(F.col("offset") + HORIZON_DAYS, settings)
    examples = _get_active_store_features(snapshots, settings).withColumn(
        "went_inactive", label
    )
    return fit_logistic(examples, list(_build_features(settings)), "went_inactive")


def score_inactivity(
    sales: DataFrame, model: LinearModel, settings: Settings
) -> DataFrame:
    """Return (``store_id``, ``risk``) for stores active on the run date, ignoring later sales."""
    days = DateRange.ending(settings.run_date, max(LOOKBACK_DAYS, settings.window_days))
    snapshots = build_store_series(sales, days).withColumn(
        "offset", F.lit(len(days) - 1)
    )
    return _get_active_store_features(snapshots, settings).select(
        "store_id", model.probability().alias("risk")
    )


def predict_inactivity(
    tables: Tables,
    output_dir: str,
    settings: Settings,
    spacing_days: int = EXAMPLE_SPACING_DAYS,
) -> DataFrame:
    """Train on data up to the run date, save the model, and score the stores active that day."""
    model_path = f"{output_dir}/inactivity_model"
    train_inactivity_model(tables.sales, settings, spacing_days).save(
        tables.spark, model_path
    )
    return score_inactivity(
        tables.sales, LinearModel.load(tables.spark, model_path), settings
    )


def inactivity_risk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each active store's predicted four-week inactivity risk and its actual outcome.

    This is a backtest: stores are scored four weeks before the run date, so the outcome is known.
    """
    tables = Tables(spark, data_dir)
    backtest_settings = settings.on(settings.run_date - timedelta(HORIZON_DAYS))
    risks = predict_inactivity(
        tables, make_unique_path(spark, "models"), backtest_settings
    )
    windows = risks.join(
        pivot_store_windows(tables.sales, settings), "store_id", "left"
    )
    return with_activity(windows, settings.with_corrections()).select(
        "store_id", "risk", (F.col("status") == NON_ACTIVE).alias("went_inactive")
    )
