"""Estimate the sales uplift from onboarding for each merchant still waiting for it.

A before/after comparison would attribute the natural ramp-up of new stores to support. Instead,
each store contributes a weekly snapshot for as long as it waits. A baseline regression predicts
sales for stores that keep waiting (control). A second, much smaller one is fitted to the baseline
residuals of stores onboarded in the following week (treated). This is an observational estimate,
not an experiment: it assumes no unobserved confounding in how support selects stores.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.arrays import array_sum, explode_range
from tillwatch.operators.linear import LinearModel, fit_least_squares
from tillwatch.plans.core.payments import get_first_payments
from tillwatch.plans.core.roster import get_onboarding_dates
from tillwatch.plans.core.sales import build_store_series
from tillwatch.plans.models.features import (
    slice_days_ending_at,
    slice_last_days,
    log_count,
    mean_log_orders,
    count_selling_days,
)
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources.tables import Tables
from tillwatch.sources.workspace import materialize, make_unique_path

LOOKBACK_DAYS = 14
OUTCOME_DAYS = 28
# Approximate number of days for a new store's sales to stabilise.
SETTLING_DAYS = 14
# Few stores are onboarded, so the effect model is limited to these features, with an expected
# variation of about 0.1. Onboarding raises a selling store's orders proportionally, but can only
# activate a store with no sales, which becomes less likely with age.
EFFECT_FEATURES = [
    "selling_products",
    "silent_age",
    "silent_newness",
    "silent_new_products",
]
EFFECT_VARIATION = 0.1


@dataclass(frozen=True)
class UpliftModel:
    """Models of baseline ln(1 + mean daily orders) and the additive effect of onboarding on it."""

    baseline: LinearModel
    effect: LinearModel

    def save(self, spark: SparkSession, model_dir: str) -> None:
        self.baseline.save(spark, f"{model_dir}/baseline")
        self.effect.save(spark, f"{model_dir}/effect")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> UpliftModel:
        return cls(
            baseline=LinearModel.load(spark, f"{model_dir}/baseline"),
            effect=LinearModel.load(spark, f"{model_dir}/effect"),
        )


def _build_features() -> dict[str, Column]:
    lookback = F.col("past")
    days_waiting = F.col("days_waiting")
    has_no_sales = (count_selling_days(lookback) == 0).cast("int")
    age = F.log1p(days_waiting / 7)
    newness = F.exp(-days_waiting / SETTLING_DAYS)
    log_products = log_count("product_count")
    return {
        "week_orders": mean_log_orders(slice_last_days(lookback, 7)),
        "fortnight_orders": F.log1p(array_sum(lookback) / LOOKBACK_DAYS),
        "products": log_products,
        "age": age,
        "newness": newness,
        "selling_products": (1 - has_no_sales) * log_products,
        "silent": has_no_sales,
        "silent_age": has_no_sales * age,
        "silent_newness": has_no_sales * newness,
        "silent_new_products": has_no_sales * newness * log_products,
    }


def _with_features(snapshots: DataFrame, settings: Settings) -> DataFrame:
    """Add the features as of ``days_waiting`` days after each store's start date."""
    lookback_end = settings.history.offset_of("start") + F.col("days_waiting") - 1
    with_lookback = snapshots.withColumns(
        {"eve": lookback_end, "past": slice_days_ending_at(lookback_end, LOOKBACK_DAYS)}
    )
    return with_lookback.withColumns(_build_features())


def build_store_histories(
    roster: DataFrame, payments: DataFrame, sales: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per roster store that has paid by the run date.

    Each row has the start date, initial product count, onboarding date and daily sales series.
    """
    first_payments = get_first_payments(
        payments.select("store_id", "paid_on", "invoice_no", "product_count")
    )
    return (
        get_onboarding_dates(roster)
        .join(first_payments.filter(F.col("paid_on") <= settings.run_date), "store_id")
        .join(build_store_series(sales, settings.history), "store_id", "left")
        .select(
            "store_id",
            F.col("paid_on").alias("start"),
            "product_count",
            "onboarded_on",
            "series",
        )
    )


def train_uplift_model(histories: DataFrame, settings: Settings) -> UpliftModel:
    """Train on the weekly snapshots of waiting stores whose outcome is known by the run date."""
    weekly_offsets = explode_range(
        0, F.datediff(F.lit(settings.run_date), "start"), step=7
    )
    snapshots = histories.filter(F.col("start") >= settings.history_start).withColumn(
        "days_waiting", weekly_offsets
    )
    outcome_end = F.col("eve") + 7 + OUTCOME_DAYS
    outcome = F.log1p(
        array_sum(slice_days_ending_at(outcome_end, OUTCOME_DAYS)) / OUTCOME_DAYS
    )
    examples = (
        _with_features(snapshots, settings)
        .filter(outcome_end < len(settings.history))
        .withColumn("outcome", outcome)
    )
    days_to_onboarding = F.datediff("onboarded_on", "start") - F.col("days_waiting")
    is_treated = days_to_onboarding.between(0, 6)
    is_control = days_to_onboarding.isNull() | (days_to_onboarding >= 7 + OUTCOME_DAYS)
    baseline = fit_least_squares(
        examples.filter(is_control), list(_build_features()), "outcome"
    )
    if not baseline.weights:
        # With no control examples to compare against, fall back to zero uplift.
        return UpliftModel(baseline, LinearModel(0.0, {}))
    residual = F.col("outcome") - baseline.predict()
    treated_examples = examples.filter(is_treated).withColumn("gain", residual)
    effect = fit_least_squares(
        treated_examples, EFFECT_FEATURES, "gain", EFFECT_VARIATION
    )
    return UpliftModel(baseline, effect)


def score_waiting_stores(
    histories: DataFrame, model: UpliftModel, settings: Settings
) -> DataFrame:
    """Predict daily orders with and without onboarding for stores not onboarded by the run date."""

    def to_daily_orders(prediction: Column) -> Column:
        return F.greatest(F.expm1(prediction), F.lit(0.0))

    baseline = model.baseline.predict()
    waiting_stores = histories.filter(
        F.col("onboarded_on").isNull() | (F.col("onboarded_on") > settings.run_date)
    )
    snapshots = waiting_stores.withColumn(
        "days_waiting", F.datediff(F.lit(settings.run_date), "start") + 1
    )
    return (
        _with_features(snapshots, settings)
        .select(
            "store_id",
            "days_waiting",
            (array_sum(F.col("past")) / LOOKBACK_DAYS).alias("recent_daily_trx"),
            to_daily_orders(baseline).alias("daily_trx_if_waiting"),
            to_daily_orders(baseline + model.effect.predict()).alias(
                "daily_trx_if_onboarded"
            ),
        )
        .withColumn(
            "uplift", F.col("daily_trx_if_onboarded") - F.col("daily_trx_if_waiting")
        )
    )


def predict_uplift(tables: Tables, output_dir: str, settings: Settings) -> DataFrame:
    """Train on data up to the run date, save the model, and score the waiting stores."""
    histories = build_store_histories(
        tables.roster, tables.payments, tables.sales, settings
    )
    histories = materialize(histories, "store-histories")
    model_path = f"{output_dir}/uplift_model"
    train_uplift_model(histories, settings).save(tables.spark, model_path)
    return score_waiting_stores(
        histories, UpliftModel.load(tables.spark, model_path), settings
    )


def onboarding_uplift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the waiting stores sorted by predicted uplift in daily orders, descending."""
    scored = predict_uplift(
        Tables(spark, data_dir), make_unique_path(spark, "models"), settings
    )
    return scored.orderBy(F.desc("uplift"), "store_id")
