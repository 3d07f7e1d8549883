"""Predict from a new store's first two weeks whether it will be active on day 60."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.dates import DateRange
from tillwatch.functions.numbers import zero_fill
from tillwatch.operators.linear import LinearModel, fit_logistic
from tillwatch.plans.core.payments import get_first_payments
from tillwatch.plans.core.sales import is_active_at, with_series_since_start
from tillwatch.plans.models.features import (
    slice_days_ending_at,
    count_good_days,
    slice_last_days,
    log_count,
    mean_log_orders,
    count_selling_days,
    mean_log_selling_day_orders,
)
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources.tables import Tables
from tillwatch.sources.workspace import materialize, make_unique_path

OBSERVED_DAYS = 14
OUTCOME_DAY_OFFSET = 60
HOLDOUT_DAYS = 90


def _build_features(settings: Settings) -> dict[str, Column]:
    observed_totals = F.col("opening")
    second_week = slice_last_days(observed_totals, 7)
    return {
        "first_week_orders": mean_log_orders(
            slice_last_days(observed_totals, 7, skip=7)
        ),
        "second_week_orders": mean_log_orders(second_week),
        "second_week_level": zero_fill(mean_log_selling_day_orders(second_week)),
        "second_week_good_share": count_good_days(second_week, settings) / 7,
        "has_sold": count_selling_days(observed_totals) > 0,
        "latest_selling_share": count_selling_days(slice_last_days(observed_totals, 3))
        / 3,
        "products": log_count("product_count"),
        "products_unknown": F.col("product_count").isNull(),
    }


def new_store_examples(
    payments: DataFrame, sales: DataFrame, settings: Settings
) -> DataFrame:
    """Build features and a label for each store whose first two weeks fall within the history.

    The label ``active_day_60`` is null if day 60 is after the run date.
    """
    start_range = DateRange(
        settings.history_start, settings.run_date - timedelta(OBSERVED_DAYS - 1)
    )
    starts = (
        get_first_payments(
            payments.select("store_id", "paid_on", "invoice_no", "product_count")
        )
        .withColumnRenamed("paid_on", "start")
        .filter(start_range.holds("start"))
    )
    has_label = F.date_add("start", OUTCOME_DAY_OFFSET) <= settings.run_date
    label = F.when(has_label, is_active_at(F.lit(OUTCOME_DAY_OFFSET), settings))
    features = _build_features(settings)
    return (
        with_series_since_start(starts, sales, settings.history, OUTCOME_DAY_OFFSET + 1)
        .withColumn(
            "opening", slice_days_ending_at(F.lit(OBSERVED_DAYS - 1), OBSERVED_DAYS)
        )
        .withColumns(features)
        .select("store_id", "start", *features, label.alias("active_day_60"))
    )


def predict_activation(
    tables: Tables,
    output_dir: str,
    settings: Settings,
    started: DateRange | None = None,
) -> DataFrame:
    """Train and save a model on earlier stores, then score those starting within ``started``.

    By default, scores the stores that have completed their first two weeks but not reached day 60.
    """
    if started is None:
        started = DateRange.ending(settings.run_date, OUTCOME_DAY_OFFSET)
    examples = materialize(
        new_store_examples(tables.payments, tables.sales, settings), "starters"
    )
    training_set = examples.filter(
        (F.col("start") < started.first) & F.col("active_day_60").isNotNull()
    )
    model_path = f"{output_dir}/activation_model"
    fit_logistic(training_set, list(_build_features(settings)), "active_day_60").save(
        tables.spark, model_path
    )

    score = LinearModel.load(tables.spark, model_path).probability().alias("score")
    return examples.filter(started.holds("start")).select(
        "store_id", score, "active_day_60"
    )


def early_activation_score(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each new store's probability of being active on day 60, with the actual outcome.

    The holdout set covers the latest 90 days of start dates for which day 60 has been reached.
    """
    holdout_range = DateRange.ending(
        settings.run_date - timedelta(OUTCOME_DAY_OFFSET), HOLDOUT_DAYS
    )
    output_dir = make_unique_path(spark, "models")
    return predict_activation(
        Tables(spark, data_dir), output_dir, settings, holdout_range
    )
