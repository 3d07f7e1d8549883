"""Predict whether a store will renew, as of two weeks before its subscription expires."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions.dates import DateRange, add_months
from tillwatch.operators.linear import LinearModel, fit_logistic
from tillwatch.plans.core.payments import GRACE_DAYS, expiries
from tillwatch.plans.core.sales import build_store_series
from tillwatch.plans.models.features import (
    slice_days_ending_at,
    count_good_days,
    slice_last_days,
    log_count,
    mean_log_orders,
    count_selling_days,
)
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources.tables import Tables
from tillwatch.sources.workspace import materialize, make_unique_path

NOTICE_DAYS = 14
LOOKBACK_DAYS = 28


def _build_features(settings: Settings) -> dict[str, Column]:
    lookback = F.col("past")
    week = slice_last_days(lookback, 7)
    term_is_known = F.col("paid_on") <= F.col("judged_on")
    return {
        "week_orders": mean_log_orders(week),
        "earlier_orders": mean_log_orders(
            slice_last_days(lookback, LOOKBACK_DAYS - 7, skip=7)
        ),
        "week_good_share": count_good_days(week, settings) / 7,
        "week_selling_share": count_selling_days(week) / 7,
        "sold_lately": count_selling_days(slice_last_days(lookback, 3)) > 0,
        "sold_this_month": count_selling_days(lookback) > 0,
        "paid_ahead": F.coalesce(
            F.col("covered_until") > F.col("expire_date"), F.lit(False)
        ),
        "terms_bought": log_count("terms_so_far"),
        "term_is_known": term_is_known,
        "term_length": log_count(
            F.when(term_is_known, F.datediff("expire_date", "paid_on"))
        ),
    }


def _with_payment_history(expiring: DataFrame) -> DataFrame:
    """Add the prediction date ``judged_on`` and the store's term count and coverage as of then."""
    prediction_date = F.date_sub("expire_date", NOTICE_DAYS)
    timeline = expiring.withColumn("judged_on", prediction_date).select(
        "*", F.posexplode(F.array("paid_on", "judged_on")).alias("is_judgement", "day")
    )
    cumulative_window = Window.partitionBy("store_id").orderBy("day")
    paid_term_expiry = F.when(F.col("is_judgement") == 0, F.col("expire_date"))
    cumulative_columns = {
        "terms_so_far": F.count(paid_term_expiry).over(cumulative_window),
        "covered_until": F.max(paid_term_expiry).over(cumulative_window),
    }
    return timeline.withColumns(cumulative_columns).filter(F.col("is_judgement") == 1)


def expiry_examples(
    payments: DataFrame, sales: DataFrame, settings: Settings
) -> DataFrame:
    """Return each expiry with its current ``renewed`` label and features as of its prediction date.

    Only expiries whose four-week sales lookback falls within the history range are included.
    """
    days = settings.history
    features = _build_features(settings)
    return (
        _with_payment_history(expiries(payments))
        .filter(days.with_lead_in(1 - LOOKBACK_DAYS).holds("judged_on"))
        .join(build_store_series(sales, days), "store_id", "left")
        .withColumn(
            "past", slice_days_ending_at(days.offset_of("judged_on"), LOOKBACK_DAYS)
        )
        .withColumns(features)
        .select("store_id", "expire_date", *features, "renewed")
    )


def predict_renewals(
    tables: Tables,
    output_dir: str,
    settings: Settings,
    expiring: DateRange | None = None,
) -> DataFrame:
    """Score the expiries in a date range, by default the next two weeks.

    Trains and saves a model on the expiries whose outcome was known by the range's earliest
    prediction date.
    """
    if expiring is None:
        expiring = DateRange.ending(
            settings.run_date + timedelta(NOTICE_DAYS), NOTICE_DAYS
        )
    examples = materialize(
        expiry_examples(tables.payments, tables.sales, settings), "expiries"
    )
    training_cutoff = expiring.first - timedelta(NOTICE_DAYS + GRACE_DAYS)
    training_examples = examples.filter(F.col("expire_date") < training_cutoff)
    model_path = f"{output_dir}/renewal_model"
    fit_logistic(training_examples, list(_build_features(settings)), "renewed").save(
        tables.spark, model_path
    )

    score = LinearModel.load(tables.spark, model_path).probability().alias("score")
    scoring_examples = examples.filter(expiring.holds("expire_date"))
    return scoring_examples.select("store_id", "expire_date", score, "renewed")


def renewal_propensity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each expiring subscription's predicted renewal probability and its actual outcome.

    Covers expiries whose grace period has elapsed, starting two months before the run month.
    """
    holdout_start = add_months(settings.run_date.replace(day=1), -2)
    holdout_range = DateRange(holdout_start, settings.run_date - timedelta(GRACE_DAYS))
    output_dir = make_unique_path(spark, "models")
    return predict_renewals(
        Tables(spark, data_dir), output_dir, settings, holdout_range
    )
