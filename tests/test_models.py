"""Tests for model quality on held-out data, absence of temporal leakage, and determinism."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_same_table, row_multiset, run_sql
from tests.support.frames import create_dataframe
from tests.support.tables import day, sold
from tillwatch import DEFAULT_SETTINGS, Tables
from tillwatch.operators.linear import LinearModel, fit_least_squares, fit_logistic
from tillwatch.plans.models import definitions
from tillwatch.plans.models.activation import early_activation_score, new_store_examples
from tillwatch.plans.models.forecast import store_sales_forecast
from tillwatch.plans.models.inactivity import inactivity_risk
from tillwatch.plans.models.renewal import expiry_examples, renewal_propensity
from tillwatch.plans.models.segments import (
    SHARE_COLUMNS,
    segment_stores,
    weekday_segments,
)
from tillwatch.plans.models.uplift import onboarding_uplift
from tillwatch.plans.onboarding.trial import TRIAL_DAYS, compute_trial_changes

CLASSIFIERS = [
    (
        inactivity_risk,
        definitions.INACTIVITY_OUTCOMES_SQL,
        "risk",
        "went_inactive",
        0.68,
    ),
    (
        early_activation_score,
        definitions.ACTIVATION_OUTCOMES_SQL,
        "score",
        "active_day_60",
        0.75,
    ),
    (renewal_propensity, definitions.RENEWAL_OUTCOMES_SQL, "score", "renewed", 0.66),
]
ALL_MODELS = {
    **{query: sql for query, sql, *_ in CLASSIFIERS},
    store_sales_forecast: definitions.COMING_WEEK_SQL,
    weekday_segments: definitions.WEEKDAY_SHARES_SQL,
    onboarding_uplift: definitions.WAITING_STORES_SQL,
}


def validate_model_output(result_df, sql: str, data_dir: str) -> pd.DataFrame:
    """Check that reference SQL columns match and predictions are finite, then convert to pandas."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert_same_table(actual.select(expected.column_names), expected)
    assert np.isfinite(actual.drop_columns(expected.column_names).to_pandas()).all(
        axis=None
    )
    return actual.to_pandas()


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    score_diffs = np.subtract.outer(
        scores[labels].to_numpy(), scores[~labels].to_numpy()
    )
    return (np.sign(score_diffs).mean() + 1) / 2


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def filter_through_date(rows: list[dict], column: str, cutoff_date: str) -> list[dict]:
    return [row for row in rows if row[column] and row[column] <= day(cutoff_date)]


@pytest.mark.parametrize(
    "query, sql, score, outcome, least",
    CLASSIFIERS,
    ids=[c[0].__name__ for c in CLASSIFIERS],
)
def test_classifier_meets_min_auc_on_held_out_data(
    spark, medium_dir, query, sql, score, outcome, least
):
    scores_pdf = validate_model_output(query(spark, medium_dir), sql, medium_dir)
    assert scores_pdf[score].between(0, 1).all()
    assert area_under_curve(scores_pdf[score], scores_pdf[outcome]) >= least


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("query", ALL_MODELS)
def test_every_eligible_store_has_finite_prediction(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    validate_model_output(query(spark, data_dir), ALL_MODELS[query], data_dir)


@pytest.mark.parametrize(
    "query, last_known, hindsight",
    [
        (inactivity_risk, "2023-12-31", "went_inactive"),
        (store_sales_forecast, "2024-01-28", "actual_trx"),
    ],
)
def test_future_sales_do_not_leak_into_predictions(
    spark, small_dir, make_dir, query, last_known, hindsight
):
    as_of_dir = make_dir(
        sales_daily=filter_through_date(
            read_rows(small_dir, "sales_daily"), "trx_date", last_known
        )[::-1]
    )
    assert row_multiset(query(spark, as_of_dir).drop(hindsight)) == row_multiset(
        query(spark, small_dir).drop(hindsight)
    )


@pytest.mark.parametrize(
    "examples, judged_by_then, outcome",
    [
        (new_store_examples, "start <= '2023-08-18'", "active_day_60"),
        (expiry_examples, "expire_date <= '2023-09-14' AND term_is_known", "renewed"),
    ],
)
def test_features_exclude_data_after_prediction_date(
    spark, awkward_dir, make_tables, examples, judged_by_then, outcome
):
    as_of_tables = make_tables(
        sales_daily=filter_through_date(
            read_rows(awkward_dir, "sales_daily"), "trx_date", "2023-08-31"
        ),
        payments=filter_through_date(
            read_rows(awkward_dir, "payments"), "paid_on", "2023-08-31"
        ),
    )

    def collect_features(tables: Tables):
        examples_df = examples(tables.payments, tables.sales, DEFAULT_SETTINGS)
        return row_multiset(examples_df.where(judged_by_then).drop(outcome))

    as_of_features = collect_features(as_of_tables)
    assert as_of_features and as_of_features == collect_features(
        Tables(spark, awkward_dir)
    )


def test_renewal_scores_are_deterministic_across_partitionings(
    spark, configure, medium_dir
):
    baseline = row_multiset(renewal_propensity(spark, medium_dir))
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert row_multiset(renewal_propensity(spark, medium_dir)) == baseline


def test_forecast_beats_seasonal_naive_baseline(spark, medium_dir):
    forecast_pdf = validate_model_output(
        store_sales_forecast(spark, medium_dir), definitions.COMING_WEEK_SQL, medium_dir
    )
    errors = (
        forecast_pdf[["forecast_trx", "last_week_trx"]]
        .sub(forecast_pdf["actual_trx"], axis=0)
        .abs()
        .sum()
    )
    assert (forecast_pdf["forecast_trx"] >= 0).all()
    assert errors["forecast_trx"] <= 0.95 * errors["last_week_trx"]


def test_forecast_with_constant_sales_and_single_day_history(spark, make_dir):
    sales = sold(1, "2023-12-04", [20] * 56) + sold(2, "2024-01-28", [12])
    rows = store_sales_forecast(spark, make_dir(sales_daily=sales)).collect()
    assert [row.forecast_trx for row in rows if row.store_id == 1] == pytest.approx(
        [20] * 7
    )
    assert [row.forecast_trx for row in rows if row.store_id == 2] == pytest.approx(
        [12] * 7
    )


def test_segments_are_compact_deterministic_and_persisted(spark, medium_dir, tmp_path):
    segments_df = weekday_segments(spark, medium_dir)
    segments_pdf = validate_model_output(
        segments_df, definitions.WEEKDAY_SHARES_SQL, medium_dir
    )
    by_segment = segments_pdf.groupby("segment")[SHARE_COLUMNS]
    within_cluster_sse = (
        ((segments_pdf[SHARE_COLUMNS] - by_segment.transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert sorted(by_segment.groups) == [0, 1, 2, 3]
    assert (
        within_cluster_sse
        <= 0.4
        * ((segments_pdf[SHARE_COLUMNS] - segments_pdf[SHARE_COLUMNS].mean()) ** 2)
        .to_numpy()
        .sum()
    )

    repartitioned_df = Tables(spark, medium_dir).sales.repartition(3)
    assert row_multiset(
        segment_stores(repartitioned_df, str(tmp_path), DEFAULT_SETTINGS)
    ) == row_multiset(segments_df)
    centroids_pdf = (
        pd.read_parquet(tmp_path / "segments").set_index("segment").sort_index()
    )
    assert centroids_pdf["stores"].tolist() == by_segment.size().tolist()
    np.testing.assert_allclose(centroids_pdf[SHARE_COLUMNS], by_segment.mean())


def test_segments_do_not_depend_on_partitions_or_broadcasts(
    spark, configure, large_dir
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    baseline = row_multiset(weekday_segments(spark, large_dir))
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    for num_partitions in ("2", "200"):
        configure("spark.sql.shuffle.partitions", num_partitions)
        assert row_multiset(weekday_segments(spark, large_dir)) == baseline


@pytest.mark.parametrize("least_wait", [0, 121])
def test_uplift_separates_treatment_effect_from_ramp_up(spark, make_dir, least_wait):
    # All synthetic stores ramp up, but onboarding adds 50% only for those with few products.
    rng = np.random.default_rng(0)
    tables = {"roster": [], "payments": [], "sales_daily": []}
    for store_id in range(400):
        start_date = day("2023-09-01") + timedelta(int(rng.integers(60)) - least_wait)
        has_few_products = store_id % 2 == 0
        days_to_onboard = least_wait + int(rng.integers(60)) if store_id < 240 else None
        age_days = np.arange((DEFAULT_SETTINGS.run_date - start_date).days + 1)
        rate = rng.uniform(20, 60) * (1 - 0.5 * np.exp(-age_days / 20))
        if has_few_products and days_to_onboard is not None:
            rate[days_to_onboard:] *= 1.5
        onboard_date = (
            None
            if days_to_onboard is None
            else f"{start_date + timedelta(days_to_onboard):%d/%m/%Y}"
        )
        payment = {
            "invoice_no": str(store_id),
            "paid_on": start_date,
            "product_count": 2 if has_few_products else 80,
        }
        tables["roster"].append({"store_id": store_id, "onboard_date": onboard_date})
        tables["payments"].append({"store_id": store_id, **payment})
        tables["sales_daily"] += sold(
            store_id, str(start_date), rng.poisson(rate).tolist()
        )

    uplift_pdf = onboarding_uplift(spark, make_dir(**tables)).toArrow().to_pandas()
    relative_uplift = (
        (uplift_pdf["uplift"] / uplift_pdf["daily_trx_if_waiting"])
        .groupby(uplift_pdf["store_id"] % 2)
        .mean()
    )
    assert sorted(uplift_pdf["store_id"]) == list(range(240, 400))
    assert relative_uplift.tolist() == pytest.approx([0.5, 0.0], abs=0.1)


def test_uplift_matches_randomised_trial(spark, large_dir):
    tables = Tables(spark, large_dir)
    trial_df = compute_trial_changes(
        tables.onboarding_trial,
        tables.roster,
        tables.sales,
        TRIAL_DAYS,
        DEFAULT_SETTINGS,
    )
    joined_pdf = (
        onboarding_uplift(spark, large_dir)
        .join(trial_df, "store_id")
        .toArrow()
        .to_pandas()
    )
    # Clip outliers, since a few extreme counts would dominate the trial means.
    joined_pdf["change"] = joined_pdf["change"].clip(-60, 60)
    for _, tercile_pdf in joined_pdf.groupby(
        pd.qcut(joined_pdf["uplift"], 3, labels=False)
    ):
        arm_means = tercile_pdf.groupby("arm")["change"].mean()
        observed_effect = arm_means["onboarded"] - arm_means["waiting"]
        assert tercile_pdf["uplift"].mean() == pytest.approx(
            observed_effect, rel=0.3, abs=0.6
        )


def test_linear_model_save_load_round_trip_and_single_class_fallback(spark, tmp_path):
    train_df = create_dataframe(
        spark, "x int, fixed int, y double", [(x, 1, 3.0 * x - 2) for x in range(100)]
    )
    model = fit_least_squares(train_df, ["x", "fixed"], "y")
    model.save(spark, str(tmp_path))
    assert LinearModel.load(spark, str(tmp_path)) == model
    assert model.weights == {"x": pytest.approx(3, abs=0.01)}

    single_class_model = fit_logistic(train_df, ["x"], "fixed")
    assert train_df.select(single_class_model.probability()).first()[
        0
    ] == pytest.approx(101 / 102)
