"""Test the physical plans of the queries that are most performance-critical at scale."""

import re

import pytest

from tests.support.frames import explain_plan
from tillwatch.catalog import QUERIES
from tillwatch.operators import joins, sizing
from tillwatch.sources.workspace import materialize


def sales_scans(plan: str) -> list[str]:
    return [
        node
        for node in plan.split("\n\n")
        if "Location" in node and "sales_daily" in node
    ]


def test_cohort_report_scans_once_with_pushdown_and_column_pruning(
    spark, as_large, small_dir
):
    plan = explain_plan(QUERIES["cohort_report"](spark, small_dir), "formatted")
    (scan,) = sales_scans(plan)
    for pushed_filter in (
        "EqualTo(is_paid,1)",
        "OrEqual(trx_date,2024-01-21)",
        "OrEqual(trx_date,2024-01-28)",
    ):
        assert pushed_filter in scan
    for unexpected in (
        "loaded_at",
        "recap_id",
        "note",
        "Broadcast",
        "Python",
        "SinglePartition",
    ):
        assert unexpected not in plan


def test_classic_daily_activity_scans_sales_once(
    spark, as_large, small_dir, monkeypatch
):
    plans = []

    def materialize_spy(df, purpose):
        plans.append(explain_plan(df, "formatted"))
        return materialize(df, purpose)

    for module in (joins, sizing):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    plans.append(explain_plan(QUERIES["daily_activity"](spark, small_dir), "formatted"))
    assert len(sales_scans("\n\n".join(plans))) == 1


def test_hot_merchant_key_is_salted_and_note_column_is_pruned(
    spark, as_large, make_dir
):
    entries = [
        {"url_id": "-", "store_id": n, "payment_date": "2024-01"} for n in range(10_000)
    ]
    plan = explain_plan(
        QUERIES["cohort_report"](spark, make_dir(roster=entries)), "formatted"
    )
    assert "_salt" in plan and "note" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "low_sales_streaks",
        "store_sales_trend",
        "sales_anomalies",
        "store_sales_forecast",
    ],
)
def test_per_store_series_shuffle_day_blocks_only(spark, as_large, small_dir, name):
    plan = explain_plan(QUERIES[name](spark, small_dir))
    shuffle_keys = [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"hashpartitioning\((.*), \d+\)", plan)
    ]
    assert len(shuffle_keys) == 2 and shuffle_keys[0] == "store_id"
    assert "Generate" not in plan[plan.index("Exchange") :]


@pytest.mark.parametrize(
    "name",
    [
        "rolling_activity_status",
        "cohort_weekly_trend",
        "late_sales_restatement",
        "cohort_survival",
    ],
)
def test_full_year_queries_scan_sales_once(spark, as_large, small_dir, name):
    plan = explain_plan(QUERIES[name](spark, small_dir), "formatted")
    assert len(sales_scans(plan)) == 1
    assert "SinglePartition" not in plan
