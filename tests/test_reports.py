"""Test the three published tables against hand-calculated results for seven merchants."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.support.compare import row_multiset
from tests.support.tables import day, sold, write_tables
from tillwatch import Settings, Tables
from tillwatch.functions.dates import DateRange
from tillwatch.plans.core.roster import filter_by_period, get_max_period
from tillwatch.plans.reports.backfill import build_report_history
from tillwatch.plans.reports.cohorts import build_cohort_report
from tillwatch.plans.reports.daily import build_daily_activity
from tillwatch.plans.reports.repaired import repair_roster
from tillwatch.plans.reports.summary import build_merchant_summary

CLASSIC_SETTINGS = Settings(run_date=day("2024-03-10"))
CORRECTED_SETTINGS = CLASSIC_SETTINGS.with_corrections()

ENTRY_COLUMNS = (
    "period",
    "store_id",
    "url_id",
    "payment_date",
    "product_count",
    "onboard_date",
)
ENTRIES = [
    ("2024-02", 1, "alpha", "2024-01", 10, "15/01/2024"),
    ("2024-02", 2, "bravo", "2024-01", 5, "3/2/2024"),
    ("2024-02", 3, "charlie", "2024-01", 6, None),
    ("2024-02", None, "delta", "2024-01", None, "20/02/2024"),
    (None, None, None, None, None, None),
    ("2024-03", 5, "echo", "2024-02", 9, "28/01/2024"),
    ("2024-03", 6, "foxtrot", "2024-03", 7, "31/02/2024"),
    ("2024-03", 6, "foxtrot", "2024-03", 2, "05/03/2024"),
    ("2024-03", 8, "golf", None, 20, None),
]
STORE_NAMES = {
    1: "alpha",
    2: "bravo",
    3: "charlie",
    5: "echo",
    6: "foxtrot",
    9: "india",
}
SALES = [
    *sold(1, "2024-03-02", [99, *[9] * 8, 99]),
    *sold(2, "2024-03-03", [20] * 4),
    *sold(2, "2024-03-07", [50], is_paid=0),
    *sold(3, "2024-03-06", [9] * 5),
    *sold(5, "2024-03-03", [8] * 8),
    *sold(6, "2024-03-10", [1]),
    *sold(8, "2024-03-05", [30]),
    *sold(9, "2024-03-05", [40]),
]
CLASSIC_REPORT = [
    ("2024-01", 4, 4, 3, 1, 1, 1, 0, 2, 1, 2, 2, 0, 75.0, 50.0),
    (
        "2024-02",
        1,
        None,
        1,
        None,
        None,
        None,
        None,
        None,
        1,
        1,
        None,
        None,
        100.0,
        None,
    ),
    ("2024-03", 1, 2, 1, 1, None, 1, -1, None, 1, 1, 1, None, 100.0, None),
]
CORRECTED_REPORT = [
    ("2024-01", 4, 4, 3, 1, 2, 1, 0, 2, 2, 2, 2, 1, 75.0, 50.0),
    ("2024-02", 1, 1, 1, 0, 0, 0, 0, 0, 1, 1, 0, 0, 100.0, 0.0),
    ("2024-03", 1, 1, 1, 1, 0, 1, 0, 0, 1, 1, 1, 0, 100.0, 0.0),
]
ALPHA = {"store_id": 1, "url_id": "alpha", "payment_date": "2024-01"}


@pytest.fixture(scope="module")
def seven(spark, tmp_path_factory) -> Tables:
    data_dir = write_tables(
        tmp_path_factory.mktemp("seven"),
        roster=[dict(zip(ENTRY_COLUMNS, entry, strict=True)) for entry in ENTRIES],
        stores=[
            {"store_id": store_id, "url_id": name}
            for store_id, name in STORE_NAMES.items()
        ],
        sales_daily=SALES,
    )
    return Tables(spark, data_dir)


def inputs(tables: Tables) -> tuple:
    return tables.roster, tables.sales, tables.stores


def collect_report_rows(report_df) -> list[tuple]:
    return sorted(
        tuple(row) for row in report_df.drop("data_collection_date").collect()
    )


def test_daily_activity_fills_missing_dates_and_filters_to_window(seven):
    daily_df = build_daily_activity(*inputs(seven), CLASSIC_SETTINGS)
    totals = daily_df.agg(
        F.count("*"), F.sum("trx_count"), F.sum("flag_low_sales")
    ).first()
    assert tuple(totals) == (56, 262, 39)


def test_summary_labels_each_entry(seven):
    summary_df = build_merchant_summary(*inputs(seven), CLASSIC_SETTINGS).select(
        "url_id",
        "no_active_day",
        "avg_trx",
        "status",
        "onboard_month",
        "status_product",
        "store_id_exists",
    )
    assert set(row_multiset(summary_df)) == {
        ("alpha", 0, 9.0, "Active", "2024-01", "Active", "yes"),
        ("bravo", 4, 10.0, "Non active", "2024-02", "Non active", "yes"),
        ("charlie", 3, 5.62, "Active", None, "Active", "yes"),
        ("delta", 8, 0.0, "Non active", "2024-02", "Non active", "no"),
        ("echo", 8, 8.0, "Non active", "2024-01", "Active", "yes"),
        ("foxtrot", 8, 0.12, "Non active", None, "Active", "yes"),
        ("foxtrot", 8, 0.12, "Non active", "2024-03", "Non active", "yes"),
        ("golf", 8, 0.0, "Non active", None, "Active", "yes"),
    }


def test_undeclared_roster_columns_pass_through(seven):
    roster_df = seven.roster.withColumn("desk", F.upper("url_id"))
    summary_df = build_merchant_summary(
        roster_df, seven.sales, seven.stores, CLASSIC_SETTINGS
    )
    assert summary_df.filter("url_id = 'alpha'").first().desk == "ALPHA"


@pytest.mark.parametrize(
    "settings, expected",
    [(CLASSIC_SETTINGS, CLASSIC_REPORT), (CORRECTED_SETTINGS, CORRECTED_REPORT)],
)
def test_cohort_report_for_all_periods_and_latest_period(seven, settings, expected):
    assert (
        collect_report_rows(build_cohort_report(*inputs(seven), settings)) == expected
    )
    latest_df = filter_by_period(seven.roster, get_max_period(seven.roster))
    assert (
        collect_report_rows(
            build_cohort_report(latest_df, seven.sales, seven.stores, settings)
        )
        == expected[1:]
    )


def test_lookback_and_thresholds_are_configurable(seven):
    settings = replace(
        CORRECTED_SETTINGS,
        lookback_days=2,
        max_low_sales=7,
        min_low_days=1,
        max_few_products=4,
    )
    summary_df = build_merchant_summary(*inputs(seven), settings)
    assert summary_df.columns[1:4] == ["trx_20240308", "trx_20240309", "trx_20240310"]
    rows = summary_df.collect()
    assert {row.url_id for row in rows if row.status == "Active"} == {
        "alpha",
        "charlie",
        "echo",
    }
    assert {row.url_id for row in rows if row.status_product != "Active"} == {
        "delta",
        "foxtrot",
    }


@pytest.mark.parametrize(
    "settings, expected",
    [
        (CLASSIC_SETTINGS, (16, 5.0, "Non active")),
        (CORRECTED_SETTINGS, (0, 10.0, "Active")),
    ],
)
def test_summary_with_multiple_sales_rows_per_day(make_tables, settings, expected):
    tables = make_tables(
        roster=[ALPHA], stores=[ALPHA], sales_daily=sold(1, "2024-03-03", [5] * 8) * 2
    )
    row = build_merchant_summary(*inputs(tables), settings).first()
    assert (row.no_active_day, row.avg_trx, row.status) == expected
    assert row.trx_20240310 == 10


def test_entry_with_null_url_id_still_includes_store_sales(make_tables):
    roster = [{**ALPHA, "store_id": None}, {**ALPHA, "url_id": None}]
    tables = make_tables(roster=roster, stores=[ALPHA], sales_daily=SALES)
    summary_df = build_merchant_summary(*inputs(tables), CLASSIC_SETTINGS)
    assert row_multiset(summary_df.select("url_id", "status")) == {
        ("alpha", "Active"): 1
    }


def test_full_payment_date_forms_separate_cohort(make_tables):
    tables = make_tables(
        roster=[{**ALPHA, "payment_date": "2024-01-05", "onboard_date": "6/1/2024"}]
    )
    row = build_cohort_report(*inputs(tables), CLASSIC_SETTINGS).first()
    assert (row.acc_date, row.total_onboard_by_support, row.regular_onboard) == (
        "2024-01-05",
        1,
        None,
    )


def test_max_period_uses_lexicographic_order(make_tables):
    roster_df = make_tables(
        roster=[{"period": label} for label in ("2024-03", "May", None)]
    ).roster
    assert get_max_period(roster_df) == "May"


@pytest.mark.parametrize("corrected", [False, True])
def test_backfill_matches_per_date_reports(spark, awkward_dir, corrected):
    tables = Tables(spark, awkward_dir)
    dates = DateRange(day("2023-09-30"), day("2023-10-01"))
    settings = Settings(
        dates.last, lookback_days=10, min_low_days=6, corrected=corrected
    )
    first, second = (
        row_multiset(build_cohort_report(*inputs(tables), settings.on(date)))
        for date in dates
    )
    assert (
        row_multiset(build_report_history(*inputs(tables), dates, settings))
        == first + second
    )


def test_repair_roster_is_idempotent(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    repaired_df = repair_roster(tables.roster, tables.stores)
    assert row_multiset(repair_roster(repaired_df, tables.stores)) == row_multiset(
        repaired_df
    )


@pytest.mark.parametrize(
    "wrong", [{"lookback_days": -1}, {"max_low_sales": -1}, {"min_low_days": 9}]
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        replace(CLASSIC_SETTINGS, **wrong)
