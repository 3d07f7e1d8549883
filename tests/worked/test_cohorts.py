from tests.support.tables import sold
from tests.worked.rows import entry, paid

# Three stores first pay on 1 November and one renews. Store 1 has sales in November and January,
# store 2 in November only, and store 3's only sale is voided.
NOVEMBER_TABLES = {
    "payments": [
        *(paid(str(n), n, "2023-11-01") for n in (1, 2, 3)),
        paid("4", 1, "2023-12-01"),
    ],
    "sales_daily": [
        *sold(1, "2023-11-02", [3, 3]),
        *sold(1, "2024-01-01", [1]),
        *sold(2, "2023-11-07", [12, 3]),
        *sold(3, "2023-12-05", [4]),
        *sold(3, "2023-12-05", [-4]),
    ],
}


def test_retention_includes_reactivated_stores(rows_of):
    assert rows_of("cohort_retention_matrix", **NOVEMBER_TABLES) == [
        ("2023-11", 0, 3, 2, 0.666667),
        ("2023-11", 1, 3, 0, 0.0),
        ("2023-11", 2, 3, 1, 0.333333),
    ]


def test_growth_accounting_counts_new_churned_and_reactivated_stores(rows_of):
    assert rows_of(
        "monthly_growth_accounting", "trx_month >= '2023-10'", **NOVEMBER_TABLES
    ) == [
        ("2023-10", 0, 0, 0, 0, 0),
        ("2023-11", 2, 2, 0, 0, 0),
        ("2023-12", 0, 0, 0, 0, 2),
        ("2024-01", 1, 0, 0, 1, 0),
    ]


def test_ramp_curve_includes_stores_without_sales_and_excludes_partial_weeks(rows_of):
    assert rows_of(
        "cohort_ramp_curve", "week_no NOT BETWEEN 2 AND 10", **NOVEMBER_TABLES
    ) == [
        ("2023-11", 0, 3, 6.0, 6.0, 0.666667),
        ("2023-11", 1, 3, 1.0, 0.0, 0.333333),
        ("2023-11", 11, 3, 0.0, 0.0, 0.0),
    ]


def test_survival_censors_store_with_recent_sale(rows_of):
    assert rows_of("cohort_survival", **NOVEMBER_TABLES) == [
        ("2023-11", 1, 2, 1, 0, 0.5),
        ("2023-11", 60, 1, 0, 1, 0.5),
    ]


def test_time_to_first_sale_uses_exact_percentiles(rows_of):
    assert rows_of("time_to_first_sale", **NOVEMBER_TABLES) == [
        ("2023-11", 3, 2, 3.5, 1, 6),
        ("all", 3, 2, 3.5, 1, 6),
    ]


def test_weekly_trend_counts_activity_status_transitions(rows_of):
    roster = [entry(1, "one"), entry(2, "two")]
    sales = sold(1, "2024-01-10", [9] * 12) + sold(2, "2024-01-24", [9] * 5)
    date_filter = "run_date = '2023-02-12' OR run_date >= '2024-01-14'"
    rows = rows_of(
        "cohort_weekly_trend",
        date_filter,
        roster=roster,
        stores=roster,
        sales_daily=sales,
    )
    assert rows == [
        ("2024-01", "2023-02-12", 2, 0, None, None, 0.0),
        ("2024-01", "2024-01-14", 2, 1, 1, 0, 0.25),
        ("2024-01", "2024-01-21", 2, 1, 0, 0, 0.5),
        ("2024-01", "2024-01-28", 2, 1, 1, 1, 0.75),
    ]
