from tests.support.tables import sold


def test_low_sales_streaks_count_from_first_sale_and_break_ties_by_earliest_start(
    rows_of,
):
    sales = sold(1, "2024-01-20", [9, 8, 0, 9, 1, 1, 9, 9]) + sold(
        2, "2024-01-27", [0, 9]
    )
    assert rows_of("low_sales_streaks", sales_daily=sales) == [
        (1, "2024-01-20", 3, 2, "2024-01-21", 1),
        (2, "2024-01-28", 0, 0, None, 0),
    ]


def test_sales_concentration_for_skewed_and_uniform_distributions(rows_of):
    counts_by_month = {"2023-05-01": [10, 10, 80, 0], "2023-06-01": [7, 7]}
    sales = [
        row
        for month_start, counts in counts_by_month.items()
        for store_id, count in enumerate(counts)
        for row in sold(store_id, month_start, [count])
    ]
    assert rows_of("sales_concentration", sales_daily=sales) == [
        ("2023-05", 3, 100, 0.8, 1, 0.466667),
        ("2023-06", 2, 14, 0.5, 2, 0.0),
    ]


def test_anomalies_flag_deviations_over_50_percent_including_missing_days(rows_of):
    sales = sold(1, "2023-11-01", [*[20] * 85, 30, 31, 10])
    assert rows_of("sales_anomalies", sales_daily=sales) == [
        (1, "2024-01-26", 31, 20.0, 0.0, "spike"),
        (1, "2024-01-28", 0, 20.0, 0.0, "drop"),
    ]


def test_sales_trend_for_linear_scaled_and_constant_series(rows_of):
    sales = sold(1, "2024-01-01", range(1, 29)) + sold(2, "2024-01-01", range(2, 58, 2))
    sales += sold(3, "2024-01-01", [5] * 28) + sold(4, "2024-01-02", [5] * 27)
    assert rows_of("store_sales_trend", sales_daily=sales) == [
        (1, 28, 14.5, 1.0, 1.0),
        (2, 28, 29.0, 2.0, 1.0),
        (3, 28, 5.0, 0.0, None),
    ]


def test_activity_projection_applies_historical_transition_rates(rows_of):
    # Both stores are active on 21 January. A week later one is active and the other has no sales.
    sales = sold(1, "2024-01-15", [9] * 14) + sold(2, "2024-01-15", [9] * 5)
    assert rows_of(
        "activity_mix_projection", "weeks_ahead IN (0, 2)", sales_daily=sales
    ) == [
        (0, "active", 1.0),
        (0, "low", 0.0),
        (0, "silent", 1.0),
        (2, "active", 0.25),
        (2, "low", 0.0),
        (2, "silent", 1.75),
    ]
