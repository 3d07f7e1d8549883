import pytest

from tests.support.tables import sold
from tests.worked.rows import entry, paid


def test_multi_channel_merchant_is_counted_once_in_subtotals(rows_of):
    roster = [
        entry(1, "one", data_channel=" Web ", product_count=6),
        entry(None, "one", data_channel="", onboard_date="5/1/2024"),
        entry(
            None, "two", data_channel="web", product_count=5, onboard_date="31/2/2024"
        ),
        entry(3, "no cohort", None),
    ]
    assert rows_of("onboarding_funnel_by_channel", roster=roster * 2) == [
        ("all", None, None, 2, 1, 1, 1, 1, 0.5),
        ("channel", None, "unknown", 1, 0, 0, 1, 1, 1.0),
        ("channel", None, "web", 2, 1, 1, 0, 1, 0.5),
        ("cohort", "2024-01", None, 2, 1, 1, 1, 1, 0.5),
        ("cohort_channel", "2024-01", "unknown", 1, 0, 0, 1, 1, 1.0),
        ("cohort_channel", "2024-01", "web", 2, 1, 1, 0, 1, 0.5),
    ]


def test_daily_onboarding_backlog(rows_of):
    roster = [
        entry(1, "never done"),
        entry(2, "done after two days", onboard_date="28/1/2024"),
        entry(3, "done before paying", onboard_date="1/1/2024"),
    ]
    payments = [
        paid("A", 1, "2023-12-28"),
        paid("B", 2, "2024-01-26"),
        paid("C", 3, "2024-01-27"),
    ]
    date_filter = "queue_date > '2024-01-25'"
    assert rows_of(
        "onboarding_backlog", date_filter, roster=roster, payments=payments
    ) == [
        ("2024-01-26", 1, 0, 2, 0, 14.5),
        ("2024-01-27", 1, 1, 2, 0, 15.5),
        ("2024-01-28", 0, 1, 1, 1, 31.0),
    ]


def test_each_roster_entry_has_one_onboarding_path(rows_of):
    roster = [
        entry(1, "a", onboard_date="31/12/2023"),
        entry(2, "b", onboard_date="01/01/2024", product_count=9),
        entry(3, "c", onboard_date="1/2/2024"),
        entry(4, "d", onboard_date=" 1/1/2024", product_count=6),
        entry(5, "e", product_count=5),
        entry(6, "f"),
    ]
    sales = sold(5, "2024-01-24", [16] * 5)
    rows = rows_of(
        "activity_by_onboarding_path", roster=roster, stores=roster, sales_daily=sales
    )
    assert [row[1:] for row in rows] == [
        ("early", 1, 0, 0.0),
        ("late", 1, 0, 0.0),
        ("none", 2, 1, 5.0),
        ("regular", 1, 0, 0.0),
        ("self", 1, 0, 0.0),
    ]


def test_before_and_after_windows_exclude_onboarding_date(rows_of):
    onboard_dates = [
        (1, "20/6/2023"),
        (1, "15/6/2023"),
        (2, "14/1/2024"),
        (3, "15/1/2024"),
    ]
    roster = [
        entry(store_id, "any", onboard_date=date_str)
        for store_id, date_str in onboard_dates
    ]
    sales = sold(1, "2023-05-31", [99, *[5] * 14, 99, *[10] * 14, 99])
    assert rows_of("onboarding_before_after", roster=roster, sales_daily=sales) == [
        (1, "2023-06-15", 70, 140, 14, 0, 2.0),
        (2, "2024-01-14", 0, 0, 14, 14, None),
    ]


@pytest.mark.parametrize("sign", [1, -1], ids=["as drawn", "arms swapped"])
def test_trial_effect_compares_changes_in_daily_orders(rows_of, sign):
    # The changes are 3 and 5 in one arm, 0 and 2 in the other; each arm's variance is 2.
    arm_a, arm_b = ("onboarded", "waiting")[::sign]
    outcomes = [
        (arm_a, 112),
        (arm_a, 140),
        (arm_b, 0),
        (arm_b, 56),
        (arm_b, None),
        (None, 9),
    ]
    trial = [
        {"store_id": store_id, "arm": arm, "trx_count": trx_count}
        for store_id, (arm, trx_count) in enumerate(outcomes, start=1)
    ]
    product_counts = [(1, None), (1, 6), (2, 5), (3, 7)]
    roster = [
        entry(store_id, "any", product_count=count)
        for store_id, count in product_counts
    ]
    tables = {"roster": roster, "sales_daily": sold(1, "2024-01-07", [1] * 30)}
    rows = rows_of("onboarding_trial_effect", onboarding_trial=trial, **tables)
    assert rows[:2] == [
        ("all", 2, 2, sign * 3.0, 1.414214),
        ("stocked", 1, 1, sign * 3.0, None),
    ]
    assert [(row[0], row[3]) for row in rows[2:]] == [
        ("unlisted", None),
        ("unstocked", None),
    ]
