from datetime import datetime

from tests.support.tables import sold
from tests.worked.rows import entry, paid

SINGLE_STORE_ROSTER = [entry(1, "one")]


def test_roster_validation_reports_every_issue(rows_of):
    valid_fields = {"period": "2024-01", "product_count": 0}
    roster = [
        {},
        entry(1, "fine", **valid_fields, onboard_date="1/1/2024"),
        entry(2, "twice", **valid_fields, onboard_date="31/12/2023"),
        entry(3, "twice", **valid_fields, onboard_date=""),
        entry(None, None, "2024-13", period="2024-1", product_count=-1),
    ]
    assert [row[1:] for row in rows_of("roster_validation", roster=roster)] == [
        (None, None, "bad_payment_date"),
        (None, None, "bad_period"),
        (None, None, "bad_product_count"),
        (None, None, "no_store_id"),
        (None, None, "no_url_id"),
        (2, "twice", "onboard_before_payment"),
        (2, "twice", "repeated_url_id"),
        (3, "twice", "bad_onboard_date"),
        (3, "twice", "repeated_url_id"),
    ]


def test_sales_validation_reports_first_matching_rejection_reason(rows_of):
    overrides = [
        {"store_id": None, "trx_count": -1},
        {"store_id": 2},
        {"trx_date": None},
        {"loaded_at": datetime(2022, 12, 31, 23)},
        {"loaded_at": datetime(2024, 1, 2)},
        {"is_paid": 2},
        {"trx_count": -1},
        {"loaded_at": datetime(2024, 1, 1, 23), "is_paid": 0},
    ]
    sales = [{**sold(1, "2023-01-01", [0])[0], **override} for override in overrides]
    assert [
        row[3]
        for row in rows_of(
            "sales_validation", sales_daily=sales, stores=SINGLE_STORE_ROSTER
        )
    ] == [
        "no_store_id",
        "unknown_store",
        "no_date",
        "future_date",
        "stale_date",
        "bad_paid_flag",
        "bad_count",
    ]


def test_roster_deduplication_applies_per_column_merge_rules(rows_of):
    roster = [
        entry(
            9,
            "one",
            "2023-06",
            period="2023-06",
            product_count=8,
            onboard_date="9/7/2023",
        ),
        entry(
            1,
            "one",
            "2023-00",
            period="2023-08",
            product_count=2,
            onboard_date="10/6/2023",
        ),
        entry(None, "one", "2023-09", period="2023-09"),
        entry(2, "two"),
        entry(None, "two"),
    ]
    assert rows_of("roster_deduplicate", roster=roster) == [
        ("one", 3, 1, "2023-06", "2023-06-10", 8, True),
        ("two", 2, 2, "2024-01", None, None, False),
    ]


def test_store_reconciliation_classifies_store_id_and_url_id_pairs(rows_of):
    stores = [entry(1, "café"), entry(2, None), entry(3, "three")]
    id_pairs = [
        (1, " CAFÉ"),
        (None, "a"),
        (9, "b"),
        (2, "c"),
        (1, "café"),
        (1, "d"),
        (1, "three"),
    ]
    rows = rows_of(
        "roster_store_reconciliation",
        roster=[entry(*pair) for pair in id_pairs],
        stores=stores,
    )
    assert [row[4] for row in rows] == [
        "spelling",
        "no_store_id",
        "unknown_store",
        "no_registered_url",
        "match",
        "different",
        "other_store",
    ]


def test_payment_reconciliation_classifies_store_cohorts(rows_of):
    roster = [
        entry(2, "b"),
        entry(3, "c"),
        entry(4, "d"),
        entry(4, "d", None),
        entry(5, "e"),
    ]
    payments = [paid(str(n), n, "2024-01-09") for n in (1, 3, 4, 5, 6)]
    payments += [
        paid("earlier", 5, "2023-12-31"),
        paid("before the roster", 6, "2023-01-31"),
    ]
    assert rows_of(
        "roster_payment_reconciliation", roster=roster, payments=payments
    ) == [
        (1, "2024-01", 0, 0, "missing_from_roster"),
        (2, None, 1, 0, "never_paid"),
        (3, "2024-01", 1, 1, "ok"),
        (4, "2024-01", 2, 1, "extra_entries"),
        (5, "2023-12", 1, 0, "wrong_cohort"),
    ]


def test_unreported_sales_audit_assigns_one_category_per_sale_in_window(rows_of):
    roster = [*SINGLE_STORE_ROSTER, entry(3, "unknown"), entry(4, "old name")]
    stores = [*SINGLE_STORE_ROSTER, entry(4, "new name")]
    sales = [
        row for n in (1, 1, 2, 3, 4, None) for row in sold(n, "2024-01-20", [7, 5])
    ]
    sales += sold(1, "2024-01-21", [None], is_paid=None)
    rows = rows_of(
        "unreported_sales_audit", roster=roster, stores=stores, sales_daily=sales
    )
    assert rows == [
        ("2024-01-21", "no_store_id", 1, 0, 5),
        ("2024-01-21", "not_on_roster", 1, 1, 5),
        ("2024-01-21", "not_paid", 1, 1, 0),
        ("2024-01-21", "reported", 2, 1, 10),
        ("2024-01-21", "unknown_store", 1, 1, 5),
        ("2024-01-21", "url_not_on_roster", 1, 1, 5),
    ]


def test_multiple_rows_per_day_misclassify_active_merchant_as_inactive(rows_of):
    sales = sold(1, "2024-01-24", [5] * 5) + sold(1, "2024-01-24", [5, 5, 6, 6, 9])
    assert rows_of(
        "repeated_sales_impact",
        roster=SINGLE_STORE_ROSTER,
        stores=SINGLE_STORE_ROSTER,
        sales_daily=sales,
    ) == [("one", 5, 2, 12, 3, True)]


LATE_FIFTH_DAY = sold(1, "2024-01-21", [9] * 4) + sold(
    1, "2024-01-25", [9], loaded_at=datetime(2024, 1, 27)
)


def test_restatement_shows_activation_missed_until_late_row_arrives(rows_of):
    tables = {
        "roster": SINGLE_STORE_ROSTER,
        "stores": SINGLE_STORE_ROSTER,
        "sales_daily": LATE_FIFTH_DAY,
    }
    assert rows_of("late_sales_restatement", "active_now > 0", **tables) == [
        ("2024-01-25", 0, 1, 1, 0),
        ("2024-01-26", 0, 1, 1, 0),
        ("2024-01-27", 1, 1, 0, 0),
        ("2024-01-28", 1, 1, 0, 0),
    ]


def test_arrival_lag_cumulative_share_reaches_one(rows_of):
    assert rows_of("sales_arrival_lag", sales_daily=LATE_FIFTH_DAY) == [
        ("2024-01", 0, 4, 36, 0.8),
        ("2024-01", 2, 1, 9, 1.0),
    ]
