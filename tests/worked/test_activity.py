from hashlib import sha256

from tests.support.tables import sold
from tests.worked.rows import entry

ROSTER_ENTRIES = [
    entry(1, "busy"),
    entry(2, "fading"),
    entry(3, "gone"),
    entry(4, "idle"),
]
# On its last day, "busy" exceeds 8 orders only when both of that day's rows are summed.
TABLES = {
    "roster": ROSTER_ENTRIES * 2,
    "stores": ROSTER_ENTRIES,
    "sales_daily": [
        *sold(1, "2024-01-24", [9, 9, 9, 9, 5]),
        *sold(1, "2024-01-28", [5]),
        *sold(2, "2024-01-20", [30, 10]),
        *sold(3, "2024-01-12", [99, 20]),
    ],
}


def test_rolling_status_becomes_active_on_fifth_day_above_threshold(rows_of):
    rows = rows_of("rolling_activity_status", "url_id = 'busy'", **TABLES)
    assert len(rows) == 355
    assert rows[-2:] == [
        ("busy", "2024-01-27", 9, 36, 4, "Non active"),
        ("busy", "2024-01-28", 10, 46, 3, "Active"),
    ]


def test_threshold_sensitivity_above_and_below_published_thresholds(rows_of):
    threshold_filter = "max_low BETWEEN 8 AND 10 AND min_low_days IN (3, 4, 8)"
    rows = rows_of("threshold_sensitivity", threshold_filter, **TABLES)
    assert [row[4] for row in rows] == [0, 1, 2, 0, 0, 2, 0, 0, 0]
    assert rows[1] == ("2024-01", 8, 4, 4, 1, 0.25)


def test_call_list_is_ordered_by_sales_decline_then_name(rows_of):
    assert rows_of("support_call_list", **TABLES) == [
        ("2024-01", 1, "fading", 30, 10),
        ("2024-01", 2, "gone", 20, 0),
    ]


def test_tied_merchants_share_a_rank(rows_of):
    assert rows_of("merchant_cohort_ranking", **TABLES) == [
        ("2024-01", "busy", 46, 1, 0.75, 5.0),
        ("2024-01", "fading", 10, 2, 0.5, 5.0),
        ("2024-01", "gone", 0, 3, 0.0, 5.0),
        ("2024-01", "idle", 0, 3, 0.0, 5.0),
    ]


def test_audit_samples_ten_merchants_by_hash(rows_of):
    url_ids = [f"shop-{i}" for i in range(25)]
    sampled_ids = sorted(
        url_ids, key=lambda url_id: sha256(f"2024-01-28:{url_id}".encode()).hexdigest()
    )[:10]
    assert rows_of(
        "merchant_audit_sample", roster=[entry(None, url_id) for url_id in url_ids]
    ) == [
        ("2024-01", "Non active", rank, url_id, 25, 2.5)
        for rank, url_id in enumerate(sampled_ids, 1)
    ]
