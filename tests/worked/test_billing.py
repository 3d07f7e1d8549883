from tests.support.tables import sold
from tests.worked.rows import entry, paid


def test_acquisitions_are_first_payments_in_last_three_months(rows_of):
    annual_term = ("2023-12-06", "2024-12-05")
    tied_payment = paid(
        "INV-10", 3, "2023-12-05", annual_term, product_count=4, note=" n "
    )
    payments = [
        paid("A", 1, "2023-10-30"),
        paid("B", 1, "2023-11-15"),
        paid("C", 2, "2023-10-31", onboard_date="31/2/2023"),
        paid("INV-9", 3, "2023-12-05", product_count=9),
        tied_payment,
        tied_payment,
        paid("D", 4, None),
        paid("E", 4, "2024-01-31"),
        paid("F", 5, "2024-02-01"),
        paid("G", None, "2024-01-01"),
    ]
    rows = rows_of("acquisition_extract", payments=payments, stores=[entry(2, "two")])
    assert [row[:7] for row in rows] == [
        ("2024-01", "C", None, 2, None, "two", "2023-10"),
        ("2024-01", "E", None, 4, None, None, "2024-01"),
        ("2024-01", "INV-10", None, 3, None, None, "2023-12"),
    ]
    assert [row[7:] for row in rows] == [
        (None, None, None, None, "31/2/2023"),
        (None, None, None, None, None),
        (" n ", "2024-12-05", "2023-12-06", 4, None),
    ]


def test_payment_more_than_30_days_after_expiry_is_classified_as_comeback(rows_of):
    first_payment = paid("A", 1, "2023-01-01", (None, "2023-01-31"))
    payments = [
        first_payment,
        first_payment,
        paid("B", 1, "2023-03-02"),
        paid("C", 1, "2023-03-03", (None, "2023-01-15")),
        paid("E", 2, "2023-05-01"),
        paid("D", 2, "2023-05-01"),
    ]
    assert rows_of("new_and_renewal_payments", payments=payments) == [
        ("A", 1, "2023-01-01", 1, "2023-01", None, None, "new"),
        ("B", 1, "2023-03-02", 2, "2023-01", 60, "2023-01-31", "renewal"),
        ("C", 1, "2023-03-03", 3, "2023-01", 1, "2023-01-31", "comeback"),
        ("D", 2, "2023-05-01", 1, "2023-05", None, None, "new"),
        ("E", 2, "2023-05-01", 2, "2023-05", 0, None, "renewal"),
    ]


def test_subscription_periods_merge_overlapping_and_adjacent_terms(rows_of):
    payments = [
        paid("long", 1, None, ("2023-01-01", "2023-01-31")),
        paid("nested", 1, None, ("2023-01-05", "2023-01-10")),
        paid("adjoining", 1, None, ("2023-02-01", "2023-02-10")),
        paid("backwards", 1, None, ("2023-02-11", "2023-02-10")),
        paid("apart", 1, None, ("2023-02-12", "2023-02-12")),
    ]
    assert rows_of("subscription_periods", payments=payments * 2) == [
        (1, 1, "2023-01-01", "2023-02-10", 3, None),
        (1, 2, "2023-02-12", "2023-02-12", 1, 1),
    ]


def test_renewal_rate_counts_payments_within_30_days_of_expiry(rows_of):
    payments = [
        paid(f"first {n}", n, "2023-03-01", (None, "2023-06-10")) for n in (1, 2, 3)
    ]
    payments += [
        paid("in time", 1, "2023-07-10", (None, "2024-06-10")),
        paid("too late", 2, "2023-07-11", (None, "2024-06-10")),
    ]
    sales = sold(1, "2023-06-03", [9] * 5) + sold(2, "2023-06-06", [9] * 5)
    sales += sold(3, "2023-06-02", [9] * 5)
    assert rows_of(
        "renewal_rate_by_activity", payments=payments, sales_daily=sales
    ) == [
        ("2023-06", "Active", 2, 1, 0.5),
        ("2023-06", "Non active", 1, 0, 0.0),
    ]


def test_sale_has_one_subscription_state_when_terms_overlap(rows_of):
    payments = [
        paid(invoice_no, 1, None, ("2023-06-02", "2023-06-03")) for invoice_no in "AB"
    ]
    sales = sold(1, "2023-06-01", [1, 2, 4, 8, None]) + sold(2, "2023-06-01", [5])
    assert rows_of(
        "sales_by_subscription_state", payments=payments, sales_daily=sales
    ) == [
        ("2023-06", "covered", 2, 1, 6, None),
        ("2023-06", "lapsed", 2, 1, 8, 2),
        ("2023-06", "no_terms", 1, 1, 5, None),
        ("2023-06", "trial", 1, 1, 1, None),
    ]
