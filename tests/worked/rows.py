"""Helpers for building test input rows."""

from __future__ import annotations

from tests.support.tables import day


def paid(
    invoice_no: str,
    store_id: int | None,
    paid_on: str | None,
    term=(None, None),
    **extra_fields,
) -> dict:
    """Build a payment row. `term` holds the subscription's inclusive start and end dates."""
    date_strings = dict(
        zip(("paid_on", "activated_date", "expire_date"), (paid_on, *term), strict=True)
    )
    parsed_dates = {
        column: value and day(value) for column, value in date_strings.items()
    }
    return {
        "invoice_no": invoice_no,
        "store_id": store_id,
        **parsed_dates,
        **extra_fields,
    }


def entry(
    store_id: int | None,
    url_id: str | None,
    cohort: str | None = "2024-01",
    **extra_fields,
) -> dict:
    """Build a roster row that can also be used in the stores table."""
    return {
        "store_id": store_id,
        "url_id": url_id,
        "payment_date": cohort,
        **extra_fields,
    }
