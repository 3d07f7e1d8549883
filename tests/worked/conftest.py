"""Fixtures for small, hand-calculated test cases. Expected rows are hard-coded, never computed."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

import pytest

from tillwatch.catalog import QUERIES


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return round(value, 6)
    return value.isoformat() if isinstance(value, date) else value


@pytest.fixture
def rows_of(spark, make_dir) -> Callable[..., list[tuple]]:
    """Return a function that runs a named query on the given tables and collects its rows.

    Rows are sorted with nulls first, and dates are converted to ISO strings.
    """

    def run_query(query_name: str, where: str = "true", **tables) -> list[tuple]:
        rows = QUERIES[query_name](spark, make_dir(**tables)).filter(where).collect()
        normalized = (tuple(map(_normalize_value, row)) for row in rows)
        return sorted(
            normalized, key=lambda row: [(value is not None, value) for value in row]
        )

    return run_query
