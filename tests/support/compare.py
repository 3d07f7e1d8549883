"""Compare a DataFrame with a SQL definition that DuckDB runs over the same files."""

from __future__ import annotations

from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwatch.sources import schemas


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in schemas.BY_TABLE:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql))


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def row_multiset(df: DataFrame) -> Counter:
    """Collect rows into a multiset of tuples, ignoring order and preserving duplicates."""
    return Counter(tuple(row) for row in df.collect())


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_table(result_df.toArrow(), run_sql(sql, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)

    if not all(actual[name].equals(expected[name]) for name in exact_columns):
        row_pairs = zip(
            actual.select(exact_columns).to_pylist(),
            expected.select(exact_columns).to_pylist(),
            strict=True,
        )
        actual_row, expected_row = next(
            (left, right) for left, right in row_pairs if left != right
        )
        raise AssertionError(
            f"first difference: {actual_row} instead of {expected_row}"
        )
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        actual_row = actual[name].to_numpy()
        expected_row = expected[name].to_numpy()
        np.testing.assert_allclose(
            actual_row, expected_row, rtol=1e-9, atol=1e-9, err_msg=name
        )
