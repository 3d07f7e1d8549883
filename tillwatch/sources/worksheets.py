"""Parse roster worksheets from raw cell grids, using the first row as the header."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.labels import first_match
from tillwatch.functions.names import resolve_name_collisions
from tillwatch.functions.text import blank_to_null, parse_whole_number
from tillwatch.operators.joins import skew_join
from tillwatch.sources.schemas import (
    REPORT_COLUMNS,
    ROSTER_HEADERS,
    ROSTER_NUMERIC_COLUMNS,
)

VERDICT_OK = "ok"
# More distinct headers than this indicates that some sheets do not start with a header row.
MAX_EXTRA_COLUMNS = 2_000

_HEADER_ROW = 1
_PARSED_COLUMNS = ["sheet_id", "row_no", *ROSTER_HEADERS, "verdict", "cells"]
_MAX_DIGITS = 18


def map_extra_columns(sheets_df: DataFrame) -> dict[str, str]:
    """Map each non-roster header found in any sheet to a unique column name."""
    header_rows_df = sheets_df.filter(F.col("row_no") == _HEADER_ROW)
    headers_df = header_rows_df.select(F.explode("cells").alias("header"))
    is_extra = ~blank_to_null(F.col("header")).isin(*ROSTER_HEADERS.values())
    extra_headers = (
        headers_df.filter(is_extra)
        .distinct()
        .orderBy("header")
        .take(MAX_EXTRA_COLUMNS + 1)
    )
    if len(extra_headers) > MAX_EXTRA_COLUMNS:
        raise ValueError(
            f"the sheets have more than {MAX_EXTRA_COLUMNS} different headers"
        )
    return resolve_name_collisions(
        (row.header for row in extra_headers), _PARSED_COLUMNS
    )


def parse_worksheets(
    sheets_df: DataFrame, extra_columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse non-blank data rows into roster columns, keeping ``cells`` and adding a ``verdict``.

    Each column is read from the first matching header and is populated regardless of the verdict:

    * ``missing_header``: the sheet lacks its header row or a column required by the reports.
    * ``repeated_header``: the row is a duplicate of the header row.
    * ``bad_number``: a store ID or product count is present but is not a whole number.
    * ``ok``: the row is valid.

    ``extra_columns`` maps additional headers to output column names. These are read as strings.
    """

    def get_header_index(header: str) -> Column:
        return (F.array_position("cells", header) - 1).cast("int")

    def get_cell(index: Column) -> Column:
        return blank_to_null(F.get("cells", index))

    extra_columns = extra_columns or {}
    layouts_df = sheets_df.filter(F.col("row_no") == _HEADER_ROW).select(
        "sheet_id",
        F.struct(
            *(get_header_index(h).alias(name) for name, h in ROSTER_HEADERS.items())
        ).alias("index"),
        F.array(*map(get_header_index, extra_columns))
        .cast("array<int>")
        .alias("extra_index"),
    )
    has_content = F.exists("cells", lambda cell: blank_to_null(cell).isNotNull())
    data_rows_df = skew_join(
        sheets_df.filter((F.col("row_no") != _HEADER_ROW) & has_content),
        layouts_df,
        "sheet_id",
    )

    string_exprs = {name: get_cell(F.col("index")[name]) for name in ROSTER_HEADERS}
    numeric_exprs = {
        name: parse_whole_number(F.col(name), _MAX_DIGITS)
        for name in ROSTER_NUMERIC_COLUMNS
    }
    extra_exprs = [
        get_cell(F.col("extra_index")[i]).alias(name)
        for i, name in enumerate(extra_columns.values())
    ]
    return (
        data_rows_df.withColumns(string_exprs)
        .withColumn("verdict", _build_verdict_column(numeric_exprs))
        .withColumns(numeric_exprs)
        .select(*_PARSED_COLUMNS, *extra_exprs)
    )


def _build_verdict_column(numeric_exprs: dict[str, Column]) -> Column:
    min_index = F.least(*(F.col("index")[name] for name in REPORT_COLUMNS["roster"]))
    parse_failures = [
        F.col(name).isNotNull() & parsed.isNull()
        for name, parsed in numeric_exprs.items()
    ]
    return first_match(
        {
            "missing_header": min_index.isNull() | (min_index < 0),
            "repeated_header": F.col("url_id") == ROSTER_HEADERS["url_id"],
            "bad_number": F.greatest(*parse_failures),
        },
        otherwise=VERDICT_OK,
    )
