"""Test the output of the publishing jobs, including after failures and reruns."""

import csv
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support.compare import row_multiset
from tests.support.tables import day, sold
from tillwatch import DEFAULT_SETTINGS, Tables
from tillwatch.functions.dates import DateRange
from tillwatch.plans.reports.acquisition import extract_and_publish
from tillwatch.plans.reports.backfill import backfill_history
from tillwatch.plans.reports.cohorts import build_cohort_report
from tillwatch.plans.reports.export import (
    REPORT_HEADERS,
    export_published,
    export_report,
)
from tillwatch.plans.reports.publish import (
    LATEST_PERIOD,
    PublishRun,
    ReportFolder,
    RowsWritten,
    publish_all_periods,
    publish_latest_period,
)
from tillwatch.plans.upkeep.nightly import run_nightly_batch
from tillwatch.plans.upkeep.sheets import publish_worksheets
from tillwatch.sources.csv_files import read_cells, sort_for_export, write_csv
from tillwatch.sources.schemas import REPORT_COLUMNS
from tillwatch.sources.tables import MissingColumnsError

TODAY = DEFAULT_SETTINGS
YESTERDAY = TODAY.on(day("2024-01-27"))
ROSTER = [
    {"period": "2023-12", "store_id": 1, "url_id": "alpha", "payment_date": "2023-12"},
    {
        "period": "2024-01",
        "store_id": None,
        "url_id": "bravo",
        "payment_date": "2024-01",
    },
]


@pytest.fixture
def tables(make_tables) -> Tables:
    return make_tables(
        roster=ROSTER, stores=ROSTER[:1], sales_daily=sold(1, "2024-01-24", [9] * 5)
    )


def test_report_editions_are_isolated_in_shared_output_folder(spark, tables, tmp_path):
    assert publish_all_periods(tables, str(tmp_path), TODAY) == RowsWritten(16, 2, 2)
    assert publish_latest_period(tables, str(tmp_path), TODAY) == (
        "2024-01",
        RowsWritten(8, 1, 1),
    )
    assert ReportFolder(spark, str(tmp_path)).history.read().count() == 2
    assert ReportFolder(spark, str(tmp_path), LATEST_PERIOD).history.read().count() == 1


def test_roster_without_periods_publishes_empty_tables(spark, make_tables, tmp_path):
    tables = make_tables(roster=[{**ROSTER[0], "period": None}])
    assert publish_latest_period(tables, str(tmp_path), TODAY) == (
        None,
        RowsWritten(0, 0, 0),
    )
    assert ReportFolder(spark, str(tmp_path), LATEST_PERIOD).history.read().isEmpty()


@pytest.mark.parametrize(
    "table, column",
    [("roster", "url_id"), ("sales_daily", "is_paid"), ("stores", "url_id")],
)
def test_missing_column_fails_before_any_write(
    spark, small_dir, tmp_path, table, column
):
    bad_path = str(tmp_path / "damaged")
    Tables(spark, small_dir).read(table).drop(column).write.parquet(bad_path)
    with pytest.raises(MissingColumnsError, match=column):
        publish_all_periods(
            Tables(spark, small_dir, **{table: bad_path}), f"{tmp_path}/out", TODAY
        )
    assert not (tmp_path / "out").exists()


def test_failed_extract_publishes_nothing(spark, small_dir, tmp_path):
    tables = Tables(
        spark, small_dir, payments=Tables(spark, small_dir).payments.drop("paid_on")
    )
    with pytest.raises(MissingColumnsError):
        extract_and_publish(tables, str(tmp_path), TODAY)
    assert not list(tmp_path.iterdir())


def test_interrupted_run_adds_no_history_and_retry_drops_stale_columns(
    spark, tables, tmp_path
):
    folder = ReportFolder(spark, str(tmp_path))
    PublishRun(tables, folder, YESTERDAY, replace_history=True).run()
    yesterday_rows = row_multiset(folder.history.read())

    PublishRun(tables, folder, TODAY, replace_history=True).write_daily()
    assert row_multiset(folder.history.read()) == yesterday_rows

    PublishRun(tables, folder, TODAY, replace_history=True).run()
    today_rows = row_multiset(
        build_cohort_report(tables.roster, tables.sales, tables.stores, TODAY)
    )
    assert row_multiset(folder.history.read()) == yesterday_rows + today_rows
    assert "trx_20240120" not in folder.read_summary().columns


def test_backfill_overwrites_only_requested_dates(tables, make_tables, tmp_path):
    backfill_history(
        tables, str(tmp_path), DateRange(day("2024-01-26"), day("2024-01-28")), TODAY
    )
    reduced_tables = make_tables(roster=ROSTER[:1])
    history_df = backfill_history(
        reduced_tables, str(tmp_path), DateRange.ending(day("2024-01-27"), 1), TODAY
    )
    counts_by_day = {
        date.day: count
        for (date,), count in row_multiset(
            history_df.select("data_collection_date")
        ).items()
    }
    assert counts_by_day == {26: 2, 27: 1, 28: 2}


def read_exported_records(folder: str) -> list[list[str]]:
    (path,) = Path(folder).glob("*.csv")
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def test_export_overwrites_with_single_sorted_file(tables, tmp_path):
    report_df = build_cohort_report(tables.roster, tables.sales, tables.stores, TODAY)
    header, december, january = read_exported_records(
        export_report(report_df, str(tmp_path))
    )
    assert header == list(REPORT_HEADERS.values())
    assert december == [
        "2024-01-28",
        "2023-12",
        "1",
        *[""] * 6,
        "1",
        "",
        "",
        "1",
        "",
        "",
        "100.00",
    ]
    assert january[1] == "2024-01"

    assert read_exported_records(
        export_report(report_df.filter("false"), str(tmp_path))
    ) == [header]


def test_snapshot_exports_are_sorted_and_use_spreadsheet_headers(
    spark, tables, tmp_path
):
    folder = ReportFolder(spark, str(tmp_path))
    PublishRun(tables, folder, TODAY).run()
    export_published(folder)

    header, *daily_rows = read_exported_records(f"{folder.daily_path}_csv")
    assert header == [
        "url_id",
        "date_trx_days",
        "Number of Transaction",
        "flag_low_sales",
    ]
    assert daily_rows == sorted(daily_rows) and daily_rows[7] == [
        "alpha",
        "2024-01-28",
        "9",
        "0",
    ]
    header, alpha, _ = read_exported_records(f"{folder.summary_path}_csv")
    cells = dict(zip(header, alpha, strict=True))
    assert (cells["2024-01-28"], cells["Periode"], cells["On Board Date"]) == (
        "9",
        "2023-12",
        "",
    )


def test_export_preserves_row_order_across_multiple_files(spark, configure, tmp_path):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_value = F.least(F.col("id") % 150, F.lit(20))
    df = spark.range(300, numPartitions=5).select(skewed_value.alias("a.b"))
    write_csv(sort_for_export(df), str(tmp_path))
    cells = [
        int(row.cell)
        for row in read_cells(spark, str(tmp_path)).orderBy("row_no").collect()
    ]
    assert len(list(tmp_path.glob("*.csv"))) > 3
    assert cells == sorted(min(number % 150, 20) for number in range(300))


def test_publish_accepts_minimal_schema_with_extra_columns(spark, tables, tmp_path):
    extra_cols = {"desk": F.upper("url_id"), "Status": F.lit("vip"), "a.`b": F.lit(1)}
    for table, columns in REPORT_COLUMNS.items():
        df = (
            tables.read(table)
            .select(columns)
            .withColumns(extra_cols if table == "roster" else {})
        )
        df.write.parquet(f"{tmp_path}/{table}.parquet")
    minimal_tables = Tables(spark, str(tmp_path))
    output_dir = f"{tmp_path}/out"
    assert publish_all_periods(minimal_tables, output_dir, TODAY) == RowsWritten(
        16, 2, 2
    )
    alpha = (
        ReportFolder(spark, output_dir)
        .read_summary()
        .filter("url_id = 'alpha'")
        .first()
    )
    assert (alpha.status, alpha.note, *alpha[-3:]) == (
        "Active",
        None,
        "ALPHA",
        "vip",
        1,
    )
    assert list(alpha.asDict())[-3:] == ["desk", "Status_2", "a.`b"]
    with pytest.raises(MissingColumnsError, match="period"):
        publish_latest_period(minimal_tables, output_dir, TODAY)


def test_summary_includes_worksheet_columns_with_irregular_headers(
    spark, make_dir, tmp_path
):
    required = [
        "store_id",
        "url_id",
        "Payment Date",
        "Number of Product",
        "On Board Date",
    ]
    grids = {
        1: [
            ["Desk", "desk", "Desk", " ", *required],
            ["a", "b", "c", "d", "1", "alpha"],
            [*"abcdx"],
        ],
        2: [
            [*required, "verdict", "No."],
            ["2", "bravo", "", "", "", " e ", "f", "unheaded"],
        ],
    }
    sheet_rows = [
        {"sheet_id": sheet_id, "row_no": row_no, "cells": cells}
        for sheet_id, grid in grids.items()
        for row_no, cells in enumerate(grid, start=1)
    ]
    tables = Tables(spark, make_dir(roster_sheets=sheet_rows))
    invalid_tables = Tables(spark, tables.data_dir, stores=tables.stores.drop("url_id"))
    with pytest.raises(MissingColumnsError):
        publish_worksheets(invalid_tables, str(tmp_path), TODAY)
    assert not list(tmp_path.iterdir())

    column_map, _ = publish_worksheets(tables, str(tmp_path), TODAY)
    assert column_map == {
        "Desk": "Desk",
        "No.": "No.",
        "desk": "desk_2",
        "verdict": "verdict_2",
    }
    assert {
        row[-6:] for row in ReportFolder(spark, str(tmp_path)).read_summary().collect()
    } == {
        (1, 2, "a", None, "b", None),
        (2, 2, None, "f", None, " e "),
    }


def test_nightly_batch_handles_late_data_failures_and_reruns(spark, make_dir, tmp_path):
    def make_edit(edit_id: int, hour: int, **values) -> dict:
        return {"edit_id": edit_id, "edited_at": datetime(2024, 1, 27, hour), **values}

    def make_inputs(*edits: dict, **overrides) -> Tables:
        sales = sold(1, "2024-01-24", [9] * 5)
        data_dir = make_dir(
            roster=ROSTER, stores=ROSTER[:1], sales_daily=sales, roster_edits=edits
        )
        return Tables(spark, data_dir, **overrides)

    folder = ReportFolder(spark, str(tmp_path))
    on_time_edit = make_edit(1, 12, url_id="alpha", product_count=9)
    null_key_edit = make_edit(2, 8)
    run_nightly_batch(
        make_inputs(on_time_edit, null_key_edit), str(tmp_path), YESTERDAY
    )
    initial_history = row_multiset(folder.history.read())

    late_edit = make_edit(
        3, 9, url_id="alpha", product_count=1, onboard_date="5/1/2024"
    )
    with pytest.raises(MissingColumnsError):
        run_nightly_batch(
            make_inputs(late_edit, sales_changes=spark.range(1)), str(tmp_path), TODAY
        )
    assert row_multiset(folder.history.read()) == initial_history

    assert run_nightly_batch(
        make_inputs(late_edit, late_edit), str(tmp_path), TODAY
    ) == RowsWritten(16, 2, 2)
    alpha = folder.read_summary().filter("url_id = 'alpha'").first()
    assert (alpha.product_count, alpha.onboard_month) == (9, "2024-01")
    assert (
        initial_history < row_multiset(folder.history.read())
        and folder.history.read().count() == 4
    )
    assert (
        spark.read.parquet(f"{tmp_path}/stored_roster/quarantined_edits")
        .first()
        .edit_id
        == 2
    )
    with pytest.raises(ValueError, match="moved on"):
        run_nightly_batch(make_inputs(), str(tmp_path), YESTERDAY)
