"""End-to-end CLI tests, from argument parsing to output files."""

import logging

import pytest

from tests.support.compare import assert_matches_sql
from tests.support.definitions import DEFINITIONS
from tests.support.tables import day, sold
from tillwatch import Tables
from tillwatch.catalog import QUERIES
from tillwatch.cli import main
from tillwatch.plans.reports.publish import ReportFolder
from tillwatch.sources.csv_files import write_roster_csv

ALPHA = {
    "period": "2024-01",
    "store_id": 1,
    "url_id": "alpha",
    "payment_date": "2024-01",
}


@pytest.fixture
def run(spark, make_dir, tmp_path):
    payment = {"invoice_no": "INV-1", "store_id": 1, "paid_on": day("2024-01-05")}
    data_dir = make_dir(
        roster=[ALPHA],
        stores=[ALPHA],
        payments=[payment],
        sales_daily=sold(1, "2024-01-26", [3] * 3),
    )

    def run_command(command: str) -> None:
        main(
            [
                *command.split(),
                "--data",
                data_dir,
                "--out",
                str(tmp_path),
                "--run-date",
                "2024-01-28",
            ]
        )

    return run_command


def test_publish_applies_lookback_and_thresholds_and_logs_row_counts(
    spark, run, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "tillwatch"):
        run("publish --lookback-days 2 --max-low-sales 2 --min-low-days 1 --corrected")
    row = ReportFolder(spark, str(tmp_path)).history.read().first()
    assert (row.active_merchant, row.non_active_merchant) == (1, 0)
    assert "daily_activity=3, merchant_summary=1, cohort_report=1" in caplog.text


def test_publish_from_csv_roster(spark, small_dir, tmp_path):
    write_roster_csv(Tables(spark, small_dir).roster, f"{tmp_path}/csv")
    input_args = ["--data", small_dir, "--roster-csv", f"{tmp_path}/csv"]
    main(["publish", *input_args, "--out", str(tmp_path), "--run-date", "2024-01-28"])
    assert_matches_sql(
        ReportFolder(spark, str(tmp_path)).history.read(),
        DEFINITIONS["cohort_report"],
        small_dir,
    )


def test_publish_and_fetch_from_configured_database(
    spark, configure, awkward_database, awkward_dir, tmp_path
):
    configure("spark.tillwatch.database.url", awkward_database)
    common_args = f"--out {tmp_path} --run-date 2024-01-28".split()
    main(
        [
            "publish",
            "--from-database",
            "--roster",
            f"{awkward_dir}/roster.parquet",
            *common_args,
        ]
    )
    history_df = ReportFolder(spark, str(tmp_path)).history.read()
    assert_matches_sql(history_df, DEFINITIONS["cohort_report"], awkward_dir)

    main(["fetch-sales", "--data", awkward_dir, *common_args])
    fetched_df = spark.read.parquet(f"{tmp_path}/paid_sales")
    assert_matches_sql(fetched_df, DEFINITIONS["roster_paid_sales"], awkward_dir)


@pytest.mark.parametrize(
    "command, output",
    [
        ("publish --latest-period --replace-history", "latest_period/cohort_report"),
        ("publish-sheets", "all_periods/merchant_summary"),
        ("nightly", "all_periods/cohort_report"),
        ("acquire", "new_merchants/roster"),
        ("acquire --publish", "new_merchants/cohort_report"),
        ("backfill --first-date 2024-01-27", "all_periods/cohort_report"),
        ("load-sales --loaded-before 2024-01-28", "sales_copy/rows"),
        ("merge-sales --compact", "merged_sales"),
        ("screen-sales", "screened_sales"),
        ("ingest-sheets", "ingested_sheets"),
        ("check-roster", "roster_issues"),
        ("repair-roster", "repaired_roster"),
        ("edit-roster", "stored_roster/roster"),
        ("extend-roster", "stored_roster/roster"),
        ("refresh-days", "merchant_days"),
        ("extend-statuses", "status_history"),
        ("predict activation", "activation_scores"),
        ("predict renewal", "renewal_model"),
        ("query roster_deduplicate", "roster_deduplicate"),
        ("query support_call_list", "support_call_list"),
    ],
)
def test_command_writes_output(run, tmp_path, command, output):
    run(command)
    assert list((tmp_path / output).rglob("part-*"))


def test_export_writes_csv_files_after_publish(run, tmp_path):
    run("publish --latest-period")
    run("export --edition latest_period")
    assert len(list((tmp_path / "latest_period").glob("*_csv/*.csv"))) == 3


def test_stream_replays_history_into_output_table(run, tmp_path):
    run(f"stream selling-spells --landing {tmp_path}/landing --replay")
    assert list((tmp_path / "streams/selling-spells/spells").rglob("part-*"))


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)
