"""Tests for streaming jobs with out-of-order data, crash recovery and late-arriving rows."""

import random
import re
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_matches_sql, row_multiset
from tests.support.frames import create_dataframe, explain_plan
from tests.support.tables import day, sold, write_table
from tillwatch import DEFAULT_SETTINGS, Settings, Tables
from tillwatch.sources.ledger import PartitionedLog
from tillwatch.streaming import definitions, store_days
from tillwatch.streaming.cohorts import CohortActivity, OnboardingFunnel, ReportHistory
from tillwatch.streaming.feed_health import ArrivalMonitor, SalesCorrections
from tillwatch.streaming.payments import (
    NewMerchants,
    SalesAfterPayment,
    compute_usage_after_payment,
)
from tillwatch.streaming.replay import replay
from tillwatch.streaming.store_days import ActivationDates, DailyTotals, SellingSessions

ALPHA = {"store_id": 1, "url_id": "alpha", "payment_date": "2024-01"}
JOBS = {
    DailyTotals: definitions.STREAM_DAILY_TOTALS_SQL,
    ActivationDates: definitions.STREAM_ACTIVATION_DATES_SQL,
    SellingSessions: definitions.STREAM_SELLING_SPELLS_SQL,
    CohortActivity: definitions.STREAM_COHORT_ACTIVITY_SQL,
    ReportHistory: definitions.STREAM_REPORT_HISTORY_SQL,
    OnboardingFunnel: definitions.STREAM_ONBOARDING_FUNNEL_SQL,
    NewMerchants: definitions.STREAM_NEW_MERCHANTS_SQL,
    SalesAfterPayment: definitions.STREAM_SALES_AFTER_PAYMENT_SQL,
    ArrivalMonitor: definitions.STREAM_ARRIVAL_MONITOR_SQL,
    SalesCorrections: definitions.STREAM_SALES_CORRECTIONS_SQL,
}


class StreamHarness:
    """Writes input files to a landing directory and creates a new job instance for each run."""

    def __init__(self, job_type, tables, folder, settings=DEFAULT_SETTINGS):
        self.settings = settings
        self.job = lambda: job_type(tables, str(folder / "job"), self.settings)
        self.landing = folder / "landing"
        self._files = 0

    def deliver(self, rows, table="sales_daily") -> None:
        self._files += 1
        write_table(self.landing / table / f"{self._files}.parquet", table, rows)

    def run(self):
        job = self.job()
        job.catch_up(str(self.landing))
        return job.read()

    def crash(self) -> None:
        """Simulate a failure after a batch is written but before its checkpoint is committed."""
        job = self.job()
        original_process = job.process

        def process_and_fail(batch_df, batch_id):
            original_process(batch_df, batch_id)
            raise RuntimeError("planned crash")

        job.process = process_and_fail
        with pytest.raises(StreamingQueryException, match="planned crash"):
            job.catch_up(str(self.landing))


def check_disorder_and_a_crash(spark, awkward_dir, tmp_path, job_type) -> None:
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    tables = Tables(spark, awkward_dir)
    feeds = generate_edge_case_tables()
    job_kwargs = (
        {"last_date": DEFAULT_SETTINGS.run_date} if job_type is ReportHistory else {}
    )
    stream = StreamHarness(partial(job_type, **job_kwargs), tables, tmp_path)
    for table in job_type.feeds:
        random.Random(0).shuffle(feeds[table])
    if job_type is ReportHistory:
        feeds["sales_daily"].sort(key=lambda row: row["loaded_at"])

    for batch_index in range(3):
        for table in job_type.feeds:
            size = len(feeds[table]) // 3 + 1
            stream.deliver(
                feeds[table][batch_index * size : (batch_index + 1) * size], table
            )
        if batch_index == 1:
            stream.crash()
        stream.run()

    assert_matches_sql(stream.job().finish(), JOBS[job_type], awkward_dir)
    if job_type is ArrivalMonitor:
        too_late_df = tables.sales.filter("datediff(date(loaded_at), trx_date) > 7")
        assert row_multiset(stream.job().too_late.read()) == row_multiset(too_late_df)


@pytest.fixture(scope="module")
def disorder_checks(spark, awkward_dir, tmp_path_factory):
    """Run all job checks concurrently, since serial query planning dominates on small inputs."""
    with ThreadPoolExecutor(max_workers=5) as pool:
        submit = partial(pool.submit, check_disorder_and_a_crash)
        return {
            job: submit(
                spark.newSession(), awkward_dir, tmp_path_factory.mktemp("stream"), job
            )
            for job in JOBS
        }


@pytest.mark.parametrize("job_type", JOBS)
def test_result_is_unaffected_by_out_of_order_data_and_crash(disorder_checks, job_type):
    disorder_checks[job_type].result()


def test_late_rows_update_daily_total_without_state_store(spark, tmp_path):
    stream = StreamHarness(DailyTotals, Tables(spark), tmp_path)
    for orders, expected in [(9, (9, 1, 0)), (-4, (5, 2, 1))]:
        stream.deliver(sold(1, "2023-03-01", [orders]))
        assert row_multiset(
            stream.run().select("trx_count", "row_count", "flag_low_sales")
        ) == {expected: 1}
    checkpoint_entries = {
        path.name for path in (tmp_path / "job" / "progress").iterdir()
    }
    assert "offsets" in checkpoint_entries and "state" not in checkpoint_entries


def test_daily_totals_look_up_and_compare_only_days_with_late_rows(
    spark, tmp_path, monkeypatch
):
    lookup_counts, revision_counts = [], []
    rows_matching = store_days.rows_matching
    latest_revisions = store_days._latest_revisions

    def spy_rows_matching(df, lookup_df, keys):
        lookup_counts.append(lookup_df.count())
        return rows_matching(df, lookup_df, keys)

    def spy_latest_revisions(revisions_df):
        revision_counts.append(revisions_df.count())
        return latest_revisions(revisions_df)

    monkeypatch.setattr(store_days, "rows_matching", spy_rows_matching)
    monkeypatch.setattr(store_days, "_latest_revisions", spy_latest_revisions)
    stream = StreamHarness(DailyTotals, Tables(spark), tmp_path)
    stream.deliver(sold(1, "2023-03-01", [9] * 20))
    stream.run()
    stream.deliver(sold(1, "2023-03-21", [9] * 20) + sold(1, "2023-03-05", [-4]))
    totals_df = stream.run().select("trx_count", "row_count", "flag_low_sales")
    assert row_multiset(totals_df) == {(9, 1, 0): 39, (5, 2, 1): 1}
    assert lookup_counts == [0, 1] and revision_counts[-1] == 2


def test_late_rows_update_and_retract_activation(spark, tmp_path):
    stream = StreamHarness(ActivationDates, Tables(spark), tmp_path)
    stream.deliver(sold(1, "2024-01-10", [9] * 5))
    assert row_multiset(stream.run()) == {
        (1, day("2024-01-10"), day("2024-01-14"), 4): 1
    }
    stream.deliver(sold(1, "2024-01-06", [9]))
    assert row_multiset(stream.run()) == {
        (1, day("2024-01-06"), day("2024-01-13"), 7): 1
    }
    stream.deliver(sold(1, "2024-01-12", [-1]))
    assert stream.run().isEmpty()


def test_late_row_merges_two_sessions(spark, tmp_path):
    stream = StreamHarness(SellingSessions, Tables(spark), tmp_path)
    stream.deliver(sold(1, "2024-01-05", [1]) + sold(1, "2024-01-21", [2]))
    assert sorted(row.ended for row in stream.run().collect()) == [False, True]
    stream.deliver(sold(1, "2024-01-13", [4]) + sold(1, "2024-01-21", [8]))
    assert row_multiset(stream.run()) == {
        (1, day("2024-01-05"), day("2024-01-21"), 3, 15, False): 1
    }


def test_report_history_appends_finalized_days_and_never_updates_them(
    make_tables, tmp_path
):
    settings = Settings(run_date=day("2024-01-10"), history_start=day("2024-01-01"))
    stream = StreamHarness(
        ReportHistory, make_tables(roster=[ALPHA], stores=[ALPHA]), tmp_path, settings
    )

    def collect_active_counts(history_df) -> list[tuple]:
        return sorted(
            (row.data_collection_date.day, row.active_merchant)
            for row in history_df.collect()
        )

    stream.deliver(sold(1, "2024-01-05", [9] * 4))
    assert stream.run().isEmpty()
    stream.deliver(sold(2, "2024-01-09", [1], is_paid=0))
    assert collect_active_counts(stream.run()) == [(8, 0)]
    stream.deliver(sold(1, "2024-01-04", [9], loaded_at=datetime(2024, 1, 10, 6)))
    stream.run()
    assert collect_active_counts(stream.job().finish()) == [(8, 0), (9, 0), (10, 1)]


def test_replay_rejects_non_empty_landing_directory(spark, small_dir, tmp_path):
    stream = StreamHarness(DailyTotals, Tables(spark, small_dir), tmp_path)
    stream.deliver(sold(1, "2024-01-05", [9]))
    with pytest.raises(ValueError, match="twice"):
        replay(stream.job(), str(stream.landing))


@pytest.mark.parametrize("days, sizes", [(9, [3, 3, 3]), (1, [1, 0, 0]), (9, [9])])
def test_replay_processes_one_delivery_per_batch(make_tables, tmp_path, days, sizes):
    tables = make_tables(sales_daily=sold(1, "2024-01-05", [9] * days))
    stream = StreamHarness(DailyTotals, tables, tmp_path)
    batch_sizes = []
    job = stream.job()
    job.process = lambda batch_df, _: batch_sizes.append(batch_df.count())
    replay(job, str(stream.landing), len(sizes))
    assert batch_sizes == sizes


def test_retracted_activation_is_recomputed_from_sales_months_later(spark, tmp_path):
    stream = StreamHarness(ActivationDates, Tables(spark), tmp_path)
    stream.deliver(sold(1, "2023-03-01", [9] * 5) + sold(1, "2023-09-01", [9] * 5))
    stream.run()
    stream.deliver(sold(1, "2023-03-01", [-9]))
    assert row_multiset(stream.run()) == {
        (1, day("2023-03-02"), day("2023-09-05"), 187): 1
    }


def test_batch_with_sales_months_apart_preserves_intervening_invoice_totals(
    spark, tmp_path
):
    stream = StreamHarness(SalesAfterPayment, Tables(spark), tmp_path)
    payment_dates = [
        day("2023-06-01") + timedelta(offset) for offset in range(1, 60, 3)
    ]
    payments = [
        {"invoice_no": str(date), "store_id": 1, "paid_on": date}
        for date in payment_dates
    ]
    stream.deliver(payments, "payments")
    stream.deliver(sold(1, "2023-06-02", [1] * 80))
    stream.run()
    stream.deliver(sold(1, "2023-06-01", [1]) + sold(1, "2023-12-01", [1]))
    assert row_multiset(stream.run().select("selling_days", "trx")) == {(14, 14): 20}


def test_usage_after_payment_joins_payment_windows_without_broadcast(spark):
    dates = [day("2023-06-01") + timedelta(offset) for offset in range(30)]
    invoices = [(str(n), 1, dates[n]) for n in range(1, 10)]
    sales = [
        (store_id, date, n) for n, date in enumerate(dates) for store_id in (1, 1, 2)
    ]
    usage_df = compute_usage_after_payment(
        create_dataframe(
            spark, "invoice_no string, store_id bigint, paid_on date", invoices
        ),
        create_dataframe(spark, "store_id bigint, trx_date date, trx bigint", sales),
    ).select("invoice_no", "first_sale_on", "selling_days", "trx")
    expected = [(str(n), dates[n], 14, 2 * sum(range(n, n + 14))) for n in range(1, 10)]
    assert row_multiset(usage_df) == dict.fromkeys(expected, 1)
    assert not re.search(
        r"BroadcastHashJoin \[store_id\S+ (?!paid_on)", explain_plan(usage_df)
    )


def test_sessions_include_future_dated_rows_once_run_date_advances(spark, tmp_path):
    stream = StreamHarness(SellingSessions, Tables(spark), tmp_path)
    stream.deliver(sold(1, "2024-01-27", [1] * 4))
    assert row_multiset(stream.run()) == {
        (1, day("2024-01-27"), day("2024-01-28"), 2, 2, False): 1
    }
    stream.settings = DEFAULT_SETTINGS.on(day("2024-01-31"))
    stream.deliver(sold(1, "2024-01-31", [1]))
    assert row_multiset(stream.run()) == {
        (1, day("2024-01-27"), day("2024-01-31"), 5, 5, False): 1
    }
    stream.settings = DEFAULT_SETTINGS.on(day("2024-02-08"))
    assert row_multiset(stream.run()) == {
        (1, day("2024-01-27"), day("2024-01-31"), 5, 5, True): 1
    }


def test_cohort_activity_tracks_run_date_with_or_without_new_sales(
    make_tables, tmp_path
):
    stream = StreamHarness(
        CohortActivity, make_tables(roster=[ALPHA], stores=[ALPHA]), tmp_path
    )
    runs = [
        ("2024-01-28", sold(1, "2024-01-21", [9] * 4), 0),
        ("2024-01-29", sold(1, "2024-01-29", [9] * 5), 0),
        ("2024-02-02", [], 1),
    ]
    for run_date, rows, active_count in runs:
        stream.settings = DEFAULT_SETTINGS.on(day(run_date))
        if rows:
            stream.deliver(rows)
        assert row_multiset(stream.run()) == {
            ("2024-01", 1, active_count, 1 - active_count, active_count): 1
        }


def test_unbounded_report_history_finalizes_days_past_run_date(make_tables, tmp_path):
    settings = Settings(run_date=day("2024-01-10"), history_start=day("2024-01-01"))
    stream = StreamHarness(
        ReportHistory, make_tables(roster=[ALPHA], stores=[ALPHA]), tmp_path, settings
    )
    stream.deliver(sold(1, "2024-01-09", [9] * 8))
    active_by_day = {
        row.data_collection_date.day: row.active_merchant
        for row in stream.run().collect()
    }
    assert active_by_day == {8: 0, 9: 0, 10: 0, 11: 0, 12: 0, 13: 1, 14: 1, 15: 1}


def test_restart_with_incompatible_settings_is_rejected(spark, tmp_path):
    stream = StreamHarness(SellingSessions, Tables(spark), tmp_path)
    stream.deliver(sold(1, "2024-01-05", [9]))
    stream.run()
    stream.settings = Settings(run_date=day("2024-01-28"), lookback_days=13)
    with pytest.raises(ValueError, match="other rules"):
        stream.run()


def test_corrections_skip_stale_changes_without_state_store_and_persist_totals_in_blocks(
    spark, make_tables, tmp_path
):
    sales = sold(1, "2023-03-01", range(1, 17))
    stream = StreamHarness(SalesCorrections, make_tables(sales_daily=sales), tmp_path)

    def make_change(change_id: int, recap_id: int, op: str, **overrides) -> dict:
        return dict(
            sales[recap_id - 1],
            change_id=change_id,
            recap_id=recap_id,
            op=op,
            **overrides,
        )

    expected = {
        (1, day("2023-03-02"), 2, 20, True): 1,
        (1, day("2023-03-07"), 7, 0, False): 1,
    }
    latest_changes = [make_change(5, 2, "U", trx_count=20), make_change(6, 7, "D")]
    for changes in (
        latest_changes,
        [make_change(3, 2, "D"), make_change(4, 7, "U", trx_count=30), *latest_changes],
    ):
        stream.deliver(changes, "sales_changes")
        assert row_multiset(stream.run()) == expected
    assert not (tmp_path / "job" / "progress" / "state").exists()
    assert spark.read.parquet(f"{tmp_path}/job/original_blocks/added/0").count() == 3


class SmallPartitionCorrections(SalesCorrections):
    ids_per_part = 10


@pytest.mark.parametrize(
    "job_type",
    [DailyTotals, ActivationDates, SalesAfterPayment, SmallPartitionCorrections],
)
def test_files_read_per_batch_do_not_grow_with_history(
    spark, make_tables, tmp_path, monkeypatch, job_type
):
    input_files = set()
    original_read = PartitionedLog.read

    def spy_read(log, partitions, before=None):
        df = original_read(log, partitions, before)
        input_files.update(df.inputFiles())
        return df

    def count_last_batch_files(history_days: int) -> int:
        history = sold(
            1, str(day("2024-01-28") - timedelta(history_days)), [3] * history_days
        )
        tables = make_tables(sales_daily=history[::-1])
        stream = StreamHarness(job_type, tables, tmp_path / str(history_days))
        for batch_no, sales in enumerate(
            [history, sold(1, "2024-01-28", [3])], start=1
        ):
            change = {
                **history[-batch_no],
                "change_id": batch_no,
                "recap_id": batch_no,
                "op": "D",
            }
            payment = {
                "invoice_no": str(batch_no),
                "store_id": 1,
                "paid_on": day("2024-01-20"),
            }
            feeds = {
                "sales_daily": sales,
                "sales_changes": [change],
                "payments": [payment],
            }
            for table in job_type.feeds:
                stream.deliver(feeds[table], table)
            input_files.clear()
            stream.job().catch_up(str(stream.landing))
            # Fail if the job rereads the static sales table after the first batch.
            monkeypatch.setattr(tables, "read", None)
        return len(input_files)

    monkeypatch.setattr(PartitionedLog, "read", spy_read)
    assert 0 < count_last_batch_files(30) == count_last_batch_files(365)
