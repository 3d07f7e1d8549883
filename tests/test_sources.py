"""Test CSV and JDBC sources, sinks, and table recovery after interrupted writes."""

import csv
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support.compare import row_multiset
from tests.support.frames import create_dataframe, explain_plan
from tests.support.tables import day
from tillwatch import DEFAULT_SETTINGS, Tables
from tillwatch.functions.dates import DateRange
from tillwatch.sources.csv_files import read_roster_csv, write_roster_csv
from tillwatch.sources.database import CONFIG_PREFIX, Database
from tillwatch.sources.ledger import PartitionedLog
from tillwatch.sources.schemas import REPORT_COLUMNS, ROSTER_HEADERS
from tillwatch.sources.sinks import (
    ReportHistoryTable,
    write_with_quarantine,
    write_snapshot,
)
from tillwatch.sources.versioned import AppendTable, SnapshotTable, UpsertTable
from tillwatch.sources.workspace import make_unique_path

HEADERS = list(ROSTER_HEADERS.values())
SPARK_ERRORS = (PySparkException, Py4JJavaError)


def write_records(path, records, line_end="\n", encoding="utf-8") -> str:
    with open(path, "w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=line_end).writerows(records)
    return str(path)


@pytest.mark.parametrize("files", [1, 5])
def test_csv_round_trip_preserves_text(spark, make_tables, tmp_path, files):
    # Build synthetic text from the tokens that need special handling in CSV.
    tokens = [
        '"',
        ",",
        "\\",
        "\r",
        "\n",
        "\r\n",
        "\t",
        " ",
        "\0",
        "#",
        "NULL",
        "\ufeff",
        "\U0001f600",
        "a",
    ]
    rng = random.Random(files)
    entries = [
        {
            name: "".join(rng.choices(tokens, k=rng.randrange(5)))
            for name in ("period", "note", "onboard_date")
        }
        for _ in range(2_000)
    ]
    header_like_row = {
        **ROSTER_HEADERS,
        "store_id": 2**63 - 1,
        "product_count": -(2**63),
    }
    roster_df = make_tables(
        roster=[*entries, header_like_row, {"note": "x" * 100_000}, {}]
    ).roster

    write_roster_csv(roster_df.repartition(files), str(tmp_path))
    assert row_multiset(read_roster_csv(spark, str(tmp_path))) == row_multiset(
        roster_df.replace("", None).na.drop("all")
    )


def test_reads_csv_exported_from_spreadsheet(spark, tmp_path):
    record = [
        "2024-01",
        "",
        "",
        "12.0",
        "",
        "alpha",
        "",
        "one\ntwo",
        "",
        "",
        "#N/A",
        "3/2/2024",
    ]
    path = write_records(
        tmp_path / "export.csv", [HEADERS, record, [""] * 12], "\r\n", "utf-8-sig"
    )
    (row,) = read_roster_csv(spark, path, line_end="\r\n").collect()
    assert (row.store_id, row.note, row.product_count, row.onboard_date) == (
        12,
        "one\ntwo",
        None,
        "3/2/2024",
    )


@pytest.mark.parametrize("header", [HEADERS[::-1], HEADERS[1:], [*HEADERS, "Desk"]])
def test_csv_with_mismatched_header_fails(spark, tmp_path, header):
    write_records(tmp_path / "good.csv", [HEADERS, ["1"] * 12])
    write_records(tmp_path / "other.csv", [header, ["1"] * len(header)])
    with pytest.raises(SPARK_ERRORS, match="other.csv"):
        read_roster_csv(spark, str(tmp_path)).count()


@pytest.mark.parametrize("connections", [1, 7])
def test_partitioned_read_returns_each_row_once(
    spark, awkward_database, awkward_dir, connections
):
    database = Database(awkward_database, connections=connections)
    tables = Tables(spark, awkward_dir)
    window = DEFAULT_SETTINGS.window
    expected_df = tables.sales.filter(
        (F.col("is_paid") == 1) & window.holds("trx_date")
    )
    assert row_multiset(database.read_paid_sales(spark, window)) == row_multiset(
        expected_df
    )
    assert database.read_paid_sales(spark, window.shifted(400)).isEmpty()
    assert row_multiset(database.read_stores(spark)) == row_multiset(tables.stores)


def test_database_requires_only_report_columns(spark, awkward_database, awkward_dir):
    columns = REPORT_COLUMNS["sales_daily"]
    window = DEFAULT_SETTINGS.window
    database = Database(
        awkward_database, f"(SELECT {', '.join(columns)} FROM sales_daily) bare"
    )
    expected_df = (
        Tables(spark, awkward_dir)
        .sales.filter("is_paid = 1")
        .filter(window.holds("trx_date"))
    )
    assert row_multiset(database.read_paid_sales(spark, window)) == row_multiset(
        expected_df.select(columns)
    )


def test_database_loads_from_config_and_omits_password_from_repr():
    # The URL and password are dummy test values.
    config = {
        "url": "jdbc:mysql://db.example/pos",
        "connections": "3",
        "password": "not-a-secret",
    }
    database = Database.from_config(
        {CONFIG_PREFIX + key: value for key, value in config.items()}
    )
    assert (database.connections, database.properties) == (
        3,
        {"password": "not-a-secret"},
    )
    assert "not-a-secret" not in repr(database)
    with pytest.raises(ValueError, match="url"):
        Database.from_config({"spark.app.name": "other"})


def test_history_replace_clears_dates_without_new_rows(spark, tmp_path):
    first, second, third = days = DateRange(day("2024-01-01"), day("2024-01-03"))
    schema = "day date, n int"
    history = ReportHistoryTable(spark, f"{tmp_path}/history", schema, "day")
    assert history.read().isEmpty()
    history.append(
        create_dataframe(spark, "n int, day date", [(1, date) for date in days])
    )
    history.replace(
        create_dataframe(spark, schema, [(first, 9), (second, 2)]),
        DateRange(second, third),
    )
    assert row_multiset(history.read()) == {(first, 1): 1, (second, 2): 1}


def test_write_with_quarantine_clears_stale_quarantined_rows(spark, tmp_path):
    first = write_with_quarantine(spark.range(5), F.col("id") > 2, str(tmp_path))
    assert (first.accepted.count(), first.quarantined.count()) == (3, 2)
    second = write_with_quarantine(
        spark.range(5), F.lit(None).cast("boolean"), str(tmp_path)
    )
    assert (second.accepted.count(), second.quarantined.count()) == (5, 0)


@pytest.mark.parametrize(
    "table_type, after_retry", [(SnapshotTable, 3), (AppendTable, 5)]
)
def test_versioned_write_is_atomic_and_idempotent(
    spark, tmp_path, table_type, after_retry
):
    table = table_type(spark, str(tmp_path), "id bigint")
    table.write(spark.range(2), 0)
    with pytest.raises(SPARK_ERRORS):
        table.write(spark.range(3).filter(F.assert_true(F.col("id") < 2).isNull()), 1)
    assert (table.versions(), table.read().count()) == ([0], 2)

    for _ in range(2):
        table.write(spark.range(3), 1)
        assert (table.read().count(), table.read(before=1).count()) == (after_retry, 2)


def test_upserts_and_deletes_across_compactions(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "key int, value int", ["key"], compact_every=3
    )
    rng, states = random.Random(0), [{}]
    for version in range(6):
        changes = {
            key: rng.choice([None, version, -key]) for key in rng.sample(range(8), 4)
        }
        changes_df = create_dataframe(spark, "key int, value int", changes.items())
        table.upsert(changes_df, version, remove=F.col("value").isNull())
        states.append(
            {
                key: value
                for key, value in (states[-1] | changes).items()
                if value is not None
            }
        )
        assert sorted(table.read().collect()) == sorted(states[-1].items())
        assert (
            dict(table.rows_of(version).collect()).keys()
            == changes.keys() & states[-1].keys()
        )
    assert dict(table.read(before=3).collect()) == states[3]


def test_keys_of_large_pending_changes_are_not_broadcast(spark, configure, tmp_path):
    df = spark.range(2_000, numPartitions=1).withColumns(
        {name: F.lit(0) for name in "abcdef"}
    )
    table = UpsertTable(spark, str(tmp_path), df.schema, ["id"])
    table.upsert(df.filter("id < 1500"))
    table.upsert(df.filter("id >= 500").withColumn("a", F.lit(1)))
    pending_bytes = sum(
        path.stat().st_size for path in tmp_path.glob("changes/*/*.parquet")
    )
    configure("spark.sql.autoBroadcastJoinThreshold", str(pending_bytes - 1))
    assert "Broadcast" not in explain_plan(table.read())
    assert row_multiset(table.read().select("a")) == {(0,): 500, (1,): 1_500}


def test_partitioned_log_compacts_files_and_writes_idempotently(spark, tmp_path):
    def open_log() -> PartitionedLog:
        options = {"combine": lambda df: df.distinct(), "compact_every": 2}
        return PartitionedLog(
            spark, str(tmp_path), "id bigint", F.col("id") % 2, **options
        )

    for version in (0, 1, 2, 2, 3):
        _, partitions = open_log().add(spark.range(version, version + 2), version)
        assert partitions == {0, 1}
    odd_df = open_log().read([1, 5])
    assert (
        sorted(row.id for row in odd_df.collect()) == [1, 3, 3]
        and len(odd_df.inputFiles()) == 2
    )


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    path = f"{tmp_path}/table"
    write_snapshot(spark.range(2), path)
    with pytest.raises(SPARK_ERRORS):
        write_snapshot(
            spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()), path
        )
    snapshot_df = spark.read.parquet(path)
    assert snapshot_df.count() == 2
    updated_df = snapshot_df.select((F.col("id") + 5).alias("n"))
    assert row_multiset(write_snapshot(updated_df, path)) == {(5,): 1, (6,): 1}


def test_temp_paths_are_under_configured_checkpoint_dir(spark):
    assert make_unique_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
