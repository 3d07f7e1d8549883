"""Tests that table maintenance jobs are restartable, idempotent and independent of batching."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_matches_sql, row_multiset
from tests.support.frames import explain_plan
from tests.support.tables import day, sold, write_table
from tillwatch import DEFAULT_SETTINGS, Tables
from tillwatch.plans.quality.sales_checks import screen_sales
from tillwatch.plans.upkeep import definitions
from tillwatch.plans.upkeep.merchant_days import (
    MerchantDailyTotals,
    update_merchant_daily_totals,
)
from tillwatch.plans.upkeep.roster_merge import merge_acquisitions, upsert_roster_edits
from tillwatch.plans.upkeep.sales_load import IncrementalSalesTable
from tillwatch.plans.upkeep.sales_merge import SalesCdcTable
from tillwatch.plans.upkeep.sheets import ingest_worksheets
from tillwatch.plans.upkeep.status_history import StatusHistory


@pytest.fixture
def tables(spark, awkward_dir) -> Tables:
    return Tables(spark, awkward_dir)


def test_incremental_load_stores_each_row_exactly_once_unchanged(
    spark, tables, tmp_path
):
    sales_df = tables.sales.filter("trx_date IS NULL OR trx_date >= '2024-01-25'")
    target = IncrementalSalesTable(spark, str(tmp_path))
    target.load(sales_df, datetime(2024, 1, 27))
    first_load_count = target.read().count()

    target.write_rows(sales_df, datetime(2024, 1, 30))
    assert target.read().count() == first_load_count
    target.load(sales_df, datetime(2024, 1, 1))
    target.load(sales_df)
    target.load(sales_df)
    assert row_multiset(target.read().drop("load_no")) == row_multiset(sales_df)

    single_day_plan = explain_plan(
        target.read().filter(F.col("trx_date") == day("2024-01-26")), "formatted"
    )
    assert "PartitionFilters: [isnotnull(trx_date" in single_day_plan


@pytest.mark.parametrize(
    "second_file", ["1.parquet", "2.parquet"], ids=["rewritten", "added"]
)
def test_incremental_load_includes_late_arriving_rows(spark, tmp_path, second_file):
    source = tmp_path / "source"
    target = IncrementalSalesTable(spark, f"{tmp_path}/copy")
    rows = [*sold(1, "2024-01-20", [1]), *sold(2, "2024-01-19", [2, 3, 4])]
    rows = [{**row, "recap_id": recap_id} for recap_id, row in enumerate(rows)]
    write_table(source / "1.parquet", "sales_daily", rows[:1])
    target.load(
        Tables(spark, sales_daily=str(source)).sales, loaded_before=datetime(2030, 1, 1)
    )

    write_table(source / second_file, "sales_daily", rows[second_file != "1.parquet" :])
    sales_df = Tables(spark, sales_daily=str(source)).sales
    target.load(sales_df)
    target.load(sales_df.union(sales_df.limit(0)))
    assert (
        row_multiset(target.read().drop("load_no")) == row_multiset(sales_df)
        and sales_df.count() == 4
    )


def test_filtered_load_does_not_mark_files_as_processed(spark, make_tables, tmp_path):
    sales_df = make_tables(
        sales_daily=sold(1, "2024-01-20", [1]) + sold(2, "2024-01-20", [2])
    ).sales
    target = IncrementalSalesTable(spark, str(tmp_path))
    in_memory_df = spark.createDataFrame(sales_df.toArrow(), sales_df.schema)
    for source_df in (sales_df.filter("store_id = 1"), sales_df, in_memory_df):
        target.load(source_df)
    assert row_multiset(target.read().select("load_no", "store_id")) == {
        (1, 1): 1,
        (2, 2): 1,
    }


def test_incremental_load_skips_processed_files(spark, tmp_path):
    source = tmp_path / "source"
    target = IncrementalSalesTable(spark, f"{tmp_path}/copy")
    processed_file = source / "old.parquet"
    write_table(processed_file, "sales_daily", sold(1, "2024-01-20", [1]))
    target.load(Tables(spark, sales_daily=str(source)).sales)

    # Corrupt the file but preserve its size and mtime, so the load fails if it reopens the file.
    file_stat = processed_file.stat()
    processed_file.write_bytes(bytes(file_stat.st_size))
    os.utime(processed_file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    write_table(
        source / "new.parquet", "sales_daily", sold(1, "2024-01-21", [2], recap_id=2)
    )
    target.load(Tables(spark, sales_daily=str(source)).sales)
    assert row_multiset(target.read().select("load_no", "trx_count")) == {
        (1, 1): 1,
        (2, 2): 1,
    }


def test_cdc_merge_is_idempotent_and_independent_of_batch_order(
    spark, tables, tmp_path
):
    target = SalesCdcTable(spark, str(tmp_path))
    changes_df = tables.sales_changes
    target.initialize(tables.sales)
    is_recent = F.col("change_id") > 5_000
    for batch_df in (
        changes_df.filter(is_recent),
        changes_df.filter(~is_recent),
        changes_df,
    ):
        target.merge(batch_df)
    merged_rows = row_multiset(target.read())

    target.compact()
    target.merge(changes_df.filter(~is_recent))
    assert row_multiset(target.read()) == merged_rows
    assert_matches_sql(
        target.read().drop("loaded_at"),
        definitions.SALES_CHANGES_MERGE_SQL,
        tables.data_dir,
    )


def test_roster_upsert_is_idempotent(spark, tables, tmp_path):
    first_df = upsert_roster_edits(tables, str(tmp_path))
    second_df = upsert_roster_edits(tables, str(tmp_path))
    assert row_multiset(second_df) == row_multiset(
        first_df.withColumn("merge_action", F.lit("kept"))
    )

    quarantined = row_multiset(spark.read.parquet(f"{tmp_path}/quarantined_edits"))
    assert quarantined and quarantined == row_multiset(
        tables.roster_edits.filter("url_id IS NULL").distinct()
    )


def test_acquisition_merge_is_idempotent(spark, small_dir, tmp_path):
    first_df, second_df = (
        merge_acquisitions(Tables(spark, small_dir), str(tmp_path), day("2024-01-31"))
        for _ in range(2)
    )
    assert row_multiset(second_df) == row_multiset(
        first_df.withColumn("merge_action", F.lit("kept"))
    )


def test_incremental_refresh_matches_full_rebuild_after_roster_change(
    spark, tables, tmp_path
):
    old_stores_df = tables.stores.replace({"shop-7": "shop-8", "shop-8": "shop-7"})
    old_roster_df = tables.roster.filter("store_id < 40").replace(
        "shop-9", "since-renamed"
    )
    old_tables = Tables(
        spark, tables.data_dir, roster=old_roster_df, stores=old_stores_df
    )
    update_merchant_daily_totals(
        old_tables, f"{tmp_path}/kept", DEFAULT_SETTINGS.on(day("2024-01-27"))
    )

    rebuilt_rows = row_multiset(
        update_merchant_daily_totals(tables, f"{tmp_path}/rebuilt", DEFAULT_SETTINGS)
    )
    for _ in range(2):
        assert (
            row_multiset(
                update_merchant_daily_totals(
                    tables, f"{tmp_path}/kept", DEFAULT_SETTINGS
                )
            )
            == rebuilt_rows
        )


def test_incremental_refresh_requires_previous_day(spark, tables, tmp_path):
    with pytest.raises(ValueError, match="rebuild"):
        MerchantDailyTotals(spark, str(tmp_path)).refresh(tables, DEFAULT_SETTINGS)


def test_incremental_status_history_matches_full_build(spark, tables, tmp_path):
    history = StatusHistory(spark, str(tmp_path))
    for run_date in (
        "2023-02-08",
        "2023-10-01",
        "2023-06-01",
        "2024-01-28",
        "2024-01-28",
    ):
        history.extend(tables, DEFAULT_SETTINGS.on(day(run_date)))
    assert_matches_sql(
        history.read(), definitions.MERCHANT_STATUS_HISTORY_SQL, tables.data_dir
    )


def test_each_sales_row_is_accepted_or_quarantined_unchanged(tables, tmp_path):
    result = screen_sales(tables.sales, tables.stores, str(tmp_path))
    assert row_multiset(
        result.accepted.union(result.quarantined).drop("reason")
    ) == row_multiset(tables.sales)


def test_ingested_worksheets_can_be_read_as_roster(spark, tables, tmp_path):
    result = ingest_worksheets(tables.roster_sheets, str(tmp_path))
    roster_df = Tables(
        spark, roster=f"{tmp_path}/ingested_sheets/outcome=accepted"
    ).roster
    assert roster_df.count() == result.accepted.count() > 0
    raw_columns = ["sheet_id", "row_no", F.to_json("cells")]
    quarantined = row_multiset(result.quarantined.select(raw_columns))
    assert quarantined and quarantined < row_multiset(
        tables.roster_sheets.select(raw_columns)
    )
