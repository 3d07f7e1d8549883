"""Roster data quality checks for malformed values and duplicate or conflicting entries."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.dates import month_label, parse_day_first, valid_month_or_null
from tillwatch.operators.joins import skew_join
from tillwatch.plans.core.roster import drop_blank_rows
from tillwatch.sources.sinks import write_snapshot
from tillwatch.sources.tables import Tables
from tillwatch.sources.workspace import make_unique_path

log = logging.getLogger(__name__)


def roster_issues(roster: DataFrame) -> DataFrame:
    """Return one row per roster entry and failed check. Valid entries are omitted."""
    duplicate_urls = (
        roster.filter(F.col("url_id").isNotNull())
        .groupBy("url_id")
        .agg(F.count("*").alias("entries"))
        .filter(F.col("entries") > 1)
    )
    payment_month = valid_month_or_null(F.col("payment_date"))
    onboarded_on = parse_day_first(F.col("onboard_date"))
    checks = {
        "no_url_id": F.col("url_id").isNull(),
        "repeated_url_id": F.col("entries").isNotNull(),
        "no_store_id": F.col("store_id").isNull(),
        "bad_period": valid_month_or_null(F.col("period")).isNull(),
        "bad_payment_date": payment_month.isNull(),
        "bad_product_count": F.col("product_count").isNull()
        | (F.col("product_count") < 0),
        "bad_onboard_date": F.col("onboard_date").isNotNull() & onboarded_on.isNull(),
        "onboard_before_payment": month_label(onboarded_on) < payment_month,
    }
    issue = F.explode(
        F.array(*(F.when(failed, name) for name, failed in checks.items()))
    )
    return (
        skew_join(drop_blank_rows(roster), duplicate_urls, "url_id")
        .select("invoice_no", "store_id", "url_id", issue.alias("issue"))
        .filter(F.col("issue").isNotNull())
    )


def validate_roster(roster: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``roster_issues``, log the count per issue, and return the written table."""
    issues = write_snapshot(roster_issues(roster), f"{output_dir}/roster_issues")
    for issue, entry_count in sorted(issues.groupBy("issue").count().collect()):
        log.info("%s: %d roster entries", issue, entry_count)
    return issues


def deduplicate_roster(roster: DataFrame) -> DataFrame:
    """Return one record per merchant, flagged as ``conflicting`` if its entries differ.

    Keeps the store id from the latest period, the earliest valid payment month and onboarding
    date, and the maximum product count.
    """
    period_and_store = F.when(
        F.col("store_id").isNotNull(), F.struct("period", "store_id")
    )
    conflict_flags = [
        F.min(name) != F.max(name)
        for name in ("store_id", "payment_date", "product_count", "onboard_date")
    ]
    return (
        roster.filter(F.col("url_id").isNotNull())
        .groupBy("url_id")
        .agg(
            F.count("*").alias("entries"),
            F.max(period_and_store)["store_id"].alias("store_id"),
            F.min(valid_month_or_null(F.col("payment_date"))).alias("acc_date"),
            F.min(parse_day_first(F.col("onboard_date"))).alias("onboarded_on"),
            F.max("product_count").alias("product_count"),
            F.greatest(F.lit(False), *conflict_flags).alias("conflicting"),
        )
    )


def roster_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid roster entries that silently distort the report, one row per issue."""
    return validate_roster(
        Tables(spark, data_dir).roster, make_unique_path(spark, "checks")
    )


def roster_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate and conflicting roster entries into one record per merchant."""
    return deduplicate_roster(Tables(spark, data_dir).roster)
