"""Merchant, cohort and store lookups derived from the roster.

A merchant has two identifiers. ``store_id`` is the nullable join key to sales; ``url_id`` is the
reporting key. Strings are always compared exactly, without trimming or case folding.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.dates import month_label, parse_day_first
from tillwatch.functions.names import quoted
from tillwatch.operators.joins import skew_join
from tillwatch.sources.tables import Tables


def drop_blank_rows(roster: DataFrame) -> DataFrame:
    """Drop the rows that are null in every column."""
    return roster.na.drop(how="all", subset=list(map(quoted, roster.columns)))


def prepare_roster(roster: DataFrame) -> DataFrame:
    """Replace ``onboard_date`` with ``onboard_month`` and add the cohort key.

    A malformed or invalid onboarding date means "not onboarded". The cohort key ``acc_date`` is
    the raw payment month, without normalization.
    """
    return (
        roster.withColumn(
            "onboard_date", month_label(parse_day_first(F.col("onboard_date")))
        )
        .withColumnRenamed("onboard_date", "onboard_month")
        .withColumn("acc_date", F.col("payment_date"))
    )


def get_max_period(roster: DataFrame) -> str | None:
    """Return the maximum period string. Labels must sort chronologically, e.g. ``yyyy-MM``."""
    return roster.agg(F.max("period")).first()[0]


def filter_by_period(roster: DataFrame, period: str | None) -> DataFrame:
    """Return the rows for ``period``, or no rows if it is None."""
    return roster.filter(F.col("period") == F.lit(period))


def merchants(roster: DataFrame) -> DataFrame:
    """Return the distinct non-null ``url_id`` values."""
    return roster.select("url_id").na.drop().distinct()


def cohort_members(roster: DataFrame) -> DataFrame:
    """Return the distinct (``acc_date``, ``url_id``) pairs.

    A merchant with conflicting roster rows can belong to several cohorts.
    """
    return (
        roster.select(F.col("payment_date").alias("acc_date"), "url_id")
        .na.drop()
        .distinct()
    )


def get_roster_stores(roster: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the distinct ``store_id`` values within each ``group_cols`` group."""
    return roster.select(*group_cols, "store_id").na.drop().distinct()


def get_registered_urls(
    roster: DataFrame, stores: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Look up each roster store's ``url_id`` in ``stores``, ignoring the roster's own value."""
    url_lookup = stores.select("store_id", "url_id").na.drop()
    return get_roster_stores(roster, group_cols).join(url_lookup, "store_id")


def merchant_stores(roster: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the (``store_id``, ``url_id``) mapping used to attribute sales to merchants."""
    return skew_join(
        get_registered_urls(roster, stores), merchants(roster), "url_id", "left_semi"
    )


def get_onboarding_dates(roster: DataFrame) -> DataFrame:
    """Return each roster store's earliest valid onboarding date, if any, as ``onboarded_on``."""
    return (
        roster.filter(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(F.min(parse_day_first(F.col("onboard_date"))).alias("onboarded_on"))
    )


def prepared_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the roster, drop blank rows, and add the cohort key and onboarding month."""
    return prepare_roster(drop_blank_rows(Tables(spark, data_dir).roster))


def latest_period_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster rows for the latest period, including duplicates."""
    roster = Tables(spark, data_dir).roster
    return filter_by_period(roster, get_max_period(roster))
