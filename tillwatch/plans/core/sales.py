"""Paid sales and their daily totals, per store and per merchant."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.dates import DateRange
from tillwatch.functions.labels import is_good_day
from tillwatch.functions.numbers import sum_columns, zero_fill
from tillwatch.operators.day_blocks import (
    repartition_by_key,
    pack_days,
    sum_blocks,
    to_series,
    explode_blocks,
)
from tillwatch.operators.joins import skew_join
from tillwatch.plans.core.roster import get_roster_stores, merchant_stores
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources.tables import Tables


def filter_paid_sales(
    sales: DataFrame, date_range: DateRange | None = None
) -> DataFrame:
    """Return paid rows with a non-null store and date, within ``date_range`` if given.

    Null counts are filled with 0.
    """
    date_filter = (
        F.col("trx_date").isNotNull()
        if date_range is None
        else date_range.holds("trx_date")
    )
    paid_sales = sales.filter(
        (F.col("is_paid") == 1) & F.col("store_id").isNotNull() & date_filter
    )
    return paid_sales.withColumn("trx_count", zero_fill("trx_count"))


def filter_positive_sales(
    sales: DataFrame, date_range: DateRange | None = None
) -> DataFrame:
    """Return paid rows with at least one order."""
    return filter_paid_sales(sales.filter(F.col("trx_count") > 0), date_range)


def compute_store_totals(sales: DataFrame, date_range: DateRange) -> DataFrame:
    """Return (``store_id``, ``trx``) totals for stores with paid rows in ``date_range``."""
    return (
        filter_paid_sales(sales, date_range)
        .groupBy("store_id")
        .agg(F.sum("trx_count").alias("trx"))
    )


def build_store_blocks(
    sales: DataFrame, date_range: DateRange | None = None
) -> DataFrame:
    """Pack each store's daily totals into day blocks.

    Chains have many rows per day, which are pre-aggregated before the shuffle. The result has at
    most one row per store and day, which limits skew in downstream joins and windows by store.
    """
    return pack_days(
        filter_paid_sales(sales, date_range),
        ["store_id"],
        "trx_date",
        F.col("trx_count"),
    )


def compute_store_day_totals(
    sales: DataFrame, date_range: DateRange | None = None
) -> DataFrame:
    """Return (``store_id``, ``trx_date``, ``trx``) for each store-day with paid rows.

    The result is partitioned by store, so joins, windows and aggregates by store need no shuffle.
    """
    return explode_blocks(
        repartition_by_key(build_store_blocks(sales, date_range), "store_id"),
        "trx_date",
        "trx",
    )


def selling_days(sales: DataFrame, date_range: DateRange | None = None) -> DataFrame:
    """Return the store-days with a positive total, net of voids."""
    return compute_store_day_totals(sales, date_range).filter(F.col("trx") > 0)


def build_store_series(sales: DataFrame, date_range: DateRange) -> DataFrame:
    """Build a ``series`` array of daily totals for each store with paid rows in ``date_range``."""
    return to_series(
        build_store_blocks(sales, date_range),
        "store_id",
        F.lit(date_range.first),
        len(date_range),
    )


def window_totals(offset: Column, settings: Settings) -> list[Column]:
    """Return the daily totals of the window ending at ``offset`` in ``series``, latest first.

    Out-of-bounds days default to 0.
    """
    return [
        zero_fill(F.get("series", offset - lag)) for lag in range(settings.window_days)
    ]


def is_active_at(offset: Column, settings: Settings) -> Column:
    """Check whether the store or merchant is active on the day at ``offset`` in ``series``."""
    good_day_flags = (
        is_good_day(trx, settings).cast("int")
        for trx in window_totals(offset, settings)
    )
    return sum_columns(good_day_flags) >= settings.min_good_days


def with_series_since_start(
    starts: DataFrame, sales: DataFrame, date_range: DateRange, length: int
) -> DataFrame:
    """Add a ``series`` array of each store's daily totals for ``length`` days from its ``start``.

    Only sales within ``date_range`` are read. ``series`` is null for a store with no sales in or
    near the days it covers.
    """
    blocks = build_store_blocks(sales, date_range).join(
        starts.select("store_id", "start"), "store_id"
    )
    return starts.join(
        to_series(blocks, "store_id", F.col("start"), length), "store_id", "left"
    )


def get_roster_sales(
    roster: DataFrame, sales: DataFrame, stores: DataFrame, date_range: DateRange
) -> DataFrame:
    """Return the roster stores' unaggregated paid rows in ``date_range``, with their ``url_id``.

    ``url_id`` is looked up in ``stores``. Unmatched rows are kept with a null ``url_id``.
    """
    roster_stores = get_roster_stores(roster).join(
        stores.select("store_id", "url_id"), "store_id", "left"
    )
    paid_sales = sales.filter((F.col("is_paid") == 1) & date_range.holds("trx_date"))
    joined = skew_join(
        paid_sales.select("store_id", "trx_date", "trx_count"),
        roster_stores,
        "store_id",
        "inner",
    )
    return joined.select("url_id", "trx_date", "trx_count")


def join_merchant_ids(df: DataFrame, roster: DataFrame, stores: DataFrame) -> DataFrame:
    """Add the merchant's ``url_id``, dropping rows whose store does not map to a merchant."""
    return skew_join(df, merchant_stores(roster, stores), "store_id", "inner")


def sum_blocks_by_merchant(
    blocks: DataFrame,
    roster: DataFrame,
    stores: DataFrame,
    apart_by: Sequence[str] = (),
) -> DataFrame:
    """Sum store-level day blocks, grouped by merchant and any ``apart_by`` columns."""
    return sum_blocks(
        blocks.join(merchant_stores(roster, stores), "store_id"), ["url_id", *apart_by]
    )


def build_merchant_blocks(
    roster: DataFrame, sales: DataFrame, stores: DataFrame, date_range: DateRange
) -> DataFrame:
    """Pack each merchant's daily totals into day blocks."""
    return sum_blocks_by_merchant(build_store_blocks(sales, date_range), roster, stores)


def roster_paid_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the roster stores' paid sales rows within the activity window."""
    tables = Tables(spark, data_dir)
    return get_roster_sales(tables.roster, tables.sales, tables.stores, settings.window)
