"""Match recent stores to older stores with similar early sales, as a guide to future performance."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.dates import DateRange, add_months
from tillwatch.operators.neighbours import nearest_neighbours
from tillwatch.plans.core.payments import get_store_starts
from tillwatch.plans.core.sales import with_series_since_start
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources.tables import Tables
from tillwatch.sources.workspace import materialize

PROFILE_DAYS = 28
# A store is recent if it started in the run month or up to this many months before it.
RECENT_MONTHS = 2


def start_profiles(
    payments: DataFrame, sales: DataFrame, settings: Settings
) -> DataFrame:
    """Return (``id``, ``start``, ``vector``) with log orders for each store's first days.

    Stores with no sales in their first ``PROFILE_DAYS`` days are excluded.
    """
    start_range = DateRange(
        settings.history_start, settings.run_date - timedelta(PROFILE_DAYS - 1)
    )
    starts = (
        get_store_starts(payments)
        .filter(start_range.holds("start"))
        .select("store_id", "start")
    )
    vector = F.transform("series", lambda trx: F.log1p(F.greatest(trx, F.lit(0))))
    return (
        with_series_since_start(starts, sales, settings.history, PROFILE_DAYS)
        .filter(F.array_max("series") > 0)
        .select(F.col("store_id").alias("id"), "start", vector.alias("vector"))
    )


def find_similar_starts(
    payments: DataFrame, sales: DataFrame, settings: Settings, num_neighbours: int = 5
) -> DataFrame:
    """Find each recent store's nearest neighbours among older stores by start profile distance."""
    profiles = materialize(start_profiles(payments, sales, settings), "start-profiles")
    is_recent = F.col("start") >= add_months(
        settings.run_date.replace(day=1), -RECENT_MONTHS
    )
    neighbours = nearest_neighbours(
        profiles.filter(is_recent), profiles.filter(~is_recent), num_neighbours
    )
    return neighbours.toDF("store_id", "peer_no", "peer_store_id", "distance")


def approx_similar_starts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the five older stores most similar to each recent store in their first four weeks."""
    tables = Tables(spark, data_dir)
    return find_similar_starts(tables.payments, tables.sales, settings)
