"""Sensitivity of the active merchant share to the two activity thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.arrays import explode_range
from tillwatch.functions.numbers import clamp, sum_where
from tillwatch.plans.core.window import cohort_activity, day_columns
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources.tables import Tables


def active_share_by_threshold(
    roster: DataFrame,
    sales: DataFrame,
    stores: DataFrame,
    settings: Settings,
    max_low_limit: int = 20,
) -> DataFrame:
    """Compute cohort active shares per ``min_low_days`` and ``max_low`` up to ``max_low_limit``.

    A merchant has fewer than k low-sales days if and only if its k-th smallest daily total exceeds
    ``max_low``. Merchants are therefore counted once by those totals, and each threshold pair is
    evaluated against the pre-aggregated counts.
    """
    sorted_totals = F.posexplode(F.sort_array(F.array(*day_columns(settings))))
    histogram = (
        cohort_activity(roster, sales, stores, settings)
        .select("acc_date", sorted_totals.alias("index", "trx"))
        .groupBy(
            "acc_date",
            (F.col("index") + 1).alias("min_low_days"),
            clamp(F.col("trx"), 0, max_low_limit + 1).alias("trx"),
        )
        .agg(F.count("*").alias("members"))
    )
    return (
        histogram.withColumn("max_low", explode_range(0, max_low_limit))
        .groupBy("acc_date", "max_low", "min_low_days")
        .agg(
            F.sum("members").alias("merchants"),
            sum_where(F.col("trx") > F.col("max_low"), "members").alias(
                "active_merchants"
            ),
        )
        .withColumn("active_share", F.col("active_merchants") / F.col("merchants"))
    )


def threshold_sensitivity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each cohort's active share across a grid of activity thresholds."""
    tables = Tables(spark, data_dir)
    return active_share_by_threshold(
        tables.roster, tables.sales, tables.stores, settings
    )
