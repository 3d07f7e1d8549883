"""Detect spikes and drops in a store's daily sales relative to its same-weekday baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.arrays import evaluate_once
from tillwatch.functions.labels import is_good_day
from tillwatch.functions.numbers import sum_columns
from tillwatch.operators.timelines import explode_date_range
from tillwatch.plans.core.sales import build_store_series
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources.tables import Tables

LOOKBACK_WEEKS = 8
# An anomaly deviates from the median by more than both this many MADs and this fraction of it.
MAD_THRESHOLD = 6
MIN_RELATIVE_DEVIATION = 0.5


def row_median(values: Sequence[Column]) -> Column:
    """Return the row-wise median of an even number of columns."""
    sorted_values = F.sort_array(F.array(*values))
    middle = len(values) // 2
    return sorted_values[middle - 1] / 2 + sorted_values[middle] / 2


def detect_sales_anomalies(sales: DataFrame, settings: Settings) -> DataFrame:
    """Return store-days that are outliers against the same-weekday median of the preceding weeks.

    Distance is measured in median absolute deviations (MADs). Missing days count as 0, so a store
    that stops selling is flagged as a drop. Days with a low-sales baseline are skipped.
    """
    date_range = settings.history
    day_offset = date_range.offset_of("trx_date")
    weekly_lags = [F.col(f"week_{lag}") for lag in range(1, LOOKBACK_WEEKS + 1)]
    detection_range = date_range.with_lead_in(-7 * LOOKBACK_WEEKS)
    with_lags = explode_date_range(
        build_store_series(sales, date_range), detection_range, "trx_date"
    ).select(
        "store_id",
        "trx_date",
        F.get("series", day_offset).alias("trx_count"),
        *(
            F.get("series", day_offset - 7 * lag).alias(f"week_{lag}")
            for lag in range(1, LOOKBACK_WEEKS + 1)
        ),
    )
    baseline = F.col("usual_trx")
    deviation = F.abs(F.col("trx_count") - F.col("usual_trx"))
    good_day_count = sum_columns(
        is_good_day(trx, settings).cast("int") for trx in weekly_lags
    )
    direction = F.when(F.col("trx_count") > baseline, "spike").otherwise("drop")
    # Apply the cheap filters first to reduce the rows reaching each median's array sort.
    return (
        with_lags.filter(good_day_count >= LOOKBACK_WEEKS // 2)
        .withColumn("usual_trx", evaluate_once(row_median(weekly_lags)))
        .filter(
            is_good_day(baseline, settings)
            & (deviation > MIN_RELATIVE_DEVIATION * baseline)
        )
        .withColumn(
            "spread",
            evaluate_once(row_median([F.abs(trx - baseline) for trx in weekly_lags])),
        )
        .filter(deviation > MAD_THRESHOLD * F.col("spread"))
        .select(
            "store_id",
            "trx_date",
            "trx_count",
            baseline,
            "spread",
            direction.alias("direction"),
        )
    )


def sales_anomalies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each store's daily sales spikes and drops relative to its same-weekday baseline."""
    return detect_sales_anomalies(Tables(spark, data_dir).sales, settings)
