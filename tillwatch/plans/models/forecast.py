"""Forecast each selling store's daily orders for the next week.

A store's forecast is its current level times its weekday seasonality. Seasonality is estimated from
eight weeks of history and shrunk towards a flat profile for new stores. The level is exponentially
weighted towards recent days.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.arrays import evaluate_once, first_positive_index
from tillwatch.functions.dates import DateRange
from tillwatch.functions.numbers import sum_columns, truncating_div, ceil_div
from tillwatch.plans.core.sales import build_store_series
from tillwatch.plans.models.features import slice_days_ending_at, slice_last_days
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources.tables import Tables

LOOKBACK_WEEKS = 8
LOOKBACK_DAYS = 7 * LOOKBACK_WEEKS
# Only stores with sales within this many days get a forecast.
SELLING_DAYS = 28
# Cap daily totals at this multiple of the median so that an outlier does not inflate the forecast.
OUTLIER_FACTOR = 3
# Pseudo-count of median days added to each weekday, so a short history cannot yield a zero factor.
SEASONALITY_PRIOR = 0.3
# Exponential decay for the level: each day's weight relative to the following day.
DAILY_DECAY = 0.88


def _median_daily_orders(history: Column) -> Column:
    """Return the lower median of daily orders over recent selling days."""
    sorted_totals = F.sort_array(
        F.filter(slice_last_days(history, SELLING_DAYS), lambda trx: trx > 0)
    )
    return F.get(sorted_totals, truncating_div(F.size(sorted_totals) - 1, 2)).cast(
        "double"
    )


def _estimate_weekday_seasonality(
    history: Column, first_sale_idx: Column, median: Column
) -> Column:
    """Return smoothed mean orders per weekday since the first sale.

    The array starts at the weekday of the first day in ``history``.
    """

    def compute_weekday_mean(weekday: Column) -> Column:
        orders = sum_columns(
            F.get(history, weekday + 7 * week) for week in range(LOOKBACK_WEEKS)
        )
        observation_count = LOOKBACK_WEEKS - ceil_div(first_sale_idx - weekday, 7)
        return (orders + SEASONALITY_PRIOR * median) / (
            observation_count + SEASONALITY_PRIOR
        )

    return F.transform(F.sequence(F.lit(0), F.lit(6)), compute_weekday_mean)


def _estimate_level(
    history: Column, first_sale_idx: Column, seasonality: Column
) -> Column:
    """Estimate the exponentially weighted, seasonally adjusted level since the first sale."""
    offsets = F.sequence(first_sale_idx, F.lit(LOOKBACK_DAYS - 1))

    def sum_with_decay(values: Column, period: int) -> Column:
        return F.aggregate(
            offsets,
            F.lit(0.0),
            lambda acc, offset: DAILY_DECAY * acc + F.get(values, offset % period),
        )

    return sum_with_decay(history, LOOKBACK_DAYS) / sum_with_decay(seasonality, 7)


def forecast_week(sales: DataFrame, settings: Settings) -> DataFrame:
    """Compute ``forecast_trx`` for the seven days after the run date from sales up to that date.

    ``last_week_trx`` is the seasonal naive baseline and ``actual_trx`` is the day's recorded total.
    """
    date_range = DateRange.ending(settings.run_date + timedelta(7), LOOKBACK_DAYS + 7)
    history = F.col("past")
    first_sale_idx = F.col("opening")
    median = F.col("typical")
    seasonality = F.col("rhythm")
    horizon_idx = F.col("ahead")
    capped_history = F.transform(
        history, lambda trx: F.least(trx, OUTLIER_FACTOR * median)
    )
    return (
        build_store_series(sales, date_range)
        .withColumn(
            "past",
            evaluate_once(
                slice_days_ending_at(F.lit(LOOKBACK_DAYS - 1), LOOKBACK_DAYS)
            ),
        )
        .withColumn("typical", evaluate_once(_median_daily_orders(history)))
        .filter(median.isNotNull())
        .withColumn("past", evaluate_once(capped_history))
        .withColumn("opening", first_positive_index(history))
        .withColumn(
            "rhythm",
            evaluate_once(
                _estimate_weekday_seasonality(history, first_sale_idx, median)
            ),
        )
        .withColumn("level", _estimate_level(history, first_sale_idx, seasonality))
        .select(
            "store_id",
            "series",
            "level",
            F.posexplode(seasonality).alias("ahead", "weekday"),
        )
        .select(
            "store_id",
            date_range.day_at(LOOKBACK_DAYS + horizon_idx).alias("trx_date"),
            (F.col("level") * F.col("weekday")).alias("forecast_trx"),
            F.get("series", LOOKBACK_DAYS + horizon_idx).alias("actual_trx"),
            F.get("series", LOOKBACK_DAYS + horizon_idx - 7).alias("last_week_trx"),
        )
    )


def store_sales_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each selling store's forecast for next week, with prior-week and actual orders."""
    return forecast_week(Tables(spark, data_dir).sales, settings)
