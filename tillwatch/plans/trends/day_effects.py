"""Estimate platform-wide day effects on sales, controlling for the changing mix of stores."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.balancing import fit_column_factors
from tillwatch.plans.core.sales import selling_days
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources.tables import Tables
from tillwatch.sources.workspace import cached


def estimate_day_factors(sales: DataFrame, settings: Settings) -> DataFrame:
    """Return the store count, order count and multiplicative ``factor`` for each day with sales.

    The fitted values (store level times day factor) sum to the observed totals per store and per
    day. A factor of 0.6 therefore indicates a holiday, no matter how many large stores were open.
    """
    date_range = settings.history
    cell = F.struct(date_range.offset_of("trx_date").alias("offset"), "trx")
    # Each iteration reads only this sparse matrix: one row per store, at most one cell per day.
    sales_matrix = (
        selling_days(sales, date_range)
        .groupBy("store_id")
        .agg(F.collect_list(cell).alias("cells"))
        .select(
            F.col("cells.offset").alias("columns"), F.col("cells.trx").alias("values")
        )
    )
    with cached(sales_matrix):
        daily_totals = (
            sales_matrix.select(F.inline(F.arrays_zip("columns", "values")))
            .groupBy(F.col("columns").alias("offset"))
            .agg(F.count("*").alias("store_count"), F.sum("values").alias("trx"))
            .toArrow()
        )
        factors = _fit_day_factors(sales_matrix, daily_totals, len(date_range))
    fitted = sales.sparkSession.createDataFrame(
        daily_totals.append_column("factor", pa.array(factors))
    )
    return fitted.select(
        date_range.day_at("offset").alias("trx_date"), "store_count", "trx", "factor"
    )


def _fit_day_factors(
    sales_matrix: DataFrame, daily_totals: pa.Table, day_count: int
) -> np.ndarray:
    """Fit a factor per row of ``daily_totals``, initialized to the day's mean orders per store."""
    if not daily_totals.num_rows:
        return np.empty(0)
    offsets = daily_totals["offset"].to_numpy()
    initial_factors = np.ones(day_count)
    initial_factors[offsets] = (
        daily_totals["trx"].to_numpy() / daily_totals["store_count"].to_numpy()
    )
    return fit_column_factors(sales_matrix, initial_factors)[offsets]


def calendar_day_effects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a sales factor for each day so that holidays are not mistaken for inactivity."""
    return estimate_day_factors(Tables(spark, data_dir).sales, settings)
