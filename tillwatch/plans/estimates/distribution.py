"""Order distribution across stores: quantiles of daily totals, and heavy-hitter stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions.dates import month_label
from tillwatch.functions.labels import is_good_day
from tillwatch.functions.numbers import ceil_div
from tillwatch.operators.day_blocks import explode_blocks
from tillwatch.operators.ordered import top_k
from tillwatch.operators.subtotals import ALL, ensure_grand_total
from tillwatch.plans.core.sales import filter_positive_sales, build_store_blocks
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources.tables import Tables

PERCENTILES = (10, 25, 50, 75, 90, 99)
# A quantile's relative rank error is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000

# A store is dominant if it has at least 1 / DOMINANT_SHARE_DENOMINATOR of a month's orders.
DOMINANT_SHARE_DENOMINATOR = 200


def estimate_daily_total_quantiles(sales: DataFrame, settings: Settings) -> DataFrame:
    """Return exact store-day and low-day counts and estimated percentiles, by month and 'all'."""
    percentiles = F.percentile_approx(
        "trx", [p / 100 for p in PERCENTILES], RANK_ACCURACY
    )
    monthly_stats = (
        explode_blocks(build_store_blocks(sales), "trx_date", "trx")
        .withColumn("month", F.trunc("trx_date", "month"))
        .rollup("month")
        .agg(
            F.count("*").alias("store_days"),
            F.count_if(~is_good_day(F.col("trx"), settings)).alias("low_days"),
            percentiles.alias("percentiles"),
        )
        .select(
            F.coalesce(month_label("month"), F.lit(ALL)).alias("trx_month"),
            "store_days",
            "low_days",
            *(
                F.col("percentiles")[index].alias(f"p{p}")
                for index, p in enumerate(PERCENTILES)
            ),
        )
    )
    return ensure_grand_total(
        monthly_stats, ["trx_month"], counts=["store_days", "low_days"]
    )


def find_dominant_stores(sales: DataFrame) -> DataFrame:
    """Return the stores with at least 0.5% of a month's orders.

    ``estimated_trx`` has a tolerance of 0.1% of the monthly total but is computed exactly. Spark
    has no weighted heavy-hitter sketch, and summing per store in the JVM is cheaper than updating
    a sketch in Python.
    """
    volumes = (
        filter_positive_sales(sales)
        .groupBy(F.trunc("trx_date", "month").alias("month"), "store_id")
        .agg(F.sum("trx_count").alias("trx"))
        .groupingSets([["month", "store_id"], ["month"]], "month", "store_id")
        .agg(F.sum("trx").alias("estimated_trx"))
    )
    # At most DOMINANT_SHARE_DENOMINATOR stores can qualify; keep one more row for the month total.
    top_volumes = top_k(
        volumes,
        ["month"],
        [F.desc("estimated_trx")],
        DOMINANT_SHARE_DENOMINATOR + 1,
        "place",
    )
    month_trx = F.max("estimated_trx").over(Window.partitionBy("month"))
    is_dominant = F.col("estimated_trx") >= ceil_div(
        F.col("month_trx"), DOMINANT_SHARE_DENOMINATOR
    )
    return (
        top_volumes.withColumn("month_trx", month_trx)
        .filter(F.col("store_id").isNotNull() & is_dominant)
        .select(
            month_label("month").alias("trx_month"),
            "store_id",
            "estimated_trx",
            "month_trx",
        )
    )


def approx_daily_sales_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate daily store sales quantiles per month, to compare with the low-sales threshold."""
    return estimate_daily_total_quantiles(Tables(spark, data_dir).sales, settings)


def approx_dominant_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stores large enough to skew a month's platform averages."""
    return find_dominant_stores(Tables(spark, data_dir).sales)
