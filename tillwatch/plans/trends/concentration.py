"""Measure how concentrated monthly sales are among the largest stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.dates import month_label
from tillwatch.functions.numbers import clamp, truncating_div, ceil_div, zero_fill
from tillwatch.operators.ordered import with_running_aggregates, total
from tillwatch.plans.core.sales import filter_paid_sales
from tillwatch.sources.tables import Tables


def concentration_by_month(sales: DataFrame) -> DataFrame:
    """Compute each month's top 1% share, store count covering 80% of orders, and Gini coefficient.

    Stores with equal totals are grouped into tiers and the metrics are aggregated over the tiers,
    which avoids sorting all of a month's stores in a single task.
    """
    tiers = (
        filter_paid_sales(sales)
        .groupBy(F.trunc("trx_date", "month").alias("month"), "store_id")
        .agg(F.sum("trx_count").alias("each"))
        .filter(F.col("each") > 0)
        .groupBy("month", "each")
        .agg(F.count("*").alias("stores"), F.sum("each").alias("orders"))
    )
    ranked = with_running_aggregates(
        tiers,
        group=["month"],
        order=["each"],
        preceding={"stores_below": total("stores"), "orders_below": total("orders")},
        overall={"store_count": total("stores"), "trx": total("orders")},
    )
    n = F.col("store_count")
    trx = F.col("trx")
    trx_per_store = F.col("each")
    tier_size = F.col("stores")
    stores_below = zero_fill("stores_below")
    stores_above = n - stores_below - tier_size
    orders_above = trx - zero_fill("orders_below") - F.col("orders")
    target_orders = trx - truncating_div(trx, 5)
    top_percent_stores = clamp(ceil_div(n, 100) - stores_above, 0, tier_size)
    stores_for_80 = clamp(
        ceil_div(target_orders - orders_above, trx_per_store), 0, tier_size
    )
    gini_term = F.col("orders").cast("double") * (stores_below - stores_above)
    return (
        ranked.groupBy("month", n, trx)
        .agg(
            (F.sum(top_percent_stores * trx_per_store) / trx).alias(
                "top_percent_share"
            ),
            F.sum(stores_for_80).alias("stores_for_80"),
            (F.sum(gini_term) / n / trx).alias("gini"),
        )
        .withColumn("month", month_label("month"))
        .withColumnRenamed("month", "trx_month")
    )


def sales_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly metrics of sales concentration across stores."""
    return concentration_by_month(Tables(spark, data_dir).sales)
