"""Store lifecycle after the first payment: time to first sale, ramp-up and survival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions.arrays import explode_range
from tillwatch.functions.dates import month_label
from tillwatch.functions.numbers import (
    sum_columns,
    truncating_div,
    ceil_div,
    sum_where,
    zero_fill,
)
from tillwatch.operators.ordered import build_histogram, median, value_at
from tillwatch.operators.subtotals import ALL, ensure_grand_total
from tillwatch.plans.core.payments import get_store_starts
from tillwatch.plans.core.sales import selling_days, with_series_since_start
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources.tables import Tables

# A store with no sales for this many days is considered churned.
CHURN_AFTER_DAYS = 28


def get_store_lifetimes(
    payments: DataFrame, sales: DataFrame, settings: Settings
) -> DataFrame:
    """Return stores that started within the history, with first and last sale dates since then."""
    sale_date_since_start = F.when(
        F.col("trx_date") >= F.col("start"), F.col("trx_date")
    )
    return (
        get_store_starts(payments)
        .filter(settings.history.holds("start"))
        .join(selling_days(sales, settings.history), "store_id", "left")
        .groupBy("store_id", "start")
        .agg(
            F.min(sale_date_since_start).alias("first_sale_on"),
            F.max(sale_date_since_start).alias("last_sale_on"),
        )
        .withColumn("cohort", month_label("start"))
    )


def compute_time_to_first_sale(
    payments: DataFrame, sales: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the mean and exact percentiles of days from first payment to first sale.

    The result has one row per cohort and an 'all' row for the grand total.
    """
    days_to_sale = F.col("wait")
    # A cohort has at most one row per day count, so the date range bounds the window partitions.
    histogram = (
        get_store_lifetimes(payments, sales, settings)
        .select(
            F.explode(F.array("cohort", F.lit(ALL))).alias("cohort"),
            F.datediff("first_sale_on", "start").alias("wait"),
        )
        .groupBy("cohort", days_to_sale)
        .agg(F.count("*").alias("stores"), F.count(days_to_sale).alias("sold"))
    )
    running_window = Window.partitionBy("cohort").orderBy(days_to_sale)
    unbounded_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = histogram.withColumns(
        {
            "below": F.sum("sold").over(running_window) - F.col("sold"),
            "n": F.sum("sold").over(unbounded_window),
        }
    )
    cohort_stats = ranked.groupBy("cohort").agg(
        F.sum("stores").alias("store_count"),
        F.sum("sold").alias("sold_stores"),
        F.try_divide(F.sum(days_to_sale * F.col("sold")), F.sum("sold")).alias(
            "mean_days"
        ),
        value_at("wait", ceil_div(F.col("n"), 2)).alias("median_days"),
        value_at("wait", ceil_div(9 * F.col("n"), 10)).alias("p90_days"),
    )
    return ensure_grand_total(
        cohort_stats, ["cohort"], counts=["store_count", "sold_stores"]
    )


def compute_weekly_ramp(
    payments: DataFrame, sales: DataFrame, settings: Settings
) -> DataFrame:
    """Aggregate orders by cohort and completed week since each store's first payment.

    Stores with no sales are included with zero orders.
    """
    weeks_completed = truncating_div(
        F.datediff(F.lit(settings.run_date), "start") + 1, 7
    )
    store_starts = get_store_starts(payments).filter(
        (F.col("start") >= settings.history_start) & (weeks_completed > 0)
    )
    week_total = sum_columns(
        F.get("series", 7 * F.col("week_no") + day) for day in range(7)
    )
    weekly_sales = (
        with_series_since_start(
            store_starts, sales, settings.history, len(settings.history)
        )
        .withColumn("week_no", explode_range(0, weeks_completed.cast("int") - 1))
        .withColumn("trx", zero_fill(week_total))
    )
    trx = F.col("trx")
    store_count = F.sum("frequency")
    return (
        build_histogram(weekly_sales, ["cohort", "week_no"], "trx")
        .groupBy("cohort", "week_no")
        .agg(
            store_count.alias("store_count"),
            (F.sum(trx.cast("double") * F.col("frequency")) / store_count).alias(
                "mean_trx"
            ),
            median("trx").alias("median_trx"),
            (sum_where(trx > 0, "frequency") / store_count).alias("selling_share"),
        )
    )


def compute_survival_curves(
    payments: DataFrame, sales: DataFrame, settings: Settings
) -> DataFrame:
    """Compute each cohort's Kaplan-Meier curve of days between a store's first and last sale.

    A store with a sale in the last ``CHURN_AFTER_DAYS`` days has not churned and is right-censored.
    """
    is_churned = (
        F.datediff(F.lit(settings.run_date), "last_sale_on") >= CHURN_AFTER_DAYS
    )
    lifetime_counts = (
        get_store_lifetimes(payments, sales, settings)
        .filter(F.col("first_sale_on").isNotNull())
        .groupBy(
            "cohort", F.datediff("last_sale_on", "first_sale_on").alias("lifetime_days")
        )
        .agg(
            F.count_if(is_churned).alias("stopped"),
            F.count_if(~is_churned).alias("censored"),
        )
    )
    cohort_window = Window.partitionBy("cohort")
    at_risk = F.sum(F.col("stopped") + F.col("censored")).over(
        cohort_window.orderBy(F.desc("lifetime_days"))
    )
    survival_probability = F.product(1 - F.col("stopped") / F.col("at_risk"))
    return lifetime_counts.select(
        "cohort", "lifetime_days", at_risk.alias("at_risk"), "stopped", "censored"
    ).withColumn(
        "survival", survival_probability.over(cohort_window.orderBy("lifetime_days"))
    )


def time_to_first_sale(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the time from first payment to first sale for new stores, per cohort and overall."""
    tables = Tables(spark, data_dir)
    return compute_time_to_first_sale(tables.payments, tables.sales, settings)


def cohort_ramp_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each cohort's sales ramp-up by week since each store's first payment."""
    tables = Tables(spark, data_dir)
    return compute_weekly_ramp(tables.payments, tables.sales, settings)


def cohort_survival(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each cohort's survival curve, treating stores that have not churned as censored."""
    tables = Tables(spark, data_dir)
    return compute_survival_curves(tables.payments, tables.sales, settings)
