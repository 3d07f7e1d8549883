"""Monthly store retention and growth accounting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.arrays import explode_range
from tillwatch.functions.dates import month_label, months_since
from tillwatch.plans.core.payments import get_store_starts
from tillwatch.plans.core.sales import selling_days
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources.tables import Tables


def _collect_selling_months(sales_days: DataFrame, month_index: Column) -> DataFrame:
    """Collect the distinct month indices in which each store had sales into ``sold_in``."""
    return sales_days.groupBy("store_id").agg(
        F.collect_set(month_index).alias("sold_in")
    )


def _get_last_month_index(settings: Settings) -> int:
    start_date = settings.history_start
    end_date = settings.run_date
    return (end_date.year - start_date.year) * 12 + end_date.month - start_date.month


def retention_by_month(
    payments: DataFrame, sales: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the monthly share of each cohort's stores with sales, from its first month onward."""
    date_range = settings.history_months
    start_date = settings.history_start
    selling_months = _collect_selling_months(
        selling_days(sales, date_range), months_since("trx_date", start_date)
    )
    month_indices = F.sequence(
        months_since("start", start_date), F.lit(_get_last_month_index(settings))
    )
    return (
        get_store_starts(payments)
        .filter(date_range.holds("start"))
        .join(selling_months, "store_id", "left")
        .select(
            "cohort", "sold_in", F.posexplode(month_indices).alias("month_no", "month")
        )
        .groupBy("cohort", "month_no")
        .agg(
            F.count("*").alias("cohort_size"),
            F.count_if(F.array_contains("sold_in", F.col("month"))).alias(
                "selling_stores"
            ),
        )
        .withColumn("retention", F.col("selling_stores") / F.col("cohort_size"))
    )


def growth_by_month(sales: DataFrame, settings: Settings) -> DataFrame:
    """Count each month's selling stores (split into new, retained and returned) and lost stores."""
    start_date = settings.history_months.first
    sales_days = selling_days(
        sales.filter(F.col("trx_date") <= settings.history_months.last)
    )
    # Month -1 precedes the history. Clamp older months to -2, as only the presence of sales matters.
    selling_months = _collect_selling_months(
        sales_days, F.greatest(months_since("trx_date", start_date), F.lit(-2))
    )
    month = F.col("month")
    sold_this_month = F.array_contains("sold_in", month)
    sold_last_month = F.array_contains("sold_in", month - 1)
    is_new = F.array_min("sold_in") == month
    monthly_counts = (
        selling_months.withColumn(
            "month", explode_range(0, _get_last_month_index(settings))
        )
        .groupBy("month")
        .agg(
            F.count_if(sold_this_month).alias("selling_stores"),
            F.count_if(is_new).alias("new_stores"),
            F.count_if(sold_this_month & sold_last_month).alias("retained_stores"),
            F.count_if(sold_this_month & ~sold_last_month & ~is_new).alias(
                "returned_stores"
            ),
            F.count_if(sold_last_month & ~sold_this_month).alias("lost_stores"),
        )
    )
    all_months = sales.sparkSession.range(
        _get_last_month_index(settings) + 1, numPartitions=1
    ).toDF("month")
    trx_month = month_label(F.add_months(F.lit(start_date), month.cast("int")))
    return (
        all_months.join(monthly_counts, "month", "left")
        .na.fill(0)
        .select(trx_month.alias("trx_month"), *monthly_counts.drop("month").columns)
    )


def cohort_retention_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the retention matrix: the share of each cohort's stores with sales in each month."""
    tables = Tables(spark, data_dir)
    return retention_by_month(tables.payments, tables.sales, settings)


def monthly_growth_accounting(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Break down the monthly change in selling stores into new, retained, returned and lost."""
    return growth_by_month(Tables(spark, data_dir).sales, settings)
