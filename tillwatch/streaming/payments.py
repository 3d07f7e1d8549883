"""Tables maintained from the payment stream: acquired merchants and sales after each payment."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.arrays import explode_range
from tillwatch.functions.dates import month_label
from tillwatch.operators.day_blocks import block_number, expand_blocks
from tillwatch.operators.joins import skew_join, prefilter_by_keys
from tillwatch.plans.core.payments import filter_valid_payments, earliest_payment
from tillwatch.plans.core.sales import filter_positive_sales
from tillwatch.sources.ledger import PartitionedLog
from tillwatch.sources.versioned import UpsertTable
from tillwatch.sources.workspace import cached
from tillwatch.streaming.job import StreamJob
from tillwatch.streaming.replay import run_replay

USAGE_WINDOW_DAYS = 14


class NewMerchants(StreamJob):
    """Tracks each store's first payment and renewal count.

    Invoices are deduplicated no matter how far apart the duplicates arrive. A late-arriving payment
    with an earlier date replaces the stored first payment.
    """

    feeds = ("payments",)
    output_mode = "update"

    @cached_property
    def _merchants(self) -> UpsertTable:
        schema = (
            "store_id bigint, url_id string, invoice_no string, paid_on date, data_channel string, "
            "cohort string, renewals bigint"
        )
        return UpsertTable(self.spark, f"{self.folder}/merchants", schema, ["store_id"])

    def plan(self, payments: DataFrame) -> DataFrame:
        return (
            filter_valid_payments(payments)
            .select("invoice_no", "store_id", "paid_on", "data_channel")
            .dropDuplicates(["invoice_no"])
            .groupBy("store_id")
            .agg(
                earliest_payment(["data_channel"]).alias("first"),
                (F.count("*") - 1).alias("renewals"),
            )
            .select(
                "store_id",
                "first.*",
                month_label("first.paid_on").alias("cohort"),
                "renewals",
            )
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._merchants.upsert(
            batch_df.join(self.tables.stores, "store_id", "left"), batch_id
        )

    def read(self) -> DataFrame:
        return self._merchants.read()


def compute_usage_after_payment(
    invoices: DataFrame, daily_sales: DataFrame
) -> DataFrame:
    """Add the store's first sale date, selling days and orders in each invoice's first two weeks.

    ``daily_sales`` may contain several partial sums per store and day. Invoices are deduplicated by
    store and payment date, then joined by day block to avoid matching all of a large chain's sales.
    """
    keys = ["store_id", "paid_on"]
    join_keys = ["store_id", "block_no"]
    window_end = F.date_add("paid_on", USAGE_WINDOW_DAYS - 1)
    usage_blocks = explode_range(block_number("paid_on"), block_number(window_end))
    invoice_blocks = (
        invoices.select(keys).distinct().withColumn("block_no", usage_blocks)
    )
    sales = daily_sales.withColumn("block_no", block_number("trx_date"))
    # Force a sort-merge join: Spark underestimates the exploded size and would broadcast it.
    usage = (
        invoice_blocks.hint("merge")
        .join(prefilter_by_keys(sales, invoice_blocks, join_keys), join_keys)
        .filter(F.col("trx_date").between(F.col("paid_on"), window_end))
        .groupBy(*keys)
        .agg(
            F.min("trx_date").alias("first_sale_on"),
            F.size(F.collect_set("trx_date")).alias("selling_days"),
            F.sum("trx").alias("trx"),
        )
    )
    return skew_join(invoices, usage, keys).na.fill(0, ["selling_days", "trx"])


def _sum_by_invoice_day(rows: DataFrame) -> DataFrame:
    return rows.groupBy("invoice_no", "store_id", "day").agg(F.sum("trx").alias("trx"))


class SalesAfterPayment(StreamJob):
    """Tracks sales after each paid invoice, regardless of which stream's rows arrive first.

    A stream-stream join without a watermark would keep every sales row in state, with a large
    chain's rows skewed into one task. Instead, each batch is aggregated by store and day into a
    log, and only new or affected invoices are recomputed, using the weeks around the batch's dates.
    """

    feeds = ("payments", "sales_daily")

    @cached_property
    def _ledger(self) -> PartitionedLog:
        """Log of each batch's distinct invoices and store-day order totals (null ``invoice_no``)."""
        schema = "invoice_no string, store_id bigint, day date, trx bigint"
        return PartitionedLog(
            self.spark,
            f"{self.folder}/ledger",
            schema,
            block_number("day"),
            _sum_by_invoice_day,
        )

    @cached_property
    def _usage(self) -> UpsertTable:
        schema = (
            "invoice_no string, store_id bigint, paid_on date, first_sale_on date, "
            "selling_days bigint, trx bigint"
        )
        return UpsertTable(self.spark, f"{self.folder}/usage", schema, ["invoice_no"])

    def plan(self, payments: DataFrame, sales: DataFrame) -> DataFrame:
        payment_events = filter_valid_payments(payments).select(
            "invoice_no", "store_id", F.col("paid_on").alias("day")
        )
        sale_events = filter_positive_sales(sales).select(
            "store_id", F.col("trx_date").alias("day"), "trx_count"
        )
        return payment_events.unionByName(sale_events, allowMissingColumns=True)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = _sum_by_invoice_day(
            batch_df.withColumnRenamed("trx_count", "trx")
        )
        appended_rows, blocks = self._ledger.add(batch_totals, batch_id)
        payment_blocks = expand_blocks(
            blocks, days_before=USAGE_WINDOW_DAYS - 1, days_after=0
        )
        usage_blocks = expand_blocks(
            payment_blocks, days_before=0, days_after=USAGE_WINDOW_DAYS - 1
        )
        is_sale = F.col("invoice_no").isNull()
        columns = ["invoice_no", "store_id", "paid_on"]

        affected_ranges = (
            appended_rows.filter(is_sale)
            .groupBy("store_id")
            .agg(
                F.date_sub(F.min("day"), USAGE_WINDOW_DAYS - 1).alias("since"),
                F.max("day").alias("until"),
            )
        )
        stored_invoices = (
            self._ledger.read(payment_blocks)
            .filter(~is_sale)
            .withColumnRenamed("day", "paid_on")
        )
        stale_invoices = skew_join(
            stored_invoices.select(columns), affected_ranges, "store_id", "inner"
        ).filter(F.col("paid_on").between(F.col("since"), F.col("until")))
        new_invoices = appended_rows.filter(~is_sale).withColumnRenamed(
            "day", "paid_on"
        )
        daily_sales = (
            self._ledger.read(usage_blocks)
            .filter(is_sale)
            .withColumnRenamed("day", "trx_date")
        )
        with cached(
            new_invoices.select(columns)
            .union(stale_invoices.select(columns))
            .distinct()
        ) as invoices:
            self._usage.upsert(
                compute_usage_after_payment(invoices, daily_sales), batch_id
            )

    def read(self) -> DataFrame:
        return self._usage.read()


def stream_new_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the payment stream and return the acquired merchants."""
    return run_replay(NewMerchants, spark, data_dir)


def stream_sales_after_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales in each invoice's first two weeks, to identify paid but unused subscriptions."""
    return run_replay(SalesAfterPayment, spark, data_dir)
