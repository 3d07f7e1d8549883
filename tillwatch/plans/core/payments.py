"""First payments, subscription terms and expiries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.dates import month_label

# A payment up to this many days after expiry is a renewal; a later one is a reactivation (comeback).
GRACE_DAYS = 30


def filter_valid_payments(payments: DataFrame) -> DataFrame:
    """Return payments with a non-null store ID and payment date."""
    return payments.filter(F.col("store_id").isNotNull() & F.col("paid_on").isNotNull())


def earliest_payment(detail_cols: Sequence[str]) -> Column:
    """Aggregate to the earliest payment as a struct, breaking ties by lowest invoice number."""
    return F.min(F.struct("paid_on", "invoice_no", *detail_cols))


def get_first_payments(payments: DataFrame) -> DataFrame:
    """Return each store's first payment with all its columns."""
    detail_cols = [
        name
        for name in payments.columns
        if name not in ("store_id", "paid_on", "invoice_no")
    ]
    first_payments = (
        filter_valid_payments(payments)
        .groupBy("store_id")
        .agg(earliest_payment(detail_cols).alias("first"))
    )
    return first_payments.select("store_id", "first.*")


def get_store_starts(payments: DataFrame) -> DataFrame:
    """Return each paying store's first payment date (``start``) and its month (``cohort``)."""
    return (
        filter_valid_payments(payments)
        .groupBy("store_id")
        .agg(F.min("paid_on").alias("start"))
        .withColumn("cohort", month_label("start"))
    )


def terms(payments: DataFrame) -> DataFrame:
    """Return payments with a non-null store ID and a subscription term of at least one day."""
    is_valid_range = F.col("activated_date") <= F.col("expire_date")
    return payments.filter(F.col("store_id").isNotNull() & is_valid_range)


def expiries(payments: DataFrame) -> DataFrame:
    """Return (``store_id``, ``expire_date``, ``paid_on``, ``renewed``) for each distinct expiry.

    Only the latest expiry is kept per store and payment date, and ``paid_on`` is the earliest
    payment date with that expiry. An expiry counts as renewed if a payment with a later expiry was
    made by the end of its grace period.
    """
    per_expiry = (
        filter_valid_payments(payments)
        .filter(F.col("expire_date").isNotNull())
        .groupBy("store_id", "paid_on")
        .agg(F.max("expire_date").alias("expire_date"))
        .repartition("store_id")
        .groupBy("store_id", "expire_date")
        .agg(F.min("paid_on").alias("paid_on"))
    )
    later_expiries_window = (
        Window.partitionBy("store_id")
        .orderBy(F.desc("expire_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_renewed = (
        F.datediff(F.min("paid_on").over(later_expiries_window), "expire_date")
        <= GRACE_DAYS
    )
    return per_expiry.withColumn("renewed", F.coalesce(is_renewed, F.lit(False)))
