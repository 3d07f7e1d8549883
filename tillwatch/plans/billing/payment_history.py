"""Payment classification based on each store's payment history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.dates import month_label
from tillwatch.functions.labels import first_match
from tillwatch.functions.numbers import zero_fill
from tillwatch.operators.ordered import highest, lowest, with_running_aggregates, total
from tillwatch.plans.core.payments import GRACE_DAYS, filter_valid_payments
from tillwatch.sources.tables import Tables


def label_payments(payments: DataFrame) -> DataFrame:
    """Label each invoice as 'new' (a store's first), 'comeback' (after a lapse) or 'renewal'.

    ``covered_until`` is the latest expiry date among the store's earlier payments. A payment made
    more than ``GRACE_DAYS`` after that date is a comeback.
    """
    invoices = filter_valid_payments(payments).select(
        "invoice_no", "store_id", "paid_on", "expire_date"
    )
    history = with_running_aggregates(
        invoices.distinct(),
        group=["store_id"],
        order=["paid_on", "invoice_no"],
        preceding={
            "earlier_payments": total(F.lit(1)),
            "first_paid_on": lowest("paid_on"),
            "previous_paid_on": highest("paid_on"),
            "covered_until": highest("expire_date"),
        },
    )
    payment_kind = first_match(
        {
            "new": F.col("earlier_payments").isNull(),
            "comeback": F.datediff("paid_on", "covered_until") > GRACE_DAYS,
        },
        otherwise="renewal",
    )
    return history.select(
        "invoice_no",
        "store_id",
        "paid_on",
        (zero_fill("earlier_payments") + 1).cast("int").alias("payment_no"),
        month_label(F.coalesce("first_paid_on", "paid_on")).alias("cohort"),
        F.datediff("paid_on", "previous_paid_on").alias("days_since_previous"),
        "covered_until",
        payment_kind.alias("kind"),
    )


def new_and_renewal_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment labelled as new, renewal or comeback."""
    return label_payments(Tables(spark, data_dir).payments)
