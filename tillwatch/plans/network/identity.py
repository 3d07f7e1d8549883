"""Identity resolution: group a customer's stores so they do not count as separate acquisitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.graphs import connected_components
from tillwatch.operators.joins import skew_join
from tillwatch.operators.sizing import materialize_if_needed
from tillwatch.sources.tables import Tables

# Placeholders entered for a missing name or account. These are excluded from matching.
PLACEHOLDERS = ["", "-"]


def build_shared_identifier_edges(
    stores: DataFrame, roster: DataFrame, payments: DataFrame
) -> DataFrame:
    """Build edges between stores that share a name or a billing account.

    Each store links only to the minimum store id for that identifier, so a reseller account with
    a million stores produces a million edges rather than one per pair.
    """

    def select_identifiers(df: DataFrame, kind: str, column: str) -> DataFrame:
        return df.select(
            "store_id", F.lit(kind).alias("kind"), F.col(column).alias("value")
        )

    store_identifiers = (
        select_identifiers(stores, "name", "url_id")
        .unionByName(select_identifiers(roster, "name", "url_id"))
        .unionByName(select_identifiers(payments, "account", "billing_no"))
        .filter(F.col("store_id").isNotNull() & ~F.col("value").isin(PLACEHOLDERS))
    )
    shared_identifiers = (
        store_identifiers.groupBy("kind", "value")
        .agg(
            F.min("store_id").alias("first_holder"),
            F.max("store_id").alias("last_holder"),
        )
        .filter(F.col("first_holder") < F.col("last_holder"))
    )
    return skew_join(
        store_identifiers, shared_identifiers, ["kind", "value"], "inner"
    ).select("store_id", "first_holder")


def resolve_customer_groups(
    stores: DataFrame, roster: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return each known store with its group's id (minimum store id), size and first payment date."""
    components = connected_components(
        build_shared_identifier_edges(stores, roster, payments)
    )
    members = (
        payments.select("store_id", "paid_on")
        .unionByName(stores.select("store_id"), allowMissingColumns=True)
        .unionByName(roster.select("store_id"), allowMissingColumns=True)
        .filter(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(F.min("paid_on").alias("paid_on"))
        .join(components.withColumnRenamed("node", "store_id"), "store_id", "left")
        .select(
            "store_id", F.coalesce("component", "store_id").alias("group_id"), "paid_on"
        )
    )
    members = materialize_if_needed(members, "group-members")
    group_stats = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.min("paid_on").alias("group_first_paid_on")
    )
    return skew_join(members.drop("paid_on"), group_stats, "group_id").select(
        "store_id", *group_stats.columns
    )


def merchant_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stores into customers by shared name or billing account."""
    tables = Tables(spark, data_dir)
    return resolve_customer_groups(tables.stores, tables.roster, tables.payments)
