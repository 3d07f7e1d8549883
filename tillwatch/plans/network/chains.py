"""Resolve branches to their head store and roll up sales by chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.numbers import zero_fill
from tillwatch.operators.graphs import find_tree_roots
from tillwatch.operators.joins import skew_join
from tillwatch.operators.sizing import materialize_if_needed
from tillwatch.plans.core.sales import compute_store_totals
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources.tables import Tables


def roll_up_chains(
    stores: DataFrame, sales: DataFrame, settings: Settings
) -> DataFrame:
    """Return each store's head store, depth, and store and chain order totals for the window.

    Stores in a cycle of parent links, and their descendants, get a null head and chain metrics.
    """
    parent_edges = stores.select(
        F.col("store_id").alias("node"), F.col("parent_store_id").alias("parent")
    )
    roots = find_tree_roots(parent_edges).toDF("store_id", "head_store_id", "depth")
    branches = (
        stores.join(roots, "store_id", "left")
        .join(compute_store_totals(sales, settings.window), "store_id", "left")
        .select(
            "store_id",
            "head_store_id",
            F.col("depth").cast("int").alias("depth"),
            zero_fill("trx").alias("own_trx"),
        )
    )
    branches = materialize_if_needed(branches, "branches")
    chain_totals = branches.groupBy("head_store_id").agg(
        F.count("*").alias("chain_stores"), F.sum("own_trx").alias("chain_trx")
    )
    with_chain_totals = skew_join(branches, chain_totals, "head_store_id")
    return with_chain_totals.select(*branches.columns, "chain_stores", "chain_trx")


def chain_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each branch with its head store and its chain's total sales for the window."""
    tables = Tables(spark, data_dir)
    return roll_up_chains(tables.stores, tables.sales, settings)
