"""Reconcile the roster against the store register and billing data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.labels import first_match
from tillwatch.functions.numbers import zero_fill
from tillwatch.functions.text import canonical_spelling, fold_name
from tillwatch.operators.fuzzy import find_closest_names
from tillwatch.operators.joins import skew_join
from tillwatch.operators.sizing import materialize_if_needed
from tillwatch.plans.core.payments import get_store_starts
from tillwatch.plans.core.roster import merchants
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources.tables import Tables


def reconcile_with_register(roster: DataFrame, stores: DataFrame) -> DataFrame:
    """Classify each ``(url_id, store_id)`` pair on the roster against the store register.

    Any ``verdict`` other than 'match' means the store's sales are not attributed to that merchant.
    """
    roster_pairs = (
        roster.filter(F.col("url_id").isNotNull())
        .groupBy("url_id", "store_id")
        .agg(F.count("*").alias("entries"))
    )
    url_lookup = stores.select(
        "url_id", F.lit(True).alias("name_is_registered")
    ).distinct()
    id_lookup = stores.select(
        "store_id",
        F.col("url_id").alias("registered_url"),
        F.lit(True).alias("id_is_registered"),
    )
    roster_url = F.col("url_id")
    registered_url = F.col("registered_url")
    verdict = first_match(
        {
            "no_store_id": F.col("store_id").isNull(),
            "unknown_store": F.col("id_is_registered").isNull(),
            "no_registered_url": registered_url.isNull(),
            "match": roster_url == registered_url,
            "spelling": canonical_spelling(roster_url)
            == canonical_spelling(registered_url),
            "other_store": F.col("name_is_registered"),
        },
        otherwise="different",
    )
    joined = skew_join(
        skew_join(roster_pairs, url_lookup, "url_id"), id_lookup, "store_id"
    )
    return joined.select(
        "url_id", "store_id", "entries", registered_url, verdict.alias("verdict")
    )


def reconcile_with_billing(
    roster: DataFrame, payments: DataFrame, settings: Settings
) -> DataFrame:
    """Check each store's roster entries against its first payment month.

    Covers stores that are on the roster or first paid in a month that the roster tracks.
    """
    cohort_counts = (
        roster.filter(F.col("store_id").isNotNull())
        .groupBy("store_id", F.col("payment_date").alias("cohort"))
        .agg(F.count("*").alias("agreeing_entries"))
    )
    entry_counts = cohort_counts.groupBy("store_id").agg(
        F.sum("agreeing_entries").alias("entries")
    )
    verdict = first_match(
        {
            "missing_from_roster": F.col("entries").isNull(),
            "never_paid": F.col("start").isNull(),
            "ok": F.col("agreeing_entries") == F.col("entries"),
            "extra_entries": F.col("agreeing_entries").isNotNull(),
        },
        otherwise="wrong_cohort",
    )
    return (
        get_store_starts(payments)
        .join(cohort_counts, ["store_id", "cohort"], "left")
        .join(entry_counts, "store_id", "full")
        .filter(F.col("entries").isNotNull() | settings.history_months.holds("start"))
        .select(
            "store_id",
            F.col("cohort").alias("first_month"),
            zero_fill("entries").alias("entries"),
            zero_fill("agreeing_entries").alias("agreeing_entries"),
            verdict.alias("verdict"),
        )
    )


def suggest_stores(roster: DataFrame, stores: DataFrame) -> DataFrame:
    """Fuzzy-match each roster name listed without a store id to the closest registered store.

    The maximum edit distance is 2, ignoring leading and trailing spaces and ASCII case. Ties are
    broken by the smallest store id, and ``tied_stores`` counts the equally close stores.
    """
    unmatched = merchants(roster.filter(F.col("store_id").isNull()))
    unmatched = unmatched.withColumn("name", fold_name("url_id"))
    # Deduplicate stores by normalized name, keeping the smallest store id.
    candidates = (
        stores.filter(F.col("url_id").isNotNull())
        .groupBy(fold_name("url_id").alias("name"))
        .agg(
            F.min("store_id").alias("target_id"),
            F.min_by("url_id", "store_id").alias("registered_url"),
            F.count("*").alias("stores"),
        )
    )
    candidates = materialize_if_needed(candidates, "store-names")
    best_match = F.min(
        F.struct("distance", "store_id", "registered_url", "tied_stores")
    )
    suggestions = (
        find_closest_names(unmatched.select("name").distinct(), candidates)
        .groupBy("name", "distance")
        .agg(
            F.min("target_id").alias("store_id"),
            F.min_by("registered_url", "target_id").alias("registered_url"),
            F.sum("stores").alias("tied_stores"),
        )
        .groupBy("name")
        .agg(best_match.alias("best"))
    )
    return skew_join(unmatched, suggestions, "name").select(
        "url_id",
        "best.store_id",
        "best.registered_url",
        "best.distance",
        zero_fill("best.tied_stores").alias("tied_stores"),
    )


def roster_store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the roster's ``url_id`` and ``store_id`` against the store register."""
    tables = Tables(spark, data_dir)
    return reconcile_with_register(tables.roster, tables.stores)


def roster_payment_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag merchants missing from the roster, stores that never paid, and wrong-cohort entries."""
    tables = Tables(spark, data_dir)
    return reconcile_with_billing(tables.roster, tables.payments, settings)


def missing_store_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely store for each roster merchant without a store id."""
    tables = Tables(spark, data_dir)
    return suggest_stores(tables.roster, tables.stores)
