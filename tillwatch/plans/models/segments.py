"""Cluster stores by weekday sales pattern, since regular closing days understate performance."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.numbers import sum_where
from tillwatch.plans.core.sales import selling_days
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources.sinks import write_snapshot
from tillwatch.sources.tables import Tables
from tillwatch.sources.workspace import cached, make_unique_path

SHARE_COLUMNS = [
    f"share_{day}" for day in ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
]
MIN_SELLING_DAYS = 28
FINE_CLUSTERS_PER_SEGMENT = 8
REFINEMENT_ITERATIONS = 4


def compute_weekday_shares(sales: DataFrame, settings: Settings) -> DataFrame:
    """Compute each weekday's share of orders for stores with enough selling days."""
    trx = F.col("trx").cast("double")
    weekday = F.weekday("trx_date")
    shares = [
        (sum_where(weekday == day, trx) / F.sum(trx)).alias(name)
        for day, name in enumerate(SHARE_COLUMNS)
    ]
    return (
        selling_days(sales, settings.history)
        .groupBy("store_id")
        .agg(*shares, F.count("*").alias("days"))
        .filter(F.col("days") >= MIN_SELLING_DAYS)
        .drop("days")
    )


def fit_centroids(shares: DataFrame, num_segments: int) -> list[tuple[float, ...]]:
    """Cluster the weekday shares and return at most ``num_segments`` centroids, sorted.

    With a small k, k-means often converges with two centroids in one natural cluster. To avoid
    this, fit many fine-grained clusters and merge them, lowest-cost pair first. Initialising from
    the stores with the lowest hashes and summing exactly makes the result independent of
    partitioning and row order.
    """
    hash_ordered = shares.orderBy(F.xxhash64("store_id"), "store_id").select(
        SHARE_COLUMNS
    )
    clusters = [
        (1, np.array(row))
        for row in hash_ordered.take(FINE_CLUSTERS_PER_SEGMENT * num_segments)
    ]
    if not clusters:
        return [(1 / len(SHARE_COLUMNS),) * len(SHARE_COLUMNS)]
    for _ in range(REFINEMENT_ITERATIONS):
        clusters = _update_centroids(shares, [centroid for _, centroid in clusters])
    while len(clusters) > num_segments:
        clusters = _merge_closest_clusters(clusters)
    return sorted(tuple(centroid.round(9).tolist()) for _, centroid in clusters)


def _update_centroids(
    shares: DataFrame, centroids: Sequence[np.ndarray]
) -> list[tuple[int, np.ndarray]]:
    """Run one k-means iteration and return the size and centroid of each non-empty cluster."""
    means = [F.avg(F.col(name).cast("decimal(13, 12)")) for name in SHARE_COLUMNS]
    cluster_stats = shares.groupBy(nearest_centroid(centroids).alias("centre")).agg(
        F.count("*"), *means
    )
    return [
        (size, np.array(mean, float))
        for _, size, *mean in sorted(cluster_stats.collect())
    ]


def _merge_closest_clusters(
    clusters: list[tuple[int, np.ndarray]],
) -> list[tuple[int, np.ndarray]]:
    """Merge the pair that least increases the within-cluster sum of squares (Ward's criterion)."""

    def merge_cost(pair: tuple[int, int]) -> float:
        (m, a), (n, b) = (clusters[index] for index in pair)
        return m * n / (m + n) * float(((a - b) ** 2).sum())

    closest_pair = min(combinations(range(len(clusters)), 2), key=merge_cost)
    (m, a), (n, b) = (clusters[index] for index in closest_pair)
    unmerged = [
        cluster for index, cluster in enumerate(clusters) if index not in closest_pair
    ]
    return [*unmerged, (m + n, (m * a + n * b) / (m + n))]


def nearest_centroid(centroids: Iterable[Sequence[float]]) -> Column:
    def squared_distance(centroid: Sequence[float]) -> Column:
        diffs = (
            f"({name} - {float(mean)}D)"
            for name, mean in zip(SHARE_COLUMNS, centroid, strict=True)
        )
        return F.expr(" + ".join(f"{diff} * {diff}" for diff in diffs))

    distances = F.array(*map(squared_distance, centroids))
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def segment_stores(
    sales: DataFrame, output_dir: str, settings: Settings, num_segments: int = 4
) -> DataFrame:
    """Write segment assignments and profiles (size and mean shares), and return the assignments."""
    with cached(compute_weekday_shares(sales, settings)) as shares:
        segmented = shares.withColumn(
            "segment", nearest_centroid(fit_centroids(shares, num_segments))
        )
        assignments = write_snapshot(segmented, f"{output_dir}/store_segments")
    means = [F.avg(name).alias(name) for name in SHARE_COLUMNS]
    profiles = assignments.groupBy("segment").agg(F.count("*").alias("stores"), *means)
    write_snapshot(profiles, f"{output_dir}/segments")
    return assignments


def weekday_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each store's weekday shares and its segment, one of four weekly sales patterns."""
    return segment_stores(
        Tables(spark, data_dir).sales,
        make_unique_path(spark, "weekday-segments"),
        settings,
    )
