"""Approximate nearest neighbours by Euclidean distance, with an auto-tuned probe count.

Items are assigned to the cells of an inverted file (IVF) index. The pivots are sampled from the
items, so a dense region gets many cells rather than one large one. Each query probes the cells of
its nearest pivots. The number of probes needed depends on the data, so a small audit sample is
searched exhaustively first, and all queries then use the fewest probes that met the accuracy target.
"""

import logging
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.arrays import explode_range
from tillwatch.operators.ordered import top_k
from tillwatch.sources.tables import create_empty_df
from tillwatch.sources.workspace import materialize

log = logging.getLogger(__name__)

# Caps the pivots sent to every task and the broadcast tables with one row per cell.
MAX_CELLS = 16_384
MIN_PROBES = 8
AUDIT_QUERIES = 256
# Approximate maximum number of items, and of queries, that one task compares at a time.
BLOCK_ROWS = 2_048

_MATCHES = "id bigint, probe_no int, peer_id bigint, distance double"


def nearest_neighbours(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    max_distance_ratio: float = 1.1,
    accuracy: float = 0.97,
) -> DataFrame:
    """Return (``id``, ``peer_no``, ``peer_id``, ``distance``) for ``k`` neighbours per query.

    If there are fewer than ``k`` items, all are returned. Both inputs must have a unique ``id`` and
    a ``vector``. Distances are exact. The fraction of neighbours within ``max_distance_ratio``
    times their query's true k-th distance is about ``accuracy`` or higher.
    """
    # Among items with identical vectors, only the k with the smallest IDs can be returned.
    items = materialize(top_k(items, ["vector"], ["id"], k, "copy_no"), "items")
    pivots = _sample_pivots(items.where(F.col("copy_no") == 1))
    if not len(pivots):
        matches = create_empty_df(queries.sparkSession, _MATCHES)
    else:
        assigned_cell = _nearest_cells(pivots, 1)[0].alias("cell")
        index = materialize(items.select("id", "vector", assigned_cell), "item-cells")
        num_probes = min(max(MIN_PROBES, k), len(pivots))
        if num_probes < len(pivots):
            audit_matches = _search_index(
                _sample_rows(queries, AUDIT_QUERIES), index, pivots, len(pivots), k
            )
            num_probes = min(
                max(
                    num_probes,
                    _tune_probe_count(audit_matches, k, max_distance_ratio, accuracy),
                ),
                len(pivots),
            )
        log.info("Searching %d of %d cells per query", num_probes, len(pivots))
        matches = _search_index(queries, index, pivots, num_probes, k)
    nearest = top_k(matches, ["id"], ["distance", "peer_id"], k, "peer_no")
    return nearest.select("id", "peer_no", "peer_id", "distance")


def _sample_rows(df: DataFrame, sample_size: int) -> DataFrame:
    """Return a deterministic pseudo-random sample of up to ``sample_size`` rows."""
    return df.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(sample_size)


def _sample_pivots(distinct_items: DataFrame) -> np.ndarray:
    num_cells = min(math.ceil(math.sqrt(distinct_items.count())), MAX_CELLS)
    return np.array(
        [row.vector for row in _sample_rows(distinct_items, num_cells).collect()]
    )


def _nearest_cells(pivots: np.ndarray, num_cells: int) -> Column:
    """Return the cell IDs of the pivots closest to ``vector``, nearest first."""
    half_squared_norms = (pivots**2).sum(axis=1) / 2
    chunk_size = 512

    @F.pandas_udf("array<int>")
    def rank_cells(vectors: pd.Series) -> pd.Series:
        ranked = []
        for start in range(0, len(vectors), chunk_size):
            chunk = np.stack(vectors.values[start : start + chunk_size])
            distance_scores = half_squared_norms - chunk @ pivots.T
            nearest = np.argpartition(distance_scores, num_cells - 1, axis=1)[
                :, :num_cells
            ]
            order = np.argsort(
                np.take_along_axis(distance_scores, nearest, axis=1), axis=1
            )
            ranked.extend(np.take_along_axis(nearest, order, axis=1).astype(np.int32))
        return pd.Series(ranked, dtype=object)

    return rank_cells("vector")


def _search_index(
    queries: DataFrame, index: DataFrame, pivots: np.ndarray, num_probes: int, k: int
) -> DataFrame:
    """Return the ``k`` nearest items from every block that each query probes.

    Cells with many items or queries are split into blocks on either side, so no task holds more
    than about ``BLOCK_ROWS`` of each at a time.
    """
    query_cells = queries.select(
        "id", "vector", _nearest_cells(pivots, num_probes).alias("cells")
    )
    probes = materialize(query_cells, "query-cells").select(
        "id", "vector", F.posexplode("cells").alias("probe_no", "cell")
    )
    num_blocks = F.ceil(F.count("*") / BLOCK_ROWS)
    block_counts = (
        index.groupBy("cell")
        .agg(num_blocks.alias("item_blocks"))
        .join(probes.groupBy("cell").agg(num_blocks.alias("query_blocks")), "cell")
    )

    def assign_blocks(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            df.join(F.broadcast(block_counts), "cell")
            .withColumn(f"{side}_block", F.pmod(F.xxhash64("id"), f"{side}_blocks"))
            .withColumn(
                f"{other_side}_block",
                explode_range(0, F.col(f"{other_side}_blocks") - 1),
            )
        )

    def search_block(query_block: pa.Table, item_block: pa.Table) -> pa.Table:
        item_block = item_block.sort_by("id")
        query_vectors, item_vectors = (
            block["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, vector_dim)
            for block in (query_block, item_block)
        )
        num_neighbours = min(k, len(item_vectors))
        distance_scores = (item_vectors**2).sum(
            axis=1
        ) / 2 - query_vectors @ item_vectors.T
        item_idx = np.argpartition(distance_scores, num_neighbours - 1, axis=1)[
            :, :num_neighbours
        ].ravel()
        query_idx = np.repeat(np.arange(len(query_vectors)), num_neighbours)
        return (
            query_block.select(["id", "probe_no"])
            .take(query_idx)
            .append_column("peer_id", item_block["id"].take(item_idx))
            .append_column(
                "distance",
                pa.array(
                    np.linalg.norm(
                        query_vectors[query_idx] - item_vectors[item_idx], axis=1
                    )
                ),
            )
        )

    vector_dim = pivots.shape[1]
    keys = ["cell", "query_block", "item_block"]
    query_blocks = assign_blocks(probes, "query", "item").select(
        *keys, "id", "probe_no", "vector"
    )
    item_blocks = assign_blocks(index, "item", "query").select(*keys, "id", "vector")
    return (
        query_blocks.groupBy(*keys)
        .cogroup(item_blocks.groupBy(*keys))
        .applyInArrow(search_block, _MATCHES)
    )


def _tune_probe_count(
    audit_matches: DataFrame, k: int, max_distance_ratio: float, accuracy: float
) -> int:
    """Return the smallest power-of-two probe count that reaches ``accuracy`` on the audit sample."""
    num_probes = F.pow(2, F.ceil(F.log2(F.col("probe_no") + 1))).cast("int")
    top_matches = top_k(
        audit_matches.withColumn("probes", num_probes),
        ["id", "probes"],
        ["distance"],
        k,
        "peer_no",
    )
    # Safe to collect: at most AUDIT_QUERIES * k rows for each of the 15 powers of two.
    candidates = (
        top_matches.select("id", "probes", "distance")
        .toArrow()
        .to_pandas()
        .sort_values("distance")
    )
    true_neighbours = candidates.groupby("id").head(k)
    max_distance = max_distance_ratio * candidates["id"].map(
        true_neighbours.groupby("id")["distance"].max()
    )
    earliest_hits = (
        candidates[candidates["distance"] <= max_distance]
        .sort_values("probes")
        .groupby("id")
        .head(k)
    )
    return (
        int(earliest_hits["probes"].quantile(accuracy, interpolation="higher"))
        if len(earliest_hits)
        else 1
    )
