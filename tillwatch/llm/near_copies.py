"""SimHash near-duplicate detection using an anchor-point join to avoid comparing all pairs.

Anchors are the codewords of a covering code. Each fingerprint is a *build row* (the ``resident``
flag) at its home anchor, the one within the covering radius, and *probes* the anchors within that
radius plus the distance threshold. By the triangle inequality, these include the home anchor of
every matching fingerprint, so it is enough to compare each anchor's build rows with all its rows.

A single code over all 64 bits would replicate each fingerprint thousands of times. Instead, each
half is covered separately by the perfect Hamming code of length 31 and radius 1, and the threshold
is split between them: fingerprints within 4 bits differ by at most 2 in the first half or 1 in the
second. This gives 2^27 anchors, about 172 of them in range of a fingerprint. Only one side of a
pair needs to probe, so each fingerprint probes just the half ordered after its home anchor.

Fingerprints are deduplicated before the search, hot anchors are split into tiles, and each tile
emits a spanning forest instead of all matching pairs. These optimizations preserve connectivity.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.batches import apply_text_udf, run_bounds, rebatch_by_key
from tillwatch.llm.corpus import deduplicate_by_group, row_key, text_bytes
from tillwatch.operators.graphs import connected_components
from tillwatch.operators.joins import skew_join
from tillwatch.operators.sizing import get_shuffle_partitions
from tillwatch.sources.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

CODE_BITS = 31
CHECK_BITS = 5
COVERING_RADIUS = 1

# Approximate number of build rows per tile, and the ratio of probe rows to build rows.
MAX_TILE_BUILD_ROWS = 2_048
PROBE_ROWS_PER_BUILD_ROW = 64
# Sample one in N fingerprints to detect hot anchors. This only affects partitioning.
SKEW_SAMPLING_FACTOR = 64
# Limits the size of the broadcast table of hot anchors.
MAX_HOT_ANCHORS = 100_000

_SHINGLE_BATCH_SIZE = 2**16


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle is
    treated as a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1
    shingles = map(
        b" ".join, zip(*(islice(words, i, None) for i in range(width)), strict=False)
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    counts = np.zeros(64, np.int64)
    for offset in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        batch = np.fromiter(
            hashes, "<u8", min(_SHINGLE_BATCH_SIZE, n_shingles - offset)
        )
        counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return int(np.packbits(2 * counts > n_shingles).view("<i8")[0])


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Assign each row to a connected component of near-duplicates.

    Returns ``doc_id``, ``fingerprint``, ``component_id``, ``component`` and ``row_key``.

    Fingerprints within Hamming distance ``max_distance`` share an edge. ``component_id`` is the
    component's smallest id, or null if all its ids are null; ``component`` is its smallest
    fingerprint. Null, empty and blank texts have fingerprint zero, which is matched like any other.
    Duplicate rows all get the same result.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    fingerprint = apply_text_udf(
        partial(simhash, shingle_words=shingle_words), "bigint", text_bytes()
    )
    hashed = materialize(
        docs.select(row_key(), fingerprint.alias("fingerprint")), "fingerprints"
    )
    nodes = hashed.groupBy("fingerprint").agg(F.min("row_key.doc_id").alias("first_id"))
    nodes = materialize(nodes, "distinct-fingerprints")

    components = connected_components(
        link_fingerprints(nodes.select("fingerprint"), max_distance)
    )
    labeled = nodes.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labeled = labeled.withColumn("component", F.coalesce("component", "fingerprint"))
    labeled = materialize(labeled, "components")
    component_ids = labeled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    component_lookup = skew_join(
        labeled.drop("first_id"), materialize(component_ids, "first-ids"), "component"
    )
    return skew_join(hashed, component_lookup, "fingerprint").select(
        "row_key.doc_id", "fingerprint", "component_id", "component", "row_key"
    )


def drop_near_copies(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each component."""
    members = find_near_duplicates(docs, shingle_words, max_distance)
    return deduplicate_by_group(docs, members, "component")


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_residents: int = MAX_TILE_BUILD_ROWS,
) -> DataFrame:
    """Return edges (``one``, ``other``) that span the similarity graph of distinct fingerprints."""
    if not 0 <= max_distance <= 7:
        raise ValueError("max_distance must lie between 0 and 7")
    # Each row is about to be replicated many times, so the input partitions would be too coarse.
    repartitioned = fingerprints.repartition(
        get_shuffle_partitions(fingerprints), "fingerprint"
    )
    hot_anchors = _find_hot_anchors(fingerprints, max_distance, tile_residents)
    tiled = _assign_tiles(assign_anchors(repartitioned, max_distance), hot_anchors)
    return (
        tiled.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            partial(_link_tiles, max_distance=max_distance), "one bigint, other bigint"
        )
    )


def assign_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return (``anchor``, ``fingerprint``, ``resident``) for each anchor of each fingerprint."""
    thresholds = [max_distance // 2, (max_distance - 1) // 2]
    assignments = (
        _assign_anchors_for_half(fingerprints, half, threshold)
        for half, threshold in enumerate(thresholds)
        if threshold >= 0
    )
    return reduce(DataFrame.unionByName, assignments)


def _assign_anchors_for_half(
    fingerprints: DataFrame, half: int, threshold: int
) -> DataFrame:
    bits = F.shiftrightunsigned("fingerprint", 32 * half).bitwiseAND(2**CODE_BITS - 1)
    word, syndrome = F.col("word"), F.col("syndrome")
    home_anchor = word.bitwiseXOR(_flips_to_codewords(COVERING_RADIUS)[syndrome][0])
    anchor = word.bitwiseXOR(F.col("flips"))
    return (
        fingerprints.withColumn("word", bits + half * 2**CODE_BITS)
        .withColumn("syndrome", _syndrome(word))
        .withColumn("home", home_anchor)
        .withColumn(
            "flips",
            F.explode(_flips_to_codewords(COVERING_RADIUS + threshold)[syndrome]),
        )
        .filter(anchor >= F.col("home"))
        .select(
            anchor.alias("anchor"),
            "fingerprint",
            (anchor == F.col("home")).alias("resident"),
        )
    )


def _syndrome(word: Column) -> Column:
    """Return the XOR of the one-based positions of the set bits, which is zero for codewords."""
    masks = (
        sum(1 << bit for bit in range(CODE_BITS) if (bit + 1) >> check_bit & 1)
        for check_bit in range(CHECK_BITS)
    )
    parities = (F.bit_count(word.bitwiseAND(mask)).bitwiseAND(1) for mask in masks)
    return sum(
        F.shiftleft(parity, check_bit) for check_bit, parity in enumerate(parities)
    )


def _flips_to_codewords(radius: int) -> Column:
    """Map each syndrome to the XOR masks of at most ``radius`` bits that produce a codeword."""
    masks: list[list[str]] = [[] for _ in range(2**CHECK_BITS)]
    for weight in range(radius + 1):
        for positions in combinations(range(1, CODE_BITS + 1), weight):
            masks[reduce(xor, positions, 0)].append(
                str(sum(1 << pos - 1 for pos in positions))
            )
    arrays = (f"array({', '.join(syndrome_masks)})" for syndrome_masks in masks)
    return F.expr(f"array({', '.join(arrays)})")


def _find_hot_anchors(
    fingerprints: DataFrame, max_distance: int, tile_residents: int
) -> DataFrame:
    """Return anchors that need multiple tiles, with their grid size in ``rows`` and ``columns``."""
    sample = fingerprints.sample(1 / SKEW_SAMPLING_FACTOR, seed=0)
    tiles_per_sampled_row = SKEW_SAMPLING_FACTOR / tile_residents
    n_rows = F.ceil(F.count_if("resident") * tiles_per_sampled_row)
    n_cols = F.ceil(F.count("*") * tiles_per_sampled_row / PROBE_ROWS_PER_BUILD_ROW)
    n_tiles = F.col("rows") * F.col("columns")
    grids = (
        assign_anchors(sample, max_distance)
        .groupBy("anchor")
        .agg(F.greatest(n_rows, F.lit(1)).alias("rows"), n_cols.alias("columns"))
        .filter(n_tiles > 1)
    )
    return materialize(
        grids.orderBy(n_tiles.desc()).limit(MAX_HOT_ANCHORS), "crowded-anchors"
    )


def _assign_tiles(assignments: DataFrame, hot_anchors: DataFrame) -> DataFrame:
    """Return (``tile``, ``fingerprint``, ``resident``) rows, splitting hot anchors into tile grids.

    Other anchors use a single tile. In a grid, each fingerprint probes all tiles in one column and
    each build-side fingerprint is also replicated across one row, so every build/probe pair shares
    the tile where that row and column intersect.
    """
    n_rows = F.col("rows")
    n_cols = F.col("columns")
    salt = F.xxhash64("fingerprint")

    def make_tiles(
        length: Column, start: Column, step: Column, is_build: bool
    ) -> Column:
        return F.transform(
            F.sequence(F.lit(0), length - 1),
            lambda i: F.struct(
                (start + i * step).alias("number"), F.lit(is_build).alias("stays")
            ),
        )

    probe_tiles = make_tiles(n_rows, F.pmod(salt, n_cols), n_cols, is_build=False)
    build_tiles = make_tiles(
        n_cols, F.pmod(salt, n_rows) * n_cols, F.lit(1), is_build=True
    )
    tiles = F.when(F.col("resident"), F.concat(probe_tiles, build_tiles)).otherwise(
        probe_tiles
    )
    return (
        assignments.join(F.broadcast(hot_anchors), "anchor", "left")
        .withColumn("place", F.explode_outer(F.when(n_rows.isNotNull(), tiles)))
        .select(
            (
                F.col("anchor") + F.shiftleft(F.coalesce("place.number", F.lit(0)), 32)
            ).alias("tile"),
            "fingerprint",
            F.coalesce("place.stays", "resident").alias("resident"),
        )
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        is_build = batch["resident"].to_numpy(zero_copy_only=False)
        bounds = run_bounds(batch["tile"].to_numpy())
        has_pairs = np.logical_or.reduceat(is_build, bounds[:-1]) & (
            np.diff(bounds) > 1
        )
        edges = [
            edge
            for tile in map(slice, bounds[:-1][has_pairs], bounds[1:][has_pairs])
            for edge in _spanning_edges(
                fingerprints[tile], is_build[tile], max_distance
            )
        ]
        if edges:
            src, dst = np.array(edges, np.uint64).view(np.int64).T
            yield pa.record_batch({"one": src, "other": dst})


def _spanning_edges(
    fingerprints: np.ndarray, is_build: np.ndarray, max_distance: int
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest that connects each build row to all rows within ``max_distance``."""
    roots = fingerprints.copy()
    for i in np.flatnonzero(is_build):
        matched_roots = roots[
            np.bitwise_count(fingerprints ^ fingerprints[i]) <= max_distance
        ]
        if len(matched_roots) > 1:
            root, *other_roots = np.unique(matched_roots)
            if other_roots:
                roots[np.isin(roots, other_roots)] = root
                yield from zip(repeat(root), other_roots)
