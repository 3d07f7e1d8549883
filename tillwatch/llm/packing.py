"""Pack tokenised documents into training sequences using best-two-fit bin packing.

Each sequence is first filled greedily with the longest pieces that fit. Its shortest piece is then
swapped for two unpacked pieces if that leaves less unused capacity (Friesen and Langston,
"Analysis of a Compound Bin Packing Algorithm", 1991).

Pieces of equal length are interchangeable, so the packing plan is computed from the corpus's length
histogram, which has at most ``capacity`` rows. Spark then ranks the pieces within each length and
assigns them to slots. The packing is therefore global: it is independent of partitioning and avoids
leaving an underfilled sequence in each partition.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import zero_fill
from tillwatch.llm.batches import apply_text_udf
from tillwatch.llm.corpus import text_bytes
from tillwatch.llm.tokenizer import ByteBpe
from tillwatch.operators.ordered import with_running_aggregates, total
from tillwatch.sources.workspace import materialize

SEQUENCE_TOKENS = 1_024
END_OF_DOCUMENT = 2
# Candidate minimum lengths for swapped-in pieces, as fractions of the capacity. Short pieces are
# usually better saved for gaps where nothing else fits, but the best value depends on the corpus.
SWAP_THRESHOLD_FRACTIONS = (1 / 6, 0, 1 / 4)

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
    "offset",
)


class PackingPattern(NamedTuple):
    """Piece counts by length for one sequence, and the number of sequences using this pattern."""

    pieces: Counter
    times: int


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: ByteBpe,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenise documents into (``doc_id``, ``piece``, ``start``, ``length``, ``ids``) rows.

    ``ids`` holds little-endian 32-bit token ids. ``eos_token_id`` is appended to every document, so
    null or empty text yields a one-token piece. Only documents longer than ``capacity`` are split:
    the first piece holds the remainder and the rest are full length. Each row is processed
    independently, regardless of its ``doc_id``.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")

    def tokenize_and_split(data: bytes) -> list[tuple[int, int, int, bytes]]:
        ids = np.append(
            tokenizer.encode(data.decode(errors="replace")), eos_token_id
        ).astype("<u4")
        bounds = [0, *reversed(range(len(ids), 0, -capacity))]
        return [
            (piece_index, start, end - start, ids[start:end].tobytes())
            for piece_index, (start, end) in enumerate(pairwise(bounds))
        ]

    schema = "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
    return docs.select(
        "doc_id", F.inline(apply_text_udf(tokenize_and_split, schema, text_bytes()))
    )


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled contiguously. Pieces of equal length are assigned in
    (``doc_id``, ``piece``) order. Entire rows are shuffled, so drop wide columns first.
    """
    rows = pieces.select(
        "doc_id",
        "piece",
        "length",
        F.struct("*").alias("row"),
        F.monotonically_increasing_id().alias("serial"),
    )
    rows = materialize(rows, "pieces")
    counts = dict(rows.groupBy("length").count().collect())
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(best_two_fit(counts, capacity))
    )

    order_by = ["doc_id", "piece", "serial"]
    ranked = with_running_aggregates(
        rows, ["length"], order_by, {"rank": total(F.lit(1))}
    )
    rank = zero_fill("rank")
    join_condition = (
        (ranked["length"] == slots["length"])
        & (rank >= F.col("first_rank"))
        & (rank < F.col("end_rank"))
    )
    rank_in_slot = rank - F.col("first_rank")
    per_sequence = F.col("per_sequence")
    return ranked.join(F.broadcast(slots), join_condition).select(
        "row.*",
        (
            F.col("first_sequence") + F.call_function("div", rank_in_slot, per_sequence)
        ).alias("sequence_id"),
        (F.col("offset") + rank_in_slot % per_sequence * slots["length"]).alias(
            "offset"
        ),
    )


def packing_manifest(
    docs: DataFrame,
    tokenizer: ByteBpe,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Return piece placements, replacing ``ids`` with ``ids_crc32`` to avoid shuffling tokens."""
    pieces = tokenize_into_pieces(docs, tokenizer, capacity, eos_token_id)
    return place_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def pack_sequences(
    docs: DataFrame,
    tokenizer: ByteBpe,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Return each training sequence's ``sequence_id``, token ``ids`` and source ``pieces``."""
    pieces = tokenize_into_pieces(docs, tokenizer, capacity, eos_token_id)
    pieces = materialize(
        pieces.withColumn("number", F.monotonically_increasing_id()), "tokens"
    )
    placements = place_pieces(pieces.drop("ids"), capacity)
    placed = placements.join(pieces.select("number", "ids"), "number")
    part = F.struct("offset", "doc_id", "piece", "start", "length", "ids")
    sequences = placed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(part)).alias("parts")
    )
    return sequences.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def best_two_fit(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns for a histogram of piece lengths.

    Every swap threshold is tried, and the plan with the fewest sequences is returned. A pattern is
    repeated until too few pieces of one of its lengths remain, so the number of patterns depends on
    the capacity rather than the number of pieces.
    """
    if any(length is None or not 1 <= length <= capacity for length in counts):
        raise ValueError(f"every length must lie between 1 and {capacity}")
    plans = (
        list(_generate_patterns(counts, capacity, capacity * fraction))
        for fraction in SWAP_THRESHOLD_FRACTIONS
    )
    return min(plans, key=lambda plan: sum(pattern.times for pattern in plan))


def _generate_patterns(
    counts: Mapping[int, int], capacity: int, min_swap_length: float
) -> Iterator[PackingPattern]:
    unpacked = np.zeros(capacity + 1, np.int64)
    unpacked[list(counts)] = list(counts.values())
    swap_mask = np.arange(capacity + 1) >= min_swap_length
    while unpacked.any():
        pattern = _fill_sequence(unpacked.copy(), capacity, swap_mask)
        repeats = min(
            int(unpacked[length]) // count for length, count in pattern.items()
        )
        unpacked[list(pattern)] -= repeats * np.array(list(pattern.values()))
        yield PackingPattern(pattern, repeats)


def _fill_sequence(
    unpacked: np.ndarray, capacity: int, swap_mask: np.ndarray
) -> Counter:
    pattern, free_space = Counter(), capacity
    while len(candidate_lengths := np.flatnonzero(unpacked[: free_space + 1])):
        length = int(candidate_lengths[-1])
        pattern[length] = min(int(unpacked[length]), free_space // length)
        unpacked[length] -= pattern[length]
        free_space -= pattern[length] * length
    if free_space and pattern.total() > 1:
        shortest = min(pattern)
        pair = _best_fit_pair(unpacked * swap_mask, shortest + free_space)
        if sum(pair) > shortest:
            return pattern - Counter([shortest]) + Counter(pair)
    return pattern


def _best_fit_pair(unpacked: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the pair of lengths with the largest sum that fits, or ``()`` if no pair fits.

    Ties are broken in favour of the most balanced pair.
    """
    best: tuple[int, ...] = ()
    lengths = np.flatnonzero(unpacked[:free_space]).tolist()
    low, high = 0, len(lengths) - 1
    while low < high or (low == high and unpacked[lengths[low]] > 1):
        pair = lengths[low], lengths[high]
        if sum(pair) > free_space:
            high -= 1
        else:
            best = max(pair, best, key=sum)
            low += 1
    return best


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Map piece rank ranges to sequences and offsets, with one row per pattern and length."""
    rows = []
    assigned_counts = Counter()
    sequence_id = 0
    for pattern, repeats in patterns:
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            first_rank = assigned_counts[length]
            assigned_counts[length] += count * repeats
            rows.append(
                (
                    length,
                    first_rank,
                    assigned_counts[length],
                    sequence_id,
                    count,
                    offset,
                )
            )
            offset += count * length
        sequence_id += repeats
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(list(columns), names=_SLOT_COLUMNS)
