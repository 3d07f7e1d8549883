"""Exact substring deduplication: remove every passage that occurs more than once in the corpus.

Two suffixes can only match if their first ``min_bytes``, their *windows*, are equal. A global
suffix sort would shuffle each byte dozens of times, so suffixes are instead partitioned by their
windows' minimizers and sorted locally:

1. Count the minimizers. A segment whose minimizer occurs once has no match and is not shuffled.
2. Shuffle the other segments by minimizer. Duplicates are sent once per batch, with a count.
3. Build local suffix arrays with the difference-cover algorithm, and compare adjacent prefixes.
4. Join the unique windows back to their documents. All other windows are removed.

Hashes only determine partitioning; duplicates are detected by comparing the actual bytes.
Because only unique windows are joined back, the copies of a passage are never collected, however
many there are. The texts are shuffled once, by document, for both steps 2 and 4.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.batches import (
    arrow_type,
    lengths_to_offsets,
    apply_batch_udf,
    apply_text_udf,
    concat_ranges,
)
from tillwatch.llm.corpus import row_key, text_bytes
from tillwatch.llm.minimizers import LEVELS, MinimizerSegmenter, pack_run, unpack_run
from tillwatch.llm.suffix_arrays import repeated_starts
from tillwatch.sources.workspace import materialize

MIN_BYTES = 200
# Approximate hot key threshold: distinct segments per minimizer, or duplicates per row.
HOT_KEY_SEGMENTS = 512
# Hot keys are detected on a 1-in-N document sample. Sampling only affects partitioning.
SKEW_SAMPLING_FACTOR = 32
# Caps each list of hot minimizers or row keys, because it is sent to every task.
MAX_HOT_KEYS = 2**18
# A suffix array is built once the buffered minimizer groups reach this many bytes.
SHARE_BYTES = 2**17

_BATCH_BYTES = 2**24
_SEGMENTS_SCHEMA = "array<struct<minimizer: bigint, run: bigint, recurs: boolean>>"
_REMAINDER_SCHEMA = (
    "struct<removed: array<struct<start: bigint, end: bigint>>, kept: binary>"
)


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, crowd_segments: int = HOT_KEY_SEGMENTS
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, maximal ``removed`` spans and ``kept`` bytes.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` that also occurs
    elsewhere, in the same or another document, overlaps included. Every occurrence is removed, and
    matches never cross document boundaries. A span may split a character, so ``kept`` is binary.
    Nothing is removed from null, empty or shorter texts. Duplicate rows match each other, and ids
    are only passed through.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = docs.select(row_key(), text_bytes().alias("data"))
    key_ddl = f"row_key {texts.schema['row_key'].dataType.simpleString()}"
    sample_df = materialize(
        texts.sample(1 / SKEW_SAMPLING_FACTOR, seed=0), "crowd-sample"
    )
    segmenter = _build_segmenter(sample_df, min_bytes, crowd_segments)
    texts = _salt_hot_keys(texts, _find_hot_keys(sample_df, "row_key", crowd_segments))

    annotated_df = _with_runs(texts, _singleton_runs(texts, segmenter), "lonely")
    segments_df = annotated_df.mapInArrow(
        partial(_shared_segments, cutter=segmenter),
        f"minimizer bigint, data binary, copies bigint, {key_ddl}, run bigint",
    )
    partitioned_df = segments_df.repartition("minimizer").sortWithinPartitions(
        "minimizer"
    )
    unique_df = partitioned_df.mapInArrow(
        partial(_unique_runs, window=min_bytes), f"{key_ddl}, run bigint"
    )

    remove_spans = partial(
        _remove_repeated_spans,
        window=min_bytes,
        result_type=arrow_type(_REMAINDER_SCHEMA),
    )
    remainder = apply_batch_udf(
        remove_spans, _REMAINDER_SCHEMA, F.col("data"), F.concat("lonely", "unique")
    )
    return (
        _with_runs(annotated_df, unique_df, "unique")
        .withColumn("remainder", remainder)
        .select(
            "row_key.doc_id",
            F.length("data").cast("bigint").alias("n_bytes"),
            "remainder.*",
        )
    )


def _find_hot_keys(sample_df: DataFrame, key: str, threshold: int) -> DataFrame:
    """Return the keys estimated to exceed ``threshold`` rows, with their sample ``count``."""
    hot_keys_df = (
        sample_df.groupBy(key)
        .count()
        .filter(F.col("count") * SKEW_SAMPLING_FACTOR > threshold)
    )
    return materialize(
        hot_keys_df.orderBy(F.desc("count")).limit(MAX_HOT_KEYS), "crowds"
    )


def _salt_hot_keys(texts: DataFrame, hot_keys_df: DataFrame) -> DataFrame:
    """Salt the keys of heavily duplicated rows with the input partition id to avoid skew.

    A row sampled more than once has no unique windows, so it never needs to be looked up by key.
    """
    duplicates_df = hot_keys_df.filter(F.col("count") > 1)
    if duplicates_df.isEmpty():
        return texts
    text_hash = F.col("row_key.text_hash")
    salted_hash = F.when(F.col("count").isNull(), text_hash).otherwise(
        F.xxhash64(text_hash, F.spark_partition_id())
    )
    key = F.struct("row_key.doc_id", salted_hash.alias("text_hash")).alias("row_key")
    return texts.join(F.broadcast(duplicates_df), "row_key", "left").select(key, "data")


def _build_segmenter(
    sample_df: DataFrame, window: int, crowd_segments: int
) -> MinimizerSegmenter:
    """Build a segmenter that avoids hot minimizers, adding levels while any are found."""
    segmenter = MinimizerSegmenter(window)
    for _ in LEVELS[1:]:
        segment_hashes = apply_text_udf(
            partial(_hash_segments, cutter=segmenter),
            "array<struct<minimizer: bigint, variant: bigint>>",
            F.col("data"),
        )
        distinct_df = sample_df.select(F.inline(segment_hashes)).distinct()
        hot_minimizers = _find_hot_keys(
            distinct_df, "minimizer", crowd_segments
        ).collect()
        if not hot_minimizers:
            break
        segmenter = segmenter.avoiding(
            frozenset(row.minimizer for row in hot_minimizers)
        )
    return segmenter


def _hash_segments(data: bytes, cutter: MinimizerSegmenter) -> list[tuple[int, int]]:
    return [
        (minimizer, xxhash.xxh32_intdigest(cutter.bytes_of(data, run)))
        for minimizer, run, _ in cutter.segments(data)
    ]


def _singleton_runs(texts: DataFrame, cutter: MinimizerSegmenter) -> DataFrame:
    """Return runs whose minimizer occurs once. ``min`` recovers the single row without a join."""
    segments = apply_text_udf(
        lambda data: list(cutter.segments(data)), _SEGMENTS_SCHEMA, F.col("data")
    )
    location_aggs = [F.min(name).alias(name) for name in ("doc_id", "text_hash", "run")]
    return (
        texts.select("row_key.*", F.inline(segments))
        .groupBy("minimizer")
        .agg(F.sum(1 + F.col("recurs").cast("int")).alias("times"), *location_aggs)
        .filter(F.col("times") == 1)
        .select(F.struct("doc_id", "text_hash").alias("row_key"), "run")
    )


def _with_runs(texts: DataFrame, runs_df: DataFrame, output_col: str) -> DataFrame:
    """Add each document's runs as an array column, whose size is bounded by the text length."""
    grouped_df = (
        runs_df.repartition("row_key")
        .groupBy("row_key")
        .agg(F.collect_list("run").alias(output_col))
    )
    joined_df = texts.join(grouped_df.hint("merge"), "row_key", "left")
    return joined_df.withColumn(
        output_col, F.coalesce(output_col, F.array().cast("array<bigint>"))
    )


class _SegmentCounter:
    """Tracks the occurrence count and first location of each distinct segment."""

    def __init__(self) -> None:
        self.entries: dict[bytes, list] = {}
        self.n_bytes = 0

    def add(
        self, minimizer: int, data: bytes, copies: int, key: tuple, run: int
    ) -> None:
        if data in self.entries:
            self.entries[data][1] += copies
        else:
            self.entries[data] = [minimizer, copies, key, run]
            self.n_bytes += len(data)

    def as_batch(self, key_type: pa.DataType) -> pa.RecordBatch:
        minimizers, copies, keys, runs = zip(*self.entries.values(), strict=True)
        columns = [
            minimizers,
            list(self.entries),
            copies,
            pa.array(keys, key_type),
            runs,
        ]
        return pa.record_batch(
            columns, names=["minimizer", "data", "copies", "row_key", "run"]
        )

    def unique_runs(self, window: int, key_type: pa.DataType) -> pa.RecordBatch:
        """Return the runs of windows that occur exactly once, counting duplicate segments."""
        _, copies, keys, runs = zip(*self.entries.values(), strict=True)
        run_starts, run_lengths = unpack_run(np.array(runs))
        offsets = lengths_to_offsets(run_lengths + window - 1)
        weights = np.zeros(self.n_bytes, np.int8)
        weights[concat_ranges(offsets[:-1], run_lengths)] = np.repeat(
            np.minimum(copies, 2), run_lengths
        )
        data = np.frombuffer(b"".join(self.entries), np.uint8)
        unique_mask = (weights == 1) & ~repeated_starts(data, weights > 0, window)

        boundaries = np.union1d(
            offsets, np.flatnonzero(unique_mask[1:] != unique_mask[:-1]) + 1
        )
        is_unique_run = unique_mask[boundaries[:-1]]
        starts = boundaries[:-1][is_unique_run]
        lengths = np.diff(boundaries)[is_unique_run]
        segment_indices = np.searchsorted(offsets, starts, "right") - 1
        packed_runs = pack_run(
            run_starts[segment_indices] + starts - offsets[segment_indices], lengths
        )
        return pa.record_batch(
            {
                "row_key": pa.array(keys, key_type).take(segment_indices),
                "run": packed_runs,
            }
        )


def _iter_row_keys(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(
        *(field.to_pylist() for field in batch["row_key"].flatten()), strict=True
    )


def _shared_segments(
    batches: Iterator[pa.RecordBatch], cutter: MinimizerSegmenter
) -> Iterator[pa.RecordBatch]:
    counter, key_type = _SegmentCounter(), None
    for batch in batches:
        key_type = batch["row_key"].type
        for key, text, runs in zip(
            _iter_row_keys(batch), batch["data"], batch["lonely"], strict=True
        ):
            data = text.as_py()
            singleton_runs = runs.values.to_numpy()
            if unpack_run(singleton_runs)[1].sum() > len(data) - cutter.window:
                continue
            singleton_set = set(singleton_runs.tolist())
            for minimizer, run, _ in cutter.segments(data):
                if run not in singleton_set:
                    counter.add(minimizer, cutter.bytes_of(data, run), 1, key, run)
            if counter.n_bytes >= _BATCH_BYTES:
                yield counter.as_batch(key_type)
                counter = _SegmentCounter()
    if counter.entries:
        yield counter.as_batch(key_type)


def _unique_runs(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    counter = _SegmentCounter()
    key_type = None
    prev_minimizer = None
    for batch in batches:
        key_type = batch["row_key"].type
        minimizers, data, copies, runs = (
            batch[name].to_numpy(zero_copy_only=False).tolist()
            for name in ("minimizer", "data", "copies", "run")
        )
        for segment in zip(
            minimizers, data, copies, _iter_row_keys(batch), runs, strict=True
        ):
            if counter.n_bytes >= SHARE_BYTES and segment[0] != prev_minimizer:
                yield counter.unique_runs(window, key_type)
                counter = _SegmentCounter()
            counter.add(*segment)
            prev_minimizer = segment[0]
    if counter.entries:
        yield counter.unique_runs(window, key_type)


def _remove_repeated_spans(
    texts: pa.Array, unique: pa.Array, window: int, result_type: pa.DataType
) -> pa.Array:
    remainders = []
    for text, runs in zip(texts, unique, strict=True):
        data = text.as_py()
        removed_spans = _removed_spans(
            len(data), np.sort(runs.values.to_numpy()), window
        )
        boundaries = [
            0,
            *(offset for span in removed_spans for offset in span),
            len(data),
        ]
        retained_bytes = b"".join(
            data[start:end]
            for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
        )
        remainders.append((removed_spans, retained_bytes))
    return pa.array(remainders, result_type)


def _removed_spans(
    n_bytes: int, unique: np.ndarray, window: int
) -> list[tuple[int, int]]:
    """Return byte spans of the windows outside the sorted unique runs, merging any that touch."""
    run_starts, run_lengths = unpack_run(unique)
    gap_starts = [0, *(run_starts + run_lengths).tolist()]
    gap_ends = [*run_starts.tolist(), n_bytes - window + 1]
    spans: list[tuple[int, int]] = []
    for start, end in zip(gap_starts, gap_ends, strict=True):
        if start < end:
            if spans and start <= spans[-1][1]:
                start = spans.pop()[0]
            spans.append((start, end + window - 1))
    return spans
