"""Test suffix arrays against a naive sort, and passage deduplication against window counts."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import documents, generate_text, read_rows
from tests.support.compare import row_multiset
from tests.support.frames import explain_plan
from tillwatch.llm.minimizers import MinimizerSegmenter, unpack_run
from tillwatch.llm.queries import suffix_array_dedup
from tillwatch.llm.repeated_passages import remove_repeats
from tillwatch.llm.suffix_arrays import suffix_array


def reference_removal(rows, window: int) -> Counter:
    """Return a multiset with one (id, byte length, removed spans, retained bytes) per row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]

    def iter_windows(data: bytes):
        return (data[pos : pos + window] for pos in range(len(data) - window + 1))

    counts = Counter(ngram for _, data in texts for ngram in iter_windows(data))
    results = Counter()
    for doc_id, data in texts:
        mask = bytearray(b"k" * len(data))
        for pos, ngram in enumerate(iter_windows(data)):
            if counts[ngram] > 1:
                mask[pos : pos + window] = b"r" * window
        retained = b"".join(
            data[run.start() : run.end()] for run in re.finditer(b"k+", mask)
        )
        removed_spans = tuple(run.span() for run in re.finditer(b"r+", mask))
        results[doc_id, len(data), removed_spans, retained] += 1
    return results


def run_removal(spark, rows, window: int, **options) -> Counter:
    results = remove_repeats(documents(spark, rows), window, **options).collect()
    return Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), r.kept) for r in results
    )


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=70), st.sampled_from([1, 2**19, 2**25]))
def test_suffix_array_matches_naive_sort(symbols, scale):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64) * scale).tolist() == expected


def test_query_matches_brute_force(spark, corpus):
    expected = Counter(
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in reference_removal(
            read_rows(corpus), 200
        ).elements()
    )
    assert row_multiset(suffix_array_dedup(spark, corpus)) == expected


def test_matches_respect_min_length_and_document_boundaries(spark):
    passage, other = (
        generate_text(seed, 100).encode("ascii", "ignore").decode() for seed in "ab"
    )
    rows = [(1, f"<{passage[:200]}>"), (2, passage[:200])]
    rows += [(3, f"[{other[:199]}]"), (4, other[:200])]
    rows += [(5, other[300:400]), (6, other[400:500]), (7, other[300:500])]
    rows += [(8, "ab" * 100 + "a"), (9, "xy" * 101)]
    actual = run_removal(spark, rows, 200)
    assert actual == reference_removal(rows, 200)
    assert {row[0]: row[2] for row in actual if row[2]} == {
        1: ((1, 201),),
        2: ((0, 200),),
        9: ((0, 202),),
    }


@pytest.mark.parametrize(
    "window, crowd_segments", [(1, 512), (16, 512), (16, 1), (50, 1)]
)
def test_repetitive_texts_match_brute_force_at_any_skew_threshold(
    spark, window, crowd_segments
):
    rng = random.Random(window)
    fragments = ["a", "b", "é", "ab" * 9, "the same stock phrase"][
        : 2 if window < 20 else 5
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(80)))) for n in range(400)
    ]
    actual = run_removal(spark, rows, window, crowd_segments=crowd_segments)
    assert actual == reference_removal(rows, window)


def test_longer_minimizers_split_hot_keys_caused_by_boilerplate():
    texts = [
        f"{generate_text(n, 50)} {generate_text('stock', 50)} {generate_text(-n, 50)}".encode()
        for n in range(1, 300)
    ]
    segmenter, max_sizes = MinimizerSegmenter(200), []
    for _ in range(4):
        segmented = [(data, list(segmenter.segments(data))) for data in texts]
        for data, segments in segmented:
            assert sum(unpack_run(run)[1] for _, run, _ in segments) == len(data) - 199
        variants = {
            (key, segmenter.bytes_of(data, run))
            for data, segments in segmented
            for key, run, _ in segments
        }
        sizes = Counter(key for key, _ in variants)
        max_sizes.append(max(sizes.values()))
        segmenter = segmenter.avoiding(
            frozenset(key for key, size in sizes.items() if size > 10)
        )
    assert max_sizes[0] > 200 and max_sizes[-1] <= 10


def test_heavily_duplicated_row_is_spread_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    rows = [(0, generate_text("repeated", 40))] * 2_000 + [
        (n, generate_text(n, 40)) for n in range(100)
    ]
    result_df = remove_repeats(documents(spark, rows).repartition(8))
    result_rows = result_df.select(
        "doc_id", "kept", F.spark_partition_id().alias("task")
    ).collect()
    expected = Counter(
        (row[0], row[3]) for row in reference_removal(rows, 200).elements()
    )
    assert Counter((row.doc_id, row.kept) for row in result_rows) == expected
    assert max(Counter(row.task for row in result_rows).values()) < len(rows) / 2


def test_query_shuffles_texts_once(spark, small_dir):
    result_df = suffix_array_dedup(spark, small_dir)
    result_df.collect()
    final_plan = explain_plan(result_df).partition("Initial Plan")[0]
    assert final_plan.count("FileScan") == 2 and final_plan.count("ReusedExchange") == 2
