"""Test sequence packing for lossless token round trips and packing efficiency."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, generate_text, read_rows
from tests.support.compare import row_multiset
from tillwatch.llm.packing import best_two_fit, pack_sequences
from tillwatch.llm.queries import best_two_fit_packing


def pack_lengths(lengths: list[int], capacity: int) -> list[list[int]]:
    patterns = best_two_fit(Counter(lengths), capacity)
    return [
        sorted(pattern.elements()) for pattern, count in patterns for _ in range(count)
    ]


def test_query_packs_every_token_exactly_once(spark, as_large, corpus, plain_ids):
    expected = Counter()
    for doc_id, text in read_rows(corpus):
        ids = np.array([*plain_ids(text), 2], "<u4")
        start = 0
        for piece, end in enumerate(
            range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)
        ):
            expected[doc_id, piece, start, end - start, zlib.crc32(ids[start:end])] += 1
            start = end
    rows = best_two_fit_packing(spark, corpus).collect()
    assert Counter(row[:5] for row in rows) == expected

    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert all(n_tokens <= 1024 for n_tokens in sequence_lengths.values())
    assert len(sequence_lengths) <= 1.01 * math.ceil(
        sum(sequence_lengths.values()) / 1024
    )


def test_sequences_round_trip_regardless_of_query_plan(
    spark, configure, tokenizer, plain_ids
):
    texts = {doc_id: generate_text(doc_id, doc_id % 25) for doc_id in range(120)}
    docs = documents(spark, texts.items())
    sequences_df = pack_sequences(docs, tokenizer, capacity=32)
    restored = defaultdict(dict)
    for row in sequences_df.collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        for piece in row.pieces:
            restored[piece.doc_id][piece.start] = ids[
                piece.offset : piece.offset + piece.length
            ]
    for doc_id, text in texts.items():
        tokens = [
            token for _, part in sorted(restored[doc_id].items()) for token in part
        ]
        assert tokens == [*plain_ids(text), 2]

    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    repacked_df = pack_sequences(docs.repartition(7), tokenizer, capacity=32)
    assert row_multiset(repacked_df.drop("pieces")) == row_multiset(
        sequences_df.drop("pieces")
    )


def test_replaces_shortest_piece_with_better_fitting_pair():
    # Greedy packing alone needs three sequences: 5 + 4, 4 + 3 + 2, and 2.
    assert pack_lengths([5, 4, 4, 3, 2, 2], 10) == [[2, 3, 5], [2, 4, 4]]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_packs_every_piece_once_within_capacity(lengths):
    sequences = pack_lengths(lengths, 20)
    assert sorted(length for sequence in sequences for length in sequence) == sorted(
        lengths
    )
    assert all(0 < sum(sequence) <= 20 for sequence in sequences)


def test_pattern_count_is_bounded_for_large_piece_counts():
    rng = random.Random(0)
    counts = {
        length: rng.randrange(10**12) // (100 + length) for length in range(1, 1025)
    }
    patterns = list(best_two_fit(counts, 1024))
    n_tokens = sum(length * count for length, count in counts.items())
    assert len(patterns) < 4_000
    assert sum(count for _, count in patterns) < 1.001 * n_tokens / 1024


def test_rejects_piece_longer_than_capacity():
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_lengths([9], 8)
