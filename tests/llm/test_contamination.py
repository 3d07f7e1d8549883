"""Test benchmark contamination detection against a brute-force item-to-passage comparison."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import documents, edge_case_rows, generate_text, read_rows
from tests.support.compare import row_multiset
from tests.support.frames import create_dataframe, explain_plan
from tillwatch.llm.contamination import (
    DEFAULT_RULES,
    ItemIndex,
    LeakRules,
    SimHashPrefixSums,
    drop_contaminated,
    find_leaks,
)
from tillwatch.llm.corpus import read_corpus_table
from tillwatch.llm.hamming_index import HammingIndex
from tillwatch.llm.queries import benchmark_decontamination


def get_shingles(text: str | None) -> list[tuple]:
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def best_similarity(item: list[tuple], text: list[tuple]) -> float:
    """Return the max Jaccard similarity over item-length windows, including truncated ones."""
    item_counts = Counter(item)
    if item_counts.keys().isdisjoint(text):
        return 0.0

    def count_per_window(flags: list[bool]) -> np.ndarray:
        return np.convolve(flags, np.ones(len(item)))

    vocab = {shingle: i for i, shingle in enumerate(item_counts)}
    ids = np.array([vocab.get(shingle, -1) for shingle in text])
    overlap = sum(
        np.minimum(count_per_window(ids == vocab[s]), n) for s, n in item_counts.items()
    )
    return float(
        max(overlap / (len(item) + count_per_window([True] * len(text)) - overlap))
    )


def test_query_matches_brute_force(spark, as_large, corpus):
    items = [get_shingles(text) for (text,) in read_rows(corpus, "benchmark", ["text"])]
    expected = Counter()
    for doc_id, text in read_rows(corpus):
        shingles = get_shingles(text)
        leak_scores = [
            score for item in items if (score := best_similarity(item, shingles)) >= 0.8
        ]
        expected[
            doc_id, bool(leak_scores), len(leak_scores), max(leak_scores, default=0.0)
        ] += 1
    assert (
        row_multiset(benchmark_decontamination(spark, corpus).drop("closest_item"))
        == expected
    )


def test_detects_edited_items_without_false_positives():
    rng = random.Random(0)
    lengths = [5, 14, 23, 37, 44, 52, 59, 120, 300]
    items = [generate_text(seed, rng.choice(lengths)) for seed in range(60)]
    index = ItemIndex(
        [(i, item.encode()) for i, item in enumerate(items)], DEFAULT_RULES
    )
    outcomes = Counter()
    for trial in range(900):
        item = items[trial % len(items)]
        words = item.split()
        for _ in range(rng.randint(0, 1 + len(words) // 50)):
            pos = rng.choice([0, len(words) - 1, rng.randrange(len(words))])
            words[pos : pos + rng.randint(0, 2)] = ["other"] * rng.randint(0, 2)
        text = " ".join(
            [
                generate_text(-trial - 1, trial % 7),
                *words,
                generate_text(-trial - 1, trial % 4),
            ]
        )
        is_similar = best_similarity(get_shingles(item), get_shingles(text)) >= 0.8
        outcomes[
            item in text, is_similar, bool(index.leaks_in([text.encode()])[0])
        ] += 1
    assert not outcomes[True, True, False] and not outcomes[False, False, True]
    assert outcomes[False, True, True] > 200 and outcomes[False, False, False] > 50
    assert outcomes[False, True, False] <= 0.01 * outcomes[False, True, True]


@pytest.mark.parametrize("n_words", [10, 14, 22, 28])
def test_detects_items_missing_first_or_last_word(n_words):
    items = [generate_text(seed, n_words).encode() for seed in range(300)]
    index = ItemIndex(list(enumerate(items)), DEFAULT_RULES)
    for word_slice in (slice(1, None), slice(-1)):
        assert all(
            index.leaks_in([b" ".join(item.split()[word_slice]) for item in items])
        )


@pytest.mark.parametrize("radius", [0, 3, 7, 11])
def test_hamming_index_returns_all_fingerprints_within_radius(radius):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(300)]
    masks = (
        sum(1 << bit for bit in rng.sample(range(64), radius + n % 2))
        for n in range(300)
    )
    queries = [
        fingerprint ^ mask
        for fingerprint, mask in zip(fingerprints, masks, strict=True)
    ]
    index = HammingIndex(np.array(fingerprints, np.uint64), radius)
    assert set(index.search(np.array(queries, np.uint64))) == {
        (n, n) for n in range(0, 300, 2)
    }


def test_sliding_window_fingerprint_matches_bitwise_majority():
    hashes = np.random.default_rng(0).integers(0, 2**64, 2_000, np.uint64)
    last_window = hashes[-239:].tolist()
    majority = sum(
        1 << bit for bit in range(64) if sum(h >> bit & 1 for h in last_window) > 119
    )
    assert SimHashPrefixSums(hashes).fingerprints(239)[-1] == majority


@pytest.mark.parametrize("words_per_pass", [30, 1_000])
def test_locates_and_drops_leaks_regardless_of_pass_count(spark, words_per_pass):
    first = generate_text("first", 40)
    second = generate_text("second", 20)
    items = [(1, first), (None, second), (3, None), (4, "One")]
    benchmark_df = create_dataframe(spark, "item_id bigint, text string", items)
    partial_rows = [(22, first[: len(first) // 2]), (23, first[len(first) // 2 :])]
    contaminated_rows = [
        (20, f"{generate_text('lead', 17_000)} {first.upper()}"),
        (21, second.replace(" ", " | ")),
    ]
    docs = documents(spark, [*edge_case_rows(), *partial_rows, *contaminated_rows])
    rules = LeakRules(words_per_pass=words_per_pass)

    assert row_multiset(find_leaks(docs, benchmark_df, rules)) == {
        (20, 1, 17_000, 40, 1.0): 1,
        (21, None, 0, 20, 1.0): 1,
    }
    clean_df = documents(spark, [*edge_case_rows(), *partial_rows])
    assert row_multiset(drop_contaminated(docs, benchmark_df, rules)) == row_multiset(
        clean_df
    )


def test_filter_evaluates_udf_once_without_shuffle(spark, small_dir):
    docs, items_df = (
        read_corpus_table(spark, small_dir, t) for t in ("documents", "benchmark")
    )
    plan = explain_plan(drop_contaminated(docs, items_df))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
