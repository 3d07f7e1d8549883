"""Detect benchmark contamination in documents, including near-duplicate matches.

A window of roughly the item's length slides over each document one word at a time. The SimHash of
its word bigrams is looked up in a multi-index of item fingerprints, which returns all entries
within Hamming distance ``radius``. Each candidate is then verified against the text: the item and
a passage of the same length must have a weighted Jaccard similarity of at least
``min_similarity``, computed over five-word shingles weighted by frequency.

Window sizes are spaced about 25% apart so the cost does not grow with the number of distinct item
lengths. Each item is indexed by several windows of the largest size that leaves a one-word margin
at each end. An exact copy has distance zero and is always found. An edited copy is found if any
window stays within the radius, which is almost certain at the default threshold.

Case and punctuation are ignored. The index is shipped to the tasks, so documents are never
shuffled. A benchmark too large for one index is searched in multiple passes.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.batches import (
    arrow_type,
    lengths_to_offsets,
    apply_batch_udf,
    slice_by_bytes,
)
from tillwatch.llm.corpus import text_bytes
from tillwatch.llm.hamming_index import HammingIndex
from tillwatch.llm.words import WORD_BYTES, word_bounds
from tillwatch.sources.workspace import materialize

SHINGLE_WORDS = 5
# Measured in bigrams. Sizes are odd to avoid SimHash ties, and below 256 so counts fit in a byte.
WINDOW_SIZES = (
    3,
    5,
    7,
    9,
    11,
    13,
    17,
    21,
    27,
    33,
    41,
    51,
    63,
    79,
    99,
    123,
    153,
    191,
    239,
)

_BATCH_BYTES = 2**20
_WINDOW_BATCH_SIZE = 2**14


@dataclass(frozen=True)
class LeakRules:
    """Settings for benchmark leak detection.

    Attributes:
        min_similarity: Minimum weighted Jaccard similarity between an item and a passage.
        radius: Maximum Hamming distance between the fingerprints of a candidate pair.
        words_per_pass: Limits the size of the index sent to tasks (about 300 bytes per word).
    """

    min_similarity: float = 0.8
    radius: int = 11
    words_per_pass: int = 250_000


DEFAULT_RULES = LeakRules()


class Passage(NamedTuple):
    first_word: int
    n_words: int
    similarity: float


class TokenizedTexts:
    """A batch of texts split into words, with word indices running across the whole batch."""

    def __init__(self, texts: Sequence[bytes]):
        lowered = [
            text.decode(errors="replace").lower().encode() + b" " for text in texts
        ]
        self._data = b"".join([*lowered, b" " * 8]).translate(WORD_BYTES)
        self._starts, self._ends = word_bounds(np.frombuffer(self._data, np.uint8))
        self.bounds = np.searchsorted(
            self._starts, lengths_to_offsets(list(map(len, lowered)))
        ).tolist()

    def shingles(self, start: int, end: int) -> list[tuple[bytes, ...]]:
        words = self._data[self._starts[start] : self._ends[end - 1]].split()
        return list(zip(*(words[i:] for i in range(SHINGLE_WORDS)), strict=False))

    def pair_hashes(self) -> np.ndarray:
        """Hash each bigram using the length and first and last eight bytes of both words."""
        eight_bytes = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        lengths = self._ends - self._starts
        excess_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
        prefixes = eight_bytes[self._starts] << excess_bits
        suffixes = eight_bytes[np.maximum(self._starts, self._ends - 8)] << excess_bits
        word_hashes = (
            _splitmix64_finalize(prefixes + lengths.astype(np.uint64)) + suffixes
        )
        return _splitmix64_finalize(
            _splitmix64_finalize(word_hashes[:-1]) + word_hashes[1:]
        )


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


class SimHashPrefixSums:
    """Per-bit prefix sums over a sequence of hashes, used to compute the SimHash of any window."""

    def __init__(self, hashes: np.ndarray):
        # Pack eight one-byte counters into each uint64. Carries cancel when sums are subtracted.
        counters = np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8)
        self._running = np.zeros((len(hashes) + 1, 8), np.uint64)
        np.cumsum(counters, axis=0, out=self._running[1:])

    def fingerprints(self, window_size: int) -> np.ndarray:
        """Return the SimHash of every window of ``window_size`` hashes."""
        counts = (self._running[window_size:] - self._running[:-window_size]).view(
            np.uint8
        )
        return np.packbits(counts > window_size // 2).view(np.uint64)


def find_closest_passage(
    item_counts: Counter, shingles: Sequence[tuple], starts: range
) -> Passage:
    """Return the item-sized shingle window, starting in ``starts``, most similar to the item.

    Ties go to the earliest window. Windows that extend past either end are truncated. The weighted
    intersection with the item is updated incrementally as the window slides.
    """
    size = item_counts.total()
    window_counts = Counter()
    best = Passage(0, 0, 0.0)
    intersection = left = right = 0
    for start in starts:
        for shingle in shingles[right : start + size]:
            window_counts[shingle] += 1
            intersection += window_counts[shingle] <= item_counts[shingle]
            right += 1
        for shingle in shingles[left : max(0, start)]:
            intersection -= window_counts[shingle] <= item_counts[shingle]
            window_counts[shingle] -= 1
            left += 1
        similarity = intersection / (size + right - left - intersection)
        if similarity > best.similarity:
            best = Passage(left, right - left + SHINGLE_WORDS - 1, similarity)
    return best


def _window_size(n_words: int) -> int:
    """Choose a window size that leaves a margin at each end of the item, where possible.

    An item that filled its only window would depend on one fingerprint, which any edit changes.
    """
    inner_bigrams = n_words - 3
    return WINDOW_SIZES[max(0, bisect_right(WINDOW_SIZES, inner_bigrams) - 1)]


def _merge_neighbourhoods(positions: Iterable[int], margin: int) -> list[range]:
    """Expand each position by ``margin`` and merge the results into sorted, non-adjacent ranges."""
    merged: list[range] = []
    for pos in sorted(positions):
        start = (
            merged.pop().start
            if merged and pos - margin <= merged[-1].stop
            else pos - margin
        )
        merged.append(range(start, pos + margin + 1))
    return merged


class ItemIndex:
    """Benchmark items indexed by window size. Lookup tables are built lazily on the executors."""

    def __init__(self, items: Sequence[tuple[object, bytes]], rules: LeakRules):
        self._ids = [item_id for item_id, _ in items]
        self._words = TokenizedTexts([text for _, text in items])
        self._lengths = np.diff(self._words.bounds).tolist()
        self._rules = rules

    @cached_property
    def _by_size(self) -> dict[int, tuple[HammingIndex, list[tuple[int, int]]]]:
        """Map each window size in use to its index and the (item index, offset) of each entry."""
        hashes = self._words.pair_hashes()
        fingerprints = defaultdict(list)
        origins = defaultdict(list)
        for item_idx, n_words in enumerate(self._lengths):
            if n_words >= SHINGLE_WORDS:
                start = self._words.bounds[item_idx]
                size = _window_size(n_words)
                windows = SimHashPrefixSums(
                    hashes[start : start + n_words - 1]
                ).fingerprints(size)
                for offset in sorted(
                    {*range(0, len(windows), 1 + size // 16), len(windows) - 1}
                ):
                    fingerprints[size].append(windows[offset])
                    origins[size].append((item_idx, offset))
        return {
            size: (
                HammingIndex(np.array(fingerprints[size]), self._rules.radius),
                origins[size],
            )
            for size in fingerprints
        }

    def leaks_in(self, texts: Sequence[bytes]) -> list[list[tuple]]:
        """Return each text's leaks as (item id, first word, word count, similarity) tuples."""
        tokens = TokenizedTexts(texts)
        candidates = defaultdict(set)
        for text_idx, item_idx, aligned in self._candidates(tokens):
            candidates[text_idx, item_idx].add(aligned)
        leaks: list[list[tuple]] = [[] for _ in texts]
        for (text_idx, item_idx), aligned in sorted(candidates.items()):
            best = max(
                self._verify(tokens, text_idx, item_idx, aligned),
                key=attrgetter("similarity"),
            )
            if best.similarity >= self._rules.min_similarity:
                leaks[text_idx].append((self._ids[item_idx], *best))
        return leaks

    def _verify(
        self, tokens: TokenizedTexts, text_idx: int, item_idx: int, positions: set[int]
    ) -> Iterator[Passage]:
        """Yield the best passages near ``positions``, allowing for inserted or deleted words."""
        weights = Counter(
            self._words.shingles(*self._words.bounds[item_idx : item_idx + 2])
        )
        max_shift = math.ceil((1 - self._rules.min_similarity) * (weights.total() - 1))
        for starts in _merge_neighbourhoods(positions, max_shift):
            first = max(starts[0], tokens.bounds[text_idx])
            end = min(starts[-1] + self._lengths[item_idx], tokens.bounds[text_idx + 1])
            shifts = range(
                max(starts.start - first, -weights.total()), starts.stop - first
            )
            passage = find_closest_passage(weights, tokens.shingles(first, end), shifts)
            yield passage._replace(
                first_word=first + passage.first_word - tokens.bounds[text_idx]
            )

    def _candidates(self, tokens: TokenizedTexts) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, aligned start word) for each fingerprint match."""
        hashes = tokens.pair_hashes()
        for start in range(0, len(hashes), _WINDOW_BATCH_SIZE):
            sums = SimHashPrefixSums(
                hashes[start : start + _WINDOW_BATCH_SIZE + WINDOW_SIZES[-1]]
            )
            for size, (index, origins) in self._by_size.items():
                for window, entry in index.search(
                    sums.fingerprints(size)[:_WINDOW_BATCH_SIZE]
                ):
                    text_idx = bisect_right(tokens.bounds, start + window) - 1
                    if start + window + size < tokens.bounds[text_idx + 1]:
                        item_idx, offset = origins[entry]
                        yield text_idx, item_idx, start + window - offset
        yield from self._short_candidates(tokens, hashes)

    def _short_candidates(
        self, tokens: TokenizedTexts, hashes: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield candidates for texts shorter than a window, which are hashed and compared whole."""
        n_bigrams = np.diff(tokens.bounds) - 1
        max_size = max(self._by_size, default=0)
        short_indices = np.flatnonzero(
            (n_bigrams >= SHINGLE_WORDS - 1) & (n_bigrams < max_size)
        )
        fingerprints = np.zeros(len(n_bigrams), np.uint64)
        for i in short_indices:
            text_hashes = hashes[tokens.bounds[i] : tokens.bounds[i + 1] - 1]
            fingerprints[i] = SimHashPrefixSums(text_hashes).fingerprints(
                len(text_hashes)
            )[0]
        for size, (index, origins) in self._by_size.items():
            indices = short_indices[n_bigrams[short_indices] < size]
            for query, entry in index.search(fingerprints[indices]):
                yield int(indices[query]), origins[entry][0], tokens.bounds[
                    indices[query]
                ]


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = DEFAULT_RULES
) -> DataFrame:
    """Return (``doc_id``, ``item_id``, ``first_word``, ``n_words``, ``similarity``) per leak.

    Each row describes the document's most similar passage, with ties going to the earliest. Word
    indices are zero-based. Items with fewer than five words, including null texts, never match
    because such short sequences occur by chance. Documents are processed independently, so null
    and duplicate ids pass through. Duplicate items count once per pass.
    """
    pass_results = (
        materialize(docs.select("doc_id", F.inline(leaks)), "leaks")
        for leaks in _leak_columns(benchmark, rules)
    )
    return reduce(DataFrame.unionByName, pass_results)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows of ``docs`` for which ``find_leaks`` reports no leaks."""
    for i, leaks in enumerate(_leak_columns(benchmark, rules)):
        docs = (materialize(docs, "uncontaminated") if i else docs).filter(
            F.size(leaks) == 0
        )
    return docs


def _leak_columns(benchmark: DataFrame, rules: LeakRules) -> Iterator[Column]:
    """Yield a leak column per pass (always at least one), fetching benchmark items lazily."""
    id_type = benchmark.select("item_id").schema[0].dataType.simpleString()
    items, n_words = {}, 0
    for item_id, text in benchmark.select("item_id", text_bytes()).toLocalIterator():
        if n_words >= rules.words_per_pass:
            yield _leak_column(ItemIndex(list(items), rules), id_type)
            items, n_words = {}, 0
        items[item_id, bytes(text)] = None
        n_words += 1 + len(text.translate(WORD_BYTES).split())
    yield _leak_column(ItemIndex(list(items), rules), id_type)


def _leak_column(index: ItemIndex, id_type: str) -> Column:
    passage_fields = "first_word: bigint, n_words: bigint, similarity: double"
    schema = f"array<struct<item_id: {id_type}, {passage_fields}>>"
    result_type = arrow_type(schema)

    def search(texts: pa.Array) -> pa.Array:
        chunks = (
            index.leaks_in(chunk.to_pylist())
            for chunk in slice_by_bytes(texts, _BATCH_BYTES)
        )
        return pa.array([leaks for chunk in chunks for leaks in chunk], result_type)

    return apply_batch_udf(search, schema, text_bytes())
