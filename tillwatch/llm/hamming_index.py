"""Multi-index hashing for Hamming radius search over 64-bit fingerprints.

Fingerprints are split into four 16-bit blocks. Two fingerprints within distance r differ by at
most r // 4 bits in at least one block. Each block's table indexes a fingerprint under every value
within r // 4 bits of its own, so four lookups find all matches (Norouzi et al., "Fast Search in
Hamming Space with Multi-Index Hashing", 2012).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tillwatch.llm.batches import lengths_to_offsets, concat_ranges, chunk_ranges

BLOCKS = 4
_BLOCK_VALUES = 2**16
_COMPARISON_BATCH_SIZE = 2**20


class HammingIndex:
    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // BLOCKS]
        self._tables = []
        for block in _split_blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            offsets = lengths_to_offsets(
                np.bincount(keys, minlength=_BLOCK_VALUES)
            ).astype(np.int32)
            entries = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append((np.diff(offsets) > 0, offsets, entries))

    def search(self, queries: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield (query index, entry index) pairs within the radius, once per matching block."""
        for block, table in zip(_split_blocks(queries), self._tables, strict=True):
            occupied, offsets, entries = table
            hit_indices = np.flatnonzero(occupied.take(block))
            keys = block[hit_indices].astype(np.intp)
            starts = offsets[keys]
            counts = offsets[keys + 1] - starts
            for first, end in chunk_ranges(
                lengths_to_offsets(counts), _COMPARISON_BATCH_SIZE
            ):
                query_idx = np.repeat(hit_indices[first:end], counts[first:end])
                entry_idx = entries[concat_ranges(starts[first:end], counts[first:end])]
                distance = np.bitwise_count(
                    queries[query_idx] ^ self._fingerprints.take(entry_idx)
                )
                matches = np.flatnonzero(distance <= self._radius)
                yield from zip(
                    query_idx[matches].tolist(),
                    entry_idx[matches].tolist(),
                    strict=True,
                )


def _split_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, BLOCKS).T
