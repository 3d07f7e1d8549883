"""Suffix array construction with the DC3 algorithm (difference cover {1, 2} modulo 3).

Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction" (2006).
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_PREFIX_BATCH_SIZE = 2**12


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix offsets of a non-negative integer array, in lexicographic suffix order."""
    n = len(symbols)
    text = np.zeros(n + 3, np.int64)
    text[:n] = symbols
    text[:n] += 1
    alphabet_size = int(text.max()) + 1
    n_ranks = n + 1
    pairs = text[:-1] * alphabet_size + text[1:]
    if alphabet_size**2 * max(alphabet_size, n_ranks) >= 2**63:
        pairs = np.unique(pairs, return_inverse=True)[1]

    # Sort the sampled triples. The last triple of residue 1 must extend past the end of the text,
    # so that comparisons in the recursive call never cross into residue 2.
    sample = np.concatenate([np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)])
    triples, order = _sort_with_indices(
        pairs[sample] * alphabet_size + text[2:][sample]
    )
    is_new_triple = triples[1:] != triples[:-1]

    # Break ties by recursing on the triples' ranks.
    if not is_new_triple.all():
        triple_ranks = np.zeros_like(sample)
        triple_ranks[order[1:]] = np.cumsum(is_new_triple)
        order = suffix_array(triple_ranks)
    sample = sample[order]
    sample = sample[sample < n]
    rank = np.zeros(n + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    # Merge in the non-sample suffixes. Shifting any two by one or two symbols puts both in the sample.
    def one_symbol_key(starts: np.ndarray) -> np.ndarray:
        return text[starts] * n_ranks + rank[1:][starts]

    def two_symbol_key(starts: np.ndarray) -> np.ndarray:
        return pairs[starts] * n_ranks + rank[2:][starts]

    nonsample_keys, order = _sort_with_indices(one_symbol_key(np.arange(0, n, 3)))
    nonsample = 3 * order
    residues = sample - sample // 3 * 3
    insert_indices = np.searchsorted(
        one_symbol_key(sample.compress(residues == 1)), nonsample_keys
    )
    insert_indices += np.searchsorted(
        two_symbol_key(sample.compress(residues == 2)), two_symbol_key(nonsample)
    )
    return np.insert(sample, insert_indices, nonsample)


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    Each key and index are packed into one integer when they fit, which sorts much faster.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed >> index_bits, packed & (1 << index_bits) - 1


def repeated_starts(
    data: np.ndarray, eligible_mask: np.ndarray, length: int
) -> np.ndarray:
    """Flag eligible offsets whose next ``length`` bytes also occur at another eligible offset.

    Suffixes with the same prefix are adjacent in the suffix array, so each is only compared with
    the next. Every eligible offset must be at least ``length`` bytes from the end.
    """
    starts = suffix_array(data)
    starts = starts[eligible_mask[starts]]
    is_repeated = np.zeros(len(data), bool)
    for batch_offset in range(0, len(starts) - 1, _PREFIX_BATCH_SIZE):
        batch = starts[batch_offset : batch_offset + _PREFIX_BATCH_SIZE + 1]
        prefixes = sliding_window_view(data, length)[batch]
        matches_next = (prefixes[:-1] == prefixes[1:]).all(axis=1)
        is_repeated[batch[:-1][matches_next]] = is_repeated[batch[1:][matches_next]] = (
            True
        )
    return is_repeated
