"""Word tokenization: a word is a run of digits, case-folded ASCII letters and non-ASCII bytes."""

from __future__ import annotations

import numpy as np

SPACE = ord(" ")

# ``bytes.translate`` table that lowercases A-Z and maps every delimiter byte to a space.
WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()


def word_bounds(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of non-space symbols."""
    in_word = np.concatenate([[False], symbols != SPACE, [False]])
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    return boundaries[::2], boundaries[1::2]
