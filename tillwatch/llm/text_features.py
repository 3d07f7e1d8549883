"""Document-level text quality features for any language with space-delimited words."""

from __future__ import annotations

import math
import string
from collections import Counter
from itertools import islice
from operator import eq
from typing import NamedTuple

# Added to each denominator so that one unusual word does not dominate a very short text.
_SMOOTHING_WORDS = 4
_SMOOTHING_BYTES = 24


def _classify_byte(byte: int) -> str:
    character = chr(byte)
    if byte > 127 or character.islower():
        return "a"
    if character.isalnum():
        return "A" if character.isupper() else "0"
    if character in string.whitespace:
        return " "
    return "." if character in ".,;:?'\"()-" else "#"


# ``bytes.translate`` table of classes: letter, uppercase, digit, whitespace, punctuation or symbol.
_BYTE_CLASSES = "".join(map(_classify_byte, range(256))).encode()


class TextFeatures(NamedTuple):
    """A text's word and byte ratios and its log-scaled length, all between 0 and 1."""

    capitals_in_a_row: float
    symbols: float
    digits: float
    punctuation: float
    white_space: float
    words_ending_in_a_symbol: float
    words_said_twice: float
    commonest_word: float
    repeated_word_triples: float
    repeated_lines: float
    length: float


def features_of(data: bytes) -> TextFeatures:
    """Compute a text's quality features. All are zero for an empty text."""
    byte_classes = data.translate(_BYTE_CLASSES) + b" "
    words = data.lower().split()
    lines = data.splitlines()
    n_bytes = len(data) + _SMOOTHING_BYTES
    n_words = len(words) + _SMOOTHING_WORDS
    trigram_hashes = set(
        map(
            hash,
            zip(*(islice(words, offset, None) for offset in range(3)), strict=False),
        )
    )
    return TextFeatures(
        capitals_in_a_row=2 * byte_classes.count(b"AA") / n_bytes,
        symbols=byte_classes.count(b"#") / n_bytes,
        digits=byte_classes.count(b"0") / n_bytes,
        punctuation=byte_classes.count(b".") / n_bytes,
        white_space=(byte_classes.count(b" ") - 1) / n_bytes,
        words_ending_in_a_symbol=byte_classes.count(b"# ") / n_words,
        words_said_twice=sum(map(eq, words, islice(words, 1, None))) / n_words,
        commonest_word=(max(Counter(words).values(), default=1) - 1) / n_words,
        repeated_word_triples=(max(0, len(words) - 2) - len(trigram_hashes)) / n_words,
        repeated_lines=(sum(map(len, lines)) - sum(map(len, set(lines)))) / n_bytes,
        length=min(1.0, math.log10(1 + len(words)) / 6),
    )
