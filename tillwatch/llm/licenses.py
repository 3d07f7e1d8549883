"""Detect license notices with fuzzy matching.

A notice that allows k edits is split into k + 1 seeds. An edit affects at most one seed, so every
occurrence contains at least one exact seed match. A single Aho-Corasick pass finds all seeds. Only
the text around each hit is passed to the ``regex`` library's fuzzy matcher, which verifies the
notice and determines its span and edit distance.

Texts are compared as words: runs of digits, ASCII letters (case-insensitive) and non-ASCII
characters. Punctuation and line breaks between words therefore do not count as edits. No shuffle
is required.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame

from tillwatch.llm.batches import apply_text_udf
from tillwatch.llm.corpus import text_bytes
from tillwatch.llm.words import WORD_BYTES, word_bounds

_SCAN_SCHEMA = """struct<n_words: bigint, notices: array<struct<
    word: bigint, start: bigint, end: bigint,
    label: string, phrase: string, edits: int, score: double
>>>"""


class Notice(NamedTuple):
    """A lowercase license phrase with its label, maximum edit distance and confidence weight."""

    label: str
    phrase: str
    max_edits: int
    weight: float = 1.0


# Names of the four most common license families.
CORE_NOTICES = (
    Notice("gpl", "gnu general public license", 3),
    Notice("apache", "apache license", 2),
    Notice("cc-by", "cc by", 0, 0.7),
    Notice("mit", "mit license", 1),
)
# Additional license names, plus the opening words of notices that do not name their license.
NOTICES = (
    *CORE_NOTICES,
    Notice("agpl", "affero general public license", 3),
    Notice("all-rights-reserved", "all rights reserved", 2, 0.8),
    Notice("bsd", "bsd license", 1),
    Notice("bsd", "redistribution and use in source and binary forms", 5),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-nc", "attribution noncommercial", 3),
    Notice("cc-by-nc", "cc by nc", 0),
    Notice("cc-by-nd", "cc by nd", 0),
    Notice("cc-by-sa", "attribution sharealike", 2),
    Notice("cc-by-sa", "cc by sa", 0),
    Notice("cc0", "cc0 1 0 universal", 1),
    Notice("epl", "eclipse public license", 2),
    Notice("gfdl", "gnu free documentation license", 3),
    Notice("isc", "permission to use copy modify and or distribute this software", 5),
    Notice("lgpl", "lesser general public license", 3),
    Notice("mit", "permission is hereby granted free of charge", 4, 0.9),
    Notice("mpl", "mozilla public license", 2),
    Notice("public-domain", "into the public domain", 2, 0.7),
    Notice("unlicense", "free and unencumbered software", 3),
)


def split_into_seeds(notice: Notice) -> list[tuple[int, str]]:
    """Split the phrase into ``max_edits + 1`` seeds and return (offset, seed) pairs."""
    n_seeds = notice.max_edits + 1
    if not 0 < n_seeds <= len(notice.phrase):
        raise ValueError(f"'{notice.phrase}' cannot tolerate {notice.max_edits} edits")
    offsets = [len(notice.phrase) * i // n_seeds for i in range(n_seeds + 1)]
    return [(start, notice.phrase[start:end]) for start, end in pairwise(offsets)]


class NoticeSearch:
    """Notice matcher that combines an Aho-Corasick seed automaton with fuzzy regex verification."""

    def __init__(self, notices: Sequence[Notice]):
        if not notices:
            raise ValueError("at least one notice is needed")
        entries_by_seed = defaultdict(list)
        for notice in notices:
            for offset, seed in split_into_seeds(notice):
                entries_by_seed[seed].append((notice, offset + len(seed) - 1))
        self._seeds = ahocorasick.Automaton()
        for seed, entries in entries_by_seed.items():
            self._seeds.add_word(seed, entries)
        self._seeds.make_automaton()
        # One pattern per edit count, so the first match gives the minimum edit distance.
        self._patterns = {
            notice: [
                regex.compile(rf"(?:{regex.escape(notice.phrase)}){{e<={edits}}}")
                for edits in range(notice.max_edits + 1)
            ]
            for notice in notices
        }

    def scan(self, data: bytes) -> tuple[int, list[tuple]]:
        """Return the text's word count and its matched notices, ordered by position."""
        translated = data.translate(WORD_BYTES)
        words = translated.split()
        normalized = b" ".join(words).decode(errors="replace")
        matches = sorted(self._matches(normalized))
        if not matches:
            return len(words), []

        normalized_starts, _ = _text_word_bounds(normalized)
        starts, ends = _text_word_bounds(translated.decode(errors="replace"))
        results = []
        for start, end, edits, notice in matches:
            first, last = np.searchsorted(normalized_starts, [start, end], "right") - 1
            score = round(notice.weight * (1 - edits / len(notice.phrase)), 4)
            span = (int(first), int(starts[first]), int(ends[last]))
            results.append((*span, notice.label, notice.phrase, edits, score))
        return len(words), results

    def _matches(self, text: str) -> Iterator[tuple[int, int, int, Notice]]:
        """Yield all exact matches, plus fuzzy matches that overlap no equal or better match."""
        candidates = defaultdict(set)
        for seed_end, entries in self._seeds.iter(text):
            for notice, end_in_phrase in entries:
                candidates[notice].add(seed_end - end_in_phrase)
        for notice, positions in candidates.items():
            verified = {
                match for pos in positions for match in self._verify(text, pos, notice)
            }
            covered: set[int] = set()
            for edits, start, end in sorted(verified):
                if not edits or covered.isdisjoint(range(start, end)):
                    covered.update(range(start, end))
                    yield start, end, edits, notice

    def _verify(
        self, text: str, offset: int, notice: Notice
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (edits, start, end) for each whole-word match of the notice near ``offset``."""
        max_edits = notice.max_edits
        patterns = self._patterns[notice]

        def get_search_range(position: int) -> range:
            return range(
                max(0, position - max_edits), min(len(text), position + max_edits) + 1
            )

        for start in (
            i for i in get_search_range(offset) if i == 0 or text[i - 1] == " "
        ):
            for end in get_search_range(offset + len(notice.phrase)):
                if text[end : end + 1] in ("", " ") and patterns[-1].fullmatch(
                    text[start:end]
                ):
                    hits = (
                        bool(pattern.fullmatch(text[start:end])) for pattern in patterns
                    )
                    yield next(
                        edits for edits, hit in enumerate(hits) if hit
                    ), start, end


def _text_word_bounds(text: str) -> tuple[np.ndarray, np.ndarray]:
    return word_bounds(np.frombuffer(text.encode("utf-32-le"), np.uint32))


def find_notices(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and an array of matched ``notices`` for each row.

    Each match has the zero-based index of its first ``word``, its ``start`` and ``end`` as code
    point offsets in the original text, its ``label`` and ``phrase``, the number of ``edits``, and a
    ``score`` from 0 to 1 that decreases with more edits. Null and empty texts have no words and no
    notices. Rows are processed independently, so null and duplicate ids pass through.
    """
    scan = apply_text_udf(NoticeSearch(notices).scan, _SCAN_SCHEMA, text_bytes())
    return docs.select("doc_id", scan.alias("scan")).select("doc_id", "scan.*")
