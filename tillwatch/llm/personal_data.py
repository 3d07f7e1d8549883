"""Detect and mask personal data (PII).

Candidate spans are matched by regular expression, validated (for example with a Luhn or mod-97
checksum) and scored using the surrounding words. Email addresses, IPv4 addresses, long card numbers
and international phone numbers are *core* kinds and are reported regardless of score. Other kinds
are prone to false positives and must score at least ``min_score``. These include the *run-on*
kinds: card and phone numbers adjacent to other digits, such as an expiry date, which cause the full
digit sequence to fail validation.

All patterns run in time linear in the text length, and no shuffle is needed. Offsets are zero-based
code point indices with an exclusive end.
"""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.batches import apply_text_udf
from tillwatch.llm.corpus import text_bytes

CORE_KINDS = ("email", "ip", "card", "phone")
MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3

_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"
_EDITS_SCHEMA = "array<struct<start: bigint, end: bigint, replacement: string>>"
_DIGITS = "0123456789"
_WORD = regex.compile(r"\p{L}+")

# Words suggesting that a nearby number or address is not personal data.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "dummy example invoice isbn order placeholder sample serial sku test version".split()
)
_CARD_WORDS = "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
_PHONE_WORDS = (
    "call cell fax mobile phone tel telefon telephone teléfono téléphone whatsapp"
)
_HOST_WORDS = "address client host ip login server"


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    compact = iban.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _is_card(found: str, fewest: int, most: int) -> bool:
    digits = found.replace(" ", "").replace("-", "")
    return fewest <= len(digits) <= most and passes_luhn(digits)


def _is_phone(found: str) -> bool:
    return 8 <= sum(map(found.count, _DIGITS)) <= 15


def _is_ipv4(found: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(found: str) -> bool:
    try:
        ipaddress.IPv6Address(found)
    except ValueError:
        return False
    return sum(map(bool, found.split(":"))) >= 3


def _is_ssn(found: str) -> bool:
    area, group, serial = map(int, found.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_secret(found: str) -> bool:
    """Check for enough character variety to rule out plain words and masked values."""
    return (
        len(set(found)) >= 6
        and any(map(str.isdigit, found))
        and any(map(str.isalpha, found))
    )


@dataclass(frozen=True)
class Detector:
    """Detection rules for one kind of personal data.

    Attributes:
        cues: Prefilter characters. A text is searched only if it contains at least one.
        score: Base score of a validated span, before the context adjustment.
        context: Space-separated words that raise the score when they occur near a match.
        may_run_on: Whether to allow overlapping matches and retry invalid ones by dropping trailing
            groups one at a time. Requires a pattern with a bounded match length.
    """

    kind: str
    cues: str
    pattern: regex.Pattern
    confirm: Callable[[str], bool]
    score: float
    context: str
    may_run_on: bool = False

    def spans(self, text: str) -> Iterator[Span]:
        for match in self.pattern.finditer(text, overlapped=self.may_run_on):
            candidate = match[0]
            while candidate and not self.confirm(candidate):
                candidate = (
                    candidate.rpartition(" ")[0].rstrip(" ().-")
                    if self.may_run_on
                    else ""
                )
            if candidate:
                start = match.start()
                end = match.start() + len(candidate)
                yield Span(self.kind, start, end, self._score_at(text, start, end))

    def _score_at(self, text: str, start: int, end: int) -> float:
        window = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
        words = set(_WORD.findall(window.lower()))
        evidence = words.isdisjoint(_NEGATIVE_CONTEXT_WORDS) - words.isdisjoint(
            self.context.split()
        )
        return round(min(1.0, self.score + CONTEXT_WEIGHT * evidence), 2)


def _separated_run_pattern(chars: str, separators: str) -> str:
    """Build a constant-memory regex equivalent to ``[chars]([separators]?[chars])*``."""
    return rf"(?=[{chars}])[{chars}{separators}]*?[{chars}](?![{separators}]?[{chars}])"


_DIGIT_GROUPS = regex.compile(r"[0-9][ -]?" + _separated_run_pattern("0-9", r" \-"))
_DOMAIN = r"[A-Za-z0-9-]++\." + _separated_run_pattern(r"A-Za-z0-9\-", ".")

# When a match fails, (*SKIP) resumes after the consumed run instead of retrying at each character.
DETECTORS = (
    Detector(
        kind="email",
        cues="@",
        pattern=regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@" + _DOMAIN),
        confirm=bool,
        score=0.8,
        context="contact correo courriel email kontakt mail write",
    ),
    Detector(
        kind="ip",
        cues=_DIGITS,
        pattern=regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"),
        confirm=_is_ipv4,
        score=0.6,
        context=_HOST_WORDS,
    ),
    Detector(
        kind="card",
        cues=_DIGITS,
        pattern=_DIGIT_GROUPS,
        confirm=partial(_is_card, fewest=16, most=19),
        score=0.7,
        context=_CARD_WORDS,
    ),
    Detector(
        kind="phone",
        cues="+",
        pattern=regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
        confirm=_is_phone,
        score=0.7,
        context=_PHONE_WORDS,
    ),
    Detector(
        kind="iban",
        cues=_DIGITS,
        pattern=regex.compile(
            r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
        ),
        confirm=passes_mod_97,
        score=0.85,
        context="account bank compte cuenta iban konto transfer",
        may_run_on=True,
    ),
    Detector(
        kind="short_card",
        cues=_DIGITS,
        pattern=_DIGIT_GROUPS,
        confirm=partial(_is_card, fewest=13, most=15),
        score=0.4,
        context=_CARD_WORDS,
    ),
    Detector(
        kind="run_on_card",
        cues=_DIGITS,
        pattern=regex.compile(
            r"[2-6](?<!\w.)[0-9]{3}(?:(?:[ -]?[0-9]{4}){3}|[ -]?[0-9]{6}[ -]?[0-9]{4,5})\b"
        ),
        confirm=partial(_is_card, fewest=14, most=16),
        score=0.4,
        context=_CARD_WORDS,
        may_run_on=True,
    ),
    Detector(
        kind="run_on_phone",
        cues="+",
        pattern=regex.compile(r"\+[1-9][\x20().0-9-]{6,24}[0-9]\b"),
        confirm=_is_phone,
        score=0.5,
        context=_PHONE_WORDS,
        may_run_on=True,
    ),
    Detector(
        kind="ssn",
        cues=_DIGITS,
        pattern=regex.compile(r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        confirm=_is_ssn,
        score=0.4,
        context="security social ssn taxpayer",
    ),
    Detector(
        kind="local_phone",
        cues=_DIGITS,
        pattern=regex.compile(
            r"(?:\([0-9]{2,5}\) ?|\b[0-9]{2,5}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}\b"
        ),
        confirm=_is_phone,
        score=0.35,
        context=_PHONE_WORDS,
    ),
    Detector(
        kind="ipv6",
        cues=":",
        pattern=regex.compile(
            r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
        ),
        confirm=_is_ipv6,
        score=0.6,
        context=_HOST_WORDS,
    ),
    Detector(
        kind="secret",
        cues="=:",
        pattern=regex.compile(
            r"""(?i)(?:key|passwd|password|secret|token)["']? ?[=:] ?["']?\K[\w+/=!@#$%&*-]{8,}+"""
        ),
        confirm=_is_secret,
        score=0.5,
        context="access api auth passwd password private secret token",
    ),
)


def detect_spans(text: str, min_score: float = MIN_SCORE) -> list[Span]:
    """Return the personal data spans in ``text``, in ``DETECTORS`` order and then by start offset.

    Core kinds use leftmost non-overlapping matches, and matches that fail validation are not
    retried in a shorter form. Non-core spans fully covered by earlier spans, such as the local part
    of a phone number, are dropped.
    """
    matched_cues = {
        cues for cues in {d.cues for d in DETECTORS} if any(cue in text for cue in cues)
    }
    spans, covered = [], bytearray(len(text))
    for detector in (d for d in DETECTORS if d.cues in matched_cues):
        for span in detector.spans(text):
            is_new = not all(covered[span.start : span.end])
            if span.kind in CORE_KINDS or (span.score >= min_score and is_new):
                spans.append(span)
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
    return spans


def build_masks(text: str, min_score: float = MIN_SCORE) -> list[tuple[int, int, str]]:
    """Return (start, end, placeholder) masks ordered by start offset.

    Overlapping spans are merged and use the first span's kind as the placeholder.
    """
    masks: list[tuple[int, int, str]] = []
    for span in sorted(
        detect_spans(text, min_score), key=lambda span: (span.start, -span.end)
    ):
        if masks and span.start < masks[-1][1]:
            start, end, placeholder = masks[-1]
            masks[-1] = (start, max(end, span.end), placeholder)
        else:
            masks.append((span.start, span.end, f"<{span.kind.upper()}>"))
    return masks


def _mask_text(data: bytes, min_score: float) -> str:
    text = data.decode(errors="replace")
    parts = []
    position = 0
    for start, end, placeholder in build_masks(text, min_score):
        parts += [text[position:start], placeholder]
        position = end
    return "".join([*parts, text[position:]])


def find_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, an array of (kind, start, end, score).

    Null and empty texts have no spans. Rows are processed independently, so null and duplicate ids
    are preserved.
    """
    spans = apply_text_udf(
        lambda data: detect_spans(data.decode(errors="replace"), min_score),
        _SPANS_SCHEMA,
        text_bytes(),
    )
    return docs.select("doc_id", spans.alias("spans"))


def masking_edits(min_score: float = MIN_SCORE) -> Column:
    """Return a column of (start, end, replacement) edits that mask personal data in ``text``."""
    return apply_text_udf(
        lambda data: build_masks(data.decode(errors="replace"), min_score),
        _EDITS_SCHEMA,
        text_bytes(),
    )


def mask_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace personal data in ``text`` with placeholders such as ``<EMAIL>``, preserving nulls."""
    masked = apply_text_udf(
        partial(_mask_text, min_score=min_score), "string", text_bytes()
    )
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), masked))
