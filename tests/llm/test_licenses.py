"""Test license notice detection against brute-force phrase search and Levenshtein distance."""

import re
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import read_rows
from tests.support.compare import row_multiset
from tillwatch.llm.licenses import CORE_NOTICES, NOTICES, Notice, NoticeSearch
from tillwatch.llm.queries import license_scan

SEARCH = NoticeSearch(NOTICES)
# A random edit to a notice: (position, number of characters to delete, replacement text).
CHANGES = st.tuples(
    st.integers(0, 60), st.integers(0, 1), st.sampled_from(["", "x", "é", " "])
)


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_scan(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    matches = [
        (pos, notice.label)
        for notice in CORE_NOTICES
        for phrase in [notice.phrase.split()]
        for pos in range(len(words))
        if words[pos : pos + len(phrase)] == phrase
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first = min(starts, default=None)
    last = max(starts, default=None)
    return doc_id, len(words), len(matches), first, last, labels


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(target):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_query_matches_brute_force(spark, corpus):
    expected = Counter(reference_scan(*row) for row in read_rows(corpus))
    assert row_multiset(license_scan(spark, corpus).drop("labels", "score")) == expected


def test_reports_exact_matches_alongside_fuzzy_matches(spark, make_corpus):
    rows = [
        (1, "CC-BY cc_by\nCC BY-NC; acc by, cc byé"),
        (2, "é Apache Licence; submit license"),
        (3, "(MIT) License MIT license mit licence"),
        (4, "nothing here"),
    ]
    assert sorted(
        map(tuple, license_scan(spark, make_corpus(documents=rows)).collect())
    ) == [
        (1, 11, 3, 0, 4, "cc-by", "cc-by,cc-by-nc", 1.0),
        (2, 5, 0, None, None, "", "apache", 0.9286),
        (3, 6, 2, 0, 2, "mit", "mit", 1.0),
        (4, 2, 0, None, None, "", "", 0.0),
    ]


def test_span_offsets_refer_to_original_text():
    text = "😀 Né: the GNU  Genral\nPublik License, v3"
    _, [(word_idx, start, end, label, _, edits, _)] = SEARCH.scan(text.encode())
    assert (word_idx, text[start:end], label, edits) == (
        3,
        "GNU  Genral\nPublik License",
        "gpl",
        2,
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.sampled_from(NOTICES),
    st.lists(CHANGES, max_size=5),
    st.sampled_from(["{}", "see {} here", "a{}s"]),
)
def test_notice_matches_iff_within_max_edits(notice, edits, template):
    mutated = notice.phrase
    for pos, n_deleted, replacement in edits:
        pos %= len(mutated) + 1
        mutated = mutated[:pos] + replacement + mutated[pos + n_deleted :]
    text = template.format(mutated)
    words = split_words(text)
    ngrams = (" ".join(words[a:b]) for a, b in combinations(range(len(words) + 1), 2))
    min_edits = min(
        (edit_distance(ngram, notice.phrase) for ngram in ngrams), default=99
    )
    reported = [
        match[5] for match in SEARCH.scan(text.encode())[1] if match[4] == notice.phrase
    ]
    assert min(reported, default=None) == (
        min_edits if min_edits <= notice.max_edits else None
    )


def test_rejects_notice_too_short_for_max_edits():
    with pytest.raises(ValueError, match="tolerate"):
        NoticeSearch([Notice("short", "ab", 2)])
