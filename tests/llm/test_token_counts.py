"""Tests that token counts before and after edits match a full re-encoding of the text."""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, generate_text, read_rows
from tests.support.compare import row_multiset
from tests.support.frames import create_dataframe
from tillwatch.llm import token_counts
from tillwatch.llm.personal_data import build_masks
from tillwatch.llm.queries import edit_aware_token_counts
from tillwatch.llm.token_counts import (
    Edit,
    SegmentTree,
    apply_edit_table,
    count_tokens,
    edit_tree,
    measure_segments,
    normalize_edits,
)
from tillwatch.sources.workspace import materialize

TEXT_FRAGMENTS = [
    *" \n\t'!7é漢😀\xa0\x1c\x85",
    "  ",
    " the",
    "ing",
    "'s",
    "ll",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
EDITS = st.lists(
    st.fixed_dictionaries(
        {"start": st.integers(-2, 70), "end": st.integers(-2, 70), "replacement": TEXTS}
    ),
    max_size=4,
)


def edited(text: str, edits) -> str:
    for start, end, replacement in reversed(edits):
        text = text[:start] + replacement + text[end:]
    return text


@settings(max_examples=300, deadline=None, database=None)
@given(TEXTS | st.text())
def test_fast_encoder_matches_reference_token_ids(tokenizer, plain_ids, text):
    assert tokenizer.encode(text).tolist() == plain_ids(text)


@pytest.mark.parametrize("run", ["a", " ", "\n", "漢"])
def test_encodes_very_long_pre_tokens(tokenizer, plain_ids, run):
    text = f"before {run * 60_000}after"
    assert tokenizer.encode(text).tolist() == plain_ids(text)


@settings(max_examples=600, deadline=None, database=None)
@given(TEXTS, st.lists(EDITS, max_size=3))
def test_segment_tree_counts_are_exact_after_arbitrary_edits(
    tokenizer, plain_ids, text, revisions
):
    with pytest.MonkeyPatch.context() as patch:
        # Use the minimum segment length so that nearly every edit is next to a segment boundary.
        min_segment_pattern = token_counts._SEGMENT.pattern.replace(
            str(token_counts.SEGMENT_CHARS), "1"
        )
        patch.setattr(
            token_counts, "_SEGMENT", re.compile(min_segment_pattern, re.DOTALL)
        )
        tree = SegmentTree.over(measure_segments(text, tokenizer))
        for raw_edits in revisions:
            edits = list(normalize_edits(raw_edits, len(text)))
            tree, _ = edit_tree(text, tree, edits, tokenizer)
            text = edited(text, edits)
            assert tree.sums[:, 1].tolist() == [len(text), len(plain_ids(text))]
            assert np.array_equal(
                tree.sums, SegmentTree.over(tree.sums[:, tree.first_leaf :]).sums
            )


def test_edit_reencodes_only_nearby_text(tokenizer, plain_ids):
    text = generate_text("long", 5_000)
    edits = [Edit(100, 105, "new"), Edit(20_000, 25_000, " gone ")]
    tree = SegmentTree.over(measure_segments(text, tokenizer))
    tree, n_encoded = edit_tree(text, tree, edits, tokenizer)
    assert tree.sums[1, 1] == len(plain_ids(edited(text, edits))) and n_encoded < 600


def test_edit_aware_token_counts_match_full_reencoding(spark, corpus, plain_ids):
    expected = Counter()
    for doc_id, text in read_rows(corpus):
        masks = build_masks(text or "")
        masked = edited(text or "", masks)
        expected[doc_id, len(plain_ids(text)), len(masks), len(plain_ids(masked))] += 1
    assert (
        row_multiset(edit_aware_token_counts(spark, corpus).drop("n_reencoded_chars"))
        == expected
    )


def test_applies_edge_case_edits_to_materialized_trees(spark, tokenizer, plain_ids):
    docs_df = documents(
        spark, [(1, "one two three"), (2, None), (3, "as it was"), (None, "no id")]
    )
    edge_cases = [
        (1, 4, 7, "2"),
        (1, 4, 7, "2"),
        (1, 6, 99, None),
        (1, None, 2, "x"),
        (2, 5, 1, "new"),
    ]
    schema = "doc_id bigint, start int, end int, replacement string"
    edits_df = create_dataframe(
        spark, schema, [*edge_cases, (None, 0, 1, "x"), (9, 0, 1, "x")]
    )
    result_df = apply_edit_table(
        materialize(count_tokens(docs_df, tokenizer), "trees"), edits_df, tokenizer
    )
    expected_texts = {1: "one 2", 2: "new", 3: "as it was", None: "no id"}
    assert set(row_multiset(result_df.select("doc_id", "text", "n_tokens"))) == {
        (doc_id, text, len(plain_ids(text))) for doc_id, text in expected_texts.items()
    }
