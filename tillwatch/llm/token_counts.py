"""Exact token counts, updated incrementally after edits without re-encoding whole documents.

A text is split at safe boundaries into segments of whole pre-tokens, whose token counts sum to the
text's total. The segments are the leaves of a segment tree in which each node stores its subtree's
character and token counts. An edit locates the affected leaves by character offset, re-encodes
only those, and updates their ancestors.

The trees are ordinary columns, so they can be stored with the corpus and edited by later jobs.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.batches import arrow_type, apply_batch_udf, apply_text_udf
from tillwatch.llm.corpus import text_bytes, text_or_empty
from tillwatch.llm.tokenizer import SAFE_SPLIT_PATTERN, ByteBpe
from tillwatch.operators.joins import skew_join

SEGMENT_CHARS = 128
# A safe split point depends on the next two characters, so editing them may invalidate it.
CONTEXT_CHARS = 2
# Maximum number of new segments merged into one leaf before the tree is rebuilt.
MAX_SEGMENTS_PER_LEAF = 4

CHARS, TOKENS = 0, 1
_SEGMENT = re.compile(rf".{{{SEGMENT_CHARS},}}?(?:{SAFE_SPLIT_PATTERN})|.+", re.DOTALL)
_TREE = "struct<chars: array<int>, tokens: array<int>>"
_EDITED = (
    f"struct<text: string, tree: {_TREE}, n_edits: bigint, n_reencoded_chars: bigint>"
)


class Edit(NamedTuple):
    """Replaces the code points from ``start`` up to but not including ``end``."""

    start: int
    end: int
    replacement: str


class SegmentTree:
    """Character and token sums in two rows. Node 1 is the root; n has children 2n and 2n + 1."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums
        self.first_leaf = sums.shape[1] // 2

    @classmethod
    def over(cls, leaves: np.ndarray) -> SegmentTree:
        level_size = 1 << max(0, leaves.shape[1] - 1).bit_length()
        sums = np.zeros((2, 2 * level_size), np.int32)
        sums[:, level_size : level_size + leaves.shape[1]] = leaves
        while level_size > 1:
            children = sums[:, level_size : 2 * level_size]
            sums[:, level_size // 2 : level_size] = children[:, ::2] + children[:, 1::2]
            level_size //= 2
        return cls(sums)

    def leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return (node, start, end) of the leaf containing ``position``, clamped to the text."""
        char_counts, node, start = self.sums[CHARS], 1, 0
        position = max(0, min(position, int(char_counts[1]) - 1))
        while node < self.first_leaf:
            node *= 2
            if start + char_counts[node] <= position:
                start += int(char_counts[node])
                node += 1
        return node, start, start + int(char_counts[node])

    def replace(self, first: int, last: int, segments: np.ndarray) -> None:
        """Distribute new segments over a range of leaves and update their ancestors in place."""
        self.sums[:, first : last + 1] = 0
        for i, segment in enumerate(segments.T):
            self.sums[:, first + i * (last + 1 - first) // segments.shape[1]] += segment
        while first > 1:
            first, last = first // 2, last // 2
            children = self.sums[:, 2 * first : 2 * last + 2]
            self.sums[:, first : last + 1] = children[:, ::2] + children[:, 1::2]

    def spliced(self, first: int, last: int, segments: np.ndarray) -> SegmentTree:
        """Return a new tree with a range of leaves replaced by one leaf per segment."""
        before = self.sums[:, self.first_leaf : first]
        after = self.sums[:, last + 1 :]
        leaves = np.hstack([before, segments, after])
        return SegmentTree.over(leaves[:, leaves[CHARS] > 0])


def measure_segments(text: str, tokenizer: ByteBpe) -> np.ndarray:
    """Return the character and token counts of each segment as a two-row array."""
    segments = _SEGMENT.findall(text)
    token_counts = [len(tokenizer.encode(segment)) for segment in segments]
    return np.array([list(map(len, segments)), token_counts], np.int32)


def edit_tree(
    text: str, tree: SegmentTree, edits: Sequence[Edit], tokenizer: ByteBpe
) -> tuple[SegmentTree, int]:
    """Return the tree for the edited text and the number of characters re-encoded.

    The edits must be sorted and non-overlapping. The input tree may be mutated; do not reuse it.
    """
    n_reencoded_chars = 0
    # Process right to left so that the remaining offsets stay valid.
    for start, end, region_edits in reversed(_affected_regions(tree, edits)):
        region_text = _apply_text_edits(text, region_edits, start, end)
        segments = measure_segments(region_text, tokenizer)
        n_reencoded_chars += len(region_text)
        first = tree.leaf_at(start)[0]
        last = tree.leaf_at(end - 1)[0]
        if segments.shape[1] <= MAX_SEGMENTS_PER_LEAF * (last + 1 - first):
            tree.replace(first, last, segments)
        else:
            tree = tree.spliced(first, last, segments)
    return tree, n_reencoded_chars


def normalize_edits(edits: Iterable[dict | None], n_chars: int) -> Iterator[Edit]:
    """Yield valid edits sorted, deduplicated and clamped to the text after the previous edit."""
    valid_edits = (
        Edit(edit["start"], edit["end"], edit["replacement"] or "")
        for edit in edits
        if edit and edit["start"] is not None and edit["end"] is not None
    )
    cursor = 0
    for edit in sorted(set(valid_edits)):
        start = min(max(edit.start, cursor), n_chars)
        cursor = min(max(edit.end, start), n_chars)
        yield Edit(start, cursor, edit.replacement)


def _affected_regions(
    tree: SegmentTree, edits: Sequence[Edit]
) -> list[tuple[int, int, list[Edit]]]:
    """Group edits into leaf-aligned ranges whose boundaries remain safe split points."""
    regions: list[tuple[int, int, list[Edit]]] = []
    for edit in edits:
        _, start, _ = tree.leaf_at(edit.start - CONTEXT_CHARS)
        _, _, end = tree.leaf_at(edit.end)
        region_edits = []
        if regions and (start < regions[-1][1] or start == end):
            start, _, region_edits = regions.pop()
        region_edits.append(edit)
        regions.append((start, end, region_edits))
    return regions


def _apply_text_edits(text: str, edits: Sequence[Edit], start: int, end: int) -> str:
    parts = []
    for edit in edits:
        parts += [text[start : edit.start], edit.replacement]
        start = edit.end
    return "".join([*parts, text[start:end]])


def count_tokens(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Return each row's ``doc_id``, ``text``, segment ``tree`` and ``n_tokens``.

    Null and empty texts have no tokens. Rows are independent, so null and duplicate ids pass
    through, and nothing is shuffled.
    """

    def build_tree(data: bytes) -> tuple[np.ndarray, ...]:
        segments = measure_segments(data.decode(errors="replace"), tokenizer)
        return tuple(SegmentTree.over(segments).sums)

    tree_col = apply_text_udf(build_tree, _TREE, text_bytes())
    trees_df = docs.select(
        "doc_id", text_or_empty().alias("text"), tree_col.alias("tree")
    )
    return trees_df.withColumn("n_tokens", _total_tokens())


def apply_edits(counted_df: DataFrame, edits: Column, tokenizer: ByteBpe) -> DataFrame:
    """Edit counted documents, adding ``n_edits``, ``n_reencoded_chars`` and ``n_tokens_before``.

    ``edits`` is an array of (start, end, replacement), with code point offsets into the original
    text. A null array is a no-op, a null replacement deletes, edits without a start or end are
    skipped, and duplicates are applied once. Out-of-range offsets are clamped to the text. Where
    edits overlap, the later one replaces only the part not covered by the earlier one.
    """
    result_type = arrow_type(_EDITED)

    def edit_document(
        data: pa.Scalar, sums: pa.Scalar, raw_edits: pa.Scalar
    ) -> tuple | None:
        if not data.is_valid:
            return None
        text = data.as_py().decode(errors="replace")
        valid_edits = list(normalize_edits(raw_edits.as_py(), len(text)))
        tree = SegmentTree(np.array([row.values.to_numpy() for row in sums.values()]))
        tree, n_reencoded_chars = edit_tree(text, tree, valid_edits, tokenizer)
        return (
            _apply_text_edits(text, valid_edits, 0, len(text)),
            tuple(tree.sums),
            len(valid_edits),
            n_reencoded_chars,
        )

    def edit_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(list(map(edit_document, *arrays)), result_type)

    # Null out texts without edits to avoid serializing them to Python.
    text_to_edit = F.when(F.size("edits") > 0, text_bytes())
    edited = apply_batch_udf(
        edit_batch, _EDITED, text_to_edit, F.col("tree"), F.col("edits")
    )
    unchanged = F.struct("text", "tree", F.lit(0), F.lit(0)).cast(_EDITED)
    return (
        counted_df.select("doc_id", "text", "tree", edits.alias("edits"))
        .withColumns(
            {
                "result": F.coalesce(edited, unchanged),
                "n_tokens_before": _total_tokens(),
            }
        )
        .select("doc_id", "result.*", "n_tokens_before")
        .withColumn("n_tokens", _total_tokens())
    )


def apply_edit_table(
    counted_df: DataFrame, edits_df: DataFrame, tokenizer: ByteBpe
) -> DataFrame:
    """Run ``apply_edits`` with a table of (``doc_id``, ``start``, ``end``, ``replacement``).

    Edits with a null or unmatched ``doc_id`` are ignored. Each document's edits, like its text,
    must fit in memory.
    """
    grouped_df = (
        edits_df.filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("start", "end", "replacement")).alias("edits"))
    )
    joined_df = skew_join(
        counted_df.select("doc_id", "text", "tree"), grouped_df, "doc_id"
    )
    return apply_edits(joined_df, F.col("edits"), tokenizer)


def _total_tokens() -> Column:
    return F.col("tree.tokens")[1].cast("bigint")
