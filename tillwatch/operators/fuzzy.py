"""A fuzzy join that finds all names within edit distance 2, without a cross join.

Each name is split into short segments. Two edits affect at most two segments, so for some pair of
segments the text before, between and after them is unchanged apart from its offset. Each target is
indexed under one signature per pair, and each probe looks up every pair at every possible offset.
The signatures act as blocking keys: edit distance is computed only for names that share one. Such
names agree in all but about four characters, so a common prefix such as a trade name does not
create a large bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.arrays import explode_range
from tillwatch.functions.numbers import clamp, truncating_div, ceil_div

MAX_EDITS = 2

# Possible length changes that the edits can cause in the first and second segment of a pair.
_SEGMENT_LENGTH_DELTAS = [
    (first, second)
    for first in range(-MAX_EDITS, MAX_EDITS + 1)
    for second in range(-MAX_EDITS, MAX_EDITS + 1)
    if abs(first) + abs(second) <= MAX_EDITS
]
# Segments are one character in short names and two in longer ones. Very long names get longer
# segments instead of more of them, which bounds the number of signatures per name.
_SHORT_NAME_LENGTH = 8
_MAX_SEGMENTS = 64


def find_closest_names(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each probe's ``name`` with its matching targets' other columns and edit ``distance``.

    ``name`` must be unique in both inputs, and ``targets`` must have a unique ``target_id``. A
    probe with an exact match gets only that target. Any other probe gets every target within
    ``MAX_EDITS`` insertions, deletions and substitutions of code points.
    """
    exact_matches = (
        probes.select("name").join(targets, "name").withColumn("distance", F.lit(0))
    )
    unmatched_probes = probes.join(targets, "name", "left_anti")
    index = _build_signatures(targets, [(0, 0)]).select("signature", "target_id")
    fuzzy_matches = (
        _build_signatures(unmatched_probes, _SEGMENT_LENGTH_DELTAS)
        .join(index, "signature")
        .select("name", "target_id")
        .distinct()
        .join(targets.withColumnRenamed("name", "target"), "target_id")
        .withColumn("distance", F.levenshtein("name", "target", MAX_EDITS))
        .filter(F.col("distance") >= 0)
    )
    return exact_matches.unionByName(fuzzy_matches.drop("target"))


def _build_signatures(
    names: DataFrame, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Return one signature row per name, segment pair and pair of length deltas."""
    target_length = F.col("target_length")
    num_segments = F.col("segments")
    first, second = F.col("first"), F.col("second")

    def segment_offset(segment: Column) -> Column:
        return truncating_div(
            segment.cast("bigint") * target_length, num_segments
        ).cast("int")

    def slice_segments(start: Column, end: Column, shift: Column) -> Column:
        return F.substring(
            "name",
            segment_offset(start) + shift + 1,
            segment_offset(end) - segment_offset(start),
        )

    shifts = [
        F.struct(F.lit(a).alias("middle_shift"), F.lit(a + b).alias("tail_shift"))
        for a, b in length_deltas
    ]
    desired_segments = F.greatest(
        F.least(target_length, F.lit(_SHORT_NAME_LENGTH)), ceil_div(target_length, 2)
    )
    unchanged_substrings = [
        slice_segments(F.lit(0), first, F.lit(0)),
        slice_segments(first + 1, second, F.col("middle_shift")),
        slice_segments(second + 1, num_segments, F.col("tail_shift")),
    ]
    return (
        names.select("*", F.inline(F.array(*shifts)))
        .withColumn("target_length", F.length("name") - F.col("tail_shift"))
        .filter(target_length >= 0)
        .withColumn("segments", clamp(desired_segments, 2, _MAX_SEGMENTS).cast("int"))
        .withColumn("first", explode_range(0, num_segments - 2))
        .withColumn("second", explode_range(first + 1, num_segments - 1))
        .withColumn(
            "signature", F.xxhash64(target_length, first, second, *unchanged_substrings)
        )
    )
