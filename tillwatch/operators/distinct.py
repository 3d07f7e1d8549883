"""Multiple exact, conditional distinct counts in a single pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DistinctCount(NamedTuple):
    """A count of the distinct non-null values of ``key`` among rows matching ``where``."""

    key: str
    where: Column


def count_distinct_where(
    df: DataFrame, group: Sequence[str], counts: Mapping[str, DistinctCount]
) -> DataFrame:
    """Return one row per group with a column for each conditional distinct count.

    A count is null if no row matches, and 0 if all matching rows have null keys.

    Multiple ``count_distinct`` calls expand every row once per count. This instead expands each row
    once per key column, aggregates to one set of flags per key value, and counts the flags. Both
    steps use partial aggregation, so neither a hot group nor a hot key overloads a single task.
    """
    keys = list(dict.fromkeys(spec.key for spec in counts.values()))
    flagged = df.select(
        *group, *keys, *(spec.where.alias(name) for name, spec in counts.items())
    )
    flags_by_value = flagged.groupingSets(
        [[*group, key] for key in keys], *group, *keys
    ).agg(*(F.bool_or(name).alias(name) for name in counts))
    return flags_by_value.groupBy(*group).agg(
        *(
            F.when(
                F.bool_or(name), F.count(F.when(F.col(name), F.col(spec.key)))
            ).alias(name)
            for name, spec in counts.items()
        )
    )
