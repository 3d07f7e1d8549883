"""Subtotal rows, labelled 'all'."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALL = "all"


def ensure_grand_total(
    df: DataFrame, dimensions: Sequence[str], counts: Sequence[str]
) -> DataFrame:
    """Add the grand total row if it is missing, as it is after aggregating empty input.

    The added row has 'all' in every dimension, 0 in ``counts`` and null in the other columns.
    ``df`` must have one row per combination of dimension values.
    """
    default_total = df.sparkSession.range(1, numPartitions=1).select(
        *(F.lit(ALL).alias(name) for name in dimensions)
    )
    measures = [
        F.max(name).alias(name) for name in df.columns if name not in dimensions
    ]
    merged = (
        df.unionByName(default_total, allowMissingColumns=True)
        .groupBy(*dimensions)
        .agg(*measures)
    )
    return merged.na.fill(0, list(counts))
