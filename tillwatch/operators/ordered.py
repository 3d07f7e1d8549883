"""Running aggregates, exact quantiles and top-k lists for groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwatch.functions.numbers import truncating_div, ceil_div, zero_fill
from tillwatch.operators.sizing import has_small_inputs
from tillwatch.sources.workspace import materialize


class MergeableAggregate(NamedTuple):
    """An aggregate that supports partial aggregation: ``merge`` combines two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column | str) -> MergeableAggregate:
    return MergeableAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def lowest(value: Column | str) -> MergeableAggregate:
    return MergeableAggregate(value, F.min, F.least)


def highest(value: Column | str) -> MergeableAggregate:
    return MergeableAggregate(value, F.max, F.greatest)


def with_running_aggregates(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    preceding: Mapping[str, MergeableAggregate],
    overall: Mapping[str, MergeableAggregate] | None = None,
) -> DataFrame:
    """Add aggregates over the preceding rows in each row's group, and over the whole group.

    ``order`` must be unique within a group, and a group's first row gets null for ``preceding``.

    A window sorts a whole group in one task, so large inputs are range-partitioned into evenly
    sized slices. The window runs within each slice, and groups that span a slice boundary then
    merge in the partial aggregates from their other slices.
    """
    overall = overall or {}
    if has_small_inputs(df):
        return _with_window_aggregates(
            df, Window.partitionBy(*group).orderBy(*order), preceding, overall
        )

    # Range boundaries are sampled, so materialize to ensure that both reads see the same slices.
    partitioned = df.repartitionByRange(*group, *order).withColumn(
        "_slice", F.spark_partition_id()
    )
    sliced = materialize(partitioned, "ordered-slices").withColumn(
        "_part", F.struct("_slice", *group)
    )
    local_aggs = _with_window_aggregates(
        sliced, Window.partitionBy("_part").orderBy(*order), preceding, overall
    )
    cross_slice_aggs = _aggregate_across_slices(sliced, group, preceding, overall)
    merged_cols = {
        **{
            name: agg.merge(F.col("_carry")[name], F.col(name))
            for name, agg in preceding.items()
        },
        **{name: F.coalesce(F.col("_carry")[name], name) for name in overall},
    }
    # Only a slice's first and last groups can span a boundary, so the broadcast has at most two
    # rows per partition.
    joined = local_aggs.join(F.broadcast(cross_slice_aggs), "_part", "left")
    return joined.withColumns(merged_cols).drop("_slice", "_part", "_carry")


def _with_window_aggregates(
    df: DataFrame,
    window: WindowSpec,
    preceding: Mapping[str, MergeableAggregate],
    overall: Mapping[str, MergeableAggregate],
) -> DataFrame:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            **{
                name: agg.aggregate(agg.value).over(preceding_window)
                for name, agg in preceding.items()
            },
            **{
                name: agg.aggregate(agg.value).over(full_window)
                for name, agg in overall.items()
            },
        }
    )


def _aggregate_across_slices(
    sliced: DataFrame,
    group: Sequence[str],
    preceding: Mapping[str, MergeableAggregate],
    overall: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """For each slice of a multi-slice group, aggregate the group's preceding and all its slices."""
    aggregates = {**preceding, **overall}
    partial_aggs = sliced.groupBy("_slice", *group).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    cross_slice_aggs = _with_window_aggregates(
        partial_aggs,
        Window.partitionBy(*group).orderBy("_slice"),
        {name: agg._replace(value=name) for name, agg in preceding.items()},
        {
            "_parts": total(F.lit(1)),
            **{name: agg._replace(value=name) for name, agg in overall.items()},
        },
    )
    return cross_slice_aggs.filter(F.col("_parts") > 1).select(
        F.struct("_slice", *group).alias("_part"), F.struct(*aggregates).alias("_carry")
    )


def build_histogram(df: DataFrame, group: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct value, for computing exact ranks and quantiles.

    ``frequency`` counts the rows with the value, ``below`` those with a smaller value and
    ``group_size`` all rows in the group. Equal values are aggregated before the shuffle.
    """
    value_counts = df.groupBy(*group, value_col).agg(F.count("*").alias("frequency"))
    frequency_sum = total("frequency")
    histogram = with_running_aggregates(
        value_counts,
        group,
        [value_col],
        {"below": frequency_sum},
        {"group_size": frequency_sum},
    )
    return histogram.withColumn("below", zero_fill("below"))


def value_at(value_col: str, position: Column) -> Column:
    """Aggregate a histogram to the value at a 1-based position in ascending order."""
    return F.max(F.when(F.col("below") < position, F.col(value_col)))


def median(value_col: str) -> Column:
    """Aggregate a histogram to its median, averaging the two middle values for an even count."""
    size = F.col("group_size")
    lower = value_at(value_col, ceil_div(size, 2))
    upper = value_at(value_col, truncating_div(size, 2) + 1)
    return lower / 2 + upper / 2


def top_k(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so a hot group shuffles only ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)
