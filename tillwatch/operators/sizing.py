"""Size checks for choosing between a simple plan and one optimized for large, skewed input.

Both plans return the same rows. Sizes are compared with the session's
``spark.sql.autoBroadcastJoinThreshold``, so disabling broadcasts also disables every fast path.
A source of unknown size, such as a database table, is treated as large.
"""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from tillwatch.sources.workspace import materialize

_ROW_WISE_STEPS = ("Filter", "Generate", "Project", "Union")


def _estimate_size_bytes(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _get_broadcast_threshold(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def has_small_inputs(df: DataFrame) -> bool:
    """Return whether every source of ``df`` is within the broadcast threshold, so fits one task."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    threshold = _get_broadcast_threshold(df)
    return all(
        _estimate_size_bytes(sources.apply(i)) <= threshold
        for i in range(sources.size())
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark will broadcast ``df`` in a join without a hint."""
    return _estimate_size_bytes(
        df._jdf.queryExecution().optimizedPlan()
    ) <= _get_broadcast_threshold(df)


def is_exploded(df: DataFrame) -> bool:
    """Return whether the plan has a Generate node, whose extra rows Spark's size estimates ignore."""

    def has_generate_node(plan: JavaObject) -> bool:
        children = plan.children()
        return plan.nodeName() == "Generate" or any(
            has_generate_node(children.apply(i)) for i in range(children.size())
        )

    return has_generate_node(df._jdf.queryExecution().optimizedPlan())


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether the plan is entirely row-wise, with no joins, aggregates or Python UDFs."""

    def is_row_wise(plan: JavaObject) -> bool:
        children = plan.children()
        return all(
            plan.nodeName() in _ROW_WISE_STEPS and is_row_wise(children.apply(i))
            for i in range(children.size())
        )

    return is_row_wise(df._jdf.queryExecution().optimizedPlan())


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, capped at one per core for small inputs."""
    spark = df.sparkSession
    num_partitions = spark._jconf.numShufflePartitions()
    if has_small_inputs(df):
        return min(num_partitions, spark.sparkContext.defaultParallelism)
    return num_partitions


def materialize_if_needed(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` for reuse, unless its inputs are so small that recomputing is cheaper."""
    return df if has_small_inputs(df) else materialize(df, label)
