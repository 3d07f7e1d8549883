"""Date operators: date spines, interval sessionization and state intervals.

These expect at most a few rows per key and day, so the data sorted or collected for one key is
bounded by the number of days rather than by the input size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions.dates import DateRange


def date_spine(spark: SparkSession, date_range: DateRange, date_col: str) -> DataFrame:
    """Return one row per day in the range."""
    offsets = spark.range(len(date_range), numPartitions=1)
    return offsets.select(date_range.day_at(F.col("id").cast("int")).alias(date_col))


def explode_date_range(
    df: DataFrame, date_range: DateRange, date_col: str
) -> DataFrame:
    """Repeat every row for each day in the range, without a join."""
    return df.withColumn(date_col, F.explode(date_range.as_array()))


def sessionize_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap_days: int,
) -> DataFrame:
    """Add a 1-based session number, ``run_no``, shared by intervals at most ``max_gap_days`` apart.

    A session's first interval also gets ``gap_days``, the uncovered days since the previous session.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    max_previous_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.datediff(start_col, max_previous_end) - 1
    with_gaps = intervals.withColumn("gap_days", F.when(gap > max_gap_days, gap))
    return with_gaps.withColumn(
        "run_no", (F.count("gap_days").over(window) + 1).cast("int")
    )


def build_state_intervals(
    deltas: DataFrame, keys: Sequence[str], date_range: DateRange, state: Column
) -> DataFrame:
    """Convert dated counter deltas into maximal intervals of constant state per key.

    ``deltas`` has the keys, ``day`` and any number of counter columns, each holding the change on
    that day. ``state`` is an expression over the counters' running totals. Deltas before the range
    take effect on its first day. A key's intervals start at its first delta, so a zero delta on the
    first day makes them cover the whole range.

    Returns the keys with ``state``, ``first_day`` and ``last_day``.
    """
    counter_cols = [name for name in deltas.columns if name not in (*keys, "day")]
    window = Window.partitionBy(*keys).orderBy("first_day")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_day = F.coalesce(
        F.date_sub(F.lead("first_day").over(window), 1), F.lit(date_range.last)
    )
    return (
        deltas.withColumn("first_day", F.greatest("day", F.lit(date_range.first)))
        .filter(F.col("first_day") <= date_range.last)
        .groupBy(*keys, "first_day")
        .agg(*(F.sum(name).alias(name) for name in counter_cols))
        .withColumns({name: F.sum(name).over(running_window) for name in counter_cols})
        .select(*keys, "first_day", state.alias("state"))
        .withColumn("unchanged", F.col("state").eqNullSafe(F.lag("state").over(window)))
        .filter(~F.col("unchanged"))
        .select(*keys, "state", "first_day", last_day.alias("last_day"))
    )
