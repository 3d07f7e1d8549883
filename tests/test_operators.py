"""Test the generic operators against brute-force results and check their handling of data skew."""

import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_table, row_multiset
from tests.support.frames import create_dataframe, explain_plan
from tests.support.tables import day
from tillwatch.functions.dates import DateRange
from tillwatch.operators import ordered
from tillwatch.operators.day_blocks import pack_days, to_series, explode_blocks
from tillwatch.operators.distinct import DistinctCount, count_distinct_where
from tillwatch.operators.graphs import connected_components, find_tree_roots
from tillwatch.operators.joins import skew_join, rows_matching, prefilter_by_keys
from tillwatch.operators.timelines import build_state_intervals


@pytest.fixture
def skewed(spark):
    """Skewed data in equal thirds: duplicates of one row, null keys and evenly distributed keys."""
    bucket = F.col("id") % 3
    key = F.when(bucket == 0, 0).when(bucket == 1, F.col("id") % 1_000)
    return spark.range(90_000, numPartitions=16).select(
        key.alias("key"), (bucket * F.col("id")).alias("value")
    )


@pytest.fixture
def labels(spark):
    return spark.range(0, 1_000, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("label")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(as_large, skewed, labels, how):
    joined_df = skew_join(skewed, labels, "key", how)
    assert "_salt" in explain_plan(joined_df)
    assert_same_table(joined_df.toArrow(), skewed.join(labels, "key", how).toArrow())


def test_skew_join_distributes_duplicates_and_null_keys(
    as_large, configure, skewed, labels
):
    configure("spark.sql.adaptive.enabled", "false")
    joined_df = skew_join(skewed, labels, "key").select(
        "key", "label", F.spark_partition_id().alias("task")
    )
    max_key_rows_per_task = max(row_multiset(joined_df).values())
    assert max_key_rows_per_task < 30_000 / 2


def test_skew_join_distributes_hot_key_from_single_partition(
    spark, as_large, configure, labels
):
    configure("spark.sql.adaptive.enabled", "false")
    df = spark.range(60_000, numPartitions=1).withColumn("key", F.col("id") % 1)
    joined_df = skew_join(df, labels, "key").select(
        "label", F.spark_partition_id().alias("task")
    )
    assert max(row_multiset(joined_df).values()) < 60_000 / 3


def test_skew_join_evaluates_once_without_materializing_scans(
    spark, as_large, skewed, labels
):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    assert (
        skew_join(skewed.mapInArrow(count_rows, skewed.schema), labels, "key").count()
        == 90_000
    )
    assert row_counter.value == 90_000
    assert not any(
        "lookup-rows" in path for path in skew_join(skewed, labels, "key").inputFiles()
    )


def test_skew_join_skips_salting_for_small_input(skewed, labels):
    assert "_salt" not in explain_plan(skew_join(skewed, labels, "key"))


def test_prefilter_keeps_all_matches_with_few_false_positives(spark, as_large):
    df = spark.range(-100_000, 100_000)
    keys_df = spark.range(-150_000, 150_000, 50)
    assert 4_000 <= prefilter_by_keys(df, keys_df, ["id"]).count() < 4_200
    assert row_multiset(rows_matching(df, keys_df, ["id"])) == {
        (key,): 1 for key in range(-100_000, 100_000, 50)
    }


def test_distinct_counts_distinguish_no_match_from_null_keys(spark):
    df = create_dataframe(
        spark, "g int, a int, b int", [(1, 1, None), (1, 1, 5), (1, 2, 5), (2, 3, None)]
    )
    counts = {
        "all_a": DistinctCount("a", F.lit(True)),
        "all_b": DistinctCount("b", F.lit(True)),
        "a_with_b": DistinctCount("a", F.col("b") > 0),
    }
    assert set(row_multiset(count_distinct_where(df, ["g"], counts))) == {
        (1, 2, 1, 2),
        (2, 1, 0, None),
    }


def test_running_aggregates_across_slices(spark, either_size):
    choice = random.Random(0).choice
    rows = [(choice([None, 1, 1, 1, n]), n, choice([None, n, -n])) for n in range(400)]
    result_df = ordered.with_running_aggregates(
        create_dataframe(spark, "g int, n int, v int", rows),
        ["g"],
        ["n"],
        preceding={"sum": ordered.total("v"), "min": ordered.lowest("v")},
        overall={"max": ordered.highest("v")},
    )

    def build_expected_row(group, n, value):
        non_null = [(m, v) for g, m, v in rows if g == group and v is not None]
        preceding = [v for m, v in non_null if m < n]
        aggregates = sum(preceding) if preceding else None, min(preceding, default=None)
        return group, n, value, *aggregates, max((v for _, v in non_null), default=None)

    assert row_multiset(result_df) == {build_expected_row(*row): 1 for row in rows}


def test_median_from_histogram(spark, either_size):
    values = {1: [5], 2: [1, 2], 3: [0, 0, 0, 9], 4: [-7, 3, 3, 8, 8, 100]}
    df = create_dataframe(
        spark, "g int, v bigint", [(g, v) for g in values for v in values[g]]
    )
    medians_df = (
        ordered.build_histogram(df, ["g"], "v").groupBy("g").agg(ordered.median("v"))
    )
    assert dict(medians_df.collect()) == {g: np.median(values[g]) for g in values}


def test_top_k_applies_limit_before_shuffle(skewed):
    plan = explain_plan(ordered.top_k(skewed, ["key"], ["value"], 3, "rank"))
    assert "WindowGroupLimit" in plan[plan.index("Exchange") :]


def test_day_blocks_preserve_daily_totals(spark):
    days = DateRange(day("1969-12-10"), day("1970-02-20"))
    totals = {date: date.day - 9 for date in random.Random(0).sample(list(days), 15)}
    df = create_dataframe(
        spark,
        "key int, day date, n bigint",
        [(1, *item) for item in totals.items()] * 2,
    )
    blocks = pack_days(df, ["key"], "day", F.col("n"))
    assert row_multiset(explode_blocks(blocks, "day", "n")) == {
        (1, date, 2 * n): 1 for date, n in totals.items()
    }

    window = DateRange(day("1969-12-21"), day("1970-02-03"))
    series = to_series(blocks, "key", F.lit(window.first), len(window)).first().series
    assert series == [2 * totals.get(date, 0) for date in window]


def test_state_intervals_match_brute_force(spark):
    days = DateRange(day("2024-01-10"), day("2024-02-10"))
    choice = random.Random(0).choice
    event_dates = list(DateRange(day("2024-01-01"), day("2024-02-20")))
    deltas = [
        (key, choice(event_dates), choice([-1, 1]))
        for key in range(5)
        for _ in range(40)
    ]
    deltas += [(key, days.first, 0) for key in range(5)]

    expected = {}
    for key in range(5):
        totals = {
            date: sum(n for k, d, n in deltas if k == key and d <= date)
            for date in days
        }
        for state, run in groupby(totals.items(), key=lambda item: item[1] > 0):
            dates = [date for date, _ in run]
            expected[key, state, dates[0], dates[-1]] = 1
    intervals_df = build_state_intervals(
        create_dataframe(spark, "key int, day date, n int", deltas),
        ["key"],
        days,
        F.col("n") > 0,
    )
    assert row_multiset(intervals_df) == expected


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(0).sample(range(100, 400), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((9_999, leaf) for leaf in range(500, 900)),
    ]
    edges += [(1, 1), (2, None), (4, 3), (3, 4), (4, 3)]
    expected = dict.fromkeys(range(101, 400), 100) | dict.fromkeys(
        [*range(501, 900), 9_999], 500
    )
    components_df = connected_components(
        create_dataframe(spark, "a bigint, b bigint", edges)
    )
    assert sorted(components_df.collect()) == sorted((expected | {4: 3}).items())


def test_find_tree_roots_handles_deep_trees_and_excludes_cycles(spark):
    chain = [(node, node + 1) for node in range(1, 71)]
    cycles = [(80, 80), (81, 82), (82, 83), (83, 81), (84, 83)]
    roots_df = find_tree_roots(
        create_dataframe(
            spark, "node bigint, parent bigint", [*chain, *cycles, (90, None)]
        )
    )
    assert row_multiset(roots_df) == {
        (node, 70, 70 - node): 1 for node in range(1, 71)
    } | {(90, 90, 0): 1}
