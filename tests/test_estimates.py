"""Tests that estimates stay within their documented error bounds of the exact results."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from tests.support.compare import row_multiset, sql_rows
from tests.support.frames import create_dataframe
from tests.support.tables import day, sold
from tillwatch.operators import neighbours
from tillwatch.plans.estimates import definitions
from tillwatch.plans.estimates.distinct_stores import (
    approx_cohort_reach,
    approx_rolling_selling_stores,
)
from tillwatch.plans.estimates.distribution import (
    PERCENTILES,
    approx_daily_sales_quantiles,
)
from tillwatch.plans.estimates.similar_starts import approx_similar_starts
from tillwatch.plans.trends.day_effects import calendar_day_effects
from tillwatch.plans.trends.definitions import SELLING_CELLS_SQL


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_counts_are_close(
    estimates_df, exact_sql: str, data_dir: str, exact_columns: int
) -> None:
    for estimated, exact in zip(
        sorted(row_multiset(estimates_df)),
        sorted(sql_rows(exact_sql, data_dir)),
        strict=True,
    ):
        assert estimated[:exact_columns] == exact[:exact_columns]
        for estimate, count in zip(
            estimated[exact_columns:], exact[exact_columns:], strict=True
        ):
            assert abs(estimate - count) <= (max(3, 0.05 * count) if count else 0)


def test_cohort_reach(spark, data_dir):
    reach_df = approx_cohort_reach(spark, data_dir)
    assert_counts_are_close(
        reach_df, definitions.EXACT_COHORT_REACH_SQL, data_dir, exact_columns=3
    )


def test_rolling_selling_stores(spark, data_dir):
    counts_df = approx_rolling_selling_stores(spark, data_dir)
    assert_counts_are_close(
        counts_df, definitions.EXACT_ROLLING_STORES_SQL, data_dir, exact_columns=2
    )


def test_daily_sales_quantiles(spark, data_dir):
    totals_by_month = dict(sql_rows(definitions.DAILY_TOTALS_BY_MONTH_SQL, data_dir))
    rows = approx_daily_sales_quantiles(spark, data_dir).collect()
    assert sorted(row.trx_month for row in rows) == sorted(totals_by_month)
    for row in rows:
        totals = np.array(totals_by_month[row.trx_month] or [])
        assert (row.store_days, row.low_days) == (len(totals), (totals <= 8).sum())
        for percentile in PERCENTILES if len(totals) else ():
            estimate = row[f"p{percentile}"]
            rank = percentile / 100 * len(totals)
            tolerance = 0.005 * len(totals) + 1
            assert estimate in totals
            assert (
                (totals < estimate).sum() - tolerance
                <= rank
                <= (totals <= estimate).sum() + tolerance
            )


def assert_peers_are_close(peers_df, queries: dict, items: dict) -> None:
    peers_by_query = defaultdict(list)
    for query_id, peer_rank, peer_id, distance in sorted(
        row_multiset(peers_df).elements()
    ):
        assert peer_rank == len(peers_by_query[query_id]) + 1
        assert distance == pytest.approx(
            np.linalg.norm(np.subtract(queries[query_id], items[peer_id]))
        )
        peers_by_query[query_id].append((distance, peer_id))
    assert set(peers_by_query) == (set(queries) if items else set())

    within_tolerance = []
    for query_id, peers in peers_by_query.items():
        distances = np.linalg.norm(
            np.array(list(items.values())) - queries[query_id], axis=1
        )
        nearest_distances = np.sort(distances)[:5]
        assert peers == sorted(set(peers)) and len(peers) == len(nearest_distances)
        within_tolerance += [
            distance <= 1.1 * nearest_distances[-1] for distance, _ in peers
        ]
    assert sum(within_tolerance) >= 0.9 * len(within_tolerance)


def test_similar_starts(spark, data_dir):
    profiles = sql_rows(definitions.START_PROFILES_SQL, data_dir)
    recent_profiles = {
        store_id: profile for store_id, is_recent, profile in profiles if is_recent
    }
    older_profiles = {
        store_id: profile for store_id, is_recent, profile in profiles if not is_recent
    }
    assert_peers_are_close(
        approx_similar_starts(spark, data_dir), recent_profiles, older_profiles
    )


@pytest.mark.parametrize("item_count", [3, 1_500])
def test_neighbours_with_random_and_duplicate_vectors_in_small_blocks(
    spark, monkeypatch, item_count
):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 40)
    vectors = np.random.default_rng(0).normal(size=(item_count + 300, 28))
    vectors[::3] = vectors[0]
    indexed_vectors = list(enumerate(vectors.tolist()))
    queries = dict(indexed_vectors[:300])
    items = dict(indexed_vectors[300:])
    input_dfs = (
        create_dataframe(spark, "id bigint, vector array<double>", rows.items())
        for rows in (queries, items)
    )
    assert_peers_are_close(
        neighbours.nearest_neighbours(*input_dfs, k=5), queries, items
    )


def test_day_factors_reproduce_marginal_totals(spark, data_dir):
    effects_by_date = {
        row.trx_date: row for row in calendar_day_effects(spark, data_dir).collect()
    }
    fitted = defaultdict(float)
    observed = defaultdict(list)
    for dates, totals in sql_rows(SELLING_CELLS_SQL, data_dir):
        store_level = sum(totals) / sum(effects_by_date[date].factor for date in dates)
        for date, trx in zip(dates, totals, strict=True):
            fitted[date] += store_level * effects_by_date[date].factor
            observed[date].append(trx)
    for date, row in effects_by_date.items():
        assert (row.store_count, row.trx) == (len(observed[date]), sum(observed[date]))
        assert fitted[date] == pytest.approx(row.trx, rel=1e-6)


def test_day_factors_with_sparse_chain_and_disconnected_components(spark, make_dir):
    # Each store in the chain connects exactly two days, which determines the ratio of their factors.
    start_date = day("2023-03-01")
    count_pairs = np.random.default_rng(0).integers(1, 30, size=(200, 2))
    chain_sales = [
        row
        for i, pair in enumerate(count_pairs.tolist())
        for row in sold(i, str(start_date + timedelta(i)), pair)
    ]
    disconnected_sales = sold(900, "2024-01-01", [1, 3]) + sold(
        901, "2024-01-10", [7, 0, -2]
    )
    factors = np.cumprod([1, *(count_pairs[:, 1] / count_pairs[:, 0])])

    result_df = calendar_day_effects(
        spark, make_dir(sales_daily=chain_sales + disconnected_sales)
    ).orderBy("trx_date")
    expected = [*(factors / factors.mean()), 0.5, 1.5, 1.0]
    assert [row.factor for row in result_df.collect()] == pytest.approx(
        expected, rel=1e-4, abs=0
    )
