"""Test that sharding satisfies the invariants of extendible hashing."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents, edge_case_rows, generate_text, read_rows
from tests.support.compare import row_multiset
from tests.support.frames import explain_plan
from tillwatch.llm import shards
from tillwatch.llm.queries import extendible_sharding
from tillwatch.llm.shards import assign_shards, build_directory, write_shards

MAX_SHARD_BYTES = 3_000
ROWS = [(doc_id, generate_text(doc_id, 10 + doc_id % 70)) for doc_id in range(100, 250)]


def size(text: str | None) -> int:
    return len((text or "").encode())


def test_query_writes_every_row(spark, corpus):
    sharded_df = extendible_sharding(spark, corpus).select("doc_id", "n_bytes")
    assert row_multiset(sharded_df) == Counter(
        (doc_id, size(text)) for doc_id, text in read_rows(corpus)
    )


def test_shards_respect_size_limit_and_only_oversized_buckets_split(spark, tmp_path):
    docs = documents(spark, [*ROWS, *edge_case_rows(), *[(999, "x" * 700)] * 20])
    result = write_shards(docs, str(tmp_path), MAX_SHARD_BYTES)
    rows = result.rows.collect()
    assert Counter(tuple(row.document) for row in rows) == row_multiset(docs)

    for shard in {row.shard for row in rows}:
        sizes = [size(row.document.text) for row in rows if row.shard == shard]
        assert sum(sizes) <= MAX_SHARD_BYTES or len(sizes) == 1
        assert (
            len(list(Path(tmp_path, "shards", f"shard={shard}").glob("*.parquet"))) == 1
        )
    buckets = {row.prefix: row.n_bytes for row in result.directory.collect()}
    for prefix in buckets:
        assert (
            sum(n for other, n in buckets.items() if other.startswith(prefix[:-1]))
            > MAX_SHARD_BYTES
        )
        assert [other for other in buckets if other.startswith(prefix)] == [prefix]


def test_key_spans_multiple_shards_only_when_oversized(spark, as_large):
    source_col = F.when(F.col("doc_id") % 3 > 0, F.floor(F.col("doc_id") / 6))
    docs = documents(spark, ROWS).withColumn("source", source_col)
    sharded_df = assign_shards(
        docs, build_directory(docs, MAX_SHARD_BYTES, "source"), "source"
    )
    shards_per_key = dict(
        sharded_df.groupBy("document.source").agg(F.count_distinct("shard")).collect()
    )
    assert shards_per_key.pop(None) > 3 and set(shards_per_key.values()) == {1}
    assert "Python" not in explain_plan(sharded_df) and "Arrow" not in explain_plan(
        sharded_df
    )


def test_adding_rows_only_splits_existing_buckets(spark):
    before, after = (
        [
            row.prefix
            for row in build_directory(
                documents(spark, rows), MAX_SHARD_BYTES
            ).collect()
        ]
        for rows in (ROWS[:120], ROWS)
    )
    assert set(before) & set(after) and set(before) != set(after)
    assert all(any(new.startswith(old) for new in after) for old in before)


def test_shuffle_join_fallback_assigns_same_shards_as_broadcast(
    spark, as_large, monkeypatch
):
    docs = documents(spark, ROWS)
    directory_df = build_directory(docs, MAX_SHARD_BYTES)
    expected = row_multiset(assign_shards(docs, directory_df))
    monkeypatch.setattr(shards, "MAX_BROADCAST_BUCKETS", 1)
    shuffled_df = assign_shards(docs, directory_df)
    assert row_multiset(shuffled_df) == expected and "Broadcast" not in explain_plan(
        shuffled_df
    )


def test_rejects_non_positive_size_limit(spark):
    with pytest.raises(ValueError, match="positive"):
        build_directory(documents(spark, []), 0)
