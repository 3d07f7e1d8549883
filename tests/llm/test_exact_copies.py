"""Test exact deduplication against reference SQL and with forced hash collisions."""

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.support import documents, edge_case_rows
from tests.support.compare import assert_same_table, row_multiset
from tillwatch.llm.definitions import EXACT_DEDUP_SQL
from tillwatch.llm.exact_copies import drop_exact_copies, find_exact_duplicates
from tillwatch.llm.queries import exact_dedup


def test_query_matches_reference_sql(spark, as_large, corpus):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{corpus}/documents.parquet'")
        expected = pa.table(conn.sql(EXACT_DEDUP_SQL))
    assert_same_table(exact_dedup(spark, corpus).toArrow(), expected)


def test_resolves_hash_collisions_by_comparing_bytes(spark):
    docs = documents(
        spark, [*edge_case_rows(), (20, "a b"), (21, "a\t b"), (22, "b a"), (23, "b a")]
    )
    length_hashed_df = find_exact_duplicates(docs, content_hash=F.length)
    assert row_multiset(length_hashed_df) == row_multiset(find_exact_duplicates(docs))


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    rows = [
        (3, "a b"),
        (2, "a\n\nb"),
        (4, " a b"),
        (5, "A b"),
        (5, "A b"),
        (None, "A b"),
    ]
    docs = documents(
        spark, [*rows, (9, None), (8, ""), (None, "c"), (None, "c"), (None, "d")]
    )
    deduped_df = drop_exact_copies(docs)
    assert deduped_df.columns == docs.columns
    expected = [
        (2, "a\n\nb"),
        (4, " a b"),
        (5, "A b"),
        (8, ""),
        (None, "c"),
        (None, "d"),
    ]
    assert row_multiset(deduped_df.select("doc_id", "text")) == dict.fromkeys(
        expected, 1
    )
