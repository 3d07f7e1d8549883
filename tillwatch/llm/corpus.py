"""Input conventions and shared deduplication helpers for the corpus operators.

Unless an operator documents otherwise:

* Null text is treated as empty, and text is never truncated.
* Only ``doc_id`` and ``text`` are read, so other columns may have any name. Filters return the
  input columns unchanged.
* Every row is processed, including duplicates and rows with a null id. When selecting by smallest
  id, nulls sort last.
* Empty input produces an empty result with the usual schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.sources.tables import require_columns

_REQUIRED_COLUMNS = {
    "documents": ["doc_id", "text"],
    "labels": ["doc_id", "quality"],
    "benchmark": ["item_id", "text"],
}


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read all columns of ``<data_dir>/<table>.parquet`` and check that the required ones exist."""
    path = f"{data_dir}/{table}.parquet"
    df = spark.read.parquet(path)
    require_columns(df.columns, _REQUIRED_COLUMNS[table], path)
    return df


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return the text column as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def row_key() -> Column:
    """Build a document key that tolerates null or non-unique ids. Only duplicates share a key."""
    key = F.struct(F.col("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash"))
    return key.alias("row_key")


def deduplicate_by_group(
    docs: DataFrame, members: DataFrame, *group_cols: str
) -> DataFrame:
    """Keep one row of ``docs`` per group, choosing the smallest id.

    ``members`` maps each document's ``row_key`` to its ``group_cols``. The text is shuffled once,
    by document, so large groups do not cause skew.
    """
    first_key = F.min_by(
        "row_key", F.struct(F.col("row_key.doc_id").isNull(), "row_key")
    )
    retained_keys = (
        members.groupBy(*group_cols).agg(first_key.alias("row_key")).select("row_key")
    )
    # Match the stored key's exact type. A cast in the join would shuffle the text a second time.
    join_key = row_key().cast(retained_keys.schema["row_key"].dataType).alias("row_key")
    keyed_docs = docs.select(join_key, F.struct("*").alias("row")).dropDuplicates(
        ["row_key"]
    )
    # The retained keys cover most of the corpus, so they are never worth broadcasting.
    return keyed_docs.join(retained_keys.hint("merge"), "row_key", "left_semi").select(
        "row.*"
    )
