"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. The four
filter stages preserve the input schema, and the last stage returns each piece's position in the
packed sequences. See ``tillwatch.llm.corpus`` for handling of nulls, duplicates and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.llm.contamination import drop_contaminated
from tillwatch.llm.corpus import read_corpus_table
from tillwatch.llm.exact_copies import drop_exact_copies
from tillwatch.llm.near_copies import drop_near_copies
from tillwatch.llm.packing import packing_manifest
from tillwatch.llm.quality import drop_low_quality, train_quality_model, trusted_ids
from tillwatch.llm.tokenizer import ByteBpe
from tillwatch.sources.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on ``docs`` and drop low-quality rows. No-op without positive labels."""
    trusted_ids_df = trusted_ids(read_corpus_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, train_quality_model(docs, trusted_ids_df))


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the smallest id. Null and empty texts are treated as equal."""
    return drop_exact_copies(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per cluster of SimHash near-duplicates."""
    return drop_near_copies(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item. Null and empty texts never match."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into sequences. A null or empty text yields only the EOS token."""
    return packing_manifest(docs, ByteBpe())


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", deduplicate_exactly),
    ("simhash_near_dedup", deduplicate_nearly),
    ("benchmark_decontamination", decontaminate),
    ("best_two_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each in the shared directory."""
    df = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir), name)
    return df
