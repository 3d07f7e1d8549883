"""Named queries that run each corpus operator on the full ``documents`` table in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.contamination import find_leaks
from tillwatch.llm.corpus import read_corpus_table
from tillwatch.llm.exact_copies import find_exact_duplicates
from tillwatch.llm.licenses import CORE_NOTICES, find_notices
from tillwatch.llm.near_copies import find_near_duplicates
from tillwatch.llm.packing import packing_manifest
from tillwatch.llm.personal_data import CORE_KINDS, find_personal_data, masking_edits
from tillwatch.llm.quality import MIN_SCORE, is_held_out, score_quality, trusted_ids
from tillwatch.llm.repeated_passages import remove_repeats
from tillwatch.llm.shards import write_shards
from tillwatch.llm.token_counts import apply_edits, count_tokens
from tillwatch.llm.tokenizer import ByteBpe
from tillwatch.operators.joins import skew_join
from tillwatch.sources.workspace import make_unique_path


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    components = find_near_duplicates(read_corpus_table(spark, data_dir))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return components.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def extendible_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards in a new directory and return each one's shard and bucket."""
    shards = write_shards(
        read_corpus_table(spark, data_dir), make_unique_path(spark, "shards")
    )
    n_bytes = F.coalesce(F.octet_length("document.text"), F.lit(0)).cast("bigint")
    locations = shards.rows.select(
        "document.doc_id", n_bytes.alias("n_bytes"), "shard", "bucket"
    )
    buckets = shards.directory.select(
        "bucket", "depth", F.col("n_bytes").alias("bucket_bytes")
    )
    return skew_join(locations, buckets, "bucket").select(
        *locations.columns, "depth", "bucket_bytes"
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's personal data spans, with counts and a digest for the core kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(strings, ",")

    return find_personal_data(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(_count(filter_spans(kind)).alias(f"n_{kind}") for kind in CORE_KINDS),
        F.sha2(format_spans(filter_spans(*CORE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        _max_score("spans.score").alias("score"),
    )


def best_two_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence id and offset of each document piece in the packed training data."""
    return packing_manifest(read_corpus_table(spark, data_dir), ByteBpe())


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on the positive labels that are not held out."""
    trusted = trusted_ids(read_corpus_table(spark, data_dir, "labels"))
    return score_quality(read_corpus_table(spark, data_dir), trusted).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate byte and span counts, and a digest of the remaining text."""
    return remove_repeats(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        _count("removed").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication retains it."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir)).drop("row_key")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item count and closest match."""
    docs = read_corpus_table(spark, data_dir)
    leaks = find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    leak_stats = leaks.groupBy("doc_id").agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.max("similarity").alias("similarity"),
        F.min_by("item_id", F.struct(-F.col("similarity"), "item_id")).alias(
            "closest_item"
        ),
    )
    # Wrap the id in a struct for a null-safe join, so all rows with a null id share one result.
    join_key = F.struct("doc_id").alias("key")
    keyed_stats = leak_stats.select(join_key, "n_items", "similarity", "closest_item")
    return skew_join(docs.select(join_key), keyed_stats, "key").select(
        "key.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
        "closest_item",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and the positions of exact core license matches."""
    phrases = [notice.phrase for notice in CORE_NOTICES]
    exact_matches = F.filter(
        "notices", lambda notice: (notice.edits == 0) & notice.phrase.isin(phrases)
    )

    def format_labels(labels_col: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels_col)), ",")

    return (
        find_notices(read_corpus_table(spark, data_dir))
        .withColumn("base", exact_matches)
        .select(
            "doc_id",
            "n_words",
            _count("base").alias("n_base"),
            F.array_min("base.word").alias("first_word"),
            F.array_max("base.word").alias("last_word"),
            format_labels("base.label").alias("base_labels"),
            format_labels("notices.label").alias("labels"),
            _max_score("notices.score").alias("score"),
        )
    )


def edit_aware_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count before and after masking personal data."""
    tokenizer = ByteBpe()
    token_counts = count_tokens(read_corpus_table(spark, data_dir), tokenizer)
    return apply_edits(token_counts, masking_edits(), tokenizer).select(
        "doc_id",
        F.col("n_tokens_before").alias("n_tokens"),
        "n_edits",
        F.col("n_tokens").alias("n_tokens_masked"),
        "n_reencoded_chars",
    )


def _count(array_col: Column | str) -> Column:
    return F.size(array_col).cast("bigint")


def _max_score(scores_col: str) -> Column:
    return F.coalesce(F.array_max(scores_col), F.lit(0.0))
