"""Exact deduplication of documents after whitespace normalization.

Documents are grouped by a 128-bit hash, which shuffles a few dozen bytes per document. Texts in
groups with multiple members are then compared byte for byte, and groups with hash collisions are
split. Duplicates are pre-aggregated before each shuffle and joins are salted to handle skew, so a
single text can make up any fraction of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.corpus import deduplicate_by_group, row_key, text_or_empty
from tillwatch.operators.joins import skew_join, prefilter_by_keys
from tillwatch.sources.workspace import materialize

# Matches any run of ASCII whitespace except a single space, which is already normalized.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def md5_bytes(content: Column) -> Column:
    return F.unhex(F.md5(content))


def find_exact_duplicates(
    docs: DataFrame, content_hash: Callable[[Column], Column] = md5_bytes
) -> DataFrame:
    """Assign each row to a group of exact duplicates.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``row_key``.

    Texts are compared after collapsing each run of ASCII whitespace to one space, and
    ``text_sha256`` is the digest of the normalized text. ``keep_id`` is the group's smallest id,
    or null if all its ids are null. Null and empty texts form one group. Duplicate rows are each
    counted and all get the same result.
    """
    texts = docs.select(row_key(), "text")
    digests = materialize(_hash_content(texts, content_hash).drop("content"), "digests")
    duplicate_hashes = materialize(
        _aggregate_groups(digests, "hash").filter(F.col("group_size") > 1),
        "shared-hashes",
    )
    members = materialize(skew_join(digests, duplicate_hashes, "hash"), "hash-groups")
    candidates = prefilter_by_keys(
        texts, members.filter(F.col("group_size") > 1), ["row_key"]
    )
    members = _resolve_hash_collisions(members, _hash_content(candidates, content_hash))

    doc_id = F.col("row_key.doc_id")
    keep_id = F.coalesce("keep_id", doc_id)
    return members.select(
        doc_id,
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        doc_id.eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
        "row_key",
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by normalized text, keeping the row with the smallest id."""
    return deduplicate_by_group(
        docs, find_exact_duplicates(docs).filter("kept"), "keep_id", "text_sha256"
    )


def _hash_content(
    texts: DataFrame, content_hash: Callable[[Column], Column]
) -> DataFrame:
    content = F.regexp_replace(text_or_empty(), _IRREGULAR_SPACE, " ").cast("binary")
    return texts.select("row_key", content.alias("content")).withColumns(
        {"hash": content_hash(F.col("content")), "text_sha256": F.sha2("content", 256)}
    )


def _aggregate_groups(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.min("row_key.doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )


def _resolve_hash_collisions(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compare content within each hash group and split groups that contain different texts."""
    variants = _aggregate_groups(candidates, "hash", "content").groupBy("hash").count()
    collisions = materialize(
        variants.filter(F.col("count") > 1).select("hash"), "collisions"
    )
    if collisions.isEmpty():
        return members

    colliding_docs = materialize(
        skew_join(candidates, collisions, "hash", "left_semi"), "collided-texts"
    )
    regrouped = skew_join(
        colliding_docs,
        _aggregate_groups(colliding_docs, "hash", "content"),
        ["hash", "content"],
    )
    return skew_join(members, collisions, "hash", "left_anti").unionByName(
        regrouped.drop("content")
    )
