"""Sharding by extendible hashing, using only DataFrame operations.

Every row has a hash address, and a bucket holds the addresses that share a bit prefix. All rows
start in one bucket, and a bucket over the byte limit splits on its next bit without affecting the
others. As the corpus grows, every shard that stays within the limit is therefore preserved.

An address is 32 bits of the key hash followed by 28 bits of the document hash, so rows with the
same key are co-located unless that key alone exceeds the limit. A leading 1 bit encodes the prefix
length: bucket 1 is the root, and bucket n splits into 2n and 2n + 1.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.corpus import text_or_empty
from tillwatch.operators.joins import skew_join
from tillwatch.sources.workspace import materialize

MAX_SHARD_BYTES = 64 * 2**20
KEY_BITS = 32
DOCUMENT_BITS = 28
ADDRESS_BITS = KEY_BITS + DOCUMENT_BITS
# Number of split levels resolved in each pass over the row sizes.
BITS_PER_PASS = 12
# Broadcast threshold for the directory (two numbers per bucket). Larger ones use a shuffle join.
MAX_BROADCAST_BUCKETS = 2**22


@dataclass(frozen=True)
class Shards:
    """A stored sharded corpus: its ``directory``, and ``rows`` as returned by ``assign_shards``."""

    directory: DataFrame
    rows: DataFrame


def build_directory(
    docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES, key: str = "doc_id"
) -> DataFrame:
    """Return each ``bucket`` with ``depth``, ``prefix``, ``n_docs``, ``n_bytes`` and ``page_docs``.

    Sizes are measured in UTF-8 text bytes, so null and empty texts count as zero. A null key hashes
    like any other value. Empty buckets are omitted. Duplicate rows share an address and cannot be
    split: if they exceed the limit, their bucket overflows into pages of ``page_docs`` rows.
    ``page_docs`` is null for all other buckets. A single oversized document gets its own shard.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    sizes_df = docs.select(
        _address(key), F.octet_length(text_or_empty()).cast("bigint").alias("size")
    )
    sizes_df = materialize(sizes_df, "shard-sizes")
    is_oversized = F.col("n_bytes") > max_bytes
    should_split = is_oversized & (F.col("lowest") < F.col("highest"))

    leaf_dfs = []
    for depth in range(BITS_PER_PASS, ADDRESS_BITS + 1, BITS_PER_PASS):
        buckets_df = materialize(_bucket_sizes(sizes_df, depth), "shard-buckets")
        parents_df = buckets_df.filter(should_split).select(
            F.col("bucket").alias("parent")
        )
        unsplit_df = buckets_df.filter(~should_split)
        leaf_dfs.append(unsplit_df.filter(F.col("depth") == 0))
        leaf_dfs.append(
            unsplit_df.join(
                parents_df, F.shiftright("bucket", 1) == F.col("parent"), "semi"
            )
        )
        pending_df = buckets_df.filter(should_split & (F.col("depth") == depth)).select(
            "bucket"
        )
        if pending_df.isEmpty():
            break
        sizes_df = sizes_df.withColumn("bucket", _bucket_at_depth(F.lit(depth)))
        sizes_df = materialize(
            skew_join(sizes_df, pending_df, "bucket", "left_semi"), "shard-sizes"
        )

    docs_per_page = F.greatest(
        F.lit(1), F.floor(F.try_divide(F.lit(max_bytes), "largest"))
    )
    directory = reduce(DataFrame.unionByName, leaf_dfs).select(
        "bucket",
        "depth",
        F.substring(F.bin("bucket"), 2, ADDRESS_BITS).alias("prefix"),
        "n_docs",
        "n_bytes",
        F.when(is_oversized & (F.col("n_docs") > 1), docs_per_page).alias("page_docs"),
    )
    return materialize(directory, "shard-directory")


def assign_shards(
    docs: DataFrame, directory: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Return (``document``, ``bucket``, ``shard``) for each row the directory was built from.

    ``document`` wraps the input columns in a struct to avoid name collisions. ``shard`` is ``b``
    followed by the bucket's bit prefix, plus a page number if the bucket overflows.
    """
    n_buckets, n_overflow_buckets, depths = directory.agg(
        F.count("*"), F.count("page_docs"), F.collect_set("depth")
    ).first()
    hashed_df = docs.select(F.struct("*").alias("document"), _address(key))
    buckets_df = directory.select("bucket", "page_docs")
    # The directory has few distinct depths, and exactly one prefix per address matches a bucket.
    prefixes = F.explode(
        F.array(*(_bucket_at_depth(F.lit(depth)) for depth in sorted(depths) or [0]))
    )
    if n_buckets <= MAX_BROADCAST_BUCKETS:
        bucketed_df = hashed_df.withColumn("bucket", prefixes).join(
            F.broadcast(buckets_df), "bucket"
        )
    else:
        addresses_df = (
            hashed_df.select("address").distinct().withColumn("bucket", prefixes)
        )
        bucketed_df = skew_join(
            hashed_df,
            skew_join(addresses_df, buckets_df, "bucket", "inner"),
            "address",
            "inner",
        )

    sharded_df = bucketed_df.withColumn(
        "shard", F.overlay(F.bin("bucket"), F.lit("b"), 1)
    )
    return (
        _assign_overflow_pages(sharded_df) if n_overflow_buckets else sharded_df
    ).select("document", "bucket", "shard")


def write_shards(
    docs: DataFrame, path: str, max_bytes: int = MAX_SHARD_BYTES, key: str = "doc_id"
) -> Shards:
    """Write one Parquet file per shard under ``<path>/shards``, then write ``<path>/directory``.

    Neither path may already exist. The texts are shuffled once, directly to their writer tasks.
    """
    spark = docs.sparkSession
    directory = build_directory(docs, max_bytes, key)
    sharded_df = assign_shards(docs, directory, key)
    n_partitions = (
        directory.agg(F.sum(F.ceil(F.col("n_bytes") / max_bytes))).first()[0] or 1
    )
    # Bucket ids are nearly consecutive, so unlike their hashes they rarely share a partition.
    is_overflow_page = F.col("shard").contains("-")
    partition_id = F.pmod(
        F.when(is_overflow_page, F.hash("shard")).otherwise(F.col("bucket")),
        n_partitions,
    )
    writer = sharded_df.repartitionById(
        n_partitions, partition_id.cast("int")
    ).write.partitionBy("shard")
    writer.parquet(f"{path}/shards", compression="zstd")
    directory.write.parquet(f"{path}/directory")
    return Shards(
        spark.read.schema(directory.schema).parquet(f"{path}/directory"),
        spark.read.schema(sharded_df.schema).parquet(f"{path}/shards"),
    )


def _address(key: str) -> Column:
    key_bits = F.shiftrightunsigned(F.xxhash64(key), 64 - KEY_BITS)
    document_bits = F.shiftrightunsigned(
        F.xxhash64("doc_id", text_or_empty()), 64 - DOCUMENT_BITS
    )
    return (
        2**ADDRESS_BITS + F.shiftleft(key_bits, DOCUMENT_BITS) + document_bits
    ).alias("address")


def _bucket_at_depth(depth: Column) -> Column:
    return F.call_function("shiftright", F.col("address"), ADDRESS_BITS - depth)


def _bucket_sizes(sizes_df: DataFrame, depth: int) -> DataFrame:
    """Aggregate bucket sizes at ``depth`` and roll them up through the levels of one pass."""
    deepest_df = sizes_df.groupBy(_bucket_at_depth(F.lit(depth))).agg(
        F.count("*").alias("n_docs"),
        F.sum("size").alias("n_bytes"),
        F.max("size").alias("largest"),
        F.min("address").alias("address"),
        F.max("address").alias("highest"),
    )
    levels = F.explode(F.sequence(F.lit(depth - BITS_PER_PASS), F.lit(depth)))
    return (
        deepest_df.withColumn("depth", levels)
        .groupBy(_bucket_at_depth(F.col("depth")).alias("bucket"), "depth")
        .agg(
            F.sum("n_docs").alias("n_docs"),
            F.sum("n_bytes").alias("n_bytes"),
            F.max("largest").alias("largest"),
            F.min("address").alias("lowest"),
            F.max("highest").alias("highest"),
        )
    )


def _assign_overflow_pages(df: DataFrame) -> DataFrame:
    """Append page numbers to overflowing buckets' shard names, paging each partition separately."""
    overflow_df = df.filter(F.col("page_docs").isNotNull()).withColumn(
        "split", F.spark_partition_id()
    )
    window_spec = Window.partitionBy("bucket", "split").orderBy(
        F.xxhash64(F.to_json("document"))
    )
    page = F.floor((F.row_number().over(window_spec) - 1) / F.col("page_docs"))
    paged_df = overflow_df.withColumn(
        "shard", F.concat_ws("-", "shard", "split", page)
    ).drop("split")
    return df.filter(F.col("page_docs").isNull()).unionByName(paged_df)
