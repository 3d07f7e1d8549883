"""Equi-joins for data with skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.arrays import explode_range
from tillwatch.operators.sizing import (
    fits_broadcast,
    has_small_inputs,
    is_exploded,
    is_plain_scan,
    get_shuffle_partitions,
)
from tillwatch.sources.workspace import materialize

# Hot keys are detected by sampling. The sample affects only partitioning, never the join result.
SAMPLE_FRACTION = 0.01
ROWS_PER_SLICE = 2_000
# Caps the broadcast list of hot keys. A key beyond the cap has under 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
# Caps the broadcast Bloom filter, in 64-bit words. A million keys give a 3% false positive rate.
FILTER_WORDS = 2**19

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def skew_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a skew-resistant ``rows.join(lookup, on, how)`` for a lookup with few rows per key.

    Spark broadcasts a lookup table that fits the broadcast threshold. For larger tables, the rows
    of each hot key, including the null key, are salted, and only those keys' lookup rows are
    replicated for every salt value. Adaptive query execution (AQE) is not enough: it does not split
    a skewed join whose other side comes directly from an aggregate, as most lookup tables do.

    If computing the join keys takes more than a scan, ``rows`` is materialized first so that
    sampling does not compute them twice. Materializing and salting both read every column of
    ``rows``, so select the required columns first.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {', '.join(_JOIN_TYPES)}")
    keys = [on] if isinstance(on, str) else list(on)
    if has_small_inputs(rows) or fits_broadcast(lookup):
        return rows.join(lookup, keys, how)
    if not is_plain_scan(rows.select(keys)):
        rows = materialize(rows, "lookup-rows")
    hot_keys = _find_hot_keys(rows, keys)
    if hot_keys.isEmpty():
        return rows.join(lookup, keys, how)

    # Adding the source partition ID spreads even exact duplicates. Unlike a random salt, this one
    # is deterministic across task retries.
    salt_count = F.coalesce("_slices", F.lit(1))
    row_hash = F.hash(*(rows[name] for name in rows.columns)).cast("bigint")
    salt = F.pmod(row_hash + F.spark_partition_id(), salt_count)
    salted_rows = _with_salt_counts(rows, hot_keys, keys).withColumn("_salt", salt)
    replicated_lookup = _with_salt_counts(lookup, hot_keys, keys).withColumn(
        "_salt", explode_range(0, salt_count - 1)
    )
    return (
        salted_rows.drop("_slices")
        .join(replicated_lookup.drop("_slices"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def rows_matching(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join a large table with few rows per key against the keys in ``wanted``."""
    wanted = wanted.select(*keys)
    if not fits_broadcast(wanted):
        rows = _apply_bloom_filter(rows, wanted, keys)
    return rows.join(wanted, list(keys), "left_semi")


def prefilter_by_keys(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter to the keys in ``wanted``, allowing false positives. ``rows`` is never shuffled."""
    wanted = wanted.select(*keys)
    if fits_broadcast(wanted) and not is_exploded(wanted):
        return rows.join(wanted, list(keys), "left_semi")
    return _apply_bloom_filter(rows, wanted, keys)


def _apply_bloom_filter(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most non-matching rows map-side, for key sets too large to broadcast."""
    return split_by_bloom_filter(rows, wanted, keys)[0]


def split_by_bloom_filter(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches, without shuffling either.

    The filter sets one bit per key hash, so the key columns must have the same types on both sides.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(FILTER_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = wanted.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    might_contain = (F.col("_word") == word_index) & (
        F.col("_bits").bitwiseAND(bit_mask) != 0
    )
    bloom_filter = F.broadcast(bloom_filter)
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )


def _find_hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return the hot keys and their salt counts, materialized so that both join sides agree."""
    salt_count = F.ceil(F.col("count") / (SAMPLE_FRACTION * ROWS_PER_SLICE))
    hot_keys = (
        rows.select(F.struct(*keys).alias("_hot_key"))
        .sample(SAMPLE_FRACTION, seed=0)
        .groupBy("_hot_key")
        .count()
        .filter(salt_count > 1)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
        .select(
            "_hot_key",
            F.least(salt_count, F.lit(8 * get_shuffle_partitions(rows))).alias(
                "_slices"
            ),
        )
    )
    return materialize(hot_keys, "hot-keys")


def _with_salt_counts(
    rows: DataFrame, hot_keys: DataFrame, keys: list[str]
) -> DataFrame:
    # Struct equality compares fields null-safely, so null keys also match.
    is_hot = F.struct(*keys) == F.col("_hot_key")
    return rows.join(F.broadcast(hot_keys), is_hot, "left").drop("_hot_key")
