"""Daily sums packed into eight-day blocks to reduce shuffle volume for long histories.

Building a time series per key takes two shuffles when keys can be skewed: one to sum by day, and
one to collect each key's days. Every intermediate join adds another. Aggregating directly into
blocks costs about the same as aggregating by day, and leaves up to 8x fewer rows to shuffle later.

A block row has its keys, ``block`` and one slot column per day, which is null if the day has no data.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.arrays import evaluate_once
from tillwatch.functions.dates import DateRange
from tillwatch.functions.numbers import truncating_div, zero_fill
from tillwatch.operators.sizing import get_shuffle_partitions

BLOCK_DAYS = 8
_SLOT_COLUMNS = [f"slot_{slot}" for slot in range(BLOCK_DAYS)]
BLOCK_SCHEMA = ", ".join(["block date", *(f"{name} bigint" for name in _SLOT_COLUMNS)])


def _slot_index(day: Column | str) -> Column:
    return F.pmod(F.unix_date(day), F.lit(BLOCK_DAYS))


def block_number(day: Column | str) -> Column:
    """Return the number of the block containing a date. Adjacent blocks differ by 1."""
    return F.floor(F.unix_date(day) / BLOCK_DAYS)


def block_start(day: Column | str) -> Column:
    """Return the start date of the block containing a date."""
    return F.date_sub(day, _slot_index(day))


def block_numbers(date_range: DateRange) -> range:
    first, last = (
        (day - date(1970, 1, 1)).days // BLOCK_DAYS
        for day in (date_range.first, date_range.last)
    )
    return range(first, last + 1)


def expand_blocks(
    numbers: Iterable[int], days_before: int, days_after: int
) -> set[int]:
    """Expand the block numbers to cover ``days_before`` and ``days_after`` around each block."""
    offsets = range(-days_before // BLOCK_DAYS, (days_after - 1) // BLOCK_DAYS + 2)
    return {number + offset for number in numbers for offset in offsets}


def pack_days(
    df: DataFrame, keys: Sequence[str], date_col: str, value: Column
) -> DataFrame:
    """Sum an integer value per key and day into blocks. ``block`` is each block's start date."""
    slot, amount = F.col("slot"), F.col("amount")
    slot_sums = [
        F.sum(F.when(slot == index, amount)).alias(name)
        for index, name in enumerate(_SLOT_COLUMNS)
    ]
    return (
        df.withColumns({"slot": _slot_index(date_col), "amount": value})
        .groupBy(*keys, F.date_sub(date_col, slot).alias("block"))
        .agg(*slot_sums)
    )


def sum_blocks(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Re-aggregate by ``keys`` and block, summing each day's slot."""
    return blocks.groupBy(*keys, "block").agg(
        *(F.sum(name).alias(name) for name in _SLOT_COLUMNS)
    )


def repartition_by_key(blocks: DataFrame, key: str) -> DataFrame:
    """Co-locate each key's blocks in one partition.

    Blocks are small but expensive to process, so the partition count is fixed. Otherwise adaptive
    query execution (AQE) would coalesce partitions based on their size in bytes.
    """
    return blocks.repartition(get_shuffle_partitions(blocks), key)


def explode_blocks(blocks: DataFrame, date_col: str, value_col: str) -> DataFrame:
    """Explode blocks into one row per day with a non-null value, preserving partitioning."""
    keys = [name for name in blocks.columns if name not in ("block", *_SLOT_COLUMNS)]
    return (
        blocks.select(
            *keys,
            "block",
            F.posexplode(F.array(*_SLOT_COLUMNS)).alias("slot", value_col),
        )
        .filter(F.col(value_col).isNotNull())
        .select(*keys, F.date_add("block", "slot").alias(date_col), value_col)
    )


def get_day_value(day: Column | str) -> Column:
    """Return a block's value for a date within that block."""
    return F.get(F.array(*_SLOT_COLUMNS), _slot_index(day))


def overlaps_range(start_date: Column, num_days: int) -> Column:
    """Return whether a block overlaps the ``num_days`` days starting at ``start_date``."""
    return F.col("block").between(
        F.date_sub(start_date, BLOCK_DAYS - 1), F.date_add(start_date, num_days - 1)
    )


def to_series(
    blocks: DataFrame, key: str, start_date: Column, num_days: int
) -> DataFrame:
    """Return one row per key with a ``series`` of ``num_days`` daily values from ``start_date``.

    Missing days are zero-filled after the shuffle. ``start_date`` may vary by key. Each key has at
    most one row per block, so ``num_days`` bounds the size of the collected list.
    """
    # The start date can fall mid-block, so concatenate whole blocks and then slice to the range.
    start_offset = _slot_index(start_date)
    block_index = truncating_div(
        F.datediff("block", start_date) + start_offset, BLOCK_DAYS
    ).cast("int")
    block_entry = F.struct(block_index, F.array(*map(zero_fill, _SLOT_COLUMNS)))
    empty_block = F.array_repeat(F.lit(0).cast("bigint"), BLOCK_DAYS)
    dense_blocks = F.transform(
        F.sequence(F.lit(0), F.lit(num_days // BLOCK_DAYS + 1)),
        lambda index: F.coalesce(F.try_element_at("blocks", index), empty_block),
    )
    series = F.slice(F.flatten(dense_blocks), F.col("lead") + 1, num_days)
    # Repartition first: partial aggregation with collect_list would not reduce shuffle volume.
    return (
        repartition_by_key(blocks.filter(overlaps_range(start_date, num_days)), key)
        .groupBy(key, start_offset.alias("lead"))
        .agg(F.map_from_entries(F.collect_list(block_entry)).alias("blocks"))
        .select(key, evaluate_once(series).alias("series"))
    )
