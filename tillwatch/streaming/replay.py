"""Replay stored tables through a streaming job to backfill its output before it goes live."""

from __future__ import annotations

import uuid
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.sizing import get_shuffle_partitions
from tillwatch.session import session_options
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources import filesystem
from tillwatch.sources.tables import Tables, create_empty_df
from tillwatch.sources.workspace import make_unique_path
from tillwatch.streaming.job import StreamJob

# Arrival time column for each table.
ARRIVAL_COLUMNS = {
    "sales_daily": "loaded_at",
    "payments": "paid_on",
    "roster_edits": "edited_at",
    "sales_changes": "changed_at",
}
# Small row groups allow parallel reads even when only a few tasks wrote the batch.
_ROW_GROUP_BYTES = 8 * 2**20


def split_by_arrival(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split rows by arrival time into consecutive, roughly equal batches, with nulls first."""
    if num_batches == 1:
        return [df]
    quantiles = F.percentile_approx(
        arrival_col, [i / num_batches for i in range(1, num_batches)], 100
    )
    split_points = df.agg(quantiles.cast("array<string>")).first()[0] or [None] * (
        num_batches - 1
    )
    arrival_time = F.col(arrival_col)
    bounds = [
        F.lit(point).cast(df.schema[arrival_col].dataType) for point in split_points
    ]
    inner_ranges = [
        (arrival_time > low) & (arrival_time <= high) for low, high in pairwise(bounds)
    ]
    conditions = [
        arrival_time.isNull() | (arrival_time <= bounds[0]),
        *inner_ranges,
        arrival_time > bounds[-1],
    ]
    return [df.filter(condition) for condition in conditions]


def _stage_deliveries(batches: list[DataFrame], staging_dir: str) -> None:
    """Stage all batches in one Spark job, since each may span only a few of the table's files."""
    numbered_batches = (
        df.withColumn("delivery", F.lit(i)) for i, df in enumerate(batches)
    )
    writer = reduce(lambda acc, df: acc.union(df), numbered_batches).write.partitionBy(
        "delivery"
    )
    # A second concurrent writer lets Spark skip sorting by the partition column.
    with session_options(
        batches[0].sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "2"}
    ):
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(staging_dir)


def _move_to_landing(
    job: StreamJob, table: str, staging_dir: str, batch_index: int, landing_dir: str
) -> None:
    """Move a staged batch to the landing directory, or write an empty file if it has no rows."""
    source_dir = f"{staging_dir}/{table}/delivery={batch_index}"
    target_dir = f"{landing_dir}/{table}"
    file_names = filesystem.list_names(job.spark, source_dir)
    filesystem.make_folder(job.spark, target_dir)
    for name in file_names:
        filesystem.rename(
            job.spark, f"{source_dir}/{name}", f"{target_dir}/{batch_index}-{name}"
        )
    if not file_names:
        create_empty_df(job.spark, job.tables.read(table).schema).write.mode(
            "append"
        ).parquet(target_dir)


def replay(job: StreamJob, landing_dir: str, num_batches: int = 3) -> None:
    """Land the source tables as batches in arrival order, running the job after each one.

    The job stops after each batch and resumes from its checkpoint, as it does when run by a
    scheduler. Files that land later are processed from where the replay ended.
    """
    if any(
        filesystem.list_names(job.spark, f"{landing_dir}/{table}")
        for table in job.feeds
    ):
        raise ValueError(
            f"{landing_dir} already holds files, and a replay would deliver rows twice"
        )
    staging_dir = f"{landing_dir}/_staged-{uuid.uuid4().hex}"
    for table in job.feeds:
        batches = split_by_arrival(
            job.tables.read(table), ARRIVAL_COLUMNS[table], num_batches
        )
        _stage_deliveries(batches, f"{staging_dir}/{table}")
    for batch_index in range(num_batches):
        for table in job.feeds:
            _move_to_landing(job, table, staging_dir, batch_index, landing_dir)
        job.catch_up(landing_dir)


def run_replay(
    job_cls: type[StreamJob],
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    **job_options: object,
) -> DataFrame:
    """Replay the full input into a new directory and return the job's final result."""
    tables = Tables(spark, data_dir)
    work_dir = make_unique_path(spark, "stream")
    partitions = max(
        get_shuffle_partitions(tables.read(table)) for table in job_cls.feeds
    )
    job = job_cls(tables, f"{work_dir}/job", settings, partitions, **job_options)
    replay(job, f"{work_dir}/landing")
    return job.finish()
