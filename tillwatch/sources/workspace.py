"""Cache intermediate results on the executors or checkpoint them to shared storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwatch-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path under the shared checkpoint root."""
    return f"{get_checkpoint_root(spark)}/tillwatch/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to a new directory on shared storage and read it back.

    This truncates the lineage in a way that survives executor loss, pins results that depend on
    sampling, and gives the optimiser accurate size statistics.
    """
    spark = rows.sparkSession
    path = make_unique_path(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
