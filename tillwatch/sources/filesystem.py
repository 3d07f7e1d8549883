"""Hadoop FileSystem helpers for directory operations that the DataFrame API lacks."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to avoid one Py4J round trip per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        filesystem.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return [line.rpartition("/")[2] for line in listing.split("\n") if line]


def make_folder(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _resolve_path(spark, path)
    if not filesystem.mkdirs(hadoop_path):
        raise OSError(f"cannot make the folder {path}")


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to a path that does not exist yet."""
    filesystem, hadoop_path = _resolve_path(spark, source)
    if not filesystem.rename(hadoop_path, _resolve_path(spark, target)[1]):
        raise OSError(f"cannot rename {source} to {target}")
