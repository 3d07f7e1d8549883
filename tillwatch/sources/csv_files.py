"""Read and write spreadsheet-compatible CSV: header row, doubled quotes, multi-line cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillwatch.functions.names import column_named
from tillwatch.functions.text import parse_whole_number
from tillwatch.operators.joins import skew_join
from tillwatch.sources.schemas import ROSTER_HEADERS, ROSTER_NUMERIC_COLUMNS
from tillwatch.sources.workspace import materialize

# Spark's defaults would trim cells, and treat backslashes and NUL characters as escapes.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV files, each with a header. Nulls and empty strings are blank."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS, lineSep="\n", emptyValue="").csv(
        path
    )


def sort_for_export(df: DataFrame) -> DataFrame:
    """Range-partition and sort ascending by all columns, so file name order matches row order.

    The source partition ID breaks ties, so heavily duplicated rows are spread across files.
    """
    sort_columns = [f"column_{i}" for i in range(len(df.columns))]
    salted_df = df.toDF(*sort_columns).withColumn("source", F.spark_partition_id())
    sorted_df = salted_df.repartitionByRange(
        *sort_columns, "source"
    ).sortWithinPartitions(*sort_columns)
    return sorted_df.drop("source").toDF(*df.columns)


def write_roster_csv(roster_df: DataFrame, path: str) -> None:
    """Export a roster to CSV using its spreadsheet headers."""
    aliased_columns = (
        F.col(name).alias(header) for name, header in ROSTER_HEADERS.items()
    )
    write_csv(roster_df.select(*aliased_columns), path)


def read_roster_csv(spark: SparkSession, path: str, line_end: str = "\n") -> DataFrame:
    """Read roster CSV exports into the roster schema, preserving text verbatim.

    Empty cells and invalid numeric values such as ``#N/A`` become null, and blank rows are
    dropped. The read fails on mismatched headers or a record with the wrong number of fields.

    Args:
        line_end: The record separator. It is set explicitly because auto-detection normalises
            line breaks inside cells.

    Multi-line CSV files are not splittable, so a large export should consist of many files.
    """
    raw_schema = StructType(
        [StructField(header, StringType()) for header in ROSTER_HEADERS.values()]
    )
    strict_options = {"enforceSchema": False, "mode": "FAILFAST"}
    reader = spark.read.schema(raw_schema).options(
        **_CSV_OPTIONS, **strict_options, multiLine=True, lineSep=line_end
    )
    raw_df = reader.csv(path).toDF(*ROSTER_HEADERS)
    typed_df = raw_df.withColumns(
        {name: parse_whole_number(F.col(name)) for name in ROSTER_NUMERIC_COLUMNS}
    )
    return typed_df.na.drop(how="all")


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export as one row per cell: (``row_no``, ``column_no``, ``header``, ``cell``).

    Row and column numbers are 1-based. Rows are numbered across files in file name order.
    """
    raw_df = spark.read.options(**_CSV_OPTIONS, multiLine=True, lineSep="\n").csv(path)
    # Multi-line files are never split, so these IDs are consecutive and ordered within each file.
    records_df = raw_df.select(
        F.col("_metadata.file_name").alias("file"),
        F.monotonically_increasing_id().alias("serial"),
        F.array(*map(column_named, raw_df.columns)).alias("cells"),
    )
    records_df = materialize(records_df, "records")
    last_row_no = F.sum("records").over(Window.orderBy("file"))
    file_offsets_df = (
        records_df.groupBy("file")
        .agg(F.count("*").alias("records"), F.max("serial").alias("last_serial"))
        .select("file", (last_row_no - F.col("last_serial")).alias("shift"))
    )
    return (
        skew_join(records_df, file_offsets_df, "file")
        .select(
            (F.col("serial") + F.col("shift")).alias("row_no"), F.posexplode("cells")
        )
        .select(
            "row_no",
            (F.col("pos") + 1).alias("column_no"),
            F.lit(raw_df.columns)[F.col("pos")].alias("header"),
            F.coalesce("col", F.lit("")).alias("cell"),
        )
    )
