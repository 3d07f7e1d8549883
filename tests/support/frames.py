"""Helpers for creating small DataFrames and inspecting query plans."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid Python worker startup overhead."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the query plan that ``explain`` would print."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )
