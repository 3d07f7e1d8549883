"""Write small input tables from rows defined in tests."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillwatch.sources import schemas


def day(iso_date: str) -> date:
    return date.fromisoformat(iso_date)


def sold(
    store_id: int, start_date: str, counts: Iterable[int | None], **overrides
) -> list[dict]:
    """Build paid sales rows for one store on consecutive days, each loaded at 22:00 that day."""
    daily_counts = (
        (day(start_date) + timedelta(offset), count)
        for offset, count in enumerate(counts)
    )
    return [
        {
            "store_id": store_id,
            "trx_date": trx_date,
            "is_paid": 1,
            "trx_count": count,
            "loaded_at": datetime.combine(trx_date, time(22)),
            **overrides,
        }
        for trx_date, count in daily_counts
    ]


def write_table(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write rows as Parquet, setting omitted columns to null and generating missing sales IDs."""
    if table == "sales_daily":
        rows = (
            {"recap_id": recap_id, **row} for recap_id, row in enumerate(rows, start=1)
        )
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(schemas.BY_TABLE[table])
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to a directory. Omitted tables are written empty."""
    for table in schemas.BY_TABLE:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)
