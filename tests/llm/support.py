"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.frames import create_dataframe

Rows = list[tuple[int | None, str | None]]

_SYLLABLES = (
    "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo yu zé ñá".split()
)
# Column names that the operators use internally.
RESERVED_COLUMN_NAMES = """
    address anchor bucket component content data document edits features fingerprint hash keep_id
    kept length lonely offset piece rank row row_key run score shard size spans start text_hash tree
""".split()


def generate_text(seed: object, n_words: int) -> str:
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in words
    )


def edge_case_rows() -> Rows:
    """Return rows with nulls, blanks, ties, duplicate rows and ids, extreme ids and long texts."""
    duplicate_row = (7, generate_text("repeated", 80))
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "One"),
        (5, "oNE"),
        (6, "naïve café  😀 \x00 ÉCOLE \x1c\x85 end\n"),
        duplicate_row,
        duplicate_row,
        (8, generate_text("shared id", 40)),
        (8, generate_text("shared id too", 40)),
        (None, generate_text("no id", 60)),
        (None, duplicate_row[1]),
        (None, None),
        (-(2**63), generate_text("long", 30_000)),
        (2**63 - 1, "a" * 50_000),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a partitioned (id, text) DataFrame, adding reserved columns to test name collisions."""
    docs = create_dataframe(spark, "doc_id bigint, text string", rows).repartition(3)
    return docs.withColumns({name: F.lit(name) for name in RESERVED_COLUMN_NAMES})


def read_rows(
    data_dir: str, table: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def smallest_id(ids: Iterable[int | None]) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)
