from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.support import RESERVED_COLUMN_NAMES, edge_case_rows, read_rows
from tillwatch.llm.tokenizer import DEFAULT_FILE, ByteBpe

_COLUMNS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
}


@pytest.fixture(scope="session")
def make_corpus(tmp_path_factory):
    """Return a factory that writes named tables to a new directory. Omitted tables are empty."""

    def write_corpus(**tables: list[tuple]) -> str:
        data_dir = tmp_path_factory.mktemp("corpus")
        for name, columns in _COLUMNS.items():
            rows = [
                dict(zip(columns, row, strict=True)) for row in tables.get(name, [])
            ]
            schema = pa.schema(
                {**columns, **dict.fromkeys(RESERVED_COLUMN_NAMES, pa.string())}
            )
            pq.write_table(
                pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet"
            )
        return str(data_dir)

    return write_corpus


@pytest.fixture(scope="session")
def odd_corpus(make_corpus, small_dir) -> str:
    """The small dataset with edge-case rows appended to each table."""
    extra_rows = {
        "documents": [
            (n + 1000 if n in range(10) else n, text) for n, text in edge_case_rows()
        ],
        "labels": [(None, 1), (1007, 1), (1007, 1), (1008, None), (5000, 1)],
        "benchmark": [(None, None), (100, ""), (101, "one"), (101, "one")],
    }
    return make_corpus(
        **{
            name: read_rows(small_dir, name, _COLUMNS[name]) + extra_rows[name]
            for name in extra_rows
        }
    )


@pytest.fixture(scope="session", params=["odd", "empty"])
def corpus(request, make_corpus, odd_corpus) -> str:
    return odd_corpus if request.param == "odd" else make_corpus()


@pytest.fixture(scope="session")
def tokenizer() -> ByteBpe:
    return ByteBpe()


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that gets token ids directly from the ``tokenizers`` library."""
    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
