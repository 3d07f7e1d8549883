"""Test that each CLI command writes its operator's output."""

import pyarrow.parquet as pq
import pytest

from tests.llm.support import generate_text
from tillwatch.llm.__main__ import TABLE_COMMANDS, main


@pytest.mark.parametrize("command", [*TABLE_COMMANDS, "shard"])
def test_writes_one_row_for_single_document(spark, make_corpus, tmp_path, command):
    data_dir = make_corpus(documents=[(1, generate_text("only", 50))])
    main([command, "--data", data_dir, "--out", f"{tmp_path}/out"])
    assert (
        pq.read_table(
            tmp_path / "out" / ("shards" if command == "shard" else "")
        ).num_rows
        == 1
    )
