"""End-to-end pipeline tests with injected test documents and edge-case rows."""

import re

import pytest

import corpus_pipeline
from tests.llm.support import read_rows
from tests.support.frames import explain_plan
from tillwatch.llm.corpus import read_corpus_table
from tillwatch.sources.workspace import materialize


@pytest.fixture(scope="module")
def planted_dir(make_corpus, small_dir) -> str:
    """The small dataset plus one synthetic document for each filter to drop, with ids from 1001."""
    rows = read_rows(small_dir)
    labels = read_rows(small_dir, "labels", ["doc_id", "quality"])
    items = read_rows(small_dir, "benchmark", ["item_id", "text"])
    positive_texts = [text for doc_id, text in rows if (doc_id, 1) in labels]
    clean_texts = [
        text for text in positive_texts if not any(item in text for _, item in items)
    ]
    original = " ".join(reversed(" ".join(clean_texts[:8]).split()))
    injected_rows = [
        (1000, original),
        (1001, "BUY!! NOW!! " * 200),
        (1002, original.replace(" ", "  ", 3)),
        (1003, f"{original} more"),
        (1004, f"{clean_texts[9][:400]} {items[0][1]} {clean_texts[10][:400]}"),
    ]
    return make_corpus(documents=rows + injected_rows, labels=labels, benchmark=items)


def test_each_filter_drops_its_target_and_keeps_clean_document(spark, planted_dir):
    docs = read_corpus_table(spark, planted_dir)
    for stage_number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1], start=1):
        filtered_df = materialize(stage(spark, docs, planted_dir), name)
        assert filtered_df.dtypes == docs.dtypes
        remaining_ids = sorted(
            row.doc_id for row in filtered_df.filter("doc_id >= 1000").collect()
        )
        assert remaining_ids == [1000, *range(1001 + stage_number, 1005)], name
        docs = filtered_df
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, planted_dir)
    assert {row.doc_id for row in packed_df.collect()} == {
        row.doc_id for row in docs.collect()
    }


def test_exact_dedup_shuffles_texts_once(spark, as_large, small_dir):
    docs = read_corpus_table(spark, small_dir)
    deduped_df = corpus_pipeline.deduplicate_exactly(spark, docs, small_dir)
    # One shuffle for the texts and one for the keys of the retained rows.
    assert (
        len(re.findall(r"hashpartitioning\((cast\()?row_key", explain_plan(deduped_df)))
        == 2
    )


def test_pipeline_handles_edge_case_and_empty_tables(spark, corpus):
    pieces = corpus_pipeline.run(spark, corpus).collect()
    n_input_docs = len(read_rows(corpus))
    n_output_docs = sum(row.piece == 0 for row in pieces)
    assert n_input_docs / 2 <= n_output_docs <= 0.9 * n_input_docs
    assert len({(row.doc_id, row.piece, row.ids_crc32) for row in pieces}) == len(
        pieces
    )
