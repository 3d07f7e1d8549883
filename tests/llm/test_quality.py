"""Test the quality classifier for held-out accuracy and label leakage."""

import zlib

import numpy as np
import pytest

from tests.llm.support import documents, edge_case_rows, read_rows
from tests.support.compare import row_multiset
from tests.support.frames import create_dataframe
from tillwatch.llm.positive_unlabelled import fit, non_negative_gradient
from tillwatch.llm.quality import score_quality
from tillwatch.llm.queries import quality_classifier


def read_labels(data_dir: str) -> list[tuple]:
    return read_rows(data_dir, "labels", ["doc_id", "quality"])


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_predicts_held_out_labels(spark, medium_dir):
    labels = dict(read_labels(medium_dir))
    rows = quality_classifier(spark, medium_dir).filter("held_out").collect()
    for label in (0, 1):
        is_correct = [
            row.predicted == label for row in rows if labels.get(row.doc_id) == label
        ]
        assert len(is_correct) >= 5 and np.mean(is_correct) >= 0.9


def test_scores_every_row(spark, as_large, corpus):
    rows = quality_classifier(spark, corpus).collect()
    assert sorted(str(row.doc_id) for row in rows) == sorted(
        str(i) for i, _ in read_rows(corpus)
    )
    for row in rows:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        assert row.held_out == is_held_out(row.doc_id)


def test_ignores_held_out_labels_negative_labels_and_row_order(
    spark, small_dir, make_corpus
):
    labels = read_labels(small_dir)
    modified_labels = [(i, 1 - quality) for i, quality in labels if is_held_out(i)]
    modified_labels += [
        (i, 1) for i, quality in labels if quality and not is_held_out(i)
    ]
    modified_dir = make_corpus(
        documents=read_rows(small_dir)[::-1], labels=modified_labels
    )
    assert row_multiset(quality_classifier(spark, modified_dir)) == row_multiset(
        quality_classifier(spark, small_dir)
    )


def test_scores_are_neutral_without_trusted_documents(spark):
    scored_df = score_quality(
        documents(spark, edge_case_rows()),
        create_dataframe(spark, "doc_id bigint", [(None,)]),
    )
    assert {row.score for row in scored_df.collect()} == {0.5}


@pytest.mark.parametrize("prior", [0.3, 0.8])
def test_recovers_prior_and_classes_of_known_mixture(spark, prior):
    rng = np.random.default_rng(0)

    def sample(mean: float, n: int) -> np.ndarray:
        return np.clip(rng.normal([mean, 0.3], 0.05, (n, 2)), 0, 1)

    n_positive = int(20_000 * prior)
    mixture = np.vstack([sample(0.1, n_positive), sample(0.5, 20_000 - n_positive)])
    model = fit(
        sample(0.1, 4_000),
        create_dataframe(spark, "features array<double>", zip(mixture.tolist())),
    )
    assert prior - 0.06 < model.prior <= prior + 0.01
    assert np.mean(model.predict(sample(0.1, 500)) > 0.5) > 0.98
    assert np.mean(model.predict(sample(0.5, 500)) < 0.3) > 0.98


def test_gradient_reverses_when_risk_is_negative():
    # A single weight separates the positive and unlabelled rows, which simulates overfitting.
    positives = np.ones((4, 1))
    unlabelled = -np.ones((4, 1))
    assert non_negative_gradient(np.array([0.0]), positives, unlabelled, 0.5) < 0
    assert non_negative_gradient(np.array([5.0]), positives, unlabelled, 0.5) > 0
