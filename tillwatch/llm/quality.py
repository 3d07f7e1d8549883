"""A quality filter trained on the corpus itself and a list of trusted, high-quality documents.

No negative labels are needed: the corpus is treated as an unlabelled mixture of high- and
low-quality text (see ``tillwatch.llm.positive_unlabelled``). Scores depend only on the text.
Training data is deduplicated so that heavily duplicated documents do not dominate the fit.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.batches import apply_text_udf
from tillwatch.llm.corpus import text_bytes
from tillwatch.llm.positive_unlabelled import Classifier, fit
from tillwatch.llm.text_features import TextFeatures, features_of
from tillwatch.operators.joins import skew_join
from tillwatch.sources.workspace import materialize

MIN_SCORE = 0.3
# Caps the sample of trusted documents that is sent to every training task.
MAX_POSITIVES = 20_000
FOLDS = 5


def is_held_out() -> Column:
    """Return whether a document is in the evaluation split: one in five ids, excluding nulls."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the training ids: those with at least one positive label that are not held out."""
    return labels.filter((F.col("quality") == 1) & ~is_held_out()).select("doc_id")


def train_quality_model(
    docs: DataFrame, trusted: DataFrame, max_positives: int = MAX_POSITIVES
) -> Classifier:
    """Train on all ``docs``, using up to ``max_positives`` with a ``trusted`` id as positives."""
    return _train(_extract_features(docs), trusted, max_positives)


def score_quality(
    docs: DataFrame, trusted: DataFrame, max_positives: int = MAX_POSITIVES
) -> DataFrame:
    """Train a model and return each row's ``doc_id`` and ``score`` (probability of high quality).

    Null and empty texts are scored like any very short text. Rows with a null id are scored but
    never used as positives, and duplicates get the same score. With fewer than two distinct trusted
    documents, all scores are 0.5.
    """
    doc_features = _extract_features(docs)
    model = _train(doc_features, trusted, max_positives)
    return doc_features.select("doc_id", model.score(F.col("features")).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: Classifier, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter ``docs`` to rows that score at least ``min_score``, without a shuffle."""
    return docs.filter(model.score(_features()) >= min_score)


def _features() -> Column:
    return apply_text_udf(features_of, "array<double>", text_bytes())


def _extract_features(docs: DataFrame) -> DataFrame:
    return materialize(
        docs.select("doc_id", _features().alias("features")), "text-features"
    )


def _train(
    doc_features: DataFrame, trusted: DataFrame, max_positives: int
) -> Classifier:
    trusted_flags = trusted.select("doc_id", F.lit(True).alias("trusted")).distinct()
    joined = skew_join(doc_features, trusted_flags, "doc_id")
    distinct_features = joined.groupBy("features").agg(
        F.bool_or("trusted").alias("trusted")
    )
    distinct_features = materialize(distinct_features, "distinct-features")
    return fit(
        _sample_features(distinct_features.filter("trusted"), max_positives),
        distinct_features,
    )


def _sample_features(df: DataFrame, most: int) -> np.ndarray:
    """Return a feature matrix of up to ``most`` rows, sampled and ordered by hash."""
    row_hash = F.hash("features")
    # Filter by hash first, or every partition would send its own top ``most`` rows to be merged.
    sampled = df.filter(row_hash / 2**32 + 0.5 < most / max(1, df.count()))
    features = [
        row.features for row in sampled.orderBy(row_hash, "features").take(most)
    ]
    return np.array(features).reshape(-1, len(TextFeatures._fields))
