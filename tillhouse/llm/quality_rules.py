"""Classify document quality with two fixed rules and gradient-boosted trees trained on labelled documents.

The trees use only features from :mod:`~tillhouse.llm.text_statistics`. Monotonic constraints ensure that increasing a
low-quality signal never raises the score, even when there are few training examples of it.
"""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.boosting import BoostingConfig, Forest, sigmoid
from tillhouse.llm.corpus import sample_labelled_documents
from tillhouse.llm.tasks import Columns, map_partitions
from tillhouse.llm.text_statistics import (
    COUNT_COLUMNS,
    FEATURES,
    compute_document_statistics,
    build_feature_matrix,
)
from tillhouse.runtime import materialize_as_parquet

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

LOW_QUALITY_SIGNALS = MappingProxyType(
    dict.fromkeys(
        [
            "symbol_share",
            "capital_share",
            "exclamation_share",
            "dup_line_share",
            "repeat_share",
            "stutter_share",
        ],
        -1,
    )
)


def train_and_classify(
    documents: DataFrame, labels: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Compute text statistics, train on documents with ``labels`` and run :func:`apply_quality_model` on all documents.

    Texts are read once and never shuffled. Every row is classified, including duplicates and rows with a null id. Null
    or empty texts have no words and are rejected. Empty input gives empty output, and other columns are ignored.
    """
    statistics = materialize_as_parquet(
        compute_document_statistics(documents), "text-statistics"
    )
    return apply_quality_model(statistics, fit(statistics, labels), threshold)


def fit(
    statistics: DataFrame,
    labels: DataFrame,
    monotonic_constraints: Mapping[str, int] = LOW_QUALITY_SIGNALS,
    boosting: BoostingConfig = BoostingConfig(),
    max_examples: int = 50_000,
) -> Forest:
    """Train a model of ``labels.quality`` (0 or 1) on the statistics of at most ``max_examples`` labelled documents.

    ``monotonic_constraints`` maps features to 1 (score is non-decreasing) or -1 (non-increasing). Without usable
    labels, the model scores every document 0.5.
    """
    if unknown := monotonic_constraints.keys() - FEATURES.keys():
        raise ValueError(f"No such features: {', '.join(sorted(unknown))}")
    sample = (
        sample_labelled_documents(
            statistics, labels, F.col("quality") == 1, max_examples
        )
        .toArrow()
        .sort_by("doc_id")
    )
    targets = np.asarray(sample["good"], float)
    return boosting.fit(
        build_feature_matrix(sample),
        targets,
        [monotonic_constraints.get(name, 0) for name in FEATURES],
    )


def apply_quality_model(
    statistics: DataFrame, model: Forest, threshold: float = 0.5
) -> DataFrame:
    """Return the statistics with the model's ``score`` and the ``base_failed`` and ``kept`` flags.

    A document fails the base rules if it has fewer than 20 words or more than 30% of its words are in repeated windows.
    Otherwise it is kept if its score is at least ``threshold``.
    """
    columns = ["doc_id", *COUNT_COLUMNS]

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return {
            **dict(zip(columns, batch.columns)),
            "score": sigmoid(model.log_odds(build_feature_matrix(batch))),
        }

    schema = ", ".join([*(f"{name} long" for name in columns), "score double"])
    scored = map_partitions(
        statistics.select(*columns), lambda batches: map(score_batch, batches), schema
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    return scored.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("score") >= threshold),
        }
    )
