"""A logistic regression text classifier using shape features and terms that discriminate good texts from bad.

A *term* is a lowercased word without ASCII punctuation, or a short byte prefix that approximates the word's stem.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    distinct_pairs,
    to_list_column,
    from_list_column,
    lengths_to_offsets,
    lengths_to_row_indices,
)
from tillhouse.llm.boosting import sigmoid
from tillhouse.llm.corpus import text_hash
from tillhouse.llm.tasks import Columns, map_chunks
from tillhouse.llm.text_statistics import (
    FEATURES,
    compute_text_counts,
    build_feature_matrix,
)
from tillhouse.llm.words import ASCII_LOWER_CASE, Words
from tillhouse.runtime import materialize_as_parquet

_STEM_BYTES = (4, 6)
_TERM_BYTES = np.where(
    np.isin(np.arange(256), list(string.punctuation.encode())), 0x20, ASCII_LOWER_CASE
)

# A term is discriminative if its frequency ratio between classes reaches this threshold and a G-test is significant.
_MIN_FREQUENCY_RATIO = 8.0
_MIN_G_STATISTIC = 16.0

_L2_PENALTY = 1.0
_NEWTON_STEPS = 15
_SOLVER_STEPS = 25


@dataclass(frozen=True)
class TextClassifier:
    """Model weights for the shape features and for the presence of each term in ``lexicon``."""

    lexicon: pa.Array
    term_weights: np.ndarray
    shape_weights: np.ndarray
    intercept: float
    prior_log_odds: float

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return each text's log-likelihood ratio of the good class to the bad class."""
        text_indices, term_ids = _match_lexicon_terms(texts, self.lexicon)
        term_scores = np.bincount(text_indices, self.term_weights[term_ids], len(texts))
        return (
            self.intercept
            + _extract_shape_features(texts) @ self.shape_weights
            + term_scores
            - self.prior_log_odds
        )


def fit(examples_df: DataFrame, max_terms: int = 4096) -> TextClassifier:
    """Train on a bounded table of ``text`` and ``good``. Duplicate texts count once, as bad if any copy is bad.

    Spark counts terms and selects the ``max_terms`` most discriminative; only features are collected to the driver.
    If either class has no examples, the returned model gives every text a log-likelihood ratio of zero.
    """
    examples_df = materialize_as_parquet(
        examples_df.groupBy("text").agg(F.min("good").alias("good")),
        "classifier-examples",
    )
    num_good, num_bad = examples_df.agg(
        F.count_if("good"), F.count_if(~F.col("good"))
    ).first()
    prior = float(np.log((num_good + 1) / (num_bad + 1)))
    if not (num_good and num_bad):
        return TextClassifier(
            pa.array([], pa.large_binary()),
            np.zeros(0),
            np.zeros(len(FEATURES)),
            prior,
            prior,
        )
    lexicon, log_ratios = _select_discriminative_terms(
        examples_df, num_good, num_bad, max_terms
    )

    def extract_features(chunk: pa.RecordBatch) -> Columns:
        text_indices, term_ids = _match_lexicon_terms(chunk["text"], lexicon)
        term_counts = np.bincount(text_indices, minlength=len(chunk))
        return {
            "shape": list(_extract_shape_features(chunk["text"])),
            "terms": to_list_column(term_ids, lengths_to_offsets(term_counts)),
        }

    schema = "text_hash long, good boolean, shape array<double>, terms array<int>"
    features = (
        map_chunks(examples_df.select("*", text_hash()), extract_features, schema)
        .toArrow()
        .sort_by("text_hash")
    )
    shape_features = from_list_column(features["shape"].combine_chunks())[0].reshape(
        len(features), -1
    )
    term_ids, offsets = from_list_column(features["terms"].combine_chunks())

    mean = shape_features.mean(axis=0)
    std = shape_features.std(axis=0) + 0.01
    dense = np.column_stack(
        [np.ones(len(shape_features)), (shape_features - mean) / std]
    )
    # Scaling each term by its log-ratio weakens the L2 penalty on terms that the counts show to be discriminative.
    design = _DesignMatrix(
        dense, lengths_to_row_indices(np.diff(offsets)), term_ids, np.abs(log_ratios)
    )
    weights = _fit_logistic_regression(design, np.asarray(features["good"], float))
    shape_weights = weights[1 : dense.shape[1]] / std
    term_weights = weights[dense.shape[1] :] * design.scales
    return TextClassifier(
        lexicon,
        term_weights,
        shape_weights,
        float(weights[0] - mean @ shape_weights),
        prior,
    )


def _extract_shape_features(texts: pa.Array) -> np.ndarray:
    return np.sqrt(np.log1p(build_feature_matrix(compute_text_counts(texts))))


def _extract_term_forms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the text index and form id of each term in each text, and the form strings, which may have duplicates."""
    words = Words(texts, _TERM_BYTES)
    vocabulary, word_ids = words.vocabulary()
    text_indices, word_ids = distinct_pairs(words.owners, word_ids)
    forms = [
        vocabulary,
        *(pc.binary_slice(vocabulary, 0, length) for length in _STEM_BYTES),
    ]
    form_ids = np.concatenate(
        [word_ids + i * len(vocabulary) for i in range(len(forms))]
    )
    return np.tile(text_indices, len(forms)), form_ids, pa.concat_arrays(forms)


def _match_lexicon_terms(
    texts: pa.Array, lexicon: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, ``lexicon`` index) pairs of all matched terms, ordered by text."""
    text_indices, form_ids, forms = _extract_term_forms(texts)
    term_ids = pc.index_in(forms, value_set=lexicon).fill_null(-1).to_numpy()[form_ids]
    return distinct_pairs(text_indices[term_ids >= 0], term_ids[term_ids >= 0])


def _select_discriminative_terms(
    examples_df: DataFrame, num_good: int, num_bad: int, max_terms: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the terms that best separate the classes and their good-to-bad document frequency log-ratios."""

    def count_terms(chunk: pa.RecordBatch) -> Columns:
        text_indices, form_ids, forms = _extract_term_forms(chunk["text"])
        terms = forms.dictionary_encode()
        text_indices, term_ids = distinct_pairs(
            text_indices, terms.indices.to_numpy()[form_ids]
        )
        is_good = np.asarray(chunk["good"])[text_indices]
        good_freq, bad_freq = (
            np.bincount(term_ids[class_mask], minlength=len(terms.dictionary))
            for class_mask in (is_good, ~is_good)
        )
        return {"term": terms.dictionary, "in_good": good_freq, "in_bad": bad_freq}

    partial_counts_df = map_chunks(
        examples_df, count_terms, "term binary, in_good int, in_bad int"
    )
    good_freq = F.sum("in_good") + 0.5
    bad_freq = F.sum("in_bad") + 0.5
    log_ratio = F.log(good_freq / (num_good + 1)) - F.log(bad_freq / (num_bad + 1))
    pooled_rate = (good_freq + bad_freq) / (num_good + num_bad)
    g_statistic = 2 * (
        good_freq * F.log(good_freq / (pooled_rate * num_good))
        + bad_freq * F.log(bad_freq / (pooled_rate * num_bad))
    )
    top_terms = (
        partial_counts_df.groupBy("term")
        .agg(log_ratio.alias("log_ratio"), g_statistic.alias("certainty"))
        .filter(
            (F.abs("log_ratio") >= float(np.log(_MIN_FREQUENCY_RATIO)))
            & (F.col("certainty") >= _MIN_G_STATISTIC)
        )
        .orderBy(F.desc("certainty"), "term")
        .limit(max_terms)
        .toArrow()
    )
    return (
        top_terms["term"].combine_chunks().cast(pa.large_binary()),
        top_terms["log_ratio"].to_numpy(),
    )


@dataclass(frozen=True)
class _DesignMatrix:
    """A matrix of ``dense`` columns followed by sparse (COO) columns whose entries equal their column's scale."""

    dense: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    scales: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        dense_weights, sparse_weights = np.split(weights, [self.dense.shape[1]])
        return self.dense @ dense_weights + np.bincount(
            self.rows, (sparse_weights * self.scales)[self.columns], len(self.dense)
        )

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        sparse_product = (
            np.bincount(self.columns, values[self.rows], len(self.scales)) * self.scales
        )
        return np.concatenate([values @ self.dense, sparse_product])


def _fit_logistic_regression(design: _DesignMatrix, labels: np.ndarray) -> np.ndarray:
    """Fit an L2-regularized logistic regression by Newton's method, halving any step that would increase the loss."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, design.times(weights) * (1 - 2 * labels)).sum()
            + _L2_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(design.dense.shape[1] + len(design.scales))
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(design.times(weights))
        neg_gradient = (
            design.transposed_times(labels - probabilities) - _L2_PENALTY * weights
        )
        step = _solve_newton_step(
            design, probabilities * (1 - probabilities), neg_gradient
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
    return weights


def _solve_newton_step(
    design: _DesignMatrix, hessian_weights: np.ndarray, neg_gradient: np.ndarray
) -> np.ndarray:
    """Solve for the Newton step with the conjugate gradient method, which avoids forming the Hessian."""
    step = np.zeros_like(neg_gradient)
    residual = neg_gradient
    direction = neg_gradient
    for _ in range(_SOLVER_STEPS):
        residual_norm_sq = residual @ residual
        if residual_norm_sq < 1e-10:
            break
        hessian_product = (
            design.transposed_times(hessian_weights * design.times(direction))
            + _L2_PENALTY * direction
        )
        step_size = residual_norm_sq / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return step
