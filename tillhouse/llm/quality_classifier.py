"""Score document quality with hierarchical empirical Bayes, combining a text classifier with host and path priors.

Each document's classifier probability is an observation of its path's quality. Paths vary around their host's mean, and
hosts around the corpus mean. These variances are estimated from the corpus by nested ANOVA and determine how far a
sparse path or host is shrunk towards its parent level. A document's posterior odds are its leave-one-out prior odds
times the likelihood ratio of its own text, so no evidence is counted twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import text_classifier
from tillhouse.llm.corpus import (
    select_id_and_text,
    sample_labelled_documents,
    text_hash,
    exclude_documents,
)
from tillhouse.llm.tasks import map_chunks
from tillhouse.llm.text_classifier import TextClassifier
from tillhouse.operators.columns import join_null_safe
from tillhouse.runtime import materialize_as_parquet

_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1e6
# Clip site priors so that strong enough text evidence can always override them.
_MAX_PRIOR = 0.999


@dataclass(frozen=True)
class HierarchicalPrior:
    """The corpus mean quality and the host and path prior strengths, expressed as document pseudo-counts."""

    mean: float
    host_strength: float
    path_strength: float


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract a URL's host and top-level directory for :func:`classify`. Both are null if it cannot be parsed."""
    host = F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^(www|m)\.", ""
    )
    return host, F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def fit(
    documents: DataFrame,
    labels: DataFrame,
    is_positive: Column,
    max_examples: int = 20_000,
) -> TextClassifier:
    """Train the text classifier on at most ``max_examples`` documents; ``is_positive`` is a predicate on ``labels``."""
    return text_classifier.fit(
        sample_labelled_documents(
            select_id_and_text(documents), labels, is_positive, max_examples
        )
    )


def classify(
    documents: DataFrame,
    classifier: TextClassifier,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``host``, ``path``, ``evidence`` and the columns from :func:`add_posteriors`.

    Texts are read once and never shuffled. Every row is scored, including duplicates and rows with a null id. A null
    text is treated as empty, and a null host or path forms its own group. Other columns are ignored.
    """
    texts = select_id_and_text(
        documents,
        text_hash(),
        host.cast("string").alias("host"),
        path.cast("string").alias("path"),
    )
    schema = "doc_id long, text_hash long, host string, path string, evidence double"
    scored = map_chunks(
        texts, lambda chunk: {"evidence": classifier.evidence(chunk["text"])}, schema
    )
    return add_posteriors(
        materialize_as_parquet(scored, "quality-evidence"),
        classifier.prior_log_odds,
        threshold,
    )


def add_posteriors(
    scored: DataFrame, prior_log_odds: float, threshold: float = 0.5
) -> DataFrame:
    """Add ``text_quality``, ``host_quality``, ``path_quality``, the posterior ``quality`` and ``kept``.

    ``scored`` has ``host``, ``path`` and the log-likelihood ratio ``evidence``, and is read twice. A document is kept
    if its quality is at least ``threshold``. Site statistics are aggregated before the shuffle and materialized, so
    Spark can broadcast them if they are small and split skewed join partitions otherwise.
    """
    score = F.col("text_quality")
    with_quality = scored.withColumn(
        "text_quality", _sigmoid(F.col("evidence") + prior_log_odds)
    )
    aggs = (
        F.count("*").cast("double").alias("size"),
        F.sum(score).alias("total"),
        F.sum(score * score).alias("squares"),
    )
    path_stats = materialize_as_parquet(
        with_quality.groupBy("host", "path").agg(*aggs), "quality-paths"
    )
    prior = estimate_hierarchical_prior(path_stats)
    site_priors = materialize_as_parquet(
        _with_path_priors(path_stats, prior), "quality-sites"
    )

    size = F.col("size") + prior.path_strength
    total = F.col("total") + prior.path_strength * F.col("prior")
    leave_one_out = F.least(
        F.greatest((total - score) / (size - 1), F.lit(1 - _MAX_PRIOR)),
        F.lit(_MAX_PRIOR),
    )
    quality = _sigmoid(F.col("evidence") + F.log(leave_one_out / (1 - leave_one_out)))
    return join_null_safe(with_quality, site_priors, ["host", "path"]).select(
        *with_quality.columns,
        "host_quality",
        (total / size).alias("path_quality"),
        quality.alias("quality"),
        (F.round(quality, 9) >= threshold).alias("kept"),
    )


def estimate_hierarchical_prior(path_stats: DataFrame) -> HierarchicalPrior:
    """Estimate the prior by the method of moments from each path's ``host``, ``size``, ``total`` and sum of ``squares``.

    A level gets the strongest prior if sampling noise explains its variance, or it has too few members to estimate it.
    """
    size, total = F.col("size"), F.col("total")
    host_stats = path_stats.groupBy("host").agg(
        F.count("*").alias("paths"),
        F.sum(size).alias("size"),
        F.sum(total).alias("total"),
        F.sum("squares").alias("squares"),
        F.sum(total * total / size).alias("path_squares"),
        (F.sum(size * size) / F.sum(size)).alias("typical_path"),
    )
    terms = {
        **{name: F.col(name) for name in host_stats.columns[1:]},
        "hosts": F.lit(1),
        "host_squares": total * total / size,
        "path_sizes": F.col("typical_path") * size,
        "host_sizes": size * size,
    }
    sums = host_stats.agg(
        *(F.sum(term).alias(name) for name, term in terms.items())
    ).first()
    if not sums.size:
        return HierarchicalPrior(0.5, _STRONGEST_PRIOR, _STRONGEST_PRIOR)

    def estimate_variance(excess: float, dof: float) -> float:
        return max(excess, 0.0) / dof if dof > 0.5 else 0.0

    within_var = estimate_variance(
        sums.squares - sums.path_squares, sums.size - sums.paths
    )
    path_excess = (
        sums.path_squares - sums.host_squares - (sums.paths - sums.hosts) * within_var
    )
    path_var = estimate_variance(path_excess, sums.size - sums.typical_path)
    sampling_noise = (sums.hosts - 1) * within_var + (
        sums.typical_path - sums.path_sizes / sums.size
    ) * path_var
    host_excess = sums.host_squares - sums.total**2 / sums.size - sampling_noise
    host_var = estimate_variance(host_excess, sums.size - sums.host_sizes / sums.size)

    def estimate_strength(between_var: float) -> float:
        return (
            min(max(within_var / between_var, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
            if between_var
            else _STRONGEST_PRIOR
        )

    return HierarchicalPrior(
        sums.total / sums.size, estimate_strength(host_var), estimate_strength(path_var)
    )


def filter_accepted(documents: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return the documents that :func:`classify` did not reject, preserving all columns."""
    return exclude_documents(documents, predictions.filter(~F.col("kept")))


def _with_path_priors(path_stats: DataFrame, prior: HierarchicalPrior) -> DataFrame:
    """Add the posterior ``host_quality``, and a ``prior`` column with that posterior excluding the path's documents."""
    # Limit a path's contribution to its host to the weight of ``path_strength`` documents, however large the path is.
    discount = prior.path_strength / (F.col("size") + prior.path_strength)
    weight = discount * F.col("size")
    weighted_total = discount * F.col("total")
    host_stats = path_stats.groupBy("host").agg(
        (F.sum(weight) + prior.host_strength).alias("weights"),
        (F.sum(weighted_total) + prior.host_strength * prior.mean).alias("votes"),
    )
    return join_null_safe(
        path_stats, materialize_as_parquet(host_stats, "quality-hosts"), ["host"]
    ).select(
        *path_stats.columns,
        (F.col("votes") / F.col("weights")).alias("host_quality"),
        ((F.col("votes") - weighted_total) / (F.col("weights") - weight)).alias(
            "prior"
        ),
    )


def _sigmoid(log_odds: Column) -> Column:
    return 0.5 + 0.5 * F.tanh(0.5 * log_odds)
