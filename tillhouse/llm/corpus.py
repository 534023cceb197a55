"""Shared helpers for operators that work on document and label tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.columns import join_null_safe

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def select_id_and_text(documents_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols`` to avoid name collisions with an operator's own columns."""
    return documents_df.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_cols
    )


def text_hash() -> Column:
    """Hash ``text`` to distinguish documents with a duplicate or null ``doc_id``."""
    return F.xxhash64(F.col("text").cast("string")).alias("text_hash")


def join_decisions(
    documents_df: DataFrame, decisions_df: DataFrame, **keys: Column
) -> DataFrame:
    """Join documents to ``decisions_df`` on ``keys``, nesting each document in a ``document`` struct.

    The join is null-safe and drops documents that have no decision. Nesting prevents name collisions between the
    document and decision columns.
    """
    nested_df = documents_df.select(
        F.struct("*").alias("document"),
        *(key.alias(name) for name, key in keys.items()),
    )
    return join_null_safe(nested_df, decisions_df, list(keys))


def exclude_documents(documents_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join documents against ``excluded_df`` on ``doc_id`` and ``text_hash``, leaving their columns unchanged."""
    nested_df = documents_df.select(
        F.struct("*").alias("document"), "doc_id", text_hash()
    )
    join_keys = ["doc_id", "text_hash"]
    return join_null_safe(
        nested_df, excluded_df.select(*join_keys), join_keys, "anti"
    ).select("document.*")


def sample_labelled_documents(
    df: DataFrame, labels_df: DataFrame, is_good: Column, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents from ``df``, one row each, with a boolean ``good`` column.

    The sample is deterministic. Labels for which ``is_good`` is null are ignored, and ``good`` is false for a
    document with conflicting labels.
    """
    doc_labels_df = (
        labels_df.groupBy("doc_id")
        .agg(F.min(is_good.cast("boolean")).alias("good"))
        .dropna()
    )
    matched_df = doc_labels_df.join(df.select("doc_id"), "doc_id", "semi")
    sampled_df = matched_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    return df.join(F.broadcast(sampled_df), "doc_id").dropDuplicates(["doc_id"])
