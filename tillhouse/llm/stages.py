"""Pipeline stages that turn raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the corpus directory. All except
:func:`pack_sequences` preserve their input columns. Handling of nulls, duplicate rows and empty tables is defined by
each stage's underlying operator.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import packing, quality_classifier, recipe, simhash
from tillhouse.runtime import materialize_as_parquet

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. All are kept if there are no usable labels."""
    return quality_classifier.filter_accepted(
        docs, recipe.classify_quality(docs, recipe.table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group. Texts without words form one group."""
    return simhash.select_representatives(
        docs,
        simhash.find_near_duplicates(
            docs, recipe.SHINGLE_WORDS, recipe.MAX_HAMMING_DISTANCE
        ),
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in earlier documents and update ``n_chars``. Documents emptied by this are dropped."""
    cleaned_df = recipe.PASSAGE_REMOVER.rewrite(docs)
    if "n_chars" not in docs.columns:
        return cleaned_df
    text_length = F.coalesce(
        F.length("text").cast(docs.schema["n_chars"].dataType), F.col("n_chars")
    )
    return cleaned_df.withColumn("n_chars", text_length)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to each source's target share. Texts without words are dropped."""
    return recipe.MIXTURE.resample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece, with its token ids and sequence position. Duplicate documents are each packed."""
    return packing.pack_pieces(
        recipe.build_training_pieces(docs), recipe.SEQUENCE_TOKENS
    )


def run_stages(
    spark: SparkSession, stages: Iterable[tuple[str, Stage]], sf_dir: str
) -> DataFrame:
    """Run the corpus through the named stages, materializing each result to shared storage for the next stage."""
    docs = recipe.table(spark, sf_dir, "documents")
    for name, stage in stages:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
