"""Queries that run each operator on a full corpus table, using the settings in :mod:`~tillhouse.llm.recipe`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    neighbours,
    packing,
    quality_rules,
    recipe,
    simhash,
    token_files,
)
from tillhouse.llm.recipe import table
from tillhouse.llm.tokenizing import Vocabulary
from tillhouse.runtime import new_scratch_folder


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned quality rules."""
    classified_df = quality_rules.train_and_classify(
        table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return classified_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "score"
    )


def quality_posteriors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's ``kept`` flag and its overall, text, source and language quality scores."""
    predictions_df = recipe.classify_quality(
        table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    )
    return predictions_df.select(
        "doc_id", "kept", "quality", "text_quality", "host_quality", "path_quality"
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten nearest neighbours found for every hundredth vector id, nearest first."""
    embeddings_df = table(spark, sf_dir, "embeddings")
    queries_df = embeddings_df.filter(
        F.col("vec_id") % recipe.QUERY_SAMPLE_INTERVAL == 0
    )
    return neighbours.search(
        neighbours.build_index(embeddings_df), queries_df, recipe.NUM_NEIGHBOURS
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicates(
        table(spark, sf_dir, "documents"),
        recipe.SHINGLE_WORDS,
        recipe.MAX_HAMMING_DISTANCE,
    )
    return groups_df.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sequence and offset of every document piece, with a checksum of its token ids."""
    pieces_df = recipe.build_training_pieces(table(spark, sf_dir, "documents"))
    return packing.pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        recipe.SEQUENCE_TOKENS,
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's size and target."""
    return recipe.MIXTURE.select(table(spark, sf_dir, "documents")).drop("spans")


def passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text without passages seen in earlier documents, and the removed word spans."""
    return recipe.PASSAGE_REMOVER.report(table(spark, sf_dir, "documents"))


def token_file_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as encoded token files, then read back each document's position and checksum."""
    output_dir = new_scratch_folder(spark, "token-files")
    vocabulary = Vocabulary.load(spark, recipe.STORAGE_TOKENIZER)
    token_files.write(
        table(spark, sf_dir, "documents"), output_dir, vocabulary, recipe.STORAGE_END_ID
    )
    return token_files.read(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
