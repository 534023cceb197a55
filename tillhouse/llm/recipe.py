"""Settings and input tables for preparing a training corpus.

A corpus directory contains ``documents.parquet`` (doc_id, text, lang, source, n_chars), ``labels.parquet`` (doc_id,
quality and toxic, each 0 or 1) for a subset of the documents, and ``embeddings.parquet`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import packing, quality_classifier
from tillhouse.llm.mixing import Mixture
from tillhouse.llm.passages import PassageRemover
from tillhouse.llm.tokenizing import Vocabulary

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4

PASSAGE_REMOVER = PassageRemover(min_words=50)

MIXTURE = Mixture(weights=(5, 2, 1), budget=1.5, max_repeats=2)

SEQUENCE_TOKENS = 4096
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
STORAGE_TOKENIZER = "byte_bpe_50k.json"
STORAGE_END_ID = 2

NUM_NEIGHBOURS = 10
QUERY_SAMPLE_INTERVAL = 100


def table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def classify_quality(documents_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Train and apply a quality classifier whose positive class is high-quality, non-toxic text.

    Documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    is_good = (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    classifier = quality_classifier.fit(documents_df, labels_df, is_good)
    return quality_classifier.classify(
        documents_df, classifier, host=F.col("source"), path=F.col("lang")
    )


def build_training_pieces(documents_df: DataFrame) -> DataFrame:
    """Tokenize the documents and split their token ids into pieces that fit in a training sequence."""
    vocabulary = Vocabulary.load(documents_df.sparkSession, PACKING_TOKENIZER)
    return packing.split_into_pieces(
        documents_df, vocabulary, PACKING_END_ID, SEQUENCE_TOKENS
    )
