"""Build packed training sequences from raw documents: quality filtering, near and substring dedup, mixing, packing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import stages

STAGES = [
    ("quality_classifier", stages.drop_low_quality),
    ("simhash_near_dedup", stages.drop_near_duplicates),
    ("suffix_array_dedup", stages.cut_repeated_passages),
    ("source_mixing", stages.mix_sources),
    ("best_fit_packing", stages.pack_sequences),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run :data:`STAGES` on the documents in ``input_dir``. Each stage writes Parquet that the next stage reads."""
    return stages.run_stages(spark, STAGES, input_dir)
