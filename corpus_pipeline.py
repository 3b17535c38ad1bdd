"""From raw documents to training sequences: language, quality, near duplicates, benchmark leaks, packing."""

from pyspark.sql import DataFrame, SparkSession

from furrow.llm import stages
from furrow.llm.storage import materialize
from furrow.sources.tables import read_table

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("quality_classifier", stages.keep_good_quality),
    ("jaccard_join", stages.keep_one_per_group),
    ("decontamination", stages.drop_benchmark_leaks),
    ("packing", stages.pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
