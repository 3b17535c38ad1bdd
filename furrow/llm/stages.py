"""Corpus pipeline stages built on the operators.

Each stage takes the Spark session, the previous stage's output documents and the data directory. Filtering stages
return the retained rows with all columns unchanged. Filters apply per ``doc_id``: rows with the same id are kept or
dropped together, and rows with a null id are dropped because downstream stages cannot reference them. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm import decontamination, jaccard_join, language, quality, queries
from furrow.llm.storage import materialize
from furrow.sources.tables import read_table

MIN_LANGUAGE_CONFIDENCE = 0.65


def keep_known_languages(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents not confidently identified as one of the corpus languages, such as null and empty texts.

    ``lang`` is used as the declared language and ``source`` as the host. Either may be null.
    """
    predictions = queries.detect_document_languages(documents)
    is_uncertain = (F.col("language") == language.UNDETERMINED) | (
        F.col("confidence") < MIN_LANGUAGE_CONFIDENCE
    )
    return _exclude_documents(documents, predictions.filter(is_uncertain))


def keep_good_quality(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents below the quality threshold. Null text is scored as empty; without labels, all documents pass."""
    scores = materialize(
        quality.score_documents(
            documents, queries.train_quality_model(documents, data_dir)
        ),
        "scores",
    )
    return _exclude_documents(
        documents, scores.filter(F.col("score") < queries.MIN_QUALITY)
    )


def keep_one_per_group(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest ``doc_id`` in each cluster of exact and near duplicates.

    If that id has multiple rows, the one with the longest text is kept. Null and empty texts are not duplicates.
    """
    clusters = jaccard_join.cluster_near_duplicates(documents, count_links=False)
    canonical_docs = _exclude_documents(
        documents, clusters.filter(F.col("doc_id") != F.col("component_id"))
    )
    duplicate_ids = materialize(
        documents.groupBy("doc_id").count().filter(F.col("count") > 1).select("doc_id"),
        "repeated",
    )
    if duplicate_ids.isEmpty():
        return canonical_docs
    longest_row = F.max_by(
        F.struct("*"), F.struct(F.length("text"), "text", F.to_json(F.struct("*")))
    )
    deduplicated = (
        canonical_docs.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(longest_row.alias("row"))
        .select("row.*")
    )
    return _exclude_documents(canonical_docs, duplicate_ids).unionByName(deduplicated)


def drop_benchmark_leaks(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents contaminated by a benchmark item. Null and empty texts are kept."""
    return _exclude_documents(
        documents,
        decontamination.find_benchmark_overlaps(
            documents, read_table(spark, data_dir, "benchmark")
        ),
    )


def pack_sequences(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Split each row into training sequences. Null or empty text yields one with only the end-of-document token."""
    return queries.build_packed_sequences(documents)


def _exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is null or appears in ``rejected``.

    The ids are materialized first so that Spark knows their size and can broadcast a small set to avoid shuffling
    the texts.
    """
    rejected_ids = materialize(rejected.select("doc_id").distinct(), "rejected")
    docs_with_id = documents.filter(F.col("doc_id").isNotNull())
    return docs_with_id.join(
        rejected_ids, docs_with_id["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )
