"""Queries that apply each operator, with its production settings, to the full tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html), ``labels`` (doc_id, quality)
and ``benchmark`` (item_id, text).
"""

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm import (
    decontamination,
    extraction,
    inverted_index,
    jaccard_join,
    language,
    layouts,
    licenses,
    packing,
    quality,
    search,
    urls,
    warc_reader,
    warc_writer,
)
from furrow.session import make_scratch_path
from furrow.sources.tables import read_table

MIN_QUALITY = 0.3
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
SITE_RULES = (
    urls.SiteRule("allow", "com", "/"),
    urls.SiteRule("block", "example.com", "/en/"),
    urls.SiteRule("allow", "www.example.com", "/en/"),
    urls.SiteRule("block", "net", "/es/"),
    urls.SiteRule("block", "net", "/fr/"),
)
# Every occurrence of these phrases is counted and labelled, regardless of which other signatures match.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
QUERY_SAMPLE_INTERVAL = 50


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout split used for evaluation. Null ids are never held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False)
    )


def train_quality_model(documents: DataFrame, data_dir: str) -> quality.QualityModel:
    """Fit the quality classifier on ``documents`` using the labels in ``data_dir``, excluding the holdout split."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return quality.fit_quality_model(documents, labels.filter(~is_held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    documents = read_table(spark, data_dir, "documents")
    scored = quality.score_documents(
        documents, train_quality_model(documents, data_dir)
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return jaccard_join.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    )


def train_page_extractor(spark: SparkSession) -> extraction.Extractor:
    """Fit the main-text extractor on synthetic pages, since no input table has main-text labels."""
    return extraction.fit_extractor(layouts.generate_synthetic_pages(spark))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, ads, comments and other boilerplate."""
    return extraction.extract_main_text(
        read_table(spark, data_dir, "pages"), train_page_extractor(spark)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and the benchmark item with the highest coverage."""
    documents = read_table(spark, data_dir, "documents")
    overlaps = decontamination.find_benchmark_overlaps(
        documents, read_table(spark, data_dir, "benchmark")
    )
    return decontamination.flag_contaminated_documents(documents, overlaps)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the deciding rule or terms."""
    return urls.classify_urls(read_table(spark, data_dir, "pages"), SITE_RULES)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses, with the count and the first and last positions of base phrase matches."""
    base_signatures = [
        licenses.Signature(label, phrase, phrase, "name")
        for phrase, label in BASE_PHRASES.items()
    ]
    scanned = licenses.scan_licenses(
        read_table(spark, data_dir, "documents"),
        base_signatures + licenses.load_default_signatures(),
    )
    base_detections = F.filter(
        "detections", lambda detection: detection["rule"] < len(base_signatures)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("long").alias("n_base"),
        F.array_min(base_detections["first_word"]).alias("first_word"),
        F.array_max(base_detections["first_word"]).alias("last_word"),
        F.array_join(licenses.distinct_labels(base_detections), ",").alias(
            "base_labels"
        ),
        F.array_join(
            F.sort_array(
                F.array_union("labels", licenses.distinct_labels(base_detections))
            ),
            ",",
        ).alias("labels"),
        "score",
    )


def build_packed_sequences(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into sequences and add a checksum of each segment's token ids.

    Each segment fills its sequence, so its ``offset`` is 0. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return packing.pack_documents(documents, tokenizer_path, END_OF_DOCUMENT).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
        "batch_no",
        "ids",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of each document's tokens in unpadded training sequences of up to 2,048 tokens."""
    return build_packed_sequences(read_table(spark, data_dir, "documents")).drop("ids")


def detect_document_languages(documents: DataFrame) -> DataFrame:
    """Detect each document's language, using ``lang`` as the declared language and ``source`` as the host."""
    model = language.fit_text_model(documents)
    return language.identify_languages(
        documents, model, "doc_id", text="text", declared="lang", host="source"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the language of each row in the ``documents`` table from its text, declared language and source."""
    return detect_document_languages(read_table(spark, data_dir, "documents"))


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the language of every page and document. Each row has either a ``page_id`` or a ``doc_id``.

    Pages are classified from their main text, markup and URL. The text model is trained on the documents.
    """
    documents = read_table(spark, data_dir, "documents")
    extractor = train_page_extractor(spark)
    pages = read_table(spark, data_dir, "pages").select(
        "page_id",
        extractor.main_text("html").alias("text"),
        language.declared_language("html").alias("lang"),
        urls.url_host("url").alias("source"),
    )
    texts = documents.select("doc_id", "text", "lang", "source").unionByName(
        pages, allowMissingColumns=True
    )
    texts = texts.withColumn("ids", F.struct("doc_id", "page_id"))
    model = language.fit_text_model(documents)
    predictions = language.identify_languages(
        texts, model, "ids", text="text", declared="lang", host="source"
    )
    return predictions.select("ids.*", "*").drop("ids")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each record's metadata."""
    archive_dir = make_scratch_path(spark, "archives")
    warc_writer.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, datetime.now(timezone.utc)
    )
    fields = F.col("fields")
    is_response = F.col("record_type") == "response"
    content_length = F.regexp_extract(
        "http_header", r"Content-Length: (\d+)", 1
    ).try_cast("long")
    header_digest = F.substring_index(fields["warc-payload-digest"], ":", -1)
    return warc_reader.read_archives(spark, archive_dir).select(
        warc_writer.parse_page_id(fields["warc-record-id"]).alias("page_id"),
        F.when(is_response, F.length("payload"))
        .otherwise(content_length)
        .alias("payload_bytes"),
        F.when(is_response, F.sha2("payload", 256))
        .otherwise(header_digest)
        .alias("payload_digest"),
        "record_type",
        warc_writer.parse_page_id(fields["warc-refers-to"]).alias("refers_to"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten BM25 matches for the full text of every fiftieth ``doc_id``, including self-matches."""
    documents = read_table(spark, data_dir, "documents")
    queries = documents.filter(F.col("doc_id") % QUERY_SAMPLE_INTERVAL == 0).select(
        F.col("doc_id").alias("query_id"), "text"
    )
    return search.search(inverted_index.build_index(documents), queries)
