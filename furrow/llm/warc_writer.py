"""Write web pages as WARC 1.1 archives with payload deduplication."""

import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.storage import resolve_uri, materialize
from furrow.llm.words import text_or_empty
from furrow.sources.folders import Folder

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = 31


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    compress: bool = True,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row and return each ``file`` with its ``records`` count.

    The payload is the full page in UTF-8. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the
    page with the lowest ID becomes a ``response``, and the others become ``revisit`` records that refer to it. Each task
    writes one file atomically. With compression, each record is its own gzip member. ``output_dir`` must be new or empty.

    Null HTML becomes an empty payload. A null URL becomes ``about:blank``, and line breaks in URLs are percent-encoded.
    Rows with a null ID are always responses, as are duplicates of a response's row. Other columns are ignored, and
    empty input produces no files.
    """
    if Folder(pages.sparkSession, output_dir).names():
        raise FileExistsError(
            f"Will not write archives into {output_dir}, which is not empty."
        )
    file_system, path = resolve_uri(output_dir)
    file_system.create_dir(path)
    extension = ".warc.gz" if compress else ".warc"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        file_name = f"pages-{TaskContext.get().partitionId():06d}{extension}"
        temp_path = f"{path}/.{uuid.uuid4().hex}"
        record_count = 0
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as out:
            for batch in chain([first_batch], batches):
                for record in batch["record"]:
                    out.write(
                        _gzip_member(record.as_buffer())
                        if compress
                        else record.as_buffer()
                    )
                record_count += batch.num_rows
        file_system.move(temp_path, f"{path}/{file_name}")
        yield pa.record_batch(
            {"file": [f"{output_dir}/{file_name}"], "records": [record_count]}
        )

    records = _with_original_ids(pages, min_revisit_bytes).select(
        _serialize_record(captured_at).alias("record")
    )
    return materialize(
        records.mapInArrow(write_partition, "file string, records long"),
        "archives-written",
    )


def parse_page_id(record_id: Column) -> Column:
    """Extract the page ID from a record ID written by this module, or return null if there is none."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def _with_original_ids(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's ``payload`` and ``digest``, plus the ``original`` page ID for revisits.

    Only duplicated digests are joined, and they are materialized so that Spark knows their size. If the join needs a
    shuffle, salting prevents skew from hot digests.
    """
    payloads = pages.select(
        F.col("page_id").cast("long"),
        "url",
        text_or_empty("html").cast("binary").alias("payload"),
    )
    payloads = payloads.withColumn("digest", F.sha2("payload", 256))
    salt = F.pmod(F.xxhash64("page_id"), F.lit(1024))
    digest_stats = (
        payloads.filter(
            (F.length("payload") >= min_revisit_bytes) & F.col("page_id").isNotNull()
        )
        .groupBy("digest")
        .agg(
            F.min("page_id").alias("first"),
            F.max("page_id").alias("last"),
            F.collect_set(salt).alias("salts"),
        )
    )
    duplicate_digests = digest_stats.filter(F.col("first") < F.col("last")).select(
        "digest", "first", F.explode("salts").alias("salt")
    )
    return (
        payloads.withColumn("salt", salt)
        .join(
            materialize(duplicate_digests, "repeated-payloads"),
            ["digest", "salt"],
            "left",
        )
        .withColumn(
            "original", F.when(F.col("first") < F.col("page_id"), F.col("first"))
        )
    )


def _serialize_record(captured_at: datetime) -> Column:
    """Serialize a page as a WARC record. Revisits keep the HTTP header, including the original payload length."""
    is_revisit = F.col("original").isNotNull()
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def build_record_id(id_col: str) -> Column:
        return F.concat(
            F.lit("<urn:page:"),
            text_or_empty(id_col),
            F.lit(f":{date}:"),
            "digest",
            F.lit(">"),
        )

    def build_header(first_line: str, fields: dict[str, Column]) -> Column:
        lines = (
            F.concat(F.lit(f"{name}: "), value.cast("string"))
            for name, value in fields.items()
        )
        return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n")).cast(
            "binary"
        )

    target_uri = F.coalesce(F.make_valid_utf8("url"), F.lit("about:blank"))
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.length("payload"),
    }
    http_header = build_header("HTTP/1.1 200 OK", http_fields)
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id"),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.replace(
            F.replace(target_uri, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
        ),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, build_record_id("original")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + F.length(body),
    }
    return F.concat(
        build_header("WARC/1.1", warc_fields), http_header, body, F.lit(b"\r\n\r\n")
    )


def _gzip_member(record: pa.Buffer) -> bytes:
    compressor = zlib.compressobj(level=3, wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()
