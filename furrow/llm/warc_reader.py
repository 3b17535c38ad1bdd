"""Read WARC archives of any size in parallel by verifying the chain of record boundaries.

A task that starts mid-file cannot tell whether ``WARC/1.1`` or a gzip header begins a record or is part of a payload,
which may itself be an archive. Each task therefore lists the *candidate* records in its byte range, along with the
offset of each one's successor. A candidate is a real record only if it is reachable from the start of the file. Pointer
jumping finds these in a logarithmic number of steps, using arrays within a range and joins across ranges.
"""

import io
import math
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from furrow.llm.storage import resolve_uri, materialize

MIN_RANGE_BYTES, MAX_RANGE_BYTES = 2**20, 2**26
DAMAGED = "damaged"

_PLAIN_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
_MAGIC_BYTES = 10
_FIELD = re.compile(rb"(?:([!-9;-~]+):|[ \t])([^\r\n]*)\r\n")
_BLANK_LINE = b"\r\n\r\n"
_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_header": pa.string(),
        "payload": pa.binary(),
    }
)


class _Frame(NamedTuple):
    """A well-formed record and the offset at which the next record must start."""

    fields: dict[str, str]
    block: bytes
    successor: int


def read_archives(
    spark: SparkSession, path: str, range_bytes: int | None = None
) -> DataFrame:
    """Read the archives at ``path`` into a DataFrame with one row per record.

    Files ending in ``.gz`` must be gzipped per record; all others are read as uncompressed.

    The columns are ``file``, ``offset``, ``record_type``, the header ``fields`` keyed by lowercase name, and the full
    ``payload``, which follows the ``http_header`` if the record has one. If a file's record chain is broken, a final
    row of type ``damaged`` marks the offset. Empty files and directories produce no rows.

    ``range_bytes`` defaults to a size that gives each core a few ranges. It does not affect the result.
    """
    listing = spark.read.format("binaryFile").load(path)
    files = (
        listing.filter(F.col("length") > 0)
        .select("path", "length")
        .toDF("file", "size")
    )
    total_bytes, max_file_bytes = (
        size or 1 for size in files.agg(F.sum("size"), F.max("size")).first()
    )
    target_range_bytes = total_bytes // (4 * spark.sparkContext.defaultParallelism)
    range_bytes = range_bytes or min(
        max(target_range_bytes, MIN_RANGE_BYTES), MAX_RANGE_BYTES
    )
    num_partitions = math.ceil(total_bytes / max(range_bytes, MIN_RANGE_BYTES))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _scan_candidate_records(**row, range_bytes=range_bytes)
            for batch in batches
            for row in batch.to_pylist()
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(batch.num_rows):
                yield from _read_verified_records(
                    **batch.slice(row_idx, 1).to_pylist()[0], range_bytes=range_bytes
                )

    ranges = files.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(range_bytes)))
    )
    candidates = materialize(
        ranges.repartition(num_partitions).mapInArrow(
            scan_partition,
            "file string, start long, offset long, successor long, exit long",
        ),
        "candidates",
    )
    cross_range_candidates = candidates.filter(
        F.col("exit") >= F.col("start") + range_bytes
    )
    entries = _find_range_entry_offsets(
        files, cross_range_candidates, math.ceil(max_file_bytes / range_bytes)
    )
    links = candidates.groupBy("file", "start").agg(
        F.collect_list(F.array("offset", "successor")).alias("links")
    )
    return (
        entries.withColumn("start", F.col("entry") - F.col("entry") % range_bytes)
        .join(links, ["file", "start"], "left")
        .repartition(num_partitions)
        .mapInArrow(read_partition, from_arrow_schema(_RECORDS_SCHEMA))
    )


def _find_range_entry_offsets(
    files: DataFrame, candidates: DataFrame, max_ranges: int
) -> DataFrame:
    """Find the offsets at which each file's record chain enters a range. Each iteration doubles the jump distance."""
    reachable = files.withColumn("entry", F.lit(0).cast("long"))
    jumps = candidates.select("file", F.col("offset").alias("entry"), "exit")
    jump_targets = (
        candidates.select("file", F.col("exit").alias("entry"))
        .union(reachable.drop("size"))
        .distinct()
    )
    jumps = jumps.join(jump_targets, ["file", "entry"], "left_semi")
    for _ in range((max_ranges - 1).bit_length()):
        jumps = materialize(jumps, "jumps")
        next_entries = reachable.join(jumps, ["file", "entry"]).select(
            "file", "size", F.col("exit").alias("entry")
        )
        reachable = materialize(
            reachable.union(next_entries.filter(F.col("entry") < F.col("size"))),
            "entries",
        )
        jumps = (
            jumps.toDF("file", "entry", "via")
            .join(jumps.toDF("file", "via", "exit"), ["file", "via"])
            .drop("via")
        )
    return reachable


def _follow_chains(links: np.ndarray, entry: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the exit offset of each link's chain and a mask of the links reachable from ``entry``.

    ``links`` holds (offset, successor) pairs in ascending order. A chain exits at the first successor with no link.
    """
    offsets, successors = links.T
    next_idx = np.searchsorted(offsets, successors).clip(max=len(links) - 1)
    next_idx = np.where(
        offsets[next_idx] == successors, next_idx, np.arange(len(links))
    )
    is_reachable = offsets == entry
    for _ in range(len(links).bit_length()):
        is_reachable[next_idx[is_reachable]] = True
        next_idx = next_idx[next_idx]
    return successors[next_idx], is_reachable


def _scan_candidate_records(
    file: str, size: int, start: int, range_bytes: int
) -> pa.RecordBatch:
    magic = _GZIP_MAGIC if file.endswith(".gz") else _PLAIN_MAGIC
    with _open(file) as stream:
        stream.seek(start)
        positions = (
            match.start()
            for match in magic.finditer(stream.read(range_bytes + _MAGIC_BYTES))
        )
        offsets = [start + position for position in positions if position < range_bytes]
        frames = (
            (offset, _read_frame_at(stream, file, offset, size, with_block=False))
            for offset in offsets
        )
        links = np.array(
            [(offset, frame.successor) for offset, frame in frames if frame], np.int64
        ).reshape(-1, 2)
    exit_offsets, _ = _follow_chains(links, start)
    range_columns = {
        "file": pa.repeat(file, len(links)),
        "start": pa.repeat(start, len(links)),
    }
    return pa.record_batch(
        {
            **range_columns,
            "offset": links[:, 0],
            "successor": links[:, 1],
            "exit": exit_offsets,
        }
    )


def _read_verified_records(
    file: str,
    size: int,
    start: int,
    entry: int,
    links: list[list[int]] | None,
    range_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the records reachable from ``entry`` within its range, in size-bounded batches."""
    candidates = np.array(sorted(links or []), np.int64).reshape(-1, 2)
    chain = candidates[_follow_chains(candidates, entry)[1]].tolist()
    rows, buffered_bytes = [], 0
    with _open(file) as stream:
        for offset, _ in chain:
            fields, payload, _ = _read_frame_at(
                stream, file, offset, size, with_block=True
            )
            row = {
                "file": file,
                "offset": offset,
                "record_type": fields.get("warc-type"),
                "fields": fields,
            }
            if fields.get("content-type", "").startswith("application/http"):
                http_header, _, payload = payload.partition(_BLANK_LINE)
                row["http_header"] = http_header.decode("latin-1")
            rows.append({**row, "payload": payload})
            buffered_bytes += len(payload) + 1024
            if buffered_bytes >= 2**23:
                yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                rows, buffered_bytes = [], 0
    end = chain[-1][1] if chain else entry
    if end < min(start + range_bytes, size):
        rows.append({"file": file, "offset": end, "record_type": DAMAGED})
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _open(file: str) -> BinaryIO:
    file_system, path = resolve_uri(file)
    return io.BufferedReader(file_system.open_input_file(path), 2**20)


def _read_frame_at(
    stream: BinaryIO, file: str, offset: int, size: int, with_block: bool
) -> _Frame | None:
    """Read the record at ``offset``, or return ``None`` if no complete, well-formed record starts there."""
    stream.seek(offset)
    if not file.endswith(".gz"):
        return _parse_frame(stream, size, with_block)
    decompressor = zlib.decompressobj(wbits=31)
    record = io.BytesIO()
    try:
        while not decompressor.eof and (chunk := stream.read(4096)):
            record.write(decompressor.decompress(chunk))
            # Reject non-WARC gzip data embedded in a payload early, since it could decompress to any size.
            if record.tell() >= _MAGIC_BYTES and not _PLAIN_MAGIC.match(
                bytes(record.getbuffer()[:_MAGIC_BYTES])
            ):
                return None
    except zlib.error:
        return None
    length = record.tell()
    record.seek(0)
    frame = _parse_frame(record, length, with_block)
    if not (decompressor.eof and frame and frame.successor == length):
        return None
    return frame._replace(successor=stream.tell() - len(decompressor.unused_data))


def _parse_frame(stream: BinaryIO, size: int, with_block: bool) -> _Frame | None:
    if not _PLAIN_MAGIC.fullmatch(stream.read(_MAGIC_BYTES)):
        return None
    fields, name = {}, ""
    while field := _FIELD.fullmatch(line := stream.readline()):
        # A folded line continues the previous field. Values of a repeated field are joined with commas.
        name, separator = (field[1].decode().lower(), ", ") if field[1] else (name, " ")
        value = field[2].strip().decode(errors="replace")
        fields[name] = fields[name] + separator + value if name in fields else value
    if line != b"\r\n" or not re.fullmatch(
        r"[0-9]{1,18}", fields.get("content-length", "")
    ):
        return None
    length = int(fields["content-length"])
    successor = stream.tell() + length + len(_BLANK_LINE)
    if successor > size:
        return None
    block = stream.read(length) if with_block else b""
    stream.seek(successor - len(_BLANK_LINE))
    return (
        _Frame(fields, block, successor)
        if stream.read(len(_BLANK_LINE)) == _BLANK_LINE
        else None
    )
