"""Build each document's set of word shingles, globally ordered by ascending document frequency.

Shingles unique to one document sort first. They cannot match anything, so only their count is kept. Shingles that occur
in exactly the same documents are adjacent in the order and are compressed into one weighted *run*. This reduces a page
and its near duplicate from hundreds of shingles to a few runs each, while preserving all intersection sizes.

Texts are read once and never shuffled. Their shingles are shuffled as packed arrays from input *chunks* to hash
*buckets*, where they are counted, and shared shingles are shuffled back as runs. A chunk emits each shingle once, with
a *holder*: a key that identifies the set of documents in the chunk that contain it. Shuffle groups therefore grow only
with the number of chunks, not with the number of documents that share a shingle.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from furrow.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    splitmix64,
    concat_ranges,
    iter_text_slices,
)
from furrow.llm.words import (
    to_binary_column,
    flatten_bytes,
    tokenize_whitespace,
    text_or_empty,
    window_hashes,
)

CHUNK_BYTES = 2**22
TEXT_BYTES_PER_BUCKET = 2**23

# ``signature`` is a hash of the documents that contain the run, and ``anchor`` is the first of them.
RUN_DTYPE = np.dtype(
    [("frequency", "i8"), ("signature", "u8"), ("anchor", "i8"), ("weight", "i8")]
)

# A holder stores its first document's row and its document count. ``group`` distinguishes multi-document holders.
_HOLDER_DTYPE = np.dtype([("first", "u2"), ("size", "u2"), ("group", "u4")])
_HOLDER_RUN_DTYPE = np.dtype([("holder", "u8"), ("run", RUN_DTYPE)])
_MEMBER_DTYPE = np.dtype([("row", "i8"), ("holder", "u8")])
_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "i8"), ("n_shingles", "i8"), ("digest", "u8", 2)]
)

_CHUNK_COLUMNS = {"chunk": pa.int64(), "documents": pa.binary(), "members": pa.binary()}
_BUCKET_SHUFFLE_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "shingles": pa.binary(),
        "holders": pa.binary(),
        **_CHUNK_COLUMNS,
    }
)
_CHUNK_SHUFFLE_SCHEMA = pa.schema({"runs": pa.binary(), **_CHUNK_COLUMNS})
_SETS_SCHEMA = "doc_id long, n_shingles long, digest binary, runs binary"


def build_shingle_sets(
    documents: DataFrame, width: int, min_shared_percent: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, a ``digest`` of the set, and the sorted ``runs`` packed as ``RUN_DTYPE``.

    ``runs`` is empty for a set that shares less than ``min_shared_percent`` of its shingles with all other rows
    combined. Rows with a null id are dropped. Shingles are compared by 64-bit hashes.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty("text").alias("text")
    ).dropna(subset="doc_id")
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_buckets = max(math.ceil(text_bytes / TEXT_BYTES_PER_BUCKET), num_partitions)

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk_idx, batch in enumerate(iter_text_slices(batches, CHUNK_BYTES)):
            yield from _partition_chunk(
                batch, batch["part"][0].as_py() << 20 | chunk_idx, width, num_buckets
            )

    def assemble_chunk(chunk: pa.Table) -> pa.Table:
        return _assemble_sets(chunk, min_shared_percent)

    # Sort so that a retried task produces the same chunks.
    return (
        texts.sortWithinPartitions("doc_id", "text")
        .withColumn("part", F.spark_partition_id())
        .mapInArrow(partition_shingles, from_arrow_schema(_BUCKET_SHUFFLE_SCHEMA))
        .groupBy("bucket")
        .applyInArrow(_count_bucket, from_arrow_schema(_CHUNK_SHUFFLE_SCHEMA))
        .groupBy("chunk")
        .applyInArrow(assemble_chunk, _SETS_SCHEMA)
    )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and row index of every shingle, including duplicates.

    A text with fewer than ``width`` words yields a single shingle, or none if it has no words.
    """
    words = tokenize_whitespace(texts)
    hashes, offsets = window_hashes(words, width)
    counts = np.diff(words.offsets)
    short_rows = np.flatnonzero((counts > 0) & (counts < width))
    positional_hashes = words.hashes[
        concat_ranges(words.offsets[short_rows], counts[short_rows])
    ] + splitmix64(concat_ranges(0, counts[short_rows]))
    short_text_hashes = row_sums(
        splitmix64(positional_hashes), lengths_to_offsets(counts[short_rows])
    )
    return np.concatenate([hashes, short_text_hashes]), np.concatenate(
        [offsets_to_row_indices(offsets), short_rows]
    )


def _partition_chunk(
    batch: pa.RecordBatch, chunk_id: int, width: int, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row of document metadata, then the chunk's distinct shingles and their holders, grouped by bucket."""
    hashes, rows = _hash_shingles(batch["text"], width)
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    is_singleton = counts[inverse] == 1

    repeated_idx = np.flatnonzero(~is_singleton)
    repeated_idx = repeated_idx[np.lexsort((rows[repeated_idx], hashes[repeated_idx]))]
    repeated_idx = repeated_idx[
        run_offsets(hashes[repeated_idx], rows[repeated_idx])[:-1]
    ]
    offsets = run_offsets(hashes[repeated_idx])
    first_idx = repeated_idx[offsets[:-1]]
    sizes = np.diff(offsets)
    _, unique_idx, group_ids = np.unique(
        row_sums(splitmix64(rows[repeated_idx]), offsets),
        return_index=True,
        return_inverse=True,
    )
    holders = _build_structured_array(
        _HOLDER_DTYPE, rows[first_idx], sizes, np.where(sizes > 1, group_ids, 0)
    ).view("u8")
    all_rows = np.arange(batch.num_rows)
    single_doc_holders = _build_structured_array(_HOLDER_DTYPE, all_rows, 1, 0).view(
        "u8"
    )

    unique_idx = unique_idx[sizes[unique_idx] > 1]
    members = _build_structured_array(
        _MEMBER_DTYPE,
        np.concatenate(
            [
                all_rows,
                rows[
                    repeated_idx[concat_ranges(offsets[unique_idx], sizes[unique_idx])]
                ],
            ]
        ),
        np.concatenate(
            [single_doc_holders, np.repeat(holders[unique_idx], sizes[unique_idx])]
        ),
    )
    is_distinct = is_singleton.copy()
    is_distinct[repeated_idx] = True
    set_sizes = np.bincount(rows[is_distinct], minlength=batch.num_rows)
    digests = np.zeros((2, batch.num_rows), np.uint64)
    np.add.at(digests[0], rows[is_distinct], hashes[is_distinct])
    np.add.at(digests[1], rows[is_distinct], splitmix64(hashes[is_distinct]))
    documents = _build_structured_array(
        _DOCUMENT_DTYPE, batch["doc_id"].to_numpy(), set_sizes, digests.T
    )
    chunk_metadata = {
        "chunk": chunk_id,
        "documents": documents.tobytes(),
        "members": members.tobytes(),
    }
    yield pa.RecordBatch.from_pylist(
        [{"bucket": -1 - chunk_id, **chunk_metadata}], _BUCKET_SHUFFLE_SCHEMA
    )

    holders = np.concatenate([single_doc_holders[rows[is_singleton]], holders])
    hashes = np.concatenate([hashes[is_singleton], hashes[first_idx]])
    bucket = (
        (hashes >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)
    ).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket, kind="stable")
    offsets = run_offsets(bucket[order])
    yield _build_record_batch(
        _BUCKET_SHUFFLE_SCHEMA,
        bucket=bucket[order[offsets[:-1]]].astype(np.int64),
        shingles=to_binary_column(hashes[order], offsets),
        holders=to_binary_column(holders[order], offsets),
        chunk=np.full(len(offsets) - 1, chunk_id),
    )


def _count_bucket(bucket: pa.Table) -> pa.Table:
    """Count a bucket's shingles and return each holder's runs, grouped by chunk. Chunk metadata passes through."""
    if not bucket["documents"].null_count:
        return pa.table(
            _build_record_batch(
                _CHUNK_SHUFFLE_SCHEMA,
                **{name: bucket[name].combine_chunks() for name in _CHUNK_COLUMNS}
            )
        )

    data, byte_offsets = flatten_bytes(bucket["shingles"].combine_chunks())
    hashes = data.view("u8")
    holders = _unpack(bucket["holders"], _HOLDER_DTYPE)
    order = np.argsort(hashes)
    chunk_counts = np.diff(run_offsets(hashes[order]))
    shared_idx = order[
        np.repeat(chunk_counts > 1, chunk_counts) | (holders["size"][order] > 1)
    ]
    chunk_ids = bucket["chunk"].to_numpy()[
        np.searchsorted(byte_offsets // hashes.itemsize, shared_idx, "right") - 1
    ]
    holders = holders[shared_idx]
    offsets = run_offsets(hashes[shared_idx])

    frequencies = row_sums(holders["size"].astype(np.int64), offsets)
    signatures = row_sums(
        splitmix64(splitmix64(chunk_ids) + holders.view("u8")), offsets
    )
    anchors = np.minimum.reduceat(chunk_ids << 16 | holders["first"], offsets[:-1])
    signatures, unique_idx, weights = np.unique(
        signatures, return_index=True, return_counts=True
    )
    runs = _build_structured_array(
        RUN_DTYPE, frequencies[unique_idx], signatures, anchors[unique_idx], weights
    )
    sizes = np.diff(offsets)[unique_idx]

    holder_idx = concat_ranges(offsets[unique_idx], sizes)
    order = np.argsort(shared_idx[holder_idx])
    holder_runs = _build_structured_array(
        _HOLDER_RUN_DTYPE, holders.view("u8")[holder_idx], np.repeat(runs, sizes)
    )[order]
    chunk_ids = chunk_ids[holder_idx[order]]
    offsets = run_offsets(chunk_ids)
    return pa.table(
        _build_record_batch(
            _CHUNK_SHUFFLE_SCHEMA,
            runs=to_binary_column(holder_runs, offsets),
            chunk=chunk_ids[offsets[:-1]],
        )
    )


def _assemble_sets(chunk: pa.Table, min_shared_percent: int) -> pa.Table:
    """Sum run weights across buckets, then join the runs to the chunk's documents on the holder key."""
    documents = _unpack(chunk["documents"], _DOCUMENT_DTYPE)
    members = _unpack(chunk["members"], _MEMBER_DTYPE)
    holder_runs = _unpack(chunk["runs"], _HOLDER_RUN_DTYPE)
    holder_runs = holder_runs[
        np.lexsort((holder_runs["run"]["signature"], holder_runs["holder"]))
    ]
    offsets = run_offsets(holder_runs["holder"], holder_runs["run"]["signature"])
    holders = holder_runs["holder"][offsets[:-1]]
    runs = holder_runs["run"][offsets[:-1]]
    runs["weight"] = row_sums(holder_runs["run"]["weight"], offsets)

    starts, ends = (
        np.searchsorted(holders, members["holder"], side) for side in ("left", "right")
    )
    rows = np.repeat(members["row"], ends - starts)
    runs = runs[concat_ranges(starts, ends - starts)]
    shared_counts = np.bincount(rows, runs["weight"], len(documents))
    selected_idx = np.flatnonzero(
        (100 * shared_counts >= min_shared_percent * documents["n_shingles"])[rows]
    )
    selected_idx = selected_idx[
        np.lexsort(
            (
                runs["signature"][selected_idx],
                runs["frequency"][selected_idx],
                rows[selected_idx],
            )
        )
    ]
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "n_shingles": documents["n_shingles"],
            "digest": to_binary_column(
                documents["digest"].ravel(), 2 * np.arange(len(documents) + 1)
            ),
            "runs": to_binary_column(
                runs[selected_idx],
                lengths_to_offsets(
                    np.bincount(rows[selected_idx], minlength=len(documents))
                ),
            ),
        }
    )


def _build_structured_array(dtype: np.dtype, *fields: np.ndarray | int) -> np.ndarray:
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records


def _unpack(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return flatten_bytes(column.combine_chunks().drop_null())[0].view(dtype)


def _build_record_batch(
    schema: pa.Schema, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Build a record batch from ``columns``, filling the remaining schema fields with nulls."""
    num_rows = len(columns["chunk"])
    return pa.record_batch(
        [columns.get(field.name, pa.nulls(num_rows, field.type)) for field in schema],
        schema=schema,
    )
