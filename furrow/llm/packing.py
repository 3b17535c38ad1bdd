"""Build training sequences by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

A document of 2,600 tokens is split into sequences of 2,048, 512, 32 and 8 tokens. Sequences are bucketed by length and
each batch is drawn from one bucket, so no padding is needed and no sequence crosses a document boundary.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.arrays import lengths_to_offsets, iter_text_slices
from furrow.llm.storage import broadcast, materialize
from furrow.llm.tokens import Encoder
from furrow.llm.words import to_binary_column, text_or_empty

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary, part int, rank long"


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    max_length: int = 2048,
    batch_tokens: int = 2**19,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split the token IDs into sequences with power-of-two lengths.

    Returns one row per sequence: ``doc_id``, ``start`` offset within the document, ``length``, the document's token
    count ``doc_tokens``, and ``ids`` as little-endian uint32 values. ``sequence_id`` is contiguous from 0, ordered by
    bucket from longest to shortest. ``batch_no`` indexes batches of ``batch_tokens`` tokens within a bucket; only the
    last batch can be smaller.

    Null or empty text produces one sequence containing only ``eos_id``. Every row is packed, including duplicates and
    rows with a null ``doc_id``, and text is never truncated. Empty input produces empty output.
    """
    if (
        any(size < 1 or size & (size - 1) for size in (max_length, batch_tokens))
        or batch_tokens < max_length
    ):
        raise ValueError(
            "max_length and batch_tokens must be powers of two, and a batch must hold a sequence."
        )
    # The vocabulary does not grow with the corpus. Workers reuse the broadcast encoder and its word cache across tasks.
    encoder = broadcast(
        documents.sparkSession,
        Encoder(Path(tokenizer_path).read_text(encoding="utf-8")),
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bucket_counts = dict.fromkeys(
            (1 << bit for bit in range(max_length.bit_length())), 0
        )
        for batch in iter_text_slices(batches, 2**22):
            token_ids, offsets = encoder.value.encode(batch["text"])
            doc_tokens = np.diff(offsets) + 1
            row_indices, starts, lengths = decompose(doc_tokens, max_length)
            ranks = np.empty(len(row_indices), np.int64)
            for length in bucket_counts:
                sequence_indices = np.flatnonzero(lengths == length)
                ranks[sequence_indices] = bucket_counts[length] + np.arange(
                    len(sequence_indices)
                )
                bucket_counts[length] += len(sequence_indices)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[row_indices],
                    "ids": to_binary_column(
                        np.insert(token_ids, offsets[1:], eos_id),
                        lengths_to_offsets(lengths),
                    ),
                    "part": batch["part"].take(row_indices),
                    "rank": ranks,
                }
            )

    texts_df = documents.select(
        F.col("doc_id").cast("long"),
        text_or_empty("text").alias("text"),
        F.spark_partition_id().alias("part"),
    )
    sequences_df = materialize(
        texts_df.mapInArrow(tokenize_and_split, _PIECES_SCHEMA), "pieces"
    )
    encoder.unpersist()
    index_in_bucket = F.col("before_part") + F.col("rank")
    return sequences_df.join(_bucket_offsets(sequences_df), ["length", "part"]).select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "ids",
        (F.col("before_bucket") + index_in_bucket).alias("sequence_id"),
        F.shiftright(
            index_in_bucket * F.col("length"), batch_tokens.bit_length() - 1
        ).alias("batch_no"),
    )


def decompose(
    sizes: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start offset and length of each sequence.

    Each size is split into as many ``max_length`` sequences as fit, plus one for each set bit of the remainder.
    """
    powers = max_length >> np.arange(max_length.bit_length())
    counts = sizes[:, None] // powers
    counts[:, 1:] &= 1
    row_indices = np.repeat(np.arange(len(sizes)), counts.sum(axis=1))
    lengths = np.repeat(np.tile(powers, len(sizes)), counts.ravel())
    return (
        row_indices,
        lengths_to_offsets(lengths)[:-1] - lengths_to_offsets(sizes)[row_indices],
        lengths,
    )


def _bucket_offsets(sequences_df: DataFrame) -> DataFrame:
    """For each bucket and partition, count the sequences in longer buckets and in that bucket's earlier partitions.

    These few offsets per partition allow sequence IDs to be assigned without a global sort.
    """
    counts_df = sequences_df.groupBy("length", "part").count()
    bucket_sizes = counts_df.groupBy("length").sum("count").collect()
    longer_sizes = (
        F.when(F.col("length") < length, size).otherwise(0).cast("long")
        for length, size in bucket_sizes
    )
    partition_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - F.col("count")
    offset_cols = {
        "before_bucket": sum(longer_sizes, F.lit(0).cast("long")),
        "before_part": partition_offset,
    }
    return materialize(
        counts_df.withColumns(offset_cols).drop("count").hint("rebalance"),
        "bucket-offsets",
    )
