"""A sharded inverted index. Each shard has a bounded size and is built by the task that reads its documents."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    iter_text_slices,
)
from furrow.llm.storage import materialize
from furrow.llm.words import to_binary_column, tokenize_alphanumeric, text_or_empty

# Every query looks up its terms in every shard, so shards are as large as a task's memory comfortably allows.
SHARD_BYTES = 2**25
_SHARD_DOCUMENTS = 2**14

_SHARD_SCHEMA = "doc_ids array<long>, lengths array<long>, terms array<long>, frequencies array<long>, postings binary"
_POSTING_DTYPE = np.dtype([("document", "i4"), ("count", "i4")])


class Shard(NamedTuple):
    """An index shard with zero-indexed documents and sorted ``terms``. ``frequencies`` counts each term's postings."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    frequencies: np.ndarray
    postings: np.ndarray


@dataclass(frozen=True)
class InvertedIndex:
    """A materialized index with one row per shard, plus corpus-level statistics."""

    shards: DataFrame
    documents: int
    mean_length: float

    def document_frequencies(self) -> DataFrame:
        """Return the document ``frequency`` of each ``term``, summed across shards."""
        shard_terms = self.shards.select(F.inline(F.arrays_zip("terms", "frequencies")))
        return shard_terms.groupBy(F.col("terms").alias("term")).agg(
            F.sum("frequencies").alias("frequency")
        )


def build_index(documents: DataFrame, shard_bytes: int = SHARD_BYTES) -> InvertedIndex:
    """Index the full ``text`` of every row with a non-null ``doc_id``, without a shuffle.

    Terms are 64-bit hashes of lowercase alphanumeric tokens. A null text is indexed as an empty document, and
    duplicate rows are indexed as separate documents.
    """

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, buffered_bytes = [], 0
        for batch in iter_text_slices(batches, min(shard_bytes, 2**21)):
            chunks.append(_count_terms(batch))
            buffered_bytes += batch.nbytes
            if (
                buffered_bytes >= shard_bytes
                or sum(len(chunk[0]) for chunk in chunks) >= _SHARD_DOCUMENTS
            ):
                yield _build_shard(chunks)
                chunks, buffered_bytes = [], 0
        if chunks:
            yield _build_shard(chunks)

    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty("text").alias("text")
    ).dropna(subset="doc_id")
    shards = materialize(
        texts.mapInArrow(build_shards, _SHARD_SCHEMA).withColumn(
            "shard_no", F.monotonically_increasing_id()
        ),
        "index",
    )
    n_docs, n_words = (
        shards.select(F.explode("lengths")).agg(F.count("*"), F.sum("col")).first()
    )
    return InvertedIndex(shards, n_docs, n_words / n_docs if n_words else 1.0)


def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[Shard]:
    """Deserialize each index row into a ``Shard`` of NumPy arrays."""
    for batch in batches:
        for row in range(batch.num_rows):
            arrays = (batch[name][row].values.to_numpy() for name in Shard._fields[:-1])
            yield Shard(
                *arrays,
                np.frombuffer(batch["postings"][row].as_buffer(), _POSTING_DTYPE)
            )


def _count_terms(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return each document's ID, length and distinct term count, followed by the flattened terms and their counts."""
    words = tokenize_alphanumeric(batch["text"])
    encoded = pa.array(words.hashes.view(np.int64)).dictionary_encode()
    pairs, counts = np.unique(
        offsets_to_row_indices(words.offsets) << 32 | encoded.indices.to_numpy(),
        return_counts=True,
    )
    terms = encoded.dictionary.to_numpy()[pairs & 0xFFFFFFFF]
    n_distinct = np.bincount(pairs >> 32, None, batch.num_rows)
    return (
        batch["doc_id"].to_numpy().copy(),
        np.diff(words.offsets),
        n_distinct,
        terms,
        counts.astype(np.int32),
    )


def _build_shard(chunks: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Merge the results of ``_count_terms`` into a single index row."""
    doc_ids, lengths, n_distinct, terms, counts = map(np.concatenate, zip(*chunks))
    order = np.argsort(terms)
    term_offsets = run_offsets(terms[order])
    terms = terms[order[term_offsets[:-1]]]
    postings = np.empty(len(order), _POSTING_DTYPE)
    postings["document"] = np.repeat(
        np.arange(len(doc_ids), dtype=np.int32), n_distinct
    )[order]
    postings["count"] = counts[order]
    arrays = (doc_ids, lengths, terms, np.diff(term_offsets))
    columns = [pa.ListArray.from_arrays([0, len(values)], values) for values in arrays]
    packed_postings = to_binary_column(
        postings.view(np.int64), np.array([0, len(postings)])
    )
    return pa.record_batch([*columns, packed_postings], Shard._fields)
