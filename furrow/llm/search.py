"""Exact top-k BM25 search: each shard computes a local top-k using global statistics, and the results are merged.

    score = sum over the query's distinct terms of  idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * length / mean length))
    idf   = ln(1 + (documents - frequency + 0.5) / (frequency + 0.5))

Shards are searched in *waves* of increasing size. A query's k-th best hit so far is the *threshold* for the next wave,
so blocks are pruned using results from other shards. Because shards are assigned to waves at random, few hits in a wave
beat the threshold, and the shuffle size per query grows logarithmically rather than linearly with the shard count.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.arrays import run_offsets
from furrow.llm.block_max import TopKThresholds, BlockMaxShard
from furrow.llm.inverted_index import InvertedIndex, Shard, build_index, read_shards
from furrow.llm.storage import resolve_uri, materialize
from furrow.llm.words import text_or_empty

QUERY_BATCH_BYTES = 2**23
_TASKS_PER_MERGE = 1_000
_WAVE_GROWTH = 8


def search(
    index: InvertedIndex,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    block_size: int = 128,
    batch_bytes: int = QUERY_BATCH_BYTES,
) -> DataFrame:
    """Return ``rank``, ``doc_id`` and ``score`` of the top ``k`` documents for each ``query_id`` and its full ``text``.

    Scores are rounded to six decimals, and ties are broken by ascending id. Only documents that share a term with the
    query match, so a null or empty query returns no rows, as does an empty index. Queries with a null id are dropped,
    and duplicate ids use the lexicographically smallest text. Other columns are ignored.

    The index is not shuffled. Queries are materialized in batches of about ``batch_bytes``, and each shard's task reads
    one batch at a time, so the query count is unlimited. Neither ``batch_bytes`` nor ``block_size`` affects the result.
    """
    if k < 1 or block_size < 1 or k1 < 0 or not 0 <= b <= 1:
        raise ValueError(
            "k and block_size must be positive, k1 not negative, and b between 0 and 1."
        )
    mean_length = index.mean_length

    def open_shard(shard: Shard) -> BlockMaxShard:
        return BlockMaxShard(shard, mean_length, k1, b, block_size)

    batches = _build_query_batches(index, queries, batch_bytes)
    first_wave, *later_waves = _split_into_waves(index.shards)
    top_hits = _merge_top_k(_search_shards(first_wave, batches, open_shard, k), k)
    for wave in later_waves:
        top_hits = materialize(top_hits, "best-hits")
        top_hits = _merge_top_k(
            _search_shards(
                wave, _with_thresholds(batches, top_hits, k), open_shard, k
            ).union(top_hits),
            k,
        )
    ranked = top_hits.select("query_id", F.posexplode("hits"))
    return ranked.select(
        "query_id",
        (F.col("pos") + 1).alias("rank"),
        "col.doc_id",
        F.abs("col.loss").alias("score"),
    )


def _split_into_waves(shards: DataFrame) -> list[DataFrame]:
    """Split the shards by hash into waves that each multiply the total searched by about ``_WAVE_GROWTH``."""
    boundaries = [max(shards.count(), 1)]
    while boundaries[0] >= 2 * _WAVE_GROWTH:
        boundaries.insert(0, boundaries[0] // _WAVE_GROWTH)
    hash_bucket = F.pmod(F.xxhash64("shard_no"), F.lit(boundaries[-1]))
    return [
        shards.filter(hash_bucket.between(start, end - 1))
        for start, end in pairwise([0, *boundaries])
    ]


def _search_shards(
    shards: DataFrame,
    batches: DataFrame,
    open_shard: Callable[[Shard], BlockMaxShard],
    k: int,
) -> DataFrame:
    """Return each shard's top ``hits`` per ``query_id`` in the materialized batches. ``loss`` is the negated score."""
    batch_files = batches.inputFiles()

    def search_shard(shard: BlockMaxShard) -> Iterator[pa.RecordBatch]:
        for batch, weights, thresholds in _read_batches(batch_files):
            pa.default_memory_pool().release_unused()
            hits = shard.search(batch, weights, k, thresholds)
            offsets = run_offsets(hits.queries)
            entries = pa.StructArray.from_arrays(
                [-hits.scores, hits.doc_ids], ["loss", "doc_id"]
            )
            query_ids = batch.doc_ids[hits.queries[offsets[:-1]]]
            yield pa.record_batch(
                {
                    "query_id": query_ids,
                    "hits": pa.ListArray.from_arrays(offsets, entries),
                }
            )

    def search_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in read_shards(record_batches):
            yield from search_shard(open_shard(shard))

    return shards.mapInArrow(
        search_partition, "query_id long, hits array<struct<loss double, doc_id long>>"
    )


def _merge_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Merge each query's hit lists and keep the top ``k``. Two-stage aggregation bounds the lists per group."""
    top_k = F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k).alias("hits")
    bucketed_hits = hits.withColumn(
        "merge_no", F.floor(F.spark_partition_id() / _TASKS_PER_MERGE)
    )
    return (
        bucketed_hits.groupBy("query_id", "merge_no")
        .agg(top_k)
        .groupBy("query_id")
        .agg(top_k)
    )


def _with_thresholds(batches: DataFrame, top_hits: DataFrame, k: int) -> DataFrame:
    """Add each query's pruning threshold as ``bars``. Queries with fewer than ``k`` hits get a threshold score of 0."""
    kth_hit = F.get("hits", k - 1)
    threshold = F.struct(
        "pos",
        F.zeroifnull(-kth_hit["loss"]).alias("score"),
        F.zeroifnull(kth_hit["doc_id"]).alias("doc_id"),
    )
    thresholds = (
        batches.select("shard_no", F.posexplode("doc_ids").alias("pos", "query_id"))
        .join(top_hits, "query_id", "left")
        .groupBy("shard_no")
        .agg(F.sort_array(F.collect_list(threshold)).alias("bars"))
    )
    return materialize(
        batches.join(thresholds.hint("merge"), "shard_no"), "query-batches"
    )


def _build_query_batches(
    index: InvertedIndex, queries: DataFrame, batch_bytes: int
) -> DataFrame:
    """Build an inverted index of the queries, one shard per batch, with each term's corpus IDF as ``weights``."""
    deduplicated = queries.groupBy(F.col("query_id").alias("doc_id")).agg(
        F.min(text_or_empty("text")).alias("text")
    )
    texts = materialize(deduplicated, "queries")
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    batches = build_index(
        texts.repartition(math.ceil(total_bytes / batch_bytes)), 2 * batch_bytes
    ).shards

    frequency = F.coalesce("frequency", F.lit(0))
    idf = F.log1p((index.documents - frequency + 0.5) / (frequency + 0.5))
    weights = (
        batches.select("shard_no", F.explode("terms").alias("term"))
        .join(index.document_frequencies(), "term", "left")
        .groupBy("shard_no")
        .agg(
            F.sort_array(F.collect_list(F.struct("term", idf.alias("idf"))))[
                "idf"
            ].alias("weights")
        )
    )
    return materialize(batches.join(weights.hint("merge"), "shard_no"), "query-batches")


def _read_batches(
    files: list[str],
) -> Iterator[tuple[Shard, np.ndarray, TopKThresholds | None]]:
    for file in files:
        file_system, path = resolve_uri(unquote(file))
        with pq.ParquetFile(path, filesystem=file_system) as parquet_file:
            for row in parquet_file.iter_batches(batch_size=1, use_threads=False):
                yield next(read_shards([row])), row["weights"][
                    0
                ].values.to_numpy(), _read_thresholds(row)


def _read_thresholds(batch: pa.RecordBatch) -> TopKThresholds | None:
    if "bars" not in batch.column_names:
        return None
    entries = batch["bars"][0].values
    return TopKThresholds(
        entries.field("score").to_numpy(), entries.field("doc_id").to_numpy()
    )
