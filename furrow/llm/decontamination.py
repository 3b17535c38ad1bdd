"""Detect benchmark contamination in documents using greedy string tiling (Wise, 1993).

A *tile* is a contiguous word sequence shared by a benchmark item and a document. Tiles are matched longest first and
never overlap on either side. Coverage, the fraction of an item's words that fall in tiles, is robust to reordered
sentences and inserted text, both of which defeat a search for a single long match.

Every tile is made up of *seeds*: word n-grams where n is the minimum tile length. Documents are joined to items on
their seeds, and each item is tiled only against the spans that match its own seeds. A page that contains an entire
benchmark therefore costs no more than the same items would on separate pages.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.arrays import run_offsets, concat_ranges, iter_text_slices
from furrow.llm.storage import broadcast, materialize
from furrow.llm.words import tokenize_alphanumeric, text_or_empty, window_hashes

_MODULUS, _BASE = 2**61 - 1, 1_000_003
_FILTER_BITS = 23
_OVERLAPS_SCHEMA = "doc_id long, item_id long, coverage double, tiles array<struct<doc_word long, item_word long, length long>>"
_TILES_TYPE = pa.list_(
    pa.struct(dict.fromkeys(("doc_word", "item_word", "length"), pa.int64()))
)


class Tile(NamedTuple):
    """A match of ``length`` words, starting at ``doc_word`` in the document and ``item_word`` in the item."""

    doc_word: int
    item_word: int
    length: int


def find_benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    min_tile: int = 4,
    min_coverage: float = 0.5,
    block_bytes: int = 2**23,
) -> DataFrame:
    """Return the ``doc_id`` and ``item_id`` pairs where the document covers at least ``min_coverage`` of the item.

    Each row also has the ``coverage`` and the matched ``tiles``, each at least ``min_tile`` words long. The full
    ``text`` is tokenized into lowercase alphanumeric words. The corpus is never shuffled: the benchmark is measured and
    broadcast in blocks of about ``block_bytes``, with one pass over the documents per block.

    Null texts and texts shorter than ``min_tile`` words never match. IDs may be null. Duplicate items count once, while
    duplicate documents are each reported. Other columns are ignored. The result is empty if either input is empty.
    """
    if min_tile < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_tile must be positive, and min_coverage above 0 and at most 1."
        )
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    items = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty("text").alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    block_overlaps = (
        _find_block_overlaps(texts, items.filter(block_id == i), min_tile, min_coverage)
        for i in range(n_blocks)
    )
    return reduce(DataFrame.union, block_overlaps)


def flag_contaminated_documents(documents: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, matched ``n_items`` and highest-coverage ``item_id``.

    ``coverage`` is that item's coverage, or 0 for a clean document. Ties are broken by the smallest item ID. Rows with
    the same ``doc_id`` get the same result, and null IDs are treated as equal.
    """
    overlap_stats = overlaps.groupBy(F.col("doc_id").alias("found_in")).agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.min_by("item_id", F.struct(-F.col("coverage"), "item_id")).alias("item_id"),
        F.max("coverage").alias("coverage"),
    )
    flagged = documents.select("doc_id").join(
        overlap_stats, F.col("doc_id").eqNullSafe(F.col("found_in")), "left"
    )
    return flagged.select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "item_id",
    )


class _SeedIndex:
    """An index of one block of benchmark items, keyed by seed (the hash of an n-gram of ``width`` words)."""

    def __init__(self, items: pa.Table, width: int) -> None:
        words = tokenize_alphanumeric(items["text"].combine_chunks())
        seeds, seed_offsets = window_hashes(words, width)
        order = np.argsort(seeds)
        self.item_ids = items["item_id"].combine_chunks()
        self._words = words.hashes
        self._offsets = words.offsets
        self._width = width
        self._seeds = seeds[order]
        self._places = concat_ranges(words.offsets[:-1], np.diff(seed_offsets))[order]
        self._item_seeds = seeds
        self._seed_offsets = seed_offsets
        self._filter = np.zeros(2**_FILTER_BITS, bool)
        self._filter[self._slots(seeds)] = True

    @staticmethod
    def _slots(seeds: np.ndarray) -> np.ndarray:
        return (seeds >> np.uint64(64 - _FILTER_BITS)).view(np.int64)

    def may_hold(self, seeds: np.ndarray) -> np.ndarray:
        return self._filter.take(self._slots(seeds))

    def covered_items(
        self,
        doc_words: np.ndarray,
        starts: np.ndarray,
        seeds: np.ndarray,
        min_coverage: float,
    ) -> Iterator[tuple[int, float, list[Tile]]]:
        """Yield each covered item's index, coverage and tiles, given a document's candidate ``seeds`` at ``starts``."""
        order = np.argsort(seeds)
        starts, seeds = starts[order], seeds[order]
        for item_idx in self._promising_items(seeds, min_coverage):
            item_words = self._words[
                self._offsets[item_idx] : self._offsets[item_idx + 1]
            ].tolist()
            item_seeds = self._item_seeds[
                self._seed_offsets[item_idx] : self._seed_offsets[item_idx + 1]
            ]
            tiles = _tile_candidate_spans(
                doc_words,
                self._touched(seeds, starts, item_seeds),
                item_words,
                self._width,
            )
            coverage = sum(tile.length for tile in tiles) / len(item_words)
            if coverage >= min_coverage:
                yield item_idx, coverage, tiles

    def _touched(
        self, sorted_seeds: np.ndarray, starts: np.ndarray, query_seeds: np.ndarray
    ) -> np.ndarray:
        """Return the sorted word positions covered by seeds that also appear in ``query_seeds``."""
        query_seeds = np.unique(query_seeds)
        left, right = (
            np.searchsorted(sorted_seeds, query_seeds, side)
            for side in ("left", "right")
        )
        return np.unique(
            starts[concat_ranges(left, right - left)][:, None] + np.arange(self._width)
        )

    def _promising_items(self, seeds: np.ndarray, min_coverage: float) -> np.ndarray:
        """Return candidate items whose seed coverage, an upper bound on tile coverage, meets ``min_coverage``."""
        positions = self._touched(self._seeds, self._places, seeds)
        items, counts = np.unique(
            np.searchsorted(self._offsets, positions, "right") - 1, return_counts=True
        )
        return items[
            counts / (self._offsets[items + 1] - self._offsets[items]) >= min_coverage
        ]


def _find_block_overlaps(
    texts: DataFrame, items: DataFrame, min_tile: int, min_coverage: float
) -> DataFrame:
    index_bc = broadcast(texts.sparkSession, _SeedIndex(items.toArrow(), min_tile))

    def find_overlaps(column: pa.Array) -> Iterator[tuple[int, int, float, list[Tile]]]:
        index = index_bc.value
        words = tokenize_alphanumeric(column)
        seeds, seed_offsets = window_hashes(words, min_tile)
        candidates = np.flatnonzero(index.may_hold(seeds))
        rows = np.searchsorted(seed_offsets, candidates, "right") - 1
        starts = candidates - seed_offsets[rows]
        seeds = seeds[candidates]
        row_offsets = run_offsets(rows)
        for row, row_slice in zip(
            rows[row_offsets[:-1]], map(slice, row_offsets, row_offsets[1:])
        ):
            doc_words = words.hashes[words.offsets[row] : words.offsets[row + 1]]
            for overlap in index.covered_items(
                doc_words, starts[row_slice], seeds[row_slice], min_coverage
            ):
                yield row, *overlap

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            if overlaps := list(find_overlaps(batch["text"])):
                rows, item_indices, coverages, tiles = map(list, zip(*overlaps))
                ids = {
                    "doc_id": batch["doc_id"].take(rows),
                    "item_id": index_bc.value.item_ids.take(item_indices),
                }
                yield pa.record_batch(
                    {
                        **ids,
                        "coverage": coverages,
                        "tiles": pa.array(tiles, _TILES_TYPE),
                    }
                )

    result = materialize(texts.mapInArrow(scan_partition, _OVERLAPS_SCHEMA), "overlaps")
    index_bc.unpersist()
    return result


def _tile_candidate_spans(
    document: np.ndarray, positions: np.ndarray, item: Sequence[int], min_tile: int
) -> list[Tile]:
    """Tile the document's words at the sorted ``positions``, replacing each gap with a ``None`` sentinel."""
    positions = np.insert(positions, np.flatnonzero(np.diff(positions) > 1) + 1, -1)
    excerpt = [
        word if pos >= 0 else None
        for pos, word in zip(positions.tolist(), document[positions].tolist())
    ]
    return [
        tile._replace(doc_word=int(positions[tile.doc_word]))
        for tile in greedy_string_tiling(excerpt, item, min_tile)
    ]


def greedy_string_tiling(
    document: Sequence[int | None], item: Sequence[int], min_tile: int
) -> list[Tile]:
    """Tile two sequences using Running Karp-Rabin, breaking ties by earliest item position, then document position.

    Each scan searches for matches of at least ``width`` unmarked words and marks the longest ones. When a scan finds no
    match, the width is halved, down to ``min_tile``.
    """
    vocabulary = set(item)
    unmarked_doc: list[int | None] = [
        word if word in vocabulary else None for word in document
    ]
    unmarked_item: list[int | None] = list(item)
    tiles: list[Tile] = []
    width = min(len(document), len(item))
    while (
        width >= min_tile and len(item) - sum(tile.length for tile in tiles) >= min_tile
    ):
        match_length = _longest_match_length(unmarked_doc, unmarked_item, width)
        if match_length:
            tiles += _mark_matches(unmarked_doc, unmarked_item, match_length)
        elif width > min_tile:
            width = max(width // 2, min_tile)
        else:
            break
    return sorted(tiles)


def _longest_match_length(
    document: list[int | None], item: list[int | None], width: int
) -> int:
    """Return the length of the longest unmarked match of at least ``width`` words, or 0 if there is none.

    The previous scan bounds the length at twice the width. Binary search over that range stays fast on repetitive text,
    where extending every match would be slow.
    """

    def has_match(length: int) -> bool:
        item_positions = _positions_by_hash(item, length)
        return bool(item_positions) and any(
            document[doc_start : doc_start + length]
            == item[item_start : item_start + length]
            for doc_start, hash_value in _rolling_hashes(document, length)
            for item_start in item_positions.get(hash_value, ())
        )

    if not has_match(width):
        return 0
    low = width
    high = min(2 * width + 1, len(item) + 1)
    while high - low > 1:
        mid = (low + high) // 2
        low, high = (mid, high) if has_match(mid) else (low, mid)
    return low


def _mark_matches(
    document: list[int | None], item: list[int | None], length: int
) -> Iterator[Tile]:
    """Yield all non-overlapping tiles of ``length`` words, marking their words as ``None`` in place."""
    doc_positions = _positions_by_hash(document, length)
    for item_start, hash_value in list(_rolling_hashes(item, length)):
        if hash_value not in doc_positions or None in (
            ngram := item[item_start : item_start + length]
        ):
            continue
        doc_start = next(
            (
                pos
                for pos in doc_positions[hash_value]
                if document[pos : pos + length] == ngram
            ),
            None,
        )
        if doc_start is not None:
            document[doc_start : doc_start + length] = item[
                item_start : item_start + length
            ] = [None] * length
            yield Tile(doc_start, item_start, length)


def _positions_by_hash(words: list[int | None], length: int) -> dict[int, list[int]]:
    positions: dict[int, list[int]] = {}
    for start, hash_value in _rolling_hashes(words, length):
        positions.setdefault(hash_value, []).append(start)
    return positions


def _rolling_hashes(words: list[int | None], length: int) -> Iterator[tuple[int, int]]:
    """Yield the start position and Karp-Rabin rolling hash of every window of ``length`` unmarked words."""
    base_power = pow(_BASE, length, _MODULUS)
    hash_value = 0
    run_length = 0
    for pos, word in enumerate(words):
        if word is None:
            hash_value = run_length = 0
            continue
        run_length += 1
        hash_value = (
            hash_value * _BASE
            + word
            - (words[pos - length] * base_power if run_length > length else 0)
        ) % _MODULUS
        if run_length >= length:
            yield pos - length + 1, hash_value
