"""Per-shard posting lists, laid out for batched query scoring.

A posting's *score* is its impact times the term weight. Its quantized *level* is that score divided by the quantization
*step*, rounded up. Steps are chosen so that a document's summed levels fit in a narrow integer type, which keeps the
working set in the CPU cache. A dequantized sum is never below the exact score and exceeds it by at most one step per
list.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from furrow.llm.arrays import lengths_to_offsets, row_sums, run_offsets, concat_ranges

MAX_LONG_LISTS = 2**13
_MAX_QUANTIZED_LEVEL = 2**16 - 1
_CHUNK_SIZE = 8
_CACHED_CELLS = 3 * 2**16
_SCATTERED_CELLS = 2**19


class Asked(NamedTuple):
    """The posting list IDs requested by each query, stored as a ragged array."""

    lists: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def of(self, query_ids: np.ndarray) -> "Asked":
        """Select queries by index, in the given order."""
        starts = self.offsets[query_ids]
        sizes = self.offsets[query_ids + 1] - self.offsets[query_ids]
        return Asked(
            self.lists.take(concat_ranges(starts, sizes)), lengths_to_offsets(sizes)
        )

    def between(self, start: int, stop: int) -> "Asked":
        """Select the queries in the range ``[start, stop)``."""
        offsets = self.offsets[start : stop + 1]
        return Asked(self.lists[offsets[0] : offsets[-1]], offsets - offsets[0])


class ShortPostingLists:
    """Posting lists for rare terms. Each list is padded with zero impacts to fixed-size chunks, which are read whole."""

    def __init__(
        self, documents: np.ndarray, impacts: np.ndarray, sizes: np.ndarray
    ) -> None:
        self._offsets = lengths_to_offsets(-(-sizes // _CHUNK_SIZE))
        self._greatest = np.maximum.reduceat(impacts, lengths_to_offsets(sizes)[:-1])
        self._most_lists = int(np.bincount(documents).max(initial=0))
        is_posting = np.ones((self._offsets[-1], _CHUNK_SIZE), bool)
        is_posting[self._offsets[1:] - 1] = (
            np.arange(_CHUNK_SIZE) <= (sizes[:, None] - 1) % _CHUNK_SIZE
        )
        fits_uint16 = (
            max(documents.max(initial=0), 2 * self._most_lists) <= _MAX_QUANTIZED_LEVEL
        )
        self._documents = np.zeros(
            is_posting.shape, np.uint16 if fits_uint16 else np.uint32
        )
        self._impacts = np.zeros(is_posting.shape, np.float32)
        self._documents[is_posting], self._impacts[is_posting] = documents, impacts

    def levels(self, list_ids: np.ndarray, weights: np.ndarray) -> "ShortLevels":
        """Quantize the selected lists, reindexed in the given order. One level is reserved for float32 rounding error."""
        starts = self._offsets[list_ids]
        dtype = self._documents.dtype
        sizes = self._offsets[list_ids + 1] - starts
        chunk_ids = concat_ranges(starts, sizes)
        documents = self._documents.take(chunk_ids, axis=0).ravel()
        scores = self._impacts.take(chunk_ids, axis=0).ravel()
        scores *= np.repeat(weights.astype(np.float32), sizes * _CHUNK_SIZE)
        max_level = (
            min(np.iinfo(dtype).max - self._most_lists, _MAX_QUANTIZED_LEVEL) - 1
        )
        step = (np.bincount(documents, scores).max(initial=0) or 1e-9) / max_level
        scores *= np.float32(1 / step)
        postings = np.empty((len(scores), 2), dtype)
        postings[:, 0], postings[:, 1] = documents, np.ceil(scores, out=scores)
        extents = np.column_stack([lengths_to_offsets(sizes)[:-1], sizes]).astype(
            np.int32
        )
        return ShortLevels(
            postings.reshape(-1, 2 * _CHUNK_SIZE),
            extents,
            weights * self._greatest[list_ids],
            step,
        )


class ShortLevels(NamedTuple):
    """Chunks of interleaved document indices and levels, with each list's first chunk, chunk count and max score."""

    chunks: np.ndarray
    extents: np.ndarray
    maxima: np.ndarray
    step: float

    def bounds(self, queries: Asked) -> np.ndarray:
        """Return each query's score upper bound: the sum of its lists' maximum scores."""
        return row_sums(self.maxima.take(queries.lists), queries.offsets)

    def add_up(self, queries: Asked, out: np.ndarray) -> np.ndarray:
        """Write summed levels to ``out`` by query, block and document, and return the maximum per query and block."""
        (starts, sizes), (n_queries, n_blocks, block_size) = (
            self.extents.take(queries.lists, axis=0).T,
            out.shape,
        )
        offsets = lengths_to_offsets(sizes)[queries.offsets] * _CHUNK_SIZE
        block_maxima = np.empty((n_queries, n_blocks), out.dtype)
        cumulative_cost = offsets[:-1] + np.arange(n_queries) * n_blocks * block_size
        for lo, hi in pairwise(
            run_offsets(cumulative_cost // _SCATTERED_CELLS).tolist()
        ):
            list_slice = slice(queries.offsets[lo], queries.offsets[hi])
            rows = out[lo:hi].reshape(hi - lo, -1)
            postings = self.chunks.take(
                concat_ranges(starts[list_slice], sizes[list_slice]), axis=0
            ).ravel()
            rows.view(np.uint8).fill(0)
            for row, (start, end) in zip(
                rows, pairwise((2 * (offsets[lo : hi + 1] - offsets[lo])).tolist())
            ):
                np.add.at(
                    row,
                    postings[start:end:2].astype(np.intp),
                    postings[start + 1 : end : 2],
                )
            np.maximum.reduceat(
                rows.ravel(),
                np.arange(0, rows.size, block_size),
                out=block_maxima[lo:hi].ravel(),
            )
        return block_maxima


class LongPostingLists:
    """Posting lists for common terms, stored as dense levels by block, list and document, plus a trailing empty list."""

    def __init__(self, count: int, n_blocks: int, block_size: int) -> None:
        self.count, self.steps = count, np.zeros(n_blocks)
        self._levels = np.zeros((n_blocks, count + 1, block_size), np.uint16)
        self._maxima = np.zeros((count + 1, n_blocks), np.uint32)

    def fill(
        self,
        block: int,
        list_ids: np.ndarray,
        doc_indices: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        """Quantize and store all posting scores for a block, using a per-block quantization step."""
        self.steps[block] = (
            np.bincount(doc_indices, scores).max(initial=0) or 1e-9
        ) / (_MAX_QUANTIZED_LEVEL - self.count)
        self._levels[block, list_ids, doc_indices] = np.ceil(scores / self.steps[block])
        self._maxima[:, block] = self._levels[block].max(axis=1)

    def table(self, queries: Asked) -> "ListTable":
        """Build a table with one row of list IDs per query, padded with the ID of the empty list."""
        sizes = queries.sizes
        list_ids = np.full((len(sizes), sizes.max(initial=0)), self.count, np.uint16)
        list_ids[
            np.arange(list_ids.shape[1], dtype=np.uint16)
            < sizes[:, None].astype(np.uint16)
        ] = queries.lists
        return ListTable(list_ids, sizes)

    def block_bounds(self, table: "ListTable") -> np.ndarray:
        """Return upper bounds by query and block: summed block maxima, capped at the block's highest document total."""
        return (
            np.minimum(
                table.sums(self._maxima, np.arange(len(table.sizes))),
                _MAX_QUANTIZED_LEVEL,
            )
            * self.steps
        )

    def add_up(
        self, table: "ListTable", query_ids: np.ndarray, block: int
    ) -> np.ndarray:
        """Return the dequantized sum of levels for each query and each document in the block."""
        return dequantize_scores(
            table.sums(self._levels[block], query_ids), self.steps[block]
        )


class ListTable(NamedTuple):
    """One padded row per query, whose first ``sizes`` entries are the IDs of its long posting lists."""

    lists: np.ndarray
    sizes: np.ndarray

    def sums(self, matrix: np.ndarray, query_ids: np.ndarray) -> np.ndarray:
        """Sum the ``matrix`` rows for each query's lists. Fastest when queries are sorted by descending list count."""
        sums = np.zeros((len(query_ids), matrix.shape[1]), matrix.dtype)
        start = 0
        sizes = np.maximum.accumulate(self.sizes[query_ids[::-1]])[::-1]
        while start < len(query_ids) and (size := int(sizes[start])):
            batch = slice(
                start, start + max(_CACHED_CELLS // (size * matrix.shape[1]), 1)
            )
            np.add.reduce(
                matrix.take(self.lists[query_ids[batch], :size].T, axis=0),
                axis=0,
                out=sums[batch],
            )
            start = batch.stop
        return sums


def dequantize_scores(levels: np.ndarray, step: float) -> np.ndarray:
    """Convert summed quantization levels to float32 scores."""
    scores = levels.astype(np.float32)
    scores *= np.float32(step)
    return scores
