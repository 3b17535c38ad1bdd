"""Array helpers for the work inside tasks. Ragged data is one flat array plus the offsets at which its rows start."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**21


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where rows of these lengths start, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element of ragged data, the row that it is in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start, start + 1, ...`` of the given lengths, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs over which all columns keep their values."""
    is_border = np.ones(len(columns[0]) + 1, bool)
    is_border[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_border)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each row of ragged data, and zero for an empty one."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled])
    return sums


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit number for each integer, one to one. The constants are those of SplitMix64."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def iter_slice_bounds(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a column into runs of about ``max_bytes``. A longer text stays whole, and a row counts 256 bytes at least.

    Workers outlive their tasks, so after each run, the memory that Arrow would hold on to goes back to the system.
    """
    sizes = np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), 256)
    borders = run_offsets(lengths_to_offsets(sizes)[:-1] // max_bytes).tolist()
    for rows in map(slice, borders, borders[1:]):
        yield rows
        pa.default_memory_pool().release_unused()


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches in slices with a bounded amount of ``text``, which in turn bounds a task's working memory."""
    for batch in batches:
        for rows in iter_slice_bounds(batch["text"], max_bytes):
            yield batch[rows]
