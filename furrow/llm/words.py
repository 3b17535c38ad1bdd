"""Vectorized tokenization of text columns into hashed words, without a per-word Python loop."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from furrow.llm.arrays import lengths_to_offsets

_NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_WORD_BYTE = np.array([byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256)])
_WINDOW_BASE = np.uint64(0xD1342543DE82EF95)


class Words(NamedTuple):
    """A batch of tokenized texts. The words of text ``i`` are at ``offsets[i]:offsets[i + 1]`` in the other arrays."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def text_or_empty(column: str | Column) -> Column:
    """Cast a column to valid UTF-8 that Python can decode, replacing nulls with empty strings."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and row offsets of a string or binary column. The column must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap a ragged array as a binary column without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_bytes_with_spaces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``flatten_bytes``, but append a space to each text. ``Words.starts`` indexes into this buffer."""
    return flatten_bytes(
        pc.binary_join_element_wise(
            texts, pa.scalar("", texts.type), pa.scalar(" ", texts.type)
        )
    )


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace non-ASCII characters other than letters, digits and combining marks with spaces."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pN\pM]", " "
    )


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Lowercase A-Z and split on ASCII whitespace. Punctuation stays attached to its word."""
    return _tokenize(pc.ascii_lower(texts), _NOT_SPACE)


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Split texts into lowercase runs of letters and digits from any script."""
    return _tokenize(normalize_texts(texts), _WORD_BYTE)


def _tokenize(texts: pa.Array, is_word_byte: np.ndarray) -> Words:
    data, text_offsets = flatten_bytes_with_spaces(texts)
    word_mask = is_word_byte.take(data)
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    words = to_binary_column(
        data[word_mask], lengths_to_offsets(lengths)
    ).dictionary_encode()
    unique_words = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    return Words(
        hashes.take(words.indices.to_numpy()),
        np.searchsorted(starts, text_offsets),
        starts,
        lengths,
    )


def window_hashes(words: Words, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a polynomial hash of every word n-gram within each text, and the per-text offsets."""
    num_windows = max(len(words.hashes) - ngram_size + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    is_valid = np.ones(num_windows, bool)
    for shift in range(ngram_size):
        hashes *= _WINDOW_BASE
        hashes += words.hashes[shift : shift + num_windows]
    cross_text_starts = (words.offsets[:, None] - np.arange(1, ngram_size)).ravel()
    is_valid[
        cross_text_starts[(cross_text_starts >= 0) & (cross_text_starts < num_windows)]
    ] = False
    return hashes[is_valid], lengths_to_offsets(
        np.maximum(np.diff(words.offsets) - ngram_size + 1, 0)
    )
