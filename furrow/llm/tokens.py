"""Vectorized encoding of text columns into token IDs."""

import json
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from furrow.llm.arrays import lengths_to_offsets
from furrow.llm.words import to_binary_column, flatten_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_CACHE_BYTES = 2**24

# In UTF-8, all non-ASCII whitespace starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_STARTS_VISIBLE = np.array(
    [byte > 0x20 and byte not in _UNICODE_SPACE_LEAD_BYTES for byte in range(256)]
)
_ENDS_VISIBLE = np.array([0x20 < byte < 0x7F for byte in range(256)])
_WORDS_PER_CALL = 256


class Encoder:
    """Encodes texts to the same token IDs as the ``tokenizers`` library, without adding special tokens.

    Special token strings in the input are treated as ordinary text. Byte-level BPE never merges across word boundaries,
    so each distinct word is encoded once and cached. Frequent words appear early, so the cache simply stops growing
    at ``MAX_CACHE_BYTES``. Other tokenizers fall back to encoding each text in full.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        self._works_by_word = _is_plain_byte_level(json.loads(tokenizer_json))
        self._words = self._word_ids = pa.array([], pa.binary())
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def __reduce__(self) -> tuple:
        return Encoder, (self._definition,)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs of all texts and the per-text offsets."""
        if not self._works_by_word:
            return self._tokenize(texts)
        data, text_offsets = flatten_bytes(texts)
        is_boundary = _word_boundaries(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_column(data, boundaries).dictionary_encode()

        dictionary_indices = (
            pc.index_in(self._words, words.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words.dictionary), -1)
        cache_indices[dictionary_indices[dictionary_indices >= 0]] = np.flatnonzero(
            dictionary_indices >= 0
        )
        new_words = words.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        word_ids = pa.concat_arrays([self._word_ids, self._encode_words(new_words)])
        if self._words.nbytes + self._word_ids.nbytes < MAX_CACHE_BYTES:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, new_words]),
                word_ids,
            )

        id_bytes, word_offsets = flatten_bytes(
            word_ids.take(cache_indices.take(words.indices.to_numpy()))
        )
        return (
            id_bytes.view(TOKEN_ID_DTYPE),
            word_offsets[np.searchsorted(boundaries, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the packed token IDs of each word.

        One tokenizer call per word is slow, so words are concatenated where the pre-tokenizer would split them anyway.
        """
        data, offsets = flatten_bytes(words)
        can_concat = _word_boundaries(data)[offsets]
        can_concat[::_WORDS_PER_CALL] = False
        ids, _ = self._tokenize(
            to_binary_column(data, offsets[~can_concat]).cast(pa.string())
        )
        return to_binary_column(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts one at a time on a short-lived thread.

        The library keeps a word cache per thread and tokenizer, and frees it only when the thread exits. Spark reuses
        workers across jobs, so a long-lived thread would leak one cache per job.
        """
        with ThreadPoolExecutor(1) as pool:
            ids = pool.submit(
                lambda: [self._ids_of(text.as_py()) for text in texts]
            ).result()
        return np.concatenate([np.empty(0, TOKEN_ID_DTYPE), *ids]), lengths_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )

    def _ids_of(self, text: str) -> np.ndarray:
        """Return the token IDs of a single text.

        A batch of one runs on the calling thread. Larger batches use the library's long-lived threads, one per core.
        """
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN_ID_DTYPE,
        )


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the standard byte-level regex is the only step that splits or modifies text before BPE merges."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            config["model"].get(key)
            for key in ("continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(token["special"] for token in config.get("added_tokens", []))
    )


def _word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets where the pre-tokenizer is guaranteed to split.

    These are spaces or newlines after a visible character, and spaces before one.
    """
    whitespace_idx = np.flatnonzero((data[1:-1] == 0x20) | (data[1:-1] == 0x0A)) + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[whitespace_idx] = _ENDS_VISIBLE[data[whitespace_idx - 1]] | (
        (data[whitespace_idx] == 0x20) & _STARTS_VISIBLE[data[whitespace_idx + 1]]
    )
    return is_boundary
