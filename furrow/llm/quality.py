"""A quality classifier using attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

A document is a bag of passages, and only the bag has a label. Each passage is encoded, a gated attention network
weights the passages within a bag, and a logistic output layer scores their weighted mean. A few low-quality passages
can therefore determine the score of a long document without any passage-level labels.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    splitmix64,
    iter_slice_bounds,
    concat_ranges,
)
from furrow.llm.words import (
    flatten_bytes_with_spaces,
    tokenize_whitespace,
    text_or_empty,
    window_hashes,
)

PASSAGE_WORDS = 48

_BYTE_GROUPS = (
    range(0x61, 0x7B),
    range(0x41, 0x5B),
    range(0x30, 0x3A),
    range(0x80, 0x100),
    b" ",
    b"\n",
    b"\t",
)
_BYTE_CLASSES = (*_BYTE_GROUPS, *(mark.encode() for mark in punctuation), range(0x100))
_BYTE_CLASS = np.array(
    [[byte in members for members in _BYTE_CLASSES].index(True) for byte in range(256)]
)
_WORD_LENGTHS = 14
_WORD_BUCKETS = 64
_REPETITION_SIGNS = 3
_NUM_FEATURES = (
    len(_BYTE_CLASSES) + _WORD_LENGTHS + _WORD_BUCKETS + _REPETITION_SIGNS + 1
)
_ENCODING_WIDTH, _ATTENTION_WIDTH = 32, 16


class Bags(NamedTuple):
    """A feature matrix with one row per passage, and each document's offset into it. Bags are never empty."""

    passages: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> "Bags":
        sizes = np.diff(self.offsets)[indices]
        return Bags(
            self.passages[concat_ranges(self.offsets[indices], sizes)],
            lengths_to_offsets(sizes),
        )


class Network(NamedTuple):
    """Weights of the passage encoder, the two attention branches and the output layer."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class Activations(NamedTuple):
    """Forward-pass activations. ``pooled`` and ``scores`` are per bag; the other fields are per passage."""

    encoded: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    weights: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A fitted network and its feature scaling. The model has a fixed size of a few thousand parameters."""

    center: np.ndarray
    spread: np.ndarray
    network: Network

    def apply(self, texts: pa.Array) -> Activations:
        """Return the activations, including each text's score and the attention weights of its passages."""
        bags = extract_passage_features(texts)
        return forward(
            self.network,
            Bags((bags.passages - self.center) / self.spread, bags.offsets),
        )

    def score(self, text: str | Column) -> Column:
        """Return the probability of label 1, using all passages of the text. Null is treated as an empty string."""

        @F.arrow_udf("double")
        def quality_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for row_slice in iter_slice_bounds(texts):
                    yield pa.array(self.apply(texts[row_slice]).scores, pa.float64())

        return quality_score(text_or_empty(text))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 6_000,
    max_bytes: int = 2**25,
    steps: int = 800,
) -> QualityModel:
    """Fit the network to the ``text`` of the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    The training sample is the first ``max_documents`` labelled documents in hash order, limited to whole texts that
    total at most ``max_bytes``. Neither the sample nor the model depends on partitioning.

    Null ids and other label values are ignored. For duplicate ids, labels are averaged and the lexicographically
    smallest text is used. If no document is labelled, the model scores everything 0.5.
    """
    sample_order = [F.xxhash64("doc_id"), "doc_id"]
    valid_labels = labels.select("doc_id", F.col("quality").cast("double")).filter(
        F.col("quality").isin(0, 1)
    )
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("quality").alias("target"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(*sample_order)
        .limit(max_documents)
    )
    sample = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "target")
        .agg(F.min(text_or_empty("text")).alias("text"))
        .filter(F.octet_length("text") <= max_bytes)
        .withColumn(
            "bytes_so_far",
            F.sum(F.octet_length("text")).over(Window.orderBy(*sample_order)),
        )
        .filter(F.col("bytes_so_far") <= max_bytes)
        .toArrow()
        .sort_by("doc_id")
    )
    rng = np.random.default_rng(0)
    if not sample.num_rows:
        return QualityModel(
            np.zeros(_NUM_FEATURES), np.ones(_NUM_FEATURES), init_network(rng)
        )

    texts = sample["text"].combine_chunks()
    feature_batches = [
        extract_passage_features(texts[row_slice])
        for row_slice in iter_slice_bounds(texts, 2**19)
    ]
    offsets = lengths_to_offsets(
        np.concatenate([np.diff(batch.offsets) for batch in feature_batches])
    )
    passages = np.concatenate([batch.passages for batch in feature_batches])
    # Floor the standard deviation so that characters rare in the sample do not dominate the other features.
    mean = passages.mean(axis=0)
    std = np.maximum(passages.std(axis=0), 0.1)
    passages -= mean
    passages /= std
    return QualityModel(
        mean,
        std,
        _train(Bags(passages, offsets), sample["target"].to_numpy(), steps, rng),
    )


def score_documents(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every row, in one pass without a shuffle.

    Texts are never truncated, null is treated as an empty string, and identical texts get the same score. Duplicate
    rows and null ids are kept, other columns are ignored, and empty input produces empty output.
    """
    return documents.select("doc_id", model.score("text").alias("score"))


def extract_passage_features(texts: pa.Array) -> Bags:
    """Split each text into evenly sized passages of at most ``PASSAGE_WORDS`` words and compute their features.

    The features are the relative frequencies of character classes, word lengths and hashed words; the fractions of
    words that repeat the previous word, recur in the passage, or start a trigram that recurs in the document; and the
    passage length relative to the maximum. A text without words yields one empty passage.
    """
    words, (data, text_offsets) = tokenize_whitespace(texts), flatten_bytes_with_spaces(
        texts
    )
    word_counts = np.diff(words.offsets)
    word_to_text = offsets_to_row_indices(words.offsets)
    bag_sizes = np.maximum(-(-word_counts // PASSAGE_WORDS), 1)
    offsets = lengths_to_offsets(bag_sizes)
    num_passages = int(offsets[-1])
    passage_ids = (
        offsets[word_to_text]
        + concat_ranges(0, word_counts)
        * bag_sizes[word_to_text]
        // word_counts[word_to_text]
    )
    words_per_passage = np.bincount(passage_ids, minlength=num_passages)

    byte_offsets = np.append(words.starts, len(data))[
        lengths_to_offsets(words_per_passage)
    ]
    byte_offsets[offsets] = text_offsets

    def count_per_passage(
        rows: np.ndarray, bins: np.ndarray | int, num_bins: int
    ) -> np.ndarray:
        return np.bincount(
            rows * num_bins + bins, minlength=num_passages * num_bins
        ).reshape(num_passages, num_bins)

    trigrams, trigram_offsets = window_hashes(words, 3)
    trigram_starts = concat_ranges(words.offsets[:-1], np.diff(trigram_offsets))
    passage_word_keys = words.hashes + splitmix64(passage_ids)
    word_features = [
        count_per_passage(
            passage_ids, np.minimum(words.lengths, _WORD_LENGTHS) - 1, _WORD_LENGTHS
        ),
        count_per_passage(
            passage_ids, (words.hashes % _WORD_BUCKETS).astype(np.int64), _WORD_BUCKETS
        ),
        count_per_passage(
            passage_ids[1:][passage_word_keys[1:] == passage_word_keys[:-1]], 0, 1
        ),
        count_per_passage(passage_ids[_is_duplicated(passage_word_keys)], 0, 1),
        count_per_passage(
            passage_ids[
                trigram_starts[
                    _is_duplicated(trigrams + splitmix64(word_to_text[trigram_starts]))
                ]
            ],
            0,
            1,
        ),
    ]
    byte_features = count_per_passage(
        offsets_to_row_indices(byte_offsets), _BYTE_CLASS.take(data), len(_BYTE_CLASSES)
    )
    ratios = [
        byte_features / np.diff(byte_offsets)[:, None],
        np.hstack(word_features) / np.maximum(words_per_passage, 1)[:, None],
        words_per_passage[:, None] / PASSAGE_WORDS,
    ]
    return Bags(np.sqrt(np.hstack(ratios), dtype=np.float32), offsets)


def _is_duplicated(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the keys that occur more than once."""
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def init_network(rng: np.random.Generator) -> Network:
    """Initialize random weights, with a zeroed output layer so that every initial score is 0.5."""

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.5 / np.sqrt(shape[0]), shape)

    return Network(
        encoder=init_weights(_NUM_FEATURES, _ENCODING_WIDTH),
        encoder_bias=np.zeros(_ENCODING_WIDTH),
        signal=init_weights(_ENCODING_WIDTH, _ATTENTION_WIDTH),
        gate=init_weights(_ENCODING_WIDTH, _ATTENTION_WIDTH),
        attention=init_weights(_ATTENTION_WIDTH),
        output=np.zeros(_ENCODING_WIDTH),
        output_bias=np.zeros(1),
    )


def forward(network: Network, bags: Bags) -> Activations:
    """Encode the passages, pool each bag with softmax attention, and score the pooled encodings."""
    bag_ids = offsets_to_row_indices(bags.offsets)
    encoded = np.tanh(bags.passages @ network.encoder + network.encoder_bias)
    signal = np.tanh(encoded @ network.signal)
    gate = _sigmoid(encoded @ network.gate)
    attention_logits = (signal * gate) @ network.attention
    weights = np.exp(
        attention_logits
        - np.maximum.reduceat(attention_logits, bags.offsets[:-1])[bag_ids]
    )
    weights /= row_sums(weights, bags.offsets)[bag_ids]
    pooled = row_sums(weights[:, None] * encoded, bags.offsets)
    return Activations(
        encoded,
        signal,
        gate,
        weights,
        pooled,
        _sigmoid(pooled @ network.output + network.output_bias),
    )


def compute_gradient(network: Network, bags: Bags, targets: np.ndarray) -> Network:
    """Compute the gradient of the mean cross-entropy loss by backpropagation."""
    bag_ids = offsets_to_row_indices(bags.offsets)
    encoded, signal, gate, weights, pooled, scores = forward(network, bags)
    error = (scores - targets) / len(targets)
    weighted_error = weights * error[bag_ids]
    grad_attention_logits = weighted_error * (
        (encoded - pooled[bag_ids]) @ network.output
    )
    grad_product = np.outer(grad_attention_logits, network.attention)
    grad_signal = grad_product * gate * (1 - signal**2)
    grad_gate = grad_product * signal * gate * (1 - gate)
    grad_encoded = (
        np.outer(weighted_error, network.output)
        + grad_signal @ network.signal.T
        + grad_gate @ network.gate.T
    )
    grad_preactivation = grad_encoded * (1 - encoded**2)
    return Network(
        encoder=bags.passages.T @ grad_preactivation,
        encoder_bias=grad_preactivation.sum(axis=0),
        signal=encoded.T @ grad_signal,
        gate=encoded.T @ grad_gate,
        attention=grad_attention_logits @ (signal * gate),
        output=error @ pooled,
        output_bias=error.sum(keepdims=True),
    )


def _train(
    bags: Bags, targets: np.ndarray, steps: int, rng: np.random.Generator
) -> Network:
    """Train with AdamW on mini-batches of 64 bags, decaying the learning rate linearly to zero."""
    network = init_network(rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(targets), size=64)
        learning_rate = 0.01 * (1 - (step - 1) / steps)
        grads = compute_gradient(
            network, bags.take(batch_indices), targets[batch_indices]
        )
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-3)
            )
            weights -= learning_rate * (
                update + (0.5 if weights.ndim > 1 else 0.0) * weights
            )
    return network


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
