"""Identify languages by Bayesian fusion of the text, the declared language, the top-level domain (TLD) and the host.

    P(language | all) ~ P(text | language) P(declared | language) P(TLD | language) P(language | host)

The text likelihood dominates for long texts. For short or mixed-language texts, the declared language and the host
prior decide. Per-language vectors are array columns, ordered as in ``TextModel.languages``.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.arrays import row_sums, iter_slice_bounds, iter_text_slices
from furrow.llm.storage import materialize
from furrow.llm.words import normalize_texts, flatten_bytes_with_spaces, text_or_empty
from furrow.operators.skew import salted_join

UNDETERMINED = "und"

# Country-code TLDs under which each language is common.
LANGUAGE_SUFFIXES = {
    "de": ("de", "at", "ch", "li", "lu"),
    "en": ("uk", "us", "au", "nz", "ie", "ca", "za", "in"),
    "es": ("es", "mx", "ar", "cl", "pe", "uy", "ve", "ec"),
    "fr": ("fr", "be", "ch", "lu", "ca", "mc", "sn"),
    "it": ("it", "ch", "sm"),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl", "be"),
    "pl": ("pl",),
    "pt": ("pt", "br", "ao"),
    "ru": ("ru", "by", "kz"),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw", "hk"),
}
SUFFIX_ODDS = 10.0

_BUCKETS = 2**16
_UNSEEN_SHARE = 0.01
_LETTERS = np.array(
    [byte if byte >= 0x80 or bytes([byte]).isalpha() else 0 for byte in range(256)],
    np.uint32,
)
_DOMAIN_LEVELS = ("suffix", "domain", "host")


@dataclass(frozen=True)
class TextModel:
    """Log-probabilities of hashed byte trigrams. The last language is ``und``, which has a uniform distribution."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def likelihoods(self, text: str | Column) -> Column:
        """Return the full text's likelihood per language, normalized to sum to 1. Text without letters is ``und``."""

        @F.arrow_udf("array<double>")
        def text_likelihoods(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for row_slice in iter_slice_bounds(texts):
                    buckets, offsets = _hash_trigrams(texts[row_slice])
                    sums = [
                        row_sums(log_probs.take(buckets), offsets)
                        for log_probs in self.log_probabilities
                    ]
                    # Each letter appears in three trigrams, so divide by 3 to count it once.
                    log_likelihoods = np.column_stack(sums).astype(np.float64) / 3
                    log_likelihoods[np.diff(offsets) == 0, :-1] = -np.inf
                    odds = np.exp(
                        log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
                    )
                    probs = odds / odds.sum(axis=1, keepdims=True)
                    yield pa.ListArray.from_arrays(
                        np.arange(len(offsets)) * len(self.languages), probs.ravel()
                    )

        return text_likelihoods(text_or_empty(text))


def language_code(tag: str | Column) -> Column:
    """Extract the lowercase primary subtag, such as ``pt`` from ``pt-BR``, or an empty string if there is none."""
    return F.regexp_extract(
        F.lower(text_or_empty(tag)), r"^\s*([a-z]{2,3})(?![a-z])", 1
    )


def declared_language(html: str | Column) -> Column:
    """Extract the declared language from the ``html`` tag, falling back to a ``meta`` tag and then to null."""
    patterns = (
        r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]+)""",
        r"""(?i)<meta\b(?=[^<>]*(?:content-language|og:locale))[^<>]*?\scontent\s*=\s*["']?([a-z]+)""",
    )
    return F.coalesce(
        *(
            F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
            for pattern in patterns
        )
    )


def fit_text_model(documents: DataFrame, max_languages: int = 100) -> TextModel:
    """Fit a trigram model on ``text`` labeled by ``lang``, for the ``max_languages`` most frequent languages.

    Rows without a language are ignored. If no rows remain, the model contains only ``und``.
    """
    labeled_df = documents.select(
        language_code("lang").alias("lang"), text_or_empty("text").alias("text")
    )
    counts_df = (
        labeled_df.filter(~F.col("lang").isin("", UNDETERMINED)).groupBy("lang").count()
    )
    languages = sorted(
        row.lang
        for row in counts_df.orderBy(F.desc("count"), "lang")
        .limit(max_languages)
        .collect()
    )
    n_cells = len(languages) * _BUCKETS

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hist = np.zeros(n_cells, np.int64)
        for batch in iter_text_slices(batches):
            buckets, offsets = _hash_trigrams(batch["text"])
            hist += np.bincount(
                np.repeat(batch["row"].to_numpy() * _BUCKETS, np.diff(offsets))
                + buckets,
                None,
                n_cells,
            )
        yield pa.record_batch({"cell": np.flatnonzero(hist), "count": hist[hist > 0]})

    lang_idx = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    training_df = labeled_df.select(lang_idx.alias("row"), "text").filter(
        F.col("row") >= 0
    )
    totals = (
        training_df.mapInArrow(count_trigrams, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros((len(languages), _BUCKETS))
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    uniform = np.full((1, _BUCKETS), 1 / _BUCKETS)
    smoothed = np.vstack(
        [(1 - _UNSEEN_SHARE) * probs + _UNSEEN_SHARE * uniform, uniform]
    )
    return TextModel((*languages, UNDETERMINED), np.log(smoothed).astype(np.float32))


def identify_languages(
    df: DataFrame,
    model: TextModel,
    key: str,
    text: str | Column,
    declared: str | Column,
    host: str | Column,
    smoothing: float = 10.0,
) -> DataFrame:
    """Return each row's ``key``, most likely ``language``, and that language's posterior probability as ``confidence``.

    ``text_language`` and ``host_language`` are the predictions from the text alone and the prior alone. The prior is
    estimated from the host's other texts and smoothed hierarchically with a pseudocount of ``smoothing`` texts: toward
    the domain's other hosts, then the TLD's other domains, then the corpus. The reliability of declared languages is
    also estimated from the data.

    Text that is null, has no letters or resembles no known language is ``und``. A null or unknown declared language
    adds no evidence, and rows without a host are grouped as one host. Ties resolve to the earliest language in the
    model. Every row is counted and returned, including duplicates and rows with a null key. Other columns are ignored,
    and empty input produces empty output.
    """
    hostname = F.regexp_replace(
        F.substring_index(F.lower(text_or_empty(host)), "@", -1), r"\.?(:\d*)?$", ""
    )
    features_df = df.select(
        F.col(key).alias("key"),
        model.likelihoods(text).alias("by_text"),
        language_code(declared).alias("declared"),
        hostname.alias("host"),
    )
    languages = F.lit(list(model.languages))
    evidence_df = materialize(
        features_df.withColumns(
            {
                "domain": F.regexp_extract(
                    "host",
                    r"(?<![^.])([^.]*(\.(com?|org|ac|gov)(?=\...$))?(\.[^.]*)?)$",
                    1,
                ),
                "suffix": F.regexp_extract("host", r"\.([^.]*)$", 1),
                "declared_no": F.nullif(
                    F.array_position(languages, F.col("declared")).cast("int"), F.lit(0)
                ),
                "salt": F.monotonically_increasing_id(),
            }
        ),
        "language-evidence",
    )

    agreement = F.try_element_at("by_text", F.col("declared_no"))
    corpus_stats = evidence_df.agg(
        _vector_sum("by_text", model).alias("counts"),
        ((F.coalesce(F.sum(agreement), F.lit(0)) + 1) / (F.count(agreement) + 2)).alias(
            "trust"
        ),
    ).first()
    corpus_counts = np.array([count or 0.0 for count in corpus_stats.counts]) + 1
    host_stats_df = _host_statistics(
        evidence_df, model, (corpus_counts / corpus_counts.sum()).tolist(), smoothing
    )
    with_prior_df = salted_join(
        evidence_df, host_stats_df, ["host"], "salt", key_counts=host_stats_df
    ).withColumn(
        "prior",
        _dirichlet_smooth("host_counts", "by_text", F.col("domain_prior"), smoothing),
    )

    def compute_joint_score(lang_idx: int, language: str) -> Column:
        mismatch_prob = (1 - corpus_stats.trust) / max(len(model.languages) - 1, 1)
        declared_likelihood = F.when(
            F.col("declared") == language, corpus_stats.trust
        ).otherwise(mismatch_prob)
        suffix_odds = F.when(
            F.col("suffix").isin(*LANGUAGE_SUFFIXES.get(language, ())), SUFFIX_ODDS
        ).otherwise(1.0)
        return (
            F.col("by_text")[lang_idx]
            * declared_likelihood
            * suffix_odds
            * F.col("prior")[lang_idx]
        )

    def get_top_language(vector_col: str) -> Column:
        return F.element_at(
            languages, F.array_position(vector_col, F.array_max(vector_col)).cast("int")
        )

    scored_df = with_prior_df.withColumn(
        "joint",
        F.array(*(compute_joint_score(*entry) for entry in enumerate(model.languages))),
    )
    return scored_df.select(
        F.col("key").alias(key),
        get_top_language("joint").alias("language"),
        (F.array_max("joint") / _array_sum(F.col("joint"))).alias("confidence"),
        get_top_language("by_text").alias("text_language"),
        F.nullif("declared", F.lit("")).alias("declared"),
        get_top_language("prior").alias("host_language"),
    )


def _host_statistics(
    evidence_df: DataFrame,
    model: TextModel,
    corpus_prior: Sequence[float],
    smoothing: float,
) -> DataFrame:
    """Compute each host's row ``count``, expected text count per language, and smoothed domain-level prior."""
    hosts_df = materialize(
        evidence_df.groupBy(*_DOMAIN_LEVELS).agg(
            _vector_sum("by_text", model).alias("host_counts"),
            F.count("*").alias("count"),
        ),
        "hosts",
    )
    joined_df = hosts_df
    for level in ("domain", "suffix"):
        level_counts_df = hosts_df.groupBy(level).agg(
            _vector_sum("host_counts", model).alias(f"{level}_counts")
        )
        joined_df = salted_join(joined_df, level_counts_df, [level], "host")
    priors_df = joined_df.withColumn(
        "suffix_prior",
        _dirichlet_smooth(
            "suffix_counts", "domain_counts", F.lit(list(corpus_prior)), smoothing
        ),
    ).withColumn(
        "domain_prior",
        _dirichlet_smooth(
            "domain_counts", "host_counts", F.col("suffix_prior"), smoothing
        ),
    )
    return materialize(
        priors_df.select("host", "count", "host_counts", "domain_prior"), "host-priors"
    )


def _dirichlet_smooth(
    counts_col: str, excluded_col: str, parent_prior: Column, smoothing: float
) -> Column:
    """Apply Dirichlet smoothing to a level's counts, first subtracting ``excluded_col`` to avoid double counting."""
    other_counts = F.zip_with(
        counts_col,
        excluded_col,
        lambda total, excluded: F.greatest(total - excluded, F.lit(0.0)),
    )
    weights = F.zip_with(
        other_counts, parent_prior, lambda count, prior: count + smoothing * prior
    )
    return F.aggregate(
        weights,
        F.lit(0.0),
        _add,
        lambda total: F.transform(weights, lambda weight: weight / total),
    )


def _add(one: Column, other: Column) -> Column:
    return one + other


def _array_sum(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0.0), _add)


def _vector_sum(vector_col: str, model: TextModel) -> Column:
    return F.array(
        *(
            F.sum(F.col(vector_col)[lang_idx])
            for lang_idx in range(len(model.languages))
        )
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centered on each letter byte, and per-text offsets into that array."""
    data, text_offsets = flatten_bytes_with_spaces(normalize_texts(texts))
    letters = np.pad(_LETTERS.take(data), 1)
    positions = np.flatnonzero(letters[1:-1] > 0)
    trigrams = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    buckets = trigrams.take(positions) * np.uint32(0x9E3779B1) >> 16
    return buckets.astype(np.intp), np.searchsorted(positions, text_offsets)
