"""Detect license statements using prioritized signature rules.

A single Aho-Corasick pass finds the keywords in a text, and only the rules for those keywords are evaluated. Matches
can overlap: "GNU Lesser General Public License, version 3" also contains "General Public License". A match is therefore
suppressed if it overlaps an accepted match of higher priority, or is contained in one of equal priority.
"""

import re
from collections.abc import Iterator, Sequence
from importlib.resources import files
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from furrow.llm.arrays import iter_text_slices
from furrow.llm.words import text_or_empty

# Signature kinds in descending priority, mapped to the confidence that a match states license terms.
CONFIDENCE = {
    "decoy": 0.0,
    "tag": 1.0,
    "text": 0.95,
    "version": 0.9,
    "name": 0.7,
    "claim": 0.5,
}

_PATTERN_MACROS = {
    "<license>": "licen[sc]e",
    "<v>": "(version |ver |v ?)?",
    "<gnu>": "(gnu )?",
    "<the>": "(the |an? )?",
    "<later>": "or (at your option )?(any )?(later|newer|higher)( version)?",
}
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or bytes([byte]).isalnum() else 0x20 for byte in range(256)
).lower()
_DETECTION_TYPE = pa.struct(
    {
        "first_word": pa.int64(),
        "end_word": pa.int64(),
        "rule": pa.int32(),
        "label": pa.string(),
        "confidence": pa.float64(),
        "suppressed": pa.bool_(),
    }
)
_SCAN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "detections": pa.list_(_DETECTION_TYPE),
    }
)


class Signature(NamedTuple):
    """A regex over normalized words, run only on texts containing ``keyword``. ``kind`` is a key of ``CONFIDENCE``."""

    label: str
    keyword: str
    pattern: str
    kind: str


def load_default_signatures() -> list[Signature]:
    """Load the rules from ``license_signatures.txt``, which also documents the rule format."""
    signatures, kind = [], ""
    for line in (
        (files(__package__) / "license_signatures.txt")
        .read_text(encoding="utf-8")
        .splitlines()
    ):
        if line.startswith("["):
            kind = line[1 : line.index(":")]
        elif line and not line.startswith("#"):
            label, keyword, pattern = (part.strip() for part in line.split(";"))
            signatures.append(
                Signature(
                    label,
                    keyword,
                    re.sub(r"<\w+>", lambda m: _PATTERN_MACROS[m[0]], pattern),
                    kind,
                )
            )
    return signatures


def scan_licenses(documents: DataFrame, signatures: Sequence[Signature]) -> DataFrame:
    """Scan each full ``text`` in one pass, and return ``doc_id``, ``n_words``, ``detections``, ``labels``, ``score``.

    Words are runs of ASCII alphanumeric and non-ASCII characters, indexed from 0. Each detection has a span from
    ``first_word`` to ``end_word`` (exclusive), a ``rule`` index into ``signatures``, a ``label``, a ``confidence`` and
    a ``suppressed`` flag. For matches with the same span and kind, the earlier rule takes precedence. ``labels`` holds
    the sorted, distinct labels of unsuppressed detections, and ``score`` is their highest confidence, or 0 if none.

    Returns one row per input row, including duplicates. Null or empty text has no words and no detections. Other
    columns are ignored, and empty input produces empty output.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _LicenseScanner(signatures)
        for batch in iter_text_slices(batches):
            n_words, detections = zip(*map(scanner.scan, batch["text"].to_pylist()))
            yield pa.record_batch(
                [batch["doc_id"], list(n_words), list(detections)], schema=_SCAN_SCHEMA
            )

    texts_df = documents.select(
        F.col("doc_id").cast("long"), text_or_empty("text").cast("binary").alias("text")
    )
    accepted = F.filter(
        "detections",
        lambda detection: ~detection["suppressed"] & (detection["label"] != ""),
    )
    summary_cols = {
        "labels": distinct_labels(accepted),
        "score": F.coalesce(F.array_max(accepted["confidence"]), F.lit(0.0)),
    }
    return texts_df.mapInArrow(
        scan_partition, from_arrow_schema(_SCAN_SCHEMA)
    ).withColumns(summary_cols)


def distinct_labels(detections: Column) -> Column:
    """Return the sorted, distinct labels in an array of detections."""
    return F.sort_array(F.array_distinct(detections["label"]))


class _LicenseScanner:
    def __init__(self, signatures: Sequence[Signature]) -> None:
        self._signatures = signatures
        self._ranks = [
            list(CONFIDENCE).index(signature.kind) for signature in signatures
        ]
        self._keywords = ahocorasick.Automaton()
        for rule, signature in enumerate(signatures):
            self._keywords.add_word(
                signature.keyword, (*self._keywords.get(signature.keyword, ()), rule)
            )
        self._keywords.make_automaton()
        self._patterns: dict[int, re.Pattern] = {}

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        words = text.translate(_BYTE_NORMALIZATION_TABLE).split()
        normalized = f" {b' '.join(words).decode()} "
        candidates = (
            {rules for _, rules in self._keywords.iter(normalized)}
            if self._signatures
            else ()
        )
        matches = sorted(
            (*match.span(), rule)
            for rules in candidates
            for rule in rules
            for match in self._pattern(rule).finditer(normalized)
        )
        spans, word_idx, prev_start = [], 0, 0
        for start, end, rule in matches:
            word_idx = word_idx + normalized.count(" ", prev_start, start)
            prev_start = start
            spans.append((word_idx, word_idx + normalized.count(" ", start, end), rule))
        return len(words), sorted(self._resolve(spans))

    def _pattern(self, rule: int) -> re.Pattern:
        if rule not in self._patterns:
            self._patterns[rule] = re.compile(
                f" (?:{self._signatures[rule].pattern})(?= )"
            )
        return self._patterns[rule]

    def _resolve(self, spans: list[tuple[int, int, int]]) -> Iterator[tuple]:
        """Resolve overlaps by priority, then length, tracking the rank and end of the accepted match at each word."""
        covered: dict[int, tuple[int, int]] = {}
        for start, end, rule in sorted(
            spans, key=lambda span: (self._ranks[span[2]], span[0] - span[1], span[2])
        ):
            rank, signature = self._ranks[rule], self._signatures[rule]
            overlaps_higher_priority = any(
                covered[idx][0] < rank for idx in range(start, end) if idx in covered
            )
            is_suppressed = overlaps_higher_priority or (
                start in covered and covered[start][1] >= end
            )
            if not is_suppressed:
                covered.update(
                    {
                        idx: max(covered.get(idx, (rank, end)), (rank, end))
                        for idx in range(start, end)
                    }
                )
            yield start, end, rule, signature.label, CONFIDENCE[
                signature.kind
            ], is_suppressed
