"""Classify URLs using explicit site rules and a weighted term blocklist."""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.words import text_or_empty

# Any one of these terms flags an adult, gambling, piracy or link-spam site. A space matches any separator, or none.
STRICT_TERMS = (
    *(
        "porn",
        "porno",
        "pornos",
        "pornstar",
        "xxx",
        "hentai",
        "camgirl",
        "camgirls",
        "sex cam",
        "sex cams",
        "milf",
    ),
    *(
        "online casino",
        "casino online",
        "casino bonus",
        "free spins",
        "sportsbook",
        "slot gacor",
        "togel",
    ),
    *(
        "warez",
        "keygen",
        "nulled",
        "buy viagra",
        "buy cialis",
        "buy followers",
        "link farm",
        "spam farm",
    ),
)
# Terms that also have legitimate uses, mapped to their weights.
SOFT_TERMS = {
    **dict.fromkeys(
        (
            "casino",
            "escort",
            "escorts",
            "erotic",
            "nude",
            "nudes",
            "viagra",
            "cialis",
            "fetish",
        ),
        0.75,
    ),
    **dict.fromkeys(
        (
            "bets",
            "betting",
            "jackpot",
            "roulette",
            "blackjack",
            "payday",
            "backlinks",
            "pills",
        ),
        0.75,
    ),
    **dict.fromkeys(
        (
            "sex",
            "sexy",
            "adult",
            "naked",
            "webcam",
            "hookup",
            "dating",
            "poker",
            "slots",
            "bet",
        ),
        0.5,
    ),
    **dict.fromkeys(
        (
            "gambling",
            "lottery",
            "replica",
            "torrent",
            "crack",
            "cracked",
            "loans",
            "spam",
        ),
        0.5,
    ),
    **dict.fromkeys(
        (
            "free",
            "win",
            "bonus",
            "cheap",
            "hot",
            "live",
            "girls",
            "cash",
            "odds",
            "download",
        ),
        0.25,
    ),
}

_SEPARATORS = re.compile(r"[\W_]+")
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_FINDINGS_TYPE = pa.struct(
    {
        "rule": pa.string(),
        "ruling": pa.string(),
        "strict_terms": pa.list_(pa.string()),
        "soft_terms": pa.list_(pa.string()),
        "soft_weight": pa.float64(),
    }
)


class SiteRule(NamedTuple):
    """An ``allow`` or ``block`` rule for a lowercase host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class TermBlocklist:
    """Terms and thresholds for blocking URLs.

    A URL is blocked if it contains any strict term, or at least ``min_soft_terms`` distinct soft terms with a total
    weight of at least ``min_soft_weight``.
    """

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    min_soft_weight: float = 1.0


def url_host(url: str | Column) -> Column:
    """Extract the host between the first ``://`` and the next ``/``, ``?`` or ``#``, lowercasing A-Z. Empty if absent."""
    return F.translate(
        F.regexp_extract(text_or_empty(url), "://([^/?#]*)", 1), _UPPER, _LOWER
    )


def url_path(url: str | Column) -> Column:
    """Extract the path between the host and the next ``?`` or ``#``. Empty if absent."""
    return F.regexp_extract(text_or_empty(url), "://[^/?#]*([^?#]*)", 1)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] = (),
    blocklist: TermBlocklist = TermBlocklist(),
) -> DataFrame:
    """Assign an ``allow`` or ``block`` ``verdict`` to each ``page_id`` and ``url`` in one pass, without a shuffle.

    The longest matching ``rule`` takes precedence, with ties going to the longer host and then to ``block``. If no rule
    matches, the blocklist applies. The output also includes ``host``, ``path``, and the ``strict_terms``,
    ``soft_terms`` and ``soft_weight`` for the full, untruncated percent-decoded URL. Each term counts once, and only if
    any adjacent letters belong to other terms: ``essex`` matches no terms, while ``freebets`` matches two.

    Returns one row per input row, including duplicates. A null or empty URL has an empty host and path, and is allowed.
    Other columns are ignored, and empty input produces empty output.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("A rule's verdict is 'allow' or 'block'.")
    rules_by_host: dict[str, list[SiteRule]] = {}
    for rule in rules:
        rules_by_host.setdefault(rule.host, []).append(rule)
    max_labels = max((host.count(".") + 1 for host in rules_by_host), default=0)

    def find_best_rule(host: str, path: str) -> SiteRule | None:
        labels = host.split(".")[-max_labels:]
        host_rules = (
            rule
            for start in range(len(labels))
            for rule in rules_by_host.get(".".join(labels[start:]), ())
        )
        matching_rules = (rule for rule in host_rules if path.startswith(rule.path))
        return max(
            matching_rules,
            key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
            default=None,
        )

    def inspect_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        automaton = _build_automaton([*blocklist.strict, *blocklist.soft])
        strict_terms = set(blocklist.strict)

        def inspect_url(url: str, host: str, path: str) -> tuple:
            rule = find_best_rule(host, path)
            terms = _match_terms_at_boundaries(automaton, url)
            soft_matches = sorted(terms - strict_terms)
            rule_fields = (
                (rule.host + rule.path, rule.verdict) if rule else (None, None)
            )
            return (
                *rule_fields,
                sorted(terms & strict_terms),
                soft_matches,
                sum(blocklist.soft[term] for term in soft_matches),
            )

        for batch in batches:
            findings = map(
                inspect_url,
                *(batch[name].to_pylist() for name in ("url", "host", "path")),
            )
            yield batch.drop_columns("url").append_column(
                "found", pa.array(list(findings), _FINDINGS_TYPE)
            )

    parsed_urls = pages.select(
        F.col("page_id").cast("long"),
        text_or_empty("url").alias("url"),
        url_host("url").alias("host"),
        url_path("url").alias("path"),
    )
    inspected_urls = parsed_urls.mapInArrow(
        inspect_partition,
        "page_id long, host string, path string, found struct<rule string, ruling string, strict_terms array<string>,"
        " soft_terms array<string>, soft_weight double>",
    ).select("page_id", "host", "path", "found.*")
    has_min_soft_terms = F.size("soft_terms") >= blocklist.min_soft_terms
    is_blocked = (F.size("strict_terms") > 0) | (
        has_min_soft_terms & (F.col("soft_weight") >= blocklist.min_soft_weight)
    )
    verdict = F.coalesce(
        "ruling", F.when(is_blocked, "block").otherwise("allow")
    ).alias("verdict")
    return inspected_urls.select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict,
        "strict_terms",
        "soft_terms",
        "soft_weight",
    )


def _build_automaton(terms: Sequence[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term in terms:
        for separator in ("", " "):
            variant = _SEPARATORS.sub(separator, term.lower())
            automaton.add_word(variant, (len(variant), term))
    automaton.make_automaton()
    return automaton


def _match_terms_at_boundaries(automaton: ahocorasick.Automaton, url: str) -> set[str]:
    """Return the terms that reach a word boundary on both sides, directly or through a chain of adjacent terms."""
    if not len(automaton):
        return set()
    text = f" {_SEPARATORS.sub(' ', unquote(url).lower())} "
    matches = sorted(
        (last + 1 - length, last + 1, term)
        for last, (length, term) in automaton.iter(text)
    )
    valid_starts = set()
    valid_ends = set()
    left_anchored = []
    terms = set()
    for start, end, term in matches:
        if start in valid_starts or not text[start - 1].isalpha():
            valid_starts.add(end)
            left_anchored.append((start, end, term))
    for start, end, term in reversed(left_anchored):
        if end in valid_ends or not text[end].isalpha():
            valid_ends.add(start)
            terms.add(term)
    return terms
