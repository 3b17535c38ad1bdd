import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from furrow.llm import licenses, queries
from tests.llm.support import TEXT_SCHEMA, generate_text, table
from tests.support import assert_same_rows, collect_tuples

SIGNATURES = licenses.load_default_signatures()
BSD_TEXT = f"Redistribution and use in source and binary forms {generate_text(1, 30)} Redistributions in binary form must reproduce"

LICENSE_STATEMENTS = {
    "GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "the GNU General Public License v3.0, or the MIT licence": ["gpl-3", "mit"],
    "GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or"
    " (at your option) any later version": ["gpl-2-or-later"],
    "// SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3-or-later"],
    "CC BY-NC-SA 4.0, https://creativecommons.org/licenses/by-nc-sa/4.0/": [
        "cc-by-nc-sa"
    ],
    "Creative Commons Attribution-ShareAlike": ["cc-by-sa"],
    BSD_TEXT: ["bsd-2-clause"],
    f"{BSD_TEXT} {generate_text(2, 30)} endorse or promote products": ["bsd-3-clause"],
    "This is not licensed under the MIT License. TOUS DROITS RÉSERVÉS.": [
        "all-rights-reserved"
    ],
    "Komm mit, permit licenses, a GPL-compatible cc by mail": [],
}


def test_default_signatures_are_unique_and_exceed_minimum_count():
    assert len({signature.pattern for signature in SIGNATURES}) == len(SIGNATURES) > 250


@pytest.mark.parametrize("kind", licenses.CONFIDENCE)
def test_keyword_prefilter_has_no_false_negatives(kind):
    for signature in (sig for sig in SIGNATURES if sig.kind == kind):

        @settings(
            max_examples=8,
            deadline=None,
            database=None,
            suppress_health_check=list(HealthCheck),
        )
        @given(
            st.just(signature.keyword),
            st.from_regex(re.sub(r"\\S\+", "x", signature.pattern), fullmatch=True),
        )
        def assert_keyword_in_match(keyword, match):
            assert keyword in match

        assert_keyword_in_match()


def test_overlapping_matches_are_resolved(spark):
    scanned_df = licenses.scan_licenses(
        table(spark, list(enumerate(LICENSE_STATEMENTS)), TEXT_SCHEMA), SIGNATURES
    )
    assert [
        labels for (labels,) in collect_tuples(scanned_df.select("labels"))
    ] == list(LICENSE_STATEMENTS.values())


def test_prefers_priority_over_length_and_keeps_equal_priority_partial_overlaps(spark):
    rules = {
        "b": "tag",
        "a b c": "name",
        "d e": "name",
        "e f": "name",
        "f": "name",
        "(d) e": "name",
    }
    signatures = [
        licenses.Signature(pattern, " ", pattern, kind)
        for pattern, kind in rules.items()
    ]
    result = licenses.scan_licenses(
        table(spark, [(1, "A, b; c d-e f")], TEXT_SCHEMA), signatures
    ).first()
    assert (result.labels, result.score) == (["b", "d e", "e f"], 1.0)
    assert [
        (match.first_word, match.end_word)
        for match in result.detections
        if match.suppressed
    ] == [(0, 3), (3, 5), (5, 6)]


def test_counts_base_phrases_in_edge_case_rows_including_suppressed_matches(
    spark, tmp_path
):
    long_text = "é " * 300_000 + "CC-BY-NC-SA, cc by nc; not under the\nMIT_License"
    rows = [
        (1, None),
        (None, ""),
        *[(2, "Apache License, Version 2.0")] * 2,
        (3, long_text),
        (4, "cc by ncé"),
    ]
    table(spark, rows, TEXT_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    no_findings = (0, None, None, "", "", 0.0)
    expected = [(1, 0, *no_findings), (None, 0, *no_findings), (4, 3, *no_findings)]
    expected += [(2, 5, 1, 0, 0, "apache-2", "apache-2", 0.9)] * 2
    expected.append(
        (
            3,
            300_012,
            3,
            300_000,
            300_008,
            "cc-by-nc,mit",
            "cc-by-nc,cc-by-nc-sa,mit",
            0.9,
        )
    )
    assert_same_rows(queries.license_findings(spark, str(tmp_path)), expected)
    assert (
        collect_tuples(
            licenses.scan_licenses(table(spark, [], TEXT_SCHEMA), SIGNATURES)
        )
        == []
    )
