"""Helpers for building small test corpora. All texts, pages and URLs here and in the tests are synthetic."""

import random

from pyspark.sql import functions as F

from furrow.sources.tables import create_small_dataframe

TEXT_SCHEMA = "doc_id long, text string"
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
PAGE_SCHEMA = "page_id long, url string, html string"

SYLLABLES = {
    "en": "th er on an ing ed the ly".split(),
    "de": "sch ei ung keit ver ü zu ach".split(),
}

# Column names that the operators use internally.
_CONFLICTING_COLUMN_NAMES = "score target count key host salt _salt digest runs part rank length payload first found language row ids"


def generate_text(seed, num_words, language="en"):
    """Generate deterministic random text. Different seeds are very unlikely to share a word 5-gram."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def table(spark, rows, schema):
    """Create a DataFrame from the rows, adding columns whose names collide with the operators' internal columns."""
    return create_small_dataframe(spark, rows, schema).withColumns(
        {name: F.lit("other") for name in _CONFLICTING_COLUMN_NAMES.split()}
    )
