import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from furrow.llm import language, queries
from furrow.sources.tables import read_table, create_small_dataframe
from tests.llm.support import DOCUMENT_SCHEMA, generate_text, table
from tests.support import collect_tuples

# This word is equally frequent in both languages, so it does not discriminate between them.
SHARED_WORD = "koala"


@pytest.fixture(scope="module")
def model(spark):
    texts = {
        tag: generate_text(0, 3000, tag[:2].lower()).replace(" ", "")[:9000]
        for tag in ("en-GB", "DE")
    }
    rows = [
        (0, f"{text} {f'{SHARED_WORD} ' * 300}", tag, None)
        for tag, text in texts.items()
    ]
    return language.fit_text_model(
        table(
            spark,
            [*rows, (1, None, "en", None), (2, "text", None, None)],
            DOCUMENT_SCHEMA,
        )
    )


def run_language_identification(spark, model, rows):
    return language.identify_languages(
        table(spark, rows, DOCUMENT_SCHEMA), model, "doc_id", "text", "lang", "source"
    )


@pytest.mark.usefixtures("spread_out")
def test_each_signal_can_determine_predicted_language(spark, model):
    def make_host_rows(host, tag, count):
        return [(None, generate_text(n, 60, tag), tag, host) for n in range(count)]

    background = (
        make_host_rows("a.english.com", "en", 70)
        + make_host_rows("a.deutsch.com", "de", 30)
        + make_host_rows("en.deutsch.com", "en", 12)
    )
    cases = {
        "the corpus": (SHARED_WORD, None, None, "en"),
        "the declaration": (SHARED_WORD, "de-AT", "new.org", "de"),
        "an unknown declaration": (SHARED_WORD, "tlh", "other.net", "en"),
        "the suffix": (SHARED_WORD, None, "new.at", "de"),
        "the host": (SHARED_WORD, None, "user@A.Deutsch.com.:80", "de"),
        "the host against its domain": (SHARED_WORD, None, "en.deutsch.com", "en"),
        "the domain": (SHARED_WORD, None, "new.deutsch.com", "de"),
        "a long text against all else": (
            generate_text(1, 200_000),
            "de",
            "a.deutsch.at",
            "en",
        ),
        "another script": (
            "совсем другой язык, которого модель не видела",
            "en",
            None,
            "und",
        ),
        "no letters": ("12 345 !", "en", "a.english.com", "und"),
        "no text": (None, None, "x" * 100_000, "und"),
    }
    results = run_language_identification(
        spark,
        model,
        background + [(n, *case[:3]) for n, case in enumerate(cases.values())],
    ).collect()
    predictions = {
        list(cases)[row.doc_id]: row.language
        for row in results
        if row.doc_id is not None
    }
    assert predictions == {name: case[3] for name, case in cases.items()} and len(
        results
    ) == len(background) + len(cases)


def test_posterior_matches_formula(spark, model):
    rows = [(0, SHARED_WORD, "de", "a.b.at"), (1, generate_text(1, 9), "en", "a.b.at")]
    rows += [(2, generate_text(2, 9, "de"), "en", "c.b.at")] * 2 + [
        (3, generate_text(3, 9), None, "d.at")
    ]
    likelihoods = np.array(
        collect_tuples(
            table(spark, rows, DOCUMENT_SCHEMA).select(model.likelihoods("text"))
        )
    )[:, 0]
    prior = (likelihoods.sum(axis=0) + 1) / 8
    for soft_counts in (
        likelihoods[4],
        likelihoods[2] + likelihoods[3],
        likelihoods[1],
    ):
        prior = (soft_counts + 10 * prior) / (soft_counts.sum() + 10)
    tag_accuracy = (likelihoods[0, 0] + likelihoods[1:4, 1].sum() + 1) / 6
    joint = (
        likelihoods[0]
        * [
            tag_accuracy * language.SUFFIX_ODDS,
            (1 - tag_accuracy) / 2,
            (1 - tag_accuracy) / 2,
        ]
        * prior
    )
    assert run_language_identification(spark, model, rows).filter(
        "doc_id = 0"
    ).first().confidence == pytest.approx(joint[0] / joint.sum())


def test_extracts_declared_language_from_html(spark):
    pages = [
        "<HTML data-lang=x LANG='fr-CA'>",
        '<meta content="es" http-equiv="Content-Language">',
    ]
    pages += ["<p lang=de>", None]
    declared_df = create_small_dataframe(
        spark, [(page,) for page in pages], "html string"
    ).select(language.declared_language("html"))
    assert collect_tuples(declared_df) == [("fr",), ("es",), (None,), (None,)]


def test_handles_empty_input(spark):
    empty_model = language.fit_text_model(table(spark, [], DOCUMENT_SCHEMA))
    assert (
        empty_model.languages == ("und",)
        and collect_tuples(run_language_identification(spark, empty_model, [])) == []
    )


def test_accuracy_on_held_out_documents_without_declared_language(spark, data_root):
    documents_df = read_table(spark, str(data_root / "sf0.01"), "documents")
    model = language.fit_text_model(documents_df.filter(~queries.is_held_out()))
    held_out_df = documents_df.filter(queries.is_held_out())
    predictions_df = language.identify_languages(
        held_out_df, model, "lang", "text", F.lit(None), "source"
    )
    assert (
        predictions_df.agg(
            F.avg((F.col("lang") == F.col("language")).cast("int"))
        ).first()[0]
        >= 0.97
    )


def test_predictions_cover_sample_corpus_and_match_url_path_language(spark, data_root):
    predictions_df = queries.corpus_languages(
        spark, str(data_root / "sf0.01")
    ).toPandas()
    pages_df, documents_df = (
        pd.read_parquet(data_root / "sf0.01" / f"{name}.parquet")
        for name in ("pages", "documents")
    )
    assert (predictions_df.page_id.nunique(), predictions_df.doc_id.nunique()) == (
        len(pages_df),
        len(documents_df),
    )
    predictions_df = predictions_df.merge(pages_df)
    assert (
        predictions_df.language == predictions_df.url.str.split("/").str[3]
    ).mean() >= 0.97
