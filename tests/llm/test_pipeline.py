import pytest

import corpus_pipeline
from furrow.llm.storage import materialize
from furrow.sources.tables import create_small_dataframe
from tests.llm.support import DOCUMENT_SCHEMA, generate_text, table
from tests.support import assert_same_rows, collect_tuples

STAGES = dict(corpus_pipeline.STAGES)
ITEM = generate_text("item", 30)
CLEAN_ROWS = [
    (n, generate_text(n, 150, tag), tag, "site")
    for n, tag in enumerate(["en", "de"] * 30)
]
# Synthetic, deliberately corrupted texts.
LOW_QUALITY_ROWS = [
    (n, generate_text(n, 150).replace(" ", "### "), "en", "site")
    for n in range(100, 130)
]
EDGE_CASE_ROWS = [
    (200, None, None, None),
    (201, "", "en", None),
    (None, generate_text(1, 99), "en", "site"),
    *CLEAN_ROWS[:2],
    CLEAN_ROWS[0],
]
EDGE_CASE_ROWS.append((202, generate_text("long", 200_000), "en", "site"))


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rejected_texts = [
        CLEAN_ROWS[0][1],
        f"{CLEAN_ROWS[2][1]} theer",
        f"{generate_text('leak', 99)} {ITEM}",
        "12 34",
        None,
    ]
    documents = (
        CLEAN_ROWS
        + LOW_QUALITY_ROWS
        + [(300 + n, text, "en", None) for n, text in enumerate(rejected_texts)]
        + CLEAN_ROWS[:3]
    )
    tables = {
        "documents": table(spark, documents, DOCUMENT_SCHEMA),
        "labels": create_small_dataframe(
            spark,
            [(row[0], int(row in CLEAN_ROWS)) for row in CLEAN_ROWS + LOW_QUALITY_ROWS],
            "doc_id long, quality int",
        ),
        "benchmark": create_small_dataframe(
            spark, [(1, ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_packs_only_clean_documents_without_duplicates(spark, data_dir):
    packed_df = corpus_pipeline.run_pipeline(spark, data_dir)
    assert_same_rows(
        packed_df.filter("start = 0").select("doc_id"), [row[:1] for row in CLEAN_ROWS]
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [0, 0, 1, 202]),
        ("quality_classifier", [0, 0, 1, 200, 201, 202]),
        ("jaccard_join", [0, 1, 200, 201, 202]),
        ("decontamination", [0, 0, 1, 200, 201, 202]),
    ],
)
def test_filter_stage_preserves_columns_and_handles_edge_case_rows(
    spark, data_dir, name, kept
):
    documents_df = table(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA)
    rows_by_id = {row[0]: row for row in EDGE_CASE_ROWS}
    filtered_df = STAGES[name](spark, documents_df, data_dir)
    assert filtered_df.columns == documents_df.columns
    assert_same_rows(
        filtered_df,
        table(spark, [rows_by_id[doc_id] for doc_id in kept], DOCUMENT_SCHEMA),
    )


def test_packs_all_edge_case_rows(spark, data_dir):
    packed_df = STAGES["packing"](
        spark, table(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA), data_dir
    )
    first_sequences_df = packed_df.filter("start = 0").selectExpr(
        "doc_id", "doc_tokens = 1"
    )
    assert_same_rows(
        first_sequences_df, [(doc_id, not text) for doc_id, text, *_ in EDGE_CASE_ROWS]
    )


def test_all_stages_handle_empty_input(spark, data_dir):
    documents_df = table(spark, [], DOCUMENT_SCHEMA)
    for name, stage in STAGES.items():
        documents_df = materialize(stage(spark, documents_df, data_dir), name)
    assert collect_tuples(documents_df) == []
