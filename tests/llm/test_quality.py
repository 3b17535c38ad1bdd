import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from furrow.llm import quality, queries
from tests.llm.support import TEXT_SCHEMA, generate_text, table
from tests.support import collect_tuples

LABEL_SCHEMA = "doc_id long, quality int"

# Synthetic, deliberately corrupted text.
LOW_QUALITY_PASSAGE = " ".join(
    f"{word.upper()}!!" for word in generate_text("junk", quality.PASSAGE_WORDS).split()
)


def make_document(seed, junk_at=None):
    return " ".join(
        (
            LOW_QUALITY_PASSAGE
            if i == junk_at
            else generate_text(f"{seed}-{i}", quality.PASSAGE_WORDS)
        )
        for i in range(8)
    )


@pytest.fixture(scope="module")
def examples(spark):
    documents = [(n, make_document(n, None if n % 2 else n % 8)) for n in range(120)]
    return table(spark, documents, TEXT_SCHEMA), table(
        spark, [(n, n % 2) for n in range(120)], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(examples):
    return quality.fit_quality_model(*examples, steps=300)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = quality.Network(
        *(
            layer + rng.normal(0, 0.3, layer.shape)
            for layer in quality.init_network(rng)
        )
    )
    bags = quality.extract_passage_features(
        pa.array([make_document(1, 2), "", generate_text(2, 100)])
    )
    targets = np.array([0, 1, 1.0])

    def compute_loss():
        scores = quality.forward(network, bags).scores
        return -np.mean(targets * np.log(scores) + (1 - targets) * np.log(1 - scores))

    for weights, gradient in zip(
        network, quality.compute_gradient(network, bags, targets)
    ):
        perturbation = rng.normal(0, 1e-7, weights.shape)
        loss_before = compute_loss()
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-2
        )


def test_attention_localizes_low_quality_passage_using_only_document_labels(model):
    output = model.apply(
        pa.array([make_document("new", junk_at=5), make_document("new")])
    )
    assert output.scores[0] < 0.1 < 0.9 < output.scores[1]
    assert (
        output.weights[:8].sum() == pytest.approx(1)
        and output.weights[:8].argmax() == 5
    )


def test_last_passage_of_long_document_affects_score(model):
    clean_text = " ".join([make_document("long")] * 300)
    corrupted_score, clean_score = model.apply(
        pa.array([f"{clean_text} {LOW_QUALITY_PASSAGE}", clean_text])
    ).scores
    assert corrupted_score < clean_score


def test_scores_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (None, "x"),
        (3, LOW_QUALITY_PASSAGE),
        (3, LOW_QUALITY_PASSAGE),
        (4, "y" * 3_000_000),
    ]
    scored = collect_tuples(
        quality.score_documents(table(spark, rows, TEXT_SCHEMA), model)
    )
    assert [doc_id for doc_id, _ in scored] == [1, 2, None, 3, 3, 4] and all(
        0 <= score <= 1 for _, score in scored
    )
    assert scored[0][1] == scored[1][1] and scored[3] == scored[4]
    assert (
        collect_tuples(quality.score_documents(table(spark, [], TEXT_SCHEMA), model))
        == []
    )


def test_bounded_training_sample_ignores_row_order_duplicates_and_invalid_labels(
    spark, examples
):
    documents_df, labels_df = examples
    invalid_labels_df = table(
        spark, [(None, 1), (5, None), (6, 7), (999, 0)], LABEL_SCHEMA
    )
    baseline_model, noisy_input_model = (
        quality.fit_quality_model(*tables, max_documents=40, max_bytes=60_000, steps=5)
        for tables in (
            examples,
            (
                documents_df.union(documents_df).repartition(3),
                labels_df.union(labels_df).union(invalid_labels_df),
            ),
        )
    )
    assert np.array_equal(
        baseline_model.network.encoder, noisy_input_model.network.encoder
    )


def test_scores_default_to_one_half_without_labels(spark, examples):
    model = quality.fit_quality_model(examples[0], table(spark, [], LABEL_SCHEMA))
    assert model.apply(pa.array([LOW_QUALITY_PASSAGE, ""])).scores.tolist() == [
        0.5,
        0.5,
    ]


def test_per_class_recall_on_held_out_documents(spark, data_root):
    scored_df = queries.quality_scores(spark, str(data_root / "sf0.01")).toPandas()
    assert scored_df.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored_df.doc_id
    ]
    eval_df = scored_df[scored_df.held_out].merge(
        pd.read_parquet(data_root / "sf0.01" / "labels.parquet")
    )
    assert (eval_df.predicted == eval_df.quality).groupby(
        eval_df.quality
    ).mean().min() >= 0.85
