import itertools
import math

import numpy as np
import pytest

from furrow.columns import MODEL_INPUTS
from furrow.models import inspection, scoring
from furrow.models.base import NoImportancesError
from furrow.models.saved_forest import MAX_BROADCAST_NODES, JoinBasedForest, load_forest
from furrow.operators import evaluation
from furrow.sources.tables import create_small_dataframe
from tests.awkward_data import FOREST_NODES
from tests.support import PANEL_SCHEMA, TABLE_SCHEMAS, assert_same_rows

INPUT_SCHEMA = (
    "state string, year int, avg_temp_growing double, total_rain_growing double"
)

# One-hot features are 0 or 1, so each of these two splits sends all rows down one branch.
EDGE_CASE_TREE = [
    (30, 3, 0, "state=ELM", -0.5, 31, 32, 10, 4.0, 10.0),
    (31, 3, 1, "leaf", 0.0, 31, 31, 5, 4.0, 1.0),
    (32, 3, 1, "state=ELM", 1.0, 33, 34, 5, 4.0, 20.0),
    (33, 3, 2, "leaf", 0.0, 33, 33, 2, 4.0, 30.0),
    (34, 3, 2, "leaf", 0.0, 34, 34, 3, 4.0, 40.0),
]


def forest(spark, nodes=FOREST_NODES, limit=MAX_BROADCAST_NODES):
    return load_forest(
        create_small_dataframe(spark, nodes, TABLE_SCHEMAS["forest_nodes"]), limit
    )


def traverse_forest(nodes, features):
    """Traverse each tree for one row and return its prediction, base value and four feature contributions."""
    nodes_by_id = {node[0]: node for node in nodes}
    roots = [node for node in nodes if node[2] == 0]
    totals = np.zeros(6)
    for node in roots:
        totals[1] += node[9]
        while node[3] != "leaf":
            index = MODEL_INPUTS.index(node[3].split("=")[0])
            value = features[index] if index else node[3] == f"state={features[0]}"
            parent, node = node, nodes_by_id[node[5] if value <= node[4] else node[6]]
            totals[2 + index] += node[9] - parent[9]
        totals[0] += node[9]
    return (totals / len(roots)).tolist()


def make_random_panel(num_rows):
    rng = np.random.default_rng(9)
    temps = rng.normal(20, 2, num_rows).tolist()
    rain_totals = rng.normal(500, 80, num_rows).tolist()
    feature_rows = [
        (f"S{n // 6}" if n >= 6 else "ALDER", 2020 + n % 6, temps[n], rain_totals[n])
        for n in range(num_rows)
    ]
    return [
        (
            row[1],
            row[0],
            traverse_forest(FOREST_NODES, row)[0] + rng.normal(0, 3),
            *row[2:],
        )
        for row in feature_rows
    ]


@pytest.mark.parametrize("limit", [MAX_BROADCAST_NODES, 3], ids=["shipped", "joined"])
def test_broadcast_and_join_scoring_match_reference_traversal(spark, limit):
    nodes = FOREST_NODES + EDGE_CASE_TREE
    states = ["ALDER", "ELM", "UNSEEN", "alder"]
    years = [2021, 2022]
    temps = [20.013, math.nextafter(20.013, 99)]
    rain_totals = [-math.inf, 500.013, math.inf]
    complete_rows = list(itertools.product(states, years, temps, rain_totals))
    incomplete_rows = [
        (None, 2020, 1.0, 1.0),
        ("ELM", None, 1.0, 1.0),
        ("ELM", 2020, 1.0, None),
    ]
    expected = [(*row, *traverse_forest(nodes, row)) for row in complete_rows] + [
        (*row, *[None] * 6) for row in incomplete_rows
    ]

    model = forest(spark, nodes, limit)
    df = create_small_dataframe(spark, complete_rows + incomplete_rows, INPUT_SCHEMA)
    assert isinstance(model, JoinBasedForest) == (limit == 3)
    assert_same_rows(model.explain(df), expected)
    assert_same_rows(model.score(df), [row[:5] for row in expected])


def test_empty_forest_predicts_null(spark):
    assert (
        forest(spark, [])
        .score(create_small_dataframe(spark, [("A", 2020, 1.0, 1.0)], INPUT_SCHEMA))
        .first()
        .prediction
        is None
    )


def test_rejects_forest_with_unknown_feature(spark):
    with pytest.raises(ValueError, match="humidity"):
        forest(
            spark, [(30, 3, 0, "humidity", *EDGE_CASE_TREE[0][4:]), *EDGE_CASE_TREE[1:]]
        )


def test_importances_skip_zero_gain_trees(spark):
    expected = [
        (1, "avg_temp_growing", 17_500 / 32_500 / 2),
        (2, "year", 15_000 / 32_500 / 2),
        (0, "state=ALDER", 56_000 / 78_000 / 2),
        (3, "total_rain_growing", 22_000 / 78_000 / 2),
    ]
    ranking = inspection.top_features(forest(spark, FOREST_NODES + EDGE_CASE_TREE))
    assert_same_rows(ranking, [(rank + 1, *rest) for rank, *rest in expected])


def test_importances_require_impurity_column(spark):
    with pytest.raises(NoImportancesError, match="impurity"):
        load_forest(
            create_small_dataframe(
                spark, FOREST_NODES, TABLE_SCHEMAS["forest_nodes"]
            ).drop("impurity")
        ).importances()


def test_permutation_importance_approximates_mae_over_all_substitutions(spark):
    rows = make_random_panel(240)
    feature_rows = [(state, year, *rest) for year, state, _, *rest in rows]
    actuals = [row[2] for row in rows]
    importances = inspection.permutation_importance(
        forest(spark), create_small_dataframe(spark, rows, PANEL_SCHEMA)
    ).collect()
    assert [row.feature for row in importances] == MODEL_INPUTS
    for index, row in enumerate(importances):
        expected_shuffled_mae = np.mean(
            [
                abs(
                    actual
                    - traverse_forest(
                        FOREST_NODES,
                        (
                            *features[:index],
                            other_features[index],
                            *features[index + 1 :],
                        ),
                    )[0]
                )
                for features, actual in zip(feature_rows, actuals)
                for other_features in feature_rows
            ]
        )
        expected_base_mae = np.mean(
            [
                abs(actual - traverse_forest(FOREST_NODES, features)[0])
                for features, actual in zip(feature_rows, actuals)
            ]
        )
        assert (row.test_rows, row.base_mae) == pytest.approx(
            (len(rows), expected_base_mae)
        )
        assert row.shuffled_mae == pytest.approx(expected_shuffled_mae, rel=0.1)
    reordered_df = create_small_dataframe(spark, rows[::-1], PANEL_SCHEMA).repartition(
        3
    )
    assert_same_rows(
        inspection.permutation_importance(forest(spark), reordered_df), importances
    )


@pytest.mark.usefixtures("spread_out")
def test_sample_is_deterministic_and_stratified_by_year(spark):
    rows = [
        row for i, row in enumerate(make_random_panel(1800)) if row[0] < 2022 or i < 60
    ]
    scored_df = scoring.score_holdout(
        forest(spark), create_small_dataframe(spark, rows, PANEL_SCHEMA)
    )
    sample = evaluation.sample_by_year(scored_df).toPandas()
    population = scored_df.toPandas()
    assert (
        len(sample.merge(population))
        == len(sample.drop_duplicates(["state", "year"]))
        == 2 * 100 + 4 * 10
    )
    for year, year_sample in sample.groupby("year"):
        actuals = population.actual[population.year == year]
        assert year_sample.weight.sum() == pytest.approx(len(actuals))
        assert (
            max(
                abs(
                    (year_sample.actual <= threshold).mean()
                    - (actuals <= threshold).mean()
                )
                for threshold in actuals
            )
            < 0.2
        )
    resampled_df = evaluation.sample_by_year(
        scored_df.repartition(3).sortWithinPartitions("residual")
    )
    assert_same_rows(resampled_df, sample.itertuples(index=False))


@pytest.mark.parametrize("limit", [MAX_BROADCAST_NODES, 3], ids=["shipped", "joined"])
def test_broadcast_and_join_scoring_treat_nan_as_missing_and_reject_unknown_features(
    spark, limit
):
    df = create_small_dataframe(spark, [("ELM", 2020, math.nan, 1.0)], INPUT_SCHEMA)
    assert forest(spark, limit=limit).score(df).first().prediction is None
    with pytest.raises(ValueError, match="humidity"):
        forest(
            spark,
            [*FOREST_NODES, (90, 9, 0, "humidity", 0.0, 90, 90, 1, 0.0, 1.0)],
            limit,
        )
