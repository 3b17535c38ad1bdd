"""Test the generic operators on multi-partition data against plain Python reference results."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from furrow.operators import ordering
from furrow.operators.components import connected_components
from furrow.operators.rows import (
    MissingColumnsError,
    keep_first,
    keep_last,
    require_columns,
    with_columns_once,
)
from furrow.operators.skew import salted_join
from furrow.sources.tables import create_small_dataframe
from tests.support import assert_same_rows, get_physical_plan, collect_tuples

pytestmark = pytest.mark.usefixtures("spread_out")


def test_require_columns_reports_missing_and_actual_columns(spark):
    df = create_small_dataframe(spark, [], "Year string, Yield string")
    with pytest.raises(
        MissingColumnsError,
        match=r"columns \['state', 'value'\]; it has \['Year', 'Yield'\]",
    ):
        require_columns(df, ["year", "state", "value"], "The export")
    assert require_columns(df, ["year"], "The export").columns == ["year", "Yield"]


def test_with_columns_once_prevents_inlining_into_filters(spark):
    df = with_columns_once(spark.range(9), {"root": F.sqrt("id")}).filter(
        (F.col("root") > 1) & (F.col("root") < 2)
    )
    assert get_physical_plan(df).count("SQRT") == 1
    assert [row_id for row_id, _ in collect_tuples(df)] == [2, 3]


def test_keep_first_and_keep_last_preserve_nulls(spark):
    rows = [("a", 2, 1, "x"), ("a", 1, 9, None), ("a", 2, 5, None), ("b", 7, 7, "y")]
    df = create_small_dataframe(
        spark, rows, "key string, major int, minor int, value string"
    )
    assert_same_rows(keep_first(df, ["key"], ["major", "minor"]), [rows[1], rows[3]])
    assert_same_rows(keep_last(df, ["key"], ["major", "minor"]), [rows[2], rows[3]])


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join_and_distributes_hot_keys(spark, how):
    keys = ["hot"] * 300 + ["unlisted"] * 100 + [None] * 100 + list("abcdef")
    skewed_df = create_small_dataframe(
        spark, [(key, row_id) for row_id, key in enumerate(keys)], "key string, id long"
    )
    lookup_df = create_small_dataframe(
        spark,
        [("hot", 1), ("hot", 2), ("a", 3), ("z", 4), (None, 5)],
        "key string, value int",
    )
    joined_df = salted_join(skewed_df, lookup_df, ["key"], "id", how, rows_per_salt=10)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    partition_ids_df = joined_df.withColumn("task", F.spark_partition_id())
    partitions_per_key = dict(
        collect_tuples(partition_ids_df.groupBy("key").agg(F.count_distinct("task")))
    )
    assert all(
        partitions_per_key[key] >= 4
        for key in ("hot", "unlisted", None)
        if key in partitions_per_key
    )


def test_row_index_follows_code_point_order(spark):
    names = [
        f"{prefix}{number}" for prefix in "aZÉ\U0001f33d\uff21 " for number in range(40)
    ]
    df = create_small_dataframe(
        spark,
        [(name,) for name in random.Random(1).sample(names, len(names))],
        "name string",
    )
    indexed_df, row_count = ordering.with_row_index(df, ["name"], "position")
    assert row_count == len(names)
    assert_same_rows(
        indexed_df, [(name, position) for position, name in enumerate(sorted(names))]
    )


def test_running_totals_accumulate_across_blocks(spark):
    groups = {
        "hot": [number % 7 for number in range(200)],
        "single": [5],
        "small": [1, 2, 3],
    }
    rows = [
        (group, step, amount)
        for group, amounts in groups.items()
        for step, amount in enumerate(amounts)
    ]
    df = create_small_dataframe(spark, rows, "group string, step int, amount long")
    expected = [
        (group, step, amounts[step], running_total, sum(amounts))
        for group, amounts in groups.items()
        for step, running_total in enumerate(accumulate(amounts))
    ]
    assert_same_rows(
        ordering.with_running_totals(df, ["group"], ["step"], ["amount"]), expected
    )


def test_with_sequence_computes_lag_and_lead_across_blocks(spark):
    group_sizes = {"hot": 150, "single": 1, "small": 3}
    rows = [
        (group, step) for group, size in group_sizes.items() for step in range(size)
    ]
    blocks_df = ordering.split_into_blocks(
        create_small_dataframe(spark, rows, "group string, step int"), ["group", "step"]
    )
    assert (
        blocks_df.filter("group = 'hot'")
        .select(ordering.BLOCK_COLUMN)
        .distinct()
        .count()
        > 2
    )
    sequenced_df = ordering.with_sequence(
        blocks_df, ["group"], ["step"], F.col("step"), "place"
    )
    expected = [
        (
            group,
            step + 1,
            group_sizes[group],
            step - 1 if step else None,
            step + 1 if step + 1 < group_sizes[group] else None,
        )
        for group, step in rows
    ]
    assert_same_rows(sequenced_df.select("group", "place.*"), expected)


def test_quantiles_are_exact_and_interpolated(spark):
    rng = random.Random(2)
    groups = {
        "four": [1.0, 2.0, 3.0, 4.0],
        "one": [7.0],
        "spread": [rng.gauss(0, 50) for _ in range(301)],
        "tied": [5.0] * 200 + [rng.random() * 10 for _ in range(100)],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    probabilities = {"low": 0.0, "p25": 0.25, "p50": 0.5, "p99": 0.99, "high": 1.0}
    quantiles_df = ordering.compute_exact_quantiles(
        create_small_dataframe(spark, rows, "group string, value double"),
        ["group"],
        "value",
        probabilities,
    )
    assert_same_rows(
        quantiles_df,
        [
            (group, *np.quantile(values, list(probabilities.values())))
            for group, values in groups.items()
        ],
    )


def test_top_k_breaks_ties_by_label(spark):
    df = create_small_dataframe(
        spark,
        [("c", 1.0), ("b", 2.0), ("a", 1.0), ("d", 0.5)],
        "name string, score double",
    )
    assert collect_tuples(ordering.top_k(df, "score", "name", 2)) == [
        (1, "b", 2.0),
        (2, "a", 1.0),
    ]


@pytest.mark.parametrize("links_per_chunk", [16, 100_000])
def test_connected_components_handles_long_chains_stars_and_cycles(
    spark, links_per_chunk
):
    chain = range(300)
    star = range(1000, 1100)
    cycle = range(-5, -1)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star[1:]),
        *zip(cycle, [*cycle[1:], cycle[0]]),
    ]
    edges += [(2**50, 2**50 + 1), (2**50 + 1, 2**50)]
    random.Random(3).shuffle(edges)
    components_df = connected_components(
        create_small_dataframe(spark, edges, "source long, target long"),
        links_per_chunk,
    )
    members_df = components_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node"))
    )
    assert sorted(nodes for _, nodes in collect_tuples(members_df)) == [
        list(cycle),
        list(chain),
        list(star),
        [2**50, 2**50 + 1],
    ]
