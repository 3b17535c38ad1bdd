import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from furrow.llm import jaccard_join, prefix_tree
from furrow.llm.jaccard_join import cluster_near_duplicates
from tests.llm.support import TEXT_SCHEMA, generate_text, table
from tests.support import assert_same_rows, collect_tuples


def brute_force_jaccard_clusters(rows, shingle_size=5, threshold_pct=75):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    components = {doc_id: {doc_id} for doc_id in shingles}
    degrees = dict.fromkeys(shingles, 0)
    for left, right in combinations(shingles, 2):
        if shingles[left] and 100 * len(
            shingles[left] & shingles[right]
        ) >= threshold_pct * len(shingles[left] | shingles[right]):
            degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), degrees[doc_id])
        for doc_id in shingles
    ]


def make_duplicate_clusters():
    """Build rows with near duplicates, exact duplicates, a chain of overlapping texts and texts sharing a prefix."""
    rng = random.Random(3)
    shared_prefix = generate_text("line", 12)
    base_words = generate_text("base", 90).split()
    chain_words = generate_text("chain", 400).split()
    near_duplicates = [
        " ".join(
            rng.choice("abc") if rng.random() < 0.02 else word for word in base_words
        )
        for _ in range(90)
    ]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    prefixed_texts = [
        f"{shared_prefix} {generate_text(n, rng.randrange(8))}" for n in range(60)
    ]
    texts = near_duplicates + near_duplicates[:3] * 15 + chain + prefixed_texts
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 7)), min_size=1, max_size=12),
    st.integers(1, 100),
    st.randoms(),
)
def test_prefix_tree_similarity_search_matches_brute_force(sets, threshold_pct, rng):
    weights = np.array(rng.choices([1, 2, 9], k=8))
    allowed_first = np.array(rng.choices([True, False], k=8))
    sizes = np.array(
        [max(sum(weights[list(tokens)]) + rng.randrange(3), 1) for tokens in sets]
    )
    sorted_sets = [np.array(sorted(tokens), int) for tokens in sets]
    matches = prefix_tree.PrefixTree(sorted_sets, sizes, weights).similar(
        sorted_sets, sizes, threshold_pct, allowed_first, False
    )
    for (row, column), is_match in np.ndenumerate(matches):
        common = sorted(sets[row] & sets[column])
        overlap = weights[common].sum()
        assert is_match == (
            100 * overlap >= threshold_pct * (sizes[row] + sizes[column] - overlap)
            and allowed_first[common[0]]
        )


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize(
    ("width", "percent", "sets_per_block"), [(5, 75, 1000), (5, 75, 7), (2, 50, 30)]
)
def test_clusters_and_link_counts_match_brute_force(
    spark, width, percent, sets_per_block
):
    clusters_df = cluster_near_duplicates(
        table(spark, make_duplicate_clusters(), TEXT_SCHEMA).repartition(3),
        width,
        percent,
        sets_per_block,
    )
    assert_same_rows(
        clusters_df,
        brute_force_jaccard_clusters(make_duplicate_clusters(), width, percent),
    )


def test_clusters_are_unchanged_without_link_counts(spark):
    clusters_df = cluster_near_duplicates(
        table(spark, make_duplicate_clusters(), TEXT_SCHEMA),
        sets_per_block=7,
        count_links=False,
    )
    assert_same_rows(
        clusters_df,
        [row[:3] for row in brute_force_jaccard_clusters(make_duplicate_clusters())],
    )


def test_skips_pairwise_comparison_within_large_near_duplicate_cluster(
    spark, monkeypatch
):
    join_tiles = jaccard_join._join_tiles
    row_counts = []
    text = generate_text("family", 100)
    monkeypatch.setattr(
        jaccard_join,
        "_join_tiles",
        lambda *args: row_counts.append(args[0].count()) or join_tiles(*args),
    )
    rows = [(n, f"{text} {n}") for n in range(5000)] + [
        (5000, f"{text} {generate_text('tail', 15)}")
    ]
    clusters_df = cluster_near_duplicates(
        table(spark, rows, TEXT_SCHEMA), sets_per_block=100
    )
    assert (
        collect_tuples(clusters_df.select("component_id", "n_links").distinct())
        == [(0, 5000)]
        and row_counts[0] < 5100
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_text = generate_text("long", 150_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "Two Words",
        "two\twords",
        "words two",
        "É",
        "é",
        "a\xa0b",
        "a b",
    ]
    texts += ["a " * 9, "a " * 5]
    texts += [
        "1 2 3 4 5 6 7",
        "1 2 3 4 5 6 7 8",
        "k l m n o p",
        "k l m n o p q",
        long_text,
        f"{long_text} more",
    ]
    rows = list(enumerate(texts))
    actual = collect_tuples(
        cluster_near_duplicates(
            table(spark, [*rows, rows[4], (None, "É"), (13, "less")], TEXT_SCHEMA)
        )
    )
    assert_same_rows(actual, brute_force_jaccard_clusters(rows))
    assert {(1, 0, 1, 0), (5, 1, 4, 1), (14, 4, 13, 1), (16, 3, 16, 0)} <= set(actual)


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(cluster_near_duplicates(table(spark, [], TEXT_SCHEMA))) == []
