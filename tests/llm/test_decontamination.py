import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from furrow.llm.decontamination import (
    find_benchmark_overlaps,
    flag_contaminated_documents,
    greedy_string_tiling,
)
from tests.llm.support import TEXT_SCHEMA, generate_text, table
from tests.support import assert_same_rows, collect_tuples

ITEM_SCHEMA = "item_id long, text string"
SENTENCES = [generate_text(f"sentence {n}", 5) for n in range(4)]
ITEM = ". ".join(SENTENCES)


def brute_force_tiles(document, item, min_tile):
    document = list(document)
    item = list(item)
    tiles = []
    for length in range(len(item), min_tile - 1, -1):
        for item_start in range(len(item) - length + 1):
            for doc_start in range(len(document) - length + 1):
                if (
                    document[doc_start : doc_start + length]
                    == item[item_start : item_start + length]
                ):
                    tiles.append((doc_start, item_start, length))
                    document[doc_start : doc_start + length] = ["used here"] * length
                    item[item_start : item_start + length] = ["used there"] * length
    return sorted(tiles)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.integers(0, 2), max_size=40),
    st.lists(st.integers(0, 2), max_size=25),
    st.integers(1, 4),
)
def test_rolling_hash_tiling_matches_brute_force(document, item, min_tile):
    assert greedy_string_tiling(document, item, min_tile) == brute_force_tiles(
        document, item, min_tile
    )


@pytest.mark.parametrize(
    "block_bytes", [2**20, 200], ids=["one block", "several blocks"]
)
def test_flags_reordered_and_fragmented_items_but_not_clean_documents(
    spark, block_bytes
):
    filler = generate_text("filler", 60_000)
    documents = [
        *[(1, f"{filler} {ITEM.upper()}")] * 2,
        (2, " and then, ".join(reversed(SENTENCES))),
        (3, f"{SENTENCES[3]} {filler} {SENTENCES[0]}"),
        (4, " ".join([SENTENCES[1]] * 9)),
        (5, "la " * 50_000),
        (6, "la la la la"),
        (7, None),
        (8, "too short"),
        (None, ITEM),
    ]
    items = [
        (20, ITEM),
        (10, ITEM),
        (10, ITEM),
        (None, "la " * 12),
        (30, None),
        (31, ""),
        (32, "too short"),
    ]
    corpus_df = table(spark, documents, TEXT_SCHEMA)
    overlaps_df = find_benchmark_overlaps(
        corpus_df, table(spark, items, ITEM_SCHEMA), block_bytes=block_bytes
    )
    contaminated = [(doc_id, True, 1.0, 2, 10) for doc_id in (1, 1, 2, None)]
    contaminated += [(3, True, 0.5, 2, 10), (5, True, 1.0, 1, None)]
    assert_same_rows(
        flag_contaminated_documents(corpus_df, overlaps_df),
        contaminated + [(n, False, 0.0, 0, None) for n in (4, 6, 7, 8)],
    )
    assert overlaps_df.filter("doc_id = 3").first().tiles == [
        (0, 15, 5),
        (60_005, 0, 5),
    ]


def test_tiling_seed_match_spans_equals_tiling_full_documents(spark):
    rng = random.Random(1)
    documents, items = (
        [rng.choices("abcde", k=rng.randrange(length_limit)) for _ in range(25)]
        for length_limit in (80, 14)
    )
    pair_tiles = (
        (doc_id, item_id, brute_force_tiles(document, item, 3))
        for doc_id, document in enumerate(documents)
        for item_id, item in enumerate(items)
    )
    expected = [
        row
        for row in pair_tiles
        if row[2] and 2 * sum(tile[2] for tile in row[2]) >= len(items[row[1]])
    ]
    corpus, benchmark = (
        list(enumerate(map(" ".join, texts))) for texts in (documents, items)
    )
    overlaps_df = find_benchmark_overlaps(
        table(spark, corpus, TEXT_SCHEMA),
        table(spark, benchmark, ITEM_SCHEMA),
        min_tile=3,
    )
    assert (
        len(expected) > 50
        and sorted(overlaps_df.drop("coverage").collect()) == expected
    )


def test_finds_all_items_in_document_containing_entire_benchmark(spark):
    items = [(n, generate_text(f"item {n}", 40)) for n in range(5_000)]
    corpus_df = table(
        spark, [(1, " next ".join(text for _, text in items))], TEXT_SCHEMA
    )
    overlaps_df = find_benchmark_overlaps(
        corpus_df, table(spark, items, ITEM_SCHEMA)
    ).select("item_id", "tiles")
    assert sorted(overlaps_df.collect()) == [
        (n, [(41 * n, 0, 40)]) for n in range(5_000)
    ]


def test_empty_corpus_or_benchmark_returns_no_overlaps(spark):
    assert (
        collect_tuples(
            find_benchmark_overlaps(
                table(spark, [], TEXT_SCHEMA), table(spark, [(1, ITEM)], ITEM_SCHEMA)
            )
        )
        == []
    )
    assert (
        collect_tuples(
            find_benchmark_overlaps(
                table(spark, [(1, ITEM)], TEXT_SCHEMA), table(spark, [], ITEM_SCHEMA)
            )
        )
        == []
    )
