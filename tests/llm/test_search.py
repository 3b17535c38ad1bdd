import math
import random
from collections import Counter

import numpy as np
import pytest

from furrow.llm import queries
from furrow.llm.block_max import TopKThresholds, BlockMaxShard
from furrow.llm.inverted_index import build_index, read_shards
from furrow.llm.search import search
from tests.llm.support import TEXT_SCHEMA, table
from tests.support import assert_same_rows, collect_tuples

QUERY_SCHEMA = "query_id long, text string"


def make_corpus(num_docs):
    rng, vocabulary = random.Random(4), range(1, 3000)
    lengths = (rng.randrange(60) for _ in range(num_docs))
    texts = (
        " ".join(
            map(str, rng.choices(vocabulary, [1 / rank for rank in vocabulary], k=k))
        )
        for k in lengths
    )
    return list(enumerate(texts))


def brute_force_search(documents, query_rows, k):
    doc_term_counts = [
        (doc_id, Counter((text or "").lower().split())) for doc_id, text in documents
    ]
    mean_length = sum(tf.total() for _, tf in doc_term_counts) / len(doc_term_counts)
    doc_freqs = Counter(term for _, tf in doc_term_counts for term in tf)
    idf = {
        term: math.log(1 + (len(doc_term_counts) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }

    def bm25_score(terms, tf):
        norm = 1.2 * (0.25 + 0.75 * tf.total() / mean_length)
        return round(
            sum(
                idf[term] * tf[term] * 2.2 / (tf[term] + norm)
                for term in terms & tf.keys()
            ),
            6,
        )

    for query_id, text in query_rows:
        terms = set((text or "").lower().split())
        top_k = sorted(
            (-bm25_score(terms, tf), doc_id)
            for doc_id, tf in doc_term_counts
            if terms & tf.keys()
        )[:k]
        yield from (
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
        )


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize(
    ("shard_bytes", "block_size", "batch_bytes"),
    [(2**24, 128, 2**22), (9_000, 4, 20_000)],
)
def test_top_k_matches_brute_force_search(spark, shard_bytes, block_size, batch_bytes):
    documents = make_corpus(900)
    long_text = " ".join(text for _, text in documents)
    documents += [(2000 - n, documents[7][1]) for n in range(300)] + [
        documents[3],
        (-1, None),
        (-2, long_text),
        (-3, "É"),
    ]
    query_rows = [
        *documents[:60],
        (100, None),
        (101, "unseen"),
        (102, "é unseen"),
        (103, "1"),
        (104, long_text),
    ]
    index = build_index(
        table(spark, [*documents, (None, "1")], TEXT_SCHEMA).repartition(2), shard_bytes
    )
    result_df = search(
        index,
        table(spark, [*query_rows, query_rows[0], (None, "1")], QUERY_SCHEMA),
        5,
        1.2,
        0.75,
        block_size,
        batch_bytes,
    )
    assert_same_rows(result_df, brute_force_search(documents, query_rows, 5))


def test_ties_across_three_search_rounds_are_broken_by_doc_id(spark):
    documents = [
        (n * 37 % 400, "same words" if n % 3 else f"same words {n % 7}")
        for n in range(400)
    ]
    query_rows = [(1, "same"), (2, "words 3"), (3, "unseen")]
    index = build_index(table(spark, documents, TEXT_SCHEMA), shard_bytes=1)
    assert index.shards.count() == 400
    assert_same_rows(
        search(index, table(spark, query_rows, QUERY_SCHEMA), k=4),
        brute_force_search(documents, query_rows, 4),
    )


def build_single_shard(spark, rows):
    return next(
        read_shards(
            build_index(table(spark, rows, TEXT_SCHEMA).coalesce(1))
            .shards.toArrow()
            .to_batches()
        )
    )


def test_thresholds_filter_shard_hits_and_reduce_pairs_scored(spark):
    shard = build_single_shard(spark, make_corpus(3000))
    query_batch = build_single_shard(spark, [(n, f"1 2 {n}") for n in range(300, 340)])
    weights = np.where(query_batch.frequencies > 1, 0.2, 5.0)
    block_max_shard = BlockMaxShard(
        shard, shard.lengths.mean(), 1.2, 0.75, block_size=16
    )
    baseline_hits = block_max_shard.search(query_batch, weights, k=3)
    pruned_hits = block_max_shard.search(
        query_batch,
        weights,
        3,
        TopKThresholds(baseline_hits.scores[1::3], baseline_hits.doc_ids[1::3]),
    )
    assert (
        pruned_hits.doc_ids.tolist() == baseline_hits.doc_ids[::3].tolist()
        and pruned_hits.pairs_scored < baseline_hits.pairs_scored / 2
    )


def test_block_max_pruning_skips_most_pairs(spark):
    shard = build_single_shard(spark, make_corpus(3000))
    query_batch = build_single_shard(spark, [(n, f"1 2 {n}") for n in range(300, 340)])
    weights = np.where(query_batch.frequencies > 1, 0.2, 5.0)
    hits = BlockMaxShard(shard, shard.lengths.mean(), 1.2, 0.75, block_size=16).search(
        query_batch, weights, k=3
    )
    assert len(hits.doc_ids) == 40 * 3 and hits.pairs_scored < 0.4 * 40 * 3000


def make_multilingual_corpus(num_docs):
    # Synthetic data: each language has its own vocabulary, but all share the most frequent word.
    tokenized_docs = (
        (n, [f"{'abcd'[n % 4]}{word}" for word in text.split()])
        for n, text in make_corpus(num_docs)
    )
    return [(n, " ".join(words + ["de"] * len(words))) for n, words in tokenized_docs]


def compute_idf_weights(shard, query_batch):
    doc_freqs = shard.frequencies[np.searchsorted(shard.terms, query_batch.terms)]
    return np.log1p((len(shard.doc_ids) - doc_freqs + 0.5) / (doc_freqs + 0.5))


def test_document_queries_prune_other_languages_and_limit_exact_scoring(spark):
    documents = make_multilingual_corpus(4000)
    query_rows = [row for row in documents if len(row[1].split()) > 60][:40]
    shard = build_single_shard(spark, documents)
    query_batch = build_single_shard(spark, query_rows)
    block_max_shard = BlockMaxShard(shard, shard.lengths.mean(), 1.2, 0.75, 128)
    weights = compute_idf_weights(shard, query_batch)
    baseline_hits = block_max_shard.search(query_batch, weights, k=11)
    hits = block_max_shard.search(
        query_batch,
        weights,
        10,
        TopKThresholds(baseline_hits.scores[10::11], baseline_hits.doc_ids[10::11]),
    )
    expected = [
        (query_id, doc_id, score)
        for query_id, _, doc_id, score in brute_force_search(documents, query_rows, 10)
    ]
    assert sorted(
        zip(query_batch.doc_ids[hits.queries], hits.doc_ids, hits.scores)
    ) == sorted(expected)
    assert hits.pairs_scored < 0.3 * 40 * 4000
    assert hits.pairs_scored_exactly < 2 * len(expected)


def test_scores_within_bound_precision_are_ranked_exactly(spark):
    rng = random.Random(5)
    words = [f"w{n}" for n in range(600)]
    near_duplicates = [
        (5000 - n, " ".join(words + rng.choices(words, k=n % 4))) for n in range(500)
    ]
    documents = make_corpus(300) + near_duplicates
    query_rows = [*documents[::40], (1, "w7"), (2, "w7 1")]
    index = build_index(table(spark, documents, TEXT_SCHEMA).coalesce(1))
    assert_same_rows(
        search(index, table(spark, query_rows, QUERY_SCHEMA)),
        brute_force_search(documents, query_rows, 10),
    )


@pytest.mark.parametrize("distinct", [30_000, 70_000])
def test_large_vocabulary_and_high_term_counts_do_not_overflow(spark, distinct):
    documents = [
        *make_corpus(300),
        (-1, " ".join(map(str, range(distinct)))),
        (-2, "1 2999 " * distinct),
    ]
    index = build_index(table(spark, documents, TEXT_SCHEMA).coalesce(1))
    query_rows = documents[-6:]
    assert_same_rows(
        search(index, table(spark, query_rows, QUERY_SCHEMA)),
        brute_force_search(documents, query_rows, 10),
    )


def test_reused_shard_applies_current_batch_weights(spark):
    shard = build_single_shard(spark, make_corpus(600))
    query_batch = build_single_shard(spark, make_corpus(20))
    reused_shard, fresh_shard = (
        BlockMaxShard(shard, shard.lengths.mean(), 1.2, 0.75, 16) for _ in range(2)
    )
    weights = compute_idf_weights(shard, query_batch)
    reused_shard.search(query_batch, 1 / weights, k=3)
    assert (
        reused_shard.search(query_batch, weights, 3).scores.tolist()
        == fresh_shard.search(query_batch, weights, 3).scores.tolist()
    )


def test_shard_size_is_bounded_for_tiny_documents(spark):
    index = build_index(
        spark.range(0, 60_000, 1, 1).selectExpr("id as doc_id", "'word' as text")
    )
    assert (
        index.documents == 60_000
        and index.shards.filter("size(doc_ids) > 25000").isEmpty()
    )


def test_empty_inputs_return_no_results(spark):
    assert (
        collect_tuples(
            search(
                build_index(table(spark, [], TEXT_SCHEMA)),
                table(spark, [(1, "a")], QUERY_SCHEMA),
            )
        )
        == []
    )
    empty_text_index = build_index(table(spark, [(1, "")], TEXT_SCHEMA))
    assert all(
        collect_tuples(search(empty_text_index, table(spark, rows, QUERY_SCHEMA))) == []
        for rows in ([], [(1, "a")])
    )


def test_every_fiftieth_sample_document_is_used_as_query(spark, data_root):
    result_df = queries.similar_documents(spark, str(data_root / "sf0.001"))
    assert_same_rows(
        result_df.groupBy("query_id").count(),
        [(query_id, 10) for query_id in range(0, 200, 50)],
    )
