"""Block-max WAND (Ding and Suel, 2011) over a single shard, vectorized across a batch of queries.

Long posting lists are split at shared document boundaries, and each block stores its maximum score contribution. A
short list is a single block. Each query's threshold is its k-th best score so far. Standard WAND advances cursors one
document at a time; this implementation advances one block at a time and applies the same pruning checks to arrays:

1. Skip the shard for a query if its terms' summed block maxima never reach its threshold.
2. Otherwise read its short lists. A document is a *pivot* if those plus the long-list block maxima reach the threshold.
3. Read the long lists only in blocks with a pivot, and the longest lists only if a pivot remains after that.
   The sums have a known error, giving lower and upper bounds on each score. The lower bounds raise the threshold.
4. Compute exact scores for all documents whose upper bound reaches the final threshold.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from furrow.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    concat_ranges,
)
from furrow.llm.inverted_index import Shard
from furrow.llm.posting_lists import (
    MAX_LONG_LISTS,
    Asked,
    LongPostingLists,
    ShortLevels,
    ShortPostingLists,
    dequantize_scores,
)

# Round scores so that identical documents tie regardless of summation order. Bounds account for this rounding.
DECIMALS = 6
_SCORE_TOLERANCE = 10.0**-DECIMALS
# Relative error that the few float32 operations can introduce into a bound, with a safety margin.
_FLOAT_ERROR = 2.0**-19

# A posting list is long if it contains at least this fraction of the documents.
_LONG_LIST_SHARE = 0.02
_LONGEST_LISTS = 64
_MAX_MATRIX_CELLS = 2**24

# Documents are clustered on the most frequent terms. A split is rejected if its centroids exceed this cosine similarity.
_CLUSTER_TERMS = 128
_CLUSTER_SIMILARITY_THRESHOLD = 0.8

# Above this many candidates in a block (e.g. with duplicates), a query scores the whole block by matrix multiplication.
_CANDIDATE_THRESHOLD = 24
_MATMUL_TERMS = 2**8
_LOOKUP_TERMS = 2**15


class Hits(NamedTuple):
    """Top documents for each query, ordered by query and rank, with counts of the query-document pairs scored."""

    queries: np.ndarray
    doc_ids: np.ndarray
    scores: np.ndarray
    pairs_scored: int
    pairs_scored_exactly: int


class TopKThresholds(NamedTuple):
    """Each query's k-th best document from other shards. Only documents that outrank it are returned."""

    scores: np.ndarray
    doc_ids: np.ndarray


class _Batch(NamedTuple):
    """Queries, longest first, and the posting lists they reference in each tier: longest, other long and short.

    Indices are zero-based within each tier, and ``starts`` holds each tier's offset into ``lists``.
    """

    queries: np.ndarray
    asked: list[Asked]
    starts: np.ndarray
    lists: np.ndarray
    weights: np.ndarray

    def between(self, start: int, stop: int) -> "_Batch":
        tier_terms = [tier.between(start, stop) for tier in self.asked]
        return self._replace(queries=self.queries[start:stop], asked=tier_terms)

    def places(self, rows: np.ndarray) -> Asked:
        """Return each selected query's positions in ``lists``, across all tiers."""
        tier_terms = [tier.of(rows) for tier in self.asked]
        offsets = sum(tier.offsets for tier in tier_terms)
        positions = np.empty(offsets[-1], np.intp)
        write_offsets = offsets[:-1]
        for tier, start in zip(tier_terms, self.starts):
            positions[concat_ranges(write_offsets, tier.sizes)] = start + tier.lists
            write_offsets = write_offsets + tier.sizes
        return Asked(positions, offsets)


class _UpperBounds(NamedTuple):
    """Upper bounds on one block's document scores for the given query ``rows`` of a batch."""

    block: int
    rows: np.ndarray
    scores: np.ndarray


class BlockMaxShard:
    """A shard with an inverted index for score bounds and a forward index for exact scoring.

    Long lists get the lowest list IDs. Documents are reordered by similarity to tighten the block maxima.
    """

    def __init__(
        self, shard: Shard, avg_doc_length: float, k1: float, b: float, block_size: int
    ) -> None:
        num_docs = len(shard.doc_ids)
        doc_freqs = shard.frequencies
        self._terms = shard.terms
        self._blocks = -(-num_docs // block_size)
        self._block_size = block_size
        self._k1 = float(k1)
        self._norms = k1 * (1 - b + b * shard.lengths / avg_doc_length)

        long_terms = np.flatnonzero(doc_freqs >= _LONG_LIST_SHARE * num_docs)
        long_terms = long_terms[
            np.argsort(-doc_freqs[long_terms])[
                : min(_MAX_MATRIX_CELLS // (self._blocks * block_size), MAX_LONG_LISTS)
            ]
        ]
        is_short = np.bincount(long_terms, minlength=len(doc_freqs)) == 0
        self._numbers = (len(long_terms) - 1 + np.cumsum(is_short)).astype(np.int32)
        self._numbers[long_terms] = np.arange(len(long_terms))

        doc_order = self._by_likeness(shard, long_terms)
        self._doc_ids, self._norms = shard.doc_ids[doc_order], self._norms[doc_order]
        documents = _downcast(np.argsort(doc_order))[shard.postings["document"]]
        term_freqs = _downcast(shard.postings["count"])
        order, self._offsets = _group_by_row(
            documents, num_docs, np.arange(len(documents), dtype=np.int32)
        )
        self._lists = np.repeat(self._numbers, doc_freqs)[order]
        self._counts = term_freqs[order]

        in_short_list = np.repeat(is_short, doc_freqs)
        documents = documents[in_short_list]
        term_freqs = term_freqs[in_short_list]
        self._short = ShortPostingLists(
            documents,
            self._impacts(term_freqs, documents).astype(np.float32),
            doc_freqs[is_short],
        )
        num_longest = min(len(long_terms), _LONGEST_LISTS)
        self._tiers = [
            LongPostingLists(num_lists, self._blocks, block_size)
            for num_lists in (num_longest, len(long_terms) - num_longest)
        ]
        self._long_weights, self._fullest = np.zeros(len(long_terms)), np.zeros(
            self._blocks
        )

    def search(
        self,
        queries: Shard,
        weights: np.ndarray,
        k: int,
        thresholds: TopKThresholds | None = None,
    ) -> Hits:
        """Return the exact top ``k`` for each query, given positive term weights. Ties go to the lower document ID."""
        num_queries = len(queries.doc_ids)
        num_long = len(self._long_weights)
        thresholds = thresholds or TopKThresholds(
            np.zeros(num_queries), np.zeros(num_queries, np.int64)
        )
        batch = self._match_terms(queries, weights)
        self._weigh_long_lists(batch.weights[:num_long])
        short_levels = self._short.levels(
            batch.lists[num_long:] - num_long, batch.weights[num_long:]
        )

        num_groups = min(
            num_queries
            * max(self._blocks * self._block_size, num_long)
            // _MAX_MATRIX_CELLS
            + 1,
            num_queries,
        )
        results = []
        for start, stop in pairwise(
            np.arange(num_groups + 1) * num_queries // num_groups
        ):
            results.append(
                self._search_group(
                    batch.between(start, stop), short_levels, k, thresholds
                )
            )
        query_indices, doc_ids, scores, pairs_scored, exact_pairs = map(
            np.hstack, zip(*results)
        )
        order = np.argsort(query_indices, kind="stable")
        return Hits(
            query_indices[order],
            doc_ids[order],
            scores[order],
            int(pairs_scored.sum()),
            int(exact_pairs.sum()),
        )

    def _search_group(
        self,
        batch: _Batch,
        short_levels: ShortLevels,
        k: int,
        thresholds: TopKThresholds,
    ) -> Hits:
        upper_bounds, cutoffs, pairs_scored = self._enclose(
            batch, short_levels, k, thresholds.scores[batch.queries]
        )
        results = []
        sparse_candidates = [
            (np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0, np.float32))
        ]
        for block, rows, upper in upper_bounds:
            is_candidate = upper >= cutoffs[rows, None]
            is_dense = is_candidate.sum(axis=1) > _CANDIDATE_THRESHOLD
            if is_dense.any():
                results.append(self._best_of_block(batch, rows[is_dense], block, k))
            local_rows, positions = np.nonzero(is_candidate & ~is_dense[:, None])
            sparse_candidates.append(
                (
                    rows[local_rows],
                    block * self._block_size + positions,
                    upper[local_rows, positions],
                )
            )
        exact_pairs = (
            sum(len(np.unique(rows)) for rows, _, _ in results) * self._block_size
        )
        results.append(
            self._settle(batch, *map(np.concatenate, zip(*sparse_candidates)), k)
        )

        rows, documents, scores = map(np.concatenate, zip(*results))
        query_indices = batch.queries[rows]
        doc_ids = self._doc_ids[documents]
        min_scores = thresholds.scores[query_indices]
        is_competitive = (
            (min_scores == 0)
            | (scores > min_scores)
            | ((scores == min_scores) & (doc_ids < thresholds.doc_ids[query_indices]))
        )
        top = np.flatnonzero(is_competitive)
        top = top[np.lexsort((doc_ids[top], -scores[top], query_indices[top]))]
        top = top[concat_ranges(0, np.diff(run_offsets(query_indices[top]))) < k]
        return Hits(
            query_indices[top],
            doc_ids[top],
            scores[top],
            pairs_scored,
            exact_pairs + len(results[-1][0]),
        )

    def _impacts(self, term_freqs: np.ndarray, documents: np.ndarray) -> np.ndarray:
        return term_freqs * (self._k1 + 1) / (term_freqs + self._norms[documents])

    def _postings_of(self, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the list ID, block-relative document position and impact of each posting in a block."""
        first_doc = block * self._block_size
        offsets = self._offsets[first_doc : first_doc + self._block_size + 1]
        block_slice = slice(offsets[0], offsets[-1])
        positions = offsets_to_row_indices(offsets)
        return (
            self._lists[block_slice],
            positions,
            self._impacts(self._counts[block_slice], first_doc + positions),
        )

    def _by_likeness(self, shard: Shard, long_terms: np.ndarray) -> np.ndarray:
        """Return document indices sorted by cluster, then by total score contribution from the long lists."""
        num_docs = len(shard.doc_ids)
        offsets = lengths_to_offsets(shard.frequencies)
        vectors = np.zeros((num_docs, min(len(long_terms), _CLUSTER_TERMS)), np.float32)
        totals = np.zeros(num_docs)
        for list_id, term in enumerate(long_terms.tolist()):
            postings = shard.postings[offsets[term] : offsets[term + 1]]
            documents = postings["document"].astype(np.intp)
            impacts = self._impacts(postings["count"], documents)
            totals[documents] += (
                np.log((num_docs + 1) / (len(postings) + 0.5)) * impacts
            )
            if list_id < _CLUSTER_TERMS:
                vectors[documents, list_id] = impacts
        return np.lexsort((totals, _cluster_rows(vectors, 2 * self._block_size)))

    def _match_terms(self, queries: Shard, weights: np.ndarray) -> _Batch:
        """Map query terms to this shard's posting lists, keeping all long lists and only the queried short lists."""
        num_queries = len(queries.doc_ids)
        num_long = len(self._long_weights)
        term_indices = np.searchsorted(self._terms, queries.terms)
        matched = np.flatnonzero(term_indices < len(self._terms))
        matched = matched[self._terms[term_indices[matched]] == queries.terms[matched]]
        list_ids = self._numbers[term_indices[matched]]
        query_freqs = queries.frequencies[matched]
        positions = np.where(
            list_ids < num_long,
            list_ids,
            num_long - 1 + np.cumsum(list_ids >= num_long),
        )
        list_ids = np.concatenate([np.arange(num_long), list_ids[list_ids >= num_long]])
        tier_starts = np.array([0, self._tiers[0].count, num_long])
        tiers = (positions >= tier_starts[1]).astype(np.intp) + (positions >= num_long)

        rows = np.repeat(tiers * num_queries, query_freqs)
        rows += queries.postings["document"][
            concat_ranges(lengths_to_offsets(queries.frequencies)[matched], query_freqs)
        ]
        query_order = np.argsort(
            -np.bincount(rows, minlength=3 * num_queries)[num_queries : 2 * num_queries]
        )
        rows = _downcast(
            np.argsort(query_order) + num_queries * np.arange(3)[:, None]
        ).take(rows)
        query_terms = Asked(
            *_group_by_row(
                rows,
                3 * num_queries,
                np.repeat(
                    (positions - tier_starts[tiers]).astype(np.int32), query_freqs
                ),
            )
        )
        tier_terms = [
            query_terms.between(tier * num_queries, (tier + 1) * num_queries)
            for tier in range(3)
        ]
        return _Batch(
            query_order,
            tier_terms,
            tier_starts,
            list_ids,
            np.bincount(positions, weights[matched], len(list_ids)),
        )

    def _weigh_long_lists(self, weights: np.ndarray) -> None:
        """Recompute the long lists' cached score contributions only if a query batch changes a term weight."""
        weights = np.where(weights > 0, weights, self._long_weights)
        if np.array_equal(weights, self._long_weights):
            return
        self._long_weights = weights
        for block in range(self._blocks):
            (list_ids, positions, impacts), totals = self._postings_of(block), np.zeros(
                self._block_size
            )
            for tier, start in zip(self._tiers, (0, self._tiers[0].count)):
                tier_postings = np.flatnonzero(
                    (list_ids >= start) & (list_ids < start + tier.count)
                )
                term_scores = weights[list_ids[tier_postings]] * impacts[tier_postings]
                tier.fill(
                    block,
                    list_ids[tier_postings] - start,
                    positions[tier_postings],
                    term_scores,
                )
                totals += np.bincount(
                    positions[tier_postings], term_scores, len(totals)
                )
            self._fullest[block] = totals.max()

    def _enclose(
        self, batch: _Batch, short_levels: ShortLevels, k: int, thresholds: np.ndarray
    ) -> tuple[list[_UpperBounds], np.ndarray, int]:
        """Return score upper bounds for candidate blocks, per-query pruning cutoffs and the number of pairs scored."""
        block_size, (longest_tier, long_tier), short_lists = (
            self._block_size,
            self._tiers,
            batch.asked[2],
        )
        longest_table = longest_tier.table(batch.asked[0])
        long_table = long_tier.table(batch.asked[1])
        top_scores = np.repeat(thresholds[:, None], k, axis=1)
        cutoffs = _min_required_bounds(thresholds)
        short_errors = short_lists.sizes * short_levels.step

        longest_bounds = longest_tier.block_bounds(longest_table)
        bounds = np.minimum(
            longest_bounds + long_tier.block_bounds(long_table), self._fullest
        )
        rows = np.flatnonzero(
            bounds.max(axis=1) + short_levels.bounds(short_lists) >= cutoffs
        )
        short_sums = np.empty(
            (len(rows), self._blocks, block_size), short_levels.chunks.dtype
        )
        bounds = (
            bounds[rows]
            + short_levels.add_up(short_lists.of(rows), short_sums) * short_levels.step
        )

        upper_bounds, pairs_scored = [], 0
        for block in np.argsort(-self._fullest).tolist():
            pivot_rows = np.flatnonzero(bounds[:, block] >= cutoffs[rows])
            if not len(pivot_rows):
                continue
            active = rows[pivot_rows]
            upper = long_tier.add_up(long_table, active, block)
            upper += dequantize_scores(
                short_sums.reshape(-1, block_size).take(
                    pivot_rows * self._blocks + block, axis=0
                ),
                short_levels.step,
            )
            pairs_scored += upper.size

            pivot_rows = np.flatnonzero(
                _row_maxima(upper) + longest_bounds[active, block] >= cutoffs[active]
            )
            active = active[pivot_rows]
            upper = upper[pivot_rows]
            upper += longest_tier.add_up(longest_table, active, block)

            candidate_rows = np.flatnonzero(_row_maxima(upper) >= cutoffs[active])
            if not len(candidate_rows):
                continue
            active = active[candidate_rows]
            upper = upper[candidate_rows]
            errors = (
                longest_table.sizes[active] * longest_tier.steps[block]
                + long_table.sizes[active] * long_tier.steps[block]
            )
            lower = (
                upper * (1 - _FLOAT_ERROR) - (errors + short_errors[active])[:, None]
            )
            top_scores[active] = np.partition(
                np.hstack([top_scores[active], lower]), block_size, axis=1
            )[:, block_size:]
            cutoffs[active] = _min_required_bounds(top_scores[active, 0])
            upper_bounds.append(_UpperBounds(block, active, upper))
        return upper_bounds, cutoffs, pairs_scored

    def _settle(
        self,
        batch: _Batch,
        rows: np.ndarray,
        documents: np.ndarray,
        upper: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, ...]:
        """Score each query's top ``k`` candidates by upper bound, then any others that could reach their lowest score."""
        order = np.lexsort((-upper, rows))
        rows, documents, upper = rows[order], documents[order], upper[order]
        offsets = run_offsets(rows)
        scores = np.full(len(order), np.inf)
        in_first_pass = concat_ranges(0, np.diff(offsets)) < k
        scores[in_first_pass] = self._scores(
            batch, rows[in_first_pass], documents[in_first_pass]
        )
        in_second_pass = ~in_first_pass & (
            upper
            >= np.repeat(
                _min_required_bounds(np.minimum.reduceat(scores, offsets[:-1])),
                np.diff(offsets),
            )
        )
        scores[in_second_pass] = self._scores(
            batch, rows[in_second_pass], documents[in_second_pass]
        )
        return tuple(
            column[in_first_pass | in_second_pass]
            for column in (rows, documents, scores)
        )

    def _scores(
        self, batch: _Batch, rows: np.ndarray, documents: np.ndarray
    ) -> np.ndarray:
        """Compute exact scores for query-document pairs, in chunks with a bounded number of terms."""
        order = np.argsort(documents)
        scores = np.zeros(len(rows))
        term_offsets = lengths_to_offsets(
            sum(tier.sizes for tier in batch.asked)[rows[order]]
        )
        for start, stop in pairwise(
            run_offsets(term_offsets[:-1] // _LOOKUP_TERMS).tolist()
        ):
            chunk = order[start:stop]
            positions, offsets = batch.places(rows[chunk])
            term_freqs = self._look_up(
                documents[chunk], Asked(batch.lists.take(positions), offsets)
            )
            matched = np.flatnonzero(term_freqs > 0)
            pair_indices = offsets_to_row_indices(np.searchsorted(matched, offsets))
            term_scores = batch.weights[positions[matched]] * self._impacts(
                term_freqs[matched], documents[chunk][pair_indices]
            )
            scores[chunk] = np.bincount(pair_indices, term_scores, len(chunk))
        return scores.round(DECIMALS)

    def _look_up(self, documents: np.ndarray, query_terms: Asked) -> np.ndarray:
        """Look up each pair's term frequencies, scattering a document into a dense buffer once per run of queries."""
        term_freqs = np.empty(len(query_terms.lists), self._counts.dtype)
        dense_freqs = np.zeros(len(self._terms), self._counts.dtype)
        runs = run_offsets(documents)
        for document, (start, stop) in zip(
            documents[runs[:-1]].tolist(), pairwise(query_terms.offsets[runs].tolist())
        ):
            doc_slice = slice(self._offsets[document], self._offsets[document + 1])
            list_ids = self._lists[doc_slice].astype(np.intp)
            dense_freqs[list_ids] = self._counts[doc_slice]
            term_freqs[start:stop] = dense_freqs.take(query_terms.lists[start:stop])
            dense_freqs[list_ids] = 0
        return term_freqs

    def _best_of_block(
        self, batch: _Batch, rows: np.ndarray, block: int, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the query row, document index and exact score of each given query's top ``k`` hits in one block."""
        (list_ids, positions, impacts), (query_terms, offsets) = self._postings_of(
            block
        ), batch.places(rows)
        shared_lists = np.intersect1d(
            list_ids, batch.lists[np.flatnonzero(np.bincount(query_terms))]
        )
        list_to_col = np.full(len(self._terms), len(shared_lists), np.int32)
        list_to_col[shared_lists] = np.arange(len(shared_lists))
        doc_cols = list_to_col[list_ids]
        query_cols = list_to_col[batch.lists[query_terms]]
        query_rows = offsets_to_row_indices(offsets)
        entries_by_col = [
            Asked(*_group_by_row(cols, len(shared_lists), np.arange(len(cols))))
            for cols in (doc_cols, query_cols)
        ]

        doc_ids = self._doc_ids[block * self._block_size :][: self._block_size]
        sums = np.zeros((len(rows), len(doc_ids)))
        for start in range(0, len(shared_lists), _MATMUL_TERMS):
            doc_entries, query_entries = (
                entries.between(start, start + _MATMUL_TERMS).lists
                for entries in entries_by_col
            )
            query_matrix = np.zeros((len(rows), _MATMUL_TERMS))
            doc_matrix = np.zeros((_MATMUL_TERMS, len(doc_ids)))
            query_matrix[
                query_rows[query_entries], query_cols[query_entries] - start
            ] = batch.weights[query_terms[query_entries]]
            doc_matrix[doc_cols[doc_entries] - start, positions[doc_entries]] = impacts[
                doc_entries
            ]
            sums += query_matrix @ doc_matrix

        scores = np.where(sums > 0, sums.round(DECIMALS), -1)
        id_order = np.argsort(doc_ids)
        top = id_order[np.argsort(-scores[:, id_order], axis=1, kind="stable")[:, :k]]
        scores = np.take_along_axis(scores, top, axis=1)
        hits = np.nonzero(scores >= 0)
        return rows[hits[0]], block * self._block_size + top[hits], scores[hits]


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _group_by_row(
    rows: np.ndarray, num_rows: int, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort 31-bit values by row and return them with the offsets of the first ``num_rows`` rows."""
    keys = rows.astype(np.int64)
    keys <<= 32
    keys |= values
    keys.sort()
    return keys.astype(np.int32), np.searchsorted(
        keys, np.arange(num_rows + 1, dtype=np.int64) << 32
    )


def _min_required_bounds(thresholds: np.ndarray) -> np.ndarray:
    """Return the minimum upper bounds that survive pruning. They are positive because a hit must match a query term."""
    return np.maximum(
        (thresholds - 2 * _SCORE_TOLERANCE) * (1 - _FLOAT_ERROR),
        np.finfo(np.float32).tiny,
    ).astype(np.float32)


def _row_maxima(scores: np.ndarray) -> np.ndarray:
    """Return row maxima via a faster int32 reduction. Non-negative floats sort in the same order as their bits."""
    starts = np.arange(0, scores.size, scores.shape[1])
    return np.maximum.reduceat(scores.ravel().view(np.int32), starts).view(np.float32)


def _cluster_rows(vectors: np.ndarray, min_split_size: int) -> np.ndarray:
    """Label rows (e.g. by language) with bisecting k-means. Clusters smaller than ``min_split_size`` are not split."""
    vectors = vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), _SCORE_TOLERANCE
    )
    labels = np.zeros(len(vectors), np.intp)
    pending = [np.arange(len(vectors))]
    while pending:
        rows = pending.pop()
        labels[rows] = rows[0]
        if (
            len(rows) >= min_split_size
            and (mask := _bisect_cluster(vectors[rows])) is not None
        ):
            pending += [rows[mask], rows[~mask]]
    return labels


def _bisect_cluster(points: np.ndarray) -> np.ndarray | None:
    """Return a 2-means split mask, seeded from the highest-variance column, or None if the points are too similar."""
    if not points.size:
        return None
    column = points[:, points.var(axis=0).argmax()]
    mask = column > column.mean()
    for _ in range(5):
        if mask.all() or not mask.any():
            return None
        split = mask
        centroid_a = points[mask].mean(axis=0)
        centroid_b = points[~mask].mean(axis=0)
        mask = (
            points @ (centroid_a - centroid_b)
            > (centroid_a @ centroid_a - centroid_b @ centroid_b) / 2
        )
    return (
        split
        if centroid_a @ centroid_b
        <= _CLUSTER_SIMILARITY_THRESHOLD
        * np.linalg.norm(centroid_a)
        * np.linalg.norm(centroid_b)
        else None
    )
