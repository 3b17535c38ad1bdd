"""A compressed trie of ordered, weighted sets, with batched similarity search.

Each set is an ascending array of element IDs. Its size can exceed the total weight of those elements, because it also
counts elements that match nothing.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np

MAX_PROBE_CELLS = 2**22


@dataclass(slots=True)
class Node:
    """A trie node for the sets sharing a prefix, with statistics that bound their overlap with any probe."""

    edge: np.ndarray
    ending: list[int]
    smallest_size: int
    most_remaining: int
    lowest_set: int
    children: list[int] = field(default_factory=list)


class PrefixTree:
    """A trie in which sets with a common prefix share nodes, so a probe's overlap with that prefix is computed once."""

    def __init__(
        self, sets: Sequence[np.ndarray], sizes: np.ndarray, weights: np.ndarray
    ) -> None:
        self.sizes, self.weights = sizes, weights
        self.nodes: list[Node] = []
        paths = [elements.tolist() for elements in sets]
        set_weights = np.array([weights[elements].sum() for elements in sets])
        stack = [([], sorted(range(len(sets)), key=paths.__getitem__), 0, 0)]
        while stack:
            siblings, set_ids, start, parent_weight = stack.pop()
            first_path = paths[set_ids[0]]
            last_path = paths[set_ids[-1]]
            end = start if len(set_ids) > 1 else len(first_path)
            while end < len(first_path) and first_path[end] == last_path[end]:
                end += 1
            edge = sets[set_ids[0]][start:end]
            prefix_weight = parent_weight + weights[edge].sum()
            terminal_ids = [set_id for set_id in set_ids if len(paths[set_id]) == end]
            node = Node(
                edge,
                terminal_ids,
                sizes[set_ids].min(),
                set_weights[set_ids].max() - prefix_weight,
                min(set_ids),
            )
            siblings.append(len(self.nodes))
            self.nodes.append(node)
            for _, branch in groupby(
                set_ids[len(terminal_ids) :], lambda set_id, end=end: paths[set_id][end]
            ):
                stack.append((node.children, list(branch), end, prefix_weight))

    def similar(
        self,
        probes: Sequence[np.ndarray],
        probe_sizes: np.ndarray,
        threshold_pct: int,
        first_match_mask: np.ndarray,
        is_self_join: bool,
    ) -> np.ndarray:
        """Return a mask of stored sets (rows) and probes (columns) with Jaccard similarity >= ``threshold_pct`` percent.

        A pair matches only if ``first_match_mask`` is true for its first common element. In a self-join, the probes are
        the stored sets, and each pair is reported only in the row of its lower index.
        """
        is_match = np.zeros((len(self.sizes), len(probes)), bool)
        batch_size = max(MAX_PROBE_CELLS // (len(self.weights) + 1), 1)
        for start in range(0, len(probes), batch_size):
            probe_ids = np.arange(start, min(start + batch_size, len(probes)))
            probe_weights = np.zeros((len(self.weights), len(probe_ids)), np.int32)
            for column, probe_id in enumerate(probe_ids):
                probe_weights[probes[probe_id], column] = self.weights[probes[probe_id]]
            set_id_limits = (
                probe_ids if is_self_join else np.full(len(probe_ids), len(self.sizes))
            )
            is_match[:, probe_ids] = self._traverse(
                probe_weights,
                probe_sizes[probe_ids],
                set_id_limits,
                threshold_pct,
                first_match_mask,
            )
        return is_match

    def _traverse(
        self,
        probe_weights: np.ndarray,
        probe_sizes: np.ndarray,
        set_id_limits: np.ndarray,
        threshold_pct: int,
        first_match_mask: np.ndarray,
    ) -> np.ndarray:
        """Traverse depth-first, accumulating each probe's overlap and pruning probes that cannot match in a subtree."""

        def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
            return overlap * (100 + threshold_pct) >= threshold_pct * size_sum

        is_match = np.zeros((len(self.sizes), len(probe_sizes)), bool)
        remaining = probe_weights.sum(axis=0, dtype=np.int32) - probe_weights.cumsum(
            axis=0, dtype=np.int32
        )
        stack = [
            (
                self.nodes[0],
                np.arange(len(probe_sizes)),
                np.zeros(len(probe_sizes), np.int64),
            )
        ]
        while stack:
            node, probes, overlap = stack.pop()
            if len(node.edge):
                edge_weights = probe_weights[node.edge[:, None], probes]
                edge_overlap = edge_weights.sum(axis=0, dtype=np.int64)
                upper_bound = (
                    overlap
                    + edge_overlap
                    + np.minimum(remaining[node.edge[-1], probes], node.most_remaining)
                )
                is_candidate = meets_threshold(
                    upper_bound, probe_sizes[probes] + node.smallest_size
                ) & (node.lowest_set < set_id_limits[probes])
                first_hits = np.flatnonzero(
                    is_candidate & (overlap == 0) & (edge_overlap > 0)
                )
                is_candidate[first_hits] = first_match_mask[
                    node.edge[(edge_weights[:, first_hits] > 0).argmax(axis=0)]
                ]
                probes, overlap = (
                    probes[is_candidate],
                    (overlap + edge_overlap)[is_candidate],
                )
            if len(probes):
                for set_id in node.ending:
                    is_similar = meets_threshold(
                        overlap, probe_sizes[probes] + self.sizes[set_id]
                    )
                    is_match[set_id, probes] = is_similar & (
                        set_id < set_id_limits[probes]
                    )
                stack.extend(
                    (self.nodes[child], probes, overlap) for child in node.children
                )
        return is_match
