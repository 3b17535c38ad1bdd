"""An exact Jaccard similarity self-join on word shingles, using prefix filtering and tries.

Two similar sets must share a shingle in their *prefixes*, the rarest few shingles of each. Sets are therefore grouped
by the anchors of the runs in their prefixes, and each group is joined using a trie. To avoid double counting, a pair is
counted only in the group of its first common run. Identical sets are deduplicated before the join. Large groups are
split into blocks, and each pair of blocks (a *tile*) is joined independently. Tasks never emit the matching pairs, only
a count and one spanning edge per set.

A very large cluster of near-duplicates would still need pairwise comparison. However, Jaccard distance satisfies the
triangle inequality, so all sets within half the distance threshold of a *pivot* match each other. These sets form a
*core*, whose links are counted without any comparisons. If only the connected components are needed, a core's radius is
the full distance threshold.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.arrays import lengths_to_offsets, offsets_to_row_indices, run_offsets
from furrow.llm.prefix_tree import PrefixTree
from furrow.llm.shingle_sets import RUN_DTYPE, build_shingle_sets
from furrow.llm.storage import materialize
from furrow.llm.words import flatten_bytes
from furrow.operators.components import connected_components, find_min_connected_nodes
from furrow.operators.skew import salted_join

RUNS_PER_SET = 250


class _TileMember(NamedTuple):
    """A shingle set assigned to the tile that joins blocks ``low`` and ``high`` of an anchor group."""

    anchor: int
    low: int
    high: int
    block: int
    set_id: int
    copies: int
    n_shingles: int
    runs: bytes
    core: int | None


def cluster_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    percent: int = 75,
    sets_per_block: int = 1_000,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents by linking every pair whose shingle sets have a Jaccard similarity of at least ``percent``.

    ``text`` is split on ASCII whitespace, and only A-Z is lowercased. Its shingle set contains its distinct n-grams of
    ``width`` words, or the whole text if it is shorter. For each ``doc_id``, returns ``n_shingles``, the smallest ID in
    its connected component (``component_id``) and, if ``count_links`` is set, the number of other documents it is
    directly linked to (``n_links``).

    Texts that are null or have no words produce an empty set and never match. Rows with a null ID are dropped.
    Duplicate IDs count once, keeping the largest set. Empty input gives an empty result. ``sets_per_block`` bounds
    memory per task and does not affect the result.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent above 0 and at most 100.")
    doc_sets = materialize(
        build_shingle_sets(documents, width, percent)
        .groupBy("doc_id")
        .agg(F.max(F.struct("n_shingles", "digest", "runs")).alias("set"))
        .select("doc_id", "set.*"),
        "shingle-sets",
    )
    distinct_sets = materialize(
        doc_sets.filter(F.length("runs") > 0)
        .groupBy("digest", "n_shingles", "runs")
        .agg(F.min("doc_id").alias("set_id"), F.count("*").alias("copies"))
        .withColumn("prefix", _prefix_anchors(percent)),
        "distinct-sets",
    )
    members = distinct_sets.select(
        "set_id", "copies", "n_shingles", "runs", F.inline("prefix")
    )
    cores = materialize(
        _assign_cores(
            members, sets_per_block, (100 + percent) / 2 if count_links else percent
        ),
        "cores",
    )
    members = members.join(cores.drop("copies"), "set_id", "left")
    links = materialize(
        _join_tiles(_replicate_to_tiles(members, sets_per_block), percent).union(
            _intra_core_links(cores)
        ),
        "links",
    )

    set_components = (
        distinct_sets.select("digest", "set_id", "copies")
        .join(_connected_components(links), "set_id", "left")
        .join(
            links.groupBy("set_id").agg(F.sum("partners").alias("partners")),
            "set_id",
            "left",
        )
    )
    digest_counts = distinct_sets.select("digest", F.col("copies").alias("count"))
    result = salted_join(
        doc_sets.drop("runs"),
        set_components,
        ["digest"],
        "doc_id",
        key_counts=digest_counts,
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "set_id", "doc_id").alias("component_id"),
        (
            F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("partners", F.lit(0))
        ).alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def _prefix_anchors(percent: int) -> Column:
    """Return the distinct anchors in each set's prefix: the runs that could be its first overlap with a similar set.

    ``as_smaller`` marks anchors that also apply when the set is the smaller of the pair, which needs a longer suffix.
    """

    @F.arrow_udf("array<struct<anchor long, as_smaller boolean>>")
    def prefix_anchors(packed_runs: pa.Array, n_shingles: pa.Array) -> pa.Array:
        data, byte_offsets = flatten_bytes(packed_runs)
        runs = data.view(RUN_DTYPE)
        offsets = byte_offsets // RUN_DTYPE.itemsize
        rows = offsets_to_row_indices(offsets)
        cum_weights = lengths_to_offsets(runs["weight"])
        suffix_weights = cum_weights[offsets[rows + 1]] - cum_weights[:-1]
        sizes = n_shingles.to_numpy()[rows]
        prefix_idx = np.flatnonzero(100 * suffix_weights >= percent * sizes)
        prefix_idx = prefix_idx[
            np.lexsort((runs["anchor"][prefix_idx], rows[prefix_idx]))
        ]
        prefix_idx = prefix_idx[
            run_offsets(rows[prefix_idx], runs["anchor"][prefix_idx])[:-1]
        ]
        as_smaller = (
            suffix_weights[prefix_idx] * (100 + percent)
            >= 2 * percent * sizes[prefix_idx]
        )
        entries = pa.StructArray.from_arrays(
            [runs["anchor"][prefix_idx], as_smaller], ["anchor", "as_smaller"]
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(
                np.bincount(rows[prefix_idx], minlength=len(packed_runs))
            ),
            entries,
        )

    return prefix_anchors("runs", "n_shingles")


def _assign_cores(
    members: DataFrame, group_size_threshold: int, percent: float
) -> DataFrame:
    """Return the sets at least ``percent`` similar to a large group's pivot, with that pivot's ID as ``core``.

    A set that qualifies in several groups is assigned to the largest. The pivot is the set with the most runs per
    shingle, since every edit to a cluster's common text removes some runs.
    """

    @F.arrow_udf("long")
    def count_shared_shingles(left_runs: pa.Array, right_runs: pa.Array) -> pa.Array:
        pairs = (
            map(_unpack_runs, pair)
            for pair in zip(left_runs.to_pylist(), right_runs.to_pylist())
        )
        return pa.array(
            [
                left["weight"][np.isin(left["signature"], right["signature"])].sum()
                for left, right in pairs
            ]
        )

    centrality = F.struct(F.length("runs") / F.col("n_shingles"), "copies", "set_id")
    pivot = F.max_by(F.struct("set_id", "n_shingles", "runs"), centrality).alias(
        "pivot"
    )
    group_stats = members.groupBy("anchor").agg(F.count("*").alias("count"), pivot)
    large_groups = materialize(
        group_stats.filter(F.col("count") > group_size_threshold), "pivots"
    )
    combined_size = F.col("n_shingles") + F.col("pivot.n_shingles")
    return (
        salted_join(
            members,
            large_groups,
            ["anchor"],
            "set_id",
            "inner",
            key_counts=large_groups,
        )
        .filter(
            count_shared_shingles("runs", "pivot.runs") * (100 + percent)
            >= percent * combined_size
        )
        .groupBy("set_id", "copies")
        .agg(F.max_by("pivot.set_id", F.struct("count", "anchor")).alias("core"))
    )


def _intra_core_links(cores: DataFrame) -> DataFrame:
    """Return the links that ``_join_tiles`` would produce within each core, without comparing any sets."""
    core_totals = cores.groupBy("core").agg(
        F.count("*").alias("count"), F.sum("copies").alias("documents")
    )
    with_totals = salted_join(
        cores, core_totals, ["core"], "set_id", key_counts=core_totals
    )
    return with_totals.select("set_id", "core", F.col("documents") - F.col("copies"))


def _replicate_to_tiles(members: DataFrame, sets_per_block: int) -> DataFrame:
    """Hash-partition each group into blocks of bounded size, and replicate each set to every tile that uses its block.

    Sets in the same core need not be compared with each other, nor do sets that cannot be the smaller of a pair. In a
    large group, the largest such subgroup (``party``) gets its own probe-only blocks.
    """
    is_singleton = F.col("as_smaller") & F.col("core").isNull()
    members = members.withColumn(
        "party", F.struct("core", F.when(is_singleton, F.col("set_id")))
    )
    load = F.ceil(F.length("runs") / (RUN_DTYPE.itemsize * RUNS_PER_SET))
    subgroups = members.groupBy("anchor", "party").agg(
        F.count("*").alias("count"),
        F.bool_or("as_smaller").alias("can_link"),
        F.sum(load).alias("load"),
    )
    probe_load = F.when(F.sum("load") > sets_per_block, F.max("load")).otherwise(0)
    groups = materialize(
        subgroups.groupBy("anchor")
        .agg(
            F.sum("count").alias("count"),
            F.bool_or("can_link").alias("can_link"),
            F.max_by("party", "load").alias("probing_party"),
            F.ceil((F.sum("load") - probe_load) / sets_per_block).alias(
                "stored_blocks"
            ),
            F.ceil(probe_load / sets_per_block).alias("probe_blocks"),
        )
        .filter(
            F.col("can_link") & (F.col("count") > 1) & (F.col("stored_blocks") > 0)
        ),
        "groups",
    )
    set_hash = F.xxhash64("set_id")
    block = F.col("block")
    other_block = F.col("other")
    stored_blocks = F.col("stored_blocks")
    probe_blocks = F.col("probe_blocks")
    is_probe_only = (F.col("party") == F.col("probing_party")) & (probe_blocks > 0)
    assigned_block = F.when(
        is_probe_only, stored_blocks + F.pmod(set_hash, probe_blocks)
    ).otherwise(F.pmod(set_hash, stored_blocks))
    n_replicas = F.when(is_probe_only, stored_blocks).otherwise(
        stored_blocks + probe_blocks
    )
    return (
        salted_join(members, groups, ["anchor"], "set_id", "inner", key_counts=groups)
        .withColumn("block", assigned_block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_replicas - 1)))
        .withColumns(
            {"low": F.least(block, other_block), "high": F.greatest(block, other_block)}
        )
        .select(*_TileMember._fields)
    )


def _join_tiles(members: DataFrame, percent: int) -> DataFrame:
    """Return each linked set's component ``root`` and number of matching documents (``partners``), per tile."""
    tile_keys = ("anchor", "low", "high")

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            _TileMember(*row)
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch))
        )
        links = []
        for _, group in groupby(rows, attrgetter(*tile_keys)):
            links += _join_tile(list(group), percent)
            if len(links) >= 10_000:
                yield pa.RecordBatch.from_pylist(links)
                links = []
        if links:
            yield pa.RecordBatch.from_pylist(links)

    partitioned = members.repartition(*tile_keys).sortWithinPartitions(
        *tile_keys, "block", "set_id"
    )
    return partitioned.mapInArrow(
        join_partition, "set_id long, root long, partners long"
    )


def _join_tile(members: list[_TileMember], percent: int) -> list[dict[str, int]]:
    """Build a trie from the sets in the lower block and probe it with the sets in the higher block."""
    anchor, low, high = members[0][:3]
    build_side = slice(sum(member.block == low for member in members))
    probe_side = slice(0 if low == high else build_side.stop, None)
    if not members[build_side] or not members[probe_side]:
        return []

    ids, copies, sizes = np.array(
        [(member.set_id, member.copies, member.n_shingles) for member in members]
    ).T
    runs, sets = _index_shared_runs([member.runs for member in members])
    tree = PrefixTree(sets[build_side], sizes[build_side], runs["weight"])
    is_linked = tree.similar(
        sets[probe_side],
        sizes[probe_side],
        percent,
        runs["anchor"] == anchor,
        low == high,
    )
    for core in {member.core for member in members} - {None}:
        is_in_core = np.array([member.core == core for member in members])
        is_linked[np.ix_(is_in_core[build_side], is_in_core[probe_side])] = False

    sources, targets = np.nonzero(is_linked)
    targets = targets + probe_side.start
    n_links = np.bincount(sources, copies[targets], len(ids)) + np.bincount(
        targets, copies[sources], len(ids)
    )
    roots = ids[find_min_connected_nodes(len(ids), sources, targets)]
    return [
        {"set_id": ids[i], "root": roots[i], "partners": int(n_links[i])}
        for i in np.flatnonzero(n_links)
    ]


def _unpack_runs(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, RUN_DTYPE)


def _index_shared_runs(packed: list[bytes]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the runs shared by at least two sets, in global sort order, and each set as indices into those runs."""
    runs = _unpack_runs(b"".join(packed))
    order = np.lexsort((runs["signature"], runs["frequency"]))
    offsets = run_offsets(runs["signature"][order])
    is_shared = np.diff(offsets) > 1
    run_indices = np.empty(len(runs), np.int64)
    run_indices[order] = np.repeat(
        np.where(is_shared, np.cumsum(is_shared) - 1, -1), np.diff(offsets)
    )
    sets = np.split(
        run_indices,
        np.cumsum(
            [len(data) // RUN_DTYPE.itemsize for data in packed[:-1]], dtype=np.int64
        ),
    )
    return runs[order[offsets[:-1][is_shared]]], [
        indices[indices >= 0] for indices in sets
    ]


def _connected_components(links: DataFrame) -> DataFrame:
    """Return the ``component_id`` of every linked ``set_id``, which is the smallest set ID in its component."""
    edges = (
        links.filter(F.col("set_id") != F.col("root"))
        .select("root", "set_id")
        .toDF("source", "target")
    )
    components = connected_components(edges)
    component_stats = components.groupBy("component").agg(
        F.min("node").alias("component_id"), F.count("*").alias("count")
    )
    labeled_nodes = salted_join(
        components, component_stats, ["component"], "node", key_counts=component_stats
    )
    return labeled_nodes.select(F.col("node").alias("set_id"), "component_id")
