"""Connected components of a graph stored as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.session import checkpoint

EDGES_PER_CHUNK = 200_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` in an edge list (BIGINT ``source`` and ``target``) with its ``component``.

    Each iteration splits the edges into chunks of bounded size and contracts each chunk's components to one root each.
    Roots that share a node across chunks are connected, forming a smaller graph for the next iteration. Roots are
    chosen with a new hash seed each time, so a path of any length converges in a logarithmic number of iterations, and
    a high-degree node's edges need not fit in one task. Convergence is faster if connected nodes have nearby IDs.
    """
    root_mappings = []
    while True:
        roots = checkpoint(
            _find_chunk_roots(
                checkpoint(edges), edges_per_chunk, seed=len(root_mappings)
            )
            .groupBy("node")
            .agg(
                F.min_by("root", F.xxhash64("root")).alias("root"),
                F.collect_set("root").alias("all_roots"),
            )
        )
        root_mappings.append(roots.select("node", "root"))
        boundary_nodes = roots.filter(F.size("all_roots") > 1)
        if boundary_nodes.isEmpty():
            break
        edges = (
            boundary_nodes.select(
                F.col("root").alias("source"), F.explode("all_roots").alias("target")
            )
            .filter(F.col("source") != F.col("target"))
            .distinct()
        )

    components = root_mappings.pop().toDF("node", "component")
    for roots in reversed(root_mappings):
        merged = roots.join(components.toDF("root", "component"), "root", "left")
        components = checkpoint(
            merged.select("node", F.coalesce("component", "root").alias("component"))
        )
    return components


def _find_chunk_roots(edges: DataFrame, edges_per_chunk: int, seed: int) -> DataFrame:
    """Map each ``node`` in each chunk to its ``root``, the node with the lowest hash in its chunk-local component."""

    def contract_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        source, target, source_hash, target_hash = (
            column.to_numpy() for column in pa.Table.from_batches(chunk)
        )
        nodes, first_indices, endpoint_indices = np.unique(
            np.r_[source, target], return_index=True, return_inverse=True
        )
        hash_order = np.argsort(np.r_[source_hash, target_hash][first_indices])
        root_indices = find_min_connected_nodes(
            len(nodes), *np.argsort(hash_order)[endpoint_indices].reshape(2, -1)
        )
        return pa.record_batch(
            {"node": nodes[hash_order], "root": nodes[hash_order][root_indices]}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, num_edges = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, edges_per_chunk):
                chunk.append(batch.slice(start, edges_per_chunk))
                num_edges += chunk[-1].num_rows
                if num_edges >= edges_per_chunk:
                    yield contract_chunk(chunk)
                    chunk, num_edges = [], 0
        if chunk:
            yield contract_chunk(chunk)

    endpoint_cols = ["source", "target"]
    hash_cols = [
        F.xxhash64(endpoint, F.lit(seed)).alias(f"{endpoint}_draw")
        for endpoint in endpoint_cols
    ]
    # Sorting co-locates related edges and keeps chunk boundaries deterministic across task retries.
    # Having more partitions than chunks would only split more components and require more iterations.
    sorted_edges = edges.orderBy(endpoint_cols).coalesce(
        edges.count() // edges_per_chunk + 1
    )
    return sorted_edges.select(*endpoint_cols, *hash_cols).mapInArrow(
        contract_partition, "node long, root long"
    )


def find_min_connected_nodes(
    num_nodes: int, source: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component. Nodes are indexed from 0."""
    labels = np.arange(num_nodes)
    while (is_unmerged := labels[source] != labels[target]).any():
        source = labels[source[is_unmerged]]
        target = labels[target[is_unmerged]]
        np.minimum.at(labels, np.maximum(source, target), np.minimum(source, target))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
