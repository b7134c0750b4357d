"""Connected components of a graph stored as an edge list."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.llm.batches import Batches
from tallymart.llm.runtime import Workspace, workspace

EDGES_PER_TASK = 1_000_000


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given zero-based node indices and edges (src, dst)."""
    roots = np.arange(num_nodes)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
    return roots


def find_roots(
    edges: DataFrame, ws: Workspace, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given edges (node, other), return (node, root) for each non-root node; root is its component's smallest node.

    Alternating large-star and small-star rounds (Kiveris et al., 2014) turn every component into a star. Each task
    first contracts its local edges, at most `edges_per_task` at a time, so a single task finishes the computation
    once no more than that many edges remain.
    """
    oriented_edges = edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("root"),
    )
    edges = ws.save(oriented_edges.where("node != root").distinct())
    while edges.count() > edges_per_task:
        if _is_star_forest(edges):
            return edges
        with workspace(edges.sparkSession, "links") as temp_ws:
            large_star_edges = temp_ws.save(
                _large_star(
                    temp_ws.save(_contract_edges(edges, edges_per_task)), temp_ws
                )
            )
            edges = ws.save(_small_star(large_star_edges, temp_ws))
    return ws.save(_contract_edges(edges.coalesce(1), edges_per_task))


def with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add a `root` column by joining on `node`. Unmatched nodes are their own root."""
    return nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def with_component_ids(
    duplicate_groups: DataFrame, roots: DataFrame, ws: Workspace
) -> DataFrame:
    """Add `component_id`, the smallest `first_id` in the component, to each exact-duplicate group (node, first_id)."""
    members = roots.union(
        roots.select("root").distinct().select(F.col("root").alias("node"), "root")
    )
    member_ids = members.join(duplicate_groups.select("node", "first_id"), "node")
    component_ids = ws.save(
        member_ids.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    labelled = duplicate_groups.join(
        members.join(component_ids, "root").drop("root"), "node", "left"
    )
    return labelled.withColumn("component_id", F.coalesce("component_id", "first_id"))


def _contract_edges(edges: DataFrame, edges_per_task: int) -> DataFrame:
    def build_star_edges(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        batch = pa.concat_batches(buffer)
        nodes, endpoints = np.unique(
            np.stack([batch["node"], batch["root"]]), return_inverse=True
        )
        roots = nodes[find_local_roots(len(nodes), *endpoints.reshape(2, -1))]
        return pa.record_batch(
            {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
        )

    def contract_partition(batches: Batches) -> Batches:
        buffer, num_edges = [], 0
        for batch in batches:
            if buffer and num_edges + len(batch) > edges_per_task:
                yield build_star_edges(buffer)
                buffer, num_edges = [], 0
            buffer.append(batch)
            num_edges += len(batch)
        if buffer:
            yield build_star_edges(buffer)

    return edges.mapInArrow(contract_partition, "node long, root long")


def _find_min_roots(edges: DataFrame, ws: Workspace) -> DataFrame:
    return ws.save(edges.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star(edges: DataFrame, ws: Workspace) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood, itself included."""
    joined = edges.join(
        _find_min_roots(edges, ws).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame, ws: Workspace) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = edges.join(_find_min_roots(edges, ws), "node")
    return joined.select(
        new_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    node_occurrences = edges.select("node").union(edges.select("root").distinct())
    return node_occurrences.groupBy("node").count().where("count > 1").isEmpty()
