"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each iteration
merges every node into the node with the lowest random priority reachable within its edge partitions.
On average an iteration removes at least a quarter of the nodes, regardless of graph topology, so even
long chains take a logarithmic number of iterations. No task has to hold an entire component.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from innledger.operators.grouping import aggregate
from innledger.operators.joins import skew_join
from innledger.operators.unpacking import register_module_by_value
from innledger.scratch import materialize_to_parquet

register_module_by_value(__name__)

# Number of edges a task contracts at a time, which bounds its memory usage.
EDGES_PER_TASK = 1_000_000


def group_linked_nodes(links: DataFrame) -> DataFrame:
    """Group nodes that are connected, directly or transitively, by a shared non-null `link`.

    Returns `node` and `component`, the group's representative node; isolated nodes are omitted. Nodes
    sharing a link are connected only to its minimum node, rather than pairwise. `links` is read twice.
    """
    hubs = aggregate(
        links, ["link"], "min(node) AS hub", "min(node) < max(node) AS shared"
    ).where("shared")
    return connected_components(
        skew_join(links, hubs, ["link"]).selectExpr("node AS a", "hub AS b")
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` of the edges (`a`, `b`) with a representative node as `component`, ignoring self-loops."""
    # Use Parquet tables: a checkpoint's size estimate would be cubed on every iteration until planning stalls.
    edges = materialize_to_parquet(edges.where("a <> b").distinct())
    merges = []
    while edge_count := edges.count():
        num_tasks = ceil(edge_count / edges_per_task)
        merges.append(
            materialize_to_parquet(
                _find_merge_targets(
                    edges.coalesce(num_tasks), len(merges), edges_per_task
                )
            )
        )
        if num_tasks == 1:
            break
        for side in "ab":
            edges = skew_join(
                edges,
                merges[-1].selectExpr(f"node AS {side}", f"target AS new_{side}"),
                [side],
            )
        contracted = edges.where("new_a <> new_b").selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        edges = materialize_to_parquet(contracted.distinct())
    labels = (merges.pop() if merges else edges.select("a", "b")).toDF(
        "node", "component"
    )
    # Later merge tables are smaller, so composing them in reverse joins each large table only once.
    for merge in reversed(merges):
        target_labels = labels.selectExpr("node AS target", "component")
        joined = skew_join(merge, target_labels, ["target"], "left")
        labels = joined.selectExpr("node", "coalesce(component, target) AS component")
    return labels


def _find_merge_targets(edges: DataFrame, seed: int, edges_at_once: int) -> DataFrame:
    node_type = dict(edges.dtypes)["a"]
    ranked = edges.selectExpr(
        "a",
        "b",
        f"xxhash64(a, {seed}) AS priority_a",
        f"xxhash64(b, {seed}) AS priority_b",
    )
    contract = partial(_contract_locally, edges_at_once=edges_at_once)
    candidates = ranked.mapInArrow(
        contract, f"node {node_type}, priority BIGINT, target {node_type}"
    )
    return aggregate(
        candidates, ["node"], "min(struct(priority, target)).target AS target"
    )


def _contract_locally(
    batches: Iterator[pa.RecordBatch], edges_at_once: int
) -> Iterator[pa.RecordBatch]:
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(batch)
        edge_count += len(batch)
        if edge_count >= edges_at_once:
            yield _propose_merge_targets(buffer)
            buffer, edge_count = [], 0
    if edge_count:
        yield _propose_merge_targets(buffer)


def _propose_merge_targets(edges: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Map each node to the lowest-priority node reachable through the given edges."""
    endpoints = pa.concat_arrays(
        [batch[side] for side in "ab" for batch in edges]
    ).dictionary_encode()
    nodes = endpoints.dictionary
    node_indices = endpoints.indices.to_numpy()
    priority = np.empty(len(nodes), np.int64)
    priority[node_indices] = np.concatenate(
        [batch[f"priority_{side}"] for side in "ab" for batch in edges]
    )
    by_priority = np.argsort(priority)
    rank = np.argsort(by_priority)
    targets = by_priority[
        find_component_roots(len(nodes), *np.split(rank[node_indices], 2))[rank]
    ]
    return pa.record_batch(
        {"node": nodes, "priority": priority[targets], "target": nodes.take(targets)}
    )


def find_component_roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return each node's root using union-find with path compression, linking larger roots to smaller ones."""
    root = np.arange(num_nodes)
    while not np.array_equal(root[a], root[b]):
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root
