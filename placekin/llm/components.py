"""Find connected components in graphs made up mostly of stars centered on their minimum node ID."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekin.llm.arrays import record_batch
from placekin.llm.scratch import ScratchSpace
from placekin.operators.joins import lookup_join

# A contracted graph with at most this many edges is solved in a single task.
MAX_EDGES_PER_TASK = 1 << 20


def find_components(
    scratch: ScratchSpace,
    edges: DataFrame,
    max_task_edges: int = MAX_EDGES_PER_TASK,
    level: int = 0,
) -> DataFrame:
    """Return (node, component) for edges (node, other); a component's ID is its minimum node ID.

    Each node is contracted into the first node, in priority order, among itself and its neighbors,
    and the contracted graph is processed recursively. The first level orders by node ID, which
    collapses stars in one step. Later levels use a random order, which shrinks even long chains by
    a constant factor per level.
    """
    edges = edges.toDF("node", "other")
    candidates = edges.selectExpr(
        "stack(4, node, node, node, other, other, node, other, other) as (node, offer)"
    )
    priority_sql = f"xxhash64(offer, {level})" if level else "offer"
    leaders = scratch.table(
        candidates.groupBy("node").agg(
            F.expr(f"min_by(offer, {priority_sql}) as leader")
        )
    )
    for _ in range(2):
        edges = lookup_join(edges, leaders, "node").selectExpr(
            "other as node", "leader as other"
        )
    contracted = scratch.table(edges.filter("node != other").distinct())
    if contracted.count() <= max_task_edges:
        roots = contracted.coalesce(1).mapInArrow(
            _label_partition, "node bigint, component bigint"
        )
    else:
        roots = find_components(scratch, contracted, max_task_edges, level + 1)
    members = scratch.table(
        lookup_join(leaders, roots.toDF("leader", "root"), "leader", "left").selectExpr(
            "node", "coalesce(root, leader) as component"
        )
    )
    if not level:
        return members
    min_nodes = members.groupBy("component").agg(F.expr("min(node) as lowest"))
    return lookup_join(members, min_nodes, "component").selectExpr(
        "node", "lowest as component"
    )


def find_local_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node in `range(num_nodes)` with the minimum node ID in its component."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels[labels] != labels).any():
            labels = labels[labels]
        unmerged = labels[src] != labels[dst]
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
    return labels


def _label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [np.stack([batch["node"], batch["other"]]) for batch in batches]
    if endpoints:
        nodes, local_edges = np.unique(
            np.concatenate(endpoints, axis=1), return_inverse=True
        )
        yield record_batch(
            node=nodes, component=nodes[find_local_components(len(nodes), *local_edges)]
        )
