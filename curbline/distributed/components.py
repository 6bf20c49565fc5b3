"""Connected components for graphs with a sort key that keeps adjacent edges close together."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from curbline.distributed.kernels import label_components
from curbline.distributed.scratch import checkpoint
from curbline.functions.sql import column_map

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with the smallest node id in its connected ``component``.

    Edges are range-partitioned to a fixed target size, and each task contracts its local components
    to single nodes. Nodes shared between partitions link the results into a much smaller graph,
    which is contracted in turn, so even very long chains need only a few passes.

    Args:
        edges: Non-null integer columns ``source``, ``target`` and ``place``. Adjacent edges should
            have similar ``place`` values; this saves passes but does not affect the result.
    """
    passes = []
    edges = checkpoint(
        edges.selectExpr("bigint(source)", "bigint(target)", "bigint(place)")
    )
    while n_edges := edges.count():
        partitioned_edges = edges.repartitionByRange(
            math.ceil(n_edges / edges_per_task), "place", "source", "target"
        )
        # A node has at most one row per task, so this window is bounded even for high-degree nodes.
        min_root = column_map(component="min(root) OVER (PARTITION BY node)")
        roots = checkpoint(
            _contract_partitions(partitioned_edges).withColumns(min_root)
        )
        passes.append(roots.select("node", "component").distinct())
        contracted_edges = (
            roots.filter("root <> component").groupBy("root", "component").min("place")
        )
        edges = checkpoint(contracted_edges.toDF("source", "target", "place"))

    labels = (
        passes.pop()
        if passes
        else edges.selectExpr("source AS node", "target AS component")
    )
    for prev_labels in reversed(passes):
        labels = prev_labels.join(
            labels.toDF("component", "merged"), "component", "left"
        ).selectExpr("node", "coalesce(merged, component) AS component")
    return labels


def _contract_partitions(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node id reachable within the same partition."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        source, target, sort_key = (
            c.to_numpy() for c in pa.Table.from_batches(batches).columns
        )
        nodes, first_index, local_ids = np.unique(
            np.concatenate([source, target]), return_index=True, return_inverse=True
        )
        roots = nodes[label_components(len(nodes), *np.split(local_ids, 2))]
        yield pa.record_batch(
            {
                "node": nodes,
                "root": roots,
                "place": sort_key[first_index % len(sort_key)],
            }
        )

    return edges.mapInArrow(contract, "node bigint, root bigint, place bigint")
