"""K-means that reseeds empty clusters and iterates until cluster assignments stop changing.

Each iteration is one aggregation across all runs; only cluster summaries reach the driver.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from curbline.functions.sql import column_map, double, aliased_columns

Centroids = list[list[float]]


def k_means(
    points: DataFrame, vector_col: str, n_clusters: int, n_starts: int
) -> DataFrame:
    """Add ``cluster`` and ``centre_distance`` to a materialized table, using the lowest-cost run.

    No cluster is empty if the array column ``vector_col`` has at least ``n_clusters`` distinct
    values.
    """
    vectors = points.selectExpr(f"{vector_col} AS x")
    starts, seen_fingerprints, costs = (
        _seeds(vectors, n_clusters, n_starts),
        set(),
        [0] * n_starts,
    )
    while starts[0]:
        clusters_by_run = _summarize_clusters(vectors, starts)
        costs = [
            sum(cluster.cost for cluster in clusters) for clusters in clusters_by_run
        ]
        fingerprint = tuple(
            cluster.members for clusters in clusters_by_run for cluster in clusters
        )
        if fingerprint in seen_fingerprints and len(fingerprint) == sum(
            map(len, starts)
        ):
            break
        seen_fingerprints.add(fingerprint)
        starts = [
            _update_centroids(clusters, len(centroids))
            for clusters, centroids in zip(clusters_by_run, starts)
        ]
    nearest = _nearest_centroid_expr(
        vector_col, f"{_centroids_literal(starts)}[{costs.index(min(costs))}]"
    )
    return points.withColumns(
        column_map(
            cluster=f"{nearest}.cluster", centre_distance=f"sqrt({nearest}.squares)"
        )
    )


def _seeds(vectors: DataFrame, n_clusters: int, n_starts: int) -> list[Centroids]:
    """Select distinct initial centroids for each run.

    The first run uses farthest-first traversal. The others use k-means++, sampling each point with
    probability proportional to its squared distance from the nearest centroid.
    """
    starts = [[] for _ in range(n_starts)]
    for step in range(n_clusters):
        exp_sample = f"if(start = 0, 1, -ln(0.5D + xxhash64(start, {step}, x) / {double(2**64 + 2**13)}))"
        next_centroids = (
            _assign_clusters(vectors, starts)
            .filter("nvl(squares, 1) > 0")
            .groupBy("start")
            .agg(
                *aliased_columns(x=f"max(struct(nvl(squares, 1) / {exp_sample}, x)).x")
            )
        )
        for run_index, point in next_centroids.collect():
            starts[run_index].append(point)
    return starts


def _summarize_clusters(
    vectors: DataFrame, starts: Sequence[Centroids]
) -> list[list[Row]]:
    """Return summary statistics for the non-empty clusters of each run."""
    means = ", ".join(f"avg(x[{dim}])" for dim in range(len(starts[0][0])))
    aggregates = aliased_columns(
        mean=f"array({means})",
        cost="sum(squares)",
        members="sum(hash(x))",
        farthest="max(struct(squares, x))",
    )
    rows = sorted(
        _assign_clusters(vectors, starts)
        .groupBy("start", "cluster")
        .agg(*aggregates)
        .collect()
    )
    return [
        [row for row in rows if row.start == run_index]
        for run_index in range(len(starts))
    ]


def _update_centroids(clusters: Sequence[Row], n_clusters: int) -> Centroids:
    """Return the cluster means, reseeding empty clusters at the point farthest from its centroid."""
    means = {cluster.cluster: cluster.mean for cluster in clusters}
    farthest_point = max(cluster.farthest for cluster in clusters).x
    return [means.get(cluster_id, farthest_point) for cluster_id in range(n_clusters)]


def _assign_clusters(vectors: DataFrame, starts: Sequence[Centroids]) -> DataFrame:
    exploded = vectors.selectExpr(
        "x", f"posexplode({_centroids_literal(starts)}) AS (start, centres)"
    )
    return exploded.selectExpr(
        "x", "start", f"inline(array({_nearest_centroid_expr('x', 'centres')}))"
    )


def _nearest_centroid_expr(vector_col: str, centroids: str) -> str:
    sq_dist = f"aggregate(zip_with({vector_col}, c, (a, b) -> a - b), 0D, (sum, d) -> sum + d * d)"
    return f"array_min(transform({centroids}, (c, n) -> struct({sq_dist} AS squares, n AS cluster)))"


def _centroids_literal(starts: Sequence[Centroids]) -> str:
    return f"from_json('{json.dumps(starts)}', 'array<array<array<double>>>')"
