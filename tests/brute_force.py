"""Brute-force reference implementations of the algorithms that cannot be expressed in SQL."""

import math
from collections import defaultdict

import numpy as np


def components(edges):
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    labels = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in labels:
                labels[node] = start
                stack.extend(neighbours[node])
    return labels


def _adjacency_matrix(edges, fill_value):
    nodes = sorted({node for a, b, _ in edges for node in (a, b)})
    node_index = {node: n for n, node in enumerate(nodes)}
    matrix = np.full((len(nodes), len(nodes)), fill_value)
    for a, b, weight in edges:
        matrix[node_index[a], node_index[b]] = weight
    return nodes, matrix


def shortest_paths(edges):
    """Return the shortest distance for each reachable pair of distinct nodes (Floyd-Warshall)."""
    nodes, dist = _adjacency_matrix(edges, np.inf)
    for via in range(len(nodes)):
        dist = np.minimum(dist, dist[:, [via]] + dist[[via], :])
    return {
        (nodes[a], nodes[b]): dist[a, b]
        for a, b in np.argwhere(np.isfinite(dist))
        if a != b
    }


def page_rank(edges, damping):
    """Compute each node's PageRank by solving the balance equations directly."""
    nodes, weights = _adjacency_matrix(edges, 0.0)
    weights[weights.sum(axis=1) == 0] = 1
    transition = weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(len(nodes)) - damping * transition.T, teleport),
        )
    )


def sigma_clip(values):
    """Return the input count and the count, mean, stddev, min and max after 3-sigma clipping."""
    inliers = np.asarray(values)
    while (is_outlier := np.abs(inliers - inliers.mean()) > 3 * inliers.std()).any():
        inliers = inliers[~is_outlier]
    return [
        len(values),
        len(inliers),
        inliers.mean(),
        inliers.std(),
        inliers.min(),
        inliers.max(),
    ]


def project_lambert(longitude, latitude, parallels=(33, 45), origin=(-96, 23)):
    """Apply the textbook forward Lambert conformal conic projection (Clarke 1866 ellipsoid)."""
    a, e = 6378206.4, math.sqrt(0.00676866)

    def m(degrees):
        return np.cos(np.radians(degrees)) / np.sqrt(
            1 - (e * np.sin(np.radians(degrees))) ** 2
        )

    def t(degrees):
        e_sin = e * np.sin(np.radians(degrees))
        return np.tan(np.radians(45 - degrees / 2)) / ((1 - e_sin) / (1 + e_sin)) ** (
            e / 2
        )

    lat_1, lat_2 = parallels
    n = np.log(m(lat_1) / m(lat_2)) / np.log(t(lat_1) / t(lat_2))
    scale = a * m(lat_1) / (n * t(lat_1) ** n)
    radius = scale * t(latitude) ** n
    angle = n * np.radians(longitude - origin[0])
    return radius * np.sin(angle), scale * t(origin[1]) ** n - radius * np.cos(angle)
