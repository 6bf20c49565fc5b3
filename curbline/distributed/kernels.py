"""NumPy kernels that run inside Spark tasks on inputs of bounded size."""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each zero-indexed node with the smallest node id in its connected component."""
    root = np.arange(n_nodes)
    while not np.array_equal(left_root := root[left], right_root := root[right]):
        np.minimum.at(
            root, np.maximum(left_root, right_root), np.minimum(left_root, right_root)
        )
        while not np.array_equal(root[root], root):
            root = root[root]
    return root


def single_source_distances(
    origin: int,
    n_nodes: int,
    source: np.ndarray,
    target: np.ndarray,
    weight: np.ndarray,
) -> np.ndarray:
    """Return the shortest-path distance from ``origin`` to each node, or infinity if unreachable."""
    distances = np.full(n_nodes, np.inf)
    distances[origin] = 0
    improved = np.isfinite(distances)
    while improved.any():
        prev_distances = distances.copy()
        active = improved[source]
        np.minimum.at(
            distances, target[active], prev_distances[source[active]] + weight[active]
        )
        improved = distances < prev_distances
    return distances


def sigma_clip_bins(
    n: np.ndarray,
    mean: np.ndarray,
    sum_sq_dev: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    n_sigma: float,
) -> dict:
    """Sigma-clip binned values until they converge (``settled``) or a threshold splits a bin."""
    while True:
        offset = mean.min()
        pooled_mean = offset + np.average(mean - offset, weights=n)
        stddev = np.sqrt((sum_sq_dev + n * (mean - pooled_mean) ** 2).sum() / n.sum())
        # The tolerance prevents rounding error from clipping a value exactly on the threshold.
        threshold = n_sigma * stddev * (1 + 1e-12)
        inside = (low >= pooled_mean - threshold) & (high <= pooled_mean + threshold)
        outside = (high < pooled_mean - threshold) | (low > pooled_mean + threshold)
        if inside.all() or not (inside | outside).all():
            return {
                "n_kept": int(n.sum()),
                "mean": pooled_mean,
                "stddev": stddev,
                "low": max(low.min(), pooled_mean - threshold),
                "high": min(high.max(), pooled_mean + threshold),
                "settled": bool(inside.all()),
            }
        n, mean, sum_sq_dev, low, high = (
            a[inside] for a in (n, mean, sum_sq_dev, low, high)
        )


def line_significance(points: np.ndarray) -> np.ndarray:
    """Return the Douglas-Peucker tolerance at which each vertex of a line would be dropped.

    Points are complex numbers. Endpoints are never dropped, and the result does not depend on the
    line's direction.
    """
    end_coords = [(p.real, p.imag) for p in points[[0, 1, -1, -2]]]
    if end_coords[:2] > end_coords[2:]:
        return line_significance(points[::-1])[::-1]
    significance = np.full(len(points), np.inf)
    spans = [(0, len(points) - 1, np.inf)]
    while spans:
        first, last, upper_bound = spans.pop()
        if last - first < 2:
            continue
        chord = points[last] - points[first]
        offsets = points[first + 1 : last] - points[first]
        projection = np.clip((offsets / chord).real, 0, 1) if chord else 0
        distances = np.abs(offsets - projection * chord)
        split = first + 1 + int(distances.argmax())
        significance[split] = min(distances.max(), np.nextafter(upper_bound, 0))
        spans += [
            (first, split, significance[split]),
            (split, last, significance[split]),
        ]
    return significance


def ring_significance(points: np.ndarray, is_anchor: np.ndarray) -> np.ndarray:
    """Apply :func:`line_significance` to each arc between the anchor vertices of an open ring.

    A ring without anchors is split at its westernmost vertex, regardless of its starting vertex.
    """
    anchors = (
        np.flatnonzero(is_anchor) if is_anchor.any() else np.array([np.argmin(points)])
    )
    significance = np.empty(len(points))
    for first, last in zip(anchors, [*anchors[1:], anchors[0] + len(points)]):
        arc_indices = np.arange(first, last + 1) % len(points)
        significance[arc_indices] = line_significance(points[arc_indices])
    return significance
