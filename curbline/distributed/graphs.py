"""PageRank and shortest paths over edges with ``source``, ``target`` and a positive ``weight``.

Node ids are integers. Edges are partitioned by source once and joined to the current state on each
iteration. The job that checkpoints an iteration also computes its convergence metrics.
"""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame

from curbline.distributed.scratch import checkpoint, measured_checkpoint
from curbline.functions.sql import double, aliased_columns

_ANDERSON_HISTORY_SIZE = 10


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``.

    With probability ``damping`` the random walk follows an edge chosen by weight. Otherwise, or at
    a dangling node, it teleports to a random node. The scores' L1 error is at most ``tolerance``.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie between 0 and 1, not {damping}")
    out_weights = edges.groupBy("source").agg(*aliased_columns(outflow="sum(weight)"))
    transition_probs = edges.join(out_weights, "source").selectExpr(
        "bigint(source)",
        "bigint(target)",
        f"{double(damping)} * weight / outflow AS chance",
    )
    with _cache_edges_by_source(transition_probs) as transitions:
        nodes = transitions.selectExpr(
            "explode(array(source, target)) AS source"
        ).distinct()
        initial_state = nodes.selectExpr(
            "source", "array(0D) AS arrivals", "array(0D) AS changes"
        )
        state, initial_metrics = measured_checkpoint(initial_state, n_nodes="count(*)")
        n_nodes = max(initial_metrics["n_nodes"], 1)
        accelerator = _AndersonAccelerator(damping)
        while True:
            # A score is the incoming contributions plus a uniform share of the teleport mass.
            inflow_expr, total_inflow = accelerator.best_guess()
            score_expr = f"{inflow_expr} + {double((1 - total_inflow) / n_nodes)}"
            estimates = state.selectExpr(
                "*", f"{inflow_expr} AS guess", f"{score_expr} AS score"
            )
            state, metrics = measured_checkpoint(
                _propagate_scores(estimates, transitions), **accelerator.measures()
            )
            if 2 * metrics["change"] / (1 - damping) <= tolerance:
                return estimates.selectExpr("source AS node", "score")
            accelerator.record(metrics)


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the minimum path ``weight`` from each ``source`` to every other reachable ``target``.

    Each iteration extends only the paths that improved in the previous one, until none improves.
    """
    direct_edges = (
        edges.filter("source <> target")
        .groupBy(*aliased_columns(source="bigint(source)", target="bigint(target)"))
        .agg(*aliased_columns(weight="min(double(weight))"))
    )
    with _cache_edges_by_source(direct_edges) as direct_edges:
        next_hops = direct_edges.toDF("target", "beyond", "further")
        paths, n_improved = direct_edges.selectExpr("*", "true AS improved"), 1
        while n_improved:
            extended_paths = (
                paths.filter("improved")
                .join(next_hops.hint("shuffle_hash"), "target")
                .filter("source <> beyond")
                .selectExpr("source", "beyond", "weight + further", "NULL")
            )
            paths, metrics = measured_checkpoint(
                paths.selectExpr("source", "target", "weight", "weight AS known")
                .union(extended_paths)
                .groupBy("source", "target")
                .agg(
                    *aliased_columns(
                        weight="min(weight)",
                        improved="NOT (min(weight) <=> min(known))",
                    )
                ),
                n_improved="count_if(improved)",
            )
            n_improved = metrics["n_improved"]
        return paths.drop("improved")


def _propagate_scores(estimates: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run one iteration, prepending each node's inflow and residual to its history arrays."""
    scores = estimates.select("source", "score").hint("shuffle_hash")
    contributions = transitions.join(scores, "source").selectExpr(
        "target AS source", "score * chance AS flow"
    )
    inflow = contributions.groupBy("source").agg(*aliased_columns(flow="sum(flow)"))
    return estimates.join(inflow.hint("shuffle_hash"), "source", "left").selectExpr(
        "source",
        f"slice(array_prepend(arrivals, nvl(flow, 0)), 1, {_ANDERSON_HISTORY_SIZE}) AS arrivals",
        f"slice(array_prepend(changes, nvl(flow, 0) - guess), 1, {_ANDERSON_HISTORY_SIZE}) AS changes",
    )


class _AndersonAccelerator:
    """Anderson acceleration: combine recent iterates with weights that minimize the residual.

    This takes far fewer steps than power iteration and needs only the residuals' dot products. If
    convergence is ever slower than power iteration guarantees, it falls back to that permanently.
    """

    def __init__(self, damping: float) -> None:
        self._damping = damping
        self._guaranteed_change = 2.0
        self._totals = []
        self._products = np.zeros((0, 0))

    def measures(self) -> dict[str, str]:
        """Return the aggregate expressions to evaluate on the next iteration for :meth:`record`."""
        dot_products = (
            f"sum(changes[0] * get(changes, {lag}))"
            for lag in range(_ANDERSON_HISTORY_SIZE)
        )
        return {
            "total": "sum(arrivals[0])",
            "change": "nvl(sum(abs(changes[0])), 0)",
            **{f"product_{lag}": product for lag, product in enumerate(dot_products)},
        }

    def record(self, metrics: dict) -> None:
        within_bound = metrics["change"] <= self._guaranteed_change
        self._guaranteed_change *= self._damping * within_bound
        self._totals = [metrics["total"], *self._totals][
            : _ANDERSON_HISTORY_SIZE if within_bound else 1
        ]
        n_steps = len(self._totals)
        gram_matrix = np.pad(self._products, (1, 0))[:n_steps, :n_steps]
        gram_matrix[0] = gram_matrix[:, 0] = [
            metrics[f"product_{lag}"] for lag in range(n_steps)
        ]
        self._products = gram_matrix

    def best_guess(self) -> tuple[str, float]:
        """Return SQL estimating a node's steady-state inflow, and its sum over all nodes."""
        if not self._totals:
            return "0D", 0.0
        scale = np.diag(self._products) ** -0.5
        correlations = self._products * np.outer(scale, scale) + 1e-13 * np.eye(
            len(scale)
        )
        weights = scale * np.linalg.solve(correlations, scale)
        weights /= weights.sum()
        terms = f"zip_with(arrivals, array({', '.join(map(double, weights))}), (a, b) -> a * b)"
        return (
            f"aggregate({terms}, 0D, (sum, term) -> sum + nvl(term, 0))",
            weights @ self._totals,
        )


@contextmanager
def _cache_edges_by_source(edges: DataFrame) -> Iterator[DataFrame]:
    """Cache the edges partitioned by source. Lost partitions are recovered from a checkpoint."""
    cached = checkpoint(edges).repartition("source").persist()
    try:
        yield cached
    finally:
        cached.unpersist()
