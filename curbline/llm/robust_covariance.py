"""Minimum covariance determinant (MCD) estimation for any number of cohorts of any size.

Implements FAST-MCD (P. Rousseeuw and K. Van Driessen, 1999). Multiple random initializations run on
a sample of each cohort. The best is then refined by concentration steps over the full cohort: keep
the nearest points and re-estimate until the determinant stops decreasing. Each step is a single
aggregation of moments per narrow distance bin ("shell"), so no task has to load a whole cohort.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from curbline.distributed.lookups import join_lookup
from curbline.distributed.scratch import checkpoint, spill
from curbline.functions.sql import aliased_columns

SUPPORT_FRACTION = 0.75

_INIT_SAMPLE_SIZE = 1500
_N_STARTS = 20
_SHELLS_PER_LOG_UNIT = 64
_MIN_GAIN = 0.01
_ESTIMATE_SCHEMA = "cohort string, centre array<double>, whitening array<double>, log_det double, settled boolean"


def mcd_estimates(
    points: DataFrame,
    std_floors: Sequence[float],
    min_points: int,
    support: float = SUPPORT_FRACTION,
) -> DataFrame:
    """Estimate ``centre`` and ``whitening`` per ``cohort``, for use in :func:`squared_mahalanobis`.

    Args:
        points: Rows with a string ``cohort`` and a vector ``x``. Rows are deduplicated so that
            repeated points cannot dominate a cohort.
        std_floors: One standard deviation per dimension, squared and added to that variance. This
            keeps the covariance nonsingular when most points share a value, and prevents smaller
            deviations from being flagged as outliers.
        min_points: Minimum cohort size. Smaller cohorts get no estimate.
        support: Fraction of the points used for an estimate. The rest may all be outliers.
    """
    if not 0.5 <= support < 1:
        raise ValueError(f"support must be at least 0.5 and below 1, not {support}")
    n_dims = len(std_floors)
    solver = _McdSolver(np.square(std_floors), support)
    points = spill(points.select("cohort", "x").distinct())
    cohort_sizes = points.groupBy("cohort").count().filter(f"count >= {min_points:d}")
    samples = join_lookup(points, cohort_sizes, ["cohort"]).filter(
        f"pmod(xxhash64(x), ceil(count / {_INIT_SAMPLE_SIZE})) = 0"
    )
    estimates = _estimate_per_cohort(samples, solver.start)

    products = [f"x[{i}] * x[{j}]" for i, j in zip(*np.tril_indices(n_dims))]
    sums = [
        f"sum({term})"
        for term in ("1D", *(f"x[{i}]" for i in range(n_dims)), *products)
    ]
    shell = f"floor({_SHELLS_PER_LOG_UNIT} * log1p({squared_mahalanobis(n_dims)}))"
    converged = [estimates.filter("settled")]
    while not (unconverged := estimates.filter("NOT settled")).isEmpty():
        shells = (
            join_lookup(points, unconverged, ["cohort"], values_per_row=n_dims**2)
            .groupBy("cohort", "log_det", *aliased_columns(shell=shell))
            .agg(*aliased_columns(moments=f"array({', '.join(sums)})"))
        )
        estimates = _estimate_per_cohort(shells, solver.step)
        converged.append(estimates.filter("settled"))
    return reduce(DataFrame.union, converged).select("cohort", "centre", "whitening")


def squared_mahalanobis(n_dims: int) -> str:
    """Build a SQL expression for the squared Mahalanobis distance of ``x`` from ``centre``.

    The ``whitening`` column must hold the flattened lower triangle of the whitening matrix.
    """
    rows = [[] for _ in range(n_dims)]
    for flat_idx, (i, j) in enumerate(zip(*np.tril_indices(n_dims))):
        rows[i].append(f"whitening[{flat_idx}] * (x[{j}] - centre[{j}])")
    return " + ".join(f"pow({' + '.join(row)}, 2)" for row in rows)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile for ``dof`` degrees of freedom by bisection.

    This is the squared Mahalanobis distance that encloses ``probability`` of a normal distribution.
    """
    low, high = 0.0, 100.0 + 10 * dof
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if _chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _estimate_per_cohort(
    df: DataFrame, estimator: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    cohorts = df.groupBy("cohort")
    return checkpoint(
        cohorts.applyInArrow(lambda cohort: estimator(cohort), _ESTIMATE_SCHEMA)
    )


def _chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    powers = (dof / 2 + k for k in range(100 + int(value)))
    return sum(
        math.exp(p * math.log(value / 2) - value / 2 - math.lgamma(p + 1))
        for p in powers
    )


class _McdSolver:
    """Executor-side FAST-MCD steps, run on a bounded sample or on a cohort's per-shell moments."""

    def __init__(self, ridge: np.ndarray, support: float) -> None:
        self._ridge = np.diag(ridge)
        self._support = support
        self._n_dims = len(ridge)
        # Consistency correction: using only the nearest points underestimates a normal covariance.
        squared_radius = chi_square_quantile(support, self._n_dims)
        self._consistency = support / _chi_square_cdf(squared_radius, self._n_dims + 2)

    def start(self, sample: pa.Table) -> pa.Table:
        x = np.unique(np.array(sample["x"].to_pylist()), axis=0)
        rng = np.random.default_rng(0)
        subsets = (
            rng.permutation(len(x))[: self._n_dims + 1] for _ in range(_N_STARTS)
        )
        _, centre, cov = min(
            (self._concentrate(x, x[s]) for s in subsets), key=lambda fit: fit[0]
        )
        # The sample's determinant is not comparable to the full cohort's, so use infinity to make
        # the first step always count as an improvement.
        return self._estimate(sample, centre, cov, math.inf, settled=False)

    def step(self, shells: pa.Table) -> pa.Table:
        moments = np.array(shells.sort_by("shell")["moments"].to_pylist())
        n = moments[:, 0]
        weights = np.clip(
            (math.ceil(self._support * n.sum()) - (n.cumsum() - n)) / n, 0, 1
        )
        means = weights @ moments[:, 1:] / (weights @ n)
        centre = means[: self._n_dims]
        products = np.zeros_like(self._ridge)
        tril_idx = np.tril_indices(self._n_dims)
        products[tril_idx] = products[tril_idx[::-1]] = means[self._n_dims :]
        cov = self._consistency * (products - np.outer(centre, centre)) + self._ridge
        log_det = np.linalg.slogdet(cov)[1]
        converged = log_det > shells["log_det"][0].as_py() - _MIN_GAIN
        return self._estimate(shells, centre, cov, log_det, bool(converged))

    def _concentrate(
        self, x: np.ndarray, initial_subset: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        centre, cov = self._moments(initial_subset)
        log_det, prev_log_det = math.inf, math.inf
        while not log_det > prev_log_det - 1e-9:
            distances = np.sum((x - centre) @ np.linalg.inv(cov) * (x - centre), axis=1)
            nearest = np.argsort(distances, kind="stable")[
                : math.ceil(self._support * len(x))
            ]
            centre, cov = self._moments(x[nearest])
            log_det, prev_log_det = np.linalg.slogdet(cov)[1], log_det
        return log_det, centre, cov

    def _moments(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        centred = x - x.mean(axis=0)
        return (
            x.mean(axis=0),
            self._consistency * centred.T @ centred / len(x) + self._ridge,
        )

    def _estimate(
        self,
        table: pa.Table,
        centre: np.ndarray,
        cov: np.ndarray,
        log_det: float,
        settled: bool,
    ) -> pa.Table:
        whitening = np.linalg.inv(np.linalg.cholesky(cov))[
            np.tril_indices(self._n_dims)
        ]
        estimate = {
            "cohort": table["cohort"][0].as_py(),
            "centre": centre,
            "whitening": whitening,
        }
        return pa.Table.from_pylist(
            [{**estimate, "log_det": log_det, "settled": settled}]
        )
