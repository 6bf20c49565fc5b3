"""Residual-based anomaly detection for trips that pass all cleaning rules."""

from dataclasses import replace

from pyspark.sql import DataFrame

from curbline.distributed import quantiles
from curbline.distributed.running import rank_within_groups
from curbline.distributed.scratch import spill
from curbline.functions.sql import column_map, double, aliased_columns, string
from curbline.models.additive import Formula, fit_models
from curbline.models.duration import DURATION_FORMULA

_MILES_BAND = "floor(2 * log2(trip_distance))"

# Log-scale regression formula for each scored aspect of a trip.
ASPECTS = {
    "distance": Formula("ln(trip_distance)", ["pulocationid, dolocationid"]),
    "duration": replace(DURATION_FORMULA, factors=DURATION_FORMULA.factors[:1]),
    "fare": Formula(
        "ln(fare_amount)", [f"ratecodeid, {_MILES_BAND}"], "ln(trip_distance)"
    ),
    "total": Formula("ln(1 + total_amount)", ["payment"], "ln(1 + fare_amount)"),
}

# 90% of a normal distribution lies within this many standard deviations of the mean.
_Z_SCORE_90 = 1.645
# Lower bound on the scale, so differences under about 1% are not flagged in low-variance data.
_MIN_SPREAD = 0.01


def trip_anomaly_scores(clean: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Compute each trip's ``anomaly_score`` and ``oddest_aspect``, and rank the anomalies.

    Each aspect's residual is scaled to a robust z-score (e.g. ``z_distance``), and the anomaly
    score is their Euclidean norm. Trips that score above ``threshold`` get a 1-based
    ``anomaly_rank``, highest first. Requires ``trip_id``, ``ratecodeid`` and ``trip_dur_second``.
    """
    scored = _score_residuals(spill(_compute_residuals(clean)))
    is_anomaly = f"anomaly_score > {double(threshold)}"
    anomalies = scored.filter(is_anomaly).withColumns(
        column_map(_order="-anomaly_score")
    )
    ranked = rank_within_groups(
        anomalies, [], ["_order", "trip_id"], "anomaly_rank"
    ).drop("_order")
    return ranked.unionByName(
        scored.filter(f"NOT {is_anomaly}"), allowMissingColumns=True
    )


def _compute_residuals(clean: DataFrame) -> DataFrame:
    """Compute each trip's residual per aspect, or null where the value is missing."""
    models = fit_models(clean, list(ASPECTS.values()), prior_rows=1)
    trips, residuals = clean, {}
    for aspect, model in zip(ASPECTS, models):
        trips = model.predict(trips, f"usual_{aspect}")
        residuals[aspect] = f"{model.formula.target} - usual_{aspect}"
    return trips.select("trip_id", *aliased_columns(**residuals))


def _score_residuals(residuals: DataFrame) -> DataFrame:
    z_scores = {
        f"z_{aspect}": f"coalesce({aspect}, 0) / {double(scale)}"
        for aspect, scale in _estimate_robust_scales(residuals).items()
    }
    sum_sq = " + ".join(f"{z} * {z}" for z in z_scores)
    abs_z = ", ".join(
        f"struct(abs(z_{a}) AS size, {string(a)} AS aspect)" for a in ASPECTS
    )
    score_cols = column_map(
        anomaly_score=f"sqrt({sum_sq})", oddest_aspect=f"greatest({abs_z}).aspect"
    )
    return residuals.select("trip_id", *aliased_columns(**z_scores)).withColumns(
        score_cols
    )


def _estimate_robust_scales(residuals: DataFrame) -> dict[str, float]:
    """Estimate each aspect's scale from its p90 absolute residual so outliers do not inflate it."""
    abs_residuals = {aspect: f"rint(abs({aspect}) * 1000) / 1000" for aspect in ASPECTS}
    counts = quantiles.histograms(residuals, [], abs_residuals, "aspect")
    p90 = dict(
        quantiles.quantiles(counts, ["aspect"], size=0.9).drop("n_values").collect()
    )
    return {
        aspect: max(p90.get(aspect, 0) / _Z_SCORE_90, _MIN_SPREAD) for aspect in ASPECTS
    }
