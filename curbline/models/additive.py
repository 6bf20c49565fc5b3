"""An additive regression model that is fitted with ``groupBy`` and applied with joins.

The prediction is a linear trend plus one effect per categorical factor. Factors are fitted in
order: each effect is the mean remaining residual of its level, shrunk towards zero for levels with
few rows. Listing a coarse factor before a finer one lets rare levels fall back on the group effect.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from curbline.distributed.lookups import materialize_lookup
from curbline.distributed.scratch import checkpoint
from curbline.functions.sql import inline_records, column_map, double, aliased_columns


@dataclass(frozen=True)
class Formula:
    """A model's target and predictors in SQL. A factor is one or more comma-separated expressions.

    ``default`` is the prediction when there is no training data.
    """

    target: str
    factors: Sequence[str]
    trend: str = "0D"
    default: float = 0.0

    def levels(self) -> dict[str, str]:
        """Return a join key expression for each factor, hashed so that null is a valid level."""
        return {
            f"_level_{n}": f"xxhash64({factor})"
            for n, factor in enumerate(self.factors)
        }


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted :class:`Formula`, with one table of effects per factor."""

    formula: Formula
    intercept: float
    slope: float
    effects: Sequence[DataFrame]

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``. Unseen levels have zero effect."""
        levels = self.formula.levels()
        linear_expr = (
            f"{double(self.intercept)} + {double(self.slope)} * ({self.formula.trend})"
        )
        df = df.withColumns(column_map(**{output_col: linear_expr}, **levels))
        for level, effect in zip(levels, self.effects):
            df = (
                df.join(effect, level, "left")
                .withColumns(
                    column_map(**{output_col: f"{output_col} + coalesce(_effect, 0)"})
                )
                .drop(level, "_effect")
            )
        return df


def fit_models(
    df: DataFrame, formulas: Sequence[Formula], prior_rows: float = 5.0
) -> list[AdditiveModel]:
    """Fit all formulas in one pass, each on the rows where its target and trend are not missing.

    Args:
        prior_rows: Shrinkage strength: the row count at which a level's effect is halved.
    """
    default_levels = {level: "0L" for formula in formulas for level in formula.levels()}
    observations = inline_records(
        {"formula": i, "x": formula.trend, "y": formula.target}
        | default_levels
        | formula.levels()
        for i, formula in enumerate(formulas)
    )
    cell_stats = checkpoint(
        df.selectExpr(observations)
        .dropna(subset=["x", "y"])
        .groupBy("formula", *default_levels)
        .agg(
            *aliased_columns(
                n="count(*)", x="sum(x)", y="sum(y)", xx="sum(x * x)", xy="sum(x * y)"
            )
        )
    )
    return [
        _fit_to_cells(cell_stats.filter(f"formula = {i}"), formula, prior_rows)
        for i, formula in enumerate(formulas)
    ]


def _fit_to_cells(
    cell_stats: DataFrame, formula: Formula, prior_rows: float
) -> AdditiveModel:
    """Fit a model from the sufficient statistics of each combination of factor levels."""
    intercept, slope = _fit_line(cell_stats, formula.default)
    residuals = cell_stats.withColumns(
        column_map(residual=f"y - n * {double(intercept)} - x * {double(slope)}")
    )
    shrunk_mean = aliased_columns(
        _effect=f"sum(residual) / (sum(n) + {double(prior_rows)})"
    )
    effects = []
    for level in formula.levels():
        effects.append(materialize_lookup(residuals.groupBy(level).agg(*shrunk_mean)))
        residuals = (
            residuals.join(effects[-1], level)
            .withColumns(column_map(residual="residual - n * _effect"))
            .drop("_effect")
        )
    return AdditiveModel(formula, intercept, slope, effects)


def _fit_line(cell_stats: DataFrame, default: float) -> tuple[float, float]:
    """Return the least-squares intercept and slope. The slope is zero if the trend is constant."""
    n, x, y, xx, xy = cell_stats.groupBy().sum("n", "x", "y", "xx", "xy").first()
    if not n:
        return default, 0.0
    centered_xx = xx - x * x / n
    slope = (xy - x * y / n) / centered_xx if centered_xx > 1e-9 * xx else 0.0
    return (y - slope * x) / n, slope
