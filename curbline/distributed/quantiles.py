"""Exact quantiles and moments from histograms.

Rows are first counted per distinct value. This allows map-side aggregation and produces a table
whose size depends on value cardinality rather than row count. Unlike Spark's ``percentile``, it
never requires one task to hold all of a group's values.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from curbline.distributed.running import log_bucket, running_totals
from curbline.functions.sql import column_map, double, aliased_columns, string_array

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def histogram(rows: DataFrame, keys: Sequence[str], value_expr: str) -> DataFrame:
    """Return the row count ``n`` for each group and non-null ``value``."""
    non_null = rows.filter(f"({value_expr}) IS NOT NULL")
    return non_null.groupBy(*keys, *aliased_columns(value=value_expr)).agg(
        *aliased_columns(n="count(*)")
    )


def histograms(
    rows: DataFrame, keys: Sequence[str], values: Mapping[str, str], label: str
) -> DataFrame:
    """Build histograms of several named expressions in one pass, with names in column ``label``."""
    value_exprs = ", ".join(f"double({value})" for value in values.values())
    unpivoted = rows.selectExpr(
        *keys, f"posexplode(array({value_exprs})) AS (position, number)"
    )
    return histogram(unpivoted, [*keys, "position"], "number").selectExpr(
        *keys, f"{string_array(values)}[position] AS {label}", "value", "n"
    )


def add_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], weights: Sequence[str] = ("n",)
) -> DataFrame:
    """Add ``running_<weight>`` and ``total_<weight>`` to a histogram for each weight column."""
    return running_totals(counts, keys, ["value"], log_bucket("value"), weights)


def interpolated_quantile(share: float) -> str:
    """Build a SQL aggregate for the interpolated value at zero-based position ``share * (n - 1)``.

    Apply it to the output of :func:`add_cumulative_counts`.
    """
    position = f"{double(share)} * (total_n - 1)"
    lower = f"double(min(if(running_n > floor({position}), value, NULL)))"
    upper = f"double(min(if(running_n > ceil({position}), value, NULL)))"
    return f"({lower} + ({upper} - {lower}) * max({position} % 1))"


def observed_quantile(share: float) -> str:
    """Build a SQL aggregate for the smallest value whose cumulative fraction is at least ``share``.

    Apply it to the output of :func:`add_cumulative_counts`.
    """
    return f"min(if(running_n >= {double(share)} * total_n, value, NULL))"


def quantiles(
    counts: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Compute ``n_values`` and the named, linearly interpolated quantiles per histogram group."""
    columns = {name: interpolated_quantile(p) for name, p in probabilities.items()}
    return (
        add_cumulative_counts(counts, keys)
        .groupBy(*keys)
        .agg(*aliased_columns(n_values="sum(n)", **columns))
    )


def describe(
    counts: DataFrame, keys: Sequence[str], interpolate: bool = True
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and quartiles per histogram group."""
    quantile_fn = interpolated_quantile if interpolate else observed_quantile
    weighted = counts.withColumns(column_map(mass="n * double(value)"))
    sum_sq_dev = "sum(n * pow(value - total_mass / total_n, 2))"
    statistics = aliased_columns(
        n_values="sum(n)",
        mean="greatest(min(value), least(max(value), max(total_mass / total_n)))",
        stddev=f"sqrt(try_divide(if(min(value) = max(value), 0, {sum_sq_dev}), sum(n) - 1))",
        min_value="min(value)",
        **{name: quantile_fn(p) for name, p in QUARTILES.items()},
        max_value="max(value)",
    )
    return (
        add_cumulative_counts(weighted, keys, ["n", "mass"])
        .groupBy(*keys)
        .agg(*statistics)
    )
