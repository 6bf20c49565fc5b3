"""Iterative sigma clipping for large groups.

Clipping only removes tails, so a group's remaining values form a contiguous range. Spark aggregates
that range into narrow bins, and one task per group clips the bins until it converges or a threshold
falls inside a bin. That case is deferred to the next pass over the exact values. The result is
exact and takes one or two passes, rather than one per iteration.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame

from curbline.distributed.kernels import sigma_clip_bins
from curbline.distributed.lookups import materialize_lookup
from curbline.distributed.running import log_bucket
from curbline.distributed.scratch import checkpoint
from curbline.functions.sql import column_map, aliased_columns

_BINS_PER_LOG_UNIT = 65_536
_STATE_SCHEMA = "n_kept bigint, mean double, stddev double, low double, high double, settled boolean"


def sigma_clip(
    counts: DataFrame,
    key: str,
    n_sigma: float = 3,
    resolution: int = _BINS_PER_LOG_UNIT,
) -> DataFrame:
    """Clip values over ``n_sigma`` population standard deviations from the mean until convergence.

    Args:
        counts: A histogram of finite values per non-null ``key``.
        resolution: Number of bins per natural-log unit. Affects performance only.

    Returns:
        One row per key with the input count ``n_values``, plus ``n_kept``, ``mean``, ``stddev``,
        ``low`` and ``high`` for the retained values.
    """
    if n_sigma < 1:
        raise ValueError("fewer than one deviation could clip every value")
    counts = remaining = checkpoint(counts)
    schema = f"{key} {counts.schema[key].dataType.simpleString()}, {_STATE_SCHEMA}"

    def clip_group(bins: pa.Table) -> pa.Table:
        arrays = (
            bins[name].to_numpy() for name in ("n", "mean", "squares", "low", "high")
        )
        return pa.Table.from_pylist([sigma_clip_bins(*arrays, n_sigma)]).add_column(
            0, key, bins[key][:1]
        )

    passes = []
    while True:
        bins = _aggregate_bins(remaining, key, resolution)
        passes.append(checkpoint(bins.groupBy(key).applyInArrow(clip_group, schema)))
        unconverged = passes[-1].filter("NOT settled").select(key, "low", "high")
        if unconverged.isEmpty():
            break
        remaining = counts.join(materialize_lookup(unconverged), key).filter(
            "value BETWEEN low AND high"
        )

    results = reduce(DataFrame.unionByName, passes).filter("settled").drop("settled")
    return (
        counts.groupBy(key).agg(*aliased_columns(n_values="sum(n)")).join(results, key)
    )


def _aggregate_bins(counts: DataFrame, key: str, resolution: int) -> DataFrame:
    """Compute the count, mean, sum of squared deviations, min and max of each bin.

    Sums are relative to the bin centre to avoid catastrophic cancellation when they are combined.
    """
    bin_centre = f"signum(cell) * expm1(abs(cell) / {resolution:d})"
    return (
        counts.selectExpr(key, "n", "double(value) AS value")
        .withColumns(column_map(cell=log_bucket("value", resolution)))
        .withColumns(column_map(offset=f"value - {bin_centre}"))
        .groupBy(key, "cell")
        .agg(
            *aliased_columns(
                n="sum(n)",
                shift="sum(n * offset) / sum(n)",
                squares="sum(n * offset * offset)",
                low="min(value)",
                high="max(value)",
            )
        )
        .withColumns(
            column_map(
                mean=f"if(low = high, low, {bin_centre} + shift)",
                squares="if(low = high, 0, greatest(squares - n * shift * shift, 0))",
            )
        )
    )
