"""Uniform random sampling with an exact sample size.

Each row gets a random score from 0 to 1 and the lowest scores are selected. Given the row count,
most other rows can be filtered out map-side, so little more than the sample itself is sorted
(X. Meng, "Scalable Simple Random Sampling and Stratified Sampling", ICML 2013).
"""

import math

from pyspark.sql import DataFrame

from curbline.distributed.lookups import materialize_lookup
from curbline.functions.sql import column_map, double, aliased_columns


def sample_at_most(
    df: DataFrame,
    size: int = 50_000,
    seed: int | None = None,
    key: str | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or return all rows if there are fewer.

    Given a unique ``key`` column, the sample depends only on the keys and the seed, and not on
    partitioning. Triggers a count unless ``n_rows`` is given.
    """
    n_rows = df.count() if n_rows is None else n_rows
    if n_rows <= size:
        return df
    return (
        df.withColumns(column_map(_draw=_draw(key, seed)))
        .filter(f"_draw < {double(_oversample_size(size) / n_rows)}")
        .orderBy("_draw")
        .limit(size)
        .drop("_draw")
    )


def sample_per_group(
    df: DataFrame,
    group_col: str,
    size: int,
    seed: int | None = None,
    key: str | None = None,
) -> DataFrame:
    """Like :func:`sample_at_most`, but stratified by ``group_col``, with null as its own group.

    Adds ``group_size`` and ``weight``, the number of input rows that each sampled row represents.
    """
    sizes_df = df.groupBy(*aliased_columns(_group=group_col)).agg(
        *aliased_columns(group_size="count(*)")
    )
    sizes_df = materialize_lookup(sizes_df)
    return (
        df.join(sizes_df, df[group_col].eqNullSafe(sizes_df["_group"]))
        .withColumns(column_map(_draw=_draw(key, seed)))
        .filter(f"_draw * group_size < {double(_oversample_size(size))}")
        .withColumns(
            column_map(_place="row_number() OVER (PARTITION BY _group ORDER BY _draw)")
        )
        .filter(f"_place <= {size:d}")
        .withColumns(column_map(weight=f"group_size / least(group_size, {size:d})"))
        .drop("_group", "_draw", "_place")
    )


def _draw(key: str | None, seed: int | None) -> str:
    if key is None:
        return "rand()" if seed is None else f"rand({seed:d})"
    return f"xxhash64({seed or 0:d}L, {key}) / {double(2**64)} + 0.5D"


def _oversample_size(size: int) -> float:
    """Return an expected row count for which P(count < ``size``) < exp(-50) (Chernoff bound)."""
    return size + 50 + math.sqrt(50**2 + 100 * size)
