"""Running totals and ranks within groups that are too large for one task.

A plain window sorts a whole group in one task. Here each group is split into bands (contiguous
ranges of its sort order). Bands are summed in parallel, and their subtotals give each its offset.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from curbline.distributed.scratch import checkpoint
from curbline.functions.sql import column_map, aliased_columns


def log_bucket(value: str, buckets_per_log_unit: int = 16) -> str:
    """Map any number to an order-preserving log-scale bucket, about 6% wide by default."""
    log_magnitude = f"least(log1p(abs(double({value}))), 1000)"
    return f"int(rint(if({value} < 0, -{buckets_per_log_unit:d}, {buckets_per_log_unit:d}) * {log_magnitude}))"


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    band: str,
    weights: Sequence[str],
) -> DataFrame:
    """For each weight ``w``, add ``running_w`` (cumulative sum) and ``total_w`` (group total).

    Args:
        df: Read twice, so prefer an aggregate, whose shuffle Spark reuses, or a checkpoint.
        keys: The grouping columns. Null is treated as a regular key value.
        order: The columns to sort each group by, ascending. There must be no ties.
        band: A bucketing expression that is non-decreasing in that sort order.
        weights: The columns to sum.
    """
    banded_df = df.withColumns(column_map(_band=band))
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    band_offsets_df = (
        banded_df.groupBy(*keys, "_band")
        .agg(*aliased_columns(**{w: f"sum({w})" for w in weights}))
        .selectExpr(
            *keys,
            "_band",
            "true AS _opening",
            *(
                f"sum({w}) OVER ({partition_clause} ORDER BY _band) - {w} AS {w}"
                for w in weights
            ),
            *(f"sum({w}) OVER ({partition_clause}) AS total_{w}" for w in weights),
        )
    )
    running_window = (
        f"PARTITION BY {', '.join([*keys, '_band'])} "
        f"ORDER BY _opening NULLS LAST, {', '.join(order)} ROWS UNBOUNDED PRECEDING"
    )
    totals = {f"running_{w}": f"sum({w}) OVER ({running_window})" for w in weights}
    totals |= {
        f"total_{w}": f"first(total_{w}) OVER ({running_window})" for w in weights
    }
    return (
        banded_df.unionByName(band_offsets_df, allowMissingColumns=True)
        .withColumns(column_map(**totals))
        .filter("_opening IS NULL")
        .drop("_band", "_opening")
    )


def rank_within_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], rank_col: str
) -> DataFrame:
    """Number each group's rows from 1 in ascending ``order``, which must have no ties.

    Range partitions serve as the bands, so they stay balanced even when the values are skewed.
    """
    banded_df = checkpoint(
        df.repartitionByRange(*keys, *order).withColumns(
            column_map(_range="spark_partition_id()", _one="1L")
        )
    )
    return (
        running_totals(banded_df, keys, order, "_range", ["_one"])
        .withColumnRenamed("running__one", rank_col)
        .select(*df.columns, rank_col)
    )
