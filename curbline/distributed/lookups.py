"""Join large tables to lookup tables, broadcasting a lookup only if it passes a size check."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from curbline.distributed.scratch import checkpoint, measured_checkpoint

MAX_BROADCAST_BYTES = 16 * 1024 * 1024
MAX_BROADCAST_VALUES = 4_000_000

_HOT_KEY_PARTITION_FRACTION = 0.25
_HOT_KEY_SAMPLE_FRACTION = 0.001


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table if its files are small. Does not trigger a job.

    A larger table gets no hint, so the join is shuffled and adaptive execution splits hot keys.
    """
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return broadcast(df) if int(str(size_bytes)) <= MAX_BROADCAST_BYTES else df


def apply_join_hint(df: DataFrame, n_rows: int) -> DataFrame:
    """Hint a broadcast join if rows times columns is within the limit, otherwise a sort-merge join.

    Without the merge hint, Spark would decide by file size, which ignores compression.
    """
    can_broadcast = n_rows * len(df.columns) <= MAX_BROADCAST_VALUES
    return df.hint("broadcast" if can_broadcast else "merge")


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame of scalar columns and add a broadcast hint if it is small enough.

    Otherwise, Spark only learns the size of an aggregate after it has started shuffling the large
    side of the join.
    """
    materialized = checkpoint(df)
    return (
        broadcast(materialized) if _fits_broadcast_limit(materialized) else materialized
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    values_per_row: int | None = None,
    row_counts: str | None = None,
) -> DataFrame:
    """Join potentially skewed rows to a derived lookup table that may grow with the input.

    The lookup is materialized and counted first. A small lookup is broadcast. A large one uses a
    shuffle join, with hot keys salted to spread their rows across partitions.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        values_per_row: Row width for a lookup with array columns. Defaults to its column count.
        row_counts: Lookup column holding each key's frequency in ``rows``. It is dropped before the
            join. If omitted, detecting hot keys takes an extra pass over ``rows``.
    """
    lookup, on = checkpoint(lookup), list(on)
    lookup_values = lookup.drop(row_counts) if row_counts else lookup
    if _fits_broadcast_limit(lookup_values, values_per_row):
        return rows.join(broadcast(lookup_values), on, how)
    if row_counts:
        key_counts = lookup.select(*on, col(row_counts).alias("count"))
    else:
        key_counts = (
            rows.select(*on)
            .sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
            .groupBy(*on)
            .count()
        )
    return _salted_join(rows, lookup_values, on, how, key_counts)


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> Column:
    """Build an equi-join condition that treats nulls as equal."""
    return reduce(
        operator.and_, (left[name].eqNullSafe(right[name]) for name in columns)
    )


def _fits_broadcast_limit(df: DataFrame, values_per_row: int | None = None) -> bool:
    return df.count() * (values_per_row or len(df.columns)) <= MAX_BROADCAST_VALUES


def _salted_join(
    rows: DataFrame, lookup: DataFrame, on: list[str], how: str, key_counts: DataFrame
) -> DataFrame:
    """Join with hot keys salted, replicating their lookup rows once per salt.

    A key is hot if it exceeds a quarter of an average partition, so there are at most four per
    partition. The key counts affect only partitioning, never the join result.
    """
    n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Equal keys of different types hash differently, so cast to make both sides agree on hot keys.
    key_hash = xxhash64(
        *(col(name).try_cast(dtype) for name, dtype in rows.select(*on).dtypes)
    )
    key_counts, metrics = measured_checkpoint(key_counts, n="nvl(sum(count), 0)")
    hot_keys = key_counts.filter(
        col("count") > _HOT_KEY_PARTITION_FRACTION * metrics["n"] / n_salts
    )
    is_hot = key_hash.isin([key for (key,) in hot_keys.select(key_hash).collect()])

    row_salt = when(is_hot, spark_partition_id() % n_salts).otherwise(0)
    lookup_salts = explode(sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0)))
    salted_lookup = lookup.withColumn("_salt", lookup_salts).hint("merge")
    return (
        rows.withColumn("_salt", row_salt)
        .join(salted_lookup, [*on, "_salt"], how)
        .drop("_salt")
    )
