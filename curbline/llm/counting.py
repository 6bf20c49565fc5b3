"""Exact distributed counts of integer keys, such as word or n-gram ids, extracted from rows."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from curbline.functions.sql import aliased_columns
from curbline.llm.parcels import (
    delta_decode_runs,
    decode_runs,
    delta_encode_runs,
    encode_runs,
)
from curbline.llm.texts import fibonacci_hash

KeyExtractor = Callable[[pa.RecordBatch], Iterable[np.ndarray]]

_KEYS_PER_FLUSH = 4_000_000
_KEYS_PER_BUCKET = 1_000_000
_ROWS_PER_BATCH = 100_000


def count_keys(df: DataFrame, key_fn: KeyExtractor) -> DataFrame:
    """Return each ``key`` with its count ``n``, pre-aggregating per task to avoid key skew."""

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in _iter_partial_counts(batches, key_fn):
            yield from pa.table({"key": keys, "n": counts}).to_batches(_ROWS_PER_BATCH)

    return (
        df.mapInArrow(pre_aggregate, "key bigint, n bigint")
        .groupBy("key")
        .agg(*aliased_columns(n="sum(n)"))
    )


def frequent_keys(
    df: DataFrame, key_fn: KeyExtractor, n_keys: int, min_count: int
) -> DataFrame:
    """Like :func:`count_keys`, but return only keys that occur at least ``min_count`` times.

    Intended for data where most keys are rare. Pre-aggregation does not reduce rare keys, and one
    row per key would be larger than the source text. Tasks instead shuffle one row per hash bucket,
    with the keys and counts packed into binary columns.

    Args:
        n_keys: Upper bound on the number of extracted keys, including duplicates. Determines the
            bucket count, so that bucket size does not grow with the data.
    """
    n_buckets = bucket_count(df, n_keys)

    def encode_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in _iter_partial_counts(batches, key_fn):
            order, buckets, sizes = group_by_bucket(
                remainder(fibonacci_hash(keys), n_buckets)
            )
            yield pa.record_batch(
                {
                    "bucket": buckets,
                    "size": sizes,
                    "keys": delta_encode_runs(keys[order], sizes),
                    "counts": encode_runs(counts[order], sizes),
                }
            )

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        sizes = bucket["size"].to_numpy()
        keys = delta_decode_runs(bucket["keys"], sizes)
        order = _fast_argsort(keys)
        starts = np.flatnonzero(run_start_mask(keys := keys[order]))
        running_totals = decode_runs(bucket["counts"], sizes)[order].cumsum()
        counts = np.diff(
            running_totals[starts[1:] - 1], prepend=0, append=running_totals[-1]
        )
        frequent_idx = np.flatnonzero(counts >= min_count)
        return pa.table({"key": keys[starts[frequent_idx]], "n": counts[frequent_idx]})

    bucketed_df = df.mapInArrow(
        encode_buckets, "bucket bigint, size bigint, keys binary, counts binary"
    )
    return bucketed_df.groupBy("bucket").applyInArrow(
        aggregate_bucket, "key bigint, n bigint"
    )


def bucket_count(df: DataFrame, n_keys: int) -> int:
    """Return a bucket count large enough to bound bucket size and use all shuffle partitions."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(math.ceil(n_keys / _KEYS_PER_BUCKET), 2 * n_partitions)


def group_by_bucket(
    bucket_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stable sort order by bucket, the non-empty bucket ids and their sizes."""
    sizes = np.bincount(bucket_ids)
    order = np.argsort(bucket_ids.astype(np.min_scalar_type(len(sizes))), kind="stable")
    return order, np.flatnonzero(sizes), sizes[sizes > 0]


def remainder(values: np.ndarray, divisor: int) -> np.ndarray:
    """Compute ``values % divisor`` using floor division, which is several times faster in NumPy."""
    multiples = values // divisor
    multiples *= divisor
    return np.subtract(values, multiples, out=multiples)


def run_start_mask(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal keys."""
    return np.append(np.ones(len(keys[:1]), bool), keys[1:] != keys[:-1])


def find_sorted(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in a sorted lookup table, or -1 if it is missing."""
    if not len(table):
        return np.full(len(keys), -1)
    indices = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[indices] == keys, indices, -1)


def unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique 64-bit keys and the indices that reconstruct the input."""
    order = _fast_argsort(keys)
    is_first, inverse = run_start_mask(keys := keys[order]), np.empty_like(order)
    inverse[order] = is_first.cumsum() - 1
    return keys.compress(is_first), inverse


def _fast_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute ``argsort`` with a much faster value sort, packing each key above its index bits.

    Keys too wide to leave room for the index are sorted by their low bits, then by their high bits.
    """
    index_bits = max(len(keys).bit_length(), 1)
    offsets = (keys - keys.min(initial=0)).view(np.uint64)
    order = offsets << index_bits
    order |= np.arange(len(keys), dtype=np.uint64)
    order.sort()
    order &= 2**index_bits - 1
    order = order.view(np.int64)
    offsets >>= 64 - index_bits
    if (max_high := offsets.max(initial=0)) >= 2**16:
        return order[_fast_argsort(offsets[order])]
    high_bits = offsets.astype(np.min_scalar_type(max_high))
    return order[np.argsort(high_bits[order], kind="stable")] if max_high else order


def _iter_partial_counts(
    batches: Iterator[pa.RecordBatch], key_fn: KeyExtractor
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a partition's distinct keys and partial counts, flushing every few million keys."""
    pending, n_pending = [], 0
    for batch in batches:
        for keys in key_fn(batch):
            pending.append(keys)
            n_pending += len(keys)
            if n_pending >= _KEYS_PER_FLUSH:
                n_pending = 0
                yield _flush_counts(pending)
    if n_pending:
        yield _flush_counts(pending)


def _flush_counts(pending: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate(pending)
    pending.clear()
    return np.unique(keys, return_counts=True)
