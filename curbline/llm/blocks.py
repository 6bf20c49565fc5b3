"""Blocks of packed arrays, and distributed lookups against a table too large to broadcast.

A block is a row with a unique ID, ``block``, whose binary columns are packed arrays. Each block
deduplicates its lookup keys, so frequent keys do not cause skew, and batches them into one request
row per hash bucket, since one row per key would be larger than the source text.
"""

import struct
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from curbline.distributed.scratch import Relay
from curbline.functions.sql import column_map
from curbline.llm.counting import (
    bucket_count,
    group_by_bucket,
    unique_with_inverse,
    remainder,
    run_start_mask,
)
from curbline.llm.parcels import (
    delta_decode_runs,
    decode_runs,
    delta_encode_runs,
    encode_runs,
)

Arrays = Mapping[str, np.ndarray]

_HEADER_FORMAT = "<3sQQ"
# A key's bucket is the key modulo the bucket count, offset by its quotient modulo this prime. This
# spreads evenly spaced keys over all buckets, and within a bucket the quotient identifies the key.
_PRIME = 1_000_003
_SLOTS_PER_KEY = 8


class _Block(Arrays):
    def __init__(self, packed: Mapping[str, pa.Scalar]) -> None:
        self._packed, self._arrays = packed, {}

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self._arrays:
            self._arrays[name] = unpack(self._packed[name].as_py())
        return self._arrays[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._packed)

    def __len__(self) -> int:
        return len(self._packed)


class _HashIndex:
    """A single-probe hash index. When keys collide on a slot, only the first can be found."""

    def __init__(self, keys: np.ndarray) -> None:
        self._keys = keys
        self._bits = (_SLOTS_PER_KEY * len(keys)).bit_length()
        # Built lazily in the tasks, as the slot table is larger than the serialized keys.
        self._places = None

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return an index for each key, and the positions of misses, whose indices are invalid."""
        if not len(self._keys):
            return np.zeros(len(keys), np.int64), np.arange(len(keys))
        if self._places is None:
            self._places = self._filled()
        indices = self._places.take(self._slot_of(keys)).astype(np.int64)
        return indices, np.flatnonzero(self._keys.take(indices) != keys)

    def _filled(self) -> np.ndarray:
        slots = np.full(2**self._bits, len(self._keys) - 1, np.int32)
        np.minimum.at(
            slots, self._slot_of(self._keys), np.arange(len(self._keys), dtype=np.int32)
        )
        return slots

    def _slot_of(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        hashes >>= 64 - self._bits
        return hashes.view(np.int64)


def pack(values: np.ndarray) -> bytes:
    """Compress an array as a nonzero bitmap followed by the byte-shuffled nonzero values."""
    nonzero_mask = values != 0
    planes = values.compress(nonzero_mask).view(np.uint8).reshape(-1, values.itemsize).T
    # Make it contiguous first: ``tobytes`` would copy a transposed array one byte at a time.
    body = np.packbits(nonzero_mask).tobytes() + np.ascontiguousarray(planes).tobytes()
    header = struct.pack(
        _HEADER_FORMAT, values.dtype.str.encode(), len(values), len(body)
    )
    return header + pa.compress(body, "zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    """Decompress an array serialized by :func:`pack`."""
    dtype, length, size = struct.unpack_from(_HEADER_FORMAT, packed)
    body = np.frombuffer(
        pa.decompress(packed[struct.calcsize(_HEADER_FORMAT) :], size, "zstd"), np.uint8
    )
    values = np.zeros(length, dtype.decode())
    bitmap_size = (length + 7) // 8
    planes = body[bitmap_size:].reshape(values.itemsize, -1)
    nonzero_values = np.empty(planes.shape[::-1], np.uint8)
    for byte_index, plane in enumerate(planes):
        nonzero_values[:, byte_index] = plane
    nonzero_values = nonzero_values.reshape(-1).view(values.dtype)
    if len(nonzero_values) == length:
        return nonzero_values
    values[
        np.flatnonzero(np.unpackbits(body[:bitmap_size], count=length).view(bool))
    ] = nonzero_values
    return values


def unpack_blocks(blocks: pa.RecordBatch | pa.Table) -> Iterator[Arrays]:
    """Yield each block's arrays, keyed by column name and unpacked lazily on first access."""
    names = [
        field.name
        for field in blocks.schema
        if field.type in (pa.binary(), pa.large_binary())
    ]
    for row in range(len(blocks)):
        yield _Block({name: blocks[name][row] for name in names})


def distinct(keys: np.ndarray) -> np.ndarray:
    """Return the keys sorted and deduplicated."""
    keys = np.sort(keys)
    return keys.compress(run_start_mask(keys))


def store_blocks(rows: DataFrame, relay: Relay) -> DataFrame:
    """Assign each row a unique block ID and spill the result so that the IDs stay stable."""
    return relay.spill(
        rows.withColumns(column_map(block="monotonically_increasing_id()"))
    )


def look_up(
    blocks: DataFrame,
    table: DataFrame,
    keys_of: Callable[[Arrays], np.ndarray],
    update: Callable[[Arrays, Arrays], Arrays],
    n_keys: int,
    common: Arrays | None = None,
) -> DataFrame:
    """Look up each block's keys in a numeric table and update the block with the results.

    Args:
        table: The lookup table, unique on ``key``. Its value columns are bigint or double.
        update: Takes a block and the table's value columns, with one value for each of the block's
            keys (zero for unmatched keys). Returns the arrays to replace.
        n_keys: The approximate total number of keys across all blocks and the table.
        common: A subset of the table's rows, most frequent first, sent to the tasks as a cache.
    """
    n_buckets = bucket_count(blocks, n_keys)
    numpy_types = {"bigint": np.int64, "double": np.float64}
    value_dtypes = {
        name: numpy_types[dtype] for name, dtype in table.dtypes if name != "key"
    }
    common = common or dict.fromkeys(table.columns, np.empty(0, np.int64))
    cache_index = _HashIndex(common["key"])

    def assign_buckets(keys: np.ndarray) -> np.ndarray:
        quotients = keys // n_buckets
        return remainder(
            keys - quotients * n_buckets + remainder(quotients, _PRIME), n_buckets
        )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, block in zip(
                batch["block"].to_pylist(), unpack_blocks(batch)
            ):
                _, cache_misses = cache_index.find(keys := keys_of(block))
                if not len(keys := distinct(keys[cache_misses])):
                    continue
                order, buckets, sizes = group_by_bucket(assign_buckets(keys))
                yield pa.record_batch(
                    {
                        "block": np.full(len(buckets), block_id),
                        "bucket": buckets,
                        "size": sizes,
                        "quotients": delta_encode_runs(keys[order] // n_buckets, sizes),
                    }
                )

    def build_responses(requests: pa.Table, lookup: pa.Table) -> pa.Table:
        sizes = requests["size"].to_numpy()
        lookup_quotients = pa.array(lookup["key"].to_numpy() // n_buckets)
        indices = pc.index_in(
            delta_decode_runs(requests["quotients"], sizes), lookup_quotients
        )
        hits, indices = (
            np.flatnonzero(indices.is_valid()),
            indices.drop_null().to_numpy(),
        )
        n_hits = np.diff(np.searchsorted(hits, sizes.cumsum()), prepend=0)
        hits -= np.repeat(sizes.cumsum() - sizes, n_hits)
        matched, n_hits = (
            requests.select(["block", "bucket"]).filter(n_hits > 0),
            n_hits[n_hits > 0],
        )
        return pa.table(
            {
                "asker": matched["block"],
                "bucket": matched["bucket"],
                "n_hits": n_hits,
                "hits": delta_encode_runs(hits, n_hits),
                **{
                    name: encode_runs(lookup[name].to_numpy().take(indices), n_hits)
                    for name in value_dtypes
                },
            }
        )

    def apply_responses(block: pa.Table, responses: pa.Table) -> pa.Table:
        (arrays,) = unpack_blocks(block)
        indices, cache_misses = cache_index.find(keys := keys_of(arrays))
        keys, inverse = unique_with_inverse(keys[cache_misses])
        order, buckets, sizes = group_by_bucket(assign_buckets(keys))
        starts = (sizes.cumsum() - sizes)[
            np.searchsorted(buckets, responses["bucket"].to_numpy())
        ]
        n_hits = responses["n_hits"].to_numpy()
        hits = order[
            delta_decode_runs(responses["hits"], n_hits) + np.repeat(starts, n_hits)
        ]
        # Value layout: cached rows, then responses, then a trailing zero for unmatched keys.
        response_indices = np.full(len(keys), -1)
        response_indices[hits] = len(common["key"]) + np.arange(len(hits))
        indices[cache_misses] = response_indices[inverse]
        lookup_values = {
            name: np.r_[
                common[name], decode_runs(responses[name], n_hits, dtype), 0
            ].take(indices)
            for name, dtype in value_dtypes.items()
        }
        for name, values in update(arrays, lookup_values).items():
            block = block.set_column(
                block.column_names.index(name), name, [[pack(values)]]
            )
        return block

    requests_df = blocks.mapInArrow(
        build_requests, "block bigint, bucket bigint, size bigint, quotients binary"
    )
    quotient = f"key DIV {n_buckets} - int(key % {n_buckets} < 0)"
    bucket = f"(pmod(key, {n_buckets}) + pmod({quotient}, {_PRIME})) % {n_buckets}"
    lookup_df = table.withColumns(column_map(bucket=bucket))
    encoded_fields = ", ".join(f"{name} binary" for name in ("hits", *value_dtypes))
    response_schema = f"asker bigint, bucket bigint, n_hits bigint, {encoded_fields}"
    responses_df = (
        requests_df.groupBy("bucket")
        .cogroup(lookup_df.groupBy("bucket"))
        .applyInArrow(build_responses, response_schema)
    )
    cogrouped = blocks.groupBy("block").cogroup(responses_df.groupBy("asker"))
    return cogrouped.applyInArrow(apply_responses, blocks.schema)
