"""Array serialization round trips, lazy decoding, and block lookups."""

from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from curbline.llm import blocks, counting, parcels


@pytest.mark.parametrize(
    "kind", [bool, np.uint8, np.int16, np.int32, np.int64, np.float64]
)
def test_pack_unpack_round_trip(kind):
    for data in ([], [0], [7], [0] * 9, range(1, 1000), range(-500, 500)):
        values = np.array(data).astype(kind)[::-1]
        restored = blocks.unpack(blocks.pack(values))
        np.testing.assert_array_equal(restored, values, strict=True)
        assert restored.flags.writeable


def test_arrays_are_unpacked_lazily(monkeypatch):
    monkeypatch.setattr(blocks, "unpack", Mock(wraps=blocks.unpack))
    (block,) = blocks.unpack_blocks(
        pa.table({name: [blocks.pack(np.arange(3))] for name in "abc"})
    )
    block["b"][0] = 9
    assert block["b"].tolist() == [9, 1, 2] and [*block] == ["a", "b", "c"]
    assert blocks.unpack.call_count == 1


@pytest.mark.parametrize("bits", [1, 20, 52, 63])
def test_unique_with_inverse_matches_numpy_for_any_key_width(bits):
    rng = np.random.default_rng(bits)
    bounds = [-(2**bits), 2**bits - 1]
    pool = np.append(rng.integers(*bounds, 500), bounds * 50)
    for n_keys in (0, 1, 2, 4095, 4096):
        keys = rng.choice(pool, n_keys)
        expected = np.unique(keys, return_inverse=True)
        np.testing.assert_equal(counting.unique_with_inverse(keys), expected)


def test_runs_with_mixed_bit_widths_decode_together():
    rng = np.random.default_rng(0)
    sizes = np.array([1, 7, 2])
    arrays = [np.sort(rng.integers(0, 2**bits, 10)) for bits in (0, 8, 9, 33, 63)]
    arrays.append(
        np.array([5, -(2**63), *range(-2, 3), 2**63 - 1, -(2**63), 2**63 - 1])
    )
    for subset in (arrays, *([values] for values in arrays)):
        encoded = pa.chunked_array(
            [parcels.delta_encode_runs(v, sizes)[1:] for v in subset]
        )
        decoded = parcels.delta_decode_runs(encoded, np.tile(sizes[1:], len(subset)))
        assert decoded.tolist() == [value for values in subset for value in values[1:]]

    values = np.array([0, -0.0, np.nan, -np.inf, 5e-324, *rng.normal(size=5)])
    encoded = pa.chunked_array([parcels.encode_runs(values, sizes)])
    assert parcels.decode_runs(encoded, sizes, np.float64).tobytes() == values.tobytes()


@pytest.mark.parametrize("n_common", [0, 1, 400])
def test_lookup_is_exact_and_avoids_per_bucket_compression(
    spark, monkeypatch, n_common
):
    pack_calls = spark.sparkContext.accumulator(0)
    pack = blocks.pack
    monkeypatch.setattr(
        blocks, "pack", lambda values: pack_calls.add(1) or pack(values)
    )
    rng = np.random.default_rng(n_common)
    bounds = [-(2**63), 2**63 - 1]
    pool = np.r_[bounds, rng.permutation(np.r_[-300:300, rng.integers(*bounds, 600)])]
    lookup = {
        "key": pool[:800],
        "n": rng.integers(-9, 10**6, 800),
        "x": rng.normal(size=800),
    }
    query_keys = [rng.choice(pool, 3000), pool[:2], pool[-5:], pool[:0]]
    packed = [*map(pack, query_keys)]
    table = pa.table(
        {"block": range(len(query_keys)), "keys": packed, "n": packed, "x": packed}
    )

    result_df = blocks.look_up(
        spark.createDataFrame(table),
        spark.createDataFrame(pa.table(lookup)),
        lambda block: block["keys"],
        lambda _, values: values,
        n_keys=4000,
        common={name: values[:n_common] for name, values in lookup.items()},
    )
    for keys, block in zip(
        query_keys,
        blocks.unpack_blocks(result_df.toArrow().sort_by("block")),
        strict=True,
    ):
        for name in "nx":
            expected = dict(zip(lookup["key"], lookup[name]))
            assert block[name].tolist() == [expected.get(key, 0) for key in keys]
    assert pack_calls.value == 2 * len(query_keys)
