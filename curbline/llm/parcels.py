"""Encode runs of 64-bit numbers as compact binary values for Spark shuffles.

More tasks and buckets mean more, smaller runs. Encoding and decoding are therefore vectorised over
all runs in an array, which avoids a Python call per run.
"""

import numpy as np
import pyarrow as pa

_LOW_BYTE_MASKS = np.array([256**width - 1 for width in range(9)], np.uint64)


def encode_runs(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Encode runs of the given sizes as binary, dropping high bytes that are zero in all values."""
    bits = values.view(np.uint64)
    width = (int(bits.max(initial=1)).bit_length() + 7) // 8
    low_bytes = np.ndarray(
        len(bits), f"V{width}", np.ascontiguousarray(bits, "<u8"), strides=8
    )
    offsets = pa.array(np.append(0, sizes.cumsum()) * width, pa.int32())
    buffers = [
        None,
        offsets.buffers()[1],
        pa.py_buffer(low_bytes.copy().view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def decode_runs(
    encoded: pa.ChunkedArray, sizes: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Decode and concatenate runs from one or more :func:`encode_runs` calls."""
    if not sizes.any():
        return np.empty(0, dtype)
    _, offsets, data = pa.concat_arrays(
        encoded.cast(pa.large_binary()).chunks
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(sizes) + 1)
    widths = np.diff(offsets) // np.maximum(sizes, 1)
    data = np.pad(np.frombuffer(data, np.uint8, offsets[-1]), (0, 8))
    # View an 8-byte window at every byte offset, then mask out bytes that belong to later values.
    windows = np.ndarray(offsets[-1], "<u8", data, strides=1)
    if widths.min() == widths.max():
        return (windows[:: widths[0]] & _LOW_BYTE_MASKS[widths[0]]).view(dtype)
    widths = np.repeat(widths, sizes)
    return (windows[widths.cumsum() - widths] & _LOW_BYTE_MASKS[widths]).view(dtype)


def delta_encode_runs(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Delta-encode runs, which is more compact for ascending values. Runs must be non-empty."""
    deltas = np.empty_like(values)
    starts = sizes.cumsum() - sizes
    np.subtract(values[1:], values[:-1], out=deltas[1:])
    deltas[starts] = values[starts]
    return encode_runs(deltas, sizes)


def delta_decode_runs(encoded: pa.ChunkedArray, sizes: np.ndarray) -> np.ndarray:
    """Decode and concatenate runs from one or more :func:`delta_encode_runs` calls."""
    deltas = decode_runs(encoded, sizes)
    starts = sizes.cumsum() - sizes
    deltas[starts[1:]] -= np.add.reduceat(deltas, starts)[:-1]
    return deltas.cumsum(out=deltas)
