"""Helpers for passing texts to Python UDFs in bounded chunks and splitting them into words.

Texts are passed as UTF-8 bytes. On bytes, ``lower`` changes only A-Z, and ``split`` and ``strip``
recognise only ASCII whitespace, so tokenization does not depend on the locale or Unicode version.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

CHUNK_BYTES = 1024**2

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_NORMALIZATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
).lower()


def to_utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return expr(f"binary(coalesce(string({column}), ''))")


def map_text_chunks(
    func: Callable[[list[bytes]], Sequence], result_type: str, texts: Column
) -> Column:
    """Apply ``func`` to chunks of texts in an Arrow UDF. It must return one value per text."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(values: pa.Array) -> pa.Array:
        results = (func(values[row_slice].to_pylist()) for row_slice in chunks(values))
        return pa.concat_arrays([pa.array(result, arrow_type) for result in results])

    return arrow_udf(process_batch, spark_type)(texts)


def map_texts(
    func: Callable[[bytes], object], result_type: str, texts: Column
) -> Column:
    """Apply ``func`` to each text. Use :func:`map_text_chunks` if it benefits from batching."""
    return map_text_chunks(
        lambda chunk: [func(text) for text in chunk], result_type, texts
    )


def chunks(values: pa.Array) -> Iterator[slice]:
    """Return consecutive row slices of at most ``CHUNK_BYTES`` each, excluding the first value."""
    end_offsets = np.cumsum(pc.binary_length(values).to_numpy(), dtype=np.int64)
    split_points = np.flatnonzero(np.diff(end_offsets // CHUNK_BYTES)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(values)])
    )


def wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Nest all columns in a ``doc`` struct to avoid name collisions with temporary columns."""
    return docs.select(struct("*").alias("doc"))


def alphanumeric_words(text: bytes) -> list[bytes]:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_NORMALIZATION_TABLE).split()


def word_hashes(words: Iterable[bytes]) -> np.ndarray:
    """Return a signed 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64).view(np.int64)


def fibonacci_hash(values: np.ndarray) -> np.ndarray:
    """Hash each 64-bit integer to 32 bits using golden-ratio multiplicative hashing."""
    multiplier = np.uint64(0x9E3779B97F4A7C15)
    mixed = values.view(np.uint64) * multiplier
    return ((mixed ^ mixed >> 32) * multiplier >> 32).view(np.int64)


def count_code_points(text: bytes) -> int:
    """Return the number of Unicode code points in a UTF-8 text."""
    return len(text.translate(None, _CONTINUATION_BYTES))
