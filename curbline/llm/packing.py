"""Pack documents into training sequences that each follow a target mixture of sources.

Each source is a queue of shuffled documents. Deficit round-robin merges the queues into one token
stream, which is split into sequences. A single schedule covers the whole corpus, so deficits carry
across sequences and partitions, and only the final sequence needs padding.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, when

from curbline.distributed.running import running_totals
from curbline.distributed.scratch import spill
from curbline.functions.sql import column_map, aliased_columns
from curbline.llm.round_robin import DeficitRoundRobin, find_overlapping_blocks
from curbline.llm.texts import chunks, to_utf8_bytes
from curbline.llm.tokenizing import TokenEncoder

SEQUENCE_LENGTH = 4096
PACKET_SIZE = 16
MAX_QUEUES = 256

_TOKENS_PER_BAND = 2**24
_MIN_BAND_BITS = 8
_SEGMENT_SCHEMA = (
    "doc_id bigint, source string, start bigint, length bigint, doc_tokens bigint,"
    " sequence_id bigint, offset bigint, ids binary"
)


def pack_documents(
    docs_df: DataFrame,
    encoder: TokenEncoder,
    mixture: Mapping[str, float] | None = None,
    window: int = SEQUENCE_LENGTH,
    packet: int = PACKET_SIZE,
    seed: int = 0,
    max_queues: int = MAX_QUEUES,
) -> DataFrame:
    """Split documents into segments and assign each a position in a ``window``-token sequence.

    Each segment has a ``doc_id`` and ``source``, a ``start`` and ``length`` within the document's
    ``doc_tokens``, a ``sequence_id`` and ``offset`` within that sequence, and token ``ids`` as
    little-endian unsigned 32-bit integers. Every token belongs to exactly one segment.

    A null or empty text has only the end token. A null source is treated like any other, null ids
    are passed through, and rows are not deduplicated. Tokens are materialised once and shuffled
    once, in bands that split a source of any size. Long texts span as many sequences as needed.
    Invalid UTF-8 in texts and source names becomes replacement characters. Other columns are
    ignored, and empty input produces no segments.

    Args:
        mixture: Target share of each sequence per source, until that source is exhausted. Unlisted
            sources split the remaining share in proportion to their size.
        packet: Scheduling granularity in tokens. Smaller packets follow the mixture more closely;
            larger ones split documents from rare sources less often.
        seed: Seed for shuffling documents within each source.
        max_queues: Above this many sources, the smallest unlisted ones share a single queue.
    """
    if not 1 <= packet <= window:
        raise ValueError(f"a packet must hold from 1 to {window} tokens, not {packet}")
    mixture = dict(mixture or {})
    if min(mixture.values(), default=1) <= 0 or sum(mixture.values()) > 1 + 1e-9:
        raise ValueError(
            "the shares of a mixture must be positive and add up to 1 at most"
        )

    encoded_df = docs_df.select(
        *aliased_columns(
            doc_id="bigint(doc_id)", source="make_valid_utf8(string(source))"
        ),
        encoder.encoded(docs_df.sparkSession, to_utf8_bytes()).alias("ids"),
    )
    derived_columns = column_map(
        n_tokens=f"length(ids) DIV {encoder.dtype.itemsize}",
        draw=f"xxhash64({seed:d}L, doc_id, ids)",
    )
    encoded_df = spill(encoded_df.withColumns(derived_columns))
    queue_id, lengths, weights = _queues(encoded_df, mixture, max_queues)
    band_bits = max((sum(lengths) // _TOKENS_PER_BAND).bit_length(), _MIN_BAND_BITS)
    queued_df = running_totals(
        encoded_df.withColumn("queue", queue_id),
        keys=["queue"],
        order=["draw", "doc_id", "source"],
        band=f"shiftright(draw, {64 - band_bits})",
        weights=["n_tokens"],
    )
    schedule = DeficitRoundRobin(lengths, weights, window, packet)
    dtype = encoder.dtype

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for rows in chunks(batch["ids"]):
                yield _split_into_segments(batch[rows], schedule, window, dtype)

    return queued_df.mapInArrow(split_batches, _SEGMENT_SCHEMA)


def assemble_sequences(
    segments_df: DataFrame, window: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, ``ids`` and segment ``offsets``.

    A short sequence is padded to ``window``, unless its length is a power of two.
    """
    pad_literal = f"X'{pad_id.to_bytes(4, 'little').hex()}'"
    sorted_segments = "sort_array(collect_list(struct(offset, ids)))"
    concatenated_ids = "aggregate(pieces.ids, X'', (head, ids) -> concat(head, ids))"
    byte_length = f"4 * if(bit_count(n_tokens) = 1, int(n_tokens), {window:d})"
    return (
        segments_df.groupBy("sequence_id")
        .agg(*aliased_columns(n_tokens="sum(length)", pieces=sorted_segments))
        .selectExpr(
            "sequence_id",
            "n_tokens",
            f"rpad({concatenated_ids}, {byte_length}, {pad_literal}) AS ids",
            "pieces.offset AS offsets",
        )
    )


def _queues(
    encoded_df: DataFrame, mixture: dict[str, float], max_queues: int
) -> tuple[Column, list[int], list[float]]:
    """Return a queue id column expression, and each queue's token count and weight."""
    sources_df = encoded_df.groupBy("source").agg(*aliased_columns(n="sum(n_tokens)"))
    in_mixture = coalesce(col("source").isin(list(mixture)), lit(False))
    top_sources = sources_df.orderBy(in_mixture.desc(), desc("n"), "source")
    top_sources = top_sources.limit(max(max_queues, len(mixture))).collect()
    n_pooled = (encoded_df.selectExpr("sum(n_tokens)").first()[0] or 0) - sum(
        n for _, n in top_sources
    )

    queue_specs = [(mixture.get(source), n) for source, n in top_sources] + [
        (None, n_pooled)
    ] * (n_pooled > 0)
    n_unlisted = sum(n for share, n in queue_specs if share is None)
    # Sources with no share left still need a weight so they run after the others are exhausted.
    remaining_share = max(1 - sum(share or 0 for share, _ in queue_specs), 1e-9)
    weights = [share or remaining_share * n / n_unlisted for share, n in queue_specs]

    queue_id = when(lit(False), 0)
    for i, (source, _) in enumerate(top_sources):
        queue_id = queue_id.when(col("source").eqNullSafe(source), i)
    return queue_id.otherwise(len(top_sources)), [n for _, n in queue_specs], weights


def _split_into_segments(
    docs: pa.RecordBatch, schedule: DeficitRoundRobin, window: int, dtype: np.dtype
) -> pa.RecordBatch:
    """Split queued documents at round-robin turn boundaries and sequence boundaries."""
    queue_id, size, end = (
        docs[n].to_numpy() for n in ("queue", "n_tokens", "running_n_tokens")
    )
    doc_idx, run_start, run_end = schedule.runs(queue_id, end - size, end)
    position = schedule.position(queue_id[doc_idx], run_start)
    run_idx, sequence_id = find_overlapping_blocks(
        position, position + run_end - run_start, window
    )
    doc_idx = doc_idx[run_idx]
    run_offset = position[run_idx] - sequence_id * window
    offset = np.maximum(run_offset, 0)
    length = np.minimum(run_offset + (run_end - run_start)[run_idx], window) - offset

    # Segments are in document order, so they are consecutive slices of the concatenated token ids.
    token_ids = np.frombuffer(b"".join(docs["ids"].to_pylist()), dtype).astype("<u4")
    byte_offsets = np.append(0, length.cumsum() * token_ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "source": docs["source"].take(doc_idx),
            "start": run_start[run_idx] + offset - run_offset - (end - size)[doc_idx],
            "length": length,
            "doc_tokens": size[doc_idx],
            "sequence_id": sequence_id,
            "offset": offset,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
        }
    )
