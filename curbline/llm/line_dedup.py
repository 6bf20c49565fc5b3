"""Deduplicate lines across documents to remove boilerplate such as menus, licences and footers.

Only line hashes are sorted, and the result is a compressed bitmap per document. Texts are scanned
once for hashing and a second time if the bitmaps are applied.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from xxhash import xxh3_128_digest

from curbline.distributed.scratch import spill
from curbline.functions.sql import column_map, aliased_columns
from curbline.llm.texts import chunks, wrap_in_struct, count_code_points, to_utf8_bytes

MIN_KEY_CHARS = 10

_LINE_SCHEMA = "high bigint, low bigint, doc_id bigint, text_hash bigint, position int"


def build_keep_bitmaps(docs_df: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``keep_bitmap`` for each document with lines to drop.

    Texts are split on line feeds. A line's dedup key is the line with surrounding whitespace
    stripped and A-Z lowercased. A key of at least ``min_chars`` code points is kept only in the
    lowest ``doc_id`` containing it, which keeps all its occurrences. Keys are compared by a 128-bit
    hash.

    The bitmap is run-length encoded. It starts as "keep" and lists the zero-based line numbers at
    which it toggles: ``[2, 5]`` drops lines 2, 3 and 4.

    Rows with the same id count as one document and are not deduplicated against each other;
    ``text_hash`` distinguishes their bitmaps. Rows with a null id are excluded from deduplication.
    Null and empty texts are unaffected, and long texts are not truncated. Other columns are
    ignored, and empty input produces no bitmaps.
    """
    lines_df = spill(_compute_line_hashes(docs_df, min_chars))
    # Include doc_id in the range key so that very common lines do not skew a single partition.
    sorted_df = lines_df.repartitionByRange(
        "high", "low", "doc_id"
    ).sortWithinPartitions("high", "low", "doc_id", "position")
    candidates_df = spill(
        sorted_df.mapInArrow(
            _find_duplicates_and_boundaries, f"{_LINE_SCHEMA}, at_edge boolean"
        )
    )
    boundary_df = candidates_df.filter("at_edge")
    owners_df = boundary_df.groupBy("high", "low").agg(
        *aliased_columns(owner="min(doc_id)")
    )
    boundary_duplicates_df = (
        boundary_df.join(owners_df, ["high", "low"])
        .filter("doc_id > owner")
        .drop("owner")
    )
    return (
        candidates_df.filter("NOT at_edge")
        .unionByName(boundary_duplicates_df)
        .groupBy("doc_id", "text_hash")
        .agg(*aliased_columns(dropped="collect_set(position)"))
        .withColumns(column_map(following="transform(dropped, line -> line + 1)"))
        .selectExpr(
            "doc_id",
            "text_hash",
            "sort_array(array_except(dropped, following) || array_except(following, dropped))"
            " AS keep_bitmap",
        )
    )


def filter_lines(docs_df: DataFrame, bitmaps_df: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``n_lines``, ``n_dropped`` and bitmap-filtered ``text``.

    A null or empty text counts as one empty line. If every line is dropped, the text is empty.
    """
    return _apply_bitmaps(docs_df, bitmaps_df).select(
        "doc.doc_id", "n_lines", "n_dropped", "text"
    )


def drop_duplicate_lines(
    docs_df: DataFrame, min_chars: int = MIN_KEY_CHARS
) -> DataFrame:
    """Drop lines flagged by :func:`build_keep_bitmaps`, preserving all rows, columns and nulls."""
    text = expr("if(n_dropped > 0, text, doc.text)")
    filtered_df = _apply_bitmaps(docs_df, build_keep_bitmaps(docs_df, min_chars))
    return filtered_df.select(col("doc").withField("text", text).alias("doc")).select(
        "doc.*"
    )


def _compute_line_hashes(docs_df: DataFrame, min_chars: int) -> DataFrame:
    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in chunks(batch["text"])
        ):
            digests, rows, positions = [], [], []
            for row, text in enumerate(chunk["text"].to_pylist()):
                for position, key in enumerate(
                    map(bytes.strip, text.lower().split(b"\n"))
                ):
                    if len(key) >= 4 * min_chars or count_code_points(key) >= min_chars:
                        digests.append(xxh3_128_digest(key))
                        rows.append(row)
                        positions.append(position)
            high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
            doc_keys = chunk.drop_columns("text").take(pa.array(rows, pa.int32()))
            columns = [high, low, *doc_keys.columns, pa.array(positions, pa.int32())]
            yield pa.record_batch(
                columns, ["high", "low", "doc_id", "text_hash", "position"]
            )

    valid_df = docs_df.filter("doc_id IS NOT NULL").select(
        *aliased_columns(doc_id="bigint(doc_id)", text_hash="xxhash64(text)"),
        to_utf8_bytes().alias("text"),
    )
    return valid_df.mapInArrow(hash_lines, _LINE_SCHEMA)


def _find_duplicates_and_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Stream a sorted range partition and emit lines whose hash occurs in an earlier document.

    Only a partition's first and last hash can span partitions. The earliest document for the first
    hash may duplicate a previous partition, and the one for the last hash may have duplicates in
    later partitions, so both are emitted with ``at_edge`` set.
    """

    def add_boundary_flag(lines: pa.RecordBatch, is_boundary: bool) -> pa.RecordBatch:
        return lines.append_column(
            "at_edge", pa.array(np.full(len(lines), is_boundary))
        )

    last_hash = None
    last_owner_row = None
    n_hashes = 0
    for batch in filter(len, batches):
        high, low, doc_id = (
            batch[name].to_numpy() for name in ("high", "low", "doc_id")
        )
        hash_changed = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        is_run_start = np.append((high[0], low[0]) != last_hash, hash_changed)
        run_ids = is_run_start.cumsum()
        prev_owner_id = (
            0 if last_owner_row is None else last_owner_row["doc_id"][0].as_py()
        )
        is_duplicate = doc_id != np.append(prev_owner_id, doc_id[is_run_start])[run_ids]
        yield add_boundary_flag(batch.filter(is_duplicate), False)
        yield add_boundary_flag(
            batch.filter(~is_duplicate & (n_hashes + run_ids == 1)), True
        )
        if is_run_start.any():
            last_owner_row = batch.take(np.flatnonzero(is_run_start)[-1:])
        last_hash = (high[-1], low[-1])
        n_hashes = n_hashes + run_ids[-1]
    if n_hashes > 1:
        yield add_boundary_flag(last_owner_row, True)


def _apply_bitmaps(docs_df: DataFrame, bitmaps_df: DataFrame) -> DataFrame:
    join_condition = expr("doc.doc_id = doc_id AND xxhash64(doc.text) = text_hash")
    kept_runs_expr = (
        "transform(sequence(0, size(bounds) - 2, 2),"
        " run -> slice(lines, bounds[run] + 1, bounds[run + 1] - bounds[run]))"
    )
    return (
        wrap_in_struct(docs_df)
        .join(bitmaps_df, join_condition, "left")
        .withColumns(column_map(lines=r"split(coalesce(doc.text, ''), '\n')"))
        .withColumns(
            column_map(
                bounds="array(0) || nvl(keep_bitmap, array()) || array(size(lines))"
            )
        )
        .withColumns(column_map(kept=f"flatten({kept_runs_expr})"))
        .selectExpr(
            "doc",
            "bigint(size(lines)) AS n_lines",
            "bigint(size(lines) - size(kept)) AS n_dropped",
            r"array_join(kept, '\n') AS text",
        )
    )
