"""Conversation formatting for fine-tuning, with a loss mask and protection against turn injection.

Each task validates its output by checking that the text parses back into exactly the input turns.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbline.distributed.scratch import spill
from curbline.llm.chat_template import INSTRUCT, ChatTemplate, Turn
from curbline.llm.texts import CHUNK_BYTES, chunks

TURNS_PER_BLOCK = 1024
CHARS_PER_PART = 4 * 1024**2

_ROW_OVERHEAD = 100
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_FORMATTED_SCHEMA = (
    "conv_id bigint, block bigint, part int, is_whole boolean, text string,"
    f" loss_spans {_SPANS_TYPE}, n_escaped int"
)
_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
    " formatted_chars bigint"
)
_DIGEST_OR_PART_SCHEMA = (
    f"digest struct<{_DIGEST_SCHEMA}>,"
    f" conv_id bigint, block bigint, part int, text string, loss_spans {_SPANS_TYPE}"
)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCT,
    loss_role: str = "assistant",
    turns_per_block: int = TURNS_PER_BLOCK,
    chars_per_part: int = CHARS_PER_PART,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one text per conversation.

    ``loss_spans`` holds the code point ranges of the ``loss_role`` content in the output ``text``,
    and ``n_escaped`` counts the turns that had to be escaped.

    A conversation need not fit in one task. One whose turn numbers reach ``turns_per_block`` is
    partitioned by ``block``, and a block larger than ``chars_per_part`` is split by ``part``. Such
    rows have ``is_whole`` set to false; concatenate them in order to get the full text.

    A null text or role is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Null turn numbers sort first, ties are broken by role and then text, and duplicate rows become
    duplicate turns. Invalid UTF-8 bytes become replacement characters. Text is never truncated,
    other columns are ignored, and empty input gives empty output.
    """
    normalized_df = turns_df.selectExpr(
        "bigint(conv_id) AS conv_id",
        f"greatest(bigint(turn) DIV {turns_per_block:d}, 0) AS block",
        "bigint(turn) AS turn",
        "make_valid_utf8(coalesce(string(role), '')) AS role",
        "make_valid_utf8(coalesce(string(text), '')) AS text",
    )
    # A sentinel row with a null role sorts first in block 0 and signals that more blocks follow.
    sentinels_df = (
        normalized_df.where("block > 0")
        .selectExpr("conv_id", "0L", "NULL", "NULL", "''")
        .distinct()
    )
    schema = to_arrow_schema(StructType.fromDDL(_FORMATTED_SCHEMA))

    def format_block(
        conv_id: int | None, block: int, rows: Iterator[dict]
    ) -> Iterator[tuple]:
        for part, (turns, is_complete) in enumerate(_parts(rows, chars_per_part)):
            text, parsed, n_escaped = template.render(turns, opens=block == part == 0)
            spans = [
                (t.content_start, t.content_end) for t in parsed if t.role == loss_role
            ]
            yield conv_id, block, part, is_complete and block == 0, text, spans, n_escaped

    def format_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = groupby(_iter_records(batches), itemgetter("conv_id", "block"))
        return _to_record_batches(
            (row for key, rows in blocks for row in format_block(*key, rows)), schema
        )

    return (
        normalized_df.union(sentinels_df)
        .repartition("conv_id", "block")
        .sortWithinPartitions("conv_id", "block", "turn", "role", "text")
        .mapInArrow(format_blocks, _FORMATTED_SCHEMA)
    )


def compute_round_trip_digests(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Re-parse formatted conversations and hash each one for comparison with its source.

    ``turns_sha256`` covers role, line feed, text and line feed of all ``n_turns``. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text under the loss mask. The input is computed once.
    Only conversations that span multiple rows are shuffled, and those are hashed incrementally.
    """
    digest_schema, digest_or_part_schema = (
        to_arrow_schema(StructType.fromDDL(ddl))
        for ddl in (_DIGEST_SCHEMA, _DIGEST_OR_PART_SCHEMA)
    )
    part_columns = digest_or_part_schema.names[1:]

    def compute_digest(conv_id: int | None, rows: Iterable[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for row in rows:
            formatted_chars += len(row["text"])
            for turn in template.parse(
                row["text"], opens=row["block"] == row["part"] == 0
            ):
                turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
                n_turns += 1
            for span in row["loss_spans"]:
                loss_text = template.unescape(row["text"][span["start"] : span["end"]])
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    def to_digest_or_part(row: dict) -> tuple:
        if row["is_whole"]:
            return compute_digest(row["conv_id"], [row]), *(None for _ in part_columns)
        return None, *(row[name] for name in part_columns)

    def hash_whole_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            map(to_digest_or_part, _iter_records(batches)), digest_or_part_schema
        )

    def hash_split_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_iter_records(batches), itemgetter("conv_id"))
        return _to_record_batches(
            (compute_digest(*conversation) for conversation in conversations),
            digest_schema,
        )

    spilled_df = spill(
        formatted_df.mapInArrow(hash_whole_conversations, _DIGEST_OR_PART_SCHEMA)
    )
    split_digests_df = (
        spilled_df.where("digest IS NULL")
        .select(part_columns)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "block", "part")
        .mapInArrow(hash_split_conversations, _DIGEST_SCHEMA)
    )
    return (
        spilled_df.where("digest IS NOT NULL")
        .select("digest.*")
        .union(split_digests_df)
    )


def _parts(rows: Iterator[dict], max_chars: int) -> Iterator[tuple[list[Turn], bool]]:
    """Split a block's turns into size-bounded lists, yielding ``(turns, is_complete)`` pairs.

    ``is_complete`` is true only if the block was not split and contains no sentinel row.
    """
    turns, n_chars, is_complete = [], 0, True
    for row in rows:
        if row["role"] is None:
            is_complete = False
            continue
        if n_chars >= max_chars:
            yield turns, False
            turns, n_chars, is_complete = [], 0, False
        turns.append((row["role"], row["text"]))
        n_chars += len(row["text"]) + _ROW_OVERHEAD
    yield turns, is_complete


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_slice in chunks(batch["text"]):
            yield from batch[row_slice].to_pylist()


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += (
            sum(len(value) for value in row if isinstance(value, str)) + _ROW_OVERHEAD
        )
        if buffer_size >= CHUNK_BYTES:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, pa.struct(schema)))
            buffer, buffer_size = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(buffer, pa.struct(schema)))
