"""Build a vocabulary from a training corpus and encode texts as word ids.

Words are split on ASCII whitespace, lowercased (A-Z only) and identified by a 64-bit hash. A text's
tokens are its words followed by an end token. Every word is counted, and the counts are kept in a
materialized table that grows with the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import ArrayType, StructType

from curbline.distributed.scratch import Relay, spill
from curbline.functions.sql import column_map, double
from curbline.llm.blocks import Arrays, look_up, pack, store_blocks, unpack_blocks
from curbline.llm.counting import frequent_keys
from curbline.llm.texts import chunks, to_utf8_bytes, word_hashes

PSEUDO_COUNT = 0.1
MIN_COUNT = 3
# Ids start at 1 because 0 is reserved for lookup misses.
END, OTHER = 1, 2

# Words are never empty, so the empty string can serve as the end-of-text marker.
_END_WORD = b""
_TOKENS_PER_BLOCK = 600_000
_RESULT_COLUMNS = ("n_known", "base_score", "gain", "depth")


@dataclass(frozen=True)
class Vocabulary:
    """A symbol table: ``END``, words seen at least ``MIN_COUNT`` times, and ``OTHER`` for the rest.

    Attributes:
        words: Materialized table of each training token's hash ``key``, count ``n`` and symbol
            ``id``.
        size: The number of symbols, which is also the highest id.
        n_tokens, n_distinct: The total and distinct counts of training tokens.
    """

    words: DataFrame
    size: int
    n_tokens: int
    n_distinct: int

    @property
    def total_mass(self) -> float:
        """The sum of all smoothed counts, including one entry for all out-of-vocabulary words."""
        return self.n_tokens + PSEUDO_COUNT * (self.n_distinct + 1)

    def symbols(self) -> DataFrame:
        """Return the count ``n``, observed ``frequency`` and smoothed ``probability`` by ``id``."""
        frequent = self.words.filter(f"id != {OTHER}").selectExpr(
            "id", "n", "1L AS entries"
        )
        other = self.words.filter(f"id = {OTHER}")
        other = other.selectExpr(f"{OTHER}L", "nvl(sum(n), 0)", "count(*) + 1")
        return frequent.union(other).selectExpr(
            "id",
            "n",
            f"n / {max(self.n_tokens, 1)} AS frequency",
            f"(n + {double(PSEUDO_COUNT)} * entries) / {double(self.total_mass)} AS probability",
        )

    def encoded(self, blocks: DataFrame) -> DataFrame:
        """Encode each block's ``sequence`` as symbol ids and compute each text's unigram score."""
        total_mass = self.total_mass
        id_type = np.min_scalar_type(self.size)

        def encode(block: Arrays, matches: Arrays) -> Arrays:
            word_idx = block["sequence"]
            scores = np.log10((matches["n"] + PSEUDO_COUNT) / total_mass)
            return {
                "words": np.empty(0),
                "sequence": np.where(matches["id"], matches["id"], OTHER)
                .astype(id_type)
                .take(word_idx),
                "n_known": sum_per_text(block, (matches["n"] > 0).take(word_idx)),
                "base_score": sum_per_text(block, scores.take(word_idx)),
                "gain": np.zeros(len(block["n_tokens"])),
                "depth": np.zeros(len(word_idx), np.int16),
            }

        n_keys = count_tokens(blocks) + self.n_distinct
        return look_up(blocks, self.words, lambda block: block["words"], encode, n_keys)


def build_token_blocks(docs: DataFrame, held_out: Column, relay: Relay) -> DataFrame:
    """Tokenize documents into materialized blocks, without splitting a text across blocks.

    Each block holds the ``doc_id``, ``held_out`` and ``n_tokens`` of its texts. Tokens are
    dictionary-encoded: ``words`` has the distinct hashes, and ``sequence`` indexes into them.
    """

    def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered_tokens = [], 0
        for chunk in (
            batch[rows] for batch in batches for rows in chunks(batch["text"])
        ):
            tokens = _tokenize(chunk["text"])
            buffer.append((chunk["doc_id"], chunk["held_out"], tokens))
            n_buffered_tokens += len(tokens.values)
            if n_buffered_tokens >= _TOKENS_PER_BLOCK:
                yield _block(buffer)
                buffer, n_buffered_tokens = [], 0
        if n_buffered_tokens:
            yield _block(buffer)

    texts = docs.select(
        "doc_id", held_out.alias("held_out"), to_utf8_bytes().alias("text")
    )
    schema = (
        StructType()
        .add("doc_id", ArrayType(texts.schema[0].dataType))
        .add("size", "long")
    )
    for name in ("held_out", "n_tokens", "words", "sequence", *_RESULT_COLUMNS):
        schema.add(name, "binary")
    return store_blocks(texts.mapInArrow(pack_texts, schema), relay)


def build_vocabulary(blocks: DataFrame) -> Vocabulary:
    """Build a vocabulary from :func:`build_token_blocks` output, excluding held-out texts."""

    def extract_training_tokens(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for block in unpack_blocks(batch):
            yield block["words"].take(block["sequence"][training_mask(block)])

    texts = blocks.select("held_out", "n_tokens", "words", "sequence")
    counts = spill(
        frequent_keys(texts, extract_training_tokens, count_tokens(blocks), min_count=1)
    )
    is_end = f"key = {word_hashes([_END_WORD])[0]}L"
    n_tokens, n_distinct = counts.selectExpr("nvl(sum(n), 0)", "count(*)").first()
    frequent, size = assign_sequential_ids(
        counts.filter(f"n >= {MIN_COUNT} AND NOT {is_end}"), after=OTHER
    )
    rare_or_end = counts.filter(f"n < {MIN_COUNT} OR {is_end}").selectExpr(
        "*", f"if({is_end}, {END}L, {OTHER}L)"
    )
    return Vocabulary(frequent.union(rare_or_end), size, n_tokens, n_distinct)


def assign_sequential_ids(rows: DataFrame, after: int = 0) -> tuple[DataFrame, int]:
    """Return the materialized rows with a sequential ``id`` from ``after + 1``, and the last id."""
    df = spill(rows.withColumns(column_map(id="monotonically_increasing_id()")))
    df = df.withColumns(column_map(task="int(shiftright(id, 33))"))
    sizes = dict(df.groupBy("task").count().collect())
    offsets = [
        *accumulate(
            [after, *(sizes.get(t, 0) for t in range(max(sizes, default=0) + 1))]
        )
    ]
    id_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[task] + id % {2**33} + 1"
    return df.withColumns(column_map(id=id_expr)).drop("task"), offsets[-1]


def count_tokens(blocks: DataFrame) -> int:
    """Return the total number of tokens in the blocks, including held-out texts."""
    return blocks.selectExpr("nvl(sum(size), 0)").first()[0]


def training_mask(block: Arrays) -> np.ndarray:
    """Return a mask of the tokens that belong to training texts."""
    return np.repeat(~block["held_out"], block["n_tokens"])


def text_offsets(block: Arrays) -> np.ndarray:
    """Return the offset of each text's first token."""
    return block["n_tokens"].cumsum() - block["n_tokens"]


def sum_per_text(block: Arrays, values: np.ndarray) -> np.ndarray:
    """Sum per-token values within each text."""
    return np.add.reduceat(
        values, text_offsets(block), dtype=np.result_type(values, np.int64)
    )


def _block(parts: list[tuple]) -> pa.RecordBatch:
    doc_ids, held_out, tokens = map(pa.concat_arrays, zip(*parts))
    encoded = tokens.values.view(pa.large_binary()).dictionary_encode()
    arrays = {
        "held_out": held_out.to_numpy(False),
        "n_tokens": tokens.value_lengths().to_numpy().astype(np.int64),
        "words": word_hashes(encoded.dictionary.to_numpy(False)),
        "sequence": encoded.indices.to_numpy(),
        **dict.fromkeys(_RESULT_COLUMNS, np.empty(0)),
    }
    packed = {name: [pack(values)] for name, values in arrays.items()}
    doc_ids = pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids)
    return pa.record_batch({"doc_id": doc_ids, "size": [len(encoded)], **packed})


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Tokenize each text. Arrow's ASCII functions preserve non-ASCII bytes, even invalid UTF-8."""
    texts = texts.cast(pa.large_binary()).view(pa.large_string())
    end_token, separator = pa.array([_END_WORD, b" "], texts.type)
    # Splitting yields an empty word for leading or trailing whitespace, and for an empty text.
    terminated = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(texts, end_token, separator)
    )
    return pc.ascii_split_whitespace(pc.ascii_lower(terminated))
