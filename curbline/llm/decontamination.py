"""Detect evaluation benchmark passages in a corpus to prevent test set leakage.

The benchmark is compiled into Wu-Manber tables that are shipped to the executors, so the search
needs no shuffle. A benchmark too large for one set of tables is processed in blocks.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import chain, repeat

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from curbline.distributed.scratch import spill
from curbline.functions.sql import column_map
from curbline.llm.texts import (
    alphanumeric_words,
    wrap_in_struct,
    map_text_chunks,
    to_utf8_bytes,
)
from curbline.llm.wu_manber import WuManber

NGRAM_SIZE = 10
BLOCK_BYTES = 8 * 1024**2

_MATCH_SCHEMA = "n_words bigint, hit_words array<int>, item_ids array<string>"


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``hit_words`` and ``item_ids``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each
    benchmark item is split into n-grams of ``ngram_size`` words; a shorter item is a single n-gram.
    ``hit_words`` holds the zero-based positions of the words covered by any n-gram match, and
    ``item_ids`` holds the ids of the matched items as sorted strings.

    Null and empty texts have no words and never match. Benchmark items are deduplicated, and items
    with a null id produce matches but are not listed. Null and duplicate document ids are passed
    through. Long texts are not truncated and other columns are ignored. An empty benchmark produces
    no matches, and an empty corpus produces no rows.

    Args:
        benchmark_df: Benchmark items with ``item_id`` and ``text`` columns.
        block_bytes: Approximate size of each benchmark block compiled and sent to the tasks. The
            tables are about 15 times larger. Each additional block costs another corpus scan.
    """
    results_df = _match_benchmark(
        docs_df.select("doc_id", "text"), benchmark_df, ngram_size, block_bytes
    )
    return results_df.select("doc.doc_id", "n_words", "hit_words", "item_ids")


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop rows where :func:`find_contamination` finds a match, preserving all columns."""
    results_df = _match_benchmark(docs_df, benchmark_df, ngram_size, block_bytes)
    return results_df.filter("size(hit_words) = 0").select("doc.*")


def _match_benchmark(
    docs_df: DataFrame, benchmark_df: DataFrame, ngram_size: int, block_bytes: int
) -> DataFrame:
    items_df = benchmark_df.select(
        col("item_id").cast("string"), to_utf8_bytes().alias("text")
    ).distinct()
    total_bytes = items_df.selectExpr(
        "sum(length(text) + nvl(length(item_id), 0))"
    ).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)

    def match_block(block: int) -> Column:
        items = items_df.filter(
            f"pmod(xxhash64(item_id, text), {n_blocks}) = {block}"
        ).collect()
        return map_text_chunks(
            _BenchmarkIndex(items, ngram_size).search,
            _MATCH_SCHEMA,
            to_utf8_bytes("doc.text"),
        )

    keyed_df = wrap_in_struct(docs_df).withColumns(
        column_map(id_hash="xxhash64(doc.doc_id)", text_hash="xxhash64(doc.text)")
    )
    results_df = keyed_df.withColumn("found", match_block(0)).select(
        *keyed_df.columns, "found.*"
    )
    for block in range(1, n_blocks):
        hits_df = keyed_df.withColumn("more", match_block(block)).filter(
            "size(more.hit_words) > 0"
        )
        merge_exprs = {
            name: f"sort_array(array_union({name}, nvl(more.{name}, array())))"
            for name in ("hit_words", "item_ids")
        }
        results_df = results_df.join(
            spill(hits_df.drop("doc").distinct()), ["id_hash", "text_hash"], "left"
        )
        results_df = results_df.withColumns(column_map(**merge_exprs)).drop("more")
    return results_df


class _NgramIndex:
    """Inverted index from distinct n-grams of one length to the items that contain them."""

    def __init__(self, item_ngrams: Sequence[tuple[int, np.ndarray]]) -> None:
        items, ngrams = zip(*item_ngrams)
        patterns, pattern_ids = np.unique(
            np.concatenate(ngrams), axis=0, return_inverse=True
        )
        order = np.argsort(pattern_ids.ravel())
        self.matcher = WuManber(patterns)
        self._items = np.repeat(
            np.array(items, np.int32), [len(group) for group in ngrams]
        )[order]
        self._offsets = np.append(0, np.bincount(pattern_ids.ravel()).cumsum())

    def items_of(self, pattern_id: int) -> list[int]:
        return self._items[
            self._offsets[pattern_id] : self._offsets[pattern_id + 1]
        ].tolist()


class _BenchmarkIndex:
    """Search index over benchmark items.

    Each n-gram length has separate tables, so a short item does not reduce every Wu-Manber shift.
    Word ids start at 1; 0 is reserved for out-of-vocabulary words.
    """

    def __init__(
        self, items: Sequence[tuple[str | None, bytes]], ngram_size: int
    ) -> None:
        self._item_ids = [item_id for item_id, _ in items]
        self._numbers: dict[bytes, int] = {}
        by_length = defaultdict(list)
        for item_idx, (_, text) in enumerate(items):
            words = alphanumeric_words(text)
            word_ids = [
                self._numbers.setdefault(word, len(self._numbers) + 1) for word in words
            ]
            if length := min(len(words), ngram_size):
                ngrams = sliding_window_view(np.array(word_ids, np.int32), length)
                by_length[length].append((item_idx, ngrams))
        self._windows = [_NgramIndex(item_ngrams) for item_ngrams in by_length.values()]

    def search(self, texts: list[bytes]) -> list[tuple[int, np.ndarray, list[str]]]:
        # Append an empty sentinel word to each text so matches cannot span documents.
        tokenized = [[*alphanumeric_words(text), b""] for text in texts]
        bounds = np.cumsum([0, *map(len, tokenized)])
        word_ids = np.fromiter(
            map(self._numbers.get, chain.from_iterable(tokenized), repeat(0)), np.int32
        )

        is_hit = np.zeros(len(word_ids), bool)
        item_ids = defaultdict(set)
        for ngram_index in self._windows:
            starts, pattern_ids = ngram_index.matcher.search(word_ids)
            for offset in range(ngram_index.matcher.length):
                is_hit[starts + offset] = True
            rows = np.searchsorted(bounds, starts, "right") - 1
            for row, pattern_id in set(zip(rows.tolist(), pattern_ids.tolist())):
                item_ids[row].update(
                    self._item_ids[i] for i in ngram_index.items_of(pattern_id)
                )
        return [
            (
                len(mask) - 1,
                np.flatnonzero(mask).astype(np.int32),
                sorted(item_ids[row] - {None}),
            )
            for row, mask in enumerate(np.split(is_hit, bounds[1:])[:-1])
        ]
