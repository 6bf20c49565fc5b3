"""Benchmark decontamination, checked against a brute-force n-gram search."""

import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from curbline.llm import queries
from curbline.llm.decontamination import drop_contaminated, find_contamination
from curbline.llm.wu_manber import WuManber
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    make_document_table,
    documents,
    generate_text,
    rows,
)

BENCHMARK_ITEMS = [
    *((n, generate_text(100 + n, 25)) for n in range(12)),
    *[(20, "Two, words!"), (20, "Two, words!"), (21, "éclair"), (22, None), (23, "?!")],
    *[(24, "again " * 12), (3, generate_text(105, 25)), (None, "line between blanks")],
]


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(text):
    doc_words = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, words(item)) for item_id, item in BENCHMARK_ITEMS
    ):
        size = min(len(item_words), 10)
        for ngram in (
            item_words[n : n + size] for n in range(len(item_words) - size + 1) if size
        ):
            for start in (
                n for n in range(len(doc_words)) if doc_words[n : n + size] == ngram
            ):
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    sorted_ids = sorted(map(str, matched_ids - {None}))
    digest = sha256(",".join(sorted_ids).encode()).hexdigest()
    return (
        len(doc_words),
        len(hit_positions),
        len(sorted_ids),
        digest,
        bool(hit_positions),
    )


def make_benchmark_table(items):
    schema = pa.schema({"item_id": pa.int64(), "text": pa.string()})
    return pa.Table.from_pylist(
        [dict(zip(schema.names, item)) for item in items], schema
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    quotes = (
        rng.choice(BENCHMARK_ITEMS[:12])[1].split()[rng.randrange(8) :]
        for _ in range(40)
    )
    overlapping = [
        f"{generate_text(n, 9)} {'-'.join(q[: 7 + n % 8]).upper()}"
        for n, q in enumerate(quotes)
    ]
    halves = [" ".join(BENCHMARK_ITEMS[0][1].split()[n : n + 6]) for n in (0, 6)]
    return [
        *overlapping,
        *halves,
        *EDGE_CASE_TEXTS,
        f"{generate_text(7, 2000)} {BENCHMARK_ITEMS[2][1]} {BENCHMARK_ITEMS[10][1]}",
    ]


@pytest.mark.parametrize("length", [1, 2, 3, 5, 10])
def test_wu_manber_finds_all_matches_with_three_word_vocabulary(length):
    rng = np.random.default_rng(length)
    text = rng.integers(0, 3, 3000, np.int32)
    patterns = np.unique(
        [text[n : n + length] for n in (*range(0, 900, 9), 3000 - length)], axis=0
    )
    pattern_ids = {tuple(pattern): n for n, pattern in enumerate(patterns)}
    windows = (tuple(text[n : n + length]) for n in range(len(text)))
    expected = [
        (start, pattern_ids[w]) for start, w in enumerate(windows) if w in pattern_ids
    ]
    assert sorted(zip(*WuManber(patterns).search(text))) == expected


def test_shift_table_prunes_most_positions():
    rng = np.random.default_rng(0)
    matcher = WuManber(rng.integers(0, 5000, (2000, 10), np.int32))
    assert len(matcher.candidates(rng.integers(0, 5000, 100_000, np.int32))) < 3000


def test_benchmark_overlap_matches_brute_force_search(spark, texts, tmp_path):
    folder = write_data_folder(
        tmp_path,
        documents=make_document_table(texts),
        benchmark=make_benchmark_table(BENCHMARK_ITEMS),
    )
    expected = [(n, *reference_contamination(text)) for n, text in enumerate(texts)]
    assert rows(queries.benchmark_overlap(spark, folder)) == expected


def test_results_are_independent_of_benchmark_block_size(spark, texts):
    docs = documents(
        spark, texts * 2, ids=[n % 5 or None for n in range(len(texts))] * 2
    )
    benchmark_df = spark.createDataFrame(make_benchmark_table(BENCHMARK_ITEMS))
    blockwise_df = find_contamination(docs, benchmark_df, block_bytes=700)
    assert rows(blockwise_df) == rows(find_contamination(docs, benchmark_df))
    assert blockwise_df.count() == 2 * len(texts)


def test_drop_contaminated_preserves_clean_rows(spark):
    docs = documents(spark, ["two words", "words two", None])
    benchmark_df = spark.createDataFrame(make_benchmark_table(BENCHMARK_ITEMS))
    assert rows(drop_contaminated(docs, benchmark_df)) == rows(docs)[1:]
    assert rows(drop_contaminated(docs, benchmark_df.limit(0))) == rows(docs)
    assert rows(drop_contaminated(docs.limit(0), benchmark_df)) == []
