"""Suffix tree language model: exact word counts, normalized probabilities, and context pruning."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from curbline.distributed.scratch import Relay
from curbline.llm import blocks, lm_scoring, queries, suffix_tree, vocabulary
from curbline.llm.counting import count_keys, frequent_keys
from curbline.llm.lm_scoring import fit_and_score, score_documents
from curbline.llm.texts import word_hashes
from curbline.llm.vocabulary import END, OTHER
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    make_document_table,
    documents,
    generate_text,
    rows,
)
from tests.support import assert_same_rows


def generate_sentences(seed):
    """Generate text where predicting the word after "of the" requires three words of context."""
    phrases = ["north of the wall", "south of the river", "red", "green", "blue"]
    return " ".join(random.Random(seed).choices(phrases, k=30))


@pytest.fixture(scope="module")
def learned(spark):
    docs = documents(spark, [generate_sentences(n) for n in range(300)])
    return fit_and_score(docs, col("doc_id") >= 270)


@pytest.fixture(scope="module")
def tree(learned):
    """Collect the model's vocabulary, root probabilities and per-level entries as dictionaries."""
    model, _ = learned
    levels = [
        (level, {r.key: r for r in level.entries.collect()}) for level in model.levels
    ]
    root = dict(rows(model.alphabet.symbols(), "id", "probability"))
    return dict(rows(model.alphabet.words, "key", "id")), root, levels


def symbols(tree, words):
    return [tree[0].get(key, OTHER) for key in word_hashes(words.encode().split())]


def score_next_symbol(tree, context, symbol):
    """Return the probability of `symbol` given `context`, and the depth of the matched state."""
    _, root, levels = tree
    ids, probability, depth = [END, *symbols(tree, context), symbol], root[symbol], 0
    for level, entries in levels[: len(ids) - 1]:
        matches = [
            entries.get(a * level.width + b) if b else None for a, b in pairwise(ids)
        ]
        if state := entries.get(ids[-2] * level.width):
            probability = probability * 10**state.gain
            depth = level.depth
        probability *= 10 ** matches[-1].gain if matches[-1] else 1
        ids = [entry.id if entry else 0 for entry in matches]
    return probability, depth


def test_count_keys_and_frequent_keys_are_exact(scattered):
    def extract_keys(batch):
        return [batch["key"].to_numpy()]

    keys_df = scattered.range(0, 5000, numPartitions=3).selectExpr(
        "xxhash64(id % (id % 90 + 1)) key"
    )
    expected = sorted(Counter(key for (key,) in keys_df.collect()).items())
    assert rows(count_keys(keys_df, extract_keys)) == expected
    assert rows(frequent_keys(keys_df, extract_keys, 5000, 40)) == [
        e for e in expected if e[1] >= 40
    ]


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()])
def test_tokenize_splits_only_on_ascii_whitespace(kind):
    # Synthetic input: every byte value in every position, often producing invalid UTF-8.
    templates = (b"_", b"__", b"_A", b"B_", b" _a__\xc3\x89Z_c\n ")
    texts = [
        b"",
        *(
            template.replace(b"_", bytes([n]))
            for template in templates
            for n in range(256)
        ),
    ]
    tokens = vocabulary._tokenize(pa.array([b"left out", *texts], kind)[1:])
    expected = [[*text.lower().split(), b""] for text in texts]
    assert tokens.view(pa.list_(pa.large_binary())).to_pylist() == expected


def test_base_scores_match_reference_unigram_model(scattered, tmp_path):
    texts = [
        *(generate_text(n, 50) for n in range(150)),
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
    ]
    tokenized = [[*(text or "").encode().lower().split(), None] for text in texts]
    held_out = [zlib.crc32(str(n).encode()) % 10 == 0 for n in range(len(texts))]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized, held_out)
        if not is_held_out
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    folder = write_data_folder(tmp_path, documents=make_document_table(texts))
    score_rows = rows(queries.language_model_scores(scattered, folder))
    for row, tokens, is_held_out in zip(score_rows, tokenized, held_out, strict=True):
        assert row[1:5] == (
            is_held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        assert row[5] == pytest.approx(
            sum(math.log10((counts[t] + 0.1) / smoothed_total) for t in tokens)
        )
        assert -math.inf < row[6] < 0


@pytest.mark.parametrize(
    "words", ["", "red", "north", "red north of the", "the of", "unseen the"]
)
def test_probabilities_sum_to_one_for_any_context(learned, tree, words):
    model, _ = learned
    total = sum(
        score_next_symbol(tree, words, symbol + 1)[0]
        for symbol in range(model.alphabet.size)
    )
    assert total == pytest.approx(1)


def test_model_uses_shortest_sufficient_context(tree):
    wall_id, the_id = symbols(tree, "wall the")
    assert score_next_symbol(tree, "north of the", wall_id) == pytest.approx(
        (1, 3), abs=0.02
    )
    assert score_next_symbol(tree, "south of the", wall_id) == pytest.approx(
        (0, 3), abs=0.02
    )
    assert score_next_symbol(tree, "red of the", wall_id) == pytest.approx(
        (0.5, 1), abs=0.05
    )
    assert score_next_symbol(tree, "red north of", the_id) == pytest.approx(
        (1, 1), abs=0.02
    )


def test_scores_match_reference_tree_traversal(learned, tree):
    for n, score, mean_depth in rows(learned[1], "doc_id", "score", "mean_depth")[::10]:
        words, symbol_ids = generate_sentences(n).split(), [
            *symbols(tree, generate_sentences(n)),
            END,
        ]
        steps = [
            score_next_symbol(tree, " ".join(words[:k]), symbol)
            for k, symbol in enumerate(symbol_ids)
        ]
        probs, depths = zip(*steps)
        assert (score, mean_depth) == pytest.approx(
            (np.log10(probs).sum(), np.mean(depths))
        )


def test_scores_are_independent_of_broadcast_size_and_partitioning(
    scattered, learned, monkeypatch
):
    monkeypatch.setattr(suffix_tree, "_COMMON_ENTRIES", 10)
    docs = documents(
        scattered, [generate_sentences(n) for n in range(300)]
    ).repartition(3)
    _, scores_df = fit_and_score(docs, col("doc_id") >= 270)
    assert np.array(rows(scores_df)) == pytest.approx(np.array(rows(learned[1])))


def test_lookups_shuffle_results_but_not_text_blocks(spark, monkeypatch):
    plans = []

    def look_up_and_record_plan(*args):
        result_df = blocks.look_up(*args)
        plans.append(result_df._jdf.queryExecution().executedPlan().toString())
        return result_df

    for module in (vocabulary, suffix_tree):
        monkeypatch.setattr(module, "look_up", look_up_and_record_plan)
    docs = documents(spark, [generate_sentences(n) for n in range(30)])
    tables_before = spark.catalog.listTables()
    model, _ = fit_and_score(docs, max_depth=1)
    assert score_documents(docs, model).count() == 30

    assert len(plans) == 4
    for plan in plans:
        assert "hashpartitioning(asker" in plan and "hashpartitioning(block" not in plan
    assert spark.catalog.listTables() == tables_before


def test_edge_case_scores_match_with_and_without_bucketing(scattered, monkeypatch):
    texts = [
        *(generate_sentences(n) for n in range(40)),
        *EDGE_CASE_TEXTS,
        None,
        "",
    ] * 2
    ids = [n % 25 or None for n in range(len(texts))]
    docs = documents(scattered, texts, ids=ids).repartition(12)
    _, bucketed_df = fit_and_score(docs, col("doc_id") < 4, max_depth=2)
    monkeypatch.setattr(lm_scoring, "Relay", lambda bucket_by: Relay())
    assert_same_rows(
        bucketed_df, fit_and_score(docs, col("doc_id") < 4, max_depth=2)[1]
    )


def test_last_level_looks_up_only_entries_that_affect_scores(
    spark, learned, monkeypatch
):
    model, scores_df = learned
    monkeypatch.setattr(suffix_tree, "_COMMON_ENTRIES", 0)
    monkeypatch.setattr(suffix_tree, "look_up", Mock(wraps=blocks.look_up))
    docs = documents(spark, [generate_sentences(n) for n in range(300)])
    assert rows(score_documents(docs, model)) == rows(scores_df.drop("held_out"))

    last_level = model.levels[-1]
    lookup_df = suffix_tree.look_up.call_args.args[1]
    assert 0 < lookup_df.count() < last_level.entries.count()
    assert lookup_df.filter(
        f"key % {last_level.width} != 0 AND (gain = 0 OR id != 0)"
    ).isEmpty()


def test_learns_rare_bigram_among_millions_of_tokens(spark):
    texts = [
        "amber gate",
        "amber pond",
        *["amber gate", "misty pond"] * 3,
        *["a " * 100_000] * 32,
    ]
    _, scores_df = fit_and_score(
        documents(spark, texts), col("doc_id") < 2, max_depth=1
    )
    seen, unseen = rows(scores_df.filter("held_out"), "doc_id", "base_score", "score")
    assert seen[1] == pytest.approx(unseen[1]) and seen[2] > unseen[2] + 4


def test_learns_no_contexts_from_independent_words(spark):
    rng = random.Random(8)
    texts = " ".join(rng.choices("abcdefg.", k=20_000)).split(".")
    model, scores_df = fit_and_score(documents(spark, texts))
    assert all(
        level.entries.filter(f"key % {level.width} = 0").isEmpty()
        for level in model.levels
    )
    assert scores_df.filter("abs(score - base_score) > 1e-9").isEmpty()


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(spark, learned):
    model, scores_df = learned
    assert all(
        r.score > r.base_score / 2 for r in scores_df.filter("held_out").collect()
    )
    words = generate_sentences(999).split()
    texts = [
        " ".join(words),
        " ".join(random.Random(0).sample(words, len(words))),
        None,
        None,
    ]
    result_df = score_documents(documents(spark, texts, ids=[1, 2, None, None]), model)
    original, shuffled, *empty = rows(
        result_df, "doc_id", "base_score", "score", "n_tokens"
    )
    assert original[1] == pytest.approx(shuffled[1]) and original[2] > shuffled[2] + 50
    assert [row[3] for row in empty] == [1, 1]


def test_empty_training_set(spark):
    _, scores_df = fit_and_score(documents(spark, ["a b"]), lit(True))
    assert rows(scores_df) == [(0, True, 3, 0, 0, 0.0, 0.0, 0.0)]
    assert fit_and_score(documents(spark, []))[1].collect() == []
