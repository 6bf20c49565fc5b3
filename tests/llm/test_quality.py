"""Text quality metrics against a pure-Python reference, and detection of injected outliers."""

import random
import re

import numpy as np
import pytest

from curbline.llm import queries
from curbline.llm.quality import evaluate_quality
from curbline.llm.robust_covariance import chi_square_quantile, mcd_estimates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    make_document_table,
    documents,
    generate_text,
    rows,
)
from tests.support import make_df


def reference_quality_metrics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = text.split("\n")
    ngrams = [words[n : n + 5] for n in range(len(words) - 4)]
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngrams.count(ngram) > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(
            line in lines[:n]
            for n, line in enumerate(lines)
            if re.search(r"[^ \t-\r]", line)
        ),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_metrics_and_base_rules_match_reference(spark, tmp_path):
    rng = random.Random(6)
    parts = ["a ", "a ", "é ", "#|", "\n", " \r\n", "A "]
    texts = [
        "".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(70)
    ] + EDGE_CASE_TEXTS
    folder = write_data_folder(tmp_path, documents=make_document_table(texts))
    for text, row in zip(
        texts, rows(queries.quality_verdicts(spark, folder)), strict=True
    ):
        expected = reference_quality_metrics(text or "")
        assert row[1:] == (*expected, not expected[-1], None)


def test_chi_square_quantiles():
    assert chi_square_quantile(0.975, 2) == pytest.approx(7.3778, abs=1e-4)
    assert chi_square_quantile(0.999, 9) == pytest.approx(27.877, abs=1e-3)


def test_mcd_is_robust_to_20_percent_outliers_and_many_duplicates(spark):
    rng = np.random.default_rng(7)
    true_cov = np.array([[1, 0.9], [0.9, 1]])
    inliers = rng.multivariate_normal([5, -2], true_cov, 8000)
    contaminated = np.vstack(
        [inliers, rng.normal([8, -6], 0.3, (2000, 2)), np.zeros((9000, 2))]
    )
    cohorts = ["pure"] * len(inliers) + ["spoiled"] * len(contaminated) + ["tiny"]
    points_df = make_df(
        spark, cohort=cohorts, x=np.vstack([inliers, contaminated, [[0, 0]]]).tolist()
    )

    estimates = rows(mcd_estimates(points_df, [0.01, 0.01], min_points=50))
    assert [cohort for cohort, *_ in estimates] == ["pure", "spoiled"]
    for (_, centre, (a, b, c)), max_variance in zip(estimates, (1.1, 2)):
        cholesky = np.linalg.inv([[a, 0], [b, c]])
        estimated_cov = cholesky @ cholesky.T
        assert centre == pytest.approx([5, -2], abs=0.08)
        assert 0.9 < estimated_cov[0, 0] < max_variance
        assert estimated_cov / estimated_cov[0, 0] == pytest.approx(true_cov, abs=0.08)


def test_detects_outliers_per_language_and_source(spark):
    def make_text(seed):
        return generate_text(seed, 80 + seed % 200)

    # Uppercase some texts and inject symbols into others to create outliers.
    cases = [
        *((make_text(n), "en", "web", True) for n in range(500)),
        *((make_text(n).upper(), "en", "telegrams", True) for n in range(100)),
        *((make_text(n).upper(), "en", "web", False) for n in range(20)),
        *((make_text(n).replace(" ", "#$ "), "en", "web", False) for n in range(20)),
        (generate_text(1, 20_000), "en", "web", True),
        *[(make_text(1), "en", None, True)] * 2,
        (make_text(2).upper(), "en", None, False),
        (make_text(3), None, None, True),
        (make_text(3).upper(), None, None, False),
        (None, "en", "web", False),
    ]
    texts, langs, sources, expected = map(list, zip(*cases))
    result_df = evaluate_quality(documents(spark, texts, langs=langs, sources=sources))
    assert rows(result_df, "doc_id", "kept") == list(enumerate(expected))


def test_small_language_cohorts_fall_back_to_corpus_statistics(spark):
    clean_texts = [generate_text(n, 80 + n) for n in range(120)]
    # Synthetic low-quality input: many duplicates of a text with symbols after every word.
    noisy_texts = [generate_text(200, 100).replace(" ", "#$ ")] * 90
    result_df = evaluate_quality(
        documents(spark, clean_texts + noisy_texts, langs=["de", "fr", None] * 70)
    )
    assert rows(result_df, "doc_id", "kept") == [
        (n, n < len(clean_texts)) for n in range(210)
    ]
    assert result_df.filter("base_failed OR distance IS NULL").isEmpty()


def test_handles_null_and_duplicate_ids_and_empty_input(spark):
    docs = documents(spark, [generate_text(1)] * 3, ids=[1, 1, None])
    assert rows(evaluate_quality(docs), "doc_id", "kept") == [
        (1, True),
        (1, True),
        (None, True),
    ]
    assert evaluate_quality(docs.limit(0)).collect() == []


def test_lone_continuation_bytes_count_as_one_character_each(spark):
    # Deliberately corrupt: twelve words, each a lone UTF-8 continuation byte.
    invalid_hex = b" ".join(bytes([0x80 + n]) for n in range(12)).hex()
    docs = (
        documents(spark, [""])
        .drop("text")
        .selectExpr("*", f"string(X'{invalid_hex}') AS text")
    )
    assert rows(evaluate_quality(docs), "n_words", "word_chars", "base_failed") == [
        (12, 12, False)
    ]
