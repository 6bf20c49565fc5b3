"""Quality filtering with two fixed rules, followed by outlier detection per language and source.

Text statistics vary across languages and sites, so a distribution is fitted for each cohort. The
estimator is robust: it still detects outliers when they make up as much as 25% of a cohort.
"""

import math
from itertools import count
from string import ascii_uppercase, digits, punctuation, whitespace

import numpy as np
from pyspark.sql import DataFrame

from curbline.distributed.lookups import join_lookup
from curbline.distributed.scratch import spill
from curbline.functions.sql import column_map, double, aliased_columns
from curbline.llm.robust_covariance import (
    chi_square_quantile,
    mcd_estimates,
    squared_mahalanobis,
)
from curbline.llm.texts import map_texts, to_utf8_bytes

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MIN_COHORT_SIZE = 80
FALSE_POSITIVE_RATE = 1e-6

_REPEAT_NGRAM_SIZE = 5
_CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": ascii_uppercase.encode(),
    "n_digits": digits.encode(),
    "n_punctuation": punctuation.encode(),
}
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_CLASSES,
)
# Feature expressions, transformed to be roughly normal, mapped to their standard deviation floors
# (the variation tolerated in any cohort).
_FEATURES = {
    "ln(word_chars / n_words)": 0.08,
    "ln(n_distinct_words + 1) / ln(n_words + 1)": 0.03,
    "ln(n_words / n_lines)": 0.7,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.08,
    "asin(sqrt(n_digits / word_chars))": 0.1,
    "asin(sqrt(n_punctuation / word_chars))": 0.05,
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``lang`` and ``source`` with counts over its full text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_lines``
    counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a repeated 5-gram. All counts are zero for null or
    empty text. Invalid UTF-8 bytes count as replacement characters.
    """
    counts = map_texts(
        _compute_text_counts,
        ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS),
        to_utf8_bytes(),
    )
    cohort_cols = aliased_columns(lang="string(lang)", source="string(source)")
    stats = docs.select("doc_id", *cohort_cols, counts.alias("counts"))
    return stats.select("doc_id", "lang", "source", "counts.*")


def evaluate_quality(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
    false_positive_rate: float = FALSE_POSITIVE_RATE,
    min_cohort_size: int = MIN_COHORT_SIZE,
) -> DataFrame:
    """Return :func:`text_statistics` plus ``base_failed``, Mahalanobis ``distance`` and ``kept``.

    A text fails the fixed rules if it has fewer than ``min_words`` words or more than
    ``max_repeat_percent`` percent repeated words. Null and empty texts always fail. The rest are
    kept unless their distance from the cohort exceeds the cutoff that would reject a
    ``false_positive_rate`` fraction of normally distributed data.

    A (language, source) cohort with fewer than ``min_cohort_size`` distinct texts falls back to the
    estimate for its language, then for the whole corpus. The distance is null, and only the fixed
    rules apply, if the corpus is also too small. Null is treated as a regular language or source
    value, and null and duplicate ids are preserved. Long texts are not truncated. Other columns are
    ignored, and empty input returns no rows.
    """
    too_repetitive = f"100 * n_repeat_words > {max_repeat_percent:d} * n_words"
    features = (
        spill(text_statistics(docs))
        .withColumns(
            column_map(
                base_failed=f"n_words < {max(min_words, 1):d} OR {too_repetitive}"
            )
        )
        .withColumns(
            column_map(
                x=f"if(base_failed, NULL, array({', '.join(_FEATURES)}))",
                cohort="to_json(array(string(lang), string(source)))",
                language="to_json(array(string(lang)))",
            )
        )
    )
    cohort_levels = "array(cohort, language, 'corpus')"
    points = features.filter("NOT base_failed").selectExpr(
        f"explode({cohort_levels}) AS cohort", "x"
    )
    estimates = mcd_estimates(points, list(_FEATURES.values()), min_cohort_size)
    candidates = features.select("cohort", "language").distinct()
    candidates = candidates.selectExpr(
        "cohort", f"posexplode({cohort_levels}) AS (rank, basis)"
    )
    cohort_estimates = (
        candidates.join(estimates.withColumnRenamed("cohort", "basis"), "basis")
        .groupBy("cohort")
        .agg(
            *aliased_columns(
                centre="min_by(centre, rank)", whitening="min_by(whitening, rank)"
            )
        )
    )
    n_dims = len(_FEATURES)
    cutoff = math.sqrt(chi_square_quantile(1 - false_positive_rate, n_dims))
    return (
        join_lookup(
            features, cohort_estimates, ["cohort"], "left", values_per_row=n_dims**2
        )
        .withColumns(column_map(distance=f"sqrt({squared_mahalanobis(n_dims)})"))
        .withColumns(
            column_map(kept=f"NOT base_failed AND nvl(distance, 0) <= {double(cutoff)}")
        )
        .select(
            "doc_id",
            "lang",
            "source",
            *_COUNT_COLUMNS,
            "base_failed",
            "distance",
            "kept",
        )
    )


def _compute_text_counts(text: bytes) -> tuple[int, ...]:
    word_to_id = {}
    word_ids = np.fromiter(map(word_to_id.setdefault, text.split(), count()), np.int64)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(word_ids),
        len(text.decode(errors="replace")) - _count_chars(text, whitespace.encode()),
        len(word_to_id),
        _count_repeated_words(word_ids),
        len(lines),
        len(lines) - len(set(lines)),
        *(_count_chars(text, chars) for chars in _CHARACTER_CLASSES.values()),
    )


def _count_chars(text: bytes, chars: bytes) -> int:
    return len(text) - len(text.translate(None, chars))


def _count_repeated_words(word_ids: np.ndarray) -> int:
    """Count the words covered by a repeated n-gram.

    Each pass extends the n-grams by one word, reassigns their ids and prunes the unique ones.
    """
    starts = np.arange(len(word_ids) - _REPEAT_NGRAM_SIZE + 1)
    ngram_ids = word_ids[starts]
    for last_offset in range(1, _REPEAT_NGRAM_SIZE):
        extended_ids = ngram_ids * len(word_ids) + word_ids[starts + last_offset]
        _, ngram_ids, counts = np.unique(
            extended_ids, return_inverse=True, return_counts=True
        )
        starts = starts[counts[ngram_ids] > 1]
        ngram_ids = ngram_ids[counts[ngram_ids] > 1]
    covered = np.zeros(len(word_ids), bool)
    for offset in range(_REPEAT_NGRAM_SIZE):
        covered[starts + offset] = True
    return int(covered.sum())
