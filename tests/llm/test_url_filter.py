"""Tests for URL filter rules and character n-gram models. All URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from curbline.llm import queries
from curbline.llm.url_filter import Rule, apply_rules, fit_url_model, classify_urls
from tests.llm.corpus import write_data_folder, rows, with_clashing_columns
from tests.support import make_df

MATCHED_URL_CASES = [
    (
        "https://WWW.Example.ORG/es/1?a#b",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
    ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("://com/de/\n?u=http://a.org/", "com", "/de/\n", "com/de/", "block"),
    (
        "http://É.com/fr/" + "a" * 50_000,
        "É.com",
        "/fr/" + "a" * 50_000,
        "com/fr/",
        "allow",
    ),
]
UNMATCHED_URL_CASES = [
    ("http://example.org?next=/es/", "example.org", ""),
    ("http://example.org:80/es/", "example.org:80", "/es/"),
    ("http://telecom/de/", "telecom", "/de/"),
    ("example.org/es/", "", ""),
    ("", "", ""),
    (None, "", ""),
]


def make_page_table(urls, ids=None):
    ids = pa.array(range(len(urls)) if ids is None else ids, pa.int64())
    return with_clashing_columns(
        pa.table({"page_id": ids, "url": pa.array(urls, pa.string())})
    )


def generate_urls(topic_words, domain, n_urls):
    rng = random.Random(domain)
    words = topic_words.split()
    triples = (rng.choices(words, k=3) for _ in range(n_urls))
    return [f"http://{a}.{domain}/{b}-{c}/{rng.randrange(999)}" for a, b, c in triples]


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, tmp_path):
    urls = [case[0] for case in MATCHED_URL_CASES + UNMATCHED_URL_CASES]
    classified_df = queries.classify_page_urls(
        spark, write_data_folder(tmp_path, pages=make_page_table(urls))
    )
    actual = [
        row[1:]
        for row in rows(classified_df, "page_id", "host", "path", "rule", "verdict")
    ]
    assert actual[: len(MATCHED_URL_CASES)] == [case[1:] for case in MATCHED_URL_CASES]
    assert [row[:3] for row in actual[len(MATCHED_URL_CASES) :]] == [
        (*case[1:], None) for case in UNMATCHED_URL_CASES
    ]
    assert {row[3] for row in actual} == {"allow", "block"}


def test_block_rule_takes_precedence_on_tie(spark):
    pages_df = spark.createDataFrame(make_page_table(["http://a.test/"]))
    rules = [Rule("allow", "a.test"), Rule("block", "a.test")]
    assert rows(apply_rules(pages_df, rules), "verdict") == [("block",)]


def test_unmatched_urls_are_classified_by_the_model(spark):
    benign_words = "library science garden history recipe"
    spam_words = "casino jackpot pills bonus poker"
    matched_urls = generate_urls(benign_words, "one.test", 300) + generate_urls(
        spam_words, "two.test", 300
    )
    unmatched_urls = generate_urls(benign_words, "new.test", 50) + generate_urls(
        spam_words, "new.test", 50
    )
    pages_df = spark.createDataFrame(make_page_table(matched_urls + unmatched_urls))
    classified_df = classify_urls(
        pages_df, [Rule("allow", "one.test"), Rule("block", "two.test")]
    )
    _, verdicts, probabilities = zip(
        *rows(classified_df, "page_id", "verdict", "block_probability")
    )
    assert list(verdicts[600:]) == ["allow"] * 50 + ["block"] * 50
    assert max(probabilities[:300]) < 0.1 and min(probabilities[300:600]) > 0.9


def test_uninformative_labels_calibrate_to_base_rate(spark):
    urls = generate_urls("library science garden history recipe", "one.test", 3000)
    model = fit_url_model(
        make_df(spark, url=urls, rejected=[n % 5 == 0 for n in range(3000)])
    )
    eval_urls = [
        url.encode() for url in generate_urls("science garden recipe", "one.test", 200)
    ]
    log_ratios = model.rejected.log_likelihoods(
        eval_urls
    ) - model.accepted.log_likelihoods(eval_urls)
    probabilities = [
        1 / (1 + math.exp(-model.slope * log_ratio - model.intercept))
        for log_ratio in log_ratios
    ]
    assert sum(probabilities) / 200 == pytest.approx(0.2, abs=0.06)


def test_likelihoods_match_reference_witten_bell_smoothing(spark):
    urls = generate_urls("ab ba abba", "test", 80)
    examples_df = make_df(spark, url=urls, rejected=[n % 2 == 0 for n in range(80)])
    next_char_counts = defaultdict(Counter)
    for (url,) in rows(
        examples_df.filter("rejected AND pmod(xxhash64(url), 5) > 0"), "url"
    ):
        for end in range(2, len(padded := f"^^{url}$")):
            for order in range(3):
                next_char_counts[padded[end - order : end]][padded[end]] += 1

    log_likelihood = 0
    for end in range(2, len(padded := "^^http://abz.test/ba$")):
        prob = 1 / 256
        for counts in (
            next_char_counts[padded[end - order : end]] for order in range(3)
        ):
            if counts.total() >= 3:
                prob = (counts[padded[end]] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
        log_likelihood += math.log(prob)
    model = fit_url_model(examples_df, max_order=2)
    (actual,) = model.rejected.log_likelihoods([padded[2:-1].encode()])
    assert actual == pytest.approx(log_likelihood / (len(padded) - 2))
    assert 0 < len(fit_url_model(examples_df, max_grams=200).rejected.grams) <= 200


def test_high_order_ngrams_of_a_rare_host_are_retained(spark):
    common_host_urls = generate_urls(
        "library science garden history recipe", "one.test", 30_000
    )
    urls = common_host_urls + [f"http://quixz.test/{n}" for n in range(6)]
    urls += generate_urls("casino poker", "two.test", 20)
    model = fit_url_model(
        make_df(spark, url=urls, rejected=["two.test" not in url for url in urls])
    )
    assert int.from_bytes(b"\x01quixz.", "big") in model.rejected.grams


def test_ngrams_beyond_broadcast_limit_contribute_to_scores(scattered):
    urls = generate_urls("library science garden history recipe", "one.test", 300)
    examples_df = make_df(
        scattered, url=urls, rejected=["garden" in url for url in urls]
    )
    full_model = fit_url_model(examples_df)
    capped_model = fit_url_model(examples_df, max_grams=200)
    assert (capped_model.slope, capped_model.intercept) == pytest.approx(
        (full_model.slope, full_model.intercept)
    )
    pages_df = scattered.createDataFrame(
        make_page_table(
            urls + [case[0] for case in MATCHED_URL_CASES + UNMATCHED_URL_CASES]
        )
    )
    expected, actual = (
        rows(model.with_log_ratio(pages_df)) for model in (full_model, capped_model)
    )
    assert [row[:-1] for row in actual] == rows(pages_df)
    assert [row[-1] for row in actual] == pytest.approx([row[-1] for row in expected])
    assert capped_model.with_log_ratio(pages_df.limit(0)).collect() == []


def test_unmatched_urls_default_to_allow_when_a_training_class_is_missing(spark):
    pages_df = spark.createDataFrame(
        make_page_table(["http://a.test/", None, None], ids=[None, 1, 1])
    )
    rules = [Rule("block", "a.test")]
    assert rows(classify_urls(pages_df, rules), "page_id", "verdict", "log_ratio") == [
        (1, "allow", None),
        (1, "allow", None),
        (None, "block", None),
    ]
    assert classify_urls(pages_df.limit(0), rules).collect() == []
