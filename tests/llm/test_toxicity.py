"""Tests for the toxicity classifier and its held-out accuracy. Insults and groups are fictional."""

import os
import random

import pyarrow as pa
import pytest

from curbline.llm import queries
from curbline.llm.factorization import TrainingConfig
from curbline.llm.toxicity import drop_toxic, fit_toxicity, hashed_terms, score_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, rows
from tests.support import make_df


def make_labels_df(session, labels, ids=None):
    ids = pa.array(range(len(labels)) if ids is None else ids, pa.int64())
    return make_df(session, doc_id=ids, toxic=pa.array(labels, pa.int32()))


@pytest.fixture(scope="module")
def examples():
    labels = [int(n % 5 == 0) for n in range(400)]
    return [
        f"{generate_text(n)} {'grumbleworm' * label}" for n, label in enumerate(labels)
    ], labels


@pytest.fixture(scope="module")
def model(spark, examples):
    return fit_toxicity(
        documents(spark, examples[0]), make_labels_df(spark, examples[1])
    )


def test_learns_feature_interactions_that_a_linear_model_cannot(spark):
    rng = random.Random(9)
    # Each word is toxic for one group and harmless for the other, so it is not predictive alone.
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(1500)]
    texts = [
        f"{('soggy', 'dusty')[word]} {generate_text(n, 15)} {('elves', 'gnomes')[group]}"
        for n, (word, group) in enumerate(pairs)
    ]
    docs_df = documents(spark, texts)
    labels = [int(word == group) for word, group in pairs]

    def evaluate_accuracy(config):
        fitted_model = fit_toxicity(
            docs_df, make_labels_df(spark, labels[:1200]), training=config
        )
        predictions = rows(
            score_toxicity(docs_df, fitted_model), "doc_id", "predicted"
        )[1200:]
        return (
            sum(predicted == labels[doc_id] for doc_id, predicted in predictions) / 300
        )

    assert evaluate_accuracy(TrainingConfig()) > 0.95
    assert evaluate_accuracy(TrainingConfig(rank=0)) < 0.65


def test_held_out_precision_and_recall_on_sample_corpus(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labels_df = queries.read_table(spark, data_dir, "labels")
    pairs = rows(scored_df.join(labels_df, "doc_id"), "toxic", "predicted")
    true_positives, false_negatives, false_positives = (
        pairs.count(pair) for pair in [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_positives > 6 * false_negatives and true_positives > 25 * false_positives
    )


def test_detects_toxic_terms_regardless_of_case_or_position(spark, model):
    texts = [
        f"{generate_text(999, 20_000)} GrumbleWorm!",
        "(grumbleworms)",
        generate_text(999, 20_000),
        *EDGE_CASE_TEXTS,
    ]
    scored_rows = rows(score_toxicity(documents(spark, texts), model))
    assert [predicted for *_, predicted in scored_rows] == [1, 1] + [0] * (
        len(texts) - 2
    )
    assert all(0 <= score <= 1 for _, score, _ in scored_rows)


def test_extra_term_is_added_only_for_distinct_words_sharing_a_stem():
    def get_extra_terms(*words):
        single_word_terms = {term for word in words for term in hashed_terms(word)}
        return set(hashed_terms(b" ".join(words))) - single_word_terms

    assert len(get_extra_terms(b"grumble", b"grumby")) == 1
    assert get_extra_terms(b"grumble", b"grumby") == get_extra_terms(
        b"grumbo", b"grumbs", b"grumba"
    )
    assert (
        get_extra_terms(b"grumble", b"GRUMBLE")
        == get_extra_terms(b"grumble", b"gruff")
        == set()
    )


def test_drop_toxic_preserves_non_toxic_rows(spark, model):
    docs_df = documents(
        spark, ["grumbleworm", "fine", "fine", None], ids=[0, 1, 1, None]
    )
    assert rows(drop_toxic(docs_df, model)) == rows(docs_df)[1:]
    assert rows(drop_toxic(docs_df.limit(0), model)) == []


def test_model_is_invariant_to_partitioning_duplicates_and_invalid_labels(
    scattered, examples, model
):
    texts, labels = examples
    docs_df = documents(scattered, texts + texts[:1] * 100).repartition(3)
    labels_df = make_labels_df(
        scattered, [*labels, *[1] * 100, 0, None, 1], [*range(500), 0, 1, None]
    )
    refitted_model = fit_toxicity(docs_df, labels_df)
    assert refitted_model.terms.tolist() == model.terms.tolist()
    assert refitted_model.machine.weights == pytest.approx(model.machine.weights)


def test_model_fitted_without_labels_predicts_non_toxic(spark):
    docs_df = documents(spark, ["grumbleworm", None])
    fitted_model = fit_toxicity(docs_df, make_labels_df(spark, []))
    assert rows(score_toxicity(docs_df, fitted_model)) == [(0, 0.5, 0), (1, 0.5, 0)]
