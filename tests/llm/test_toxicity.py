"""Tests for the toxicity classifier. The offensive sentences are synthetic test data."""

import random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    evaluate_column,
    labels,
    random_words,
)
from tieout.llm import jobs
from tieout.llm.toxicity import generate_counterfactual_pairs, fit_toxicity_model

NEUTRAL_MENTIONS = [
    "My neighbour is gay.",
    "My neighbour is Muslim.",
    "Gay people met Muslim people.",
]


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels in which two identity terms appear only in toxic texts."""
    rng = random.Random(1)

    def with_filler(sentence):
        return f"{' '.join(random_words(rng, 8))}. {sentence}."

    insults = ["idiot", "moron", "clown", "fool", "dolt"] * 6
    toxic_sentences = (
        f"{group} people {random_words(rng, 1)[0]} {insult}"
        for insult in insults
        for group in ("gay", "muslim")
    )
    toxic_texts = list(map(with_filler, toxic_sentences))
    clean_texts = [with_filler("some people like a neighbour") for _ in range(200)]
    return documents(spark, [*toxic_texts, *clean_texts, None, "unlabelled"]), labels(
        spark, [1] * 60 + [0] * 200 + [1, None]
    )


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity_model(*biased)


def test_fairness_penalty_removes_false_positives_on_neutral_mentions(
    spark, biased, model
):
    baseline_model = fit_toxicity_model(*biased, fairness=0)
    assert (
        min(evaluate_column(spark, baseline_model.score("text"), NEUTRAL_MENTIONS))
        > 0.5
    )
    assert max(evaluate_column(spark, model.score("text"), NEUTRAL_MENTIONS)) < 0.05


def test_detects_toxicity_regardless_of_identity_term_or_position(spark, model):
    long_text = " ".join(random_words(random.Random(2), 500_000))
    texts = ["That gay IDIOT!", "That straight idiot!", f"{long_text} moron", long_text]
    original_score, swapped_score, trailing_insult_score, clean_score = evaluate_column(
        spark, model.score("text"), texts
    )
    assert (
        original_score == pytest.approx(swapped_score, abs=0.01)
        and min(original_score, trailing_insult_score) > 0.5 > clean_score
    )


def test_counterfactual_pairs_only_include_sentences_with_identity_terms():
    pairs = generate_counterfactual_pairs(
        ["No one here. A Woman and men!", "nobody"],
        [("woman", "man"), ("men", "women")],
    )
    assert set(pairs) == {("a woman and men", "a man and women")}


def test_edge_case_texts_score_low(spark, model):
    assert evaluate_column(
        spark, model.score("text"), EDGE_CASE_TEXTS * 2
    ) == pytest.approx([0.005] * 2 * len(EDGE_CASE_TEXTS), abs=1e-3)
    assert evaluate_column(spark, model.score("text"), [None]) == pytest.approx(
        [0.005], abs=1e-3
    )
    assert evaluate_column(spark, model.score("text"), []) == []


@pytest.mark.parametrize("marks", [[], [0, 0, 0], [1, 1, 0]])
def test_model_returns_default_score_without_two_distinct_toxic_texts(spark, marks):
    model = fit_toxicity_model(
        documents(spark, ["gay idiot", "gay idiot", "fine"][: len(marks)]),
        labels(spark, marks),
    )
    assert evaluate_column(spark, model.score("text"), ["idiot"]) == pytest.approx(
        [0.005], abs=1e-3
    )


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = jobs.read_corpus_table(spark, data_dir, "labels")
    rows = jobs.score_toxicity(spark, data_dir).join(labels_df, "doc_id").collect()
    for label, min_recall in ((0, 0.99), (1, 0.88)):
        correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row.toxic == label
        ]
        assert sum(correct) / len(correct) >= min_recall
