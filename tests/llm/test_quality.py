"""Tests for the byte-level quality model and training data sampling. The low-quality texts are synthetic."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    evaluate_column,
    labels,
    random_words,
)
from tieout.llm import jobs
from tieout.llm.quality import QualityModel, fit_quality_model, initialize_model
from tieout.llm.training import sample_balanced


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    high_quality = [" ".join(random_words(rng, 60)) for _ in range(40)]
    low_quality = ["$$ ".join(random_words(rng, 60)) for _ in range(20)] + [
        f"{word} " * 50 for word in random_words(rng, 20)
    ]
    labels_df = labels(spark, [1] * 40 + [0] * 40 + [1, None])
    return fit_quality_model(
        documents(spark, [*high_quality, *low_quality, None, "unlabelled"]),
        labels_df,
        steps=100,
    )


def random_model():
    rng = np.random.default_rng(0)
    return QualityModel(
        *(
            rng.normal(0, 0.2, parameter.shape)
            for parameter in initialize_model(rng).parameters
        )
    )


def test_gradients_match_finite_differences():
    model = random_model()
    rng = np.random.default_rng(1)
    texts = [rng.bytes(700), b"ab " * 9 + rng.bytes(90), b""]
    targets = np.array([1, 0, 1])

    def compute_loss():
        return -np.log(np.abs(1 - targets - model.probabilities(texts))).mean()

    for parameter, gradient in zip(model.parameters, model.gradients(texts, targets)):
        step = rng.normal(0, 1e-7, parameter.shape)
        loss_before = compute_loss()
        parameter += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_score_depends_on_every_position_but_not_on_other_texts_in_batch():
    model, text = random_model(), b"a" * 1000
    perturbed_texts = [
        text[:offset] + b"XYZ" + text[offset + 3 :] for offset in range(len(text) - 2)
    ]
    baseline_score, *perturbed_scores = model.probabilities([text, *perturbed_texts])
    assert not np.isclose(perturbed_scores, baseline_score, rtol=0, atol=1e-9).any()
    assert model.probabilities([b"a" * 192, text, b"a"])[1] == pytest.approx(
        baseline_score
    )


def test_symbols_and_repeated_unseen_words_score_low(spark, model):
    rng = random.Random(2)
    clean_text = " ".join(random_words(rng, 3000))
    texts = [
        clean_text,
        "$$ ".join(random_words(rng, 50)),
        "pepeda " * 80,
        clean_text + "$$ ".join(random_words(rng, 9000)),
    ]
    assert [
        score > 0.5 for score in evaluate_column(spark, model.score("text"), texts)
    ] == [True, False, False, False]


def test_edge_case_texts_get_valid_probabilities_and_null_scores_as_empty(spark, model):
    scores = evaluate_column(spark, model.score("text"), EDGE_CASE_TEXTS * 2)
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]
    assert scores[: len(EDGE_CASE_TEXTS)] == pytest.approx(
        scores[len(EDGE_CASE_TEXTS) :], abs=2e-6
    )
    assert evaluate_column(spark, model.score("text"), []) == []


@pytest.mark.parametrize(("marks", "expected"), [([], 0.5), ([1, 1, None], 0.75)])
def test_model_falls_back_to_prior_when_a_class_is_missing(spark, marks, expected):
    model = fit_quality_model(
        documents(spark, "abc"[: len(marks)]), labels(spark, marks)
    )
    assert (
        evaluate_column(spark, model.score("text"), ["anything", None])
        == [expected] * 2
    )


def test_sample_is_balanced_bounded_and_deduplicated(spark):
    corpus_df = documents(
        spark, [f"text {n:04d}" for n in range(1000)] + ["copy"] * 500 + ["z" * 5000]
    )
    labels_df = labels(spark, [0] * 900 + [1] * 100 + [2] * 500 + [3])
    sample = sample_balanced(corpus_df, labels_df, max_rows=150, max_bytes=2000)
    counts = Counter(sample.labels.tolist())
    assert sample.population == {0: 900, 1: 100, 2: 500, 3: 1}
    assert (
        35 <= counts[0] <= 65
        and 35 <= counts[1] <= 65
        and (counts[2], counts[3]) == (1, 0)
    )
    assert (
        sample_balanced(corpus_df.repartition(5), labels_df, 150, 2000).texts
        == sample.texts
    )


def test_held_out_accuracy(spark, medium_dir):
    labels_df = jobs.read_corpus_table(spark, medium_dir, "labels")
    rows = jobs.score_quality(spark, medium_dir).join(labels_df, "doc_id").collect()
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for label in (0, 1):
        correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row.quality == label
        ]
        assert sum(correct) / len(correct) >= 0.9
    training_ids = {
        row.doc_id
        for row in jobs.read_training_labels(spark, medium_dir, "quality").collect()
    }
    assert training_ids == {row.doc_id for row in rows if not row.held_out}
    assert training_ids == {
        row.doc_id for row in rows if zlib.crc32(b"%d" % row.doc_id) % 5
    }
