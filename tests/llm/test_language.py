"""Test language identification. The small test cases use synthetic languages generated from syllables."""

import random
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, evaluate_column, make_df, random_words
from tests.support import sorted_tuples
from tieout.llm import jobs
from tieout.llm.language import fit_language_model

SCHEMA = {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
SYLLABLES = {
    "da": "sk og en er ik ej hv ød",
    "sv": "sk og en er ik äj kv öt",
    "es": "la de os ci ón ue ll ar",
    "pt": "la de os ci ão nh lh ar",
    "xx": "жи ла ко ми ру те",
}


def random_sentence(rng, lang, n_words=40):
    return " ".join(random_words(rng, n_words, SYLLABLES[lang]))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (n, random_sentence(rng, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 30)
    ]
    edge_case_rows = [
        (900, None, "da"),
        (901, "", "zz"),
        (902, "la de", None),
        (None, "sk og", "es"),
        rows[0],
    ]
    return fit_language_model(make_df(spark, SCHEMA, rows + edge_case_rows))


def test_predicts_family_then_distinguishes_related_languages(spark, model):
    assert [
        (family.languages, family.pair_weights.shape[1]) for family in model.families
    ] == [
        (("da", "sv"), 1),
        (("xx",), 0),
        (("es", "pt"), 1),
    ]
    rng = random.Random(2)
    languages = list(SYLLABLES) * 10
    predictions = evaluate_column(
        spark,
        model.predict("text"),
        [random_sentence(rng, lang, 12) for lang in languages],
    )
    assert [pred.lang for pred in predictions] == languages
    assert [pred.family for pred in predictions[:5]] == [
        "germanic",
        "germanic",
        "romance",
        "romance",
        "other",
    ]


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(3)
    text = f"{random_sentence(rng, 'da', 60_000)} {random_sentence(rng, 'pt', 240_000)}"
    assert evaluate_column(spark, model.predict("text")["lang"], [text]) == ["pt"]


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = evaluate_column(
        spark, model.predict("text"), [*EDGE_CASE_TEXTS, "語"]
    )
    assert [pred.lang == "und" for pred in predictions] == [
        True,
        True,
        True,
        False,
        True,
        False,
        False,
        False,
        False,
    ]
    assert all(
        0 <= pred.score <= 1 and (pred.score == 0) == (pred.lang == "und")
        for pred in predictions
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und"), ([(1, "la de", "es")], "es")]
)
def test_handles_empty_or_single_row_training_set(spark, rows, expected):
    model = fit_language_model(make_df(spark, SCHEMA, rows))
    assert evaluate_column(spark, model.predict("text")["lang"], ["sk og"]) == [
        expected
    ]
    assert evaluate_column(spark, model.predict("text"), []) == []


def test_held_out_accuracy(spark, medium_dir):
    rows = (
        jobs.predict_languages(spark, medium_dir)
        .join(jobs.read_documents(spark, medium_dir), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [row.lang == row.lang_pred for row in rows if row.held_out]
    assert len(rows) == 1000 and sum(is_correct) / len(is_correct) >= 0.99


def test_held_out_labels_do_not_leak_into_training(spark, small_dir):
    docs_df = jobs.read_documents(spark, small_dir)
    relabelled_df = docs_df.withColumn(
        "lang", F.expr("if(crc32(string(doc_id)) % 4 = 2, 'leak', lang)")
    )
    predictions = (
        docs_df.select(jobs.train_language_model(df).predict("text"))
        for df in (docs_df, relabelled_df)
    )
    assert sorted_tuples(next(predictions)) == sorted_tuples(next(predictions))
