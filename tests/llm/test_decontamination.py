"""Test the positional index against a brute-force search. The benchmark items defined here are synthetic."""

import random

import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_df
from tests.support import assert_same_rows, run_sql, sorted_tuples
from tieout.definitions import load_definition
from tieout.llm import jobs
from tieout.llm.decontamination import PositionalIndex, measure_contamination


def make_benchmark_df(spark, items):
    return make_df(spark, {"item_id": pa.int64(), "text": pa.string()}, items)


def find_occurrences(words, phrase, slop):
    for start in (position for position, word in enumerate(words) if word == phrase[0]):
        for stop in range(
            start + len(phrase), min(start + len(phrase) + slop, len(words)) + 1
        ):
            window = iter(words[start:stop])
            if all(word in window for word in phrase):
                yield start, stop, stop - start == len(phrase)
                break


@pytest.mark.parametrize(("slop", "block_bytes"), [(0, 200), (2, 10_000)])
def test_phrase_and_proximity_matches(spark, tmp_path, slop, block_bytes):
    rng = random.Random(1)
    tokenized_docs = [rng.choices("aaaabbcdé", k=rng.randint(0, 40)) for _ in range(80)]
    phrases = {
        " ".join(rng.choices("aabbcdéz", k=rng.randint(1, 6))) for _ in range(60)
    }
    PositionalIndex.build(
        documents(spark, map(", ".join, tokenized_docs)),
        str(tmp_path / "index"),
        segment_bytes=400,
    )
    queries_df = make_df(
        spark,
        {"phrase": pa.string()},
        [(phrase,) for phrase in (*phrases, *phrases, None)],
    )
    assert sorted_tuples(
        PositionalIndex.open(spark, str(tmp_path / "index")).search(
            queries_df, slop, block_bytes
        )
    ) == sorted(
        (doc_id, phrase, *occurrence)
        for doc_id, words in enumerate(tokenized_docs)
        for phrase in phrases
        for occurrence in find_occurrences(words, phrase.split(), slop)
    )


def test_reports_exact_and_near_hits_per_document(spark):
    items = [(9, "One two three four."), (10, "two three four"), (10, "Short item")]
    items += [(None, "no id"), (3, None), (4, "?")]
    texts = [
        "ONE_two-three\nfour five; one two three",
        "one two and three",
        "ends with one two",
        "three, a short item",
        "ab " * 900_000 + "short item",
        "no id",
    ]
    result_df = measure_contamination(
        PositionalIndex.build(documents(spark, texts)),
        make_benchmark_df(spark, items * 2),
        width=3,
        slop=1,
    )
    assert sorted_tuples(result_df) == [
        (0, 8, 7, ["10", "9"], 0),
        (1, 4, 0, [], 1),
        (2, 4, 0, [], 0),
        (3, 4, 2, ["10"], 0),
        (4, 900_002, 2, ["10"], 0),
        (5, 2, 2, [], 0),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    index = PositionalIndex.build(
        documents(
            spark,
            [*EDGE_CASE_TEXTS, "x", "x", "x"],
            [*range(len(EDGE_CASE_TEXTS)), 20, 20, None],
        )
    )
    actual = sorted_tuples(
        measure_contamination(index, make_benchmark_df(spark, [(1, "X")])),
        "n_words",
        "n_hit",
    )
    assert actual == sorted(
        [(0, 0)] * 3
        + [(1, 1), (2, 0), (2, 0), (1, 0), (60_000, 0), (1, 1), (1, 1), (1, 0)]
    )
    for items in ([], [(1, "words that no document has")]):
        assert (
            sorted_tuples(
                measure_contamination(index, make_benchmark_df(spark, items)), "n_hit"
            )
            == [(0,)] * 11
        )
    assert measure_contamination(
        PositionalIndex.build(documents(spark, [])),
        make_benchmark_df(spark, [(1, "x")]),
    ).isEmpty()
    assert (
        measure_contamination(
            PositionalIndex.build(documents(spark, [None])),
            make_benchmark_df(spark, [(1, "x")]),
        ).count()
        == 1
    )


def test_job_matches_sql_definition(spark, medium_dir):
    expected = run_sql(load_definition("benchmark_contamination"), medium_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(
        jobs.benchmark_contamination(spark, medium_dir).drop("n_near"), expected
    )
