"""Tests for the pipeline on a small corpus with synthetic cases for each stage."""

import random
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS
from tests.support import assert_same_rows
from tieout.llm import (
    decontamination,
    embeddings,
    jobs,
    language,
    licenses,
    quality,
    shingles,
    tokens,
    toxicity,
)
from tieout.storage.scratch import materialize


def ids(df):
    return {row.doc_id for row in df.select("doc_id").collect()}


def test_each_filter_drops_its_target_and_keeps_clean_documents(spark, medium_dir):
    corpus_df = jobs.read_documents(spark, medium_dir)
    rng = random.Random(1)
    high_quality_df = corpus_df.join(
        jobs.read_corpus_table(spark, medium_dir, "labels").filter("quality = 1"),
        "doc_id",
    )
    words = " ".join(
        row.text
        for row in high_quality_df.filter("lang = 'en'").orderBy("doc_id").take(20)
    ).split()
    original, other = (" ".join(rng.choices(words, k=400)) for _ in range(2))
    benchmark_text = jobs.read_corpus_table(spark, medium_dir, "benchmark").first().text
    texts = [
        original,
        "12 34 ...",
        "spam " * 300,
        f"{original} and a few more words",
        f"{other}\n{benchmark_text}",
        *EDGE_CASE_TEXTS,
    ]
    injected_df = spark.createDataFrame(
        [(n, text, None, None, None) for n, text in enumerate(texts, 5000)],
        corpus_df.schema,
    )
    docs_df = materialize(
        corpus_df.union(injected_df).withColumns(
            dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
        ),
        "test",
    )

    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for expected_dropped_id, (_, stage) in enumerate(filter_stages, 5001):
        filtered_df = materialize(stage(spark, docs_df, medium_dir), "test")
        assert_same_rows(filtered_df, docs_df.join(filtered_df, "doc_id", "left_semi"))
        dropped_ids = ids(docs_df) - ids(filtered_df)
        docs_df = filtered_df
        assert dropped_ids & set(range(5000, 5005)) == {expected_dropped_id}
        assert expected_dropped_id > 5002 or not dropped_ids & ids(high_quality_df)
    assert ids(packing_stage(spark, docs_df, medium_dir)) == ids(docs_df)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, small_dir, stage):
    empty_df = jobs.read_documents(spark, small_dir).limit(0)
    assert dict(corpus_pipeline.STAGES)[stage](spark, empty_df, small_dir).isEmpty()


def test_pipeline_packs_documents_that_pass_all_filters(spark, small_dir):
    assert 130 < len(ids(corpus_pipeline.run(spark, small_dir))) < 180


def test_executor_code_unpickles_without_package_installed(tmp_path):
    models = (
        language.LanguageModel,
        quality.QualityModel,
        toxicity.ToxicityModel,
        tokens.Encoder,
    )
    functions = (decontamination._search_segment, embeddings._count_links)
    functions += (licenses._vectorize_passages, shingles._extract_shingles)
    unpickle_script = "import pickle, sys; sys.modules['tieout'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps((models, functions)),
        cwd=tmp_path,
        check=True,
    )
