"""Tests for tokenization, splitting documents into pieces, and sequence packing."""

import os
import random
import zlib
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_df, random_words
from tests.support import spark_conf, sorted_tuples
from tieout.llm import jobs, tokens
from tieout.llm.packing import (
    best_fit_decreasing,
    pack_sequences,
    plan_sequences,
    reduce_by_dominance,
    sequences,
    tokenize_into_pieces,
)

VOCABULARY_DIR = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER = Tokenizer.from_file(str(VOCABULARY_DIR / tokens.DEFAULT_VOCABULARY))
FRAGMENTS = [
    *" \n\t\r.,'1é×語 \u0085 \x1c\0",
    "  ",
    "the",
    "Word",
    "'s",
    "'ll",
    "<|endoftext|>",
    "ſɏ",
]
PIECE_SCHEMA = {
    "doc_id": pa.int64(),
    "piece": pa.int32(),
    "length": pa.int64(),
    "offset": pa.string(),
}
CAPACITY = 30
LENGTHS = st.lists(st.integers(1, CAPACITY) | st.integers(7, 14), max_size=9)


def ids_of(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def histogram(lengths):
    return np.bincount(np.array(lengths, int), minlength=CAPACITY + 1)


def expand_patterns(patterns):
    return [lengths for lengths, count in patterns for _ in range(count)]


@cache
def fewest_bins(lengths, loads=()):
    if not lengths:
        return len(loads)
    candidates = (
        (*loads[:n], load + lengths[0], *loads[n + 1 :])
        for n, load in enumerate((*loads, 0))
    )
    return min(
        fewest_bins(lengths[1:], tuple(sorted(candidate)))
        for candidate in candidates
        if max(candidate) <= CAPACITY
    )


@pytest.fixture(scope="module")
def encoder(spark):
    return tokens.Encoder(spark)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        max_size=5,
    )
)
def test_cached_encoding_matches_reference_tokenizer(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == list(map(ids_of, texts))


def test_encoding_stays_correct_when_cache_overflows(spark, monkeypatch):
    monkeypatch.setattr(tokens, "_SLOTS", 4)
    monkeypatch.setattr(tokens, "_REMEMBERED_IDS", 5)
    encoder = tokens.Encoder(spark)
    for text in ("one two three four five six", "six two seven", "seven") * 9:
        assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)


def test_encoder_rejects_non_byte_level_vocabulary(spark):
    with pytest.raises(ValueError, match="byte-level"):
        tokens.Encoder(spark, str(VOCABULARY_DIR / "word_bpe_49k.json"))


@settings(max_examples=600, deadline=None)
@given(LENGTHS)
def test_dominance_reduction_preserves_optimal_sequence_count(lengths):
    fixed_patterns, remaining_counts = reduce_by_dominance(histogram(lengths))
    remaining_lengths = tuple(
        np.repeat(np.arange(len(remaining_counts)), remaining_counts).tolist()
    )
    assert len(expand_patterns(fixed_patterns)) + fewest_bins(
        remaining_lengths[::-1]
    ) == fewest_bins(tuple(sorted(lengths)[::-1]))
    plan = expand_patterns(plan_sequences(histogram(lengths)))
    assert sorted(sum(plan, ())) == sorted(lengths) and all(
        sum(pattern) <= CAPACITY for pattern in plan
    )


def test_dominance_reduction_packs_singles_pairs_and_triples():
    fixed_patterns, remaining_counts = reduce_by_dominance(
        histogram([30, 29, 20, 10, 12, 9, 9])
    )
    assert (
        expand_patterns(fixed_patterns) == [(30,), (29,), (20, 10), (12, 9, 9)]
        and not remaining_counts.any()
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, CAPACITY), max_size=12).map(lambda lengths: lengths * 3))
def test_histogram_best_fit_matches_naive_best_fit(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        loads.append(0)
        loads[
            loads.index(max(load for load in loads if load + length <= CAPACITY))
        ] += length
    assert sorted(
        map(sum, expand_patterns(best_fit_decreasing(histogram(lengths))))
    ) == sorted(filter(None, loads))


def test_plan_size_is_bounded_for_large_corpus():
    counts = (
        np.random.default_rng(0).integers(1, 10**9, 2049)
        * 2048
        // (np.arange(2049) + 40)
    )
    counts[0] = 0
    plan = plan_sequences(counts)
    assert len(plan) < 3 * 2048
    assert (
        sum(pattern.sequences for pattern in plan)
        < 1.001 * (counts @ np.arange(2049)) / 2048
    )


def test_documents_round_trip_through_packed_sequences(spark, encoder):
    rng, capacity = random.Random(1), 64
    texts = [
        *EDGE_CASE_TEXTS,
        *(" the" * n for n in (62, 63, 64, 127)),
        *(" ".join(random_words(rng, n)) for n in range(60)),
    ]
    packed_df = pack_sequences(
        tokenize_into_pieces(documents(spark, texts), encoder, capacity), capacity
    )
    ids_by_sequence = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in sequences(packed_df).collect()
    }
    restored = [[] for _ in texts]
    for doc_id, piece, start, length, sequence_id, offset in sorted_tuples(
        packed_df.drop("ids")
    ):
        assert start == len(restored[doc_id]) and (length == capacity or piece == 0)
        restored[doc_id] += ids_by_sequence[sequence_id][offset : offset + length]
    assert restored == [[*ids_of(text), 0] for text in texts]
    assert max(map(len, ids_by_sequence.values())) == capacity and sum(
        map(len, ids_by_sequence.values())
    ) == sum(map(len, restored))
    assert (
        sorted(ids_by_sequence) == list(range(len(ids_by_sequence)))
        and len(ids_by_sequence) <= sum(map(len, restored)) / capacity + 3
    )


def test_packing_spreads_equal_length_pieces_across_tasks_and_preserves_columns(spark):
    pieces_df = make_df(
        spark,
        PIECE_SCHEMA,
        [(doc_id, 0, 10, "old") for doc_id in (*range(596), 5, 5, None, None)],
    )
    with spark_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        packed_df = pack_sequences(pieces_df, CAPACITY)
        rows = packed_df.withColumn("task", F.spark_partition_id()).collect()
    assert packed_df.columns == [
        *pieces_df.drop("offset").columns,
        "sequence_id",
        "offset",
    ]
    assert sorted((row.sequence_id, row.offset) for row in rows) == [
        (n, offset) for n in range(200) for offset in (0, 10, 20)
    ]
    assert max(Counter(row.task for row in rows).values()) < 200


def test_packing_handles_empty_input_and_rejects_oversized_piece(spark, encoder):
    assert pack_sequences(tokenize_into_pieces(documents(spark, []), encoder)).isEmpty()
    with pytest.raises(ValueError, match="length 31"):
        pack_sequences(make_df(spark, PIECE_SCHEMA, [(1, 0, 31, None)]), CAPACITY)


def test_manifest_matches_tokenized_corpus(spark, small_dir):
    ids_by_doc = {
        row.doc_id: [*ids_of(row.text), 0]
        for row in jobs.read_documents(spark, small_dir).collect()
    }
    rows = jobs.pack_training_sequences(spark, small_dir).collect()
    assert all(
        zlib.crc32(np.array(ids_by_doc[row.doc_id][row.start :][: row.length], "<u4"))
        == row.ids_crc32
        for row in rows
    )
    assert sum(row.length for row in rows) == sum(map(len, ids_by_doc.values()))
    assert (
        len({row.sequence_id for row in rows})
        <= sum(row.length for row in rows) / 2048 + 2
    )
