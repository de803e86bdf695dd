"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    reference_connected_components,
)
from tests.support import assert_same_rows, run_sql, spark_conf, sorted_tuples
from tieout.definitions import load_definition
from tieout.llm import jaccard, jobs
from tieout.llm.jaccard import JaccardJoin, near_duplicate_groups


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    )


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 2)] = random_words(
            rng, rng.randint(0, 2)
        )
    return words


def families():
    """Generate chains of edited copies of varying length, some sharing a footer, and pairs right at the thresholds."""
    rng, texts = random.Random(1), []
    footer = random_words(rng, 25)
    for length in (1, 2, 3, 6, 12, 30, 60, 120, 250):
        variants = [random_words(rng, length) + footer * (length in (6, 12, 60))]
        for _ in range(30):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randint(0, 1 + length // 50)
                )
            )
        texts += map(" ".join, variants)
    for prefix, lengths in {"p": (12, 11), "q": (14, 12), "r": (11, 10)}.items():
        texts += [" ".join(f"{prefix}{n}" for n in range(length)) for length in lengths]
    texts += [
        "Same  Text\there",
        "same text\nhere",
        "Ärger",
        "ärger",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "similarity", "settings"),
    [
        (3, "0.9", {}),
        (
            5,
            "0.8",
            {
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.tieout.rowsPerTask": "40",
            },
        ),
        (1, "0.5", {}),
    ],
)
def test_links_and_components_match_brute_force(
    spark, monkeypatch, width, similarity, settings
):
    monkeypatch.setattr(jaccard, "_TILE_SIDE", 10)
    texts = families()
    shingle_sets = [shingles(text, width) for text in texts]
    expected_links = {
        (left_id, right_id, len(a & b), len(a | b))
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if a and len(a & b) >= Fraction(similarity) * len(a | b)
    }
    expected_components = reference_connected_components(
        range(len(texts)), (link[:2] for link in expected_links)
    )
    representatives = {shingle_sets.index(shingle_set) for shingle_set in shingle_sets}

    with spark_conf(spark, settings):
        join = JaccardJoin(documents(spark, texts), width, float(similarity))
        assert sorted_tuples(join.components()) == [
            (n, len(shingle_sets[n]), expected_components[n]) for n in range(len(texts))
        ]
        actual_links = sorted(
            (*sorted(row[:2]), *row[2:]) for row in join.links().collect()
        )
    assert actual_links == sorted(
        link for link in expected_links if representatives.issuperset(link[:2])
    )
    assert len(sorted_tuples(join.postings.select("matches").distinct())) >= 3


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark):
    words = random_words(random.Random(2), 200)
    texts = [
        " ".join([*words[: n % 200], f"own{n}", *words[n % 200 :]]) for n in range(1000)
    ]
    # The excerpt shares posting lists with the cluster but is not a member of it.
    texts += [" ".join(words)] * 1000 + [" ".join(words[:140])]
    pair_counts = []
    original_verify = JaccardJoin._verified

    def verify_spy(join, pairs):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs)

    with patch.object(JaccardJoin, "_verified", verify_spy):
        groups_df = near_duplicate_groups(documents(spark, texts))
    assert sorted_tuples(groups_df, "component_id") == [(0,)] * 2000 + [(2000,)]
    assert sum(pair_counts) <= 1000


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    docs_df = documents(
        spark, ["a b", "a b", "a b", "a b", "c", None], [None, 7, 7, 3, 9, 1]
    )
    expected = [(None, 1, None), (1, 0, 1), (3, 1, 3), (7, 1, 3), (7, 1, 3), (9, 1, 9)]
    assert sorted_tuples(near_duplicate_groups(docs_df)) == expected
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_job_matches_sql_definition(spark, medium_dir):
    assert_same_rows(
        jobs.jaccard_groups(spark, medium_dir),
        run_sql(load_definition("jaccard_groups"), medium_dir),
    )
