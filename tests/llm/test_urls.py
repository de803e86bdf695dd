"""Tests for URL rules, hostname segmentation and naive Bayes scoring. All URLs are synthetic."""

import math
from collections import Counter
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_df
from tests.support import sorted_tuples
from tieout.llm import jobs
from tieout.llm.urls import filter_urls, viterbi, count_words


def run_url_filter(spark, urls, **options):
    pages_df = make_df(
        spark, {"page_id": pa.int64(), "url": pa.string()}, enumerate(urls)
    )
    vocabulary = count_words(
        documents(
            spark,
            [
                "The best online garden news, as in roads and lucky win",
                *EDGE_CASE_TEXTS,
            ],
        )
    )
    return filter_urls(pages_df, vocabulary, **options).orderBy("page_id").collect()


@settings(deadline=None)
@given(
    st.text("abc", min_size=1, max_size=8),
    st.dictionaries(st.text("abc", min_size=1, max_size=3), st.integers(1, 20)),
)
def test_viterbi_finds_minimum_cost_segmentation(name, costs):
    def compute_cost(words):
        return sum(min(costs.get(word, math.inf), 8 + 3 * len(word)) for word in words)

    splits = (
        boundaries
        for count in range(len(name))
        for boundaries in combinations(range(1, len(name)), count)
    )
    words = viterbi(name, costs)
    assert "".join(words) == name
    assert compute_cost(words) == min(
        compute_cost(name[a:b] for a, b in pairwise((0, *boundaries, len(name))))
        for boundaries in splits
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.com/en/A?x=/y#z": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://example.com/en/1": ("example.com", "/en/1", "example.com/en/", "block"),
        "http://anexample.com/en/1": ("anexample.com", "/en/1", "com/", "allow"),
        "http://casino.example.com/EN/": (
            "casino.example.com",
            "/EN/",
            "com/",
            "allow",
        ),
        "://x.net/fr/a\nb": ("x.net", "/fr/a\nb", "net/fr/", "block"),
        "http://x.net:80/fr/": ("x.net:80", "/fr/", None, "allow"),
        "http://Ä.com?to=http://b.net/es/": ("Ä.com", "", None, "allow"),
        "x.net/fr/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        f"http://{'q' * 20_000}/": ("q" * 20_000, "/", None, "allow"),
    }
    assert [
        row[1:5]
        for row in run_url_filter(spark, [*cases, *cases], rules=jobs.DEFAULT_URL_RULES)
    ] == list(cases.values()) * 2


def test_segments_hostnames_and_learns_words_cooccurring_with_seed_terms(spark):
    spam_urls = [
        f"http://luckywin{word}.org/{n}"
        for n in range(10)
        for word in ("casino", "poker")
    ]
    benign_urls = [
        f"http://{name}.org/{n}"
        for n in range(30)
        for name in ("bestgardennews", "onlineroads")
    ]
    rows = run_url_filter(
        spark,
        [
            "http://zqbestonlinecasino24.org",
            "http://luckywin.org",
            *spam_urls,
            *benign_urls,
        ],
    )
    assert rows[0].host_words == ["zq", "best", "online", "casino", "org"]
    assert rows[-1].host_words == ["online", "roads", "org"]
    assert [row.verdict for row in rows[1:]] == ["block"] * 21 + ["allow"] * 60


def test_scores_match_multinomial_naive_bayes(spark):
    words = [
        ["win", "win", "news"],
        ["lucky", "win"],
        ["garden", "news"],
        ["best", "garden", "win"],
        ["news"],
    ]
    rows = run_url_filter(
        spark,
        [f"http://{host}/{'/'.join(path)}" for host, *path in words],
        is_unwanted=F.col("page_id") < 2,
    )
    overall_counts, spam_counts, benign_counts = (
        Counter(sum(subset, [])) for subset in (words, words[:2], words[2:])
    )

    def compute_likelihood(url_words, counts):
        return math.prod(
            (counts[w] + 10 * overall_counts[w] / overall_counts.total())
            / (counts.total() + 10)
            for w in url_words
        )

    odds = [
        3
        / 4
        * compute_likelihood(url_words, spam_counts)
        / compute_likelihood(url_words, benign_counts)
        for url_words in words
    ]
    assert [row.block_score for row in rows] == pytest.approx(
        [x / (1 + x) for x in odds]
    )


def test_empty_input_returns_no_rows(spark):
    assert run_url_filter(spark, []) == []


def test_classifier_flags_only_spam_hosts_in_crawl(spark, medium_dir):
    verdicts_df = jobs.classify_page_urls(spark, medium_dir)
    assert verdicts_df.count() == 250
    assert all(
        (score > 0.5) == ("-" in host)
        for host, score in sorted_tuples(verdicts_df, "host", "block_score")
    )
