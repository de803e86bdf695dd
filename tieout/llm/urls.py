"""URL filtering: explicit rules first, then naive Bayes over the words in the host and path.

Names such as ``bestonlinecasino`` are segmented with Viterbi under a unigram model. Multinomial naive Bayes is
trained on the words of all addresses (host plus path). Without labels, it is bootstrapped from seed words and
learns the words that co-occur with them (McCallum and Nigam, "Text classification by bootstrapping with
keywords", 1999). Both models are DataFrames applied through joins, so neither has a vocabulary size limit.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.frames import ascii_lower
from tieout.llm.text import NOT_ALPHANUMERIC, rebatch_by_size, split_words
from tieout.operators.skew import lookup_join
from tieout.storage.scratch import frees_scratch, materialize

# Keywords that flag a host as unwanted: adult content, gambling, online pharmacies, spam and advertising, piracy.
SEED_WORDS = (
    *("adult", "escort", "escorts", "hentai", "nude", "nudes", "porn", "porno", "xxx"),
    *(
        "bets",
        "betting",
        "casino",
        "casinos",
        "gambling",
        "jackpot",
        "lottery",
        "poker",
        "roulette",
        "slots",
    ),
    *("cialis", "pills", "steroids", "viagra"),
    *("ads", "adserver", "clickbait", "malware", "payday", "phishing", "spam"),
    *("keygen", "torrent", "torrents", "warez"),
)

MAX_WORD_LENGTH = 24

_LETTERS_PATTERN = r"[^\x00-\x60\x7B-\x7F]+"

# Unigram probability mass reserved for the seed words, which may not appear in the page texts.
_SEED_SHARE = 0.05

# Negative log probability of an out-of-vocabulary substring: a fixed cost plus a cost per letter.
_UNKNOWN_COST, _UNKNOWN_LETTER_COST = 8.0, 3.0

# Pseudo-count, in words, for smoothing each class towards the word distribution of all addresses.
_SMOOTHING = 10.0


class UrlRule(NamedTuple):
    """An allow or block rule that matches a host, including its subdomains, and a path prefix."""

    verdict: str
    host: str
    path: str


@frees_scratch
def filter_urls(
    pages: DataFrame,
    vocabulary: DataFrame,
    rules: Sequence[UrlRule] = (),
    seed_words: Sequence[str] = SEED_WORDS,
    is_unwanted: Column | None = None,
) -> DataFrame:
    """Classify the ``url`` of each ``page_id`` as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, the matching ``rule``, ``verdict``, ``host_words`` and the model's
    ``block_score``. The longest matching rule applies, with ties going to the first. If no rule matches, a score
    above 0.5 blocks the URL. A URL that is null or has no ``://`` gets an empty host and path; an address without
    words scores 0. There is one output row per input row, and addresses are deduplicated for training.

    Args:
        vocabulary: DataFrame with ``word`` and ``count``, as returned by ``count_words``.
        rules: A manually maintained list, compiled into a single expression.
        is_unwanted: Page labels. An unlabelled address is treated as unwanted if its host contains a seed word.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", "://([^/?#]*)([^?#]*)", group), F.lit(""))
        for group in (1, 2)
    )
    label = (F.lit(None) if is_unwanted is None else is_unwanted).cast("boolean")
    parsed = pages.select(
        "page_id",
        ascii_lower(host).alias("host"),
        path.alias("path"),
        label.alias("label"),
    )
    parsed = materialize(
        parsed.withColumn("address", F.unhex(F.md5(F.concat("host", "path")))), "urls"
    )

    addresses = parsed.groupBy("address", "host", "path").agg(
        F.bool_or("label").alias("label")
    )
    tokenized = _with_words(addresses, _compute_word_costs(vocabulary, seed_words))
    has_seed = F.arrays_overlap(
        "host_words", F.lit(list(seed_words)).cast("array<string>")
    )
    tokenized = materialize(
        tokenized.withColumn("label", F.coalesce("label", has_seed)), "addresses"
    )

    scores = tokenized.select("address", "host_words").join(
        _score_with_naive_bayes(tokenized), "address"
    )
    scored_pages = lookup_join(
        parsed, scores, ["address"], spread_by=["page_id"]
    ).fillna({"block_score": 0.0})
    return scored_pages.withColumn("fitting", _match_rule(rules)).select(
        "page_id",
        "host",
        "path",
        "fitting.rule",
        F.coalesce(
            "fitting.verdict",
            F.when(F.col("block_score") > 0.5, "block").otherwise("allow"),
        ).alias("verdict"),
        F.coalesce("host_words", F.array()).alias("host_words"),
        "block_score",
    )


def count_words(texts: DataFrame) -> DataFrame:
    """Return each ``word`` in the ``text`` column that is usable for URL segmentation, with its total ``count``."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, 4 << 20):
            words = split_words(batch["text"], NOT_ALPHANUMERIC + b"0123456789")
            yield pa.record_batch(
                {
                    "word": words.vocabulary.cast(pa.string()),
                    "count": np.bincount(words.codes),
                }
            )

    counts = texts.select(F.col("text").cast("string")).mapInArrow(
        count_partition, "word string, count long"
    )
    return (
        counts.filter(F.length("word") <= MAX_WORD_LENGTH)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def segment_names(names: DataFrame, costs: DataFrame) -> DataFrame:
    """Segment each distinct ``name`` into its most likely ``words``. ``cost`` is a word's negative log probability."""

    @F.arrow_udf("array<string>")
    def segment_batch(names: pa.Array, lattices: pa.Array) -> pa.Array:
        segmentations = (
            viterbi(name, dict(lattice or ()))
            for name, lattice in zip(names.to_pylist(), lattices.to_pylist())
        )
        return pa.array(segmentations, pa.list_(pa.string()))

    # Use a hash of the name as the join key to avoid copying a very long name to each of its substrings.
    names = materialize(
        names.select("name", F.xxhash64("name").alias("key")).distinct(),
        "different-names",
    )
    sliding_windows = F.regexp_extract_all(
        "name", F.lit(f"(?s)(?=(.{{1,{MAX_WORD_LENGTH}}})).")
    )
    suffixes = names.select("key", F.explode(sliding_windows).alias("tail"))
    substrings = F.transform(
        F.sequence(F.lit(1), F.length("tail")), lambda length: F.left("tail", length)
    )
    known_words = lookup_join(
        suffixes.select("key", F.explode(substrings).alias("word")),
        costs,
        ["word"],
        "inner",
    )
    lattices = known_words.groupBy("key").agg(
        F.map_from_entries(F.collect_set(F.struct("word", "cost"))).alias("lattice")
    )
    return names.join(lattices, "key", "left").select(
        "name", segment_batch("name", "lattice").alias("words")
    )


def viterbi(name: str, costs: dict[str, float]) -> list[str]:
    """Return the minimum-cost segmentation into known words and unknown substrings. Ties favour a longer last word."""
    best, unknown = [(0.0, 0)], (math.inf, 0)
    for stop in range(1, len(name) + 1):
        cost, start = min(unknown, (best[-1][0] + _UNKNOWN_COST, stop - 1))
        unknown = cost + _UNKNOWN_LETTER_COST, start
        starts = range(max(stop - MAX_WORD_LENGTH, 0), stop)
        known = (
            (best[start][0] + costs.get(name[start:stop], math.inf), start)
            for start in starts
        )
        best.append(min(unknown, *known))
    words, stop = [], len(name)
    while stop:
        words.append(name[best[stop][1] : stop])
        stop = best[stop][1]
    return words[::-1]


def _with_words(addresses: DataFrame, costs: DataFrame) -> DataFrame:
    """Return ``address``, ``label``, ``words`` and ``host_words`` for each address that contains letters."""
    host_names, path_names = (
        F.regexp_extract_all(ascii_lower(F.col(column)), F.lit(_LETTERS_PATTERN), 0)
        for column in ("host", "path")
    )
    exploded_names = F.posexplode(F.concat(host_names, path_names)).alias(
        "place", "name"
    )
    names = addresses.withColumn("host_names", F.size(host_names)).select(
        "address", "label", "host_names", exploded_names
    )
    names = materialize(names, "names")
    segmented = lookup_join(
        names, segment_names(names, costs), ["name"], spread_by=["address"]
    )
    host_entry = F.when(
        F.col("place") < F.col("host_names"), F.struct("place", "words")
    )
    return segmented.groupBy("address", "label").agg(
        F.flatten(F.collect_list("words")).alias("words"),
        F.flatten(F.sort_array(F.collect_list(host_entry))["words"]).alias(
            "host_words"
        ),
    )


def _compute_word_costs(vocabulary: DataFrame, seed_words: Sequence[str]) -> DataFrame:
    vocabulary = materialize(
        vocabulary.select("word", "count").filter(F.col("count") > 0), "vocabulary"
    )
    total = vocabulary.agg(F.sum("count")).first()[0] or 1
    seeds = vocabulary.sparkSession.range(1).select(
        F.explode(F.lit(list(seed_words)).cast("array<string>")),
        F.lit(_SEED_SHARE / max(len(seed_words), 1)),
    )
    probabilities = vocabulary.select(
        "word", (F.col("count") * (1 - _SEED_SHARE) / total).alias("share")
    ).union(seeds)
    return probabilities.groupBy("word").agg((-F.log(F.sum("share"))).alias("cost"))


def _score_with_naive_bayes(addresses: DataFrame) -> DataFrame:
    """Train naive Bayes on ``words`` and ``label``, and return a ``block_score`` for each ``address``."""
    label = F.col("label")
    word_count = F.size("words")
    words_per_class = (
        F.sum(F.when(in_class, word_count)) for in_class in (label, ~label)
    )
    totals = addresses.agg(F.count_if(label), F.count_if(~label), *words_per_class)
    positive_count, negative_count, positive_words, negative_words = (
        total or 0 for total in totals.first()
    )

    def log_likelihood(in_class: Column, class_words: int) -> Column:
        background_prob = F.count("*") / max(positive_words + negative_words, 1)
        return F.log(
            (F.count_if(in_class) + _SMOOTHING * background_prob)
            / (class_words + _SMOOTHING)
        )

    tokens = addresses.select("address", "label", F.explode("words").alias("word"))
    log_likelihood_ratio = log_likelihood(label, positive_words) - log_likelihood(
        ~label, negative_words
    )
    model = tokens.groupBy("word").agg(
        log_likelihood_ratio.alias("evidence"), F.count("*").alias("count")
    )
    model = materialize(model, "url-model")
    log_odds = F.sum("evidence") + math.log((positive_count + 1) / (negative_count + 1))
    scored_tokens = lookup_join(
        tokens, model, ["word"], spread_by=["address"], counts=model
    )
    return scored_tokens.groupBy("address").agg(
        F.round(0.5 + 0.5 * F.tanh(log_odds / 2), 9).alias("block_score")
    )


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    def build_rule_expr(rule: UrlRule) -> Column:
        matches = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        return F.when(
            matches,
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return F.coalesce(
        *map(build_rule_expr, longest_first),
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )
