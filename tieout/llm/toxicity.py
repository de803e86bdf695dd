"""A toxicity classifier regularised with counterfactual sentences.

The model is a noisy OR: every unigram, stem and bigram has a non-negative weight, and a text with total
weight h is toxic with probability 1 - exp(-h). A single insult is therefore not diluted by text length, and
because the weights are sparse, long clean texts do not accumulate noise.

Abusive text often mentions identity groups, so an unregularised model would learn the identity terms
themselves as toxic. Each labelled sentence with an identity term is therefore paired with copies that mention
other groups, and the squared difference in h within each pair is added to the loss (counterfactual logit
pairing: Garg et al., AIES 2019).
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.arrays import combine_hashes, distinct, find_in_sorted, run_indices
from tieout.llm.text import NOT_ALPHANUMERIC, hashes, iter_slices, split_words
from tieout.llm.training import sample_balanced

# Identity terms by category. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    ("female", "male", "transgender", "nonbinary"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("black", "white", "asian", "hispanic", "arab", "indigenous"),
    ("african", "american", "european", "chinese", "indian", "mexican"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "elderly"),
)

_STEM_BYTES = (5, 7)
_SWAPS_PER_SENTENCE = 4
_NEGLIGIBLE_WEIGHT = 1e-7

# Bias term: the total weight of a text with no known features.
_BASE_WEIGHT = 0.005


class _Incidence(NamedTuple):
    """Sparse binary text-by-feature matrix in coordinate (COO) format, with no duplicate entries."""

    texts: np.ndarray
    features: np.ndarray
    text_count: int
    feature_count: int

    def per_text(self, feature_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.texts, feature_values[self.features], self.text_count)

    def per_feature(self, text_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.features, text_values[self.texts], self.feature_count)

    def only(self, feature_mask: np.ndarray) -> "_Incidence":
        entry_mask = feature_mask[self.features]
        new_indices = np.cumsum(feature_mask, dtype=np.int32) - 1
        return _Incidence(
            self.texts[entry_mask],
            new_indices[self.features[entry_mask]],
            self.text_count,
            int(feature_mask.sum()),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: feature hashes in ascending order and their weights."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null or empty text gets the minimum, about 0.005."""

        @F.arrow_udf("double")
        def score_toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(texts))

        return score_toxicity(text)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return -np.expm1(
            -_BASE_WEIGHT
            - _build_incidence_matrix(texts, self.features).per_text(self.weights)
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    fairness: float = 10.0,
    sparsity: float = 1.0,
    ridge: float = 8.0,
    sample_rows: int = 6_000,
    sample_bytes: int = 24 << 20,
) -> ToxicityModel:
    """Minimise log loss with an elastic net penalty, plus ``fairness`` times the squared counterfactual differences.

    Rows with a null label or text are ignored, and texts are deduplicated. With fewer than two toxic examples
    the model has no features, and every text gets the minimum score.

    Args:
        documents: DataFrame with ``doc_id`` and ``text``.
        labels: DataFrame with ``doc_id`` and ``label`` (1 for toxic, 0 for clean).
        sparsity: L1 penalty per unit of weight.
        ridge: L2 penalty on half the squared weight. Spreads weight across insults that tend to co-occur.
        sample_rows: Maximum number of full texts in the training sample, roughly balanced across labels.
        sample_bytes: Maximum total size of the sampled texts, in bytes.
    """
    sample = sample_balanced(documents, labels, sample_rows, sample_bytes)
    toxic_texts, clean_texts = (
        sample.texts.filter(sample.labels == label) for label in (1, 0)
    )
    features = _select_recurring_features(toxic_texts)
    toxic_matrix = _build_incidence_matrix(toxic_texts, features)
    costs = sparsity + _compute_document_frequencies(clean_texts, features)
    pairs = generate_counterfactual_pairs(sample.texts.to_pylist(), identity_terms)
    removed, added = _compute_feature_diffs(pairs, features)

    # The loss is convex. Multiplicative updates (negative over positive gradient terms) keep the weights positive.
    weights = 0.01 / costs
    for _ in range(200):
        before = removed.per_text(weights)
        after = added.per_text(weights)
        clean_odds = 1 / np.expm1(
            np.minimum(_BASE_WEIGHT + toxic_matrix.per_text(weights), 50)
        )
        grad_neg = toxic_matrix.per_feature(clean_odds) + 2 * fairness * (
            removed.per_feature(after) + added.per_feature(before)
        )
        grad_pos = (
            costs
            + ridge * weights
            + 2 * fairness * (removed.per_feature(before) + added.per_feature(after))
        )
        weights = weights * np.clip((grad_neg / grad_pos) ** 0.25, 0.6, 1.5)
        is_active = weights > _NEGLIGIBLE_WEIGHT
        features, weights, costs = (
            features[is_active],
            weights[is_active],
            costs[is_active],
        )
        toxic_matrix = toxic_matrix.only(is_active)
        removed = removed.only(is_active)
        added = added.only(is_active)

    # The L2 penalty is meant to spread weight, not shrink it, so fit a global scale factor without it.
    totals = toxic_matrix.per_text(weights)
    diffs = removed.per_text(weights) - added.per_text(weights)

    def loss(scale: float) -> float:
        penalties = scale * costs @ weights + fairness * scale**2 * diffs @ diffs
        return penalties - np.log(-np.expm1(-_BASE_WEIGHT - scale * totals)).sum()

    return ToxicityModel(features, weights * min(np.geomspace(1, 8, 30), key=loss))


def generate_counterfactual_pairs(
    texts: Iterable[str], identity_terms: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Pair each sentence containing identity terms with several copies that swap them within their category."""
    substitutes = {
        term: [other for other in category if other != term]
        for category in identity_terms
        for term in category
    }
    rng = np.random.default_rng(0)
    for text in texts:
        for sentence in re.split(r"[.!?\n]+", text.lower()):
            words = re.findall(r"\w+", sentence)
            for _ in range(
                0 if substitutes.keys().isdisjoint(words) else _SWAPS_PER_SENTENCE
            ):
                swapped = [
                    rng.choice(substitutes[word]) if substitutes.get(word) else word
                    for word in words
                ]
                yield " ".join(words), " ".join(swapped)


def _compute_feature_diffs(
    pairs: Iterable[tuple[str, str]], features: np.ndarray
) -> tuple[_Incidence, _Incidence]:
    """Return the features removed and the features added by the swap in each sentence pair."""
    removed, added, pair_count, feature_count = (
        [np.empty(0, int)],
        [np.empty(0, int)],
        0,
        len(features),
    )
    for batch in batched(pairs, 4_096):
        matrices = (
            _build_incidence_matrix(pa.array(sentences), features)
            for sentences in zip(*batch)
        )
        before, after = (
            (pair_count + matrix.texts.astype(int)) * feature_count + matrix.features
            for matrix in matrices
        )
        removed.append(np.setdiff1d(before, after, assume_unique=True))
        added.append(np.setdiff1d(after, before, assume_unique=True))
        pair_count += len(batch)
    return tuple(
        _Incidence(
            *np.divmod(np.concatenate(indices), feature_count),
            pair_count,
            feature_count,
        )
        for indices in (removed, added)
    )


def _select_recurring_features(texts: pa.Array) -> np.ndarray:
    """Return the features that occur in at least two texts. Features unique to one text would only overfit."""
    seen = np.empty(0, np.uint64)
    recurring = [np.empty(0, np.uint64)]
    for chunk in iter_slices(texts):
        features = distinct(
            np.concatenate(
                [
                    feature_hashes
                    for feature_hashes, _, _ in _iter_feature_occurrences(texts[chunk])
                ]
            )
        )
        recurring.append(
            features[
                (_compute_document_frequencies(texts[chunk], features) > 1)
                | (find_in_sorted(seen, features) >= 0)
            ]
        )
        seen = distinct(np.concatenate([seen, features]))
    return distinct(np.concatenate(recurring))


def _compute_document_frequencies(texts: pa.Array, features: np.ndarray) -> np.ndarray:
    counts = np.zeros(len(features))
    for chunk in iter_slices(texts):
        counts += np.bincount(
            _build_incidence_matrix(texts[chunk], features).features,
            minlength=len(features),
        )
    return counts


def _build_incidence_matrix(texts: pa.Array, features: np.ndarray) -> _Incidence:
    coordinates = [np.empty((2, 0), np.int32)]
    for chunk in iter_slices(texts):
        flat_indices = []
        for feature_hashes, codes, text_indices in _iter_feature_occurrences(
            texts[chunk]
        ):
            columns = find_in_sorted(features, feature_hashes)[codes]
            is_known = columns >= 0
            flat_indices.append(
                (chunk.start + text_indices[is_known]) * len(features)
                + columns[is_known]
            )
        coordinates.append(
            np.array(
                np.divmod(distinct(np.concatenate(flat_indices)), len(features)),
                np.int32,
            )
        )
    return _Incidence(*np.concatenate(coordinates, axis=1), len(texts), len(features))


def _iter_feature_occurrences(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each feature type, yield the feature hashes plus the hash index and text index of every occurrence."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    text_indices = run_indices(words.counts)
    vocab_hashes = hashes(words.vocabulary)
    yield vocab_hashes, words.codes, text_indices
    for length in _STEM_BYTES:
        stems = pc.binary_slice(words.vocabulary, 0, length).dictionary_encode()
        yield hashes(stems.dictionary) + np.uint64(length), stems.indices.to_numpy()[
            words.codes
        ], text_indices
    word_hashes = vocab_hashes[words.codes]
    is_bigram = text_indices[1:] == text_indices[:-1]
    yield combine_hashes(word_hashes[:-1], word_hashes[1:]), np.flatnonzero(
        is_bigram
    ), text_indices[1:][is_bigram]
