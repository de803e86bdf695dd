"""Language identification with a hierarchical classifier.

One-vs-rest linear support vector machines (SVMs) first predict the language family. One-vs-one SVMs then vote
on the language within that family, so each classifier specializes in separating two closely related languages.
Features are the square roots of the relative frequencies of hashed byte n-grams, computed over the full text.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.arrays import run_offsets, sigmoid
from tieout.llm.text import as_bytes, iter_slices
from tieout.llm.training import sample_balanced

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Unlisted languages are grouped into the "other" family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indo-iranian": ("bn", "fa", "hi", "mr", "ne", "pa", "ur"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "austronesian": ("id", "jv", "ms", "tl"),
}

_FEATURE_BITS = 12
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_SIZE = 4
_CHUNK_BYTES = 1 << 18

# Training data is augmented with a short excerpt of each text, so that margins also hold for short texts.
_EXCERPT_WORDS = (2, 4, 8, 16)

# Sigmoid scale for converting SVM margins to probabilities: a margin of 1 maps to 0.98.
_SCORE_SCALE = 4.0


@dataclass(frozen=True)
class LanguageFamily:
    """One-vs-one classifier for a language family, with one weight column per language pair."""

    name: str
    languages: tuple[str, ...]
    pair_weights: np.ndarray

    def vote(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the language with the most votes and its pairwise-coupling probability, which also breaks ties."""
        margins = features @ self.pair_weights
        votes, odds_against = np.zeros((2, len(features), len(self.languages)))
        for margin, pair in zip(
            margins.T.astype(float), combinations(range(len(self.languages)), 2)
        ):
            for lang_idx, signed_margin in zip(pair, (margin, -margin)):
                votes[:, lang_idx] += signed_margin > 0
                odds_against[:, lang_idx] += np.exp(-_SCORE_SCALE * signed_margin)
        probabilities = 1 / (1 + odds_against)
        best_idx = np.argmax(votes + probabilities, axis=1)
        return (
            np.array(self.languages, object)[best_idx],
            probabilities[np.arange(len(best_idx)), best_idx],
        )


@dataclass(frozen=True)
class LanguageModel:
    families: tuple[LanguageFamily, ...]
    family_weights: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Predict the language as a struct of ``family``, ``lang`` and a ``score`` from 0 to 1.

        Returns ``und`` with a null family and a score of 0 if the text is null or has no letters, or if the model
        was not trained on any language. Exact ties are broken alphabetically.
        """

        @F.arrow_udf("family string, lang string, score double")
        def identify_language(texts: pa.Array) -> pa.Array:
            return self._identify(texts)

        return identify_language(text)

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        families = np.full(len(texts), None)
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = _has_letter(texts)
        for batch in (
            iter_slices(texts, bytes_per_row=_NUM_FEATURES) if self.families else ()
        ):
            features = _extract_features(as_bytes(texts[batch]))
            margins = (features @ self.family_weights).astype(float)
            for family_idx, family in enumerate(self.families):
                rows = np.flatnonzero(
                    (margins.argmax(axis=1) == family_idx) & has_letter[batch]
                )
                families[batch][rows] = family.name
                languages[batch][rows], conditional_probs = family.vote(features[rows])
                scores[batch][rows] = (
                    sigmoid(_SCORE_SCALE * margins[rows, family_idx])
                    * conditional_probs
                )
        columns = [
            pa.array(families, pa.string()),
            pa.array(languages, pa.string()),
            pa.array(scores),
        ]
        return pa.StructArray.from_arrays(columns, ["family", "lang", "score"])


def fit_language_model(
    documents: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    sample_rows: int = 1_600,
    sample_bytes: int = 32 << 20,
) -> LanguageModel:
    """Train a language classifier on documents with a ``doc_id``, a ``lang`` and a ``text`` containing a letter.

    Args:
        sample_rows: Maximum number of distinct training texts, roughly balanced across languages.
            Allow a few hundred per language; each text uses 32 KB of memory during training.
        sample_bytes: Maximum total size of the sampled texts, in bytes.
    """
    labels = documents.select("doc_id", F.col("lang").cast("string").alias("label"))
    sample = sample_balanced(documents, labels, sample_rows, sample_bytes)
    has_letter = _has_letter(sample.texts)
    texts = as_bytes(sample.texts.filter(has_letter))
    features = _extract_features(
        [*texts, *(_extract_excerpt(text, index) for index, text in enumerate(texts))]
    )
    languages = np.tile(sample.labels[has_letter], 2)
    family_by_language = {
        language: name for name, members in families.items() for language in members
    }
    family_labels = np.array(
        [family_by_language.get(language, "other") for language in languages], object
    )

    def fit_family(name: str) -> LanguageFamily:
        members = tuple(sorted(set(languages[family_labels == name])))
        pair_labels = [
            1.0 * (languages == first) - (languages == second)
            for first, second in combinations(members, 2)
        ]
        in_family = family_labels == name
        return LanguageFamily(
            name,
            members,
            _fit_linear_svms(features[in_family], [y[in_family] for y in pair_labels]),
        )

    family_names = sorted(set(family_labels))
    family_weights = _fit_linear_svms(
        features, [np.where(family_labels == name, 1.0, -1.0) for name in family_names]
    )
    return LanguageModel(tuple(map(fit_family, family_names)), family_weights)


def _fit_linear_svms(
    features: np.ndarray,
    labels: Sequence[np.ndarray],
    cost: float = 2.0,
    epochs: int = 8,
) -> np.ndarray:
    """Fit linear SVMs by dual coordinate descent on the hinge loss (Hsieh et al., ICML 2008).

    ``labels`` has one array per SVM, with 1 or -1 for each example, or 0 to exclude the example from that SVM.
    Returns one weight column per SVM.
    """
    weight_matrix = np.zeros((len(labels), _NUM_FEATURES), np.float32)
    squared_norms = np.einsum("ij,ij->i", features, features).tolist()
    rng = np.random.default_rng(0)
    for weights, y in zip(weight_matrix, labels):
        alphas, signs = [0.0] * len(y), y.tolist()
        for _ in range(epochs):
            for row in rng.permutation(np.flatnonzero(y)).tolist():
                margin_violation = 1 - signs[row] * float(features[row] @ weights)
                new_alpha = min(
                    max(alphas[row] + margin_violation / squared_norms[row], 0.0), cost
                )
                if new_alpha != alphas[row]:
                    weights += (new_alpha - alphas[row]) * signs[row] * features[row]
                    alphas[row] = new_alpha
    return weight_matrix.T


def _extract_features(texts: Sequence[bytes]) -> np.ndarray:
    """Return a unit-norm feature vector per text, counting n-grams in fixed-size chunks regardless of text length."""
    padded = [b" " + text.lower() + b" " * (_MAX_NGRAM_SIZE - 2) for text in texts]
    data = np.frombuffer(b"".join([*padded, b" " * _MAX_NGRAM_SIZE]), np.uint8)
    offsets = run_offsets([len(text) for text in padded])
    counts = np.zeros((len(texts), _NUM_FEATURES), np.float32)
    for start in range(0, offsets[-1], _CHUNK_BYTES):
        stop = min(start + _CHUNK_BYTES, offsets[-1])
        row_starts = np.repeat(
            np.arange(len(texts)) * _NUM_FEATURES,
            np.diff(np.clip(offsets, start, stop)),
        )
        ngram_hashes = np.zeros(stop - start, np.uint32)
        for shift in range(_MAX_NGRAM_SIZE):
            ngram_hashes = (
                ngram_hashes + data[start + shift : stop + shift]
            ) * np.uint32(0x9E3779B1)
            np.add.at(
                counts.reshape(-1),
                row_starts + (ngram_hashes >> (32 - _FEATURE_BITS)),
                np.float32(1),
            )
    counts /= counts.sum(axis=1, keepdims=True)
    return np.sqrt(counts, out=counts)


def _extract_excerpt(text: bytes, index: int) -> bytes:
    words = text.split()
    return b" ".join(
        words[len(words) // 2 :][: _EXCERPT_WORDS[index % len(_EXCERPT_WORDS)]]
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
