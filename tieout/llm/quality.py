"""A document quality classifier based on a small byte-level convolutional network.

The full text is split into overlapping chunks. Each chunk's byte embeddings are convolved with learned filters
and max-pooled. Mean and max pooling across chunks then produce a single probability, so the score reflects
both the document's typical content and its worst passage.

Repetition is a common sign of low-quality text, but a linear filter cannot detect that two byte spans are equal.
Each byte therefore has a second embedding, used when it ends an n-gram that also occurred shortly before.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.arrays import run_offsets, run_indices, concat_ranges, sigmoid
from tieout.llm.text import as_bytes, iter_slices
from tieout.llm.training import sample_balanced

_EMBEDDING = 8
_FILTERS = 32
_WIDTH = 12
_STRIDE = 3
_WINDOWS_PER_CHUNK = 64
_CHUNK_STEP = _WINDOWS_PER_CHUNK * _STRIDE
_CHUNK_BYTES = _CHUNK_STEP + _WIDTH - _STRIDE
_CHUNKS_PER_BATCH = 32

# A byte is flagged as a repeat if the _ECHO_RUN bytes ending at it also occur up to _ECHO_REACH bytes earlier.
_ECHO_RUN, _ECHO_REACH = 12, 48

# The vocabulary is the 256 byte values and their repeat variants. 0xFF never occurs in UTF-8 and pads the last chunk.
_VOCABULARY_SIZE = 512
_PADDING = b"\xff"


@dataclass(frozen=True)
class QualityModel:
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    head: np.ndarray
    head_bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality. Null is scored as an empty string."""

        @F.arrow_udf("double")
        def score_quality(texts: pa.Array) -> pa.Array:
            scores = np.empty(len(texts))
            for batch in iter_slices(texts, 1 << 18, _CHUNK_BYTES):
                scores[batch] = self.probabilities(as_bytes(texts[batch]))
            # Round off floating-point noise that depends on which texts are batched in a matrix product.
            return pa.array(scores.round(6))

        return score_quality(text)

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        chunks, chunk_counts = _chunk_texts(texts)
        max_responses = [
            self._convolve(chunks[batch]).max(axis=1)
            for batch in _batch_slices(len(chunks))
        ]
        return self._combine(self._activate(max_responses), chunk_counts)[1]

    def gradients(self, texts: Sequence[bytes], labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean log loss with respect to each array in ``parameters``."""
        chunks, chunk_counts = _chunk_texts(texts)
        max_responses, argmax_windows = [], []
        for batch in _batch_slices(len(chunks)):
            responses = self._convolve(chunks[batch])
            max_responses.append(responses.max(axis=1))
            argmax_windows.append(responses.argmax(axis=1))
        activations = self._activate(max_responses)
        pooled, probabilities = self._combine(activations, chunk_counts)

        grad_logits = (probabilities - labels) / len(texts)
        chunk_to_text = run_indices(chunk_counts)
        is_max = activations == pooled[chunk_to_text, _FILTERS:]
        max_pool_weights = (
            is_max
            / np.add.reduceat(is_max, run_offsets(chunk_counts)[:-1], dtype=int)[
                chunk_to_text
            ]
        )
        activation_weights = (
            self.head[:_FILTERS] / chunk_counts[chunk_to_text, None]
            + self.head[_FILTERS:] * max_pool_weights
        )
        grad_responses = (
            grad_logits[chunk_to_text, None] * activation_weights * (activations > 0)
        ).astype(self.filters.dtype)

        grad_embeddings = np.zeros_like(self.embeddings)
        grad_filters = np.zeros_like(self.filters)
        for batch, windows in zip(_batch_slices(len(chunks)), argmax_windows):
            positions = (windows[:, :, None] * _STRIDE + np.arange(_WIDTH)).reshape(
                len(windows), -1
            )
            token_ids = np.take_along_axis(chunks[batch], positions, axis=1).astype(
                np.intp
            )
            inputs = self.embeddings.take(token_ids, axis=0).reshape(
                len(windows), _FILTERS, -1
            )
            grad_filters += np.einsum("cfi,cf->if", inputs, grad_responses[batch])
            flat_indices = token_ids[:, :, None] * _EMBEDDING + np.arange(_EMBEDDING)
            np.add.at(
                grad_embeddings.reshape(-1),
                flat_indices.ravel(),
                (grad_responses[batch, :, None] * self.filters.T).ravel(),
            )
        return [
            grad_embeddings,
            grad_filters,
            grad_responses.sum(axis=0),
            grad_logits @ pooled,
            grad_logits.sum(keepdims=True),
        ]

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self.embeddings,
            self.filters,
            self.filter_bias,
            self.head,
            self.head_bias,
        ]

    def _convolve(self, chunks: np.ndarray) -> np.ndarray:
        """Return the filter responses with shape ``(chunks, windows, filters)``."""
        embedded = self.embeddings.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, _WIDTH * _EMBEDDING, axis=1)[
            :, :: _STRIDE * _EMBEDDING
        ]
        windows = np.ascontiguousarray(windows).reshape(-1, _WIDTH * _EMBEDDING)
        return (windows @ self.filters).reshape(
            len(chunks), _WINDOWS_PER_CHUNK, _FILTERS
        )

    def _activate(self, max_responses: Sequence[np.ndarray]) -> np.ndarray:
        return np.maximum(np.concatenate(max_responses) + self.filter_bias, 0)

    def _combine(
        self, activations: np.ndarray, chunk_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = run_offsets(chunk_counts)[:-1]
        means = (
            np.add.reduceat(activations, starts, dtype=float) / chunk_counts[:, None]
        )
        pooled = np.hstack([means, np.maximum.reduceat(activations, starts)])
        return pooled, sigmoid(pooled @ self.head + self.head_bias)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 4_000,
    sample_bytes: int = 32 << 20,
    steps: int = 300,
    texts_per_label: int = 8,
) -> QualityModel:
    """Train the network with Adam on class-balanced mini-batches.

    Null labels and texts are ignored, and texts are deduplicated. If either class is missing, training is
    skipped and the model always predicts the smoothed positive rate, or 0.5 when there are no labels.

    Args:
        documents: ``doc_id`` and ``text``.
        labels: ``doc_id`` and ``label``, which is 1 for a high-quality document and 0 for a low-quality one.
        sample_rows: Maximum number of full texts in the training sample.
        sample_bytes: Maximum total size of the sampled texts, in bytes.
    """
    sample = sample_balanced(documents, labels, sample_rows, sample_bytes)
    texts = as_bytes(sample.texts)
    rng = np.random.default_rng(0)
    model = initialize_model(rng)
    class_indices = [np.flatnonzero(sample.labels == label) for label in (0, 1)]
    moments = [np.zeros((2, *parameter.shape)) for parameter in model.parameters]
    for step in range(1, steps + 1) if all(map(len, class_indices)) else ():
        rows = np.concatenate(
            [rng.choice(indices, texts_per_label) for indices in class_indices]
        )
        gradients = model.gradients([texts[row] for row in rows], sample.labels[rows])
        learning_rate = 0.02 * (1 - (step - 1) / steps)
        for parameter, gradient, (first_moment, second_moment) in zip(
            model.parameters, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameter *= 1 - 0.1 * learning_rate
            parameter -= (
                learning_rate
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
            )
    # Training batches are balanced, so correct the bias for the class prior of the corpus.
    model.head_bias[0] += np.log(
        (sample.population.get(1, 0) + 1) / (sample.population.get(0, 0) + 1)
    )
    return model


def initialize_model(rng: np.random.Generator) -> QualityModel:
    """Create a model with random embeddings and filters and a zero-initialized head, so every text scores 0.5."""
    fan_in = _WIDTH * _EMBEDDING
    return QualityModel(
        embeddings=rng.normal(0, 0.1, (_VOCABULARY_SIZE, _EMBEDDING)).astype(
            np.float32
        ),
        filters=rng.normal(0, fan_in**-0.5, (fan_in, _FILTERS)).astype(np.float32),
        filter_bias=np.zeros(_FILTERS, np.float32),
        head=np.zeros(2 * _FILTERS),
        head_bias=np.zeros(1),
    )


def _chunk_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids of all chunks and the number of chunks per text, which is at least one."""
    counts = np.maximum(-(-np.array([len(text) for text in texts]) // _CHUNK_STEP), 1)
    gap = _ECHO_RUN + _ECHO_REACH
    sizes = counts * _CHUNK_STEP + gap
    padded = [
        _PADDING * gap,
        *(text.ljust(size, _PADDING) for text, size in zip(texts, sizes)),
    ]
    data = np.frombuffer(b"".join(padded), np.uint8)
    token_ids = data + np.uint16(256) * (_flag_repeats(data) & (data != ord(_PADDING)))
    starts = (
        np.repeat(gap + run_offsets(sizes)[:-1], counts)
        + concat_ranges(np.zeros_like(counts), counts) * _CHUNK_STEP
    )
    return sliding_window_view(token_ids, _CHUNK_BYTES)[starts], counts


def _flag_repeats(data: np.ndarray) -> np.ndarray:
    is_repeat = np.zeros(len(data), bool)
    for distance in range(1, _ECHO_REACH + 1):
        is_match = data[distance:] == data[:-distance]
        match_length = 1
        while match_length < _ECHO_RUN:
            shift = min(match_length, _ECHO_RUN - match_length)
            is_match = is_match[shift:] & is_match[:-shift]
            match_length = match_length + shift
        is_repeat[len(data) - len(is_match) :] |= is_match
    return is_repeat


def _batch_slices(chunk_count: int) -> list[slice]:
    return [
        slice(start, start + _CHUNKS_PER_BATCH)
        for start in range(0, chunk_count, _CHUNKS_PER_BATCH)
    ]
