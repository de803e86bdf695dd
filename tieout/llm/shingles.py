"""Word shingle sets as 64-bit hashes, with a global rarest-first ordering for prefix filtering.

Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer words than the shingle width
produces a single shingle of all its words, and a text without words produces none.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.arrays import run_offsets, combine_hashes, distinct, concat_ranges
from tieout.llm.text import (
    WHITE_SPACE,
    to_binary_array,
    hashes,
    rebatch_by_size,
    iter_slices,
    split_words,
)

# Number of hash buckets (cells) for counting shingles and words. Frequencies only affect join performance.
_SHINGLE_CELLS, _WORD_CELLS = 1 << 22, 1 << 20
_STRIPE_CELLS = 1 << 13
_SLICE_BYTES = 1 << 20


class _Shingles(NamedTuple):
    """Shingles for a batch of texts, including duplicates. Text i spans ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    word_cells: np.ndarray
    first_words: np.ndarray

    @property
    def cells(self) -> np.ndarray:
        return (self.hashes & np.uint64(_SHINGLE_CELLS - 1)).view(np.int64)


def shingle_set(text: Column | str, width: int) -> Column:
    """Return the distinct shingle hashes of each text."""

    @F.arrow_udf("array<long>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        batches = (
            _extract_shingles(texts[chunk], width)
            for chunk in iter_slices(texts, _SLICE_BYTES)
        )
        return _to_list_array(
            [
                values
                for batch in batches
                for values in _distinct_per_text(
                    batch.hashes.view(np.int64), batch.bounds
                )
            ]
        )

    return hash_shingles(text)


def select_rarest_shingles(
    documents: DataFrame, width: int, share: float, extra_shingles: int
) -> DataFrame:
    """Return each ``doc_id`` with the ``size``, ``fingerprint`` and rarest-first ``prefix`` of its shingle set.

    The prefix contains the fraction ``share`` of the set, rounded down, plus ``extra_shingles`` more. The first
    pass counts shingles and words across all documents. The second ranks each shingle by how far its cell count
    exceeds the baseline, which sorts boilerplate last, and then by the frequency of its words.
    """
    broadcast_levels = documents.sparkSession.sparkContext.broadcast(
        _frequency_levels(_count_cells(documents, width))
    )

    def extract_prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, _SLICE_BYTES):
            shingles = _extract_shingles(batch["text"], width)
            levels = broadcast_levels.value
            cumulative = run_offsets(levels[shingles.word_cells])
            word_scores = np.minimum(
                cumulative[shingles.first_words + width]
                - cumulative[shingles.first_words],
                255,
            )
            ranks = levels[shingles.cells].astype(np.int64) << 8 | word_scores
            sets = _distinct_per_text(
                ranks << 51 | (shingles.hashes >> np.uint64(13)).view(np.int64),
                shingles.bounds,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": pa.array(map(len, sets), pa.int64()),
                    "fingerprint": pa.array(
                        map(xxhash.xxh3_128_digest, sets), pa.binary()
                    ),
                    "prefix": _to_list_array(
                        [
                            values[: int(len(values) * share + 1e-6) + extra_shingles]
                            for values in sets
                        ]
                    ),
                }
            )

    return documents.mapInArrow(
        extract_prefixes,
        "doc_id long, size long, fingerprint binary, prefix array<long>",
    )


def _count_cells(documents: DataFrame, width: int) -> np.ndarray:
    """Count occurrences per cell across all documents, merging partial counts in parallel by stripe (cell range)."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_SHINGLE_CELLS + _WORD_CELLS, np.float32)
        for batch in rebatch_by_size(batches, _SLICE_BYTES):
            shingles = _extract_shingles(batch["text"], width)
            for cells in (shingles.cells, shingles.word_cells):
                np.add.at(counts, cells, np.float32(1))
        stripes = counts.reshape(-1, _STRIPE_CELLS)
        yield _to_stripe_batch(
            {
                stripe_id: stripe
                for stripe_id, stripe in enumerate(stripes)
                if stripe.any()
            }
        )

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _to_stripe_batch(_sum_stripes(batches))

    schema = "stripe int, counts binary"
    partial_counts = documents.select("text").mapInArrow(count_partition, schema)
    stripes = partial_counts.repartition("stripe").mapInArrow(merge_counts, schema)
    counts = np.zeros(_SHINGLE_CELLS + _WORD_CELLS, np.float32)
    for stripe_id, stripe in _sum_stripes(stripes.toArrow().to_batches()).items():
        counts.reshape(-1, _STRIPE_CELLS)[stripe_id] = stripe
    return counts


def _sum_stripes(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    sums = {}
    for batch in batches:
        for stripe_id, counts in zip(batch["stripe"].to_pylist(), batch["counts"]):
            sums[stripe_id] = sums.get(stripe_id, 0) + np.frombuffer(
                counts.as_buffer(), np.float32
            )
    return sums


def _to_stripe_batch(stripes: dict[int, np.ndarray]) -> pa.RecordBatch:
    counts = to_binary_array(
        b"".join(stripes.values()), np.arange(len(stripes) + 1) * 4 * _STRIPE_CELLS
    )
    return pa.record_batch(
        {
            "stripe": pa.array(list(stripes), pa.int32()),
            "counts": counts.cast(pa.binary()),
        }
    )


def _frequency_levels(counts: np.ndarray) -> np.ndarray:
    """Quantise counts on a log scale. For shingles, first subtract a baseline (the 75th percentile cell count)."""
    shingle_counts = counts[:_SHINGLE_CELLS]
    word_counts = counts[_SHINGLE_CELLS:]
    excess = np.maximum(shingle_counts - max(np.quantile(shingle_counts, 0.75), 1), 0)
    return np.concatenate(
        [np.minimum(np.ceil(np.log2(1 + excess) / 2), 15), np.log2(1 + word_counts)]
    ).astype(np.uint8)


def _extract_shingles(texts: pa.Array, width: int) -> _Shingles:
    words = split_words(texts, WHITE_SPACE)
    # Zero-pad texts that are shorter than the shingle width.
    padded_offsets = run_offsets(np.maximum(words.counts, width))
    word_hashes = np.zeros(padded_offsets[-1], np.uint64)
    word_hashes[concat_ranges(padded_offsets[:-1], words.counts)] = hashes(
        words.vocabulary
    )[words.codes]
    shingle_hashes = word_hashes
    for shift in range(1, width):
        shingle_hashes = combine_hashes(shingle_hashes[:-1], word_hashes[shift:])
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    first_words = concat_ranges(padded_offsets[:-1], counts)
    word_cells = _SHINGLE_CELLS + (word_hashes & np.uint64(_WORD_CELLS - 1)).view(
        np.int64
    )
    return _Shingles(
        shingle_hashes[first_words], run_offsets(counts), word_cells, first_words
    )


def _distinct_per_text(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    return [distinct(values[start:stop]) for start, stop in pairwise(offsets.tolist())]


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return pa.array(arrays, pa.list_(pa.int64()))
