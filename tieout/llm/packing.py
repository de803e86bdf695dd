"""Best-fit packing of documents into training sequences, after a Martello-Toth reduction.

Pieces of equal length are interchangeable, so the whole corpus is one bin-packing instance that is fully
described by a histogram of piece lengths. The plan is computed from that histogram, and its size depends
only on the sequence length. Each piece is then assigned a slot by its rank among pieces of the same length.

Martello and Toth, "Lower bounds and reduction procedures for the bin packing problem", 1990.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.arrays import run_offsets, run_indices, concat_ranges
from tieout.llm.frames import select_id_and_text, small_batches, with_shuffled_rank
from tieout.llm.text import to_binary_array, rebatch_by_size
from tieout.llm.tokens import ENCODED_BYTES, Encoder
from tieout.operators.skew import MAX_BROADCAST_ROWS
from tieout.storage.scratch import materialize

SEQUENCE_TOKENS = 2_048

_RUN_COLUMNS = (
    "_length",
    "_first_rank",
    "_pieces",
    "_per_sequence",
    "_first_sequence",
    "_first_offset",
)


class PackingPattern(NamedTuple):
    """A combination of piece lengths and the number of sequences that use it."""

    lengths: tuple[int, ...]
    sequences: int


def tokenize_into_pieces(
    documents: DataFrame,
    encoder: Encoder,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize documents, append an EOS token, and return ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Only documents longer than ``capacity`` are split. The first piece may be shorter; the rest are full length.
    A null or empty text yields one piece containing only the EOS token. Each row is a separate document, even
    if its id is null or duplicated. Token ids are stored as little-endian unsigned 32-bit integers.
    """

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, ENCODED_BYTES):
            token_ids, doc_offsets = encoder.encode(batch["text"])
            token_counts = np.diff(doc_offsets) + 1
            piece_counts = -(-token_counts // capacity)
            doc_indices = run_indices(piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            stops = (
                token_counts[doc_indices]
                - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
            )
            starts = np.maximum(stops - capacity, 0)
            ids_with_eos = np.insert(token_ids, doc_offsets[1:], eos_token_id).astype(
                "<u4", copy=False
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": starts,
                    "length": stops - starts,
                    "ids": to_binary_array(
                        ids_with_eos, 4 * run_offsets(stops - starts)
                    ).cast(pa.binary()),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_id_and_text(documents).mapInArrow(tokenize_batches, schema)


def pack_sequences(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it. Both start at 0 and leave no gaps.

    Requires ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``. Other columns are preserved, but
    existing ``sequence_id`` and ``offset`` columns are replaced. Pieces of equal length are ordered by a hash of
    ``doc_id`` and ``piece``, and duplicate rows each get their own slot. Empty input returns no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    with small_batches(pieces):
        materialized = materialize(
            pieces.select("doc_id", "piece", "length", F.struct("*").alias("_row")),
            "pieces",
        )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in materialized.groupBy("length").count().take(capacity + 1):
        if not 1 <= (length or 0) <= capacity:
            raise ValueError(
                f"a piece of length {length} fits no sequence of {capacity} tokens"
            )
        histogram[length] = count

    runs = _build_placement_runs(plan_sequences(histogram))
    plan = pieces.sparkSession.createDataFrame(runs)
    plan = F.broadcast(plan) if len(runs) <= MAX_BROADCAST_ROWS else plan.hint("merge")
    rank_in_run = F.col("_rank") - F.col("_first_rank")
    ranked = with_shuffled_rank(materialized, "length", ["doc_id", "piece"], "_rank")
    return ranked.join(
        plan,
        (F.col("length") == F.col("_length"))
        & (rank_in_run >= 0)
        & (rank_in_run < F.col("_pieces")),
    ).select(
        "_row.*",
        (
            F.col("_first_sequence")
            + F.call_function("div", rank_in_run, F.col("_per_sequence"))
        ).alias("sequence_id"),
        (
            F.col("_first_offset")
            + rank_in_run % F.col("_per_sequence") * F.col("length")
        ).alias("offset"),
    )


def sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into sequences: ``sequence_id``, ``ids``, and per-piece ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def plan_sequences(histogram: np.ndarray) -> list[PackingPattern]:
    """Return patterns that pack ``histogram[length]`` pieces of each length. The last index is the capacity."""
    fixed_patterns, remaining = reduce_by_dominance(histogram)
    return fixed_patterns + best_fit_decreasing(remaining)


def reduce_by_dominance(
    histogram: np.ndarray,
) -> tuple[list[PackingPattern], np.ndarray]:
    """Return patterns guaranteed to be in some optimal packing, and the histogram of the remaining pieces.

    Removing other pieces preserves a set's dominance, so each pattern is repeated as often as its piece counts allow.
    """
    remaining = histogram.copy()
    fixed_patterns = []
    previous_count = None
    while previous_count != len(fixed_patterns):
        previous_count = len(fixed_patterns)
        for length in np.flatnonzero(remaining)[::-1].tolist():
            while remaining[length] and (
                lengths := _find_dominant_set(remaining, length)
            ):
                sequence_count = min(
                    remaining[size] // per_sequence
                    for size, per_sequence in Counter(lengths).items()
                )
                np.subtract.at(remaining, list(lengths), sequence_count)
                fixed_patterns.append(PackingPattern(lengths, int(sequence_count)))
    return fixed_patterns, remaining


def best_fit_decreasing(histogram: np.ndarray) -> list[PackingPattern]:
    """Pack pieces longest first, placing each in the sequence where it leaves the least free space."""
    capacity = len(histogram) - 1
    patterns_by_space = defaultdict(
        list, {capacity: [PackingPattern((), int(histogram.sum()))]}
    )
    for length in np.flatnonzero(histogram)[::-1].tolist():
        unplaced_count, free_space = int(histogram[length]), length
        while unplaced_count:
            while not patterns_by_space[free_space]:
                free_space += 1
            # The best-fit sequence remains the best fit until it is full, so identical sequences are filled in bulk.
            lengths, sequence_count = patterns_by_space[free_space].pop()
            per_sequence = min(free_space // length, unplaced_count)
            used_count = min(sequence_count, unplaced_count // per_sequence)
            patterns_by_space[free_space - per_sequence * length].append(
                PackingPattern(lengths + (length,) * per_sequence, used_count)
            )
            if used_count < sequence_count:
                patterns_by_space[free_space].append(
                    PackingPattern(lengths, sequence_count - used_count)
                )
            unplaced_count -= used_count * per_sequence
    return [
        pattern
        for free_space in range(capacity)
        for pattern in patterns_by_space[free_space]
    ]


def _find_dominant_set(histogram: np.ndarray, length: int) -> tuple[int, ...] | None:
    """Return a set of up to three pieces that is dominant among feasible sets containing ``length``, or None."""
    free_space = len(histogram) - 1 - length
    sizes = np.arange(free_space + 1)
    candidates = np.repeat(
        sizes, np.minimum(histogram[: free_space + 1] - (sizes == length), 3)
    )
    if not len(candidates):
        return (length,)
    largest = int(candidates[-1])
    if (
        largest == free_space
        or len(candidates) == 1
        or candidates[:2].sum() > free_space
    ):
        return length, largest
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return None

    # At most two more pieces fit. Pair each candidate with the largest preceding one that still fits.
    pair_indices = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    longer = candidates[pair_indices >= 0]
    shorter = candidates[pair_indices[pair_indices >= 0]]
    if largest >= (longer + shorter).max():
        return length, largest
    if pair_indices[-1] >= 0 and shorter[-1] == shorter.max():
        return length, largest, int(shorter[-1])
    return None


def _build_placement_runs(patterns: Iterable[PackingPattern]) -> pa.Table:
    """Build one row per pattern and length, with its range of piece ranks and its starting sequence and offset."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for lengths, sequence_count in patterns:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            rows.append(
                (
                    length,
                    next_rank[length],
                    per_sequence * sequence_count,
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += per_sequence * sequence_count
            offset += per_sequence * length
        first_sequence += sequence_count
    return pa.table(
        dict(
            zip(
                _RUN_COLUMNS,
                np.array(rows, np.int64).reshape(-1, len(_RUN_COLUMNS)).T.copy(),
            )
        )
    )
