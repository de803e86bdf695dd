"""Benchmark decontamination with a distributed positional inverted index.

The index is partitioned by document into segments of a few megabytes of text, with one posting list per
segment and term. Building it therefore needs no shuffle, and even the most frequent term's postings are
spread across all segments. A search joins the query terms to the index. Within each segment, it shifts the
posting lists by each term's offset in the phrase and intersects them, from the rarest term to the most frequent.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.llm.arrays import (
    run_offsets,
    distinct,
    run_indices,
    concat_ranges,
    batch_slices,
)
from tieout.llm.frames import ascii_lower, select_id_and_text
from tieout.llm.text import (
    NOT_ALPHANUMERIC,
    as_bytes,
    to_binary_array,
    rebatch_by_size,
    split_words,
)
from tieout.operators.skew import lookup_join, many_to_many_join
from tieout.storage.scratch import materialize, create_scratch_folder

WINDOW_WORDS = 10
SEGMENT_BYTES = 4 << 20

# Phrases are broadcast to every task, so they are searched in blocks of about this size.
PHRASE_BLOCK_BYTES = 8 << 20

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_INDEX_SCHEMA = (
    "segment long, term string, gaps binary, doc_id long, start long, n_words long"
)
_MATCH_SCHEMA = "doc_id long, phrase string, start long, stop long, is_exact boolean"


@dataclass(frozen=True)
class PositionalIndex:
    """A positional inverted index stored as Parquet.

    Words are sequences of digits, letters and non-ASCII characters. Only ASCII letters are lowercased.
    """

    rows: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        path: str | None = None,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> Self:
        """Index every word of ``text`` into a new directory, in scratch space by default. Null text is treated as empty."""

        def index_segments(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment_id, batch in enumerate(
                rebatch_by_size(batches, segment_bytes),
                TaskContext.get().partitionId() << 32,
            ):
                yield from _index_segment(segment_id, batch)

        path = path or f"{create_scratch_folder(documents.sparkSession, 'index')}/rows"
        rows = select_id_and_text(documents).mapInArrow(index_segments, _INDEX_SCHEMA)
        rows.write.option("parquet.enable.dictionary", False).parquet(path)
        return cls.open(documents.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        return cls(spark.read.schema(_INDEX_SCHEMA).parquet(path))

    @property
    def postings(self) -> DataFrame:
        """One row per ``segment`` and ``term``. ``gaps`` holds delta-encoded positions as little-endian 32-bit integers."""
        return self.rows.filter(F.isnotnull("term")).select("segment", "term", "gaps")

    @property
    def documents(self) -> DataFrame:
        """One row per indexed document, with its ``segment``, ``doc_id``, ``start`` position and ``n_words``."""
        return self.rows.filter(F.isnotnull("n_words")).select(
            "segment", "doc_id", "start", "n_words"
        )

    def search(
        self, phrases: DataFrame, slop: int = 0, block_bytes: int = PHRASE_BLOCK_BYTES
    ) -> DataFrame:
        """Find all occurrences of each ``phrase``, given as lowercase words separated by single spaces.

        A match contains the phrase's words in order, with at most ``slop`` extra words between them. It spans word
        positions ``[start, stop)`` in the document and is the shortest match from that start. ``is_exact`` is true if
        it has no extra words. Null phrases are ignored, and repeated phrases are deduplicated.
        """
        phrases = materialize(phrases.select("phrase").dropna().distinct(), "phrases")
        total_bytes = phrases.agg(F.sum(F.octet_length("phrase") + 1)).first()[0]
        if not total_bytes:
            return phrases.sparkSession.createDataFrame([], _MATCH_SCHEMA)
        num_blocks = math.ceil(total_bytes / block_bytes)
        phrase_blocks = (
            phrases.filter(F.pmod(F.xxhash64("phrase"), F.lit(num_blocks)) == block)
            for block in range(num_blocks)
        )
        return reduce(
            DataFrame.union,
            (
                self._search_block(block.toArrow()["phrase"], slop)
                for block in phrase_blocks
            ),
        )

    def _search_block(self, phrases: pa.ChunkedArray, slop: int) -> DataFrame:
        spark = self.rows.sparkSession
        phrases = phrases.combine_chunks()
        words = pc.split_pattern(phrases, " ")
        terms = words.flatten().dictionary_encode()
        lengths = words.value_lengths().to_numpy()
        term_ids = np.full((len(phrases), lengths.max(initial=1)), -1, np.int32)
        term_ids[np.arange(term_ids.shape[1]) < lengths[:, None]] = (
            terms.indices.to_numpy()
        )
        broadcast_phrases = spark.sparkContext.broadcast((phrases, term_ids))

        def search_segment(postings: pa.Table, documents: pa.Table) -> pa.Table:
            return _search_segment(postings, documents, *broadcast_phrases.value, slop)

        term_lookup = pa.table(
            {"term": terms.dictionary, "term_no": np.arange(len(terms.dictionary))}
        )
        query_terms = spark.createDataFrame(term_lookup)
        postings = self.postings.join(F.broadcast(query_terms), "term").select(
            "segment", "term_no", "gaps"
        )
        documents = self.documents.filter(F.col("n_words") > 0).withColumnRenamed(
            "segment", "home"
        )
        segments = postings.groupBy("segment").cogroup(documents.groupBy("home"))
        matches = materialize(
            segments.applyInArrow(search_segment, _MATCH_SCHEMA), "matches"
        )
        broadcast_phrases.destroy()
        return matches


def benchmark_windows(benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Return every sliding window of ``width`` words in each item's ``text``, as ``item_id`` and ``phrase``.

    A non-empty item with fewer than ``width`` words produces a single window.
    """
    words = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(_WORD_PATTERN), 0)
    items = benchmark.select("item_id", words.alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    windows = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, width), " ")
    )
    return items.filter(F.size("words") > 0).select(
        "item_id", F.explode(windows).alias("phrase")
    )


def measure_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Measure each indexed document's n-gram overlap with a benchmark of ``item_id`` and ``text`` rows.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by an exact match of a benchmark window), ``item_ids``
    (the item IDs of those windows, as sorted strings) and ``n_near`` (inexact matches with up to ``slop`` extra words).

    Null or empty text on either side has no words and matches nothing. An item with a null ID contributes hits but
    is omitted from ``item_ids``. Documents that share an ID each get their combined hits, and a null ID gets none.
    """
    windows = benchmark_windows(benchmark, width).select(
        "phrase", F.col("item_id").cast("string")
    )
    windows = materialize(windows.distinct(), "windows")
    matches = index.search(windows, slop)
    exact_matches = matches.filter("is_exact")

    preceding_rows = (
        Window.partitionBy("doc_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    exact_stop = F.when(F.col("is_exact"), F.col("stop"))
    added_coverage = F.greatest(
        exact_stop - F.greatest("start", F.max(exact_stop).over(preceding_rows)),
        F.lit(0),
    )
    hit_counts = (
        matches.select("doc_id", "is_exact", added_coverage.alias("newly_hit"))
        .groupBy("doc_id")
        .agg(
            F.sum("newly_hit").alias("n_hit"),
            F.count_if(~F.col("is_exact")).alias("n_near"),
        )
    )
    matched_items = many_to_many_join(
        exact_matches.select("doc_id", "phrase"), windows, ["phrase"]
    )
    items_by_doc = matched_items.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    doc_metrics = hit_counts.join(items_by_doc, "doc_id", "left")
    return lookup_join(
        index.documents.select("doc_id", "n_words"), doc_metrics, ["doc_id"]
    ).select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
    )


def _index_segment(
    segment_id: int, documents: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    words = split_words(documents["text"], NOT_ALPHANUMERIC)
    positions = np.sort(
        words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
    ).astype("<u4")
    offsets = run_offsets(np.bincount(words.codes))
    gaps = np.diff(positions, prepend=np.uint32(0))
    gaps[offsets[:-1]] = positions[offsets[:-1]]

    posting_columns = {
        "term": words.vocabulary.cast(pa.string()),
        "gaps": to_binary_array(gaps, 4 * offsets).cast(pa.binary()),
    }
    doc_columns = {
        "doc_id": documents["doc_id"],
        "start": pa.array(words.bounds[:-1]),
        "n_words": pa.array(words.counts),
    }
    for populated_columns, num_rows in (
        (posting_columns, len(words.vocabulary)),
        (doc_columns, len(documents)),
    ):
        columns = {
            name: pa.nulls(num_rows, column.type)
            for name, column in (posting_columns | doc_columns).items()
        } | populated_columns
        yield pa.record_batch({"segment": np.full(num_rows, segment_id), **columns})


def _search_segment(
    postings: pa.Table,
    documents: pa.Table,
    phrases: pa.Array,
    terms: np.ndarray,
    slop: int,
) -> pa.Table:
    phrase_idx, start, stop = _intersect_postings(
        postings.sort_by("term_no"), terms, slop
    )
    documents = documents.sort_by("start")
    doc_starts = documents["start"].to_numpy()
    doc_idx = np.searchsorted(doc_starts, start, "right") - 1
    start = start - doc_starts[doc_idx]
    stop = stop - doc_starts[doc_idx]
    matches = {
        "doc_id": documents["doc_id"].take(doc_idx),
        "phrase": phrases.take(phrase_idx),
        "start": start,
        "stop": stop,
        "is_exact": stop - start == (terms >= 0).sum(axis=1)[phrase_idx],
    }
    return pa.table(matches).filter(stop <= documents["n_words"].to_numpy()[doc_idx])


def _intersect_postings(postings: pa.Table, terms: np.ndarray, slop: int) -> np.ndarray:
    """Return a segment's matches as three rows: phrase indices, start positions and stop positions.

    ``terms`` has one row of term IDs per phrase, padded with -1.
    """
    segment_terms = postings["term_no"].to_numpy()
    sizes = pc.binary_length(postings["gaps"]).to_numpy() // 4
    cumulative_gaps = run_offsets(
        np.frombuffer(b"".join(as_bytes(postings["gaps"].combine_chunks())), "<u4")
    )
    list_starts = run_offsets(sizes)[:-1]
    positions = cumulative_gaps[1:] - np.repeat(cumulative_gaps[list_starts], sizes)
    keys = np.append(np.repeat(segment_terms << 32, sizes) + positions, 1 << 62)
    frequency, list_start_by_term = np.zeros((2, terms.max(initial=0) + 2), np.int64)
    frequency[segment_terms], frequency[-1], list_start_by_term[segment_terms] = (
        sizes,
        1 << 32,
        list_starts,
    )

    def find_next_position(term: np.ndarray, min_position: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after ``min_position``, or a value far past the segment if none."""
        base = term.astype(np.int64) << 32
        return (
            keys[np.minimum(np.searchsorted(keys, base + min_position), len(positions))]
            - base
        )

    offsets_by_frequency = np.argsort(frequency[terms], axis=1)
    rarest_terms = terms[np.arange(len(terms)), offsets_by_frequency[:, 0]]
    match_batches = [np.empty((3, 0), np.int64)]
    for batch in batch_slices(frequency[rarest_terms] * (slop + 1), 1 << 19):
        phrase_idx = batch.start + run_indices(frequency[rarest_terms[batch]])
        max_start = (
            positions[
                concat_ranges(
                    list_start_by_term[rarest_terms[batch]],
                    frequency[rarest_terms[batch]],
                )
            ]
            - offsets_by_frequency[phrase_idx, 0]
        )
        candidate_starts = max_start[:, None] - np.arange(slop + 1)
        phrase_idx, start = np.divmod(
            distinct(
                ((phrase_idx[:, None] << 32) + candidate_starts)[candidate_starts >= 0]
            ),
            1 << 32,
        )
        for rank in range(1, terms.shape[1]):
            offset = offsets_by_frequency[phrase_idx, rank]
            term = terms[phrase_idx, offset]
            within_slop = (term < 0) | (
                find_next_position(term, start + offset) <= start + offset + slop
            )
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]

        # Every term is within the slop of its expected position; now check that the terms occur in order.
        stop, max_stop = start, start + slop
        for term in terms[phrase_idx].T:
            stop = np.where(term < 0, stop, find_next_position(term, stop) + 1)
            max_stop = max_stop + (term >= 0)
        is_match = (stop <= max_stop) & (
            find_next_position(terms[phrase_idx, 0], start) == start
        )
        match_batches.append(np.array([phrase_idx, start, stop])[:, is_match])
    return np.concatenate(match_batches, axis=1)
