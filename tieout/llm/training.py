"""Bounded, deterministic sampling of labelled documents for training classifiers."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.frames import select_id_and_text
from tieout.storage.scratch import materialize, scratch_scope


class TrainingSample(NamedTuple):
    """Sampled full texts, their labels, and the document count per label before sampling."""

    texts: pa.Array
    labels: np.ndarray
    population: dict


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for a null id."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def sample_balanced(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> TrainingSample:
    """Sample roughly the same number of distinct texts per label, selected by a hash of their ids.

    Ids are sampled first, so texts are scanned once and only the sampled ones are transferred. Rows with a null
    id, label or text are dropped, and any text that exceeds the remaining byte budget is skipped.

    Args:
        documents: DataFrame with ``doc_id`` and ``text``.
        labels: DataFrame with ``doc_id`` and ``label``.
    """
    documents = select_id_and_text(documents)
    with scratch_scope():
        labelled = (
            labels.select("doc_id", "label")
            .dropna()
            .join(documents.select("doc_id"), "doc_id", "left_semi")
        )
        labelled = materialize(labelled, "labels")
        class_counts = (
            labelled.groupBy("label")
            .count()
            .orderBy(F.desc("count"), "label")
            .limit(max_rows)
            .toArrow()
        )
        # A uniform hash scaled by the class size approximates the row's rank within its class.
        rank = (F.xxhash64("doc_id") / 2.0**64 + 0.5) * F.col("count")
        with_counts = labelled.join(
            F.broadcast(documents.sparkSession.createDataFrame(class_counts)), "label"
        )
        sampled_ids = (
            with_counts.select(rank.alias("rank"), "doc_id", "label")
            .orderBy("rank", "doc_id", "label")
            .limit(max_rows)
        )
        texts = documents.dropna().join(F.broadcast(sampled_ids), "doc_id")
        texts = materialize(
            texts.select(
                "rank", F.xxhash64("text", "label").alias("key"), "text", "label"
            ),
            "sample",
        )

        sizes = texts.groupBy("key").agg(
            F.min("rank").alias("rank"), F.max(F.octet_length("text")).alias("size")
        )
        keys = _select_within_budget(
            sizes.orderBy("rank", "key").limit(max_rows).toArrow(), max_bytes
        )
        selected_keys = F.broadcast(
            documents.sparkSession.createDataFrame(pa.table({"key": keys}))
        )
        sample = (
            texts.join(selected_keys, "key")
            .dropDuplicates(["key"])
            .toArrow()
            .sort_by("key")
        )
    population = dict(
        zip(class_counts["label"].to_pylist(), class_counts["count"].to_pylist())
    )
    return TrainingSample(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), population
    )


def _select_within_budget(sizes: pa.Table, remaining_bytes: int) -> pa.Array:
    keys = []
    for key, size in zip(sizes["key"].to_pylist(), sizes["size"].to_pylist()):
        if size <= remaining_bytes:
            keys.append(key)
            remaining_bytes -= size
    return pa.array(keys, pa.int64())
