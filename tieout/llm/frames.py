"""DataFrame helpers shared by the corpus operators."""

import string
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.operators.skew import MAX_BROADCAST_ROWS
from tieout.session import with_defaults
from tieout.storage.scratch import materialize

# Spark's default Arrow batches are much larger, and both the executor and its Python worker hold them off-heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "3900k"


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def small_batches(df: DataFrame) -> AbstractContextManager:
    """Return a context manager that limits Arrow batches to a few megabytes, unless the session sets its own limit."""
    return with_defaults(df.sparkSession, {_BATCH_SETTING: _BATCH_BYTES})


def use_small_batches(spark: SparkSession) -> None:
    """Apply the ``small_batches`` limit for the rest of the session, so it also covers plans executed later."""
    spark.conf.set(_BATCH_SETTING, spark.conf.get(_BATCH_SETTING, _BATCH_BYTES))


def filter_to_ids(documents: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids_df``."""
    return _filter_by_id(documents, ids_df, "doc_id", "left_semi")


def exclude_ids(
    documents: DataFrame, ids_df: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Return the documents whose id is null or not in ``ids_df``."""
    return _filter_by_id(documents, ids_df, id_col, "left_anti")


def with_shuffled_rank(
    df: DataFrame, key: str, id_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based rank within each non-null key, in a pseudorandom order that depends only on ``id_cols``.

    Rows are ordered by a hash of ``id_cols``. The leading hash bits split each key into buckets spread across all
    partitions, and ranks are offset by the row count of the preceding buckets. The input is scanned twice.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_hash = F.xxhash64(*id_cols)
    bucketed_df = df.withColumn(
        "_stripe", F.shiftright(row_hash, 63 - num_partitions.bit_length())
    )
    offset = F.sum("count").over(Window.partitionBy(key).orderBy("_stripe")) - F.col(
        "count"
    )
    offsets_df = (
        bucketed_df.groupBy(key, "_stripe")
        .count()
        .select(key, "_stripe", offset.alias("_before"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(key, "_stripe").orderBy(row_hash, *id_cols)
    )
    joined_df = bucketed_df.join(offsets_df.hint("merge"), [key, "_stripe"])
    return joined_df.select(
        *df.columns, (F.col("_before") + rank_in_bucket - 1).alias(output_col)
    )


def _filter_by_id(
    documents: DataFrame, ids_df: DataFrame, id_col: str, how: str
) -> DataFrame:
    """Semi- or anti-join on ``id_col``, broadcasting small id sets to avoid shuffling the much larger texts."""
    ids = materialize(ids_df.select(id_col), "ids")
    ids = (
        F.broadcast(ids)
        if ids.count() <= MAX_BROADCAST_ROWS
        else ids.distinct().hint("shuffle_hash")
    )
    return documents.join(ids, documents[id_col] == ids[id_col], how)
