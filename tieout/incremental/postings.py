"""Document-level upserts into the stored posting table. A resent document replaces its earlier delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.layouts import LINE_ID
from tieout.operators.skew import can_broadcast, lookup_join
from tieout.storage.scratch import materialize, scratch_scope
from tieout.storage.stored_table import StoredTable

# Document numbers can be reused across years. A line with a null unit or number counts as its own document.
_DOCUMENT_KEY = (
    "ru",
    "document_number",
    "year(pe)",
    "CASE WHEN ru IS NULL OR document_number IS NULL THEN concat(row_idx, ' ', source_file) END",
)


def posting_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, key=_DOCUMENT_KEY)


def upsert(table: StoredTable, batch: DataFrame) -> None:
    """Upsert postings, keeping only the lines from each document's latest delivery.

    A delivery is a document's lines with the same source file and arrival time; it must not span batches.
    Batches can arrive out of order or be replayed, because an older delivery never replaces a newer one.
    Only the batch's documents are looked up, and superseded deliveries are tombstoned rather than rewritten.

    The batch is read twice and must be deterministic: its keys are read to find the latest deliveries, and
    its other columns are read only if it has a delivery to write.
    """

    def with_delivery_version(postings: DataFrame, is_stored: bool) -> DataFrame:
        """Add the document key and a sortable delivery version. A stored delivery ranks above its own replay."""
        version = F.struct(
            "received_at", "source_file", F.lit(is_stored).alias("is_stored")
        )
        return postings.withColumns({"_document": table.key(), "_delivery": version})

    has_stale_lines = F.col("_oldest_arriving") != F.col("_winner")
    stored_is_latest = F.col("_winner.is_stored")
    is_replaced = F.col("_was_stored") & ~stored_is_latest
    is_stored = F.col("_delivery.is_stored")

    table.start_empty(batch.schema)
    with scratch_scope():
        batch_keys = materialize(
            batch.select("ru", "document_number", "pe", "received_at", *LINE_ID),
            "batch-keys",
        )
        # Join only if the batch keys can be broadcast; otherwise it shuffles the stored keys just as the groupBy does.
        stored = (
            table.matching(batch_keys)
            if can_broadcast(batch_keys)
            else table.near(batch_keys)
        )
        documents = (
            with_delivery_version(stored.select(*batch_keys.columns), True)
            .unionByName(with_delivery_version(batch_keys, False))
            # This is a sort-based aggregation, and a leading numeric hash sorts much faster than a struct.
            .groupBy(F.xxhash64("_document").alias("_hash"), "_document")
            .agg(
                F.max("_delivery").alias("_winner"),
                F.min(F.when(~is_stored, F.col("_delivery"))).alias("_oldest_arriving"),
                F.max(is_stored).alias("_was_stored"),
                F.count_if(~is_stored).alias("_arriving"),
            )
        )
        conflicts = materialize(
            documents.filter(has_stale_lines | is_replaced).drop("_hash"), "contested"
        )
        skipped_line_count, stale_document_count, replaced_document_count = (
            conflicts.agg(
                F.sum(F.when(stored_is_latest, F.col("_arriving"))),
                F.count_if(has_stale_lines),
                F.count_if(is_replaced),
            ).first()
        )
        if (skipped_line_count or 0) == batch_keys.count():
            return
        if stale_document_count:
            latest_versions = conflicts.filter(has_stale_lines).select(
                "_document", "_winner"
            )
            versioned = lookup_join(
                with_delivery_version(batch, False),
                latest_versions,
                ["_document"],
                spread_by=LINE_ID,
            )
            batch = versioned.filter(
                F.isnull("_winner") | (F.col("_winner") == F.col("_delivery"))
            ).select(*batch.columns)
        table.append(
            batch,
            retiring=(
                conflicts.filter(is_replaced).select("_document")
                if replaced_document_count
                else None
            ),
        )
