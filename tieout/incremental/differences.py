"""Incremental merge of new postings into a stored monthly reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.layouts import PERIOD_KEY
from tieout.operators import reconcile
from tieout.storage.scratch import materialize
from tieout.storage.stored_table import StoredTable


def differences_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, key=PERIOD_KEY)


def merge_batch(table: StoredTable, ledger_side: DataFrame, batch_id: str) -> DataFrame:
    """Merge a batch of postings into the stored differences and return the changed keys.

    Sums and counts are additive, so only stored rows matching the batch's keys are read and replaced.
    The batch ID is committed with its rows, so replaying a committed batch is a no-op.
    """
    if table.has_batch(batch_id):
        return _diff_differences(table.read(()), table.read(()))
    batch_totals = materialize(reconcile.aggregate_sides(ledger_side), "batch")
    before = table.matching(batch_totals, table.months_of(batch_totals))
    after = reconcile.classify_differences(
        reconcile.aggregate_sides(reconcile.as_totals(before), batch_totals)
    )
    staged = table.stage(after, retiring=batch_totals.select(table.key()))
    table.commit(staged, batch=batch_id)
    return _diff_differences(before, table.read_staged(staged))


def _diff_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    joined = after.alias("new").join(before.alias("old"), list(PERIOD_KEY), "left")
    return joined.select(
        *PERIOD_KEY,
        F.expr("new.ledger_rows - coalesce(old.ledger_rows, 0)").alias("added_rows"),
        *(
            F.col(f"{side}.{name}").alias(f"{side}_{name}")
            for name in ("difference", "status")
            for side in ("old", "new")
        ),
    )
