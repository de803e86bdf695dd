"""Incremental month close and restatement of closed months for the stored monthly package."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.layouts import MONTHLY_PACKAGE_COLUMNS, PERIOD_KEY
from tieout.operators.package import (
    round_and_drop_zeros,
    movements,
    get_required_snapshot_months,
)
from tieout.operators.skew import lookup_join
from tieout.plans.books import Books
from tieout.storage.scratch import materialize
from tieout.storage.stored_table import StagedLayer, StoredTable

_UNIT_MONTH_KEY = ["file_month", "d_ru"]


def package_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, key=PERIOD_KEY)


def snapshot_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, F.col("file_month"), key=("d_ru", "file_month"))


def close_months(books: Books, package: StoredTable, months: Sequence[int]) -> None:
    """Overwrite the stored movements for the given months. Each needs only its own and the previous snapshot."""
    package.commit(stage_months(books, package, months), replacing=months)


def stage_months(
    books: Books, package: StoredTable, months: Sequence[int]
) -> StagedLayer:
    """Validate the inputs and stage the movements for a close. Readers do not see them until they are committed."""
    books.require_package_months(get_required_snapshot_months(months))
    unrounded = movements(
        books.input("package_lines"), books.unit_master, books.settings, months
    )
    return package.stage(round_and_drop_zeros(unrounded))


def get_latest_submissions(resubmissions: DataFrame) -> DataFrame:
    """Return the latest submission for each month and unit, breaking ties by highest submission ID."""
    latest = F.max(F.struct("submitted_at", "submission_id")).alias("latest")
    return (
        resubmissions.filter(F.isnotnull("d_ru"))
        .groupBy(*_UNIT_MONTH_KEY)
        .agg(latest)
        .select(*_UNIT_MONTH_KEY, "latest.*")
    )


def restate(
    books: Books, resubmissions: DataFrame, snapshots: StoredTable, package: StoredTable
) -> DataFrame:
    """Merge corrected snapshots into both stored tables and return the changed movements.

    ``resubmissions`` must contain all corrections to date for the unit-months it covers. Only the corrected
    units are re-read, for each corrected month and the next. Their movements are diffed against the stored
    package, so a retry completes a run that failed between the two table writes.
    """
    latest_submissions = materialize(
        get_latest_submissions(resubmissions), "submissions"
    )
    corrected_months = snapshots.months_of(latest_submissions)
    corrections = lookup_join(
        resubmissions, latest_submissions, latest_submissions.columns, "left_semi"
    )
    snapshots.append(
        corrections.select(*snapshots.read(()).columns),
        retiring=latest_submissions.select(snapshots.key()),
    )

    affected_months = [
        month
        for month in books.settings.months
        if {month - 1, month} & set(corrected_months)
    ]
    snapshot_lines = snapshots.matching(
        latest_submissions, get_required_snapshot_months(affected_months), parts=1
    )
    before = package.matching(
        latest_submissions.withColumnRenamed("d_ru", "ru"), affected_months, parts=1
    )
    after = round_and_drop_zeros(
        movements(snapshot_lines, books.unit_master, books.settings, affected_months)
    )
    changes = materialize(_diff_movements(before, after), "restatement")

    restated = changes.withColumnRenamed("new_amount", "p_amount").select(
        *MONTHLY_PACKAGE_COLUMNS
    )
    package.merge(restated, delete_if=F.isnull("p_amount"))
    return changes


def _diff_movements(before: DataFrame, after: DataFrame) -> DataFrame:
    joined = before.withColumnRenamed("p_amount", "old_amount").join(
        after.withColumnRenamed("p_amount", "new_amount"), list(PERIOD_KEY), "full"
    )
    change_kind = (
        F.when(F.isnull("old_amount"), "insert")
        .when(F.isnull("new_amount"), "delete")
        .otherwise("update")
    )
    return joined.filter(
        ~F.col("old_amount").eqNullSafe(F.col("new_amount"))
    ).withColumn("change_kind", change_kind)
