"""Reconcile the package against the ledger.

The two sides are unioned and aggregated instead of joined. Keys present on only one side need no special
handling, and partial aggregation reduces hot keys before the shuffle.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout import chart
from tieout.functions.amounts import AMOUNT_TYPE, total
from tieout.functions.codes import none_null
from tieout.functions.dates import month_start
from tieout.layouts import ENRICHED_LEDGER_COLUMNS, PERIOD_KEY

_NULL_AMOUNT = f"CAST(NULL AS {AMOUNT_TYPE})"


def prepare_package_side(package: DataFrame) -> DataFrame:
    """Project the monthly package to the input schema of ``aggregate_sides``."""
    return package.selectExpr(
        *PERIOD_KEY,
        "p_amount AS package_amount",
        f"{_NULL_AMOUNT} AS ledger_amount",
        "1 AS package_rows",
        "0 AS ledger_rows",
    )


def prepare_ledger_side(ledger: DataFrame, grain: str) -> DataFrame:
    """Project the ledger to the input schema of ``aggregate_sides``.

    Rows with a null unit or group account are dropped because their key is incomplete.
    """
    keyed = ledger.filter(none_null(["ru", "ac"]))
    if grain == "month":
        keyed = keyed.withColumn("pe", month_start("pe"))
    return keyed.selectExpr(
        *PERIOD_KEY,
        f"{_NULL_AMOUNT} AS package_amount",
        "p_amount AS ledger_amount",
        "0 AS package_rows",
        "1 AS ledger_rows",
    )


def aggregate_sides(*sides: DataFrame) -> DataFrame:
    """Sum package and ledger amounts and row counts per key and period. The output can be re-aggregated."""
    amounts = (
        total(column).alias(column) for column in ("package_amount", "ledger_amount")
    )
    counts = (F.sum(column).alias(column) for column in ("package_rows", "ledger_rows"))
    return (
        reduce(DataFrame.unionByName, sides).groupBy(*PERIOD_KEY).agg(*amounts, *counts)
    )


def compute_side_totals(package: DataFrame, ledger: DataFrame, grain: str) -> DataFrame:
    """Aggregate the package and ledger per key at ``day`` or ``month`` grain."""
    return aggregate_sides(
        prepare_package_side(package), prepare_ledger_side(ledger, grain)
    )


def classify_differences(totals: DataFrame) -> DataFrame:
    """Add each key's ``difference`` and a ``status`` showing which sides contain it and whether they match."""
    difference = F.col("package_amount") - F.col("ledger_amount")
    status = (
        F.when(F.col("ledger_rows") == 0, "package_only")
        .when(F.col("package_rows") == 0, "ledger_only")
        .when(difference == 0, "matched")
        .otherwise("differs")
    )
    amounts = ("package_amount", "ledger_amount", difference.alias("difference"))
    return totals.select(*PERIOD_KEY, *amounts, "ledger_rows", status.alias("status"))


def as_totals(classified: DataFrame) -> DataFrame:
    """Convert classified differences back to the input schema of ``aggregate_sides``."""
    package_rows = (F.col("status") != "ledger_only").cast("int").alias("package_rows")
    return classified.select(
        *PERIOD_KEY, "package_amount", "ledger_amount", package_rows, "ledger_rows"
    )


def compute_differences(
    package: DataFrame, ledger: DataFrame, grain: str = "day"
) -> DataFrame:
    """Compute package minus ledger per key and period, without rounding or dropping zeros.

    Package rows are dated the first of the month, so at day grain they net only against postings on that date.
    """
    classified = classify_differences(compute_side_totals(package, ledger, grain))
    return classified.select(*PERIOD_KEY, F.col("difference").alias("p_amount"))


def union_ledger_and_differences(
    ledger: DataFrame, difference_rows: DataFrame
) -> DataFrame:
    """Union ledger lines and difference rows, tagging each with its ``row_source``."""
    lines = ledger.select(
        *ENRICHED_LEDGER_COLUMNS, F.lit(chart.LEDGER_SOURCE).alias("row_source")
    )
    differences = difference_rows.withColumn(
        "row_source", F.lit(chart.DIFFERENCE_SOURCE)
    )
    return lines.unionByName(differences, allowMissingColumns=True)
