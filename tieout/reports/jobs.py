"""Reporting jobs that run on the tables of a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tieout.operators.ledger import filter_through_month
from tieout.operators.scope import deduplicate_unit_entries
from tieout.plans.books import Books
from tieout.reports import differences, scopes, statements, translation
from tieout.settings import FULL_YEAR, Settings
from tieout.sources.tables import read_table
from tieout.storage.outputs import OutputFolder
from tieout.storage.scratch import materialize

UNTRANSLATED_UNITS = "untranslated_units"


def package_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_YEAR
) -> DataFrame:
    """Roll up third-party and intercompany amounts per account at unit, scope and group level."""
    return statements.roll_up_package(
        Books.open(spark, data_dir, settings).monthly_package
    )


def result_statement_by_month(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_YEAR
) -> DataFrame:
    """Return each unit's income statement, pivoted to one column per month."""
    return statements.pivot_result_by_month(
        Books.open(spark, data_dir, settings).monthly_package
    )


def consolidated_result(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_YEAR
) -> DataFrame:
    """Compute each scope's monthly result after unit weighting and intercompany eliminations."""
    books = Books.open(spark, data_dir, settings)
    return statements.consolidate_result(books.monthly_package, books.unit_entries)


def minority_interests(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_YEAR
) -> DataFrame:
    """Split each scope's monthly result between owners of the parent and minority interests."""
    books = Books.open(spark, data_dir, settings)
    return statements.split_result_by_owner(books.monthly_package, books.unit_entries)


def translated_result(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = FULL_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Translate each scope's monthly and year-to-date result into euros.

    Units with a missing exchange rate are published to ``untranslated_units``.
    """
    books = Books.open(spark, data_dir, settings)
    rates = translation.get_monthly_rates(books.input("exchange_rates"), settings.year)
    results = materialize(
        translation.get_results_with_rates(
            books.monthly_package, books.unit_entries, rates
        ),
        "results",
    )
    folder = OutputFolder(spark, output_dir, settings.year)
    folder.publish_table(
        UNTRANSLATED_UNITS, translation.find_untranslated_units(results)
    )
    return translation.translate_result(results)


def translated_balance_sheet(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_YEAR
) -> DataFrame:
    """Roll each unit's balance sheet forward in euros, with FX effects and the translation reserve."""
    books = Books.open(spark, data_dir, settings)
    rates = translation.get_monthly_rates(books.input("exchange_rates"), settings.year)
    unit_entries = deduplicate_unit_entries(books.input("scope_rows"))
    balance_sheet = translation.translate_balance_sheet(
        books.snapshots, unit_entries, rates, settings.year
    )
    return filter_through_month(balance_sheet, settings.last_month)


def partner_method_split(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_YEAR
) -> DataFrame:
    """Aggregate ledger volume by unit and partner consolidation method."""
    return statements.aggregate_volume_by_method(
        Books.open(spark, data_dir, settings).enriched_ledger
    )


def ledger_to_ytd_package(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_YEAR
) -> DataFrame:
    """Build year-to-date snapshots from the ledger (the inverse of the monthly package job)."""
    return statements.build_snapshots_from_ledger(
        Books.open(spark, data_dir, settings).mapped_postings, settings.year
    )


def scope_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's history of entries, exits and changes in scope, method or ownership."""
    return scopes.build_scope_history(read_table(spark, data_dir, "scope_rows"))


def scope_change_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each scope's monthly change into organic activity and unit transfers between scopes."""
    books = Books.open(spark, data_dir)
    return scopes.build_change_bridge(books.snapshots, books.unit_entries)


def monthly_differences(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_YEAR
) -> DataFrame:
    """Compare package and ledger amounts per key and month, with a reconciliation status."""
    return Books.open(spark, data_dir, settings).monthly_differences


def reconciliation_proof(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_YEAR
) -> DataFrame:
    """Verify that the reconciliation totals match the package, and raise an error if they do not."""
    books = Books.open(spark, data_dir, settings)
    return differences.verify_reconciliation(
        books.monthly_package, books.scoped_postings, books.difference_rows
    )


def top_differences(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_YEAR
) -> DataFrame:
    """Return the ten largest result differences per scope and month for controllers to review."""
    return differences.get_largest_differences(
        Books.open(spark, data_dir, settings).monthly_differences
    )


def difference_ageing(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_YEAR
) -> DataFrame:
    """Distinguish timing differences that clear later from differences still open at year end."""
    return differences.compute_ageing(
        Books.open(spark, data_dir, settings).monthly_differences, settings.year
    )


def explain_differences(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_YEAR
) -> DataFrame:
    """Find single ledger amounts, or pairs of amounts, that exactly account for a monthly difference."""
    books = Books.open(spark, data_dir, settings)
    return differences.find_explaining_amounts(
        books.monthly_package, books.scoped_postings
    )


def allocate_differences(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_YEAR
) -> DataFrame:
    """Allocate differences to profit centers so that their results sum to the reported package."""
    books = Books.open(spark, data_dir, settings)
    return differences.allocate_to_profit_centers(
        books.monthly_package, books.mapped_postings
    )
