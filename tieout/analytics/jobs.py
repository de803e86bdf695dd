"""Analytical review jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.analytics import account_suggestions, audit, peers, profiles, trends
from tieout.plans.books import Books
from tieout.settings import FULL_YEAR, Settings
from tieout.sources.tables import read_table


def approx_ledger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of companies, documents, orders and vendors per posting month."""
    return profiles.estimate_distinct_counts(Books.open(spark, data_dir).postings)


def approx_amount_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_YEAR
) -> DataFrame:
    """Estimate quantiles of absolute posting amounts per group account, for setting review thresholds."""
    return profiles.estimate_amount_quantiles(
        Books.open(spark, data_dir, settings).mapped_postings
    )


def approx_busiest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the company and local account pairs with the most ledger lines."""
    return profiles.find_frequent_accounts(read_table(spark, data_dir, "ledger_lines"))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic monetary-unit sample of each unit's postings."""
    return audit.monetary_unit_sample(Books.open(spark, data_dir).postings)


def posting_anomaly_scores(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_YEAR
) -> DataFrame:
    """Rank each unit's postings by an anomaly score based on account, amount, user and timing."""
    books = Books.open(spark, data_dir, settings)
    deduplicated_map = (
        books.input("account_map")
        .groupBy("sap_local")
        .agg(F.min("sap_cons").alias("sap_cons"))
    )
    return audit.anomaly_scores(
        books.replacing(account_map=deduplicated_map).scoped_postings
    )


def movement_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_YEAR
) -> DataFrame:
    """Flag monthly P&L movements that are outliers for their unit and account."""
    return trends.find_outliers(
        Books.open(spark, data_dir, settings).monthly_package, settings
    )


def forecast_monthly_result(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_YEAR
) -> DataFrame:
    """Forecast next month's movement per unit and P&L account from its linear trend."""
    return trends.forecast_next_month(
        Books.open(spark, data_dir, settings).monthly_package, settings
    )


def unit_peer_groups(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_YEAR
) -> DataFrame:
    """Cluster units by their mix of P&L accounts for peer comparison."""
    return peers.peer_groups(Books.open(spark, data_dir, settings).monthly_package)


def suggest_group_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a group account for each local account, using postings on mapped accounts as training data."""
    books = Books.open(spark, data_dir)
    return account_suggestions.suggest_accounts(
        books.postings, books.input("account_map")
    )
