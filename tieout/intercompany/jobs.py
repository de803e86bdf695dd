"""Jobs that run the intercompany analyses on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tieout.intercompany import balances, clearing, lines
from tieout.plans.books import Books


def intercompany_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the balances that each pair of units reports against each other."""
    return balances.find_mismatches(Books.open(spark, data_dir).snapshots)


def intercompany_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the units into networks that can be reconciled independently of each other."""
    return balances.find_networks(Books.open(spark, data_dir).snapshots)


def intercompany_line_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each intercompany posting to its offsetting line in the partner's ledger, keeping unmatched postings."""
    return lines.match_one_to_one(
        lines.select_trade_lines(Books.open(spark, data_dir).postings)
    ).drop("document_currency")


def intercompany_group_clearing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear lines with no one-to-one match in groups that net to zero within a tolerance."""
    return clearing.clear_in_groups(
        lines.select_trade_lines(Books.open(spark, data_dir).postings)
    )


def untagged_intercompany(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings that were booked to third parties but probably belong to a group partner."""
    return lines.find_untagged_postings(Books.open(spark, data_dir).postings)
