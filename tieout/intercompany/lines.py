"""Line-level matching and checks for intercompany postings."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions import codes
from tieout.intercompany.balances import with_unit_pair
from tieout.layouts import BOOK_ORDER, LINE_ID
from tieout.operators.skew import lookup_join, with_row_number

TRADE_LINE_COLUMNS = (
    *LINE_ID,
    "ru",
    "t1",
    "reference_no",
    "document_currency",
    "pe",
    "amount_doc",
)


def select_trade_lines(postings: DataFrame) -> DataFrame:
    """Return postings that have another unit as partner, a document currency and a non-zero amount."""
    has_partner = ~codes.is_third_party() & (F.col("t1") != F.col("ru"))
    has_amount = F.isnotnull("document_currency") & (F.col("amount_doc") != 0)
    return postings.filter(has_partner & has_amount).select(*TRADE_LINE_COLUMNS)


def match_one_to_one(lines: DataFrame) -> DataFrame:
    """Return the trade lines that have an invoice number, each with its offsetting line, if any.

    Duplicate lines on each side are numbered in book order and paired with the other side by row number.
    """
    side_key = ["ru", "t1", "reference_no", "document_currency", "amount_doc"]
    numbered = with_row_number(
        lines.filter(F.isnotnull("reference_no")), side_key, BOOK_ORDER, "position"
    )
    # Normalise signs to unit A (the lower code) so that a line and its counterpart form a two-row window partition.
    unit_a_amount = F.when(F.col("ru") < F.col("t1"), F.col("amount_doc")).otherwise(
        -F.col("amount_doc")
    )
    match_window = Window.partitionBy(
        "unit_a",
        "unit_b",
        "reference_no",
        "document_currency",
        unit_a_amount,
        "position",
    )
    line = F.struct(*BOOK_ORDER)
    counterpart = F.coalesce(
        F.lead(line).over(match_window.orderBy("ru")),
        F.lag(line).over(match_window.orderBy("ru")),
    )
    return (
        with_unit_pair(numbered)
        .withColumn("mirror", counterpart)
        .select(
            *TRADE_LINE_COLUMNS,
            F.col("mirror.source_file").alias("match_file"),
            F.col("mirror.row_idx").alias("match_row_idx"),
            F.datediff("mirror.pe", "pe").alias("days_apart"),
        )
    )


def find_untagged_postings(
    postings: DataFrame, min_lines: int = 5, min_share: Decimal = Decimal("0.8")
) -> DataFrame:
    """Return third-party postings whose vendor or customer the same unit nearly always tags with one partner.

    ``min_share`` must be greater than 0.5 so that each party has at most one dominant partner.
    """
    key = ["ru", "party"]
    lines = postings.withColumn("party", F.coalesce("vendor_no", "customer_no")).filter(
        codes.none_null(key)
    )
    top_partner = F.max(F.when(~codes.is_third_party(), F.struct("count", "t1")))
    dominant_partners = (
        lines.groupBy(*key, "t1")
        .count()
        .groupBy(*key)
        .agg(
            top_partner["t1"].alias("suggested_t1"),
            top_partner["count"].alias("tagged_lines"),
            F.sum("count").alias("party_lines"),
        )
        .filter(
            (F.col("tagged_lines") >= min_lines)
            & (F.col("tagged_lines") >= F.col("party_lines") * min_share)
        )
    )
    untagged = lookup_join(
        lines.filter(codes.is_third_party()),
        dominant_partners,
        key,
        "inner",
        spread_by=LINE_ID,
    )
    return untagged.select(
        *LINE_ID, *key, "pe", "p_amount", "suggested_t1", "tagged_lines", "party_lines"
    )
