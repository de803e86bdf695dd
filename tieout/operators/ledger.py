"""Parse raw ledger lines into typed postings and enrich them with group accounts and master data.

Every step is a projection, filter or lookup join, so all of them also support streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout import chart
from tieout.functions.amounts import (
    AMOUNT_TYPE,
    is_plain_number,
    strip_thousands_separators,
)
from tieout.functions.codes import partner_code
from tieout.functions.dates import month_start, parse_date
from tieout.layouts import LEDGER_AMOUNTS, LEDGER_TO_PACKAGE, LINE_ID, UNIT_ATTRIBUTES
from tieout.operators.scope import default_scope
from tieout.operators.skew import lookup_join
from tieout.storage.scratch import materialize
from tieout.storage.sizes import is_broadcastable, estimate_partition_count

# Raw columns required for cleaning; all other columns pass through.
CLEANED_COLUMNS = (
    *LINE_ID,
    *LEDGER_AMOUNTS,
    "company_code",
    "trading_partner",
    "posting_date",
    "entry_date",
)


def reject_reason() -> Column:
    """Return a raw line's first validation failure, or null if the line is valid. Null amounts are valid."""
    date = F.col("posting_date")
    reason = F.when(date.isNull(), "missing_date").when(
        parse_date(date).isNull(), "bad_date"
    )
    previous_amount = F.lit(None)
    for column in LEDGER_AMOUNTS:
        amount = F.col(column)
        # A line's amounts are usually identical strings, so skip validation when one equals the previous amount.
        is_invalid = ~amount.eqNullSafe(previous_amount) & ~is_plain_number(
            strip_thousands_separators(amount)
        )
        reason = reason.when(is_invalid, f"bad_{column}")
        previous_amount = amount
    return reason


def filter_valid_lines(ledger_lines: DataFrame) -> DataFrame:
    """Return the raw lines whose posting date and amounts can be parsed."""
    return ledger_lines.filter(reject_reason().isNull())


def filter_rejected_lines(ledger_lines: DataFrame) -> DataFrame:
    """Return invalid lines with all raw columns, the reject ``reason`` and the offending ``bad_value``."""
    return _with_reject_reasons(ledger_lines).filter(F.isnotnull("reason"))


def parse_dates(lines: DataFrame) -> DataFrame:
    """Parse ``posting_date`` and add the parsed entry date as ``entered_on``."""
    return lines.withColumns(
        {
            "posting_date": parse_date(F.col("posting_date")),
            "entered_on": parse_date(F.col("entry_date")),
        }
    )


def parse_amounts(lines: DataFrame) -> DataFrame:
    """Cast the three amount columns to ``AMOUNT_TYPE``, preserving their signs."""
    return lines.withColumns(
        {
            name: strip_thousands_separators(F.col(name)).try_cast(AMOUNT_TYPE)
            for name in LEDGER_AMOUNTS
        }
    )


def clean_partners(lines: DataFrame) -> DataFrame:
    """Add ``named_partner``: the normalized trading partner code, or null if the line has none."""
    return lines.withColumn("named_partner", partner_code(F.col("trading_partner")))


def default_partners(lines: DataFrame) -> DataFrame:
    """Set ``trading_partner`` to ``named_partner``, defaulting to the third-party code."""
    return lines.withColumn(
        "trading_partner", F.coalesce("named_partner", F.lit(chart.THIRD_PARTY))
    )


def align_with_package(lines: DataFrame) -> DataFrame:
    """Rename columns to match the package schema, and add the constant audit ID and flow used for postings."""
    constant_columns = {
        "au": F.lit(chart.LEDGER_AUDIT_ID),
        "fl": F.lit(chart.RESULT_FLOW),
    }
    return lines.withColumnsRenamed(LEDGER_TO_PACKAGE).withColumns(constant_columns)


def clean_ledger_lines(ledger_lines: DataFrame) -> DataFrame:
    """Parse valid lines into typed postings, preserving duplicates and any extra columns."""
    return _parse_postings(filter_valid_lines(ledger_lines))


def validate_ledger_lines(ledger_lines: DataFrame) -> DataFrame:
    """Parse all lines and add an ``is_valid`` flag, so valid and invalid lines can be counted in one pass.

    The parsed date and amounts of an invalid line are undefined.
    """
    return _parse_postings(
        ledger_lines.withColumn("is_valid", reject_reason().isNull())
    )


def clean_keeping_rejects(ledger_lines: DataFrame, last_month: int) -> DataFrame:
    """Return postings through ``last_month``, plus one row per invalid line with its raw data in a ``reject`` struct.

    This produces postings and rejects in one pass. Rejects get a null account so lookup joins cannot duplicate them.
    """
    validated = _with_reject_reasons(ledger_lines)
    is_valid = F.isnull("reason")
    flagged = validated.withColumn(
        "reject", F.when(~is_valid, F.struct(*validated.columns))
    )
    parsed = _parse_postings(
        flagged.withColumn("gl_account", F.when(is_valid, F.col("gl_account")))
    )
    return (
        parsed
        if last_month == 12
        else parsed.filter((F.month("pe") <= last_month) | ~is_valid)
    )


def filter_through_month(postings: DataFrame, last_month: int) -> DataFrame:
    """Keep postings from January through ``last_month``. The year is ignored because a run covers one year's files."""
    return (
        postings if last_month == 12 else postings.filter(F.month("pe") <= last_month)
    )


def map_accounts(
    postings: DataFrame, account_map: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Left-join the group account ``ac``. Unmapped accounts get null; multiple mappings produce one row each."""
    lookup = account_map.select(
        F.col("sap_local").alias("gl_account"), F.col("sap_cons").alias("ac")
    )
    num_partitions = estimate_partition_count(postings)
    return lookup_join(
        postings,
        lookup,
        ["gl_account"],
        spread_by=LINE_ID,
        counts=counts,
        min_tasks=num_partitions,
    )


def attach_unit_attributes(postings: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the unit's name, method, rates, scope and currency as of the posting month."""
    attributes = entries.select(
        "file_month", F.col("unit_code").alias("ru"), *UNIT_ATTRIBUTES
    )
    return _lookup_by_posting_month(postings, attributes, "ru").transform(default_scope)


def attach_partner_method(postings: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``t1_method``, the partner's consolidation method as of the posting month, defaulting to External."""
    methods = entries.select(
        "file_month",
        F.col("unit_code").alias("named_partner"),
        F.col("conso_method").alias("t1_method"),
    )
    joined = _lookup_by_posting_month(postings, methods, "named_partner")
    return joined.withColumn(
        "t1_method", F.coalesce("t1_method", F.lit(chart.EXTERNAL_METHOD))
    )


def enrich_postings(
    postings: DataFrame, account_map: DataFrame, entries: DataFrame
) -> DataFrame:
    """Add the group account, unit attributes and partner consolidation method.

    If the unit master is too large to broadcast, each lookup would shuffle the full, wide postings table.
    Instead, one scan of the key columns counts each combination of month, unit, partner and account. Master data
    is joined to those keys, and the counts identify hot keys. The postings are then shuffled once, with a
    partition count based on their size.
    """

    def attach_master_data(rows: DataFrame) -> DataFrame:
        return rows.transform(attach_unit_attributes, entries).transform(
            attach_partner_method, entries
        )

    if postings.isStreaming or is_broadcastable(entries):
        return attach_master_data(map_accounts(postings, account_map))
    keyed = postings.withColumn(
        "_parties", F.struct(month_start("pe").alias("pe"), "ru", "named_partner")
    )
    counts = materialize(keyed.groupBy("_parties", "gl_account").count(), "parties")
    party_counts, account_counts = (
        counts.groupBy(key).agg(F.sum("count").alias("count"))
        for key in ("_parties", "gl_account")
    )
    lookup = attach_master_data(party_counts.select("*", "_parties.*")).select(
        "_parties", *UNIT_ATTRIBUTES, "t1_method"
    )
    mapped = map_accounts(keyed, account_map, account_counts)
    num_partitions = estimate_partition_count(postings)
    enriched = lookup_join(
        mapped,
        lookup,
        ["_parties"],
        spread_by=LINE_ID,
        counts=party_counts,
        min_tasks=num_partitions,
    )
    return enriched.drop("_parties")


def _with_reject_reasons(ledger_lines: DataFrame) -> DataFrame:
    reason = F.col("reason")
    bad_value = F.when(reason == "bad_date", F.col("posting_date"))
    for column in LEDGER_AMOUNTS:
        bad_value = bad_value.when(reason == f"bad_{column}", F.col(column))
    return ledger_lines.withColumn("reason", reject_reason()).withColumn(
        "bad_value", bad_value
    )


def _parse_postings(lines: DataFrame) -> DataFrame:
    return (
        lines.transform(parse_dates)
        .transform(parse_amounts)
        .transform(clean_partners)
        .transform(default_partners)
        .transform(align_with_package)
    )


def _lookup_by_posting_month(
    postings: DataFrame, lookup: DataFrame, join_key: str
) -> DataFrame:
    keyed = postings.withColumn("file_month", F.month("pe"))
    spread_by = LINE_ID if set(LINE_ID) <= set(postings.columns) else None
    joined = lookup_join(
        keyed,
        lookup,
        ["file_month", join_key],
        spread_by=spread_by,
        min_tasks=estimate_partition_count(postings),
    )
    return joined.drop("file_month")
