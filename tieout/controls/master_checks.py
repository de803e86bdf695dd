"""Data quality checks on the account map and unit master, with their impact on the fact tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.amounts import zero_if_null, total
from tieout.operators.skew import lookup_join
from tieout.settings import MONTHS


def find_duplicate_keys(
    account_map: DataFrame,
    scope_rows: DataFrame,
    postings: DataFrame,
    snapshots: DataFrame,
) -> DataFrame:
    """Return duplicate lookup keys and the amounts their join fan-out adds to the ledger and package.

    The account map applies to the whole year and is reported under month 0.
    """
    full_year_month = F.lit(0).alias("file_month")
    duplicate_accounts = _summarize_duplicate_keys(
        "account_map",
        account_map.select(full_year_month, "sap_local", "sap_cons"),
        postings.select(full_year_month, "gl_account", "p_amount"),
    )
    duplicate_units = _summarize_duplicate_keys(
        "scope_rows",
        scope_rows.select("file_month", "unit_code", "scope_name"),
        snapshots.filter(F.isnotnull("au")).select("file_month", "ru", "p_amount"),
    )
    return duplicate_accounts.union(duplicate_units)


def find_unmapped_accounts(postings: DataFrame, account_map: DataFrame) -> DataFrame:
    """Return local accounts with no group account. Their postings get no offset in the reconciliation."""
    target_counts = account_map.groupBy(F.col("sap_local").alias("gl_account")).agg(
        F.count("sap_cons").alias("targets")
    )
    reason = (
        F.when(F.isnull("gl_account"), "no_account")
        .when(F.isnull("targets"), "not_in_map")
        .otherwise("no_target")
    )
    return (
        lookup_join(
            postings, target_counts, ["gl_account"], spread_by=["ru", "row_idx"]
        )
        .filter(F.coalesce("targets", F.lit(0)) == 0)
        .groupBy("gl_account", reason.alias("reason"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("ru").alias("unit_count"),
            total("p_amount").alias("amount"),
            total(F.abs("p_amount")).alias("gross_amount"),
            F.min("pe").alias("first_pe"),
            F.max("pe").alias("last_pe"),
        )
    )


def unit_month_coverage(
    package_lines: DataFrame, postings: DataFrame, scope_rows: DataFrame
) -> DataFrame:
    """Return monthly package, ledger and scope row counts and a coverage status for every unit in any input."""
    inputs = {
        "package_rows": package_lines.select("d_ru", "file_month"),
        "ledger_rows": postings.select("ru", F.month("pe")),
        "scope_entries": scope_rows.select("unit_code", "file_month"),
    }
    tagged_inputs = (
        df.toDF("ru", "month").withColumn("input", F.lit(name))
        for name, df in inputs.items()
    )
    # Bucket out-of-range months as 0, so their units still appear and the map below has at most 39 entries.
    month = F.when(F.col("month").isin(*MONTHS), F.col("month")).otherwise(0)
    unit_counts = (
        reduce(DataFrame.union, tagged_inputs)
        .filter(F.isnotnull("ru"))
        .groupBy("ru", "input", month.alias("month"))
        .count()
        .groupBy("ru")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct(F.concat("input", "month"), "count"))
            ).alias("counts")
        )
    )
    count_columns = {
        name: F.try_element_at("counts", F.concat(F.lit(name), "file_month"))
        for name in inputs
    }
    no_package, no_ledger, not_listed = (F.col(name) == 0 for name in inputs)
    status = (
        F.when(no_package & no_ledger & not_listed, "inactive")
        .when(not_listed, "not_listed")
        .when(no_package, "no_package")
        .when(no_ledger, "no_ledger")
        .otherwise("complete")
    )
    unit_months = unit_counts.withColumn("file_month", F.explode(F.lit(list(MONTHS))))
    return (
        unit_months.withColumns(count_columns)
        .fillna(0)
        .select("ru", "file_month", *inputs, status.alias("status"))
    )


def _summarize_duplicate_keys(
    table_name: str, lookup: DataFrame, facts: DataFrame
) -> DataFrame:
    """Summarize a lookup table's duplicate keys and the fact rows they affect.

    Columns are positional: (month, key, value) for ``lookup`` and (month, key, amount) for ``facts``.
    """
    join_keys = ["file_month", "lookup_key"]
    duplicates = (
        lookup.toDF(*join_keys, "value")
        .filter(F.isnotnull("lookup_key"))
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("entries"),
            (F.count_distinct(F.struct("value")) > 1).alias("conflicting"),
        )
        .filter(F.col("entries") > 1)
    )
    fact_totals = (
        facts.toDF(*join_keys, "amount")
        .groupBy(*join_keys)
        .agg(F.count("*").alias("rows"), total("amount").alias("amount"))
    )
    return duplicates.join(fact_totals, join_keys, "left").select(
        F.lit(table_name).alias("lookup_table"),
        *join_keys,
        "entries",
        "conflicting",
        F.coalesce("rows", F.lit(0)).alias("affected_rows"),
        zero_if_null(F.col("amount") * (F.col("entries") - 1)).alias("extra_amount"),
    )
