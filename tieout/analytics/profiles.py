"""Fast profiling of large ledgers using mergeable sketches and aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.amounts import AMOUNT_TYPE
from tieout.functions.codes import none_null
from tieout.functions.dates import month_start
from tieout.operators.skew import lookup_join
from tieout.storage.scratch import materialize

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
_HLL_LOG_REGISTERS = 14

# A quantile's relative rank error is at most 1/_QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# Below this limit, an amount with six decimal places round-trips through a double without precision loss.
_EXACT_DOUBLE_LIMIT = 10**9


def estimate_distinct_counts(postings: DataFrame) -> DataFrame:
    """Estimate distinct counts of companies, documents, orders and vendors per posting month and overall (``ALL``)."""
    key_cols_by_metric = {
        "companies": ["ru"],
        "documents": ["ru", "document_number"],
        "order_count": ["order_no"],
        "vendor_count": ["vendor_no"],
    }
    sketches = (
        F.hll_sketch_agg(
            F.when(none_null(columns), F.xxhash64(*columns)), _HLL_LOG_REGISTERS
        ).alias(name)
        for name, columns in key_cols_by_metric.items()
    )
    by_month = postings.groupBy(month_start("pe").alias("pe")).agg(
        F.count("*").alias("line_count"), *sketches
    )
    rollup_labels = F.array(F.substring(F.col("pe").cast("string"), 1, 7), F.lit("ALL"))
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in key_cols_by_metric
    )
    return (
        by_month.withColumn("posting_month", F.explode(rollup_labels))
        .groupBy("posting_month")
        .agg(F.sum("line_count").alias("line_count"), *estimates)
    )


def estimate_amount_quantiles(ledger: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of absolute posting amounts per group account and currency.

    Each quantile is the absolute amount of an actual posting. Spark's sketch uses doubles, so groups
    whose estimates may have lost precision get a second pass to look up the exact decimal values.
    """
    abs_amounts = ledger.filter(F.isnotnull("p_amount")).select(
        F.struct("ac", "local_currency").alias("group"), F.abs("p_amount").alias("size")
    )
    as_double = F.col("size").cast("double")
    stats = abs_amounts.groupBy("group").agg(
        F.count("*").alias("row_count"),
        F.percentile_approx(
            as_double, list(_QUANTILES.values()), _QUANTILE_ACCURACY
        ).alias("estimates"),
        F.max("size").alias("max_size"),
    )
    stats = materialize(stats, "quantiles")
    estimates = {
        name: F.col("estimates")[index] for index, name in enumerate(_QUANTILES)
    }

    is_exact = F.array_max("estimates") < _EXACT_DOUBLE_LIMIT
    result = stats.filter(is_exact).withColumns(
        {name: value.cast(AMOUNT_TYPE) for name, value in estimates.items()}
    )
    inexact = stats.filter(~is_exact)
    if not inexact.isEmpty():
        exact_aggs = (
            F.max(F.when(as_double == value, F.col("size"))).alias(name)
            for name, value in estimates.items()
        )
        corrected = (
            lookup_join(abs_amounts, inexact, ["group"], "inner")
            .groupBy(*inexact.columns)
            .agg(*exact_aggs)
        )
        result = result.unionByName(corrected)
    return result.select("group.*", "row_count", *_QUANTILES, "max_size")


def find_frequent_accounts(
    ledger_lines: DataFrame, support_denominator: int = 1_000
) -> DataFrame:
    """Find company and account pairs that make up at least ``1 / support_denominator`` of the raw lines.

    An exact count shuffles one row per pair and task, no more than a sketch would, so ``line_estimate``
    is exact.
    """
    key_cols = ["company_code", "gl_account"]
    lines = ledger_lines.filter(none_null(key_cols))
    total_lines = lines.agg(F.count("*")).scalar()
    counts = (
        lines.groupBy(*key_cols)
        .agg(F.count("*").alias("line_estimate"))
        .withColumn("total_lines", total_lines)
    )
    return counts.filter(
        F.col("line_estimate") * support_denominator >= F.col("total_lines")
    )
