"""Audit sampling and anomaly scoring for ledger postings."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.amounts import TOTAL_TYPE, integer_divide
from tieout.layouts import BOOK_ORDER, LINE_ID
from tieout.operators.skew import lookup_join, with_row_number, with_running_sum
from tieout.storage.scratch import materialize


def monetary_unit_sample(postings: DataFrame, sample_size: int = 25) -> DataFrame:
    """Draw a systematic sample of each unit's postings, weighted by absolute amount.

    The unit's cumulative absolute amount, in book order, is split into ``sample_size`` equal intervals, and the
    line containing each midpoint is selected. Sampling is deterministic, so the result is reproducible.
    """
    abs_amount = F.abs("p_amount")
    lines = postings.filter(F.isnotnull("ru") & (abs_amount > 0)).select(
        *LINE_ID, "ru", "document_number", "pe", "p_amount"
    )
    cumulative = with_running_sum(
        lines, ["ru"], BOOK_ORDER, abs_amount, "reach", total_as="unit_total"
    )
    unit_total = F.col("unit_total").cast(TOTAL_TYPE)

    def count_points_up_to(position: Column) -> Column:
        return integer_divide(position * (2 * sample_size) + unit_total, unit_total * 2)

    hits = (
        count_points_up_to(F.col("reach"))
        - count_points_up_to(F.col("reach") - abs_amount)
    ).cast("int")
    return cumulative.select(
        *lines.columns, hits.alias("hits"), unit_total.alias("unit_total")
    ).filter(F.col("hits") > 0)


def anomaly_scores(ledger: DataFrame) -> DataFrame:
    """Score and rank each posting by how anomalous it is within its unit.

    Scores use the relative frequency of four features among the unit's postings: group account, user,
    timing (weekend flag and entry delay), and the amount's sign and order of magnitude within the
    account. Each contributes ``-log2(frequency)`` bits. ``score`` is their sum, ``reason`` names the
    largest contributor, and ``rank_no`` 1 marks the unit's most anomalous line. The ledger must not
    contain duplicate lines.
    """
    delay = _magnitude_bucket(F.datediff("entered_on", "pe"), 4).alias("delay")
    # Struct join keys still match when the account, user or date is null.
    features = {
        "amount": F.struct(
            "ru",
            "ac",
            _magnitude_bucket(F.col("p_amount").cast("double"), 10).alias("magnitude"),
        ),
        "timing": F.struct(
            "ru", (F.weekday("entered_on") >= 5).alias("on_weekend"), delay
        ),
        "user": F.struct("ru", "user_name"),
    }
    output_cols = (
        *LINE_ID,
        "ru",
        "scope_code",
        "ac",
        "gl_account",
        "user_name",
        "pe",
        "entered_on",
        "p_amount",
    )
    lines = materialize(
        ledger.filter(F.isnotnull("ru")).select(*output_cols), "postings"
    ).withColumns(features)

    frequencies = {
        name: lines.groupBy(name).agg(F.count("*").alias(f"{name}_lines"))
        for name in features
    }
    # Window partitions are small: at most a few dozen magnitude buckets per account or timing buckets per unit.
    account_window = Window.partitionBy("amount.ru", "amount.ac")
    unit_window = Window.partitionBy("timing.ru")
    frequencies["amount"] = frequencies["amount"].withColumn(
        "account_lines", F.sum("amount_lines").over(account_window)
    )
    frequencies["timing"] = frequencies["timing"].withColumn(
        "unit_lines", F.sum("timing_lines").over(unit_window)
    )
    for name, counts in frequencies.items():
        lines = lookup_join(lines, counts, [name], spread_by=LINE_ID)

    baselines = {
        "account": "unit",
        "amount": "account",
        "user": "unit",
        "timing": "unit",
    }
    bits = {
        name: F.log2(F.col(f"{base}_lines") / F.col(f"{name}_lines"))
        for name, base in baselines.items()
    }
    reason = F.greatest(
        *(
            F.struct(value.alias("bits"), F.lit(name).alias("name"))
            for name, value in bits.items()
        )
    )
    scored = lines.select(
        *output_cols,
        *(value.alias(f"{name}_bits") for name, value in bits.items()),
        reduce(add, bits.values()).alias("score"),
        reason["name"].alias("reason"),
    )
    ranked = with_row_number(
        scored.withColumn("usualness", -F.col("score")),
        ["ru"],
        ["usualness", *LINE_ID],
        "rank_no",
    )
    return ranked.drop("usualness")


def _magnitude_bucket(value: Column, base: int) -> Column:
    """Return the signed number of digits of a value in the given base."""
    return (F.signum(value) * F.ceil(F.log(float(base), F.abs(value) + 1))).cast("int")
