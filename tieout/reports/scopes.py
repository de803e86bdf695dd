"""Reports on consolidation scope changes during the year."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout import chart
from tieout.functions.amounts import zero_if_null, total
from tieout.operators.runs import group_by_consecutive_months
from tieout.operators.scope import deduplicate_unit_entries
from tieout.settings import MONTHS

_TRACKED_COLUMNS = (
    "scope_name",
    "conso_method",
    "conso_pct",
    "own_pct",
    "fin_pct",
    "d_cu",
)


def build_scope_history(scope_rows: DataFrame) -> DataFrame:
    """Collapse monthly unit masters into SCD Type 2 validity periods, each labeled as an entry, return or change."""
    unit_entries = deduplicate_unit_entries(
        scope_rows.filter(F.col("file_month").isin(*MONTHS))
    )
    periods = group_by_consecutive_months(
        unit_entries, ["unit_code", *_TRACKED_COLUMNS], "file_month"
    ).agg(
        F.min("file_month").alias("from_month"), F.max("file_month").alias("to_month")
    )
    previous_end = F.lag("to_month").over(
        Window.partitionBy("unit_code").orderBy("from_month")
    )
    has_gap = previous_end < F.col("from_month") - 1
    change_type = (
        F.when(previous_end.isNull(), "entry")
        .when(has_gap, "return")
        .otherwise("change")
    )
    return periods.select(
        "unit_code",
        "from_month",
        "to_month",
        *_TRACKED_COLUMNS,
        change_type.alias("begins_with")
    )


def build_change_bridge(snapshots: DataFrame, unit_entries: DataFrame) -> DataFrame:
    """Build each scope's monthly opening-to-closing balance bridge, separating unit transfers from activity."""

    def collect_by_month(value_column: str) -> Column:
        return F.map_from_entries(F.collect_list(F.struct("file_month", value_column)))

    # Both maps have at most twelve entries, and each unit has at most three account classes.
    balances = (
        snapshots.groupBy(
            "ru", F.substring("ac", 1, 1).alias("account_class"), "file_month"
        )
        .agg(total("p_amount").alias("ytd"))
        .groupBy("ru", "account_class")
        .agg(collect_by_month("ytd").alias("ytd"))
    )
    monthly_entries = unit_entries.filter(F.col("file_month").isin(*MONTHS))
    scopes = monthly_entries.groupBy(F.col("unit_code").alias("ru")).agg(
        collect_by_month("scope_code").alias("scopes")
    )

    month = F.col("file_month")
    opening, closing = (
        zero_if_null(F.try_element_at("ytd", m)) for m in (month - 1, month)
    )
    old_scope, new_scope = (
        F.coalesce(F.try_element_at("scopes", m), F.lit(chart.OTHER_SCOPE))
        for m in (month - 1, month)
    )
    was_in_scope = F.col("scope_code") == old_scope
    is_in_scope = F.col("scope_code") == new_scope
    return (
        balances.join(scopes, "ru", "left")
        .withColumn("file_month", F.explode(F.lit(list(MONTHS[1:]))))
        .withColumn(
            "scope_code", F.explode(F.array_distinct(F.array(old_scope, new_scope)))
        )
        .groupBy("scope_code", "account_class", "file_month")
        .agg(
            total(opening, was_in_scope).alias("opening"),
            total(opening, ~was_in_scope).alias("moved_in"),
            total(opening, ~is_in_scope).alias("moved_out"),
            total(closing - opening, is_in_scope).alias("activity"),
            total(closing, is_in_scope).alias("closing"),
        )
    )
