"""Prepare the unit master, which holds each unit's scope, consolidation method and ownership by month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout import chart
from tieout.operators.skew import lookup_join


def alias_scopes(scope_rows: DataFrame, scope_aliases: DataFrame) -> DataFrame:
    """Add each scope's ``scope_alias`` (null if unmapped) and the ``scope_code`` used for reporting."""
    aliased = lookup_join(
        scope_rows, scope_aliases, ["scope_name"], spread_by=["row_idx"]
    )
    return aliased.withColumn("scope_alias", F.col("scope_code")).transform(
        default_scope
    )


def default_scope(rows: DataFrame) -> DataFrame:
    """Fill null ``scope_code`` values with OTHER."""
    return rows.withColumn(
        "scope_code", F.coalesce("scope_code", F.lit(chart.OTHER_SCOPE))
    )


def deduplicate_unit_entries(scope_rows: DataFrame) -> DataFrame:
    """Keep the first row per month and unit, ordered by file path (if present) and sheet row index.

    Spark also applies the row number filter before the shuffle, so heavily duplicated units are cheap to process.
    """
    sort_columns = [
        column for column in ("file_path", "row_idx") if column in scope_rows.columns
    ]
    row_number = F.row_number().over(
        Window.partitionBy("file_month", "unit_code").orderBy(*sort_columns)
    )
    valid_rows = scope_rows.filter(F.isnotnull("unit_code"))
    return (
        valid_rows.withColumn("_position", row_number)
        .filter(F.col("_position") == 1)
        .drop("_position")
    )
