"""Gaps-and-islands grouping of consecutive months."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F


def group_by_consecutive_months(
    rows: DataFrame, keys: Sequence[str], month_column: str
) -> GroupedData:
    """Group rows by key and unbroken run of consecutive months. Requires at most one row per key and month."""
    island_id = F.col(month_column) - F.row_number().over(
        Window.partitionBy(*keys).orderBy(month_column)
    )
    return rows.withColumn("run", island_id).groupBy(*keys, "run")
