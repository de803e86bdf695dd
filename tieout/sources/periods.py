"""Map input files to reporting months."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.operators.skew import lookup_join
from tieout.settings import MONTHS
from tieout.sources.files import file_name, folder_name

# A month token in a file name, such as " 3M", " 03M", " 10M" or " 010M".
_MONTH_TOKEN_PATTERN = " 0?(1[0-2]|[1-9])M"


def file_month() -> Column:
    """Extract the month from the first month token in the file name, or null if there is none."""
    return F.regexp_extract(file_name(), _MONTH_TOKEN_PATTERN, 1).try_cast("int")


def select_monthly_files(files: DataFrame, months: Sequence[int] = MONTHS) -> DataFrame:
    """Select one file per folder and month, resolving duplicates by keeping the path that sorts first."""
    candidates = _with_file_month(files).filter(F.col("file_month").isin(*months))
    selected = candidates.groupBy("folder", "file_month").agg(
        F.min("file_path").alias("file_path")
    )
    return lookup_join(files, selected.select("file_path"), ["file_path"], "left_semi")


def build_file_inventory(
    files_by_kind: Mapping[str, DataFrame], months: Sequence[int] = MONTHS
) -> DataFrame:
    """Report the file count, selected file and status per folder, kind and month. Only file names are read."""
    file_dfs = (
        _with_file_month(files).withColumn("kind", F.lit(kind))
        for kind, files in files_by_kind.items()
    )
    actual = reduce(DataFrame.unionByName, file_dfs)
    expected = (
        actual.select("folder")
        .distinct()
        .withColumn("kind", F.explode(F.lit(list(files_by_kind))))
        .withColumn("file_month", F.explode(F.lit(list(months))))
    )
    file_count = F.count_distinct("file_path")
    status = (
        F.when(file_count == 0, "missing")
        .when(file_count == 1, "ok")
        .otherwise("duplicate")
    )
    return (
        actual.unionByName(expected, allowMissingColumns=True)
        .groupBy("folder", "kind", "file_month")
        .agg(
            file_count.alias("file_count"),
            F.min("file_path").alias("file_path"),
            status.alias("status"),
        )
    )


def _with_file_month(files: DataFrame) -> DataFrame:
    parsed_paths = files.select(
        "file_path", folder_name().alias("folder"), file_month().alias("file_month")
    )
    return parsed_paths.filter(F.isnotnull("file_month"))
