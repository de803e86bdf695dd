"""Estimate a DataFrame's size without computing it, and choose its partitioning accordingly."""

from pyspark.sql import DataFrame

# The size Spark reports for a source without statistics.
_UNKNOWN_SIZE_BYTES = 2**63 - 1

# Typical row group size. A Parquet file is splittable only at row group boundaries.
_ROW_GROUP_BYTES = 128 << 20
_MIN_REPARTITION_BYTES = 1 << 20
_MAX_FOOTER_READS = 16

# Decoding files costs far more per byte than scanning, so each task gets less than a typical input split.
_DECODED_BYTES_PER_TASK = 8 << 20
_MAX_TASKS_PER_CORE = 16

# Rows being sorted or grouped take about 30 times their Parquet size in memory.
HELD_BYTES_PER_TASK = 12 << 20


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size of a DataFrame's sources. A source of unknown size counts as ``_UNKNOWN_SIZE_BYTES``."""
    if df.isStreaming:
        return _UNKNOWN_SIZE_BYTES
    return sum(
        int(source.computeStats().sizeInBytes()) for source in _get_plan_leaves(df)
    )


def get_source_row_count(df: DataFrame) -> int | None:
    """Return the total source row count without running a job, or None if a few Parquet footers cannot provide it."""
    spark = df.sparkSession
    if df.isStreaming or file_count(df) > _MAX_FOOTER_READS:
        return None
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    jvm = spark._jvm

    def count_file_rows(uri: str) -> int:
        path = getattr(jvm, "org.apache.hadoop.fs.Path")(
            getattr(jvm, "java.net.URI")(uri)
        )
        footer = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").readFooter(
            hadoop_conf, path
        )
        return sum(
            row_group.getRowCount() for row_group in footer.getBlocks().toArray()
        )

    def count_source_rows(source) -> int | None:
        if (
            source.nodeName() == "LogicalRelation"
            and source.relation().toString() == "parquet"
        ):
            return sum(map(count_file_rows, source.relation().inputFiles()))
        return source.maxRows().get() if source.maxRows().isDefined() else None

    row_counts = list(map(count_source_rows, _get_plan_leaves(df)))
    return None if None in row_counts else sum(row_counts)


def file_count(df: DataFrame) -> int:
    """Count a DataFrame's input files without fetching their names into Python."""
    return len(df._jdf.inputFiles())


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the rows' sources together are within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_source_bytes(df) <= threshold


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether a DataFrame is an untransformed table scan, so materializing it would not improve its statistics."""
    return df._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation"


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate from the source size how many partitions are needed for each to fit in a task's memory."""
    size_bytes = estimate_source_bytes(df)
    spark = df.sparkSession
    if size_bytes >= _UNKNOWN_SIZE_BYTES:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        size_bytes // HELD_BYTES_PER_TASK + 1, spark.sparkContext.defaultParallelism
    )


def repartition_small_table(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a table that is too small to be split and would otherwise be parsed on a single core.

    Larger tables are already read in parallel and are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        _MIN_REPARTITION_BYTES < estimate_source_bytes(df) <= _ROW_GROUP_BYTES
        and 2 * file_count(df) < cores
    ):
        return df.repartition(cores, *keys)
    return df


def repartition_for_decoding(files_df: DataFrame, *keys: str) -> DataFrame:
    """Repartition files or file blocks for parallel decoding, unless the scan already has enough partitions."""
    size_bytes = estimate_source_bytes(files_df)
    cores = files_df.sparkSession.sparkContext.defaultParallelism
    if cores * _ROW_GROUP_BYTES <= size_bytes < _UNKNOWN_SIZE_BYTES:
        return files_df
    target_partitions = (
        0
        if size_bytes >= _UNKNOWN_SIZE_BYTES
        else min(size_bytes // _DECODED_BYTES_PER_TASK, _MAX_TASKS_PER_CORE * cores)
    )
    return files_df.repartition(max(target_partitions, cores), *keys)


def _get_plan_leaves(df: DataFrame) -> list:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(i) for i in range(leaves.size())]
