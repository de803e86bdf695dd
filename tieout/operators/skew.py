"""Skew-aware joins, group aggregates and running sums.

A holding company can account for a third of all postings. Each function checks input sizes first and uses
the standard plan where that is safe; otherwise it distributes hot keys across multiple tasks. Both plans
produce the same result.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.storage.scratch import materialize
from tieout.storage.sizes import (
    is_plain_scan,
    is_broadcastable,
    estimate_source_bytes,
    get_source_row_count,
)

ROWS_PER_TASK_SETTING = "spark.tieout.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 100_000

# Derived keys can compress so well that on-disk size is a poor estimate of in-memory size.
MAX_BROADCAST_ROWS = 1_000_000

# A row with a unique key rarely takes fewer bytes than this in Parquet.
_MIN_BYTES_PER_ROW = 8

# Adds a ``_parts`` column: the number of salt buckets for each row's key.
_Splitter = Callable[[DataFrame], DataFrame]


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows one task should process for a single key."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] | None = None,
    counts: DataFrame | None = None,
    min_tasks: int = 0,
) -> DataFrame:
    """Join a potentially skewed fact table to a lookup table with few rows per key.

    The lookup is broadcast only if its size and row count are both known to be within limits. A lookup derived
    from large sources is materialized first to measure its size. If it is too large, each hot key is salted in
    proportion to its fact row count, and only the lookup rows for hot keys are replicated.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        spread_by: Optional columns that identify a fact row, hashed to compute the salt. Specifying them lets
            Spark prune the other columns.
        counts: One row per potentially hot key with its fact row ``count``. Avoids an extra scan of the facts.
        min_tasks: Partition count to use for a shuffle if the session has fewer shuffle partitions.
    """

    def sort_merge_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        if min_tasks > _get_shuffle_partitions(left):
            left = left.repartition(min_tasks, *on)
            right = right.repartition(min_tasks, *on)
        return left.join(right.hint("merge"), on, how)

    keys = list(keys)
    if how in ("left_semi", "left_anti"):
        lookup = lookup.select(*keys).distinct()
    if not is_broadcastable(lookup) and not is_plain_scan(lookup):
        lookup = materialize(lookup, "lookup")
    if can_broadcast(lookup):
        return facts.join(F.broadcast(lookup), keys, how)
    splitter = _build_hot_key_splitter(facts, keys, counts=counts, min_tasks=min_tasks)
    if splitter is None:
        return sort_merge_join(facts, lookup, keys)
    facts, lookup = _salt_join_inputs(facts, lookup, splitter, "_salt", spread_by)
    return sort_merge_join(facts, lookup, [*keys, "_salt"]).drop("_salt")


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    counts: DataFrame | None = None,
    per_task: int | None = None,
) -> DataFrame:
    """Inner-join two DataFrames that may both be skewed, using two-dimensional salting for hot keys.

    Args:
        counts: As in ``lookup_join``, using the larger of the two sides' counts for each key.
        per_task: Maximum rows per key that a task receives from each side. Defaults to ``get_rows_per_task``.
    """
    if can_broadcast(right):
        return left.join(F.broadcast(right), list(keys))
    left_splitter, right_splitter = (
        _build_hot_key_splitter(side, keys, counts, per_task) for side in (left, right)
    )
    left, right = _salt_join_inputs(left, right, left_splitter, "_row")
    right, left = _salt_join_inputs(right, left, right_splitter, "_column")
    return left.join(right.hint("merge"), [*keys, "_row", "_column"]).drop(
        "_row", "_column"
    )


def can_broadcast(rows: DataFrame) -> bool:
    """Return whether the DataFrame is within both the on-disk broadcast threshold and the broadcast row limit.

    The row check triggers a count unless the sources are known to total less than a tenth of the limit.
    """
    if not is_broadcastable(rows):
        return False
    source_count = get_source_row_count(rows)
    return (
        source_count is not None and 10 * source_count < MAX_BROADCAST_ROWS
    ) or rows.count() <= MAX_BROADCAST_ROWS


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add group aggregates to each row, equivalent to a window partitioned by ``keys``."""

    def aggregate_with_window(small_groups: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys)
        return small_groups.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )

    def aggregate_with_join(large_groups: DataFrame) -> DataFrame:
        keyed = large_groups.withColumn("_group", F.struct(*keys))
        totals = keyed.groupBy("_group").agg(
            *(aggregate.alias(name) for name, aggregate in aggregates.items())
        )
        return lookup_join(keyed, totals, ["_group"]).drop("_group")

    return _dispatch_by_group_size(
        rows, keys, aggregate_with_window, aggregate_with_join
    )


def with_joined_totals(
    rows: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add group aggregates like ``with_group_totals``, for materialized input with non-null, likely skewed keys."""
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    totals = materialize(
        rows.groupBy(*keys).agg(F.count("*").alias("_rows"), *agg_exprs), "totals"
    )
    return lookup_join(
        rows, totals, keys, counts=totals.selectExpr(*keys, "_rows AS count")
    ).drop("_rows")


def with_running_sum(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_column: str,
    total_as: str = "_total",
) -> DataFrame:
    """Add the running sum of a non-null value within each group, plus the group total if ``total_as`` is given.

    The ordering must have no ties. Large groups are range-partitioned; each partition is summed in its own
    task and offset by the total of the preceding partitions.
    """

    def build_running_sum(*partition_by: str) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(value).over(window)

    def sum_with_window(small_groups: DataFrame) -> DataFrame:
        return small_groups.withColumns(
            {
                output_column: build_running_sum(*keys),
                total_as: F.sum(value).over(Window.partitionBy(*keys)),
            }
        )

    def sum_with_range_partitions(large_groups: DataFrame) -> DataFrame:
        # An explicit count stops Spark from coalescing partitions of duplicate rows, which compress extremely well.
        num_partitions = _get_shuffle_partitions(large_groups)
        partitioned = large_groups.repartitionByRange(
            num_partitions, *keys, *order_by
        ).withColumn("_slice", F.spark_partition_id())
        # Range boundaries are sampled, so materialize the partition IDs before anything depends on them.
        materialized = materialize(partitioned, "slices").withColumn(
            "_group", F.struct(*keys)
        )
        group_window = Window.partitionBy("_group")
        offsets = (
            materialized.groupBy("_group", "_slice")
            .agg(F.sum(value).alias("_sum"))
            .withColumn(
                "_start",
                F.sum("_sum").over(group_window.orderBy("_slice")) - F.col("_sum"),
            )
            .withColumn(total_as, F.sum("_sum").over(group_window))
        )
        joined = lookup_join(
            materialized, offsets, ["_group", "_slice"], spread_by=order_by
        ).repartitionById(num_partitions, "_slice")
        summed = joined.withColumn(
            output_column, F.col("_start") + build_running_sum("_slice", *keys)
        )
        return summed.select(*large_groups.columns, output_column, total_as)

    return _dispatch_by_group_size(
        rows, keys, sum_with_window, sum_with_range_partitions
    ).drop("_total")


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add a 1-based row number within each group. The ordering must have no ties."""
    return with_running_sum(rows, keys, order_by, F.lit(1), output_column)


def _dispatch_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    transform_small: Callable[[DataFrame], DataFrame],
    transform_large: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform_small`` to groups that fit in one task and ``transform_large`` to the rest."""
    if _fits_one_task(rows):
        return transform_small(rows)
    rows = materialize(rows, "groups")
    splitter = _build_hot_key_splitter(
        rows, keys, per_task=get_rows_per_task(rows.sparkSession)
    )
    if splitter is None:
        return transform_small(rows)
    is_large = F.col("_parts") > 1
    small_groups, large_groups = (
        splitter(rows).filter(predicate).select(*rows.columns)
        for predicate in (~is_large, is_large)
    )
    return transform_small(small_groups).unionByName(transform_large(large_groups))


def _salt_join_inputs(
    skewed: DataFrame,
    other: DataFrame,
    splitter: _Splitter | None,
    salt_column: str,
    spread_by: Sequence[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Salt the skewed side, and replicate each row of the other side across its key's salt buckets.

    Without ``spread_by``, rows may be exact duplicates, so the hash also includes the partition ID. The salt
    is deterministic: a retried task sends every row to the same partition.
    """
    if splitter is None:
        return skewed.withColumn(salt_column, F.lit(0)), other.withColumn(
            salt_column, F.lit(0)
        )
    num_buckets = F.col("_parts")
    hash_columns = spread_by or [*skewed.columns, F.spark_partition_id()]
    return (
        splitter(skewed)
        .withColumn(salt_column, F.pmod(F.hash(*hash_columns), num_buckets))
        .drop("_parts"),
        splitter(other)
        .withColumn(salt_column, F.explode(F.sequence(F.lit(0), num_buckets - 1)))
        .drop("_parts"),
    )


def _build_hot_key_splitter(
    facts: DataFrame,
    keys: Sequence[str],
    counts: DataFrame | None = None,
    per_task: int | None = None,
    min_tasks: int = 0,
) -> _Splitter | None:
    """Return a function that adds each key's salt bucket count, or None if every key fits in one task.

    Supports any number of hot keys. Small sources are assumed to have none, unless ``per_task`` is set.
    """
    if facts.isStreaming:
        return _split_keys_uniformly
    if not per_task and _fits_one_task(facts):
        return None
    key_hash = _key_hash(keys).alias("_key")
    counts = (
        facts.groupBy(key_hash).count()
        if counts is None
        else counts.select(key_hash, "count")
    )
    required_tasks = F.ceil(
        F.col("count") / (per_task or get_rows_per_task(facts.sparkSession))
    )
    tasks_per_key = counts.select("_key", required_tasks.alias("_tasks"))
    hot_keys = materialize(tasks_per_key.filter(F.col("_tasks") > 1), "hot-keys")
    hot_key_count = hot_keys.count()
    if not hot_key_count:
        return None
    # Deduplicate by hash, since keys in caller-supplied counts may collide.
    hot_keys = hot_keys.groupBy("_key").agg(F.max("_tasks").alias("_tasks"))

    def add_bucket_counts(rows: DataFrame) -> DataFrame:
        keyed = rows.withColumn("_key", _key_hash(keys))
        if hot_key_count <= MAX_BROADCAST_ROWS:
            joined = keyed.join(F.broadcast(hot_keys), "_key", "left")
        else:
            keyed, replicated_keys = _salt_join_inputs(
                keyed, hot_keys, _split_keys_uniformly, "_share"
            )
            joined = keyed.join(replicated_keys, ["_key", "_share"], "left")
        num_partitions = max(min_tasks, _get_shuffle_partitions(rows))
        # Salt buckets are hash-partitioned, so several per task are needed to balance the load.
        num_buckets = F.when(F.isnull("_tasks"), 1).otherwise(
            4 * F.least("_tasks", F.lit(num_partitions))
        )
        return joined.withColumn("_parts", num_buckets.cast("int")).drop(
            "_key", "_share", "_tasks"
        )

    return add_bucket_counts


def _split_keys_uniformly(rows: DataFrame) -> DataFrame:
    """Assign every key the same salt bucket count, for use when keys cannot be counted in advance.

    The count is chosen so that a key with a third of the rows does not cause a straggler task.
    """
    return rows.withColumn(
        "_parts", F.lit(rows.sparkSession.sparkContext.defaultParallelism // 3 + 1)
    )


def _fits_one_task(rows: DataFrame) -> bool:
    """Return whether the sources are too small to contain a hot key, using row count if known and size otherwise."""
    source_count = get_source_row_count(rows)
    return (
        estimate_source_bytes(rows) / _MIN_BYTES_PER_ROW
        if source_count is None
        else source_count
    ) <= get_rows_per_task(rows.sparkSession)


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns as strings so equal keys match across numeric types.

    A collision is harmless: it only causes a small key to be treated as hot.
    """
    return F.xxhash64(*(F.col(key).cast("string") for key in keys))
