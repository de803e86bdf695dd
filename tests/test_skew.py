"""Tests that skew-safe operators match their standard equivalents and distribute hot keys across partitions."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, physical_plan, spark_conf
from tieout.operators.graph import connected_components
from tieout.operators.skew import (
    lookup_join,
    many_to_many_join,
    with_group_totals,
    with_running_sum,
)
from tieout.storage.scratch import materialize
from tieout.storage.sizes import is_broadcastable


@pytest.fixture(scope="module")
def facts(spark):
    """Build a skewed fact table: 50% of rows share one hot key, 10% have a null key and the rest have unique keys."""
    key = F.expr(
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 10 != 1 THEN CAST(id AS STRING) END"
    )
    return materialize(
        spark.range(2000).select(
            "id", key.alias("key"), (F.col("id") % 7).alias("value")
        ),
        "test",
    )


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.createDataFrame(
        pa.table({"key": ["hot", "hot", "3", None, "unused"], "label": list("abcde")})
    )


@pytest.fixture
def uncoalesced(spark, as_if_large):
    with spark_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def max_hot_key_task_share(df):
    partition_ids = [
        row.task
        for row in df.withColumn("task", F.spark_partition_id()).collect()
        if row.key == "hot"
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def test_lookup_is_broadcast_only_below_threshold(spark, facts, lookup):
    assert "BroadcastHashJoin" in physical_plan(lookup_join(facts, lookup, ["key"]))
    with spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "10"}):
        assert "Broadcast" not in physical_plan(lookup_join(facts, lookup, ["key"]))


def test_large_highly_compressed_lookup_is_not_broadcast(spark, facts):
    large_lookup = materialize(
        spark.range(0, 3_000_000, 1, 1).selectExpr("id div 1000 AS value"), "test"
    )
    assert is_broadcastable(large_lookup)
    assert "Broadcast" not in physical_plan(lookup_join(facts, large_lookup, ["value"]))


def test_many_hot_keys_are_distributed_across_partitions(spark, uncoalesced):
    df = spark.range(30_000).selectExpr("id", "id % 300 AS key")
    joined = lookup_join(df, spark.range(300).toDF("key"), ["key"], "inner")
    joined_pdf = joined.withColumn("task", F.spark_partition_id()).toPandas()
    assert (
        len(joined_pdf) == 30_000 and joined_pdf.groupby("key").task.nunique().min() > 3
    )


def test_hot_keys_exceeding_broadcast_limit_are_still_salted(
    facts, lookup, as_if_large, monkeypatch
):
    monkeypatch.setattr("tieout.operators.skew.MAX_BROADCAST_ROWS", 0)
    joined = lookup_join(facts, lookup, ["key"])
    assert "Broadcast" not in physical_plan(joined)
    assert_same_rows(joined, facts.join(lookup, "key", "left"))


def test_lookup_of_unknown_size_is_measured_and_broadcast(spark, facts):
    lookup_without_stats = spark.createDataFrame(
        [("hot", "a")], "key string, label string"
    )
    assert "BroadcastHashJoin" in physical_plan(
        lookup_join(facts, lookup_without_stats, ["key"])
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(facts, lookup, as_if_large, how):
    assert_same_rows(
        lookup_join(facts, lookup, ["key"], how), facts.join(lookup, "key", how)
    )


def test_salts_match_for_join_keys_of_different_numeric_types(
    spark, facts, as_if_large
):
    int_lookup = spark.range(7).select(F.col("id").cast("int").alias("value"))
    assert lookup_join(facts, int_lookup, ["value"], "inner").count() == 2000


def test_lookup_join_distributes_hot_key_across_partitions(facts, lookup, uncoalesced):
    assert max_hot_key_task_share(facts.join(lookup, "key")) == 1
    assert max_hot_key_task_share(lookup_join(facts, lookup, ["key"])) < 0.35


@pytest.mark.parametrize(("per_task", "hot_share"), [("3", 0.1), ("100000", 1)])
def test_min_tasks_adds_partitions_without_extra_shuffle(
    spark, facts, lookup, as_if_large, per_task, hot_share
):
    with spark_conf(
        spark,
        {"spark.sql.shuffle.partitions": "2", "spark.tieout.rowsPerTask": per_task},
    ):
        baseline, joined = (
            lookup_join(facts, lookup, ["key"], min_tasks=num_tasks)
            for num_tasks in (0, 40)
        )
        assert physical_plan(joined).count("Exchange") == physical_plan(baseline).count(
            "Exchange"
        )
        assert (
            joined.rdd.getNumPartitions() == 40
            and max_hot_key_task_share(joined) <= hot_share
        )
        assert_same_rows(joined, facts.join(lookup, "key", "left"))


def test_lookup_join_distributes_exact_duplicates_across_partitions(
    spark, lookup, uncoalesced
):
    duplicates = spark.range(0, 2000, numPartitions=40).select(
        F.when(F.col("id") > 0, "hot").alias("key")
    )
    assert max_hot_key_task_share(lookup_join(duplicates, lookup, ["key"])) < 0.35


def test_many_to_many_join_handles_skew_on_either_side(facts, lookup, uncoalesced):
    fact_subset = facts.where("id < 30").selectExpr("key", "id AS other")
    for left, right in ((facts, lookup), (lookup, facts), (facts, fact_subset)):
        joined = many_to_many_join(left, right, ["key"])
        assert_same_rows(joined, left.join(right, "key"))
        assert max_hot_key_task_share(joined) < 0.35


def test_group_totals(facts, uncoalesced):
    totals = with_group_totals(facts, ["key"], {"sum": F.sum("value")})
    expected = facts.withColumn("sum", F.sum("value").over(Window.partitionBy("key")))
    assert_same_rows(totals, expected)
    assert max_hot_key_task_share(totals) < 0.35


def test_running_sums(facts, uncoalesced):
    running_sums = with_running_sum(
        facts, ["key"], ["value", "id"], F.col("value"), "so_far", total_as="total"
    )
    window = Window.partitionBy("key")
    expected = {
        "so_far": F.sum("value").over(window.orderBy("value", "id")),
        "total": F.sum("value").over(window),
    }
    assert_same_rows(running_sums, facts.withColumns(expected))
    assert max_hot_key_task_share(running_sums) < 0.5


def make_graphs():
    rng = random.Random(3)
    sparse_edges = [(rng.randrange(500), rng.randrange(500)) for _ in range(300)]
    return {
        "long path": [(n, n + 1) for n in range(600)],
        "hub": [(0, n) for n in range(300)] + [(n, 1000) for n in range(500, 800)],
        "sparse, with loops and repeats": sparse_edges * 2 + [(900, 900)],
    }


@pytest.mark.parametrize("shape", make_graphs())
@pytest.mark.parametrize("slice_size", ["8", "100000"])
def test_connected_components(spark, shape, slice_size):
    edges = [(str(src), str(dst)) for src, dst in make_graphs()[shape]]
    expected = {}
    for src, dst in edges:
        merged = expected.get(src, frozenset({src})) | expected.get(
            dst, frozenset({dst})
        )
        expected |= dict.fromkeys(merged, merged)

    with spark_conf(spark, {"spark.tieout.rowsPerTask": slice_size}):
        components = connected_components(spark.createDataFrame(edges))
    actual = components.groupBy("component").agg(F.collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in actual) == sorted(
        map(sorted, set(expected.values()))
    )
    assert all(component in nodes for component, nodes in actual)
