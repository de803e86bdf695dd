"""Tests for stored tables and scratch space."""

import json
from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import spark_conf, sorted_tuples
from tieout.storage import stored_table
from tieout.storage.folders import Folder
from tieout.storage.scratch import (
    CHECKPOINT_DIR_KEY,
    frees_scratch,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from tieout.storage.stored_table import MAX_LAYERS, StoredTable


@pytest.fixture
def rows(spark):
    def make_df(*records):
        data = [
            (month and date(2020, month, 1), key, value)
            for month, key, value in records
        ]
        return spark.createDataFrame(data, "pe date, key string, value int")

    return make_df


@pytest.fixture
def table(spark, rows, tmp_path):
    table = StoredTable(spark, str(tmp_path), key=("key", "pe"))
    table.start_with(rows((1, "a", 1), (2, "b", 2), (2, "c", 3), (None, "undated", 4)))
    return table


def values(df):
    return dict(sorted_tuples(df, "key", "value"))


def test_replacing_month_leaves_other_partitions_untouched(table, rows):
    january_files = table.read([1]).inputFiles()
    table.replace(rows((2, "d", 5)), [2])
    assert values(table.read()) == {"a": 1, "d": 5, "undated": 4}
    assert table.read([1]).inputFiles() == january_files


def test_replacing_month_with_no_rows_clears_partition(table, rows):
    table.replace(rows(), [2])
    assert values(table.read()) == {"a": 1, "undated": 4}


def test_reads_are_isolated_from_staged_rows_and_later_commits(table, rows):
    staged = table.stage(rows((1, "new", 9)))
    snapshot = table.read([1])
    table.commit(staged, replacing=[1], batch="first")
    assert (values(snapshot), values(table.read([1]))) == ({"a": 1}, {"new": 9})
    assert table.has_batch("first") and not table.has_batch("second")


def test_merge_inserts_updates_and_deletes(table, rows):
    table.merge(
        rows((2, "b", 20), (2, "c", 0), (3, "e", 6)), delete_if=F.col("value") == 0
    )
    assert values(table.read()) == {"a": 1, "b": 20, "e": 6, "undated": 4}


def test_looks_up_rows_by_full_key_or_key_prefix(spark, table, rows, tmp_path):
    table.merge(rows((5, "b", 50), (2, "b", 20)))
    reopened = StoredTable(spark, str(tmp_path))
    assert values(
        reopened.matching(rows((2, "b", 0), (None, "undated", 0), (9, "a", 0)))
    ) == {"b": 20, "undated": 4}
    assert sorted_tuples(reopened.matching(rows((9, "b", 0)), parts=1), "value") == [
        (20,),
        (50,),
    ]
    assert reopened.matching(rows()).isEmpty()
    for num_unmatched in (100, 300):
        assert values(
            reopened.matching(
                rows((1, "a", 0), *((1, str(n), 0) for n in range(num_unmatched)))
            )
        ) == {"a": 1}


def test_layer_compaction_keeps_commits_small(spark, table, rows, tmp_path):
    table.append(
        spark.range(60_000).selectExpr(
            "date'2020-09-01' AS pe", "string(id) AS key", "0 AS value"
        )
    )
    table.replace(rows(), [0, 1, 2])
    base_files = set(table.read([9]).inputFiles())
    expected = {}
    for batch_id in range(1, MAX_LAYERS + 3):
        changes = rows(
            (9, str(batch_id % 5), batch_id), (9, str(100 + batch_id), -1)
        ).coalesce(1)
        table.merge(changes, delete_if=F.col("value") < 0, batch=f"batch {batch_id}")
        expected[str(batch_id % 5)] = batch_id
    assert values(table.read().filter("value != 0")) == expected
    assert table.read().count() == 60_000 - MAX_LAYERS - 2
    assert base_files < set(table.read().inputFiles())
    assert all(
        table.has_batch(f"batch {batch_id}") for batch_id in range(1, MAX_LAYERS + 3)
    )
    assert (
        max(
            len(json.loads(path.read_text())["layers"])
            for path in tmp_path.glob("commits/*.json")
        )
        == MAX_LAYERS
    )


def test_replaced_and_uncommitted_data_is_listed_as_unused(table, rows):
    assert table.unused_folders() == []
    table.stage(rows((7, "abandoned", 0)))
    table.replace(rows((2, "d", 5)), [2])
    assert sorted(path.rpartition("=")[2] for path in table.unused_folders()) == [
        "2",
        "7",
    ]


def test_append_rejects_schema_mismatch(table, rows):
    with pytest.raises(ValueError, match="columns of the table"):
        table.append(rows((1, "x", 1)).drop("value"))


def test_existing_table_is_not_reinitialized(table, rows):
    table.start_with(rows((5, "other", 0)))
    assert table.read().count() == 4


def test_reading_table_without_commits_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(
        Folder(spark, path).uri.startswith(Folder(spark, root).uri) for path in files
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")


def test_frees_scratch_keeps_result_and_deletes_intermediates(spark, scratch_root):
    result = frees_scratch(
        lambda: materialize(spark.range(5), "step").filter("id > 2")
    )()
    assert (
        sorted_tuples(result) == [(3,), (4,)] and len(list(scratch_root.iterdir())) == 1
    )


def test_scratch_scope_deletes_only_its_own_folders(spark):
    outer_path = create_scratch_folder(spark, "test")
    with scratch_scope():
        inner_path = create_scratch_folder(spark, "test")
        assert Folder(spark, inner_path).exists()
    assert Folder(spark, outer_path).exists() and not Folder(spark, inner_path).exists()


@pytest.mark.parametrize("chosen", [{}, {"spark.sql.files.maxPartitionBytes": "1g"}])
def test_rows_sorted_per_task_stay_constant_as_input_grows(
    spark, tmp_path, monkeypatch, chosen
):
    for num_files in (2, 8):
        source, store = tmp_path / f"source{num_files}", tmp_path / f"store{num_files}"
        spark.range(0, 500 * num_files, 1, num_files).withColumn(
            "pe", F.lit(date(2020, 1, 1))
        ).write.parquet(str(source))
        file_size = max(path.stat().st_size for path in source.glob("*.parquet"))
        monkeypatch.setattr(
            stored_table, "HELD_BYTES_PER_TASK", file_size, raising=False
        )
        with spark_conf(spark, {"spark.sql.files.minPartitionNum": "1"} | chosen):
            original_conf = spark.conf.getAll
            StoredTable(spark, str(store), key=("id",)).append(
                spark.read.parquet(str(source))
            )
            assert spark.conf.getAll == original_conf
        assert [
            pq.read_metadata(path).num_rows for path in store.rglob("*.parquet")
        ] == [500] * num_files
