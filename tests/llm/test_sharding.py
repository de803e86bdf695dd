"""Tests for shard assignment by vector bin packing."""

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows
from tieout.llm import jobs
from tieout.llm.sharding import assign_shards, pack_vectors, write_shards


def count_spaces():
    return F.regexp_count("text", F.lit(" "))


def load_imbalance(loads):
    return (loads.max() - loads.min()) / loads.mean()


def test_pack_vectors_considers_all_load_dimensions():
    # On byte size alone, the third row could equally go in the first row's bin.
    loads = np.array([[10, 9, 1], [10, 1, 1], [9, 8, 1], [9, 0, 1]])
    assert pack_vectors(loads, np.ones(2)).tolist() == [0, 1, 1, 0]


def test_oversized_group_is_isolated_and_other_bins_stay_balanced():
    sizes = np.array([50_000, *np.random.default_rng(0).integers(1, 200, 1000)])
    bins = pack_vectors(
        np.column_stack([sizes, sizes, np.ones_like(sizes)]), np.ones(8)
    )
    assert (bins == 0).sum() == 1 and load_imbalance(
        np.bincount(bins, sizes)[1:]
    ) < 0.005


def test_multilevel_packing_balances_bytes_tokens_and_document_counts(spark):
    rng = random.Random(1)
    texts = [
        f"{n}{rng.choice(['x', ' ', 'x ']) * rng.randint(1, 300)}"
        for n in range(20_000)
    ] + ["a copy"] * 900
    assigned_pdf = assign_shards(
        documents(spark, texts), 3, count_spaces(), block_size=800
    ).toPandas()
    loads = assigned_pdf.groupby("shard").agg(
        {"size": "sum", "tokens": "sum", "doc_id": "count"}
    )
    assert (
        list(loads.index) == [0, 1, 2]
        and load_imbalance(loads["size"]) < 0.005
        and load_imbalance(loads).max() < 0.05
    )
    assert assigned_pdf[assigned_pdf.doc_id >= 20_000].shard.nunique() == 1
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assigned_pdf.groupby("shard").slot
    )


def test_edge_case_rows_get_unique_slots_regardless_of_partitioning(spark):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", "no id"]
    ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, None]
    corpus_df = documents(spark, texts, ids)
    assigned_df = assign_shards(corpus_df, 4, count_spaces())
    rows = assigned_df.collect()
    contents = [(text or "").encode() for text in texts]
    assert sorted((row.size, row.text_crc32) for row in rows) == sorted(
        (len(c) + 1, zlib.crc32(c)) for c in contents
    )
    assert len({(row.shard, row.slot) for row in rows}) == len(texts)
    assert_same_rows(
        assign_shards(corpus_df.repartition(5), 4, count_spaces()), assigned_df
    )
    assert assign_shards(documents(spark, []), 4, count_spaces()).isEmpty()


def test_shards_are_written_in_slot_order(spark, medium_dir, tmp_path):
    assigned_df = jobs.build_balanced_shards(spark, medium_dir)
    write_shards(
        jobs.read_documents(spark, medium_dir), assigned_df, str(tmp_path / "shards")
    )
    shards = [
        pq.read_table(sorted(tmp_path.glob(f"shards/shard={n}/*.parquet"))).to_pydict()
        for n in range(8)
    ]
    assert all(shard["slot"] == list(range(len(shard["slot"]))) for shard in shards)
    assert (
        load_imbalance(
            np.array(
                [
                    sum(len(text.encode()) + 1 for text in shard["text"])
                    for shard in shards
                ]
            )
        )
        < 0.005
    )
    assert sum(len(shard["text"]) for shard in shards) == 1000
