"""Assign documents to shards balanced by bytes, tokens and rows, using vector bin packing.

Documents with identical text form a group, represented as a vector of the three loads. Groups are assigned,
largest first, to the bin whose residual capacity has the highest dot product with that vector (Panigrahy et
al., "Heuristics for vector bin packing", 2011). The heuristic is sequential, so it is applied hierarchically:
each block of groups is packed into far fewer bundles, which become the groups of the next level, until a
single block remains and is packed into the shards.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.frames import small_batches, with_shuffled_rank
from tieout.operators.skew import lookup_join
from tieout.storage.scratch import frees_scratch, materialize

_LOAD_COLUMNS = ("bytes", "tokens", "rows")
_GROUPS_PER_BUNDLE = 16
_REFINING_WEIGHTS = (1, 4, 16, 64, 256, 10**6)

# The final level needs enough bundles per shard to balance the shards.
_MIN_BUNDLES_PER_SHARD = 16


@frees_scratch
def assign_shards(
    documents: DataFrame, shards: int, tokens: Column, block_size: int = 4_096
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``tokens``, ``text_crc32``, ``shard`` and ``slot`` for each document.

    ``size`` is the UTF-8 byte length of the text plus one for a separator; null text is treated as empty. Size
    takes priority when the three loads cannot all be balanced. Identical texts always go to the same shard, so
    an oversized group overfills its shard while the others stay balanced. ``slot`` is the zero-based position
    within a shard, in a deterministic shuffled order. Every row gets a slot, even with a null or duplicate id.
    Empty input returns an empty result.

    Args:
        tokens: Token count per document, e.g. from ``Encoder.count``. Null is treated as 0.
        block_size: Approximate number of groups a task packs at a time. Increased for large shard counts.
    """
    text_bytes = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    doc_stats = documents.select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
        F.coalesce(tokens.cast("long"), F.lit(0)).alias("tokens"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.xxhash64(text_bytes).alias("group"),
    )
    with small_batches(doc_stats):
        doc_stats = materialize(doc_stats, "sizes")
    groups = (
        doc_stats.groupBy("group")
        .agg(F.sum("size"), F.sum("tokens"), F.count("*"))
        .toDF("group", *_LOAD_COLUMNS)
    )
    block_size = max(block_size, shards * _MIN_BUNDLES_PER_SHARD * _GROUPS_PER_BUNDLE)
    assigned = lookup_join(
        doc_stats,
        _assign_groups_to_shards(groups, shards, block_size),
        ["group"],
        spread_by=["doc_id"],
    )
    assigned = materialize(
        assigned.selectExpr(
            "doc_id", "size", "tokens", "text_crc32", "int(bin) AS shard"
        ),
        "placed",
    )
    return with_shuffled_rank(assigned, "shard", ["doc_id", "text_crc32"], "slot")


def write_shards(documents: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write documents to a new Parquet directory, partitioned by shard and sorted by slot. Ids must be unique."""
    sharded = documents.drop("shard", "slot").join(
        assignment.select("doc_id", "shard", "slot"), "doc_id"
    )
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def pack_vectors(
    loads: np.ndarray, shares: np.ndarray, refine: bool = False
) -> np.ndarray:
    """Return a bin index for each row of ``loads``, targeting each bin's share of every column total.

    A row goes to the bin with the highest dot product among those with capacity for its first load. If none has
    capacity, it goes to the bin with the most remaining. Residuals are normalised by bin capacity, and ties go
    to the first bin.

    Args:
        refine: Reassign each row in extra passes that give the first load increasing weight.
    """
    vectors = loads / np.maximum(loads.sum(axis=0), 1)
    capacities = np.maximum(
        _compute_feasible_shares(vectors[:, 0], shares / shares.sum()), 1e-18
    )
    residual = np.outer(capacities, np.ones(loads.shape[1]))
    bins = np.empty(len(loads), np.int64)
    largest_first = np.argsort(-vectors.sum(axis=1), kind="stable")
    for row in largest_first:
        vector, remaining = vectors[row], residual[:, 0]
        fits = remaining >= vector[0]
        bins[row] = (
            np.where(fits, residual @ vector / capacities, -np.inf)
            if fits.any()
            else remaining
        ).argmax()
        residual[bins[row]] -= vector
    for weight in _REFINING_WEIGHTS if refine else ():
        weighted = np.column_stack([vectors[:, 0] * weight, vectors[:, 1:]])
        for row in largest_first:
            residual[bins[row]] += vectors[row]
            bins[row] = (residual @ weighted[row]).argmax()
            residual[bins[row]] -= vectors[row]
    return bins


def _compute_feasible_shares(sizes: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Scale down the target shares to account for oversized rows, which overfill a bin and leave less for the rest."""
    scale = 1.0
    remaining_size = 1.0
    remaining_share = 1.0
    for size, share in zip(np.sort(sizes)[::-1], np.sort(shares)[:0:-1]):
        if size <= share * scale:
            break
        remaining_size = remaining_size - size
        remaining_share = remaining_share - share
        scale = max(remaining_size, 0) / remaining_share
    return shares * scale


def _assign_groups_to_shards(
    groups: DataFrame, shards: int, block_size: int
) -> DataFrame:
    """Pack groups recursively and return each ``group`` with its shard in the ``bin`` column."""
    groups = materialize(groups, "groups")
    group_count, mean_size = groups.agg(
        F.count("*"), F.sum("bytes") / F.sum("rows")
    ).first()
    if group_count <= block_size:
        return _pack_blocks(groups, F.lit(0), np.ones(shards), refine=True).select(
            "group", "bin"
        )
    # Bundle long and short texts separately, in varied bundle sizes, so the next level can balance every load.
    block = 2 * F.pmod(F.xxhash64("group"), F.lit(math.ceil(group_count / block_size)))
    block += (F.col("bytes") > F.col("rows") * mean_size).cast("int")
    shares = np.geomspace(100, 1, block_size // _GROUPS_PER_BUNDLE)
    bundled = materialize(_pack_blocks(groups, block, shares), "bundles")
    bundles = bundled.groupBy("bin").sum(*_LOAD_COLUMNS).toDF("group", *_LOAD_COLUMNS)
    bundle_shards = _assign_groups_to_shards(bundles, shards, block_size).toDF(
        "bundle", "bin"
    )
    return (
        bundled.selectExpr("group", "bin AS bundle")
        .join(bundle_shards, "bundle")
        .select("group", "bin")
    )


def _pack_blocks(
    groups: DataFrame, block: Column, shares: np.ndarray, refine: bool = False
) -> DataFrame:
    def pack_block(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.select(["group", *_LOAD_COLUMNS]).sort_by("group")
        bins = pack_vectors(
            np.column_stack([table[column].to_numpy() for column in _LOAD_COLUMNS]),
            shares,
            refine,
        )
        return table.append_column("bin", pa.array(key[0].as_py() * len(shares) + bins))

    by_block = groups.withColumn("block", block).groupBy("block")
    return by_block.applyInArrow(
        pack_block, "group long, bytes long, tokens long, rows long, bin long"
    )
