"""Near-duplicate detection for embeddings, using a proximity graph with robust pruning.

1. Deduplicate identical vectors into a single node.
2. Assign each node to several of its nearest clusters, so clusters overlap. Split large clusters into shards.
3. Build one graph per shard, then merge each node's adjacency lists.
4. Using the merged graph, run a range search for every node in each shard of its clusters, and verify the
   candidates in double precision. A pair is connected if either node finds the other in any search, and is
   counted in the first cluster that contains both. Tasks emit only counts and spanning edges, so large groups of
   near-duplicates are never materialized as pairs.
5. Audit recall against a brute-force search, and retry with wider search settings if it is too low.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.arrays import run_offsets, find_in_sorted
from tieout.llm.proximity_graph import (
    NO_NODE,
    to_neighbor_matrix,
    build_graph,
    fit_kmeans,
    compute_centroid_scores,
    compute_pair_dot_products,
    range_search,
)
from tieout.operators.graph import connected_components, find_local_components
from tieout.operators.skew import lookup_join
from tieout.storage.scratch import frees_scratch, materialize

COSINE_THRESHOLD = 0.95

# The graph search runs in single precision, so its threshold is relaxed by this tolerance.
_COSINE_TOLERANCE = 1e-4
_MOST_CENTRES = 256
_AUDIT_VALUES_PER_BLOCK = 1 << 21
_SCORES_PER_BATCH = 1 << 22
_PAIRS_PER_BATCH = 1 << 18
_MAX_ATTEMPTS = 4


class RecallError(Exception):
    """Raised when the audited recall is still below the minimum after the last search attempt."""


@dataclass(frozen=True)
class GraphSettings:
    """Settings for clustering, graph search and the recall audit.

    Attributes:
        overlap: Number of clusters each vector is assigned to.
        shard_size: Approximate maximum number of vectors per graph. The target cluster size is half of this.
        degree: Maximum number of neighbors per node in a shard.
        beam: Beam width of the greedy search.
        sample_values: Maximum total number of vector elements in the sample used to fit the clusters.
        audit_every: Vectors whose id is divisible by this value are compared with all others. Increase it as the
            corpus grows, so that about 10,000 vectors are audited.
        least_recall: Minimum recall, both over all audited links and averaged per audited vector.
    """

    overlap: int = 3
    shard_size: int = 2_048
    degree: int = 20
    beam: int = 20
    sample_values: int = 1 << 21
    audit_every: int = 100
    least_recall: float = 0.95


@frees_scratch
def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Return each ``vec_id`` with ``n_links``, ``component_id`` (its component's smallest id) and ``audit_recall``.

    Two rows are linked only if the cosine similarity of their ``embedding`` values is at least ``threshold``
    (inclusive). Vectors that are null, empty or all zero, contain a null or non-finite element, or have a null id
    are never linked, nor are vectors of different dimensions. Duplicate rows are linked like any identical
    vectors, and rows with the same id belong to the same component. Recall is null if the audited vectors have no
    links. Empty input returns an empty result.
    """
    vector = F.col("embedding").cast("array<double>")
    is_valid = (
        F.isnotnull("vec_id")
        & F.forall(vector, lambda value: F.abs(value) < math.inf)
        & F.exists(vector, lambda value: value != 0)
    )
    vectors_df = embeddings.select(
        F.col("vec_id").cast("long"), F.when(is_valid, vector).alias("vector")
    )
    content_hash = F.array(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))
    vectors_df = materialize(vectors_df.withColumn("content", content_hash), "vectors")
    valid_df = vectors_df.filter(F.isnotnull("vector"))
    nodes = valid_df.groupBy("content", "vector").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    nodes = materialize(
        nodes.withColumn("node", F.xxhash64("content", "first_id")), "nodes"
    )
    members = lookup_join(
        vectors_df.drop("vector"),
        nodes.drop("vector"),
        ["content"],
        spread_by=["vec_id"],
    )
    members = materialize(members.drop("content"), "members")

    audit_sample = (
        valid_df.filter(F.col("vec_id") % settings.audit_every == 0)
        .select("content")
        .distinct()
    )
    true_links = _exact_link_counts(
        nodes.join(audit_sample, "content"), nodes, threshold
    )
    for _ in range(_MAX_ATTEMPTS):
        search_results = _search_shards(
            _assign_shards(nodes, settings), threshold, settings
        )
        # The sum omits pairs missed in their first shared cluster, so use the best single search as a lower bound.
        link_count = F.greatest(F.sum("links"), F.max("verified")).alias("links")
        link_counts = materialize(
            search_results.groupBy("node").agg(link_count), "link-counts"
        )
        recall = _compute_recall(true_links, link_counts)
        if recall is None or recall >= settings.least_recall:
            break
        settings = replace(
            settings, overlap=2 * settings.overlap, beam=2 * settings.beam
        )
    else:
        raise RecallError(f"recall is {recall:.3f}; raise the degree or the shard size")

    edges = search_results.select("first_id", "reached_id").union(
        members.select("first_id", "vec_id")
    )
    components = connected_components(
        edges.filter(F.col("first_id") != F.col("reached_id"))
    ).toDF("vec_id", "component")
    joined_df = lookup_join(
        lookup_join(members, components, ["vec_id"]),
        link_counts,
        ["node"],
        spread_by=["vec_id"],
    )
    return joined_df.select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
            "n_links"
        ),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.lit(recall).cast("double").alias("audit_recall"),
    )


def _assign_shards(nodes: DataFrame, settings: GraphSettings) -> DataFrame:
    """Return one row per node and assigned cluster, with the cluster's ``shards`` count and the node's ``shard``."""
    codebooks = _fit_codebooks(nodes, settings)

    @F.arrow_udf("array<long>")
    def assign_clusters(vectors: pa.Array) -> pa.Array:
        batch_size = max(
            _SCORES_PER_BATCH
            // (settings.overlap * max(_MOST_CENTRES, codebooks[0].shape[1])),
            1,
        )
        clusters = []
        for start in range(0, len(vectors), batch_size):
            points = _to_clustering_points(
                vectors[start : start + batch_size], codebooks[0].shape[1]
            )
            clusters.extend(_nearest_clusters(points, codebooks, settings.overlap))
        return pa.array(clusters, pa.list_(pa.int64()))

    clustered_df = materialize(
        nodes.drop("content").withColumn("clusters", assign_clusters("vector")),
        "located",
    )
    members = clustered_df.withColumn("length", F.size("vector")).withColumn(
        "cluster", F.explode("clusters")
    )
    sizes = members.groupBy("length", "cluster").count()
    sizes = materialize(
        sizes.withColumn("shards", F.ceil(F.col("count") / settings.shard_size)),
        "cluster-sizes",
    )
    joined_df = lookup_join(
        members, sizes, ["length", "cluster"], spread_by=["node"], counts=sizes
    )
    return joined_df.withColumn("shard", F.pmod("node", "shards"))


def _fit_codebooks(nodes: DataFrame, settings: GraphSettings) -> list[np.ndarray]:
    """Fit residual quantization codebooks on a sample of the nodes.

    A centroid is the sum of one row from each codebook, so small codebooks can represent any number of clusters.
    """
    num_nodes, dim = nodes.agg(F.count("*"), F.mode(F.size("vector"), True)).first()
    if not num_nodes:
        return [np.zeros((1, 1), np.float32)]
    sample = (
        nodes.filter(F.size("vector") == dim)
        .orderBy("node")
        .limit(max(settings.sample_values // dim, 1))
    )
    residuals = _to_clustering_points(sample.toArrow()["vector"].combine_chunks(), dim)
    num_clusters = (
        1
        if num_nodes <= settings.shard_size / 2
        else 2 * num_nodes * settings.overlap / settings.shard_size
    )
    num_levels = max(math.ceil(math.log(num_clusters, _MOST_CENTRES)), 1)
    codebooks = []
    for _ in range(num_levels):
        codebooks.append(
            fit_kmeans(residuals, math.ceil(num_clusters ** (1 / num_levels)))
        )
        residuals = (
            residuals
            - codebooks[-1][
                compute_centroid_scores(residuals, codebooks[-1]).argmax(axis=1)
            ]
        )
    return codebooks


def _nearest_clusters(
    points: np.ndarray, codebooks: list[np.ndarray], count: int
) -> np.ndarray:
    residuals = points[:, None]
    clusters = np.zeros((len(points), 1), np.int64)
    rows = np.arange(len(points))[:, None]
    for codebook in codebooks:
        distances = (residuals**2).sum(
            axis=2, keepdims=True
        ) - compute_centroid_scores(residuals, codebook)
        parent, code = np.divmod(
            np.argsort(distances.reshape(len(points), -1), axis=1)[:, :count],
            len(codebook),
        )
        residuals = residuals[rows, parent] - codebook[code]
        clusters = clusters[rows, parent] * len(codebook) + code
    return clusters


def _search_shards(
    shards: DataFrame, threshold: float, settings: GraphSettings
) -> DataFrame:
    """Build and merge the shard graphs, then search within and between the shards of each cluster.

    Returns one row per search and linked ``node``, with its ``verified`` link count, the number of ``links``
    attributed to that search, and a spanning edge from ``first_id`` to ``reached_id``.
    """

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        graph = build_graph(
            _l2_normalize(shard["vector"]).astype(np.float32),
            threshold,
            settings.degree,
            settings.beam,
        )
        neighbors = shard["node"].to_numpy()[graph[graph != NO_NODE]]
        adjacency_lists = pa.ListArray.from_arrays(
            run_offsets((graph != NO_NODE).sum(axis=1)), neighbors
        )
        return pa.table({"node": shard["node"], "neighbours": adjacency_lists})

    def search_shard(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        _, cluster, host, _ = (value.as_py() for value in key)
        sorted_rows = rows.sort_by([("shard", "ascending"), ("node", "ascending")])
        return _count_links(sorted_rows, cluster, host, threshold, settings.beam)

    # Graph tasks are CPU-heavy for their input size, so repartition explicitly to stop AQE from coalescing them.
    num_partitions = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard_key = ["length", "cluster", "shard"]
    pair_key = ["length", "cluster", "host", "guest"]
    by_shard = (
        shards.select(*shard_key, "node", "vector")
        .repartition(num_partitions, *shard_key)
        .groupBy(*shard_key)
    )
    graphs = by_shard.applyInArrow(
        build_shard_graph, "node long, neighbours array<long>"
    )
    merged = graphs.groupBy("node").agg(
        F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours")
    )

    search_df = shards.join(merged, "node").withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    )
    search_df = search_df.withColumns(
        {"host": F.least("shard", "other"), "guest": F.greatest("shard", "other")}
    )
    by_pair = search_df.repartition(num_partitions, *pair_key).groupBy(*pair_key)
    links = by_pair.applyInArrow(
        search_shard,
        "node long, links long, verified long, first_id long, reached_id long",
    )
    return materialize(links, "links")


def _count_links(
    rows: pa.Table, cluster: int, host: int, threshold: float, beam: int
) -> pa.Table:
    """Range-search the ``host`` shard and return link counts and a spanning edge for each linked node.

    The host shard's rows must come first. The ``guest`` shard supplies the queries, and may be the host itself.
    """
    nodes = rows["node"].to_numpy()
    copy_counts = rows["copies"].to_numpy()
    vectors = _l2_normalize(rows["vector"])
    host_size = int((rows["shard"].to_numpy() == host).sum())
    query_offset = 0 if rows["guest"][0].as_py() == host else host_size
    clusters = pc.list_flatten(rows["clusters"]).to_numpy().reshape(len(rows), -1)
    (links, verified), component_ids = np.zeros((2, len(rows)), np.int64), np.arange(
        len(rows)
    )
    if host_size:
        neighbors = rows["neighbours"][:host_size].combine_chunks()
        vectors_f32 = vectors.astype(np.float32)
        sources = pc.list_parent_indices(neighbors).to_numpy()
        targets = find_in_sorted(nodes[:host_size], neighbors.flatten().to_numpy())
        graph = to_neighbor_matrix(
            host_size, sources[targets != NO_NODE], targets[targets != NO_NODE]
        )
        queries = vectors_f32[host_size:] if query_offset else None
        is_candidate = np.zeros((len(rows), host_size), bool)
        for query_idx, hit_idx in range_search(
            vectors_f32[:host_size], graph, queries, threshold - _COSINE_TOLERANCE, beam
        ):
            query_idx = query_idx + query_offset
            is_candidate[
                np.maximum(query_idx, hit_idx), np.minimum(query_idx, hit_idx)
            ] = True
        np.fill_diagonal(is_candidate, False)
        batch_size = max(_PAIRS_PER_BATCH // host_size, 1)
        for start in range(query_offset, len(rows), batch_size):
            left, right = np.nonzero(is_candidate[start : start + batch_size])
            is_link = (
                compute_pair_dot_products(vectors, left + start, vectors, right)
                >= threshold
            )
            left = left[is_link] + start
            right = right[is_link]
            component_ids = find_local_components(
                len(rows), component_ids[left], component_ids[right]
            )[component_ids]
            is_shared = clusters[left, :, None] == clusters[right, None, :]
            is_first_cluster = ~(is_shared & (clusters[left, :, None] < cluster)).any(
                axis=(1, 2)
            )
            for src, dst in ((left, right), (right, left)):
                np.add.at(verified, src, copy_counts[dst])
                np.add.at(links, src, copy_counts[dst] * is_first_cluster)
    edges = {
        "first_id": rows["first_id"],
        "reached_id": rows["first_id"].take(component_ids),
    }
    return pa.table(
        {"node": nodes, "links": links, "verified": verified, **edges}
    ).filter(verified > 0)


def _exact_link_counts(
    queries: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    """Count each query ``node``'s ``true_links`` to other nodes' rows, using a blockwise brute-force search.

    Query nodes with no such links are omitted.
    """
    queries = materialize(queries.select("node", "vector"), "audit-queries")
    num_blocks = max(
        math.ceil(
            (queries.agg(F.sum(F.size("vector"))).first()[0] or 0)
            / _AUDIT_VALUES_PER_BLOCK
        ),
        1,
    )

    def audit_block(block_id: int) -> DataFrame:
        table = queries.filter(F.pmod("node", F.lit(num_blocks)) == block_id).toArrow()
        node_ids = table["node"].to_numpy()
        by_dim = {
            dim: (node_ids[rows], unit_vectors)
            for dim, rows, unit_vectors in _group_by_dimension(table["vector"])
        }
        queries_bc = queries.sparkSession.sparkContext.broadcast(by_dim)

        def count_matches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for dim, rows, unit_vectors in _group_by_dimension(batch["vector"]):
                    query_ids, query_vectors = queries_bc.value.get(
                        dim, (np.empty(0, np.int64), np.empty((0, dim)))
                    )
                    counts = np.zeros(len(query_ids), np.int64)
                    for chunk in np.array_split(
                        np.arange(len(rows)),
                        len(rows) * len(query_ids) // _SCORES_PER_BATCH + 1,
                    ):
                        query_idx, hit_idx = np.nonzero(
                            query_vectors @ unit_vectors[chunk].T >= threshold
                        )
                        hit_idx = rows[chunk[hit_idx]]
                        is_other_node = (
                            batch["node"].to_numpy()[hit_idx] != query_ids[query_idx]
                        )
                        np.add.at(
                            counts,
                            query_idx,
                            batch["copies"].to_numpy()[hit_idx] * is_other_node,
                        )
                    yield pa.record_batch({"node": query_ids, "links": counts}).filter(
                        counts > 0
                    )

        counts = nodes.select("node", "copies", "vector").mapInArrow(
            count_matches, "node long, links long"
        )
        counts = materialize(
            counts.groupBy("node").agg(F.sum("links").alias("true_links")), "audit"
        )
        queries_bc.destroy()
        return counts

    return reduce(DataFrame.union, map(audit_block, range(num_blocks)))


def _compute_recall(true_links: DataFrame, link_counts: DataFrame) -> float | None:
    """Return the lower of micro-averaged recall, which large groups dominate, and macro-averaged recall per vector."""
    audit_df = true_links.join(link_counts, "node", "left").fillna({"links": 0})
    micro_recall = F.sum("links") / F.sum("true_links")
    macro_recall = F.avg(F.col("links") / F.col("true_links"))
    return audit_df.agg(F.least(micro_recall, macro_recall)).first()[0]


def _l2_normalize(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize vectors of equal dimension, first scaling by a power of two so that squaring cannot overflow."""
    matrix = pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims).tolist():
        rows = np.flatnonzero(dims == dim)
        yield dim, rows, _l2_normalize(vectors.take(rows))


def _to_clustering_points(vectors: pa.Array, width: int) -> np.ndarray:
    """Normalize vectors, then truncate or zero-pad them to ``width`` dimensions for cluster assignment."""
    points = np.zeros((len(vectors), width), np.float32)
    for dim, rows, unit_vectors in _group_by_dimension(vectors):
        points[rows, :dim] = unit_vectors[:, :width]
    return points
