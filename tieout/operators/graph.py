"""Connected components for graphs with arbitrarily long paths and high-degree nodes.

Each iteration splits the edges into chunks and contracts every chunk to one root per local component. A node
that appears in several chunks links its roots, and those links form the next, smaller graph, until the remaining
edges fit in one chunk. Roots are chosen by a hash seeded with the iteration number, so long chains shrink
geometrically regardless of node IDs (based on Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020).
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.operators.skew import (
    lookup_join,
    get_rows_per_task,
    with_group_totals,
    with_joined_totals,
)
from tieout.session import register_module_by_value
from tieout.storage.scratch import materialize

register_module_by_value(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of an undirected graph with its ``component``, identified by its smallest node.

    ``edges`` must have two non-null columns, both strings or both integers. Duplicate edges, self-loops and
    edge direction do not affect connectivity.
    """
    edges = materialize(edges.toDF("source", "target"), "edges")
    mappings = []
    while edges.count() > get_rows_per_task(edges.sparkSession):
        # Range partitioning co-locates adjacent codes, which resolves most components in one iteration.
        # It also spreads the edges of a high-degree node across partitions.
        sorted_edges = materialize(edges.distinct(), "edges").orderBy(
            "source", "target"
        )
        ranks = (
            F.xxhash64(F.lit(len(mappings)), column).alias(f"{column}_rank")
            for column in sorted_edges.columns
        )
        roots = _contract_edges(sorted_edges.select("*", *ranks)).distinct()
        roots = materialize(
            with_group_totals(roots, ["node"], {"component": F.min("root")}), "roots"
        )
        mappings.append(
            roots.filter(F.col("root") == F.col("component")).select(
                "node", "component"
            )
        )
        edges = roots.filter(F.col("root") != F.col("component")).selectExpr(
            "component AS source", "root AS target"
        )

    components = materialize(
        _contract_edges(edges.coalesce(1)).toDF("node", "component"), "components"
    )
    if not mappings:
        return components
    while mappings:
        joined = lookup_join(
            mappings.pop(), components.toDF("component", "merged"), ["component"]
        )
        components = joined.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
        components = materialize(components, "components")
    labeled = with_joined_totals(components, ["component"], {"smallest": F.min("node")})
    return labeled.select("node", F.col("smallest").alias("component"))


def find_local_components(
    node_count: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, for an in-memory graph with nodes numbered from 0."""
    parent = np.arange(node_count)
    while (sources != targets).any():
        np.minimum.at(
            parent, np.maximum(sources, targets), np.minimum(sources, targets)
        )
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        sources = parent[sources]
        targets = parent[targets]
    return parent


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract the edges chunk by chunk, returning one (``node``, ``root``) row per node and chunk."""
    chunk_size = get_rows_per_task(edges.sparkSession)

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _rebatch(batches, chunk_size):
            yield _find_local_roots(chunk)

    node_type = edges.schema["source"].dataType.simpleString()
    return edges.mapInArrow(contract_partition, f"node {node_type}, root {node_type}")


def _rebatch(batches: Iterable[pa.RecordBatch], max_rows: int) -> Iterator[pa.Table]:
    """Yield tables of at most ``max_rows`` rows, so memory use is bounded regardless of partition size."""
    buffer = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while len(buffer) >= max_rows:
            yield buffer[:max_rows]
            buffer = buffer[max_rows:]
    if buffer:
        yield buffer


def _find_local_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in a chunk to the smallest node in its local component, comparing by rank if available."""
    endpoints = (
        pa.chunked_array(edges["source"].chunks + edges["target"].chunks)
        .combine_chunks()
        .dictionary_encode()
    )
    indices = endpoints.indices.to_numpy()
    ranks = endpoints.dictionary
    if "source_rank" in edges.column_names:
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[indices] = np.concatenate(
            [edges["source_rank"].to_numpy(), edges["target_rank"].to_numpy()]
        )
    rank_order = pc.sort_indices(pa.array(ranks)).to_numpy()
    nodes = endpoints.dictionary.take(rank_order)
    sources, targets = np.split(np.argsort(rank_order)[indices], 2)
    return pa.record_batch(
        {
            "node": nodes,
            "root": nodes.take(find_local_components(len(nodes), sources, targets)),
        }
    )
