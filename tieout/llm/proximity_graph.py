"""Construction and range search for a flat proximity graph over the unit vectors of one shard.

Construction follows Subramanya et al., "DiskANN", NeurIPS 2019: run a greedy search for each node and
apply robust pruning to the candidates found. The graph is a matrix with one row of neighbours per node,
padded with ``NO_NODE``. Searches are vectorized, so each NumPy call advances a whole batch by one step.
"""

from collections.abc import Iterator

import numpy as np

from tieout.llm.arrays import concat_ranges

NO_NODE = -1

_NUM_ENTRY_POINTS = 16
_BATCH_SIZE = 256
_VALUES_PER_BATCH = 1 << 18


def fit_kmeans(
    points: np.ndarray, cluster_count: int, iterations: int = 6
) -> np.ndarray:
    """Fit k-means centroids, initialized from evenly spaced rows of ``points``."""
    centroids = points[
        np.linspace(0, len(points) - 1, min(cluster_count, len(points))).astype(int)
    ]
    for _ in range(iterations):
        assignments = compute_centroid_scores(points, centroids).argmax(axis=1)
        for cluster_id in np.unique(assignments):
            centroids[cluster_id] = points[assignments == cluster_id].mean(axis=0)
    return centroids


def compute_centroid_scores(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return ``|p|^2 - |p - c|^2`` for each point ``p`` and centroid ``c``. Closer centroids score higher."""
    return 2 * points @ centroids.T - np.einsum("ij,ij->i", centroids, centroids)


def compute_pair_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    dots = np.empty(len(left_rows), left.dtype)
    batch_size = max(_VALUES_PER_BATCH // left.shape[1], 1)
    for start in range(0, len(dots), batch_size):
        batch = slice(start, start + batch_size)
        dots[batch] = np.einsum(
            "ij,ij->i",
            left.take(left_rows[batch], axis=0),
            right.take(right_rows[batch], axis=0),
        )
    return dots


def to_neighbor_matrix(
    node_count: int, sources: np.ndarray, targets: np.ndarray, degree: int | None = None
) -> np.ndarray:
    """Convert an edge list to a neighbour matrix, keeping only the first ``degree`` edges per node if specified."""
    order = np.argsort(sources, kind="stable")
    counts = np.bincount(sources, minlength=node_count)
    graph = np.full((node_count, degree or counts.max(initial=1)), NO_NODE)
    slots = concat_ranges(np.zeros_like(counts), counts)
    in_bounds = slots < graph.shape[1]
    graph[sources[order][in_bounds], slots[in_bounds]] = targets[order][in_bounds]
    return graph


def build_graph(
    vectors: np.ndarray, threshold: float, degree: int, beam: int, alpha: float = 1.2
) -> np.ndarray:
    """Refine a random graph in two passes. Each pass searches, prunes, adds reverse edges and prunes again."""
    nodes = np.arange(len(vectors))
    entry_points = _find_medoids(vectors)
    graph = np.random.default_rng(0).integers(len(vectors), size=(len(vectors), degree))
    for _ in range(2):
        for batch in _split_batches(nodes):
            candidates = _greedy_search(
                vectors,
                graph,
                vectors[batch],
                np.tile(entry_points, (len(batch), 1)),
                beam,
            )
            graph[batch] = robust_prune(
                vectors,
                batch,
                np.hstack([candidates, graph[batch]]),
                threshold,
                degree,
                alpha,
            )
        sources = np.nonzero(graph != NO_NODE)[0]
        targets = graph[graph != NO_NODE]
        distance_order = np.argsort(
            -compute_pair_dot_products(vectors, sources, vectors, targets)
        )
        reverse_graph = to_neighbor_matrix(
            len(vectors), targets[distance_order], sources[distance_order], degree
        )
        for batch in _split_batches(nodes):
            graph[batch] = robust_prune(
                vectors,
                batch,
                np.hstack([graph[batch], reverse_graph[batch]]),
                threshold,
                degree,
                alpha,
            )
    return graph


def robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    threshold: float,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select candidates nearest first, pruning any ``alpha`` times closer to a selected neighbour than to the node.

    Candidates closer to the node than to every selected neighbour take priority. Those within the similarity
    threshold fill at most half of the slots, so a cluster of near-duplicates keeps edges to the rest of the graph.
    """
    rows = np.arange(len(nodes))
    candidates = np.sort(candidates, axis=1)
    is_invalid = (np.diff(candidates, axis=1, prepend=NO_NODE) == 0) | (
        candidates == nodes[:, None]
    )
    points = vectors[candidates]
    distances = np.maximum(1 - np.einsum("ncd,nd->nc", points, vectors[nodes]), 1e-6)
    pairwise_distances = np.maximum(1 - points @ points.transpose(0, 2, 1).copy(), 1e-6)
    occlusion = np.where(is_invalid, np.float32(np.inf), np.float32(0))
    neighbors = np.full((len(nodes), degree), NO_NODE)
    for slot in range(degree):
        if slot == degree // 2:
            occlusion[distances <= 1 - threshold] = np.inf
        # Cosine distance between unit vectors is half the squared Euclidean distance, so it is at most 2.
        selected = np.where(
            occlusion < alpha**2, distances + np.float32(2) * (occlusion >= 1), np.inf
        ).argmin(axis=1)
        neighbors[:, slot] = np.where(
            occlusion[rows, selected] < alpha**2, candidates[rows, selected], NO_NODE
        )
        np.maximum(
            occlusion, distances / pairwise_distances[rows, selected], out=occlusion
        )
        occlusion[rows, selected] = np.inf
    return neighbors


def range_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray | None,
    threshold: float,
    beam: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of query and node indices for the matches found with cosine similarity of at least ``threshold``.

    A greedy search from the medoids finds initial candidates. The search then expands breadth-first along edges
    in both directions until it finds no new nodes in range, so the number of results is not capped. If
    ``queries`` is None, each node is used as a query and is also added to its own initial candidates.
    """
    is_self_join = queries is None
    queries = vectors if queries is None else queries
    entry_points = _find_medoids(vectors)
    adjacency = np.zeros((len(vectors), -(-len(vectors) // 64) * 64), bool)
    sources = np.nonzero(graph != NO_NODE)[0]
    targets = graph[graph != NO_NODE]
    adjacency[sources, targets] = adjacency[targets, sources] = True
    adjacency_bits = np.packbits(adjacency, axis=1).view(np.uint64)

    for batch in _split_batches(np.arange(len(queries))):
        candidates = _greedy_search(
            vectors, graph, queries[batch], np.tile(entry_points, (len(batch), 1)), beam
        )
        is_seen, is_reached = np.zeros((2, len(batch), len(vectors)), bool)
        is_reached[
            np.nonzero(candidates != NO_NODE)[0], candidates[candidates != NO_NODE]
        ] = True
        if is_self_join:
            is_reached[np.arange(len(batch)), batch] = True
        while (is_new := is_reached & ~is_seen).any():
            is_seen |= is_new
            rows, nodes = np.nonzero(is_new)
            in_range = (
                compute_pair_dot_products(queries, batch[rows], vectors, nodes)
                >= threshold
            )
            rows, nodes = rows[in_range], nodes[in_range]
            yield batch[rows], nodes
            starts = np.flatnonzero(np.diff(rows, prepend=NO_NODE))
            for row, matches in zip(rows[starts], np.split(nodes, starts[1:])):
                neighbor_bits = np.bitwise_or.reduce(adjacency_bits[matches]).view(
                    np.uint8
                )
                is_reached[row] = np.unpackbits(neighbor_bits, count=len(vectors))


def _greedy_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    candidates: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Return the ``beam`` nearest nodes found for each query by repeatedly expanding the best unexpanded node."""
    result = np.full((len(queries), beam), NO_NODE)
    active = np.arange(len(queries))
    beam_nodes = result.copy()
    scores = np.full(result.shape, -np.inf, np.float32)
    is_open = np.zeros(result.shape, bool)
    # The extra last column is indexed by the NO_NODE sentinel.
    is_seen = np.zeros((len(queries), len(vectors) + 1), bool)
    is_seen[:, NO_NODE] = True
    while len(active):
        is_new = ~is_seen[active[:, None], candidates]
        query_indices = active[np.nonzero(is_new)[0]]
        new_nodes = candidates[is_new]
        is_seen[query_indices, new_nodes] = True
        candidate_scores = np.full(candidates.shape, -np.inf, np.float32)
        candidate_scores[is_new] = compute_pair_dot_products(
            queries, query_indices, vectors, new_nodes
        )

        scores = np.hstack([scores, candidate_scores])
        top_indices = (
            np.argsort(-scores, axis=1, kind="stable")[:, :beam]
            + np.arange(len(active))[:, None] * scores.shape[1]
        )
        scores = scores.take(top_indices)
        is_open = np.hstack([is_open, is_new]).take(top_indices)
        result[active] = beam_nodes = np.hstack(
            [beam_nodes, np.where(is_new, candidates, NO_NODE)]
        ).take(top_indices)

        is_active = is_open.any(axis=1)
        active = active[is_active]
        beam_nodes = beam_nodes[is_active]
        scores = scores[is_active]
        is_open = is_open[is_active]
        expand_indices = np.arange(len(active)), is_open.argmax(axis=1)
        is_open[expand_indices] = False
        candidates = graph[beam_nodes[expand_indices]]
    return result


def _find_medoids(vectors: np.ndarray) -> np.ndarray:
    return np.unique(
        (vectors @ fit_kmeans(vectors, _NUM_ENTRY_POINTS, 2).T).argmax(axis=0)
    )


def _split_batches(indices: np.ndarray) -> list[np.ndarray]:
    return [
        indices[start : start + _BATCH_SIZE]
        for start in range(0, len(indices), _BATCH_SIZE)
    ]
