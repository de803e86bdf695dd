"""Test embedding near-duplicate detection against a brute-force pairwise comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import make_df, reference_connected_components
from tests.support import sorted_tuples
from tieout.llm import embeddings, jobs
from tieout.llm.embeddings import GraphSettings, near_duplicate_vectors
from tieout.llm.proximity_graph import NO_NODE, build_graph, range_search, robust_prune


def make_vectors_df(spark, rows):
    return make_df(
        spark, {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}, rows
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def vectors_at_cosine(rng, vectors, cosine):
    """For each unit vector, generate a random unit vector with the given cosine similarity to it."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


@pytest.fixture(scope="module")
def points():
    """Generate pairs just above and below the threshold, exact duplicates, and a dense cluster larger than a shard."""
    rng = np.random.default_rng(0)
    base = l2_normalize(rng.normal(size=(1200, 32)))
    dense_cluster = vectors_at_cosine(rng, np.tile(base[-1], (500, 1)), 0.977)
    parts = [
        base,
        vectors_at_cosine(rng, base[:300], 0.9501),
        vectors_at_cosine(rng, base[300:400], 0.94999),
        base[:40],
        base[:20],
        dense_cluster,
    ]
    return rng.permutation(np.vstack(parts))


def test_pruning_drops_candidates_occluded_by_closer_neighbour():
    angles = np.radians([0, 30, 35, -40, 100])
    unit_vectors = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    neighbours = robust_prune(
        unit_vectors,
        np.array([0]),
        np.array([[4, 2, 0, 1, NO_NODE, 3, 1]]),
        0.95,
        degree=4,
        alpha=1.2,
    )
    assert neighbours.tolist() == [[1, 3, NO_NODE, NO_NODE]]


def test_range_search_from_medoids_has_high_recall(points):
    rng = np.random.default_rng(1)
    nodes = np.unique(points, axis=0)
    queries = vectors_at_cosine(rng, nodes[::5], 0.99)
    graph = build_graph(nodes.astype(np.float32), 0.95, degree=20, beam=20)
    retrieved = np.zeros((len(queries), len(nodes)), bool)
    for query_indices, node_indices in range_search(
        nodes.astype(np.float32), graph, queries.astype(np.float32), 0.9499, beam=20
    ):
        retrieved[query_indices, node_indices] = True
    in_range = queries @ nodes.T >= 0.95
    assert ((retrieved & in_range).sum(axis=1) / in_range.sum(axis=1)).mean() >= 0.9


@pytest.mark.parametrize(("overlap", "most_centres"), [(1, 256), (3, 8)])
def test_links_have_no_false_positives_and_high_recall(
    spark, monkeypatch, points, overlap, most_centres
):
    """With no overlap, low initial recall makes the audit widen the search. A low centroid limit forces two codebooks."""
    monkeypatch.setattr(embeddings, "_MOST_CENTRES", most_centres)
    scaled = points * np.random.default_rng(2).choice([0.5, 1.0], (len(points), 1))
    settings = GraphSettings(overlap=overlap, shard_size=400, audit_every=3)
    rows = sorted_tuples(
        near_duplicate_vectors(
            make_vectors_df(spark, enumerate(scaled.tolist())), settings=settings
        )
    )
    ids, n_links, components, recalls = map(np.array, zip(*rows))

    is_link = (points @ points.T >= 0.95) & ~np.eye(len(points), dtype=bool)
    expected_n_links = is_link.sum(axis=1)
    expected_components = np.array(
        list(
            reference_connected_components(
                range(len(points)), zip(*np.nonzero(is_link))
            ).values()
        )
    )
    assert ids.tolist() == list(range(len(points))) and n_links.sum() % 2 == 0
    assert (n_links <= expected_n_links).all() and (
        expected_components[components] == expected_components
    ).all()
    assert ((n_links == 0) == (np.bincount(components)[components] == 1)).all()
    assert (
        n_links[expected_n_links > 0] / expected_n_links[expected_n_links > 0]
    ).mean() >= 0.94 and recalls.min() >= 0.95


@pytest.mark.parametrize(("cluster", "counted"), [(0, 1), (1, 0)])
@pytest.mark.parametrize("hits", [[(0, 1)], [(1, 0)], [(0, 1), (1, 0)]])
def test_pair_found_in_either_direction_is_linked_and_counted_once(
    monkeypatch, hits, cluster, counted
):
    monkeypatch.setattr(
        embeddings, "range_search", lambda *_: [np.array([*hits, (0, 0), (0, 2)]).T]
    )
    common_fields = {
        "copies": 1,
        "shard": 0,
        "guest": 0,
        "clusters": [0, 1],
        "neighbours": [0],
    }
    nodes = enumerate([[1.0, 0.0], [1.0, 0.1], [0.0, 1.0]])
    table = pa.Table.from_pylist(
        [
            {"node": n, "first_id": 10 + n, "vector": vector, **common_fields}
            for n, vector in nodes
        ]
    )
    result = embeddings._count_links(
        table, cluster, host=0, threshold=0.95, beam=20
    ).to_pydict()
    assert (result["first_id"], result["reached_id"], result["links"]) == (
        [10, 11],
        [10, 10],
        [counted] * 2,
    )


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    valid_rows = [
        (0, [3.0, 4.0]),
        (0, [3.0, 4.0]),
        (1, [6e300, 8e300]),
        (2, [3e-300, 4.1e-300]),
        (3, [3.0, 4.0, 0.0]),
    ]
    rows = [
        *valid_rows,
        (4, [-3.0, -4.0]),
        (None, [3.0, 4.0]),
        *enumerate(invalid_vectors, 10),
    ]
    assert sorted_tuples(near_duplicate_vectors(make_vectors_df(spark, rows))) == [
        (None, 0, None, 1.0),
        *((vec_id, 3, 0, 1.0) for vec_id in (0, 0, 1, 2)),
        *((vec_id, 0, vec_id, 1.0) for vec_id in (3, 4, *range(10, 22))),
    ]


def test_threshold_is_inclusive_and_empty_input_returns_no_rows(spark):
    orthogonal_df = make_vectors_df(spark, [(1, [1.0, 0.0]), (2, [0.0, 1.0])])
    assert sorted_tuples(near_duplicate_vectors(orthogonal_df, threshold=0.0)) == [
        (1, 1, 1, None),
        (2, 1, 1, None),
    ]
    assert near_duplicate_vectors(make_vectors_df(spark, [])).isEmpty()


def test_unrelated_vectors_are_all_kept(spark, small_dir):
    assert (
        sorted_tuples(
            jobs.find_embedding_duplicates(spark, small_dir), "n_links", "kept"
        )
        == [(0, True)] * 500
    )
