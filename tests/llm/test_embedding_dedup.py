"""Test that LSH collision counting matches brute-force comparison and never links pairs below the threshold."""

import math

import numpy as np
import pytest

from lawloom.llm import linkage
from lawloom.llm.embedding_dedup import count_collisions, cluster_embeddings
from tests.llm.support import find_connected_components, table, with_conflicting_columns
from tests.support import collect_sorted_values

COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def embeddings(spark, rows):
    return table(spark, rows, "vec_id long, embedding array<double>")


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def random_vectors_at_cosine(rng, vectors, cosine):
    """For each unit vector, return a random unit vector with exactly the given cosine similarity to it."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_collision_counts_match_brute_force():
    queries, points = (
        np.random.default_rng(0).integers(0, 9, size=(2, 20, 50)).astype(float)
    )
    expected = (np.abs(queries[:, :, None] - points[:, None, :]) <= 2).sum(axis=0)
    assert (count_collisions(queries, points, half_window=2) == expected).all()


def test_splits_oversized_cell_without_dropping_or_duplicating_edges(
    spark, monkeypatch
):
    monkeypatch.setattr(linkage, "MAX_BLOCK_ROWS", 30)
    rng = np.random.default_rng(1)
    base_vectors = normalize_vectors(rng.standard_normal((200, 16)))
    dense_cluster = random_vectors_at_cosine(rng, base_vectors[[0] * 100], 0.975)
    vectors = np.vstack(
        [
            base_vectors,
            dense_cluster,
            dense_cluster[[0] * 20],
            3 * random_vectors_at_cosine(rng, base_vectors[1:30], 0.97),
        ]
    )
    edges = np.argwhere(
        np.triu(normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95, 1)
    ).tolist()
    clustered_df = cluster_embeddings(
        embeddings(spark, enumerate(vectors.tolist())), recall=1 - 1e-7, cell_rows=50
    )
    assert collect_sorted_values(clustered_df, *COLUMNS) == find_connected_components(
        range(len(vectors)), edges
    )


@pytest.mark.parametrize(("recall", "least_found"), [(0.9, 0.87), (0.999, 0.995)])
def test_recall_at_similarity_threshold(spark, recall, least_found):
    rng = np.random.default_rng(2)
    originals = normalize_vectors(rng.standard_normal((2000, 64)))
    above_threshold = random_vectors_at_cosine(rng, originals[:1000], 0.950001)
    below_threshold = random_vectors_at_cosine(rng, originals[1000:], 0.949999)
    vectors = np.vstack([originals, above_threshold, below_threshold])
    clustered_df = cluster_embeddings(
        embeddings(spark, enumerate(vectors.tolist())), recall=recall
    )
    duplicates = collect_sorted_values(
        clustered_df.filter("NOT kept"), "vec_id", "component_id"
    )
    assert all(
        component_id == vec_id - 2000 < 1000 for vec_id, component_id in duplicates
    )
    assert len(duplicates) >= 1000 * least_found


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    valid_rows = [
        (20, [1.0, 0.0]),
        (21, [1e300, 1e290]),
        (22, [1e-300, 0.0]),
        (23, [1.0, 0.0, 0.0]),
        (24, [-1.0, 0.0]),
    ]
    input_df = with_conflicting_columns(
        embeddings(
            spark, [*enumerate(invalid_vectors), *valid_rows * 2, (None, [1.0, 0.0])]
        ),
        "cells",
        "kept",
    )
    expected = find_connected_components(
        [*range(12), *range(20, 25)], [(20, 21), (20, 22), (21, 22)]
    )
    assert collect_sorted_values(cluster_embeddings(input_df), *COLUMNS) == expected


def test_handles_empty_input(spark):
    assert (
        collect_sorted_values(cluster_embeddings(embeddings(spark, [])), *COLUMNS) == []
    )
