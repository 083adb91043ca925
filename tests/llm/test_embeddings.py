import math

import numpy as np
import pytest

from tests.llm.corpora import find_connected_components, with_conflicting_columns
from tests.support import bag, create_df
from wardlens.llm.embeddings import embedding_components


def table(spark, rows, element_type: str = "float"):
    return create_df(
        spark, rows, f"vec_id long, embedding array<{element_type}>"
    ).repartition(3)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_components(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = normalize_vectors(vectors.astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    components = find_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, int(adjacency[i].sum()), min(components[i]), i == min(components[i]))
        for i in range(len(unit_vectors))
    ]


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    """Generate isolated vectors, pairs just above and below the similarity threshold, and a dense cluster.

    The cluster holds about a third of the rows and is surrounded by additional, less similar vectors.
    """
    rng = np.random.default_rng(1)
    base_vectors = normalize_vectors(rng.normal(size=(2000, 48)))
    cluster = [
        make_vectors_at_cosine(rng, np.tile(base_vectors[-1], (size, 1)), cosine)
        for size, cosine in ((1800, 0.99), (500, 0.92))
    ]
    pairs = [
        make_vectors_at_cosine(rng, base_vectors[:600], 0.901),
        make_vectors_at_cosine(rng, base_vectors[600:900], 0.899),
        base_vectors[900:950],
    ]
    scaled = np.vstack([base_vectors, *cluster, *pairs]) * 3
    return rng.permutation(scaled).astype(np.float32)


def test_recall_against_brute_force(spark, vectors):
    actual = sorted(
        embedding_components(
            table(spark, enumerate(vectors.tolist())), sample_size=3000
        ).collect()
    )
    degrees, expected_degrees = (
        np.array([row[1] for row in rows])
        for rows in (actual, brute_force_components(vectors))
    )
    assert (degrees <= expected_degrees).all()
    assert degrees.sum() / expected_degrees.sum() >= 0.99
    assert degrees[expected_degrees == 1].mean() >= 0.97


def test_full_recall_matches_brute_force(spark, vectors):
    result_df = embedding_components(
        table(spark, enumerate(vectors.tolist())), recall=1
    )
    assert sorted(result_df.collect()) == brute_force_components(vectors)


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    rows += [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e299]),
        (22, [1e-300, -0.0]),
        (None, [2.0, 0.0]),
    ]
    rows += [
        (30, [1.0, 0.0, 0.0]),
        (31, [-1.0, 0.0]),
        (None, [0.0, 1.0]),
        (40, [5.0]),
        (41, [7.0]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 30, 31)]
    expected += [
        (20, 4, 20, True),
        (20, 4, 20, True),
        (21, 4, 20, False),
        (22, 4, 20, False),
        (None, 4, 20, False),
    ]
    expected += [(None, 0, None, False), (40, 1, 40, True), (41, 1, 40, False)]
    assert bag(
        embedding_components(with_conflicting_columns(table(spark, rows, "double")))
    ) == bag(expected)


def test_handles_empty_input(spark):
    assert embedding_components(table(spark, [])).collect() == []
