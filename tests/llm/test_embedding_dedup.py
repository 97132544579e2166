import math

import numpy as np
import pytest
from corpus_rows import reference_connected_components, with_conflicting_columns

from fairday.llm import queries
from fairday.llm.embedding_dedup import (
    EmbeddingDedupSettings,
    measure_recall,
    find_near_duplicate_vectors,
)
from fairday.llm.multi_index import MultiIndex, find_dense_centres, normalize_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def rotate_vectors(
    vectors: np.ndarray, cosines: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal


def make_embedding_rows(vectors: np.ndarray, labels: np.ndarray) -> list[dict]:
    return [
        {"vec_id": i, "embedding": list(vector), "label": labels[i]}
        for i, vector in enumerate(vectors)
    ]


def exact_duplicate_matrix(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    unit_vectors = normalize_rows(vectors)
    return (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )


def test_traversal_visits_each_cell_once_in_distance_order():
    rng = np.random.default_rng(0)
    vectors = normalize_rows(rng.normal(size=(200, 9)))
    index = MultiIndex.fit(vectors, 5, rng)
    centroids = np.array(
        [[*row, *column] for row in index.rows for column in index.columns]
    )
    cells_by_distance = (
        ((vectors[:, None] - centroids) ** 2).sum(axis=2).argsort(axis=1)
    )
    assert np.array_equal(
        np.stack(list(index.traverse(vectors)), axis=1), cells_by_distance
    )


def test_recall_against_brute_force_near_similarity_threshold(spark, make, tmp_path):
    rng = np.random.default_rng(1)
    originals = normalize_rows(rng.normal(size=(2500, 64)))
    vectors = np.vstack(
        [originals, 3 * rotate_vectors(originals, rng.uniform(0.925, 0.94, 2500), rng)]
    )
    labels = np.tile(rng.integers(2, size=2500), 2)
    labels[:100] = 7
    embeddings = make(EMBEDDING_SCHEMA, make_embedding_rows(vectors, labels))
    embeddings.write.parquet(f"{tmp_path}/embeddings.parquet")
    result = queries.embedding_groups(spark, str(tmp_path))
    actual = np.array([row.n_links for row in sorted(result.collect())])
    expected = exact_duplicate_matrix(vectors, labels).sum(axis=1)
    assert (actual <= expected).all()
    assert actual.sum() >= 0.97 * expected.sum() > 3000
    assert (
        measure_recall(embeddings, result, probes=len(vectors))
        == actual.sum() / expected.sum()
    )


def test_finds_all_pairs_with_dense_clusters_tiling_and_exact_duplicates(make):
    rng = np.random.default_rng(2)
    centre = np.tile(normalize_rows(rng.normal(size=(1, 16))), (400, 1))
    cluster = rotate_vectors(
        centre,
        np.concatenate([rng.uniform(0.99, 1, 300), rng.uniform(0.8, 0.99, 100)]),
        rng,
    )
    vectors = np.vstack([cluster, cluster[290:320], rng.normal(size=(300, 16))])
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    assert (
        len(
            find_dense_centres(
                normalize_rows(vectors),
                math.cos(math.acos(0.93) / 2),
                40 / len(vectors),
            )
        )
        == 1
    )

    settings = EmbeddingDedupSettings(target_recall=1.0, cell_size=4, tile_size=40)
    rows = sorted(
        find_near_duplicate_vectors(
            make(EMBEDDING_SCHEMA, make_embedding_rows(vectors, labels)), settings
        ).collect()
    )
    adjacency = exact_duplicate_matrix(vectors, labels)
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert [tuple(row) for row in rows] == [
        (i, adjacency[i].sum(), components[i], components[i] == i)
        for i in range(len(vectors))
    ]


def test_handles_edge_case_rows(make):
    cases = [
        (1, [1.0, 0.0], 1, (4, 1, True)),
        (1, [1.0, 0.0], 1, (4, 1, True)),
        (2, [1e200, 1e198], 1, (4, 1, False)),
        (3, [1e-200, -0.0], 1, (4, 1, False)),
        (4, [1.0, 0.0], 2, (0, 4, True)),
        (5, [1.0, 0.0], None, (0, 5, True)),
        (6, [1.0, 0.0], None, (0, 6, True)),
        (7, [1.0, 0.0, 0.0], 1, (0, 7, True)),
        (8, [2.0], 1, (1, 8, True)),
        (9, [5.0], 1, (1, 8, False)),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    cases += [
        (10 + i, vector, 1, (0, 10 + i, True))
        for i, vector in enumerate(invalid_vectors)
    ]
    cases.append((None, [1.0, 0.1], 1, (4, 1, False)))
    df = make(
        EMBEDDING_SCHEMA,
        [dict(zip(["vec_id", "embedding", "label"], case)) for case in cases],
    )
    rows = sorted(
        find_near_duplicate_vectors(with_conflicting_columns(df)).collect(),
        key=lambda row: row.vec_id or 99,
    )
    assert [tuple(row) for row in rows] == [(case[0], *case[3]) for case in cases]


@pytest.mark.parametrize("rows", [[], [{"vec_id": 1}]])
def test_handles_input_without_valid_vectors(make, rows):
    assert find_near_duplicate_vectors(make(EMBEDDING_SCHEMA, rows)).collect() == [
        (1, 0, 1, True)
    ] * len(rows)
