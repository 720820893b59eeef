import math

import numpy as np
import pytest

from frostdock.llm.embeddings import CosineSearch, link_embeddings
from frostdock.llm.multi_index import MultiIndex, normalize_rows
from tests.llm.corpus import connected_components, with_clashing_columns


def run_embedding_linking(spark, rows, config=CosineSearch()):
    embeddings_df = spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>"
    )
    results = link_embeddings(with_clashing_columns(embeddings_df), config).collect()
    return {row.vec_id: (row.n_links, row.component_id) for row in results}


def brute_force_links(vectors):
    is_similar = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95
    component_ids = connected_components(
        range(len(vectors)), np.argwhere(np.triu(is_similar, 1)).tolist()
    )
    return {
        vec_id: (is_similar[vec_id].sum() - 1, component_ids[vec_id])
        for vec_id in component_ids
    }


def rotate_vectors(vectors, cosine, rng):
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_traversal_probes_all_cells_in_distance_order():
    rng = np.random.default_rng(1)
    vectors = normalize_rows(rng.standard_normal((200, 7)))
    index = MultiIndex.fit(vectors, 6, rng)
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    cells, _ = index.cells_within(vectors, math.inf)
    assert (cells.reshape(200, 36) == distances.argsort(axis=1)).all()


@pytest.mark.parametrize("margin", [0.0, 0.2])
def test_probes_exactly_the_cells_within_margin(margin):
    rng = np.random.default_rng(4)
    vectors = normalize_rows(rng.standard_normal((2500, 8)))
    index = MultiIndex.fit(vectors, 5, rng)
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    cells, offsets = index.cells_within(vectors, margin)
    for vector, probed_cells in zip(
        vectors, np.split(cells, offsets[1:-1]), strict=True
    ):
        squared_distances = ((vector - centroids) ** 2).sum(axis=1)
        num_within_margin = np.count_nonzero(
            squared_distances <= squared_distances.min() + margin
        )
        assert (
            probed_cells.tolist()
            == squared_distances.argsort()[:num_within_margin].tolist()
        )


def test_constant_subvector_adds_no_extra_probes():
    rng = np.random.default_rng(5)
    vectors = np.hstack(
        [normalize_rows(rng.standard_normal((300, 4))), np.zeros((300, 4))]
    )
    cells, _ = MultiIndex.fit(vectors, 6, rng).cells_within(vectors, 0.0)
    assert len(cells) == len(vectors)


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(2)
    base = normalize_rows(rng.standard_normal((2000, 64)))
    vectors = np.vstack(
        [
            base,
            rotate_vectors(base[:1000], 0.951, rng),
            rotate_vectors(base[1000:], 0.949, rng),
        ]
    )
    actual = run_embedding_linking(
        spark, list(enumerate(vectors.tolist())), CosineSearch(cell_size=16)
    )
    expected = brute_force_links(vectors)
    assert all(actual[vec_id][0] <= expected[vec_id][0] for vec_id in expected)
    assert sum(num_links for num_links, _ in actual.values()) >= 0.95 * 2000


@pytest.mark.parametrize("block_size", [1024, 40])
def test_dense_cluster_links_are_counted_once_for_any_block_size(spark, block_size):
    rng = np.random.default_rng(3)
    base = normalize_rows(rng.standard_normal((200, 16)))
    dense_cluster = rotate_vectors(np.repeat(base[:1], 150, axis=0), 0.97, rng)
    vectors = np.vstack(
        [base, dense_cluster, dense_cluster[:20], dense_cluster[:5], 3 * base[:9]]
    )
    config = CosineSearch(target_recall=1.0, cell_size=100, block_size=block_size)
    assert run_embedding_linking(
        spark, list(enumerate(vectors.tolist())), config
    ) == brute_force_links(vectors)


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = list(enumerate(invalid_vectors + invalid_vectors))
    rows += [
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
        (23, [1.0, 1.0, 0.0]),
    ]
    rows += [
        (20, [1.0, 1.0]),
        (20, [-5.0, 0.0]),
        (None, [1.0, 1.0]),
        (24, [2.0]),
        (25, [3.0]),
    ]
    assert run_embedding_linking(spark, rows) == {
        **{vec_id: (0, vec_id) for vec_id in [*range(12), 23]},
        **dict.fromkeys([20, 21, 22], (2, 20)),
        **dict.fromkeys([24, 25], (1, 24)),
        None: (0, None),
    }


def test_handles_empty_input(spark):
    assert run_embedding_linking(spark, []) == {}
