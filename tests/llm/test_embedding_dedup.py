"""Tests for the subspace similarity join against a brute-force all-pairs comparison."""

from math import inf, nan

import numpy as np
import pytest

from catalogwatch.llm import queries
from catalogwatch.llm.embedding_dedup import group_similar_embeddings
from catalogwatch.llm.subspaces import Subspaces, l2_normalize
from tests.llm.corpora import to_multiset, create_df, connected_component_labels

SCHEMA = "vec_id long, embedding array<double>"


def make_vectors(dims: int) -> np.ndarray:
    """Generate random vectors, loose clusters with many pairs near the threshold, and near and exact duplicates."""
    rng = np.random.default_rng(dims)
    centroids = rng.standard_normal((40, dims))
    loose_clusters = centroids[rng.integers(40, size=300)] + 0.22 * rng.standard_normal(
        (300, dims)
    )
    near_duplicates = centroids[0] + 0.01 * rng.standard_normal((200, dims))
    vectors = np.vstack(
        [rng.standard_normal((100, dims)), loose_clusters, near_duplicates]
    ) * rng.uniform(0.1, 10, (600, 1))
    return rng.permutation(np.vstack([vectors, vectors[::20], vectors[::40]]))


@pytest.mark.parametrize(
    ("dims", "cell_rows"), [(64, 16384), (64, 20), (5, 8), (200, 200)]
)
def test_link_counts_and_components_match_brute_force(spark, dims, cell_rows):
    vectors = make_vectors(dims)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_similar = unit_vectors @ unit_vectors.T >= 0.95
    labels = connected_component_labels(len(vectors), lambda i, j: is_similar[i, j])
    expected = [
        (vec_id, is_similar[vec_id].sum() - 1, label, vec_id == label)
        for vec_id, label in enumerate(labels)
    ]
    actual_df = group_similar_embeddings(
        create_df(spark, list(enumerate(vectors.tolist())), SCHEMA), cell_rows=cell_rows
    )
    assert to_multiset(actual_df) == to_multiset(expected)


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, None],
        [nan, 1.0],
        [inf, 1.0],
        [inf, 1.0],
    ]
    valid_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, -0.0]),
        (None, [1e-320, 0.0]),
        (22, [1.0, 0.0, 0.0]),
    ]
    assert to_multiset(
        group_similar_embeddings(
            create_df(spark, [*enumerate(invalid_vectors), *valid_rows], SCHEMA)
        )
    ) == to_multiset(
        [(vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid_vectors)), 22)]
        + [
            (20, 3, 20, True),
            (20, 3, 20, True),
            (21, 3, 20, False),
            (None, 3, 20, False),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert group_similar_embeddings(create_df(spark, [], SCHEMA)).collect() == []


def test_fine_grid_finds_each_similar_pair_exactly_once():
    space = Subspaces(8, 4, 0.95)
    vectors = make_vectors(8)
    points = space.on_grid(vectors)
    pair_counts = np.zeros((len(vectors),) * 2, int)
    for block in range(2):
        members, cells, is_primary = space.cells(points, block, bits=10)
        for cell in np.unique(cells[is_primary]):
            primaries = members[(cells == cell) & is_primary]
            replicas = members[(cells == cell) & ~is_primary]
            for others in (None, replicas):
                for rows, columns, is_similar in space.links(
                    points, vectors, block, primaries, others
                ):
                    pair_counts[np.ix_(rows, columns)] += is_similar
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert np.array_equal(
        pair_counts + pair_counts.T + np.eye(len(vectors)),
        unit_vectors @ unit_vectors.T >= 0.95,
    )


def count_candidate_pairs(vectors: np.ndarray) -> np.ndarray:
    """Count, for each pair of vectors, the blocks that emit it as a candidate."""
    space = Subspaces(vectors.shape[1], 8, 0.95)
    points = space.on_grid(vectors)
    pair_counts = np.zeros((len(vectors),) * 2, int)
    for block in range(len(space.blocks)):
        for rows, columns, is_candidate in space.candidates(
            points, block, np.arange(len(vectors))
        ):
            pair_counts[np.ix_(rows, columns)] += is_candidate
    return pair_counts + pair_counts.T


@pytest.mark.parametrize("dims", [2, 64, 768])
def test_rounding_and_clipping_preserve_pairs_at_threshold(dims):
    rng = np.random.default_rng(dims)
    space = Subspaces(dims, 8, 0.95)
    rotated_axes = space.on_grid(np.eye(dims)).T[:50].astype(float)
    base_vectors = l2_normalize(
        np.vstack([rng.standard_normal((200, dims)), rotated_axes])
    )
    orthogonal = rng.standard_normal(base_vectors.shape)
    orthogonal = l2_normalize(
        orthogonal
        - (orthogonal * base_vectors).sum(axis=1, keepdims=True) * base_vectors
    )
    pair_counts = count_candidate_pairs(
        np.vstack(
            [base_vectors, 0.95 * base_vectors + np.sqrt(1 - 0.95**2) * orthogonal]
        )
    )
    assert (np.diagonal(pair_counts, len(base_vectors)) == 1).all()


@pytest.mark.parametrize("dims", [65, 768])
def test_section_prefilter_preserves_all_links_of_each_block(dims):
    space = Subspaces(dims, 16, 0.95)
    vectors = make_vectors(dims)[:300]
    points = space.on_grid(vectors)
    pair_counts = np.zeros((len(vectors),) * 2, int)
    for block, axes in enumerate(space.sections):
        (section, local_block), is_candidate = space.section_of(block), np.zeros(
            len(vectors), bool
        )
        for rows, columns, _ in section.candidates(
            points[:, axes], local_block, np.arange(len(vectors))
        ):
            is_candidate[rows] = is_candidate[columns] = True
        for rows, columns, is_similar in space.links(
            points, vectors, block, np.flatnonzero(is_candidate)
        ):
            pair_counts[np.ix_(rows, columns)] += is_similar
    assert max(map(len, space.sections)) <= 64
    unit_vectors = l2_normalize(vectors)
    assert np.array_equal(
        pair_counts + pair_counts.T + np.eye(len(vectors)),
        unit_vectors @ unit_vectors.T >= 0.95,
    )


@pytest.mark.parametrize("bits", [2, 13])
def test_selected_block_width_minimizes_replication(bits):
    vectors = np.random.default_rng(1).standard_normal((500, 64))

    def count_copies(space: Subspaces) -> int:
        return sum(
            len(space.cells(space.on_grid(vectors), block, bits)[0])
            for block in range(len(space.blocks))
        )

    best_space = Subspaces.with_fewest_copies(64, 0.95, bits)
    assert count_copies(best_space) == min(
        count_copies(Subspaces(64, width, 0.95)) for width in (4, 8, 16)
    )
    assert count_copies(best_space) / len(vectors) == pytest.approx(
        best_space.copies(bits), rel=0.15
    )


def test_unrelated_vectors_produce_no_candidate_pairs():
    assert not count_candidate_pairs(
        np.random.default_rng(0).standard_normal((2000, 64))
    ).any()


def test_null_elements_are_not_ignored_when_matching_duplicates(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, None, 2.0]), (3, [1.0, 2.0])]
    expected = [(1, 1, 1, True), (2, 0, 2, True), (3, 1, 1, False)]
    assert to_multiset(
        group_similar_embeddings(create_df(spark, rows, SCHEMA))
    ) == to_multiset(expected)


def test_near_dedup_query_on_parquet_table(spark, tmp_path):
    vectors = make_vectors(16)[:150]
    create_df(spark, list(enumerate(vectors.tolist())), SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    is_similar = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    labels = connected_component_labels(len(vectors), lambda i, j: is_similar[i, j])
    actual_df = queries.embedding_near_dedup(spark, str(tmp_path)).select(
        "vec_id", "n_links", "component_id", "kept"
    )
    assert to_multiset(actual_df) == to_multiset(
        (vec_id, is_similar[vec_id].sum() - 1, label, vec_id == label)
        for vec_id, label in enumerate(labels)
    )
