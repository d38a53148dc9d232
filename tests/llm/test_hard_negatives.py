"""Tests for hard negative mining against a brute-force reference that scores and sorts all pairs."""

from math import floor, inf, nan

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from catalogwatch.llm import hard_negatives
from catalogwatch.llm.anchor_trees import (
    pad_and_cast_for_matmul,
    scores_near_windows,
    minimum_spanning_tree,
)
from catalogwatch.llm.hard_negatives import mine_hard_negatives
from tests.llm.corpora import to_multiset, create_df

SCHEMA = "vec_id long, embedding array<double>, kind int"


def collect_hard_negatives(spark, rows: list[tuple], **options):
    embeddings_df = create_df(spark, rows, SCHEMA).withColumn("label", F.col("kind"))
    return to_multiset(
        mine_hard_negatives(embeddings_df, F.col("vec_id") % 5 == 0, **options)
    )


def reference_triples(rows: list[tuple]) -> list[tuple]:
    quantized = {
        vec_id: ([floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
    }
    triples = []
    for anchor_id in (vec_id for vec_id in quantized if vec_id % 5 == 0):
        vector, label = quantized[anchor_id]
        scores = {
            vec_id: sum(x * y for x, y in zip(vector, quantized[vec_id][0]))
            for vec_id in quantized
            if vec_id != anchor_id
        }
        ranked_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))
        for pos_id in [
            vec_id for vec_id in ranked_ids if quantized[vec_id][1] == label
        ][:5]:
            pos_score, neg_ids = scores[pos_id], (
                vec_id for vec_id in ranked_ids if quantized[vec_id][1] != label
            )
            hard_neg_ids = [
                neg_id
                for neg_id in neg_ids
                if 50 * pos_score <= 100 * scores[neg_id] <= 95 * pos_score
            ]
            triples += [
                (anchor_id, pos_id, rank, neg_id, pos_score, scores[neg_id])
                for rank, neg_id in enumerate(hard_neg_ids[:3], 1)
            ]
    return triples


def make_clustered_vectors(n_rows: int, noise: float) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.standard_normal((12, 16))[
        rng.integers(12, size=n_rows)
    ] + noise * rng.standard_normal((n_rows, 16))


@pytest.mark.parametrize("options", [{}, {"block_rows": 40, "tree_rows": 15}])
def test_triples_match_reference_with_clusters_and_duplicates(spark, options):
    vectors = make_clustered_vectors(300, 0.3)
    vectors = np.vstack([vectors, vectors[:50], np.tile(vectors[0], (150, 1))])
    rows = [
        (i - 20, vector, max(i % 7 - 3, 0)) for i, vector in enumerate(vectors.tolist())
    ]
    expected = reference_triples(rows)
    assert len(expected) > 1000 and collect_hard_negatives(
        spark, rows, **options
    ) == to_multiset(expected)


def test_handles_invalid_rows_and_score_window_boundaries(spark):
    quantized_rows = [
        (0, 1, 0),
        (1, 100, 0),
        (2, 96, 1),
        (3, 95, 1),
        (4, 50, 1),
        (6, 49, 1),
        (7, -100, 0),
        (8, 0, 0),
        (9, 0, 2),
    ]
    valid_rows = [
        (vec_id, [value / 256], label) for vec_id, value, label in quantized_rows
    ]
    valid_rows += [(10, [], 2), (11, [0.25, 9.0], 1), (15, [1.0], 7)]
    valid_rows += [
        (20, [0.0, 8e6 + 0.3], 5),
        (21, [0.0, 8e6 + 0.7], 5),
        (22, [0.0, 7e6 + 0.1], 6),
    ]
    invalid_vectors = [None, [0.3, None], [nan], [inf], [-inf], [1e300], [9e6]]
    invalid_rows = [
        (100 + 5 * i, vector, i % 2) for i, vector in enumerate(invalid_vectors)
    ]
    invalid_rows += [(None, [0.3], 1), (200, [0.3], None), (3, [0.3], 2)]
    actual = collect_hard_negatives(spark, valid_rows + valid_rows[:4] + invalid_rows)
    assert actual == to_multiset(reference_triples(valid_rows))
    assert sorted(triple[3] for triple in actual if triple[:2] == (0, 1)) == [3, 4, 11]


def test_empty_input_returns_no_triples(spark):
    assert not collect_hard_negatives(spark, [])


def test_bounds_prune_most_candidates_for_close_anchors_without_false_negatives():
    candidates = np.floor(256 * make_clustered_vectors(2000, 0.03))
    order, parents = minimum_spanning_tree(candidates[::5])
    anchors = candidates[::5][order]
    exact_scores = anchors @ candidates.T
    windows = np.outer(exact_scores.max(axis=1), [0.5, 0.95])
    n_scored = {}
    for anchor, rows, scores in scores_near_windows(
        anchors, parents, windows, candidates
    ):
        expected_rows = np.flatnonzero(
            (exact_scores[anchor] >= windows[anchor, 0])
            & (exact_scores[anchor] <= windows[anchor, 1])
        )
        assert (
            set(expected_rows) <= set(rows)
            and (scores == exact_scores[anchor, rows]).all()
        )
        n_scored[anchor] = len(rows)
    assert (
        len(n_scored) == len(anchors)
        and sum(n_scored.values()) < 0.25 * exact_scores.size
    )


def test_narrowing_full_windows_enables_pruning_when_all_vectors_are_similar(
    monkeypatch,
):
    vectors = 1.5 + make_clustered_vectors(4000, 0.01)
    vectors = np.floor(
        1024 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    ).astype(np.int32)
    candidates = pa.table(
        {
            "vec_id": np.arange(4000),
            "label": np.arange(4000) % 2,
            "vector": list(vectors),
        }
    )
    order, parents = minimum_spanning_tree(vectors[:400])
    positives = [[[row, int(vectors[row] @ vectors[row])]] for row in order.tolist()]
    tree_columns = {
        "positives": positives,
        "tree": [0] * 400,
        "place": range(400),
        "parent": parents,
    }
    n_scored = []

    def scoring_spy(*args):
        for anchor, rows, scores in scores_near_windows(*args):
            n_scored.append(len(rows))
            yield anchor, rows, scores

    monkeypatch.setattr(hard_negatives, "scores_near_windows", scoring_spy)
    anchors = pa.table(candidates.take(order).to_pydict() | tree_columns)
    assert (
        len(
            hard_negatives._find_best_negatives(
                anchors, candidates, hard_negatives.MiningRule()
            )
        )
        == 3 * 400
    )
    similarities = vectors[:400] @ vectors.T / 1024**2
    assert ((similarities >= 0.5) & (similarities <= 0.95)).mean() > 0.75 and sum(
        n_scored
    ) < 0.35 * similarities.size


@pytest.mark.parametrize("size", [2895, 2897, 4097, 2**26 + 1])
def test_inner_products_are_exact_near_dtype_precision_limits(size):
    left, right = pad_and_cast_for_matmul(
        np.array([[size, size - 1]]), np.array([[size, size + 1, 0]])
    )
    assert int((right @ left[0])[0]) == 2 * size**2 - 1


def test_minimum_spanning_tree_connects_adjacent_collinear_points():
    points = np.array([[4], [0], [9], [5], [1], [5]])
    order, parents = minimum_spanning_tree(points)
    assert (
        np.abs(points[order] - points[order][parents]).sum() == 9
        and (parents[1:] < np.arange(1, 6)).all()
    )
