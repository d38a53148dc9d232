"""Score many anchors against a block of candidates, pruning along a spanning tree of the anchors.

By the Cauchy-Schwarz inequality, a candidate's scores for two anchors differ by at most its norm times the distance
between them. Its score for a parent therefore bounds its score for each child, and only candidates whose bounds
overlap the child's target score window are rescored. The rest propagate their widened bounds to the next level.
"""

from collections.abc import Iterator

import numpy as np

# Bounds are widened by this fraction of the maximum possible score, which far exceeds the total rounding error.
_TOLERANCE = 1e-9


def pad_and_cast_for_matmul(*matrices: np.ndarray) -> list[np.ndarray]:
    """Zero-pad integer matrices to one width and cast to the fastest dtype that keeps all inner products exact."""
    width = max(matrix.shape[1] for matrix in matrices)
    padded = [
        np.pad(matrix, [(0, 0), (0, width - matrix.shape[1])]) for matrix in matrices
    ]
    max_squared_norm = max(
        np.square(matrix, dtype=float).sum(axis=1).max(initial=0) for matrix in padded
    )
    dtype = (
        np.float32
        if max_squared_norm < 2**24
        else np.float64 if max_squared_norm < 2**52 else np.int64
    )
    return [matrix.astype(dtype) for matrix in padded]


def minimum_spanning_tree(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run Prim's algorithm and return the row indices in insertion order and each parent's position in that order.

    The first row is the root and is its own parent.
    """
    points = anchors.astype(float)
    squared_norms = np.square(points).sum(axis=1)
    gram = points @ points.T
    distances = np.full(len(points), np.inf)
    nearest = np.zeros(len(points), np.int32)
    unvisited = np.ones(len(points), bool)
    order = np.zeros(len(points), np.int64)
    for position in range(len(points)):
        order[position] = row = np.where(unvisited, distances, np.inf).argmin()
        unvisited[row] = False
        row_distances = squared_norms + squared_norms[row] - 2 * gram[row]
        is_closer = unvisited & (row_distances < distances)
        distances[is_closer], nearest[is_closer] = row_distances[is_closer], position
    return order, nearest[order]


def scores_near_windows(
    anchors: np.ndarray,
    parents: np.ndarray,
    windows: np.ndarray,
    candidates: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each anchor's index, the row indices of all candidates that may score within its window, and their scores.

    ``anchors`` must be in :func:`minimum_spanning_tree` order. ``windows`` holds each anchor's min and max score.
    """
    candidate_norms = _row_norms(candidates)
    anchor_norms = _row_norms(anchors)
    edge_lengths = _row_norms(anchors - anchors[parents]) + _TOLERANCE * (
        anchor_norms + anchor_norms[parents]
    )
    children = _children_by_size(parents)
    root_bound = (1 + _TOLERANCE) * anchor_norms[0] * candidate_norms
    stack = [(0, -root_bound, root_bound)]
    while stack:
        anchor, lower, upper = stack.pop()
        max_delta = edge_lengths[anchor] * candidate_norms
        lower, upper = lower - max_delta, upper + max_delta
        rows = np.flatnonzero(
            (upper >= windows[anchor, 0]) & (lower <= windows[anchor, 1])
        )
        scores = (
            candidates
            if len(rows) == len(candidates)
            else candidates.take(rows, axis=0)
        ) @ anchors[anchor]
        lower[rows] = upper[rows] = scores
        yield anchor, rows, scores.astype(np.int64)
        stack += ((child, lower, upper) for child in children[anchor])


def _row_norms(rows: np.ndarray) -> np.ndarray:
    return np.linalg.norm(rows.astype(float), axis=1)


def _children_by_size(parents: np.ndarray) -> list[list[int]]:
    """Return each node's children, largest subtree first.

    The largest subtree is visited last, so only O(log n) ancestors keep their bounds in memory.
    """
    sizes = np.ones(len(parents), np.int64)
    children = [[] for _ in parents]
    for child in range(len(parents) - 1, 0, -1):
        sizes[parents[child]] += sizes[child]
    for child in np.argsort(-sizes, kind="stable")[1:].tolist():
        children[parents[child]].append(child)
    return children
