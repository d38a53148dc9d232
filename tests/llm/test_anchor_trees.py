"""Tests for partitioning anchors into spanning trees."""

from collections import Counter

import numpy as np

from catalogwatch.llm.hard_negatives import assign_anchor_trees
from tests.support import spark_settings


def planted_rows(spark, vectors: np.ndarray, tree_rows: int) -> list:
    anchors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "vec_id long, vector array<int>"
    )
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "23"}):
        rows = assign_anchor_trees(anchors_df, len(vectors), tree_rows).collect()
    assert sorted(row.vec_id for row in rows) == list(range(len(vectors)))
    assert all(row.vector == vectors[row.vec_id].tolist() for row in rows)
    assert max(Counter(row.tree for row in rows).values()) <= tree_rows
    return rows


def test_most_edges_are_intra_cluster_when_cluster_count_exceeds_tree_size(spark):
    rng = np.random.default_rng(0)
    cluster_ids = rng.integers(200, size=2000)
    vectors = rng.integers(-200, 200, (200, 32))[cluster_ids] + rng.integers(
        -3, 4, (2000, 32)
    )
    rows = planted_rows(spark, vectors, tree_rows=40)
    cluster_by_node = {(row.tree, row.place): cluster_ids[row.vec_id] for row in rows}
    # Baseline: in a tree of 40 random anchors, only about 10% would have a parent in the same cluster.
    assert (
        np.mean(
            [
                cluster_by_node[row.tree, row.parent] == cluster_ids[row.vec_id]
                for row in rows
                if row.place
            ]
        )
        > 0.8
    )


def test_duplicate_anchors_are_split_into_bounded_trees(spark):
    rows = planted_rows(spark, np.ones((500, 4), int), tree_rows=16)
    assert all(row.parent < row.place or row.vec_id == row.tree for row in rows)
