"""Hard negative mining: find rows with a different label that score slightly lower than a positive.

Anchors and candidates are hash-partitioned into blocks of bounded size, and each pair of blocks is processed as one
tile, so a frequent label or a group of duplicates is never collected in one task. The first pass finds each anchor's
positives. The second traverses spanning trees of the anchors (:mod:`catalogwatch.llm.anchor_trees`) to find the
negatives. The window of accepted scores narrows as negatives are found, so the bounds prune more candidates. Each tile
returns only its top-k rows per anchor. The search is exact.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from catalogwatch.llm.anchor_trees import (
    pad_and_cast_for_matmul,
    scores_near_windows,
    minimum_spanning_tree,
)
from catalogwatch.llm.arrays import unpacked
from catalogwatch.sources.workspace import (
    materialize,
    materialize_with_metrics,
    choose_task_count,
)

BLOCK_ROWS = 16_384
TREE_ROWS = 1024

_TREES_PER_TASK = 256
_DIRECTION_BITS = 32
# Sized so that a strip of candidates stays in the CPU cache during a tree traversal.
_STRIP_ROWS = 4096
_FIRST_STRIP_FRACTION = 1 / 32
_POSITIVES_SCHEMA = pa.schema(
    dict.fromkeys(["anchor_id", "positive_id", "positive_score"], pa.int64())
)
_TRIPLES_SCHEMA = pa.schema(
    dict.fromkeys(
        [*_POSITIVES_SCHEMA.names, "negative_id", "negative_score"], pa.int64()
    )
)


@dataclass(frozen=True)
class MiningRule:
    """Mining parameters. A negative must score ``least_percent`` to ``most_percent`` of its positive, inclusive.

    Each component ``x`` is quantized to ``floor(scale * x)``, so scores are integers and identical on every machine.
    """

    n_positives: int = 5
    n_negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95
    scale: int = 256

    def window(self, positive_score: int) -> tuple[int, int]:
        return (
            -(-self.least_percent * positive_score // 100),
            self.most_percent * positive_score // 100,
        )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    rule: MiningRule = MiningRule(),
    block_rows: int = BLOCK_ROWS,
    tree_rows: int = TREE_ROWS,
) -> DataFrame:
    """Mine training triples for rows matching ``is_anchor``, from ``vec_id``, ``embedding`` and an integer ``label``.

    Rows are ranked by inner product with the anchor, with ties broken by the smaller id. The positives are the top
    other rows with the anchor's label. Each positive's negatives are the top rows with a different label within the
    rule's score window. Returns ``anchor_id``, ``positive_id``, a 1-based ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    A row is dropped if its id, label, vector or any component is null, a component is not finite, or its scaled norm
    is 2**31 or more, since scores could then overflow a long. Rows are deduplicated by id, keeping the smallest label
    and vector. Shorter vectors are zero-padded. Anchors without a positive, positives without a negative and empty
    input produce no rows. ``block_rows`` and ``tree_rows`` limit the task size and do not affect the result.
    """
    vectors, counts = materialize_with_metrics(
        _quantize_embeddings(embeddings, is_anchor, rule.scale),
        "vectors",
        rows="count(*)",
        anchors="count_if(is_anchor)",
    )
    grid = _BlockGrid(
        vectors.drop("is_anchor"), counts["rows"], counts["anchors"], block_rows
    )
    anchors = vectors.where("is_anchor").drop("is_anchor")

    matches = grid.search(
        anchors,
        F.xxhash64("vec_id"),
        lambda *tile: _find_best_positives(*tile, rule),
        _POSITIVES_SCHEMA,
    )
    positives = _top_k_per_group(
        matches, ["anchor_id"], "positive", rule.n_positives
    ).groupBy(F.col("anchor_id").alias("vec_id"))
    positives = positives.agg(
        F.collect_list(F.array("positive_id", "positive_score")).alias("positives")
    )
    trees = materialize(
        assign_anchor_trees(
            anchors.join(positives, "vec_id"), counts["anchors"], tree_rows
        ),
        "anchor-trees",
    )

    matches = grid.search(
        trees,
        F.xxhash64("tree"),
        lambda *tile: _find_best_negatives(*tile, rule),
        _TRIPLES_SCHEMA,
    )
    return _top_k_per_group(
        matches, ["anchor_id", "positive_id"], "negative", rule.n_negatives
    ).select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def assign_anchor_trees(
    anchors: DataFrame, n_anchors: int, tree_rows: int = TREE_ROWS
) -> DataFrame:
    """Add each anchor's ``tree`` (the root's id), its index in that tree (``place``) and the index of its ``parent``.

    Tight bounds need short edges, but a random sample of a thousand anchors from a large set are all far apart. Anchors
    are therefore sorted by direction (the signs of the differences between consecutive ``vector`` components) and split
    into chunks of at most ``tree_rows``. Ties are broken by ``vec_id``, so large groups of duplicates are split too.
    """
    schema = (
        anchors.schema.toNullable()
        .add("tree", "long")
        .add("place", "integer")
        .add("parent", "integer")
    )

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _rebatch(tree_rows, batches):
            order, parents = minimum_spanning_tree(_to_matrix(chunk))
            tree_columns = (
                np.full(len(order), chunk["vec_id"][0].as_py()),
                np.arange(len(order)),
                parents,
            )
            yield from pa.table(
                [*chunk.take(order).columns, *tree_columns],
                schema=to_arrow_schema(schema),
            ).to_batches()

    n_trees = n_anchors // tree_rows + 1
    n_tasks = min(
        n_trees,
        max(choose_task_count(anchors.sparkSession), n_trees // _TREES_PER_TASK),
    )
    direction = F.expr(
        f"transform(slice(vector, 2, {_DIRECTION_BITS}), (x, before) -> x > vector[before])"
    )
    partitioned = anchors.withColumn("direction", direction).repartitionByRange(
        n_tasks, "direction", "vec_id"
    )
    return (
        partitioned.sortWithinPartitions("direction", "vec_id")
        .drop("direction")
        .mapInArrow(build_trees, schema)
    )


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    scaled_df = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("long"),
        F.transform(
            "embedding", lambda component: component.cast("double") * scale
        ).alias("scaled"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    # A null component makes the sum null, and Spark orders NaN above every number, so both fail this check.
    is_valid = "aggregate(scaled, 0D, (total, x) -> total + (abs(x) + 1) * (abs(x) + 1)) < pow(2, 62)"
    return (
        scaled_df.where(f"vec_id IS NOT NULL AND label IS NOT NULL AND {is_valid}")
        .groupBy("vec_id")
        .agg(
            F.expr(
                "min(struct(label, transform(scaled, x -> int(floor(x))) AS vector, is_anchor)) AS first"
            )
        )
        .select("vec_id", "first.*")
    )


class _BlockGrid:
    """A blocked cross join that pairs every block of anchors with every block of candidates."""

    def __init__(
        self, candidates: DataFrame, n_candidates: int, n_anchors: int, block_rows: int
    ):
        spark = candidates.sparkSession
        self._n_bands = n_anchors // block_rows + 1
        self._n_blocks = max(
            n_candidates // block_rows + 1,
            spark.sparkContext.defaultParallelism // self._n_bands,
        )
        self._n_tasks = max(choose_task_count(spark), self._n_blocks)
        bands = F.explode(F.sequence(F.lit(0), F.lit(self._n_bands - 1)))
        self._candidates = self._dealt(
            candidates, bands, F.pmod(F.hash("vec_id"), F.lit(self._n_blocks))
        )

    def search(
        self,
        anchors: DataFrame,
        band_key: Column,
        search_fn: Callable[[pa.Table, pa.Table], list[tuple]],
        schema: pa.Schema,
    ) -> DataFrame:
        """Apply ``search_fn`` to each tile and return its rows. Anchors with the same ``band_key`` are co-located."""

        def search_tile(tile_anchors: pa.Table, candidates: pa.Table) -> pa.Table:
            matches = (
                search_fn(tile_anchors, candidates.sort_by("vec_id"))
                if len(tile_anchors) and len(candidates)
                else []
            )
            return (
                pa.table(list(zip(*matches)), schema=schema)
                if matches
                else schema.empty_table()
            )

        blocks = F.explode(F.sequence(F.lit(0), F.lit(self._n_blocks - 1)))
        grouped_anchors = self._dealt(
            anchors, F.pmod(band_key, F.lit(self._n_bands)).cast("int"), blocks
        )
        return grouped_anchors.cogroup(self._candidates).applyInArrow(
            search_tile, from_arrow_schema(schema)
        )

    def _dealt(self, rows: DataFrame, band: Column, block: Column):
        # Re-alias the columns to avoid ambiguous references, as both sides of the cogroup come from the same table.
        rows = (
            rows.toDF(*rows.columns).withColumn("band", band).withColumn("block", block)
        )
        return rows.repartition(self._n_tasks, "band", "block").groupBy("band", "block")


def _top_k_per_group(df: DataFrame, group: list[str], prefix: str, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*group).orderBy(F.desc(f"{prefix}_score"), f"{prefix}_id")
    )
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def _rebatch(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``size`` rows. Only the last table may be smaller."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        cutoff = len(table) - len(table) % size
        yield from (table.slice(start, size) for start in range(0, cutoff, size))
        pending = table.slice(cutoff).to_batches() if cutoff < len(table) else []
    if pending:
        yield pa.Table.from_batches(pending)


def _to_matrix(rows: pa.Table) -> np.ndarray:
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    matrix = np.zeros((len(rows), lengths.max()), np.int32)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = unpacked(rows, "vector")
    return matrix


def _top_k(ids: np.ndarray, scores: np.ndarray, k: int) -> list[tuple[int, int]]:
    """Return the top ``k`` (id, score) pairs. ``ids`` must be ascending, so that ties go to the smaller id."""
    if len(scores) > k:
        meets_cutoff = scores >= np.partition(scores, -k)[-k]
        ids = ids[meets_cutoff]
        scores = scores[meets_cutoff]
    top_indices = np.argsort(-scores, kind="stable")[:k]
    return list(zip(ids[top_indices].tolist(), scores[top_indices].tolist()))


def _find_best_positives(
    anchors: pa.Table, candidates: pa.Table, rule: MiningRule
) -> list[tuple]:
    anchor_vectors, vectors = pad_and_cast_for_matmul(
        _to_matrix(anchors), _to_matrix(candidates)
    )
    anchor_ids = anchors["vec_id"].to_pylist()
    anchor_labels = anchors["label"].to_numpy()
    ids = candidates["vec_id"].to_numpy()
    labels = candidates["label"].to_numpy()
    matches = []
    for label in np.intersect1d(anchor_labels, labels):
        label_ids = ids[labels == label]
        label_vectors = vectors[labels == label]
        for anchor_idx in np.flatnonzero(anchor_labels == label):
            scores = (label_vectors @ anchor_vectors[anchor_idx]).astype(np.int64)
            not_self = label_ids != anchor_ids[anchor_idx]
            top_positives = _top_k(
                label_ids[not_self], scores[not_self], rule.n_positives
            )
            matches += (
                (anchor_ids[anchor_idx], *positive) for positive in top_positives
            )
    return matches


class _ScoreWindow:
    """Tracks the accepted score range and the top-k negatives for one positive.

    Once k negatives are held, ``low`` is the minimum score needed to replace the worst of them. Candidates are
    (negated score, id) pairs, so the best one sorts first.
    """

    def __init__(self, positive_score: int, rule: MiningRule):
        (self.low, self.high), self.leaders, self._size = (
            rule.window(positive_score),
            [],
            rule.n_negatives,
        )

    def offer(self, ranked: list[tuple[int, int]]) -> None:
        """Merge sorted candidates into the top k. Their ids must exceed all earlier ids, so that they lose ties."""
        start = bisect_left(ranked, (-self.high,))
        if accepted := [
            candidate
            for candidate in ranked[start : start + self._size]
            if -candidate[0] >= self.low
        ]:
            self.leaders = sorted(self.leaders + accepted)[: self._size]
            if len(self.leaders) == self._size:
                self.low = 1 - self.leaders[-1][0]


def _find_best_negatives(
    anchors: pa.Table, candidates: pa.Table, rule: MiningRule
) -> list[tuple]:
    """Find a tile's top negatives by traversing each tree once per strip of candidates.

    The first strip is short, which narrows most score windows early.
    """
    anchors = anchors.sort_by([("tree", "ascending"), ("place", "ascending")])
    anchor_vectors, vectors = pad_and_cast_for_matmul(
        _to_matrix(anchors), _to_matrix(candidates)
    )
    anchor_ids, anchor_labels, positives = (
        anchors[name].to_pylist() for name in ("vec_id", "label", "positives")
    )
    windows = [
        [_ScoreWindow(score, rule) for _, score in anchor_positives]
        for anchor_positives in positives
    ]
    ids = candidates["vec_id"].to_numpy()
    labels = candidates["label"].to_numpy()

    parents = anchors["parent"].to_numpy()
    roots = np.flatnonzero(anchors["place"].to_numpy() == 0)
    strip_offsets = sorted(
        {
            *range(0, len(ids), _STRIP_ROWS),
            int(_FIRST_STRIP_FRACTION * len(ids)),
            len(ids),
        }
    )
    for tree, (start, stop) in product(
        map(slice, roots, [*roots[1:], len(anchors)]), pairwise(strip_offsets)
    ):
        bounds = [
            (min(w.low for w in anchor_windows), max(w.high for w in anchor_windows))
            for anchor_windows in windows[tree]
        ]
        traversal = scores_near_windows(
            anchor_vectors[tree],
            parents[tree],
            np.array(bounds, float),
            vectors[start:stop],
        )
        for node_idx, rows, scores in traversal:
            anchor_idx, (low, high) = tree.start + node_idx, bounds[node_idx]
            hits = np.flatnonzero((scores >= low) & (scores <= high))
            hits = hits[labels[start + rows[hits]] != anchor_labels[anchor_idx]]
            ranked = sorted(
                zip((-scores[hits]).tolist(), ids[start + rows[hits]].tolist())
            )
            for window in windows[anchor_idx]:
                window.offer(ranked)
    return [
        (anchor_id, *positive, negative_id, -negated_score)
        for anchor_id, anchor_positives, anchor_windows in zip(
            anchor_ids, positives, windows
        )
        for positive, window in zip(anchor_positives, anchor_windows)
        for negated_score, negative_id in window.leaders
    ]
