"""Connected components by iterative graph contraction.

In each iteration, every node with a smaller neighbor takes the smallest one as its parent, the resulting
trees are flattened by pointer jumping, and each tree is contracted to its root. Any two iterations remove
at least half the nodes, so long chains take a logarithmic number of steps. Every join is a lookup against
a table with unique keys, which Spark can broadcast or split; no component is ever collected into one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogwatch.operators.joins import lookup
from catalogwatch.sources.workspace import materialize

# Pointer jumps between lineage truncations. Each step divides the tree depth by this value plus one.
_JUMPS_PER_STEP = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    ``edges`` has two columns of the same orderable type. The result has columns ``node`` and ``root``,
    with one row for every node that is not itself a root.
    """
    remaining_edges = _normalize_edges(edges.toDF("high", "low"))
    roots = remaining_edges.toDF("node", "root").limit(0)
    while not remaining_edges.isEmpty():
        parents = remaining_edges.groupBy(F.col("high").alias("node")).agg(
            F.min("low").alias("root")
        )
        trees = _compress_paths(materialize(parents, "hooks"))
        roots = _follow_pointers(roots, "root", trees).unionByName(trees)
        remaining_edges = _normalize_edges(
            _follow_pointers(
                _follow_pointers(remaining_edges, "high", trees), "low", trees
            )
        )
    return roots.select("node", "root")


def group_by_shared_tokens(tokens: DataFrame) -> DataFrame:
    """Compute the :func:`connected_components` of the graph linking each ``node`` to all that share a ``token``.

    Each node is linked only to the token's smallest node, so the edge count is linear rather than quadratic.
    """
    hubs = tokens.groupBy("token").agg(
        F.min("node").alias("hub"), F.max("node").alias("last")
    )
    shared_tokens = materialize(
        hubs.filter("hub != last").drop("last"), "shared-tokens"
    )
    return connected_components(
        lookup(tokens, shared_tokens, "token").select("node", "hub")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    directed_edges = edges.filter("high != low").selectExpr(
        "greatest(high, low) AS high", "least(high, low) AS low"
    )
    return materialize(directed_edges.distinct(), "edges")


def _follow_pointers(df: DataFrame, column: str, pointers: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its target in ``pointers``, leaving unmatched nodes unchanged."""
    targets = pointers.toDF(column, "_target")
    return (
        lookup(df, targets, column, "left")
        .withColumn(column, F.coalesce("_target", column))
        .drop("_target")
    )


def _compress_paths(pointers: DataFrame) -> DataFrame:
    """Apply pointer jumping until every node in the forest points directly to its root."""
    while True:
        compressed = pointers
        for _ in range(_JUMPS_PER_STEP):
            compressed = _follow_pointers(
                compressed.withColumn("_before", F.col("root")), "root", pointers
            )
        compressed = materialize(
            compressed.selectExpr("node", "root", "root != _before AS moving"),
            "pointers",
        )
        pointers = compressed.drop("moving")
        if compressed.filter("moving").isEmpty():
            return pointers
