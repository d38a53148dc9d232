"""Multi-pattern substring search for large term sets, implemented as a join-based trie traversal.

Each listing's trie has a node for every term and for the term truncated to each of :data:`LEVEL_DEPTHS`. A node
stores the lengths of its children. A cursor starts at every position of a text and, at each level, looks up the
substrings of those few lengths. A text is therefore joined only to the terms it actually contains, no matter how
many terms share their leading characters.
"""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogwatch.operators.joins import lookup
from catalogwatch.sources.workspace import materialize

LEVEL_DEPTHS = (0, 4, 12, 2**31 - 1)


def trie_nodes(terms: DataFrame) -> DataFrame:
    """Build one node per ``prefix`` and ``stem``, with an ``is_term`` flag and the ``lengths`` of its child stems.

    ``terms`` must have the listing's ``prefix`` and a non-empty ``match_key``. Each term node has a self-loop, so a
    cursor that has matched it is retained through the remaining levels.
    """
    edges = ", ".join(
        f"left(match_key, {depth}), least(size, {next_depth})"
        for depth, next_depth in pairwise(LEVEL_DEPTHS)
    )
    return (
        terms.withColumn("size", F.length("match_key"))
        .selectExpr(
            "prefix",
            "match_key",
            f"stack({len(LEVEL_DEPTHS)}, {edges}, match_key, size) AS (stem, next_length)",
        )
        .groupBy("prefix", "stem")
        .agg(
            F.expr("bool_or(stem = match_key) AS is_term"),
            F.collect_set("next_length").alias("lengths"),
        )
    )


def traverse_trie(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the cursors remaining after the last trie level, each with its ``text_id`` and node columns."""
    max_stem_lengths = nodes.groupBy("prefix").agg(
        F.max(F.length("stem")).alias("longest")
    )
    roots = nodes.filter("stem = ''").join(max_stem_lengths, "prefix")
    cursors = lookup(texts.filter("text != ''"), roots, "prefix")
    cursors = cursors.selectExpr("*", "explode(sequence(1, length(text))) AS start")
    cursors = cursors.withColumn("ahead", F.expr("substring(text, start, longest)"))
    for _ in LEVEL_DEPTHS[1:]:
        steps = cursors.select(
            "prefix", "text_id", "ahead", F.explode("lengths").alias("step")
        )
        probes = steps.filter("step <= length(ahead)").withColumn(
            "stem", F.expr("left(ahead, step)")
        )
        cursors = lookup(probes, nodes, ["prefix", "stem"])
    return cursors


def find_contained_terms(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """For each ``prefix`` and ``text_id``, return every ``match_key`` of that listing found in a ``text`` with that id."""
    matches = traverse_trie(texts, materialize(trie_nodes(terms), "term-trie")).filter(
        "is_term"
    )
    return matches.selectExpr("prefix", "text_id", "stem AS match_key").distinct()
