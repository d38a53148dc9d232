"""Cluster misspelled brand names under a canonical spelling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogwatch.operators.components import group_by_shared_tokens
from catalogwatch.operators.joins import lookup
from catalogwatch.operators.snapshots import sum_by_brand, select_distinct_rows
from catalogwatch.sources.workspace import materialize

# Shorter names that differ by one character are usually different brands.
MIN_LENGTH = 8


def cluster_spellings(snapshot_rows: DataFrame) -> DataFrame:
    """Map each normalized brand ``spelling`` to ``canonical``, the most frequent spelling in its cluster.

    Spellings at edit distance 1 are linked without pairwise comparison. Each spelling generates
    patterns with one character replaced by a wildcard or with a wildcard inserted, and two spellings
    share a pattern if and only if they differ by one substitution, insertion or deletion. Spellings
    and patterns are shuffled as hashes, so shuffle size is not quadratic in the length of a spelling.
    """
    spellings = sum_by_brand(
        select_distinct_rows(snapshot_rows, "brand"), n_rows="1"
    ).selectExpr("brand AS spelling", "n_rows", "unhex(sha2(brand, 256)) AS node")
    spellings = materialize(spellings, "spellings")
    # Normalized spellings never contain a newline, so it is safe to use as the wildcard.
    pattern_expr = (
        r"concat(left(spelling, kept), '\n', substr(spelling, kept + dropped + 1))"
    )
    patterns = (
        spellings.filter(f"length(spelling) >= {MIN_LENGTH}")
        .selectExpr("*", "explode(sequence(0, length(spelling))) AS kept")
        .selectExpr(
            "*",
            "explode(if(kept < length(spelling), array(0, 1), array(0))) AS dropped",
        )
        .selectExpr("node", f"unhex(sha2({pattern_expr}, 256)) AS token")
    )
    members = spellings.join(
        group_by_shared_tokens(patterns), "node", "left"
    ).selectExpr("spelling", "n_rows", "nvl(root, node) AS root")
    clusters = members.groupBy("root").agg(
        F.expr("min(struct(-n_rows, spelling)).spelling AS canonical"),
        F.expr("count(*) AS n_spellings"),
    )
    return lookup(members, clusters, "root").drop("root")
