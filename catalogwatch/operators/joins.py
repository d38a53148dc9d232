"""Joins for skewed data, where a single key may hold a large share of the rows.

:func:`lookup` attaches per-listing, per-run or per-brand attributes and leaves skew handling to adaptive
query execution (AQE). AQE cannot split a full outer join, and does not detect a key that is small in bytes
but matches many rows; use :func:`salted_join` for those cases.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogwatch.sources.workspace import materialize, choose_task_count

# A key with more rows than this on either side is skewed, and is salted into buckets of this many rows and row pairs.
ROWS_PER_BUCKET = 2000
PAIRS_PER_BUCKET = 1_000_000
MAX_BUCKETS = 8192

# Broadcast threshold for a table's size on disk.
BROADCAST_BYTES = 10 * 1024 * 1024


def _with_key_hash(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Add a join key hash as ``_route``. Sorting by it first avoids most string comparisons in a sort-merge join."""
    cast_right_keys = (
        right[key].try_cast(left.schema[key].dataType.simpleString()) for key in keys
    )
    return left.withColumn("_route", F.xxhash64(*keys)), right.withColumn(
        "_route", F.xxhash64(*cast_right_keys)
    )


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str] | str, how: str = "inner"
) -> DataFrame:
    """Run ``rows.join(table, keys, how)`` so that a skewed key never ends up in a single task.

    Spark broadcasts ``table`` if it is estimated to be small enough. Otherwise it splits a skewed partition only if
    both sides come directly from a shuffle and no downstream step relies on the join's partitioning, as a
    group-by on run after a join on listing would. A temporary extra join column ensures both conditions.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    rows, table = _with_key_hash(rows, table, keys)
    return rows.join(table, ["_route", *keys], how).drop("_route")


def crowded_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Return the skewed join keys (those with too many rows for one task), or None if there are none.

    Each key comes with the number of salt buckets for its larger side. The inputs may be cheaper
    substitutes for the DataFrames to be joined, as long as they contain the same keys.
    """
    sides = left.selectExpr(*keys, "true AS is_left").unionByName(
        right.selectExpr(*keys, "false AS is_left")
    )
    n_buckets_expr = (
        f"greatest(n_dealt / {ROWS_PER_BUCKET}, n_left / {PAIRS_PER_BUCKET} * n_right)"
    )
    skewed_keys = (
        sides.groupBy(*keys)
        .agg(
            F.expr("count_if(is_left) AS n_left"),
            F.expr("count_if(NOT is_left) AS n_right"),
        )
        .withColumn("n_dealt", F.greatest("n_left", "n_right"))
        .filter(f"n_dealt > {ROWS_PER_BUCKET}")
        .selectExpr(
            *keys,
            "n_left >= n_right AS _deal_left",
            f"int(least(ceil({n_buckets_expr}), {MAX_BUCKETS})) AS _buckets",
        )
    )
    skewed_keys = materialize(skewed_keys, "crowded-keys")
    return None if skewed_keys.isEmpty() else skewed_keys


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    skewed_keys: DataFrame | None,
) -> DataFrame:
    """Run an inner or full ``left.join(right, keys, how)``, salting each skewed key across multiple tasks.

    The key's larger side is distributed into buckets by row hash, and its smaller side is replicated
    to every bucket. Join keys must not be null.
    """
    keys = list(keys)
    if skewed_keys is None:
        left, right = _with_key_hash(left, right, keys)
        return left.join(right, ["_route", *keys], how).drop("_route")

    def add_salt(side: DataFrame, is_left: bool, replica_column: str) -> DataFrame:
        is_replica = F.col("_deal_left").eqNullSafe(not is_left)
        salt = F.pmod(F.hash(*side.columns), F.expr("nvl(_buckets, 1)"))
        buckets = F.when(is_replica, F.expr("sequence(0, _buckets - 1)")).otherwise(
            F.array(salt)
        )
        return (
            lookup(side, skewed_keys, keys, "left")
            .select(
                *side.columns,
                is_replica.alias(replica_column),
                F.explode(buckets).alias("_bucket"),
            )
            .repartition(choose_task_count(side.sparkSession), *keys, "_bucket")
            .hint("merge")
        )

    # A replicated row in an empty bucket has its matches in other buckets, so it must not be emitted as unmatched.
    return (
        add_salt(left, True, "_left_copy")
        .join(add_salt(right, False, "_right_copy"), [*keys, "_bucket"], how)
        .filter("NOT _left_copy OR NOT _right_copy")
        .drop("_bucket", "_left_copy", "_right_copy")
    )


def auto_salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an inner :func:`salted_join`, detecting skewed keys automatically. Both sides are read twice."""
    return salted_join(left, right, keys, "inner", crowded_keys(left, right, keys))
