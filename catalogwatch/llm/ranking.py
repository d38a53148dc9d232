"""Row numbering within skewed groups, where a single group may contain most of the table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogwatch.operators.joins import lookup
from catalogwatch.operators.ordering import with_preceding_aggregates
from catalogwatch.sources.workspace import (
    materialize,
    materialize_with_metrics,
    choose_task_count,
)

_ROWS_PER_RANGE = 1 << 18


def split_by_size(
    df: DataFrame, group_col: str, max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows with non-null group keys into groups of at most ``max_rows`` and larger groups.

    The second DataFrame includes the group size as ``n_rows``, and is ``None`` if there are no larger groups.
    """
    large_groups = (
        df.groupBy(group_col)
        .agg(F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") > max_rows)
    )
    large_groups, metrics = materialize_with_metrics(
        large_groups, "large-groups", size="count(*)"
    )
    return (
        (
            lookup(df, large_groups, group_col, "left_anti"),
            lookup(df, large_groups, group_col),
        )
        if metrics["size"]
        else (df, None)
    )


def rank_by_range_partition(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a zero-based row number within each group, spreading the work across tasks even if all rows tie.

    The tiebreaker is materialized first, so that a retried task assigns each row to the same range partition.
    """
    df, metrics = materialize_with_metrics(
        df.withColumn("_tie", F.monotonically_increasing_id()),
        "large-group-rows",
        size="count(*)",
    )
    n_partitions = max(
        choose_task_count(df.sparkSession), metrics["size"] // _ROWS_PER_RANGE
    )
    partitioned = df.repartitionByRange(
        n_partitions, group_col, *order_by, "_tie"
    ).withColumn("_range", F.spark_partition_id())
    partitioned = materialize(partitioned.drop("_tie"), "ranges")
    return with_preceding_aggregates(
        partitioned, [group_col], order_by, F.col("_range"), {output_col: F.lit(1)}
    ).drop("_range")
