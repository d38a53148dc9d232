"""Group near-duplicates into connected components."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogwatch.operators.components import connected_components
from catalogwatch.operators.joins import lookup
from catalogwatch.sources.workspace import materialize


def with_group_minimum(
    df: DataFrame, node_col: str, edges: DataFrame, value: Column
) -> DataFrame:
    """Add a ``least`` column with the minimum of ``value`` over each row's connected component.

    Rows are in the same component if their ``node_col`` values are equal or connected through ``edges``. The result
    is null where ``node_col`` is null. A component's rows are never collected into a single task.
    """
    roots = connected_components(edges).toDF(node_col, "root")
    grouped = materialize(
        lookup(df, roots, node_col, "left").withColumn(
            "root", F.coalesce("root", node_col)
        ),
        "groups",
    )
    return lookup(
        grouped,
        grouped.groupBy("root").agg(F.min(value).alias("least")),
        "root",
        "left",
    ).drop("root")
