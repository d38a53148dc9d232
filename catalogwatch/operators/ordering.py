"""Order-dependent columns for groups that are too large for one task.

A window over a run's pages would send a marketplace's entire run to one task. Instead, each group is split
into *blocks* along its sort order. Window functions run within each block, and only one summary row per block
goes through a window over the whole group.

``block`` can be any non-null column that is non-decreasing in the sort order.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from catalogwatch.functions.text import ColumnOrName
from catalogwatch.operators.joins import lookup

PAGES_PER_BLOCK = 4096


def page_block() -> Column:
    return F.expr(f"page_idx DIV {PAGES_PER_BLOCK}")


def _earlier(
    partition_by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _join_block_summaries(
    block_rows: DataFrame, block_summaries: DataFrame, keys: list[str]
) -> DataFrame:
    """Join each block to its summary row. Without the merge hint, Spark might move the blocks, not the summaries."""
    return block_rows.join(block_summaries.hint("merge"), keys)


def with_preceding_aggregates(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[ColumnOrName],
    block: Column,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums (default 0) and maxima (default null) over the preceding rows in each group.

    Summing 1 gives a zero-based row number, and the maximum of ``struct(order_by, value)`` gives the
    previous row. ``df`` is read twice, so materialize it first if it is expensive to compute.
    """
    sums, maxima = sums or {}, maxima or {}
    keys = [*group, "_block"]
    block_rows = df.withColumn("_block", block).repartition(*keys)
    preceding_blocks = _earlier(group, ["_block"])
    preceding_rows = _earlier(keys, order_by)
    aggregates = [(name, F.sum, value) for name, value in sums.items()]
    aggregates += [(name, F.max, value) for name, value in maxima.items()]

    block_summaries = (
        block_rows.groupBy(*keys)
        .agg(*(agg_func(value).alias(name) for name, agg_func, value in aggregates))
        .select(
            *keys,
            *(
                agg_func(name).over(preceding_blocks).alias(f"_{name}")
                for name, agg_func, _ in aggregates
            ),
        )
    )
    zero = F.lit(0)
    columns = {
        name: F.coalesce(f"_{name}", zero)
        + F.coalesce(F.sum(value).over(preceding_rows), zero)
        for name, value in sums.items()
    }
    columns |= {
        name: F.greatest(f"_{name}", F.max(value).over(preceding_rows))
        for name, value in maxima.items()
    }
    return (
        _join_block_summaries(block_rows, block_summaries, keys)
        .withColumns(columns)
        .selectExpr(*df.columns, *columns)
    )


def with_streak(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[ColumnOrName],
    block: Column,
    flag: Column,
    name: str,
) -> DataFrame:
    """Add the number of consecutive rows, ending at the current row, where ``flag`` is true. It must not be null."""
    keys = [*group, "_block"]
    block_window = Window.partitionBy(*keys).orderBy(*order_by)
    ranked = (
        df.withColumn("_block", block)
        .repartition(*keys)
        .withColumn("_rank", F.row_number().over(block_window))
        .withColumn("_break", F.max(F.when(~flag, F.col("_rank"))).over(block_window))
    )
    preceding_blocks = _earlier(group, ["_block"])
    block_summaries = (
        ranked.groupBy(*keys)
        .agg(F.max("_rank").alias("_size"), F.max("_break").alias("_last_break"))
        .withColumn(
            "_offset", F.coalesce(F.sum("_size").over(preceding_blocks), F.lit(0))
        )
        .select(
            *keys,
            "_offset",
            F.max(F.expr("_offset + _last_break"))
            .over(preceding_blocks)
            .alias("_earlier"),
        )
    )
    streak_expr = f"_offset + _rank - coalesce(_offset + _break, _earlier, 0) AS {name}"
    return _join_block_summaries(ranked, block_summaries, keys).selectExpr(
        *df.columns, streak_expr
    )


def exact_medians(
    counts: DataFrame, group: Sequence[str], value_column: str, block: Column
) -> DataFrame:
    """Compute the exact ``median`` per group from one row per distinct ``value_column`` value with its count ``n``.

    An even count gives the mean of the two middle values. Unlike Spark's ``median``, this never collects
    all of a group's values in one task.
    """
    totals = counts.groupBy(*group).agg(F.sum("n").alias("n_total"))
    ranked = with_preceding_aggregates(
        counts, group, [value_column], block, sums={"n_below": F.col("n")}
    )
    return (
        lookup(ranked, totals, list(group))
        .filter("n_below <= n_total DIV 2 AND n_below + n > (n_total - 1) DIV 2")
        .groupBy(*group)
        .agg(F.avg(value_column).alias("median"))
    )


def keep_first_occurrences(
    items: DataFrame,
    parent_key: Sequence[str],
    dedup_key: Sequence[str],
    order_by: str,
    name: str,
) -> DataFrame:
    """Deduplicate an exploded array, keeping the first item per key, and add a 1-based row number as ``name``.

    ``parent_key`` identifies the row the array was exploded from. An array that fit in one row also fits in one
    task, so no blocks are needed.
    """
    return (
        items.repartition(*parent_key)
        .withColumn(
            name,
            F.row_number().over(
                Window.partitionBy(*parent_key, *dedup_key).orderBy(order_by)
            ),
        )
        .filter(f"{name} = 1")
        .withColumn(
            name, F.row_number().over(Window.partitionBy(*parent_key).orderBy(order_by))
        )
    )
