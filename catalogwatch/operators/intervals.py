"""Compute the minimum value in a time interval without a range join or a sliding window.

Both of those pair every probe row with every nearby event. Instead, time is split into blocks of the
interval's length, so each interval is the tail of one block plus the head of the next, and each part is a
running minimum. This costs one shuffle and two sorts, regardless of the number of events per key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_interval_minimum(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    start: Column,
    length: int,
    name: str,
    include_end: bool = False,
    other_than: str | None = None,
) -> DataFrame:
    """Add column ``name`` to each probe row: the minimum ``value`` of its key's events within its interval.

    ``events`` must have the ``keys``, a ``value`` and a time ``at``. The interval begins at ``start`` and
    spans ``length``; ``at``, ``start`` and ``length`` are integers in the same unit. Values equal to the
    probe row's ``other_than`` column are excluded.
    """
    probe_rows = probes.withColumn("at", start).withColumn("_part", F.lit("probe"))
    event_rows = events.select(
        *keys, "at", "value", F.expr("explode(array('head', 'tail')) AS _part")
    )
    rows = probe_rows.unionByName(event_rows, allowMissingColumns=True).withColumns(
        {
            "_offset": F.expr(f"pmod(at, {length})"),
            "_block": F.expr(
                f"(at - pmod(at, {length})) DIV {length} - if(_part = 'head', 1, 0)"
            ),
        }
    )
    block_window = Window.partitionBy(*keys, "_block")
    for part, order_by, frame_end in (
        ("head", F.asc("_offset"), 0 if include_end else -1),
        ("tail", F.desc("_offset"), 0),
    ):
        value = F.expr(f"if(_part = '{part}', value, NULL)")
        range_window = block_window.orderBy(order_by).rangeBetween(
            Window.unboundedPreceding, frame_end
        )
        running_min = F.min(value).over(range_window)
        if other_than:
            # When a value differs from the preceding minimum, the larger of the two may be the second-smallest value.
            preceding_min = F.min(value).over(
                block_window.orderBy(order_by).rowsBetween(
                    Window.unboundedPreceding, -1
                )
            )
            rows = rows.withColumn(
                "_beaten",
                F.when(value != preceding_min, F.greatest(value, preceding_min)),
            )
            running_min = F.when(
                running_min == F.col(other_than), F.min("_beaten").over(range_window)
            ).otherwise(running_min)
        rows = rows.withColumn(f"_{part}", running_min)
    return rows.filter("_part = 'probe'").selectExpr(
        *probes.columns, f"least(_head, _tail) AS {name}"
    )
