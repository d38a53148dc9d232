"""Split the history into incremental loads by ingestion month."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogwatch.functions.times import month_start
from catalogwatch.sources.store import Store


def in_month_range(timestamp_col: str, first_month: date, last_month: date) -> Column:
    """Build a pushdown-friendly range predicate for an inclusive range of months, each given by its first day."""
    return F.expr(
        f"{timestamp_col} >= TIMESTAMP_NTZ '{first_month}' AND {timestamp_col} < TIMESTAMP_NTZ '{last_month}' + INTERVAL 1 MONTH"
    )


def merge_monthly_loads(
    rows: DataFrame, store: Store, merge_fn: Callable[[DataFrame, Store, str], None]
) -> None:
    """Call ``merge_fn(load, store, label)`` for each calendar month of ``loaded_at``, oldest first.

    Each merge publishes under its label, which acts as a checkpoint: an interrupted job resumes from the
    first unmerged load. The label includes the row count, so a month that has since grown is merged
    again. ``merge_fn`` must therefore be idempotent for rows it has already merged.
    """
    store.finish_promotion()
    merged_labels = set(store.labels())
    monthly_counts = sorted(rows.groupBy(month_start("loaded_at")).count().collect())
    if not monthly_counts and not merged_labels:
        merge_fn(rows, store, "empty")
    for month, row_count in monthly_counts:
        label = f"load-{month:%Y-%m}-{row_count}"
        if label not in merged_labels:
            merge_fn(
                rows.filter(in_month_range("loaded_at", month, month)), store, label
            )
