"""Pushdown filters that let a scan skip files with no matches for a downstream join.

Each filter is derived from the keys being looked up, so it never excludes a match, regardless of age.
"""

from datetime import date, timedelta
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from catalogwatch.sources.workspace import materialize_with_metrics

MAX_VALUES_IN_FILTER = 256


class DatedRuns(NamedTuple):
    """Materialized ``runs`` with their count (``size``) and sorted start dates (``days``)."""

    runs: DataFrame
    size: int
    days: list[date]

    @classmethod
    def of(cls, runs: DataFrame, counted: str = "true") -> "DatedRuns":
        """Materialize ``runs``. ``size`` and ``days`` cover only the runs matching the SQL predicate ``counted``."""
        runs, metrics = materialize_with_metrics(
            runs,
            "runs",
            size=f"count_if({counted})",
            days=f"array_join(collect_set(if({counted}, string(date(stamp)), NULL)), ' ')",
        )
        return cls(
            runs,
            metrics["size"],
            sorted(map(date.fromisoformat, metrics["days"].split())),
        )

    def confine(self, rows: DataFrame) -> DataFrame:
        """Filter rows to ``days`` using ``stamp`` range predicates and ``snapshot_month`` partition pruning."""
        range_predicates = []
        for _, group in groupby(
            enumerate(self.days),
            lambda indexed_day: indexed_day[1] - timedelta(indexed_day[0]),
        ):
            consecutive_days = [day for _, day in group]
            range_predicates.append(
                f"stamp >= TIMESTAMP_NTZ '{consecutive_days[0]}' AND stamp <= TIMESTAMP_NTZ '{consecutive_days[-1]} 23:59:59.999999'"
            )
        if "snapshot_month" in rows.columns:
            rows = rows.filter(
                F.col("snapshot_month").isin(
                    sorted({day.isoformat()[:7] for day in self.days})
                )
            )
        return rows.filter(" OR ".join(range_predicates) or "false")


def extremes(keys: DataFrame) -> Column:
    """Build an aggregate of each column's min and max, cast to strings to avoid time zone conversion."""
    return F.struct(
        *(
            F.array(F.min(name), F.max(name)).cast("array<string>").alias(name)
            for name in keys.columns
        )
    )


def filter_by_bounds(rows: DataFrame, bounds: Row) -> DataFrame:
    """Keep rows that fall within the min/max ``bounds`` from :func:`extremes` in every column."""
    for name, min_max in bounds.asDict().items():
        rows = rows.filter(
            F.col(name).between(
                *(F.lit(bound).cast(rows.schema[name].dataType) for bound in min_max)
            )
        )
    return rows


def filter_by_key_values(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply an IN filter for each column of ``keys``, which must be small enough to collect to the driver."""
    key_rows = keys.select(
        *(F.col(name).cast("string") for name in keys.columns)
    ).collect()
    for name in keys.columns:
        data_type = rows.schema[name].dataType.simpleString()
        rows = rows.filter(
            F.col(name).isin(
                [
                    F.lit(value).cast(data_type)
                    for value in {key[name] for key in key_rows}
                ]
            )
        )
    return rows


def filter_by_values_or_range(
    rows: DataFrame,
    keys: DataFrame,
    column: str,
    max_values: int = MAX_VALUES_IN_FILTER,
) -> DataFrame:
    """Filter ``column`` to its values in ``keys``, or to their min/max range if there are more than ``max_values``."""
    distinct_values = keys.select(column).distinct().take(max_values + 1)
    if len(distinct_values) <= max_values:
        return rows.filter(F.col(column).isin([row[0] for row in distinct_values]))
    return rows.filter(
        F.col(column).between(*keys.agg(F.min(column), F.max(column)).first())
    )


def filter_from_min_timestamp(
    rows: DataFrame, keys: DataFrame, column: str
) -> DataFrame:
    """Keep rows whose ``timestamp_ntz`` ``column`` is at or after its minimum in ``keys``."""
    min_timestamp = keys.agg(F.min(column).cast("string")).first()[0]
    return rows.filter(F.col(column) >= F.lit(min_timestamp).cast("timestamp_ntz"))
