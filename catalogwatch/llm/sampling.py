"""Bounded, deterministic stratified sampling of labelled rows for training classifiers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HASH_BUCKETS = 1 << 52


def count_labels(df: DataFrame) -> dict:
    """Return the number of distinct rows for each non-null ``label``, sorted by label."""
    counts = (
        df.filter("label IS NOT NULL")
        .groupBy("label")
        .agg(F.count_distinct(_sampling_hash(df)))
    )
    return dict(sorted(counts.collect()))


def sample_per_label(
    df: DataFrame, label_counts: Mapping, rows_per_label: int
) -> DataFrame:
    """Sample at most ``rows_per_label`` distinct rows per ``label``, with a zero-based index in ``draw``.

    Rows are selected by hash, so the sample is independent of row order and partitioning. ``label_counts`` is used
    to prefilter the input to about twice the sample size before the shuffle.
    """
    n_candidates = 2 * rows_per_label + 20
    cutoffs = {
        label: _HASH_BUCKETS * min(n_candidates, count) // count
        for label, count in label_counts.items()
    }
    cutoff = F.create_map(
        *(F.lit(item) for entry in cutoffs.items() for item in entry)
    )[F.col("label")]
    sample_index = (
        F.row_number().over(Window.partitionBy("label").orderBy(_sampling_hash(df))) - 1
    )
    return (
        df.filter(_sampling_hash(df) < cutoff)
        .distinct()
        .withColumn("draw", sample_index)
        .filter(F.col("draw") < rows_per_label)
    )


def _sampling_hash(df: DataFrame) -> Column:
    return F.pmod(F.xxhash64(*df.columns), F.lit(_HASH_BUCKETS))
