"""Helpers for building small synthetic test corpora."""

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally for intermediate results.
CONFLICTING_COLUMNS = "row doc_order doc_variant block start spans place root least label size lot position score kept".split()

SYLLABLES = {
    "north": "sk ør bj å ld en tt fj vi".split(),
    "south": "ci ón ra lla do ñe za mo qui".split(),
    "east": "ка но щи ра ви ст ой ле му".split(),
    "west": "th ing wh ea ou sh ly ck ow".split(),
}


def prose(rng: random.Random, n_words: int, language: str = "west") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def create_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with extra columns that expose name collisions with an operator's internal columns."""
    return spark.createDataFrame(rows, schema).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    )


def to_multiset(rows) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def connected_component_labels(n_nodes: int, has_edge) -> list[int]:
    """Label each node in ``range(n_nodes)`` with the smallest node ID in its connected component."""
    labels = list(range(n_nodes))
    for i in range(n_nodes):
        for j in range(i):
            if labels[i] != labels[j] and has_edge(i, j):
                old_label, new_label = max(labels[i], labels[j]), min(
                    labels[i], labels[j]
                )
                labels = [
                    new_label if label == old_label else label for label in labels
                ]
    return labels
