"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random

import numpy as np
import pytest
import xxhash

from catalogwatch.errors import Refused
from catalogwatch.llm import queries
from catalogwatch.llm.bit_slices import find_close_pairs
from catalogwatch.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    group_near_duplicates,
)
from tests.llm.corpora import to_multiset, create_df, connected_component_labels, prose
from tests.support import count_shuffled_rows, spark_settings


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(hash_value >> bit & 1 for hash_value in hashes) > len(hashes)
    )


def reference_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_simhash(text) for _, text in rows]
    groups = connected_component_labels(
        len(rows), lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2
    )
    min_doc_ids = {}
    for doc_id, group in sorted(
        (doc_id, group)
        for (doc_id, _), group in zip(rows, groups)
        if doc_id is not None
    ):
        min_doc_ids.setdefault(group, doc_id)
    return [
        (doc_id, fingerprint, min_doc_ids.get(group))
        for (doc_id, _), fingerprint, group in zip(rows, fingerprints, groups)
    ]


def make_clustered_fingerprints(seed: int, size: int) -> np.ndarray:
    """Generate distinct fingerprints, most within a small Hamming distance of another."""
    rng = random.Random(seed)
    values = [rng.getrandbits(64) for _ in range(4)]
    while len(set(values)) < size:
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    return np.array(sorted(set(values)), np.uint64).view(np.int64)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_close_pairs_match_brute_force_within_each_bucket(radius):
    fingerprints = np.random.default_rng(radius).choice(
        make_clustered_fingerprints(radius, 300), 700
    )
    bucket_starts = np.repeat([0, 1, 64, 100, 101], [1, 63, 36, 1, 599])
    pairs = [
        pair
        for left, right in find_close_pairs(fingerprints, bucket_starts, radius)
        for pair in zip(left, right)
    ]
    distances = np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
    assert sorted(pairs) == [
        (i, j)
        for i, j in zip(*np.nonzero(distances <= radius))
        if bucket_starts[i] <= j < i
    ]


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    fingerprints = make_clustered_fingerprints(0, 400).tolist()
    edges = link_fingerprints(
        spark.createDataFrame(zip(fingerprints), "fingerprint long"), 2, bucket_rows=16
    ).collect()
    edge_set = {frozenset(edge) for edge in edges}
    assert connected_component_labels(
        400, lambda i, j: {fingerprints[i], fingerprints[j]} in edge_set
    ) == connected_component_labels(
        400, lambda i, j: ((fingerprints[i] ^ fingerprints[j]) % 2**64).bit_count() <= 2
    )


def test_handles_edge_case_rows_and_transitive_near_duplicates(spark):
    rng = random.Random(3)
    words = prose(rng, 400).split()
    texts = [
        None,
        "",
        " \t",
        "One",
        "one",
        "a b",
        "A\x0bB",
        "É",
        "é",
        prose(rng, 30_000),
    ]
    for _ in range(60):
        words[rng.randrange(400)] = "edit"
        texts.append(" ".join(words))
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    rows += [
        rows[5],
        rows[5],
        (None, "one"),
        (None, "alone"),
        (rows[3][0], "same id but another text"),
    ]
    docs = create_df(spark, rows)
    expected = reference_groups(rows)

    results = group_near_duplicates(docs).collect()
    assert to_multiset(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in results
    ) == to_multiset(expected)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(
        (row[0],) for row in set(expected) if row[0] == row[2]
    )


def test_shuffles_few_text_rows_when_duplicates_exceed_broadcast_threshold(spark):
    rng = random.Random(4)
    rows = list(enumerate([prose(rng, 30) for _ in range(1000)] * 2))
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = drop_near_duplicates(
            create_df(spark, [*rows, rows[0], rows[-1], (None, None)])
        )
        assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
            [*rows[:1000], (None, None)]
        )
        assert 0 < count_shuffled_rows(deduped_df, "row") < 40


def test_query_matches_reference_on_sample_documents(spark, sample_dir):
    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id, doc_id == component_id)
        for doc_id, fingerprint, component_id in reference_groups(rows)
    ]
    assert to_multiset(queries.simhash_near_dedup(spark, sample_dir)) == to_multiset(
        expected
    )


def test_handles_empty_input_and_rejects_negative_radius(spark):
    assert drop_near_duplicates(create_df(spark, [])).collect() == []
    with pytest.raises(Refused):
        group_near_duplicates(create_df(spark, []), radius=-1)
