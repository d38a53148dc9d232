"""Tests for source mixing: per-source targets, block packing and schedule uniformity."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from catalogwatch.llm import queries
from catalogwatch.llm.mixing import (
    assign_cyclic_weights,
    golden_ratio_stride,
    mix_sources,
    with_piece_texts,
)
from tests.llm.corpora import to_multiset, create_df, prose

DOCS_SCHEMA = "doc_id long, text string, source string"
BLOCK_WORDS = 50


@pytest.fixture(scope="module")
def docs(spark):
    """Sources of 12,000, 300, 4,000, 0 and 3,700 words, including a long text, duplicate rows and empty texts."""
    rng = random.Random(0)
    sizes = {
        "Z": [40] * 100 + [8000],
        "a": [100] * 3,
        "b": [25] * 160,
        "é": [0],
        None: [35] * 100,
    }
    texts = [
        (prose(rng, size), source)
        for source, doc_sizes in sizes.items()
        for size in doc_sizes
    ] + [(None, "a"), (" ", "b")]
    rows = [(doc_id, *text) for doc_id, text in enumerate(texts)] + [
        (None, prose(rng, 100), None)
    ] * 2
    return create_df(spark, rows, DOCS_SCHEMA)


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(
        docs, assign_cyclic_weights(docs, (3, 1, 2)), 1.5, 2, BLOCK_WORDS
    )


@pytest.fixture(scope="module")
def pieces(mix, docs) -> list:
    return with_piece_texts(mix.pieces, docs).orderBy("slot", "offset").collect()


def test_weights_cycle_by_code_point_with_null_last(docs):
    assert dict(assign_cyclic_weights(docs, (3, 1, 2)).collect()) == {
        "Z": 3,
        "a": 1,
        "b": 2,
        "é": 3,
        None: 1,
    }


def test_sources_meet_targets_and_excess_is_redistributed(mix, docs):
    rows = mix.documents.collect()
    sampled_words = Counter()
    for row in rows:
        sampled_words[row.source] += row.taken
    # Of 30,000 words, "é" contributes none, "a" 600 and "b" 8,000; the remaining 21,400 are split 3:1.
    targets = {"Z": 16_050, "a": 600, "b": 8000, "é": 0, None: 5350}
    assert {row.source: row.target for row in rows} == pytest.approx(targets) and dict(
        sampled_words
    ) == targets
    assert all(0 <= row.taken <= 2 * row.size for row in rows)
    sizes = [(row.doc_id, len((row.text or "").split())) for row in docs.collect()]
    assert to_multiset((row.doc_id, row.size) for row in rows) == to_multiset(sizes)


def test_each_slot_holds_full_block_from_single_source(pieces):
    slot_words = Counter()
    slot_sources = defaultdict(set)
    for piece in pieces:
        assert piece.offset == slot_words[piece.slot]
        slot_words[piece.slot] += piece.n_words
        slot_sources[piece.slot].add(piece.source)
    assert slot_words == dict.fromkeys(range(600), BLOCK_WORDS) and all(
        len(sources) == 1 for sources in slot_sources.values()
    )


def test_concatenated_pieces_reconstruct_document(pieces, docs):
    texts = {row.doc_id: row.text for row in docs.collect()}
    reconstructed = defaultdict(str)
    for piece in pieces:
        assert len(piece.text.split()) == piece.n_words
        reconstructed[piece.doc_id, piece.epoch] += piece.text
    truncated = [
        key
        for key, text in reconstructed.items()
        if key[0] is not None and text != texts[key[0]]
    ]
    assert len(truncated) <= 2 and all(
        texts[doc_id].startswith(reconstructed[doc_id, epoch])
        for doc_id, epoch in truncated
    )


def test_every_schedule_window_approximates_target_mix(pieces):
    schedule = list({piece.slot: piece.source for piece in pieces}.values())
    for source in set(schedule):
        is_source = np.array([slot_source == source for slot_source in schedule])
        assert np.abs(np.cumsum(is_source - is_source.mean())).max() < 4


def test_mix_is_deterministic_and_varies_by_seed(spark, mix, docs):
    weights = assign_cyclic_weights(docs, (3, 1, 2))
    assert to_multiset(
        mix_sources(docs.repartition(3), weights, 1.5, 2, BLOCK_WORDS).pieces
    ) == to_multiset(mix.pieces)
    assert to_multiset(
        mix_sources(docs, weights, 1.5, 2, BLOCK_WORDS, seed=1).pieces
    ) != to_multiset(mix.pieces)


def test_zero_or_missing_weight_excludes_source_even_when_others_are_exhausted(spark):
    weights = spark.createDataFrame(
        [("a", 1.0), ("b", 0.0)], "source string, weight double"
    )
    docs = create_df(
        spark, [(1, "x y", "a"), (2, "x y z", "b"), (3, "x y z", "c")], DOCS_SCHEMA
    )
    assert dict(
        mix_sources(docs, weights).documents.select("doc_id", "taken").collect()
    ) == {1: 4, 2: 0, 3: 0}


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_input_without_words_returns_empty_mix(spark, rows):
    docs = create_df(spark, rows, DOCS_SCHEMA)
    mix = mix_sources(docs, assign_cyclic_weights(docs, (1,)))
    assert mix.pieces.collect() == [] and mix.documents.collect() == [
        (1, None, 0, 0, 0.0, 0)
    ] * len(rows)


@pytest.mark.parametrize("n_slots", [1, 2, 6, 30, 1000, 65_536, 510_510, 1_000_003])
def test_golden_ratio_stride_yields_low_discrepancy_permutation(n_slots):
    points = np.arange(n_slots) * golden_ratio_stride(n_slots) % n_slots
    assert len(np.unique(points)) == n_slots
    in_interval = points < 0.3 * n_slots
    assert np.abs(np.cumsum(in_interval - in_interval.mean())).max() < 5


def test_query_matches_reference_redistribution_targets(spark, sample_dir):
    sizes, sampled_words = Counter(), Counter()
    for row in queries.read_table(spark, sample_dir, "documents").collect():
        sizes[row.source] += len(row.text.encode().split())
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted(sizes))
    }
    targets, excess = Counter(), 1.5 * sizes.total()
    while excess > 1e-6:
        below_cap = {
            source: weight
            for source, weight in weights.items()
            if targets[source] < 2 * sizes[source]
        }
        for source, weight in below_cap.items():
            targets[source] = min(
                targets[source] + excess * weight / sum(below_cap.values()),
                2 * sizes[source],
            )
        excess = 1.5 * sizes.total() - targets.total()
    for row in queries.source_mix(spark, sample_dir).collect():
        assert row.target == pytest.approx(targets[row.source])
        sampled_words[row.source] += row.taken
    assert dict(sampled_words) == pytest.approx(dict(targets), abs=0.51)
