"""Tests that skew-handling operators return the same results as their naive equivalents."""

import random
import statistics
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from catalogwatch.operators import joins, snapshots, term_trie
from catalogwatch.operators.components import connected_components
from catalogwatch.operators.intervals import with_interval_minimum
from catalogwatch.operators.ordering import (
    exact_medians,
    with_preceding_aggregates,
    with_streak,
)
from catalogwatch.operators.pruning import DatedRuns
from catalogwatch.operators.watchlists import mentions
from tests.support import (
    assert_same_rows,
    create_df,
    snapshot,
    spark_settings,
    collect_tuples,
)


@pytest.fixture
def chance() -> random.Random:
    return random.Random(7)


@pytest.fixture
def series(chance) -> list[tuple]:
    """Return sorted (group, position, value) tuples with non-contiguous positions and some null values."""
    values = [None, 0, 1, 5, 9, 9]
    return [
        (group, position, chance.choice(values))
        for group in "ab"
        for position in sorted(chance.sample(range(-20, 90), 60))
    ]


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_aggregates_over_preceding_rows(spark, series, block_size):
    df = spark.createDataFrame(series, "g string, place int, value int")
    aggregates = {"sums": {"total": F.col("value")}, "maxima": {"top": F.col("value")}}
    expected = []
    for group, position, value in series:
        preceding_values = [
            v for g, p, v in series if g == group and p < position and v is not None
        ]
        expected.append(
            (
                group,
                position,
                value,
                sum(preceding_values),
                max(preceding_values, default=None),
            )
        )
    assert (
        collect_tuples(
            with_preceding_aggregates(
                df, ["g"], ["place"], F.expr(f"place DIV {block_size}"), **aggregates
            )
        )
        == expected
    )


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_streaks_span_block_boundaries(spark, series, block_size):
    df = spark.createDataFrame(series, "g string, place int, value int")
    expected, streaks = [], {"a": 0, "b": 0}
    for group, position, value in series:
        streaks[group] = 0 if value is None else streaks[group] + 1
        expected.append((group, position, value, streaks[group]))
    result_df = with_streak(
        df,
        ["g"],
        ["place"],
        F.expr(f"place DIV {block_size}"),
        F.isnotnull("value"),
        "n",
    )
    assert collect_tuples(result_df) == expected


def test_medians_are_exact(spark, chance):
    samples = {
        size: [chance.randrange(12) / 4 for _ in range(size)]
        for size in (1, 2, 3, 4, 10, 51, 200)
    }
    df = spark.createDataFrame(
        [(size, value) for size, values in samples.items() for value in values],
        "g int, v double",
    )
    medians_df = exact_medians(
        df.groupBy("g", "v").agg(F.count("*").alias("n")), ["g"], "v", F.floor("v")
    )
    assert dict(collect_tuples(medians_df)) == {
        size: statistics.median(values) for size, values in samples.items()
    }


@pytest.mark.parametrize("how", ["inner", "full"])
def test_salted_join_matches_plain_join(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "ROWS_PER_BUCKET", 2)
    row_counts_by_key = {
        "both": (9, 7),
        "left": (9, 1),
        "right": (1, 30),
        "left only": (6, 0),
        "right only": (0, 6),
        "small": (1, 2),
    }
    left_df, right_df = (
        spark.createDataFrame(
            [
                (key, n % 5)
                for key, counts in row_counts_by_key.items()
                for n in range(counts[side])
            ],
            f"k string, v{side} int",
        )
        for side in (0, 1)
    )
    joined_df = joins.salted_join(
        left_df, right_df, ["k"], how, joins.crowded_keys(left_df, right_df, ["k"])
    )
    assert collect_tuples(joined_df) == collect_tuples(left_df.join(right_df, "k", how))


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    left_df = spark.range(60_000).selectExpr("'hot' AS k", "id AS a")
    right_df = spark.range(2).selectExpr("'hot' AS k", "id AS b")
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = joins.salted_join(
            left_df,
            right_df,
            ["k"],
            "full",
            joins.crowded_keys(left_df, right_df, ["k"]),
        )
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 120_000
    assert max(partition_sizes) < 40_000


def test_lookup_splits_skewed_key_even_when_followed_by_grouping_on_it(spark):
    df = spark.range(90_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, -1, id % 500) AS k", "id"
    )
    lookup_df = df.groupBy("k").agg(F.max("id").alias("last"))
    cluster_like_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with spark_settings(spark, cluster_like_conf):
        joined_df = (
            joins.lookup(df, lookup_df, "k")
            .withColumn("task", F.spark_partition_id())
            .distinct()
        )
        partition_sizes = [
            count for _, count in joined_df.groupBy("task").count().collect()
        ]
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 20_000


def test_lookup_matches_int_and_long_join_keys(spark):
    int_df = spark.range(2).selectExpr("int(id) AS k")
    long_df = spark.createDataFrame([(1,), (2**40,)], "k long")
    assert (
        collect_tuples(joins.lookup(int_df, long_df, "k"))
        == collect_tuples(joins.lookup(long_df, int_df, "k"))
        == [(1,)]
    )


@pytest.mark.parametrize("broadcast_runs", [0, 2, 100])
def test_filter_to_runs_is_independent_of_broadcast_limit(
    spark, monkeypatch, broadcast_runs
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(snapshots, "MAX_BROADCAST_RUNS", broadcast_runs)
    rows = [
        row
        for prefix in "ab"
        for half_day in range(12)
        for row in snapshot(half_day / 2, {}, {}, prefix=prefix)
    ]
    history_df = create_df(spark, "snapshot_rows", rows)
    expected_df = history_df.filter(
        "prefix = 'a' AND day(stamp) != 8 OR day(stamp) = 11"
    )
    result_df = snapshots.filter_to_runs(
        history_df, DatedRuns.of(expected_df.select("prefix", "stamp").distinct())
    )
    assert collect_tuples(result_df) == collect_tuples(expected_df)


def test_uniform_data_has_no_skewed_keys(spark):
    df = spark.range(100)
    assert joins.crowded_keys(df, df, ["id"]) is None


@pytest.mark.parametrize(("include_end", "other_than"), [(False, None), (True, "own")])
def test_interval_minimum_matches_range_join(spark, chance, include_end, other_than):
    events = [
        (chance.choice("ab"), chance.randrange(-30, 30), chance.randrange(5))
        for _ in range(50)
    ]
    probes = [
        (key, start, chance.randrange(3)) for key in "abc" for start in range(-40, 35)
    ]
    result_df = with_interval_minimum(
        spark.createDataFrame(probes, "k string, start long, own int"),
        spark.createDataFrame(events, "k string, at long, value int"),
        ["k"],
        F.col("start"),
        6,
        "low",
        include_end,
        other_than,
    )
    expected = []
    for key, start, probe_value in probes:
        values = {
            value
            for k, event_time, value in events
            if k == key and start <= event_time < start + 6 + include_end
        }
        expected.append(
            (
                key,
                start,
                probe_value,
                min(values - {probe_value if other_than else None}, default=None),
            )
        )
    assert_same_rows(collect_tuples(result_df), expected)


def test_connected_components_handles_chains_stars_and_self_loops(spark, chance):
    components = [
        list(range(300)),
        chance.sample(range(1000, 1200), 200),
        [2050, *range(2000, 2050)],
    ]
    edges = [
        *pairwise(components[0]),
        *pairwise(components[1]),
        *((2050, leaf) for leaf in components[2]),
        (0, 1),
        (5000, 5000),
    ]
    roots_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert collect_tuples(roots_df) == sorted(
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    )


def test_connected_components_returns_no_rows_without_edges(spark):
    assert (
        collect_tuples(
            connected_components(spark.createDataFrame([], "a string, b string"))
        )
        == []
    )


def test_mentions_matches_substring_search_for_long_and_short_term_lists(spark, chance):
    def make_random_string(max_length: int) -> str:
        return "".join(
            chance.choices("abñ😀 ", (9, 9, 1, 1, 1), k=chance.randint(1, max_length))
        )

    terms = [
        (prefix, make_random_string(18))
        for prefix, count in (("long", 3000), ("short", 30))
        for _ in range(count)
    ]
    rows = [
        (
            prefix,
            chance.choice([None, "", make_random_string(6)]),
            make_random_string(5) + term.upper(),
        )
        for prefix, term in terms[::15]
    ]
    rows = [(pos, *row) for pos, row in enumerate(rows + rows[:3])]
    result_df = mentions(
        spark.createDataFrame(
            rows, "pos int, prefix string, brand string, name string"
        ),
        spark.createDataFrame(terms, "prefix string, match_key string"),
    )
    assert collect_tuples(result_df, "pos", "match_key") == sorted(
        (pos, term)
        for term_prefix, term in set(terms)
        for pos, prefix, brand, name in rows
        if term_prefix == prefix and (term in (brand or "") or term in name.lower())
    )


def test_trie_traversal_prunes_terms_that_only_share_a_prefix(spark):
    terms_df = spark.range(5000).selectExpr(
        "'shop' AS prefix", "'polo ralph lauren ' || (10000 + id) AS match_key"
    )
    texts_df = spark.range(1).selectExpr(
        "'shop' AS prefix", "id AS text_id", "'a polo ralph lauren 10042 shirt' AS text"
    )
    assert collect_tuples(
        term_trie.traverse_trie(texts_df, term_trie.trie_nodes(terms_df)), "stem"
    ) == [("polo ralph lauren 10042",)]
