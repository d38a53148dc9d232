"""Tests that Bloom prefilters preserve results and keep non-matching rows out of the shuffle."""

import pytest
from pyspark.sql import functions as F

from catalogwatch.operators import sieve, snapshots
from catalogwatch.operators.joins import lookup
from catalogwatch.operators.pruning import DatedRuns
from catalogwatch.operators.sieve import bloom_prefilter, anti_join_keys
from catalogwatch.sources.published import Table
from tests.support import (
    patch_small_block_sizes,
    count_shuffled_rows,
    spark_settings,
    collect_tuples,
)

N_ROWS = 50_000
PRICES = Table(
    "prices", key=("prefix", "product_id"), bucket_by=("prefix", "product_id")
)


@pytest.fixture(autouse=True)
def too_many_keys_to_broadcast(spark):
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def rows(spark):
    return spark.range(N_ROWS).selectExpr(
        "concat('shop', id % 7) AS prefix", "string(id) AS product_id", "id AS price"
    )


def select_keys_where(df, condition: str):
    return df.filter(condition).select(*PRICES.key)


@pytest.mark.parametrize(
    ("max_pages", "most_others"), [(1000, 450), (20, 9000), (1, 45_000)]
)
def test_bloom_filter_keeps_all_matches_and_false_positives_grow_with_saturation(
    rows, monkeypatch, max_pages, most_others
):
    monkeypatch.setattr(sieve, "MAX_PAGES", max_pages)
    filtered_df = bloom_prefilter(
        rows, select_keys_where(rows, "price % 10 = 0"), N_ROWS // 10
    )
    counts = dict(filtered_df.groupBy(F.expr("price % 10 = 0")).count().collect())
    assert (
        counts[True] == N_ROWS // 10 and most_others / 4 < counts[False] <= most_others
    )
    assert count_shuffled_rows(filtered_df, "price") == 0


@pytest.mark.parametrize(
    ("knows_others", "most_shuffled"), [(False, 5500), (True, 500)]
)
def test_anti_join_avoids_shuffling_unmatched_rows(rows, knows_others, most_shuffled):
    excluded_keys_df = select_keys_where(rows, "price % 10 = 0")
    retained_keys_df = select_keys_where(rows, "price % 10 != 0")
    result_df = anti_join_keys(
        rows, excluded_keys_df, N_ROWS // 10, retained_keys_df if knows_others else None
    )
    assert collect_tuples(result_df) == collect_tuples(rows.filter("price % 10 != 0"))
    assert count_shuffled_rows(result_df, "price") < most_shuffled
    assert (
        count_shuffled_rows(
            lookup(rows, excluded_keys_df, PRICES.key, "left_anti"), "price"
        )
        == N_ROWS
    )


@pytest.mark.parametrize(
    "keys", [[], [(None, 0.0)], [(1, -0.0), (1, -0.0), (2, None), (7, 1.0)]]
)
def test_anti_join_matches_plain_join_for_null_duplicate_and_narrower_type_keys(
    spark, keys
):
    values = [
        (1, 0.0),
        (1, 0.0),
        (1, 1.0),
        (2, None),
        (None, 0.0),
        (2**40, 1.0),
        (7, 1.0),
    ]
    df = spark.createDataFrame(values, "a long, b double").withColumns(
        dict.fromkeys(["_page", "word"], F.lit("x"))
    )
    excluded_keys_df = spark.createDataFrame(keys, "a int, b double")
    expected = collect_tuples(df.join(excluded_keys_df, ["a", "b"], "left_anti"))
    assert collect_tuples(anti_join_keys(df, excluded_keys_df, len(keys))) == expected
    assert (
        collect_tuples(anti_join_keys(df.filter("a < 0"), excluded_keys_df, len(keys)))
        == []
    )


def test_large_batch_spanning_all_buckets_shuffles_few_stored_rows(rows, store):
    store.publish({PRICES: rows}, "first")
    keys_df = select_keys_where(rows, "price % 10 = 0")
    matched_df = store.near(PRICES.name, keys_df).join(keys_df, keys_df.columns)
    assert (
        collect_tuples(matched_df) == collect_tuples(rows.filter("price % 10 = 0"))
        and count_shuffled_rows(matched_df, "price") < 5500
    )

    store.publish({PRICES: keys_df.withColumn("price", F.lit(-1))}, "second")
    assert collect_tuples(store.read(PRICES.name)) == collect_tuples(
        rows.withColumn("price", F.expr("if(price % 10 = 0, -1, price)"))
    )


def test_filter_to_runs_avoids_shuffling_other_runs_from_same_day(spark, monkeypatch):
    patch_small_block_sizes(monkeypatch)
    stamp_expr = "TIMESTAMP_NTZ '2025-01-06 08:00:00' AS stamp"
    df = spark.range(N_ROWS).selectExpr(
        "string(id DIV 10) AS prefix", stamp_expr, "id AS price"
    )
    expected_df = df.filter("price DIV 10 % 10 = 0")
    actual_df = snapshots.filter_to_runs(
        df, DatedRuns.of(expected_df.select("prefix", "stamp").distinct())
    )
    assert (
        collect_tuples(actual_df) == collect_tuples(expected_df)
        and count_shuffled_rows(actual_df, "price") < 6000
    )
