"""Tests for pagination stop conditions."""

import pytest
from pyspark.sql import functions as F

from catalogwatch.errors import Refused
from catalogwatch.operators.walks import (
    paginate_by_next_links,
    paginate_skipping_failures,
    paginate_until_no_new_products,
)
from tests.support import START, create_df, patch_small_block_sizes, collect_tuples

PAGE_SCHEMA = "prefix string, stamp timestamp_ntz, page_idx int"


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    patch_small_block_sizes(monkeypatch)


def run_pipeline(spark, pages: list[str]):
    """Build the page and tile DataFrames for one run, with one letter per product and only even page indexes."""
    run_key = {"prefix": "shop", "stamp": START}
    tiles = [
        {**run_key, "page_idx": 2 * i, "pos": pos, "product_id": product_id}
        for i, page in enumerate(pages)
        for pos, product_id in enumerate(page)
    ]
    page_rows = [("shop", START, 2 * i) for i in range(len(pages))]
    return spark.createDataFrame(page_rows, PAGE_SCHEMA), create_df(
        spark, "snapshot_rows", tiles
    )


def kept(result) -> str:
    return "".join(
        product_id for (product_id,) in collect_tuples(result.rows, "product_id")
    )


@pytest.mark.parametrize(
    ("patience", "products"), [(1, "abc"), (2, "abcd"), (3, "abcde")]
)
def test_stops_after_consecutive_pages_without_new_products(spark, patience, products):
    assert (
        kept(
            paginate_until_no_new_products(
                *run_pipeline(spark, ["ab", "bc", "a", "d", "", "c", "e"]), patience
            )
        )
        == products
    )


def test_deduplicates_ids_and_links_in_one_namespace_keeping_first_occurrence(spark):
    tile_values = [
        (1, 0, "A", "l3"),
        (0, 0, "A", "l1"),
        (0, 1, None, "l2"),
        (1, 1, "l2", None),
        (1, 2, "", None),
        (1, 3, "B", None),
    ]
    tiles = [
        {
            "prefix": "shop",
            "stamp": START,
            **dict(zip(("page_idx", "pos", "product_id", "enlace"), values)),
        }
        for values in tile_values
    ]
    pages_df = spark.createDataFrame(
        [("shop", START, 0), ("shop", START, 1)], PAGE_SCHEMA
    )
    result = paginate_until_no_new_products(
        pages_df, create_df(spark, "snapshot_rows", tiles * 2)
    )
    assert collect_tuples(result.rows, "page_idx", "pos", "enlace") == [
        (0, 0, "l1"),
        (0, 1, "l2"),
        (1, 3, None),
    ]


@pytest.mark.parametrize(("failed_page", "products"), [(4, ""), (6, "a")])
def test_aborts_run_only_if_failed_page_is_reached(spark, failed_page, products):
    result = paginate_until_no_new_products(
        *run_pipeline(spark, ["a", "", "", ""]),
        patience=2,
        abort_on=F.col("page_idx") == failed_page,
    )
    assert (kept(result), collect_tuples(result.ends, "aborted")) == (
        products,
        [(not products,)],
    )


def test_link_pagination_includes_first_page_without_next_link(spark):
    pages_df, tiles_df = run_pipeline(spark, ["a", "a", "b", "c"])
    pages_df = pages_df.selectExpr(
        "*", "page_idx != 4 AS has_next", "page_idx != 6 AS has_tiles"
    )
    assert kept(paginate_by_next_links(pages_df, tiles_df)) == "ab"


def test_rejects_zero_patience(spark):
    with pytest.raises(Refused):
        paginate_until_no_new_products(*run_pipeline(spark, ["a"]), patience=0)


def test_paginate_skipping_failures_returns_rows_and_stop_reason(spark):
    # (page sequence, max_pages) -> (row count, stop reason), where R = page with two rows, E = empty, F = failed.
    cases = {
        ("RER", 9): (4, "end"),
        ("REREFR", 9): (4, "empty"),
        ("REER", 9): (2, "empty"),
        ("RE", 9): (2, "empty"),
        ("FFRFFR", 9): (4, "end"),
        ("RFFFR", 9): (2, "errors"),
        ("RRR", 2): (4, "end"),
        ("ERERR", 2): (4, "end"),
        ("FFF", 2): (0, "end"),
    }
    page_specs = [
        (run, max_pages, page_idx, page_type)
        for run, max_pages in cases
        for page_idx, page_type in enumerate(run)
    ]
    pages = [
        (run, START, page_idx, max_pages, page_type == "F")
        for run, max_pages, page_idx, page_type in page_specs
    ]
    cards = [
        (run, START, page_idx, pos)
        for run, _, page_idx, page_type in page_specs
        if page_type == "R"
        for pos in (0, 5)
    ]
    result = paginate_skipping_failures(
        spark.createDataFrame(pages, f"{PAGE_SCHEMA}, max_pages int, failed boolean"),
        spark.createDataFrame(cards, f"{PAGE_SCHEMA}, pos int"),
    )
    assert dict(collect_tuples(result.ends, "prefix", "stop_reason")) == {
        run: reason for (run, _), (_, reason) in cases.items()
    }
    assert collect_tuples(result.rows, "prefix", "row_no") == sorted(
        (run, row_no)
        for (run, _), (row_count, _) in cases.items()
        for row_no in range(row_count)
    )
