"""Tests for the physical plan properties that determine whether a query scales to large inputs."""

import re

import pytest

from catalogwatch.analytics import discounts, lifecycle
from catalogwatch.extraction.offset import OFFSET_PAGE_FILTER, offset_tiles
from catalogwatch.extraction.search import SEARCH_PAGE_FILTER, search_tiles
from catalogwatch.operators import attempts, diff, pagination, watchlists
from catalogwatch.operators.snapshots import filter_to_runs
from catalogwatch.sources.page_dumps import deduplicate_new_fetches
from catalogwatch.sources.tables import CrawlTables
from catalogwatch.sources.workspace import materialize
from tests.support import create_df, spark_settings, collect_tuples


@pytest.fixture
def tables(spark, sample_dir):
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield CrawlTables(spark, sample_dir)


@pytest.fixture
def steps(capsys):
    """Return a function that lists a DataFrame's formatted plan nodes matching an operator name pattern."""

    def find_plan_nodes(df, operator_pattern: str) -> list[str]:
        df.explain("formatted")
        return [
            node
            for node in capsys.readouterr().out.split("\n\n")
            if re.match(rf"\n?\(\d+\) ({operator_pattern})", node)
        ]

    return find_plan_nodes


@pytest.mark.parametrize(
    ("extract", "pages"),
    [(offset_tiles, OFFSET_PAGE_FILTER), (search_tiles, SEARCH_PAGE_FILTER)],
)
def test_pages_are_parsed_once_without_shuffle(tables, steps, extract, pages):
    tiles_df = extract(tables.page_fetches.filter(pages), "fetch_id").filter(
        "pos IS NOT NULL"
    )
    assert len(steps(tiles_df, "ArrowEvalPython")) == 1
    assert steps(tiles_df, "Exchange|BatchEvalPython") == []
    assert "EqualTo(runner" in steps(tiles_df, "Scan")[0]


def test_page_classification_does_not_shuffle_html(tables, steps):
    fetches_df = tables.page_fetches
    for result_df in (
        attempts.resolve_attempts(attempts.classify_attempts(fetches_df)),
        attempts.count_outcomes(fetches_df, tables.listings),
        pagination.classify_pages(fetches_df, tables.browser_tiles),
        pagination.next_page_offers(fetches_df),
    ):
        shuffles_and_sorts = steps(result_df, r"Exchange|Sort\b")
        assert shuffles_and_sorts and not any(
            re.search("html#|lowered#", node) for node in shuffles_and_sorts
        )


def test_scan_prunes_unused_columns(tables, steps):
    [scan] = steps(discounts.count_by_discount_band(tables.snapshot_rows), "Scan")
    assert (
        "struct<prefix:string,stamp:timestamp_ntz,page_idx:int,pos:int,discount_pct:double>"
        in scan
    )


@pytest.mark.parametrize(
    "analysis",
    [discounts.repeated_markdowns, discounts.inflated_discounts, lifecycle.stockouts],
)
def test_product_timeline_is_shuffled_once_after_deduplication(tables, steps, analysis):
    shuffles = steps(analysis(tables.snapshot_rows), "Exchange")
    assert len(shuffles) == 2 and all(
        "hashpartitioning(product_id" in node for node in shuffles
    )


def test_top_deals_apply_partial_window_limit_before_shuffle(tables, steps):
    limits = steps(
        discounts.get_top_deals(tables.snapshot_rows, tables.listings),
        "WindowGroupLimit",
    )
    assert any("Partial" in node for node in limits)


def test_comparison_and_matching_use_only_equi_joins(tables, steps):
    snapshot_df = tables.snapshot_rows
    for result_df in (
        diff.diff_history(snapshot_df, diff.OFFSET_RULE),
        watchlists.build_substring_digest(snapshot_df, tables.watchlists),
        discounts.compare_to_recent_low(snapshot_df, tables.listings),
    ):
        assert steps(result_df, "SortMergeJoin")
        assert steps(result_df, "CartesianProduct|Broadcast|.*EvalPython") == []


def test_dump_deduplication_does_not_shuffle_html(tables, store, steps):
    lines_df = materialize(
        tables.page_fetches.selectExpr(
            "*", "date(logged_at) AS log_day", "uuid() AS line_id"
        )
    )
    shuffles_and_sorts = steps(
        deduplicate_new_fetches(lines_df, store), r"Exchange|Sort\b"
    )
    assert not any("html#" in node for node in shuffles_and_sorts)
