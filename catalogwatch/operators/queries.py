"""Pagination, snapshot diff and watchlist queries over a directory of crawl tables."""

from pyspark.sql import DataFrame, SparkSession

from catalogwatch.extraction.browser import tile_key
from catalogwatch.operators import attempts, diff, pagination, watchlists
from catalogwatch.operators.snapshots import (
    select_distinct_rows,
    get_observations_by_product_key,
    build_snapshot_sequence,
)
from catalogwatch.sources.schemas import PRICES, RUN_KEY
from catalogwatch.sources.tables import CrawlTables
from catalogwatch.sources.workspace import materialize

_DIFF_COLUMNS = (*RUN_KEY, "prev_stamp", "change_type", "diff_key")


def resolve_page_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the fetch attempt to use for each HTML page, according to its runner's retry rules."""
    return attempts.resolve_attempts(
        attempts.classify_attempts(CrawlTables(spark, data_dir).page_fetches)
    )


def fetch_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, throttled and failed fetches and summarize their latency per site and day."""
    tables = CrawlTables(spark, data_dir)
    return attempts.count_outcomes(tables.page_fetches, tables.listings)


def page_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the listing positions that each offset-paginated run never fetched."""
    return attempts.find_coverage_gaps(CrawlTables(spark, data_dir).page_fetches)


def page_size_fallbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often retrying with a smaller page size recovered an offset page, and how much was skipped."""
    tables = CrawlTables(spark, data_dir)
    return attempts.summarize_size_fallbacks(tables.page_fetches, tables.listings)


def browser_page_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each browser page as having products, blocked, end of results or empty."""
    tables = CrawlTables(spark, data_dir)
    return pagination.classify_pages(tables.page_fetches, tables.browser_tiles)


def next_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each browser page has a next-page link and is reachable by following such links."""
    return pagination.flag_reachable_pages(CrawlTables(spark, data_dir).page_fetches)


def page_yield_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new products per browser page and show where stopping at pages with none would end the run."""
    tables = CrawlTables(spark, data_dir)
    return pagination.page_yields(
        attempts.get_browser_attempts(tables.page_fetches),
        tables.browser_tiles,
        tile_key(),
    )


def stalled_pagination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag browser pages that repeat the previous page."""
    tables = CrawlTables(spark, data_dir)
    return pagination.flag_stalled_pages(tables.page_fetches, tables.browser_tiles)


def _diff_snapshot_history(
    spark: SparkSession, data_dir: str, rule: diff.DiffRule, *columns: str
) -> DataFrame:
    differences = diff.diff_history(
        CrawlTables(spark, data_dir).snapshot_rows, rule, columns
    )
    return differences.selectExpr(*_DIFF_COLUMNS, *diff.old_and_new_columns(*columns))


def diff_offset_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff all consecutive snapshots with a one-cent tolerance."""
    return _diff_snapshot_history(
        spark, data_dir, diff.OFFSET_RULE, "name", "brand", *PRICES
    )


def diff_search_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff all consecutive snapshots, counting any change in the discount."""
    return _diff_snapshot_history(
        spark, data_dir, diff.SEARCH_RULE, "name", "brand", *PRICES, "enlace"
    )


def diff_dom_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff all consecutive snapshots, ignoring prices that became null."""
    return _diff_snapshot_history(
        spark, data_dir, diff.DOM_RULE, "brand", *PRICES, "enlace"
    )


def diff_changed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff all consecutive snapshots with the strict rule and list the fields that changed."""
    differences = diff.diff_history(
        CrawlTables(spark, data_dir).snapshot_rows, diff.STRICT_RULE
    )
    return differences.selectExpr(
        *_DIFF_COLUMNS,
        "changed_fields",
        *diff.old_and_new_columns(*diff.STRICT_RULE.tests)
    )


def previous_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored row's discount alongside the product's discount in the previous snapshot."""
    rows = CrawlTables(spark, data_dir).snapshot_rows
    discounts = select_distinct_rows(rows, "product_id", "sku", "discount_pct")
    return diff.with_previous_discount(
        discounts, diff.pair_consecutive_snapshots(rows, diff.SEARCH_RULE)
    )


def diff_month_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product's change between consecutive month-end snapshots."""
    return diff.diff_month_ends(CrawlTables(spark, data_dir).snapshot_rows)


def diff_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each comparison's join key and how many row pairs null or duplicate keys would produce."""
    return diff.audit_join_keys(CrawlTables(spark, data_dir).snapshot_rows)


def parse_watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct terms of every watchlist under each of the three matching rules."""
    return watchlists.explain_watchlists(CrawlTables(spark, data_dir).watchlists)


def watchlist_substring_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currently listed products that match each watchlist term by substring."""
    tables = CrawlTables(spark, data_dir)
    return watchlists.build_substring_digest(tables.snapshot_rows, tables.watchlists)
