"""Crawl plan queries for the listings in a directory of crawl tables."""

from pyspark.sql import DataFrame, SparkSession

from catalogwatch.history.backfill import summarize_runs, with_baselines
from catalogwatch.operators.snapshots import get_stored_product_runs
from catalogwatch.plans import pages
from catalogwatch.plans.priorities import rank_by_expected_changes
from catalogwatch.sources.tables import CrawlTables
from catalogwatch.sources.workspace import materialize


def offset_page_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every page URL of the offset-paginated listings, with the number of products skipped between pages."""
    return pages.plan_offset_pages(CrawlTables(spark, data_dir).listings)


def numbered_page_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every page URL of the search listings."""
    return pages.plan_numbered_pages(CrawlTables(spark, data_dir).listings)


def json_param_page_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every page URL of the listings paginated through a JSON query parameter."""
    return pages.plan_json_parameter_pages(CrawlTables(spark, data_dir).listings)


def url_prefix_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history name derived from each listing's URL and whether it collides within the site."""
    return pages.flag_history_name_collisions(CrawlTables(spark, data_dir).listings)


def recrawl_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each site's listings by the number of changes per page that a recrawl is expected to find."""
    tables = CrawlTables(spark, data_dir)
    runs = with_baselines(
        get_stored_product_runs(tables.crawl_runs, tables.listings),
        tables.snapshot_rows,
    )
    return rank_by_expected_changes(
        summarize_runs(materialize(runs, "baselines"), tables.snapshot_rows), tables
    )
