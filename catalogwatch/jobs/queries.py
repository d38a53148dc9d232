"""Run jobs end to end on a directory of crawl tables. Each publishes to a new scratch store in the shared directory."""

from pyspark.sql import DataFrame, SparkSession

from catalogwatch.functions.products import product_key
from catalogwatch.functions.times import format_month
from catalogwatch.jobs import alerts, browser, offset, planning, raw, search
from catalogwatch.jobs.fetched import resolve_pages, get_resolved_tiles
from catalogwatch.operators.pagination import page_yields
from catalogwatch.operators.watchlists import ALERT_COLUMNS
from catalogwatch.sources.schemas import ROW_KEY, PRICES, RUN_KEY
from catalogwatch.sources.store import create_scratch_store
from catalogwatch.sources.tables import CrawlTables

_DIFF_COUNT_COLUMNS = ("n_new", "n_changed", "n_removed")


def offset_catalog_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending offset run's snapshot size and diff counts against the previous snapshot."""
    summaries = offset.run_offset_catalog(
        CrawlTables(spark, data_dir), create_scratch_store(spark, "offset-catalog")
    )
    return summaries.select(
        *RUN_KEY, "prev_stamp", "n_rows", "n_big", *_DIFF_COUNT_COLUMNS
    )


def all_categories_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new and changed products of all pending offset runs, tagged with batch and category."""
    store = create_scratch_store(spark, "all-categories")
    offset.run_all_categories(CrawlTables(spark, data_dir), store)
    return offset.read_consolidated(store)


def offset_page_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tile and new-product counts per offset page, and where a lack of new products would stop each run."""
    parsed_attempts = offset.parse_offset_attempts(
        CrawlTables(spark, data_dir).page_fetches.filter("runner = 'offset'")
    )
    pages = resolve_pages(parsed_attempts)
    return page_yields(pages, get_resolved_tiles(parsed_attempts, pages), product_key())


def raw_listing_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending raw run's card count and stop reason."""
    summaries = raw.run_raw_listings(
        CrawlTables(spark, data_dir), create_scratch_store(spark, "raw-listings")
    )
    return summaries.drop("n_failed_pages")


def jsonfirst_catalog_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending jsonfirst run's snapshot size, diff counts and alert count."""
    summaries = browser.run_jsonfirst_catalog(
        CrawlTables(spark, data_dir), create_scratch_store(spark, "jsonfirst-catalog")
    )
    return summaries.select(
        *RUN_KEY, "prev_stamp", "n_rows", *_DIFF_COUNT_COLUMNS, "n_alerts"
    )


def dom_catalog_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending DOM run's aborted flag, snapshot size, diff counts and alert count."""
    summaries = browser.run_dom_catalog(
        CrawlTables(spark, data_dir), create_scratch_store(spark, "dom-catalog")
    )
    return summaries.select(
        *RUN_KEY, "aborted", "n_rows", "n_big", *_DIFF_COUNT_COLUMNS, "n_alerts"
    )


def watchlist_exact_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full history and return the alerts for watched brands, in report order."""
    replayed_alerts = alerts.replay_alerts(
        CrawlTables(spark, data_dir), create_scratch_store(spark, "alerts")
    )
    return replayed_alerts.select(
        "watchlist_id", "stamp", "change_type", "alert_no", *ALERT_COLUMNS
    )


def discover_menu_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category links in the menu of every captured home page."""
    return planning.discover_links(
        CrawlTables(spark, data_dir), create_scratch_store(spark, "menu-links")
    )


def collect_crawl_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct start URLs of every manual crawl request, in the order requested."""
    return planning.collect_urls(
        CrawlTables(spark, data_dir), create_scratch_store(spark, "start-urls")
    )


def register_crawl_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages to crawl for every requested URL, registering a listing for URLs that have none."""
    return planning.register_urls(
        CrawlTables(spark, data_dir), create_scratch_store(spark, "registry")
    )


def resume_crawl_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page ranges that pending runs still have to fetch."""
    return planning.plan_resumption(
        CrawlTables(spark, data_dir), create_scratch_store(spark, "worklist")
    )
