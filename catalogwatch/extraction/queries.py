"""Extraction queries over a directory of crawl tables. Duplicate pages and tiles are counted once."""

from pyspark.sql import DataFrame, SparkSession

from catalogwatch.extraction import browser, menus, offset, search
from catalogwatch.sources.schemas import ROW_KEY
from catalogwatch.sources.tables import CrawlTables
from catalogwatch.sources.workspace import materialize_parsed, repartition_small_input


def _pages(tables: CrawlTables, condition: str) -> DataFrame:
    return repartition_small_input(tables.page_fetches.filter(condition))


def _deduplicate_tiles(tiles: DataFrame) -> DataFrame:
    return materialize_parsed(tiles, "tiles").distinct().filter("pos IS NOT NULL")


def extract_offset_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one typed product row per tile from successfully fetched offset pages."""
    return _deduplicate_tiles(
        offset.offset_tiles(
            _pages(CrawlTables(spark, data_dir), offset.OFFSET_PAGE_FILTER), "fetch_id"
        )
    )


def extract_search_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each tile's IDs, text fields, links and availability from successfully fetched search pages."""
    tables = CrawlTables(spark, data_dir)
    tiles = _deduplicate_tiles(
        search.parse_search_descriptions(
            _pages(tables, search.SEARCH_PAGE_FILTER), "prefix", "fetch_id"
        )
    )
    return search.with_default_brand(tiles, tables.listings).drop("prefix")


def extract_search_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each tile's prices from successfully fetched search pages."""
    return _deduplicate_tiles(
        search.parse_search_prices(
            _pages(CrawlTables(spark, data_dir), search.SEARCH_PAGE_FILTER), "fetch_id"
        )
    )


def extract_jsonfirst_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one product row per non-stale browser tile, preferring its analytics payload."""
    products = browser.parse_jsonfirst_products(
        repartition_small_input(CrawlTables(spark, data_dir).browser_tiles)
    )
    return products.select(*ROW_KEY, *browser.JSONFIRST_COLUMNS).distinct()


def extract_dom_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one product row per non-stale browser tile, using its displayed prices."""
    products = browser.parse_dom_products(
        repartition_small_input(CrawlTables(spark, data_dir).browser_tiles)
    )
    return products.select(*ROW_KEY, *browser.DOM_COLUMNS).distinct()


def analytics_payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of browser tiles in each analytics payload class, per run."""
    return browser.audit_payloads(
        repartition_small_input(CrawlTables(spark, data_dir).browser_tiles)
    )


def infer_product_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gender of each stored product row and the source it was derived from."""
    tables = CrawlTables(spark, data_dir)
    return (
        search.with_gender(tables.snapshot_rows, tables.listings)
        .select(*ROW_KEY, "gender", "basis")
        .distinct()
    )


def menu_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories added to, dropped from or renamed in each site's menu."""
    tables = CrawlTables(spark, data_dir)
    return menus.diff_menus(
        menus.menu_links(tables.home_pages), tables.home_pages, tables.listings
    )
