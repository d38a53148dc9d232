"""Queries that replay a streaming job over a directory of crawl tables and return its final table."""

from pyspark.sql import DataFrame, SparkSession
from catalogwatch.sources.schemas import PAGE_KEY, ROW_KEY, PRICES, RUN_KEY
from catalogwatch.sources.store import create_scratch_store
from catalogwatch.sources.tables import CrawlTables
from catalogwatch.sources.workspace import repartition_small_input
from catalogwatch.streaming import fetches, prices, products
from catalogwatch.streaming.arrivals import ReplaySource, replay


def _fetches(tables: CrawlTables) -> ReplaySource:
    return ReplaySource(tables.page_fetches, "logged_at")


def _page_replay_source(tables: CrawlTables) -> ReplaySource:
    return ReplaySource(repartition_small_input(tables.page_fetches), "logged_at")


def _tiles(tables: CrawlTables, *columns: str) -> ReplaySource:
    return ReplaySource(
        tables.browser_tiles.select(*ROW_KEY, "seen_at", "stale", *columns), "seen_at"
    )


def _snapshot_replay_source(tables: CrawlTables, *columns: str) -> ReplaySource:
    return ReplaySource(
        tables.snapshot_rows.select(*ROW_KEY, "loaded_at", "product_id", *columns),
        "loaded_at",
    )


def stream_page_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract products from offset pages as they arrive, deduplicating redelivered pages."""
    tables = CrawlTables(spark, data_dir)
    store = create_scratch_store(spark, "page-extraction")
    replay(
        lambda stream_df: products.page_extraction(stream_df, store),
        _page_replay_source(tables),
    )
    return store.read(products.PRODUCT_ROWS.name).select(
        "fetch_id", "pos", *PAGE_KEY, "product_id", "name", "brand", *PRICES, "enlace"
    )


def stream_tile_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's first appearance in a browser run, regardless of tile arrival order."""
    tables = CrawlTables(spark, data_dir)
    store = create_scratch_store(spark, "tile-dedup")
    replay(
        lambda stream_df: products.first_appearances(stream_df, store),
        _tiles(tables, "data_pid", "links"),
    )
    return store.read(products.KEPT_TILES.name)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure and throttling metrics per site in ten-minute sliding windows."""
    tables = CrawlTables(spark, data_dir)
    store = create_scratch_store(spark, "fetch-health")
    replay(
        lambda stream_df: fetches.fetch_health(stream_df, tables.listings, store),
        _fetches(tables),
    )
    return store.read(fetches.FETCH_HEALTH.name)


def stream_outage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's outages: sessions of three or more failed fetches in close succession."""
    tables = CrawlTables(spark, data_dir)
    store = create_scratch_store(spark, "outages")
    replay(
        lambda stream_df: fetches.outage_sessions(stream_df, store), _fetches(tables)
    )
    return store.read(fetches.OUTAGES.name)


def stream_page_tile_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loaded browser page with counts of the tiles seen before the deadline."""
    tables = CrawlTables(spark, data_dir)
    store = create_scratch_store(spark, "page-tiles")
    replay(
        lambda fetches_df, tiles_df: fetches.page_tile_counts(
            fetches_df, tiles_df, store
        ),
        ReplaySource(tables.page_fetches.drop("html"), "logged_at"),
        _tiles(tables, "fetch_id"),
    )
    return store.read(fetches.PAGE_TILES.name)


def stream_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale price change feed, including corrections from late snapshots."""
    tables = CrawlTables(spark, data_dir)
    store = create_scratch_store(spark, "price-changes")
    replay(
        lambda stream_df: prices.price_changes(stream_df, store),
        _snapshot_replay_source(tables, "sale_price"),
    )
    return store.read(prices.PRICE_CHANGES.name)


def stream_watchlist_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for deep discounts on watched brands, one per subscriber, product and price."""
    tables = CrawlTables(spark, data_dir)
    store = create_scratch_store(spark, "deal-alerts")
    source = _snapshot_replay_source(tables, "brand", "sale_price", "discount_pct")
    replay(
        lambda stream_df: prices.watchlist_alerts(stream_df, tables.watchlists, store),
        source,
    )
    return store.read(prices.ALERTS.name)


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest and lowest price per site and product."""
    tables = CrawlTables(spark, data_dir)
    store = create_scratch_store(spark, "latest-prices")
    source = _snapshot_replay_source(tables, "sale_price", "discount_pct")
    replay(
        lambda stream_df: prices.latest_prices(stream_df, tables.listings, store),
        source,
    )
    return store.read(prices.LATEST_PRICES.name).drop("page_idx", "pos")
