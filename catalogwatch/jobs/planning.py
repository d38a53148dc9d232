"""Crawl planning jobs. They do not fetch pages, and each overwrites its previous output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogwatch.extraction.menus import menu_links
from catalogwatch.functions.urls import slug
from catalogwatch.operators.joins import lookup
from catalogwatch.plans.registry import HTTP_URL_PATTERN, new_listings, plan_all_pages
from catalogwatch.plans.requests import (
    build_manual_request,
    requested_items,
    validate_requests,
    start_urls,
)
from catalogwatch.plans.worklist import find_missing_page_ranges
from catalogwatch.sources.published import Table
from catalogwatch.sources.store import Store
from catalogwatch.sources.tables import CrawlTables
from catalogwatch.sources.workspace import materialize, temporary_tables

MENU_LINKS = Table("menu_links", whole=True)
LINK_COUNTS = Table("link_counts", whole=True)
START_URLS = Table("start_urls", whole=True)
REQUEST_REVIEWS = Table("request_reviews", whole=True)
WORKLIST = Table("worklist", whole=True)
REGISTERED_LISTINGS = Table("listings")
PAGE_PLAN = Table("page_plan", whole=True)
REJECTED_URLS = Table("set_aside_urls", whole=True)


@temporary_tables()
def discover_links(tables: CrawlTables, store: Store) -> DataFrame:
    """Publish and return the category links on the captured home pages; also publish counts per capture."""
    links = materialize(menu_links(tables.home_pages), "menu-links")
    links_per_capture = links.groupBy("capture_id").agg(F.expr("count(*) AS n_links"))
    link_counts = (
        tables.home_pages.select("capture_id", "site")
        .join(links_per_capture, "capture_id", "left")
        .fillna(0, ["n_links"])
    )
    store.publish({MENU_LINKS: links, LINK_COUNTS: link_counts}, "menu-links")
    return store.read(MENU_LINKS.name)


def collect_urls(tables: CrawlTables, store: Store) -> DataFrame:
    """Publish and return the start URLs of the crawl requests.

    ``request_reviews`` lists each request's unknown presets and marks requests with no URLs as refused.
    """
    items = requested_items(tables.crawl_requests, tables.listings)
    validation_results = validate_requests(tables.crawl_requests, items)
    store.publish(
        {START_URLS: start_urls(items), REQUEST_REVIEWS: validation_results},
        "start-urls",
    )
    return store.read(START_URLS.name)


@temporary_tables()
def register_urls(
    tables: CrawlTables,
    store: Store,
    site: str | None = None,
    url_file: str | None = None,
    url: Sequence[str] = (),
    preset: Sequence[str] = (),
    search: Sequence[str] = (),
) -> DataFrame:
    """Ensure every requested URL has a listing, then publish and return the page plan.

    The request is built from the arguments, falling back to ``crawl_requests`` if none are given. URLs without a
    listing are added idempotently to the store's ``listings``; see :func:`with_registered_listings`. Invalid URLs
    are written to ``set_aside_urls``, and ``request_reviews`` lists unknown presets and requests with no URLs.
    """
    store.finish_promotion()
    request_args = url_file, url, preset, search
    requests = (
        build_manual_request(tables.spark, site, *request_args)
        if any(request_args)
        else tables.crawl_requests
    )
    items = materialize(requested_items(requests, tables.listings), "requested-items")
    urls = items.filter("url IS NOT NULL").groupBy(F.col("url").alias("base_url"))
    urls = materialize(
        urls.agg(F.count_distinct("request_id").alias("n_requests")), "requested-urls"
    )
    is_valid_url = F.col("base_url").rlike(HTTP_URL_PATTERN)

    existing_listings = with_registered_listings(tables, store).listings
    added_listings = new_listings(urls.filter(is_valid_url), existing_listings)
    input_prefixes = tables.listings.selectExpr("prefix", "false AS is_new")
    listings = (
        existing_listings.unionByName(added_listings)
        .join(input_prefixes, "prefix", "left")
        .fillna({"is_new": True})
    )
    selected = listings.groupBy("base_url").agg(
        F.min_by(F.struct("*"), F.struct("is_new", "prefix")).alias("listing")
    )
    selected = materialize(
        selected.select("listing.*").join(urls.filter(is_valid_url), "base_url"),
        "requested-listings",
    )
    plan = lookup(
        plan_all_pages(selected),
        selected.withColumn("slug", slug("base_url")),
        "prefix",
    ).select(
        "base_url",
        "page_idx",
        "page_url",
        "prefix",
        "slug",
        "site",
        "runner",
        "is_new",
        "n_requests",
    )
    validation_tables = {
        REJECTED_URLS: urls.filter(~is_valid_url),
        REQUEST_REVIEWS: validate_requests(requests, items),
    }
    store.publish(
        {REGISTERED_LISTINGS: added_listings, PAGE_PLAN: plan} | validation_tables,
        "registration",
    )
    return store.read(PAGE_PLAN.name)


def with_registered_listings(tables: CrawlTables, store: Store) -> CrawlTables:
    """Return ``tables`` extended with the listings that :func:`register_urls` added to ``store``."""
    if not store.has(REGISTERED_LISTINGS.name):
        return tables
    added_listings = store.read(REGISTERED_LISTINGS.name).join(
        tables.listings, "prefix", "left_anti"
    )
    return tables.replacing(listings=tables.listings.unionByName(added_listings))


@temporary_tables()
def plan_resumption(tables: CrawlTables, store: Store) -> DataFrame:
    """Publish and return the page ranges that the pending runs still have to fetch."""
    worklist = find_missing_page_ranges(
        tables.crawl_runs, tables.listings, tables.page_fetches
    )
    store.publish({WORKLIST: worklist}, "worklist")
    return store.read(WORKLIST.name)
