"""Jobs for browser-scraped product tiles (jsonfirst and DOM). Stale tiles are skipped and counted."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogwatch.extraction.browser import parse_dom_products, parse_jsonfirst_products
from catalogwatch.functions.prices import BIG_DISCOUNT
from catalogwatch.jobs.backlog import Backlog, DiffPolicy, RunOptions
from catalogwatch.jobs.reports import RUNS, Report
from catalogwatch.jobs.selection import select
from catalogwatch.operators.attempts import get_last_attempts
from catalogwatch.operators.diff import DOM_RULE, STRICT_RULE
from catalogwatch.operators.pagination import next_page_offers
from catalogwatch.operators.walks import (
    PaginationResult,
    paginate_by_next_links,
    paginate_until_no_new_products,
)
from catalogwatch.operators.watchlists import (
    get_alert_candidates,
    find_casefold_matches,
    find_exact_matches,
    rank_alerts,
)
from catalogwatch.plans.pages import page_number
from catalogwatch.sources.schemas import PAGE_KEY, RUN_KEY
from catalogwatch.sources.store import Store
from catalogwatch.sources.tables import CrawlTables
from catalogwatch.sources.workspace import (
    materialize,
    repartition_small_input,
    temporary_tables,
)

JSONFIRST_POLICY = DiffPolicy(STRICT_RULE, skips_unreadable=True)
DOM_POLICY = DiffPolicy(DOM_RULE, reports_empty=True)


def _get_page_products(pages: DataFrame, products: DataFrame) -> DataFrame:
    """Return the products on the given pages, with each page's URL and load time."""
    page_metadata = pages.selectExpr(
        *PAGE_KEY, "url AS page_url", "logged_at AS loaded_at"
    )
    return materialize(products.join(page_metadata, list(PAGE_KEY)), "tiles")


def _build_snapshots(backlog: Backlog, pagination: PaginationResult) -> DataFrame:
    return backlog.with_settings(pagination.rows).withColumn("page_num", page_number())


def _with_stale_counts(report: Report, tiles: DataFrame) -> Report:
    stale_counts = (
        tiles.filter("stale")
        .groupBy(*RUN_KEY)
        .agg(F.expr("count(DISTINCT page_idx, pos) AS n_stale"))
    )
    return replace(
        report,
        runs=report.runs.join(stale_counts, list(RUN_KEY), "left").fillna(
            0, ["n_stale"]
        ),
    )


@temporary_tables()
def run_jsonfirst_catalog(
    tables: CrawlTables,
    store: Store,
    prefixes: Sequence[str] | None = None,
    options: RunOptions = RunOptions(),
    threshold: float = BIG_DISCOUNT,
    patience: int = 1,
) -> DataFrame:
    """Publish pending runs parsed from analytics payloads and return the run summaries.

    Processes the listings in ``prefixes``, or all listings by default. Pagination stops after
    ``patience`` consecutive pages with no new products. The diff is strict and lists the changed
    fields. Watchlist hits are ranked by brand, then by discount descending; ``threshold`` is the
    default for watchlists that do not set one. Reports are promoted before the history table, so
    a snapshot never appears in the history without its report.
    """
    tables = select(tables, "jsonfirst", "prefix", prefixes)
    backlog = Backlog(tables, store, "jsonfirst", options)
    if backlog.is_settled():
        return store.read(RUNS.name)

    fetches, tiles = map(
        backlog.on_its_days, (tables.page_fetches, tables.browser_tiles)
    )
    pages = backlog.within_cap(get_last_attempts(fetches, "url", "logged_at"))
    pagination = paginate_until_no_new_products(
        pages,
        _get_page_products(
            pages, parse_jsonfirst_products(repartition_small_input(tiles))
        ),
        patience,
    )
    report = backlog.compare(_build_snapshots(backlog, pagination), JSONFIRST_POLICY)
    hits = rank_alerts(
        find_exact_matches(
            get_alert_candidates(report.differences), tables.watchlists, threshold
        )
    )
    hits = hits.sortWithinPartitions("change_type", "watchlist_id", "stamp", "alert_no")
    store.publish(
        _with_stale_counts(report, tiles).tables(threshold, hits), "jsonfirst"
    )
    return store.read(RUNS.name)


@temporary_tables()
def run_dom_catalog(
    tables: CrawlTables,
    store: Store,
    presets: Sequence[str] | None = None,
    urls: Sequence[str] | None = None,
    options: RunOptions = RunOptions(),
    threshold: float = BIG_DISCOUNT,
) -> DataFrame:
    """Publish pending DOM runs and return the run summaries.

    Selects listings by ``urls`` if given, otherwise by the categories in ``presets``, otherwise all.
    Pagination follows next-page links. A page with no tiles aborts the run, and only its summary is
    written. An empty snapshot marks every product as REMOVED. ``threshold`` is the cutoff for big
    discounts and the default for watchlists that do not set one.
    """
    tables = (
        select(tables, "dom", "base_url", urls)
        if urls
        else select(tables, "dom", "category", presets)
    )
    backlog = Backlog(tables, store, "dom", options)
    if backlog.is_settled():
        return store.read(RUNS.name)

    fetches, tiles = map(
        backlog.on_its_days, (tables.page_fetches, tables.browser_tiles)
    )
    pages_with_tiles = tiles.selectExpr(*PAGE_KEY, "true AS has_tiles").distinct()
    page_links = next_page_offers(fetches, "url", "logged_at").join(
        pages_with_tiles, list(PAGE_KEY), "left"
    )
    pages = backlog.within_cap(page_links.fillna(False, ["has_tiles"]))
    pagination = paginate_by_next_links(
        pages,
        _get_page_products(pages, parse_dom_products(repartition_small_input(tiles))),
    )
    report = backlog.compare(
        _build_snapshots(backlog, pagination),
        DOM_POLICY,
        aborted=pagination.ends.filter("aborted"),
    )
    hits = find_casefold_matches(
        get_alert_candidates(report.differences), tables.watchlists, threshold
    )
    store.publish(_with_stale_counts(report, tiles).tables(threshold, hits), "dom")
    return store.read(RUNS.name)
