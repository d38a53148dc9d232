"""Analyze a run's pages: detect products, block pages, the end of results and next-page links."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogwatch.extraction.browser import tile_identity
from catalogwatch.functions.markup import (
    IGNORED_MARKUP_PATTERN,
    TAG_NAME,
    TEXT,
    attribute,
    first,
    extract_elements,
)
from catalogwatch.functions.text import contains_any
from catalogwatch.operators.attempts import get_browser_attempts, get_last_attempts
from catalogwatch.operators.ordering import (
    page_block,
    with_preceding_aggregates,
    with_streak,
)
from catalogwatch.sources.schemas import PAGE_KEY, ROW_KEY, RUN_KEY
from catalogwatch.sources.workspace import materialize

# Lowercase phrases that identify a block page, an end-of-results page and a bot challenge.
BLOCK_MARKERS = (
    "access denied",
    "request blocked",
    "unusual traffic",
    "i am not a robot",
    "captcha",
    "/cdn-cgi/",
)
END_MARKERS = (
    "no se encontraron",
    "sin resultados",
    "0 resultados",
    "ningún resultado",
)
CHALLENGE_TITLE = "just a moment"
CHALLENGE_MARKER = "cloudflare"

_ENABLED_SELECTOR = ":not([hidden]):not([disabled])"
_CONTROLS_SELECTOR = f"a{_ENABLED_SELECTOR}, button{_ENABLED_SELECTOR}"
_CONTROL_FIELDS = {
    "tag": TAG_NAME,
    "text": TEXT,
    "rel": attribute("rel"),
    "label": attribute("aria-label"),
    "classes": attribute("class"),
    "pager": attribute("data-js-pagination-link"),
    "page_number": attribute("data-page-number"),
    "arrow": first(f"i.i-arrow-right-after{_ENABLED_SELECTOR}", TAG_NAME),
}

# SQL predicates that identify a control `c` as a next-page link, most reliable first.
NEXT_PAGE_RULES = {
    "rel": "c.tag = 'a' AND c.rel = 'next'",
    "aria": "c.tag = 'a' AND (contains(c.label, 'Siguiente') OR contains(c.label, 'Next'))",
    "pagination": (
        "c.tag = 'a' AND c.pager IS NOT NULL AND (c.page_number IS NOT NULL"
        r" OR array_contains(split(c.classes, r'\s+'), 'b-pagination-elements_next'))"
    ),
    "icon": "c.tag = 'a' AND c.arrow IS NOT NULL",
    "text": "contains(lower(c.text), 'siguiente') OR lower(c.text) = 'next'",
}


def count_tiles_per_page(tiles: DataFrame) -> DataFrame:
    """Count tiles as ``n_tiles`` for each page that has any, including stale tiles."""
    return tiles.groupBy(*PAGE_KEY).agg(F.expr("count(DISTINCT pos) AS n_tiles"))


def _is_challenge(html_lower: Column) -> Column:
    title = F.regexp_extract(
        F.regexp_replace(html_lower, f"(?s){IGNORED_MARKUP_PATTERN}", ""),
        r"(?s)<title(?:\s[^>]*)?>(.*?)(?:</title|\z)",
        1,
    )
    return html_lower.contains(CHALLENGE_MARKER) | (
        html_lower.contains(CHALLENGE_TITLE) & title.contains(CHALLENGE_TITLE)
    )


def classify_pages(fetches: DataFrame, tiles: DataFrame) -> DataFrame:
    """Classify each browser page as ``ok``, ``blocked``, ``end`` or ``empty``, and flag bot challenges.

    A page with products is ``ok`` regardless of markers, because normal pages can mention captchas too.
    """
    html_lower = F.col("lowered")
    marker_status = (
        F.when(contains_any(html_lower, BLOCK_MARKERS), "blocked")
        .when(contains_any(html_lower, END_MARKERS), "end")
        .otherwise("empty")
    )
    classified_attempts = (
        get_browser_attempts(fetches)
        .withColumn("lowered", F.expr("lower(nvl(html, ''))"))
        .withColumns({"looks": marker_status, "challenge": _is_challenge(html_lower)})
    )
    return (
        get_last_attempts(classified_attempts, "looks", "challenge")
        .join(count_tiles_per_page(tiles), list(PAGE_KEY), "left")
        .selectExpr(
            *PAGE_KEY,
            "nvl(n_tiles, 0) AS n_tiles",
            "if(n_tiles IS NULL, looks, 'ok') AS page_status",
            "n_tiles IS NULL AND challenge AS challenge",
        )
    )


def next_page_offers(fetches: DataFrame, *columns: str) -> DataFrame:
    """Return each browser page's first matching ``next_rule``, ``has_next``, and the given fetch ``columns``."""
    first_matching_rule = F.coalesce(
        *(
            F.when(F.expr(f"exists(controls, c -> {predicate})"), rule)
            for rule, predicate in NEXT_PAGE_RULES.items()
        )
    )
    classified_attempts = (
        get_browser_attempts(fetches)
        .withColumn(
            "controls", extract_elements("html", _CONTROLS_SELECTOR, _CONTROL_FIELDS)
        )
        .withColumn("next_rule", first_matching_rule)
    )
    return get_last_attempts(classified_attempts, "next_rule", *columns).withColumn(
        "has_next", F.isnotnull("next_rule")
    )


def flag_reachable_pages(fetches: DataFrame) -> DataFrame:
    """Return :func:`next_page_offers` with ``reached``: whether following next-page links leads to the page."""
    next_links = materialize(next_page_offers(fetches), "next-page-offers")
    with_dead_ends = with_preceding_aggregates(
        next_links,
        RUN_KEY,
        ["page_idx"],
        page_block(),
        sums={"dead_ends": F.expr("int(NOT has_next)")},
    )
    return with_dead_ends.selectExpr(*next_links.columns, "dead_ends = 0 AS reached")


def page_yields(pages: DataFrame, tiles: DataFrame, key: Column) -> DataFrame:
    """Count the products first seen on each page, by ``key``, and simulate early stopping of the crawl.

    ``visited_1`` and ``visited_2`` indicate whether the page is reached by a crawler that stops after one or two
    consecutive pages with no new products, respectively. Both inputs may contain duplicates.
    """
    keyed_tiles = tiles.select(*ROW_KEY, key.alias("key")).distinct()
    first_seen = (
        keyed_tiles.filter("key IS NOT NULL")
        .groupBy(*RUN_KEY, "key")
        .agg(F.min("page_idx").alias("page_idx"))
    )
    page_counts = (
        pages.selectExpr(*PAGE_KEY, "0 AS tile", "0 AS new")
        .unionByName(keyed_tiles.selectExpr(*PAGE_KEY, "1 AS tile", "0 AS new"))
        .unionByName(first_seen.selectExpr(*PAGE_KEY, "0 AS tile", "1 AS new"))
        .groupBy(*PAGE_KEY)
        .agg(F.sum("tile").alias("n_tiles"), F.sum("new").alias("n_new"))
    )
    streaks = with_streak(
        materialize(page_counts, "page-yields"),
        RUN_KEY,
        ["page_idx"],
        page_block(),
        F.expr("n_new = 0"),
        "empty_streak",
    )
    with_max_streak = with_preceding_aggregates(
        streaks,
        RUN_KEY,
        ["page_idx"],
        page_block(),
        maxima={"longest": F.col("empty_streak")},
    )
    return with_max_streak.selectExpr(
        *streaks.columns,
        "nvl(longest, 0) < 1 AS visited_1",
        "nvl(longest, 0) < 2 AS visited_2",
    )


def flag_stalled_pages(fetches: DataFrame, tiles: DataFrame) -> DataFrame:
    """Flag browser pages where neither the URL nor the first product changed from the previous page."""
    first_keys = (
        tiles.groupBy(*PAGE_KEY)
        .agg(
            F.expr(
                "min_by(struct(stale, analytics, slice(links, 1, 1) AS links), pos) AS tile"
            )
        )
        .select(*PAGE_KEY, "tile.*")
        .filter("NOT stale")
        .select(*PAGE_KEY, tile_identity().alias("first_key"))
    )
    pages = get_last_attempts(get_browser_attempts(fetches), "url").join(
        first_keys, list(PAGE_KEY), "left"
    )
    with_previous_page = with_preceding_aggregates(
        materialize(pages, "first-tiles"),
        RUN_KEY,
        ["page_idx"],
        page_block(),
        maxima={"before": F.struct("page_idx", "url", "first_key")},
    )
    return with_previous_page.selectExpr(
        *PAGE_KEY,
        "first_key",
        "url <=> before.url AND nvl(first_key = before.first_key, true) AS stalled",
    )
