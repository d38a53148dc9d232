"""Extract category links from home page navigation menus and detect menu changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogwatch.functions.markup import TEXT, attribute, extract_elements
from catalogwatch.functions.text import normalize_whitespace, strip
from catalogwatch.functions.times import day_of
from catalogwatch.functions.urls import resolve_root_relative_link, strip_query
from catalogwatch.operators.joins import lookup
from catalogwatch.operators.ordering import (
    keep_first_occurrences,
    with_preceding_aggregates,
)
from catalogwatch.sources.workspace import materialize, repartition_small_input

# A menu anchor's CSS class is this prefix followed by its menu level.
MENU_CLASS = "b-categories_navigation-link_"
MENU_LEVELS = (1, 2, 3)
PREVIEW_LINKS = 250

_ANCHOR_SELECTOR = ", ".join(f"a.{MENU_CLASS}{level}[href]" for level in MENU_LEVELS)
_FIELDS = {"href": attribute("href"), "classes": attribute("class"), "text": TEXT}


def menu_links(home_pages: DataFrame) -> DataFrame:
    """Return one row per capture, menu level and URL, labelled by the first anchor with a non-empty href and text.

    ``link_no`` ranks a capture's links by level, then by document order. The first 250 are flagged
    ``in_preview``.
    """
    classes = F.split("anchor.classes", r"\s+")
    levels = F.array(
        *(
            F.when(F.array_contains(classes, f"{MENU_CLASS}{level}"), level)
            for level in MENU_LEVELS
        )
    )
    anchors = (
        repartition_small_input(home_pages)
        .select(
            "*",
            F.posexplode(extract_elements("html", _ANCHOR_SELECTOR, _FIELDS)).alias(
                "pos", "anchor"
            ),
        )
        .withColumns(
            {"href": strip("anchor.href"), "label": normalize_whitespace("anchor.text")}
        )
        .filter("href != '' AND label != ''")
        .select(
            "capture_id",
            "site",
            "pos",
            "label",
            resolve_root_relative_link("url", "href").alias("url"),
            F.explode(F.array_compact(levels)).alias("menu_level"),
        )
        .withColumn("place", F.struct("menu_level", "pos"))
    )
    return keep_first_occurrences(
        anchors, ["capture_id"], ["menu_level", "url"], "place", "link_no"
    ).selectExpr(
        "capture_id",
        "menu_level",
        "url",
        "site",
        "label",
        "link_no",
        f"link_no <= {PREVIEW_LINKS} AS in_preview",
    )


def _normalize_category_url(url_col: str) -> Column:
    return F.rtrim(strip_query(url_col), F.lit("/")).alias("address")


def diff_menus(
    links: DataFrame, home_pages: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return the links ``ADDED``, ``DROPPED`` or ``RENAMED`` between a site's consecutive menu captures.

    Captures without links, such as block pages, are skipped. ``is_tracked`` indicates whether one
    of the site's listings already crawls the URL.
    """
    links = materialize(
        links.select("capture_id", "menu_level", "url", "label", "link_no"),
        "menu-links",
    )
    order_cols = ["fetched_at", "capture_id"]
    captures = home_pages.select("site", *order_cols).join(
        links.filter("link_no = 1"), "capture_id", "left_semi"
    )
    compared_captures = (
        with_preceding_aggregates(
            captures,
            ["site"],
            order_cols,
            day_of("fetched_at"),
            maxima={"before": F.struct(*order_cols)},
        )
        .filter("before IS NOT NULL")
        .selectExpr(
            "site",
            "capture_id",
            "explode(array(before.capture_id, capture_id)) AS shown_in",
        )
    )
    tracked_urls = listings.select(
        "site", _normalize_category_url("base_url"), F.lit(True).alias("tracked")
    ).distinct()
    link_key = ["capture_id", "menu_level", "url", "site"]
    return (
        links.withColumnRenamed("capture_id", "shown_in")
        .join(compared_captures, "shown_in")
        .groupBy(*link_key)
        .agg(
            F.expr("max(label) FILTER (WHERE shown_in != capture_id) AS label_old"),
            F.expr("max(label) FILTER (WHERE shown_in = capture_id) AS label_new"),
        )
        .filter("NOT label_old <=> label_new")
        .select("*", _normalize_category_url("url"))
        .transform(lookup, tracked_urls, ["site", "address"], "left")
        .selectExpr(
            *link_key,
            "CASE WHEN label_old IS NULL THEN 'ADDED' WHEN label_new IS NULL THEN 'DROPPED' ELSE 'RENAMED' END"
            " AS change_type",
            "label_old",
            "label_new",
            "tracked IS NOT NULL AS is_tracked",
        )
    )
