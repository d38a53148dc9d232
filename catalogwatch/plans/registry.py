"""Register requested URLs as listings, each with its own history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogwatch.functions.urls import slug
from catalogwatch.plans.pages import (
    plan_json_parameter_pages,
    plan_numbered_pages,
    plan_offset_pages,
)
from catalogwatch.sources.schemas import LISTINGS, conform_to_schema
from catalogwatch.sources.workspace import materialize

HTTP_URL_PATTERN = "(?i)^https?://([^/?#]+)"
NEW_LISTING_RUNNER = "jsonfirst"
NEW_LISTING_MAX_PAGES = 10

_DIGEST_DIGITS = 20


def new_listings(urls: DataFrame, listings: DataFrame) -> DataFrame:
    """Create a listing for each distinct ``base_url`` that is not already in ``listings``.

    The prefix combines the URL's slug with a hash of the full URL, so searches and shops with the same path do
    not share a history, and a prefix never depends on which other URLs are requested.
    """
    candidates = urls.join(listings, "base_url", "left_anti").withColumns(
        {
            "prefix": F.concat_ws(
                "_",
                slug("base_url"),
                F.substring(F.sha2("base_url", 256), 1, _DIGEST_DIGITS),
            ),
            "site": F.lower(F.regexp_extract("base_url", HTTP_URL_PATTERN, 1)),
            "category": slug("base_url"),
            "runner": F.lit(NEW_LISTING_RUNNER),
            "max_pages": F.lit(NEW_LISTING_MAX_PAGES),
        }
    )
    existing_prefixes = listings.selectExpr("prefix", "true AS is_taken")
    while True:
        candidates = materialize(
            conform_to_schema(candidates, LISTINGS).join(
                existing_prefixes, "prefix", "left"
            ),
            "new-listings",
        )
        if candidates.filter("is_taken").isEmpty():
            return conform_to_schema(candidates, LISTINGS)
        candidates = candidates.withColumn(
            "prefix", F.expr("if(is_taken, concat(prefix, '_'), prefix)")
        )


def plan_all_pages(listings: DataFrame) -> DataFrame:
    """Return the ``prefix``, ``page_idx`` and ``page_url`` of every page. Unknown runners get only the first page."""
    unknown_runner_listings = listings.filter(
        "runner NOT IN ('offset', 'raw', 'search', 'jsonfirst')"
    )
    return (
        unknown_runner_listings.selectExpr(
            "prefix", "0 AS page_idx", "base_url AS page_url"
        )
        .union(plan_offset_pages(listings).select("prefix", "page_idx", "url"))
        .union(plan_numbered_pages(listings).select("prefix", "page_idx", "url"))
        .union(
            plan_json_parameter_pages(listings).selectExpr(
                "prefix", "page_num - 1", "url"
            )
        )
    )
