"""Expand manual crawl requests into start URLs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogwatch.errors import Refused
from catalogwatch.functions.text import split_list
from catalogwatch.functions.urls import build_search_url
from catalogwatch.operators.joins import lookup
from catalogwatch.operators.ordering import keep_first_occurrences
from catalogwatch.sources.filesystem import FileSystem
from catalogwatch.sources.schemas import CRAWL_REQUESTS, conform_to_schema

# Sources of a request's URLs, in crawl order.
ORIGINS = ("file", "inline", "preset", "search")


def build_manual_request(
    spark: SparkSession,
    site: str | None,
    url_file: str | None,
    urls: Sequence[str],
    presets: Sequence[str],
    search_terms: Sequence[str],
) -> DataFrame:
    """Build a single-row crawl request. Presets and search terms require a ``site``."""
    if (presets or search_terms) and not site:
        raise Refused("presets and search terms need a site")
    if url_file and not FileSystem(spark, url_file).exists(url_file):
        raise Refused(f"no such file: {url_file}")
    values = {
        "site": site,
        "urls_file": url_file and FileSystem(spark, url_file).read_text(url_file),
        "urls": "\n".join(urls),
        "presets": ",".join(presets),
        "search_terms": "\n".join(search_terms),
    }
    request = (
        spark.range(1)
        .toDF("request_id")
        .withColumns({name: F.lit(value) for name, value in values.items()})
    )
    return conform_to_schema(request, CRAWL_REQUESTS)


def _parse_url_lines(column: str) -> Column:
    return F.filter(split_list(column, "[\r\n]"), lambda line: ~line.startswith("#"))


def requested_items(requests: DataFrame, listings: DataFrame) -> DataFrame:
    """Explode each request into items with their position and resolved ``url``, which is null for an unknown preset.

    A preset is the category of one of the site's listings.
    """
    items_by_origin = F.array(
        _parse_url_lines("urls_file"),
        _parse_url_lines("urls"),
        F.transform(split_list("presets", ","), lambda preset: F.lower(preset)),
        F.transform(
            split_list("search_terms", "[\n,;]"),
            lambda term: build_search_url("site", term),
        ),
    )
    preset_urls = listings.groupBy(
        "site", F.col("category").alias("item"), F.lit("preset").alias("origin")
    ).agg(F.min_by("base_url", "prefix").alias("base_url"))
    return (
        requests.select(
            "request_id",
            "site",
            F.posexplode(items_by_origin).alias("origin_no", "items"),
        )
        .select(
            "request_id",
            "site",
            "origin_no",
            F.posexplode("items").alias("pos", "item"),
        )
        .withColumn("origin", F.get(F.lit(list(ORIGINS)), "origin_no"))
        .transform(lookup, preset_urls, ["site", "origin", "item"], "left")
        .selectExpr(
            "request_id",
            "struct(origin_no, pos) AS place",
            "origin",
            "item",
            "if(origin = 'preset', base_url, item) AS url",
        )
    )


def start_urls(items: DataFrame) -> DataFrame:
    """Return each request's distinct URLs from :func:`requested_items`, numbered by first occurrence."""
    urls = keep_first_occurrences(
        items.filter("url IS NOT NULL"), ["request_id"], ["url"], "place", "url_no"
    )
    return urls.select("request_id", "url_no", "url", "origin")


def validate_requests(requests: DataFrame, items: DataFrame) -> DataFrame:
    """Return each request's ``unknown_presets`` and a ``refused`` flag, set if it resolves to no URLs."""
    item_summary = items.groupBy("request_id").agg(
        F.expr("count(url) > 0 AS has_urls"),
        F.expr("array_sort(collect_set(item) FILTER (WHERE url IS NULL)) AS unknown"),
    )
    return requests.join(item_summary, "request_id", "left").selectExpr(
        "request_id",
        "site",
        "nvl(unknown, array()) AS unknown_presets",
        "NOT has_urls <=> true AS refused",
    )
