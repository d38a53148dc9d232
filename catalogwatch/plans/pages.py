"""Generate the URL of every page of a listing, for the three pagination schemes that shops use.

Each listing's URL is rewritten once into a template around the page number, so each page costs
only one concatenation.
"""

import json
from dataclasses import dataclass, fields

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogwatch.functions.text import first_non_empty
from catalogwatch.functions.urls import (
    form_decode,
    form_encode,
    format_query,
    url_fragment,
    query_parameter,
    parse_query,
    url_query,
    slug,
    strip_query,
)
from catalogwatch.operators.joins import lookup
from catalogwatch.sources.workspace import choose_task_count

DEFAULT_PAGE_SIZE = 200
JSON_PARAMETER = "params"
PAGES_PER_ROW = 10_000

# Placeholder for the page number in a query string. URL encoding escapes braces, so it cannot collide.
_PAGE_PLACEHOLDER = "{page}"


@dataclass(frozen=True)
class PagingOverrides:
    """Overrides for the listings' pagination settings; None leaves a setting unchanged."""

    first_page: int | None = None
    page_size: int | None = None
    page_step: int | None = None
    max_pages: int | None = None

    def apply_to(self, listings: DataFrame) -> DataFrame:
        overrides = {
            field.name: getattr(self, field.name) for field in fields(PagingOverrides)
        }
        return listings.withColumns(
            {
                name: F.lit(value)
                for name, value in overrides.items()
                if value is not None
            }
        )


def page_start() -> Column:
    """Return the start offset of page ``page_idx`` in an offset-paginated listing."""
    return F.expr(
        f"nvl(first_page, 0) + bigint(page_idx) * {_page_size_or_default('page_step')}"
    )


def page_number() -> Column:
    """Return the shop's page number for ``page_idx`` in a listing with numbered pages."""
    return F.expr("nvl(first_page, 1) + page_idx")


def _page_size_or_default(column: str) -> str:
    return f"if({column} != 0, {column}, {DEFAULT_PAGE_SIZE})"


def _explode_pages(listings: DataFrame) -> DataFrame:
    """Explode listings to one row per ``page_idx`` below ``max_pages``, spreading large listings across tasks."""
    return (
        listings.filter("max_pages > 0")
        .withColumn(
            "from_page", F.expr(f"explode(sequence(0, max_pages - 1, {PAGES_PER_ROW}))")
        )
        .repartition(choose_task_count(listings.sparkSession), "prefix", "from_page")
        .withColumn(
            "page_idx",
            F.expr(
                f"explode(sequence(from_page, from_page + least(max_pages - from_page, {PAGES_PER_ROW}) - 1))"
            ),
        )
    )


def _build_url_templates(listings: DataFrame, query: Column) -> DataFrame:
    return listings.select(
        "prefix",
        "base_url",
        "first_page",
        "max_pages",
        strip_query("base_url").alias("address"),
        query.alias("query"),
        url_fragment("base_url").alias("fragment"),
    )


_PAGE_URL_EXPR = f"concat(address, '?', replace(query, '{_PAGE_PLACEHOLDER}', string(page_num)), fragment)"


def plan_offset_pages(listings: DataFrame) -> DataFrame:
    """Generate page URLs for offset-paginated listings; ``n_skipped`` counts the products skipped between pages."""
    size = _page_size_or_default("page_size")
    step = _page_size_or_default("page_step")
    return (
        _explode_pages(listings.filter("runner IN ('offset', 'raw')"))
        .withColumn("page_start", page_start())
        .selectExpr(
            "prefix",
            "page_idx",
            "page_start",
            f"concat(base_url, '?start=', string(page_start), '&sz=', string({size})) AS url",
            f"greatest({step} - {size}, 0) AS n_skipped",
        )
    )


def plan_numbered_pages(listings: DataFrame) -> DataFrame:
    """Generate page URLs for search listings, which take the page number as a query parameter.

    The listing's ``extra_params`` are applied last, so they can override even the page number.
    """
    page_param = query_parameter(
        form_encode(first_non_empty("page_param", F.lit("page"))),
        F.lit(_PAGE_PLACEHOLDER),
    )
    search_listings = listings.filter("runner = 'search'").withColumn(
        "parameters",
        F.concat(
            parse_query(url_query("base_url")),
            F.array(page_param),
            parse_query("extra_params"),
        ),
    )
    return (
        _explode_pages(
            _build_url_templates(search_listings, format_query("parameters"))
        )
        .withColumn("page_num", page_number())
        .selectExpr("prefix", "page_idx", "page_num", f"{_PAGE_URL_EXPR} AS url")
    )


def _split_json_at_page(text: str | None) -> list[str]:
    """Serialize a JSON object compactly and return the text before and after its ``page`` value."""
    try:
        params = json.loads(text or "")
    except (ValueError, RecursionError):
        params = None
    params = params if isinstance(params, dict) else {}
    page_zero_json, page_one_json = (
        json.dumps(params | {"page": digit}, separators=(",", ":")) for digit in (0, 1)
    )
    split_idx = next(
        index
        for index, (a, b) in enumerate(zip(page_zero_json, page_one_json))
        if a != b
    )
    return [page_zero_json[:split_idx], page_zero_json[split_idx + 1 :]]


def _split_json_at_page_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        [_split_json_at_page(text) for text in texts.to_pylist()], pa.list_(pa.string())
    )


def plan_json_parameter_pages(listings: DataFrame) -> DataFrame:
    """Generate page URLs for listings that take the page number inside a JSON query parameter.

    Page 1 is the listing's base URL. Spark's JSON functions do not preserve both key order and value
    types, so the JSON is rewritten in a Python UDF, once per listing.
    """
    default_param = F.array(query_parameter(F.lit(JSON_PARAMETER), F.lit("")))
    encoded_json = F.expr(
        f"filter(parameters, each -> each.name = '{JSON_PARAMETER}')[0].value"
    )
    json_parts = F.arrow_udf(_split_json_at_page_batch, "array<string>")(
        form_decode(encoded_json)
    )
    # Values of a repeated parameter are grouped at the position of its first occurrence.
    query = F.expr(
        f"""array_join(flatten(transform(array_distinct(parameters.name), name ->
            if(name = '{JSON_PARAMETER}',
               array(concat(name, '=', settings)),
               transform(filter(parameters, each -> each.name = name), each -> concat(name, '=', each.value)))
        )), '&')"""
    )
    json_listings = (
        listings.filter("runner = 'jsonfirst'")
        .withColumn(
            "parameters", F.concat(parse_query(url_query("base_url")), default_param)
        )
        .withColumn("halves", json_parts)
        .withColumn(
            "settings",
            F.array_join(F.transform("halves", form_encode), _PAGE_PLACEHOLDER),
        )
    )
    return (
        _explode_pages(_build_url_templates(json_listings, query))
        .withColumn("page_num", F.col("page_idx") + 1)
        .selectExpr(
            "prefix", "page_num", f"if(page_num = 1, base_url, {_PAGE_URL_EXPR}) AS url"
        )
    )


def flag_history_name_collisions(listings: DataFrame) -> DataFrame:
    """Return each listing's history name (its URL slug) and whether it collides with another in the same site."""
    slugs = listings.select("prefix", "site", slug("base_url").alias("slug"))
    slug_counts = slugs.groupBy("site", "slug").agg(F.expr("count(*) AS n_sharing"))
    return lookup(slugs, slug_counts, ["site", "slug"]).selectExpr(
        "prefix", "site", "slug", "n_sharing", "n_sharing > 1 AS collides"
    )
