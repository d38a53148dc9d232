"""Extract product rows from offset-paginated listings.

Most fields appear in several places in a tile. The order of precedence is metadata, attributes, the analytics
payload, then visible text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogwatch.functions.markup import (
    TEXT,
    attribute,
    closest,
    first,
    extract_elements,
    struct_field,
)
from catalogwatch.functions.payloads import parse_analytics_product
from catalogwatch.functions.prices import (
    DEFAULT_CURRENCY,
    discount,
    parse_displayed_price,
)
from catalogwatch.functions.text import first_non_empty, non_empty, strip
from catalogwatch.functions.urls import resolve_link

OFFSET_PAGE_FILTER = "runner = 'offset' AND status < 400"

# CSS selectors for product tiles and their fields.
TILE_SELECTOR = (
    "article.b-product_tile_item, div.b-product, li.product, div.product-tile"
)
CONTAINER_SELECTOR = ".b-product"
CONTAINER_MAX_LEVELS = 7
BRAND_BLOCK_SELECTOR = ".b-product_tile-brand"
BRAND_HEADING_SELECTOR = ".b-product_tile-brand h4"
TITLE_SELECTOR = (
    ".b-product_tile-name, .b-product_tile-title, a.b-product_tile-title-link"
)
OLD_PRICE_SELECTOR = "div.b-product_price-old span.b-product_price-value"
REDUCED_PRICE_SELECTOR = (
    "div.b-product_price-sales.m-reduced span.b-product_price-value"
)
SALES_PRICE_SELECTOR = "div.b-product_price-sales span.b-product_price-value"
METADATA_PROPERTIES = (
    "productID",
    "sku",
    "name",
    "image",
    "priceCurrency",
    "availability",
)

OFFSET_COLUMNS = (
    "product_id",
    "sku",
    "name",
    "brand",
    "category",
    "department",
    "price_currency",
    "list_price",
    "sale_price",
    "discount_pct",
    "availability",
    "image_url",
    "enlace",
)

_PRICE_FIELD = struct_field(content=attribute("content"), text=TEXT)
_CONTAINER_FIELD = struct_field(
    pid=attribute("data-pid"),
    item_id=attribute("data-cnstrc-item-id"),
    item_name=attribute("data-cnstrc-item-name"),
    brand=attribute("data-brand"),
    # Some sites double-escape the payload.
    analytics=attribute("data-analytics", decode_again=True),
    meta=struct_field(
        **{
            name: first(f"meta[itemprop={name}]", attribute("content"))
            for name in METADATA_PROPERTIES
        }
    ),
)
_FIELDS = {
    "box": closest(CONTAINER_SELECTOR, CONTAINER_MAX_LEVELS, _CONTAINER_FIELD),
    "brand_block": first(BRAND_BLOCK_SELECTOR),
    "brand_heading": first(BRAND_HEADING_SELECTOR),
    "title": first(TITLE_SELECTOR),
    "href": first("a[href]", attribute("href")),
    "old": first(OLD_PRICE_SELECTOR, _PRICE_FIELD),
    "reduced": first(REDUCED_PRICE_SELECTOR, _PRICE_FIELD),
    "sales": first(SALES_PRICE_SELECTOR, _PRICE_FIELD),
}


def _get_metadata(name: str) -> Column:
    return strip(f"tile.box.meta.{name}")


def offset_tiles(pages: DataFrame, *keep: str) -> DataFrame:
    """Parse each page's ``html`` into one row per tile, with the ``keep`` columns, ``pos`` and the product columns.

    Links are resolved against the page's ``url``. A page without tiles produces one row with a null
    ``pos``. Also supports streaming DataFrames.
    """
    return parse_tile_products(with_raw_tiles(pages), *keep)


def with_raw_tiles(pages: DataFrame) -> DataFrame:
    """Replace each page's ``html`` column with ``tiles``, an array of the raw fields extracted from each tile."""
    return pages.withColumn(
        "tiles", extract_elements("html", TILE_SELECTOR, _FIELDS)
    ).drop("html")


def parse_tile_products(pages: DataFrame, *keep: str) -> DataFrame:
    """Convert the output of :func:`with_raw_tiles` into the product rows described in :func:`offset_tiles`."""
    payload_fields = (
        "id",
        "name",
        "brand",
        "category",
        "departmentName",
        "priceCurrency",
        "availability",
    )
    payload = parse_analytics_product("tile.box.analytics", payload_fields)
    return (
        pages.select("*", F.posexplode_outer("tiles").alias("pos", "tile"))
        .withColumns(
            {"payload": payload, "sale": F.coalesce("tile.reduced", "tile.sales")}
        )
        .withColumns(
            {
                "product_id": first_non_empty(
                    _get_metadata("productID"),
                    "tile.box.pid",
                    "tile.box.item_id",
                    "payload.id",
                ),
                "name": first_non_empty(
                    _get_metadata("name"),
                    "tile.box.item_name",
                    "payload.name",
                    F.concat_ws(
                        " ", non_empty("tile.brand_block"), non_empty("tile.title")
                    ),
                ),
                "brand": first_non_empty(
                    "tile.box.brand", "payload.brand", "tile.brand_heading"
                ),
                "category": non_empty("payload.category"),
                "department": non_empty("payload.departmentName"),
                "price_currency": first_non_empty(
                    _get_metadata("priceCurrency"),
                    "payload.priceCurrency",
                    F.lit(DEFAULT_CURRENCY),
                ),
                "list_price": parse_displayed_price(
                    "tile.old.content", "tile.old.text"
                ),
                "sale_price": parse_displayed_price("sale.content", "sale.text"),
                "availability": first_non_empty(
                    _get_metadata("availability"), "payload.availability"
                ),
                "image_url": non_empty(_get_metadata("image")),
                "enlace": F.when(F.col("tile.href") == "", F.col("url")).otherwise(
                    resolve_link("url", "tile.href")
                ),
            }
        )
        .withColumns(
            {
                "sku": first_non_empty(_get_metadata("sku"), "product_id"),
                "discount_pct": discount("list_price", "sale_price"),
            }
        )
        .selectExpr(*keep, "pos", *OFFSET_COLUMNS)
    )
