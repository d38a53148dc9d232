"""Extract product rows from search results paginated by page number."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogwatch.functions.markup import (
    TAG_NAME,
    TEXT,
    attribute,
    every,
    first,
    extract_elements,
    struct_field,
)
from catalogwatch.functions.payloads import parse_analytics_product_or_root
from catalogwatch.functions.prices import (
    DEFAULT_CURRENCY,
    discount,
    parse_displayed_price,
    parse_price,
)
from catalogwatch.functions.products import infer_gender
from catalogwatch.functions.text import first_non_empty, non_empty, strip
from catalogwatch.functions.urls import resolve_link
from catalogwatch.operators.joins import lookup
from catalogwatch.sources.schemas import PRICES

SEARCH_PAGE_FILTER = "runner = 'search' AND status < 400"

# CSS selectors for product tiles and their fields.
TILE_SELECTOR = "article.product-tile, div.product-tile, li.product-tile, div.product-list__item, li.grid-tile, article.product"
NAME_SELECTOR = ".product-tile__name, .product__name, .product-name, h3"
NAME_LINK_SELECTOR = ".product-tile__name a, .product__name a, h3 a"
BRAND_SELECTOR = ".product-tile__brand, .product__brand, .brand"
IMAGE_SELECTOR = "img[data-src], img[data-original], img[src]"
OUT_OF_STOCK_SELECTOR = ".out-of-stock, .sold-out, .no-stock"
LIST_PRICE_SELECTOR = "del .value[content], .strike-through.list .value[content], .prices__value--original"
SALE_PRICE_SELECTOR = ".sales .value, .prices__value--discount"
PRICE_BOX_SELECTOR = (
    ".product-tile__price, .product-tile__prices, .prices, .product-price"
)

# Amounts in the price box at or above this bound are points or placeholders, not prices.
PRICE_UPPER_BOUND = 1_000_000
LINK_SKU_PATTERN = "[0-9]{8,}"

DESCRIPTION_COLUMNS = (
    "product_id",
    "sku",
    "name",
    "brand",
    "category",
    "department",
    "enlace",
    "image_url",
    "availability",
)
PRICE_COLUMNS = (*PRICES, "used_fallback")

_DESCRIPTION_FIELDS = {
    "analytics": attribute("data-analytics"),
    "pid": first("[data-pid]", attribute("data-pid")),
    "name": first(NAME_SELECTOR),
    "meta_name": first("meta[itemprop=name]", attribute("content")),
    "brand": first(BRAND_SELECTOR),
    "name_href": first(NAME_LINK_SELECTOR, attribute("href")),
    "href": first("a[href]", attribute("href")),
    "image": first(
        IMAGE_SELECTOR,
        struct_field(
            lazy=attribute("data-src"),
            original=attribute("data-original"),
            src=attribute("src"),
        ),
    ),
    "stock_out": first(OUT_OF_STOCK_SELECTOR, TAG_NAME),
}
_AMOUNT_FIELD = struct_field(content=attribute("content"), text=TEXT)
_PRICE_FIELDS = {
    "list": first(LIST_PRICE_SELECTOR, _AMOUNT_FIELD),
    "sale": first(SALE_PRICE_SELECTOR, _AMOUNT_FIELD),
    "amounts": first(PRICE_BOX_SELECTOR, every(".value", _AMOUNT_FIELD)),
}


def _tiles(pages: DataFrame, fields: dict) -> DataFrame:
    return pages.select(
        "*",
        F.posexplode_outer(extract_elements("html", TILE_SELECTOR, fields)).alias(
            "pos", "tile"
        ),
    )


def _with_description_columns(tiles: DataFrame) -> DataFrame:
    sku = non_empty(
        F.coalesce(
            strip("tile.pid"), F.regexp_extract("tile.href", LINK_SKU_PATTERN, 0)
        )
    )
    payload_fields = ("id", "name", "brand", "category", "departmentName", "department")
    return tiles.withColumns(
        {
            "payload": parse_analytics_product_or_root(
                "tile.analytics", payload_fields
            ),
            "sku": sku,
        }
    ).withColumns(
        {
            "product_id": first_non_empty("sku", "payload.id"),
            "name": first_non_empty(
                F.coalesce("tile.name", strip("tile.meta_name")), "payload.name"
            ),
            "brand": first_non_empty("payload.brand", "tile.brand"),
            "category": non_empty("payload.category"),
            "department": first_non_empty(
                "payload.departmentName", "payload.department"
            ),
            "enlace": resolve_link(
                "url", first_non_empty("tile.name_href", "tile.href")
            ),
            "image_url": resolve_link(
                "url",
                first_non_empty(
                    "tile.image.lazy", "tile.image.original", "tile.image.src"
                ),
            ),
            "availability": F.when(F.isnotnull("tile.stock_out"), "out_of_stock"),
        }
    )


def _parse_marked_price(element_col: str) -> Column:
    """Parse an element marked as a list or sale price. Its ``content`` overrides its text, even when empty."""
    return parse_price(F.coalesce(f"{element_col}.content", f"{element_col}.text"))


def _with_price_columns(tiles: DataFrame) -> DataFrame:
    amounts = F.transform(
        "tile.amounts",
        lambda amount: parse_displayed_price(amount["content"], amount["text"]),
    )
    return (
        tiles.withColumns(
            {
                "marked_list": _parse_marked_price("tile.list"),
                "marked_sale": _parse_marked_price("tile.sale"),
                "plausible": F.filter(
                    amounts, lambda amount: (amount > 0) & (amount < PRICE_UPPER_BOUND)
                ),
            }
        )
        .selectExpr(
            "*",
            "nvl(marked_list, array_max(plausible)) AS list_price",
            "nvl(marked_sale, array_min(plausible)) AS sale_price",
            "(marked_list IS NULL OR marked_sale IS NULL) AND array_min(plausible) IS NOT NULL AS used_fallback",
        )
        .withColumn("discount_pct", discount("list_price", "sale_price"))
    )


def parse_search_descriptions(pages: DataFrame, *keep: str) -> DataFrame:
    """Parse each tile's IDs, text fields, links and availability; see :func:`search_tiles`."""
    return _with_description_columns(_tiles(pages, _DESCRIPTION_FIELDS)).selectExpr(
        *keep, "pos", *DESCRIPTION_COLUMNS
    )


def parse_search_prices(pages: DataFrame, *keep: str) -> DataFrame:
    """Parse each tile's prices, falling back to the maximum (list) or minimum (sale) amount in its price box."""
    return _with_price_columns(_tiles(pages, _PRICE_FIELDS)).selectExpr(
        *keep, "pos", *PRICE_COLUMNS
    )


def search_tiles(pages: DataFrame, *keep: str) -> DataFrame:
    """Parse each page's ``html`` into one row per tile, with the ``keep`` columns, ``pos`` and the product columns.

    Links are resolved against the page's ``url``. A page without tiles produces one row with a null
    ``pos``.
    """
    tiles = _with_price_columns(
        _with_description_columns(_tiles(pages, _DESCRIPTION_FIELDS | _PRICE_FIELDS))
    )
    return tiles.selectExpr(
        *keep,
        "pos",
        *DESCRIPTION_COLUMNS,
        *PRICES,
        f"'{DEFAULT_CURRENCY}' AS price_currency",
    )


def with_default_brand(tiles: DataFrame, listings: DataFrame) -> DataFrame:
    """Fill missing brands with the listing's ``house_brand``, since single-brand sites omit the brand from tiles."""
    return (
        lookup(tiles, listings.select("prefix", "house_brand"), "prefix", "left")
        .withColumn("brand", first_non_empty("brand", "house_brand"))
        .drop("house_brand")
    )


def with_gender(products: DataFrame, listings: DataFrame) -> DataFrame:
    """Fill in ``gender`` and record its source in ``basis``.

    The order of precedence is ``stored`` (already on the row), ``forced`` (set by the listing), then
    ``inferred`` (from the link, category and name). If none applies, the basis is ``none``.
    """
    gender_sources = {
        "stored": non_empty("gender"),
        "forced": non_empty("forced_gender"),
        "inferred": infer_gender(),
    }
    basis = F.coalesce(
        *(F.when(F.isnotnull(name), name) for name in gender_sources), F.lit("none")
    )
    return (
        lookup(products, listings.select("prefix", "forced_gender"), "prefix", "left")
        .withColumns(gender_sources)
        .withColumns({"gender": F.coalesce(*gender_sources), "basis": basis})
        .drop("forced_gender", *gender_sources)
    )
