"""Extract product rows from browser-captured tiles. All functions operate on ``browser_tiles``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogwatch.functions.entities import decode_entities
from catalogwatch.functions.payloads import parse_analytics_product, parse_payload
from catalogwatch.functions.prices import (
    DEFAULT_CURRENCY,
    discount,
    parse_displayed_price,
    signed_discount,
    to_number,
)
from catalogwatch.functions.text import (
    bind_once,
    first_non_empty,
    non_empty,
    normalize_label,
    strip,
)
from catalogwatch.sources.schemas import ROW_KEY, PRICES, RUN_KEY

# Product link kinds in priority order, and the path segment that identifies any other product link.
PRODUCT_LINK_KINDS = ("name", "image", "heading")
PRODUCT_PATH = "/p/"
LINK_ID_PATTERN = "/([0-9]{5,})"

JSONFIRST_COLUMNS = (
    "product_id",
    "name",
    "brand",
    "category",
    "department",
    "promo",
    "enlace",
    *PRICES,
)
DOM_COLUMNS = ("product_id", "name", "brand", "enlace", "image_url", *PRICES)


def _first_href() -> Column:
    return non_empty(F.expr("get(links, 0).href"))


def _parse_encoded_product(*payload_fields: str) -> Column:
    return bind_once(
        decode_entities("analytics"),
        lambda decoded: parse_analytics_product(decoded, payload_fields),
    )


def tile_key() -> Column:
    """Return a key that avoids parsing the payload: the ID attribute, falling back to the first link; null if stale."""
    return F.when(~F.col("stale"), first_non_empty("data_pid", _first_href()))


def tile_identity() -> Column:
    """Return a rendered tile's identifier: the first non-empty of the payload ID, the ID in its link and the link."""
    payload_id = _parse_encoded_product("id")["id"]
    return first_non_empty(
        payload_id, F.regexp_extract(_first_href(), LINK_ID_PATTERN, 1), _first_href()
    )


def _first_price(kind: str) -> Column:
    price = F.expr(f"get(filter(prices, price -> price.kind = '{kind}'), 0)")
    return parse_displayed_price(price["content_attr"], price["caption"])


def parse_jsonfirst_products(tiles: DataFrame) -> DataFrame:
    """Return one product row per non-stale tile, preferring the analytics payload over displayed values.

    A tile with a null or malformed payload gets a null ID. Brands are normalised, and discounts are
    signed. Duplicate tiles produce duplicate rows.
    """
    link_predicates = [f"link.kind = '{kind}'" for kind in PRODUCT_LINK_KINDS] + [
        f"contains(link.href, '{PRODUCT_PATH}')"
    ]
    payload_fields = (
        "id",
        "name",
        "brand",
        "category",
        "departmentName",
        "departmentID",
        "price",
        "metric1",
    )
    is_payload_valid = (F.col("analytics") == "") | F.isnotnull("parsed") & F.col(
        "analytics"
    ).rlike(r"^\s*\{")
    return (
        tiles.filter("NOT stale")
        .withColumn("parsed", parse_payload("analytics", payload_fields))
        .withColumn("payload", F.col("parsed.product"))
        .withColumns(
            {
                "product_id": F.when(
                    is_payload_valid, first_non_empty("data_pid", "payload.id")
                ),
                "name": first_non_empty("payload.name", strip("shown.name")),
                "brand": non_empty(
                    normalize_label(first_non_empty("payload.brand", "shown.brand"))
                ),
                "category": first_non_empty(
                    "payload.category", "payload.departmentName"
                ),
                "department": non_empty("payload.departmentName"),
                "department_id": non_empty("payload.departmentID"),
                "promo": non_empty(strip("shown.promo")),
                "enlace": first_non_empty(
                    *(
                        F.expr(f"get(filter(links, link -> {predicate}), 0).href")
                        for predicate in link_predicates
                    )
                ),
                "list_price": F.coalesce(
                    to_number("payload.metric1"), _first_price("old")
                ),
                "sale_price": F.coalesce(
                    to_number("payload.price"), _first_price("sales")
                ),
            }
        )
        .withColumn("discount_pct", signed_discount("list_price", "sale_price"))
        .selectExpr(*ROW_KEY, *JSONFIRST_COLUMNS, "department_id", "seen_at")
    )


def parse_dom_products(tiles: DataFrame) -> DataFrame:
    """Return one product row per non-stale tile, using displayed prices and the link as a fallback for the ID.

    With multiple amounts, an unmarked list price defaults to the maximum and an unmarked sale price to the
    minimum. A single unmarked amount is used for both. Duplicate tiles produce duplicate rows.
    """

    def parse_price_entry(price: Column) -> Column:
        amount = parse_displayed_price(price["content_attr"], price["caption"])
        return F.struct(price["kind"].alias("kind"), amount.alias("amount"))

    def get_last_amount(kind: str) -> Column:
        return F.expr(
            f"try_element_at(filter(amounts, price -> price.kind = '{kind}'), -1).amount"
        )

    image_urls = F.transform(
        "images", lambda image: first_non_empty(image["src"], image["data_src"])
    )
    can_infer_price = (
        "size(amounts) > 1 OR (marked_list IS NULL AND marked_sale IS NULL)"
    )
    return (
        tiles.filter("NOT stale")
        .withColumns(
            {
                "payload": _parse_encoded_product("id", "name", "brand"),
                "enlace": _first_href(),
                "amounts": F.filter(
                    F.transform("prices", parse_price_entry),
                    lambda price: price["amount"].isNotNull(),
                ),
            }
        )
        .withColumns(
            {
                "marked_list": get_last_amount("old"),
                "marked_sale": get_last_amount("sales"),
            }
        )
        .withColumns(
            {
                "product_id": first_non_empty(
                    "payload.id", F.regexp_extract("enlace", LINK_ID_PATTERN, 1)
                ),
                "name": first_non_empty("payload.name", strip("shown.name")),
                "brand": first_non_empty("payload.brand", strip("shown.brand")),
                "image_url": F.get(
                    F.filter(image_urls, lambda url: url.startswith("http")), 0
                ),
                "list_price": F.expr(
                    f"nvl(marked_list, if({can_infer_price}, array_max(amounts.amount), NULL))"
                ),
                "sale_price": F.expr(
                    f"nvl(marked_sale, if({can_infer_price}, array_min(amounts.amount), NULL))"
                ),
            }
        )
        .withColumn("discount_pct", discount("list_price", "sale_price"))
        .selectExpr(
            *ROW_KEY,
            *DOM_COLUMNS,
            "product_id AS sku",
            f"'{DEFAULT_CURRENCY}' AS price_currency",
            "seen_at",
        )
    )


def audit_payloads(tiles: DataFrame) -> DataFrame:
    """Count distinct tiles by run and analytics payload class.

    The classes are ``stale``, ``missing``, ``ok``, ``no_product`` (other valid JSON), ``encoded``
    (valid after decoding HTML entities) and ``malformed``.
    """
    payload_class = (
        F.when(F.col("stale"), "stale")
        .when(F.expr("nvl(analytics, '') = ''"), "missing")
        .when(F.isnotnull("parsed.product"), "ok")
        .when(F.isnotnull("parsed"), "no_product")
        .when(_parse_encoded_product("id").isNotNull(), "encoded")
        .otherwise("malformed")
    )
    return (
        tiles.withColumn("parsed", parse_payload("analytics", ["id"]))
        .select(
            *ROW_KEY,
            payload_class.alias("payload_class"),
            F.expr("data_pid != '' AS has_pid"),
        )
        .distinct()
        .groupBy(*RUN_KEY, "payload_class")
        .agg(F.expr("count(*) AS n_tiles"), F.expr("count_if(has_pid) AS n_with_pid"))
        .withColumn(
            "share",
            F.col("n_tiles") / F.sum("n_tiles").over(Window.partitionBy(*RUN_KEY)),
        )
    )
