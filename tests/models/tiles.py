"""Reference parsers that extract product rows from a single page or browser tile."""

import html
import json
import math
import re
from urllib.parse import urljoin

from tests.models.trees import Element, Test, match_any_selector, match_selector, parse

UNPARSABLE = object()


def pick(*values: object) -> str | None:
    return next((str(value) for value in values if value not in (None, "")), None)


def strip_text(text: str | None) -> str | None:
    return text and text.strip()


def collapse_whitespace(text: str | None) -> str | None:
    return text and " ".join(text.split())


def number(value: object) -> float | None:
    try:
        return float(value) if math.isfinite(float(value)) else None
    except (TypeError, ValueError):
        return None


def amount(text: str | None) -> float | None:
    return number(
        "".join(character for character in text or "" if character in "0123456789.")
    )


def build_price_fields(list_price: float | None, sale_price: float | None) -> dict:
    is_discounted = None not in (list_price, sale_price) and sale_price < list_price
    discount_pct = (
        round((1 - sale_price / list_price) * 100, 2) if is_discounted else None
    )
    return {
        "list_price": list_price,
        "sale_price": sale_price,
        "discount_pct": discount_pct,
    }


def try_parse_json(text: str | None) -> object:
    try:
        return json.loads(text or "")
    except ValueError:
        return UNPARSABLE


def extract_product(text: str | None, or_itself: bool = False) -> dict | None:
    match try_parse_json(text):
        case {"product": product}:
            return product if isinstance(product, dict) else None
        case dict(payload) if or_itself:
            return payload
    return None


def resolve_url(page: dict, href: str | None) -> str | None:
    return None if href is None else urljoin(page["url"], href)


def resolve_root_relative_url(page: dict, href: str | None) -> str | None:
    return resolve_url(page, href) if (href or "").startswith("/") else href


def meta(element: Element, itemprop: str) -> str | None:
    return strip_text(
        element.first(lambda node: node.tag == "meta" and node["itemprop"] == itemprop)[
            "content"
        ]
    )


def parse_offset_tiles(page: dict) -> list[dict]:
    if page["runner"] != "offset" or (page["status"] or 400) >= 400:
        return []
    rows = []
    tiles = parse(page["html"]).all(
        match_any_selector(
            "article.b-product_tile_item",
            "div.b-product",
            "li.product",
            "div.product-tile",
        )
    )
    for pos, tile in enumerate(tiles):
        container = next(
            filter(match_selector(".b-product"), [tile, *tile.ancestors()][:8]), tile
        )
        product = (
            extract_product(html.unescape(container["data-analytics"] or "")) or {}
        )
        old_node, reduced_node, sales_node = (
            tile.first(
                match_selector(
                    "span.b-product_price-value",
                    inside=match_selector(f"div.b-product_price-{price_type}"),
                )
            )
            for price_type in ("old", "sales.m-reduced", "sales")
        )
        title = tile.first(
            match_any_selector(
                ".b-product_tile-name",
                ".b-product_tile-title",
                "a.b-product_tile-title-link",
            )
        )
        display_name = " ".join(
            filter(
                None,
                [tile.first(match_selector(".b-product_tile-brand")).text, title.text],
            )
        )
        brand_heading = tile.first(
            match_selector("h4", inside=match_selector(".b-product_tile-brand"))
        )
        product_id = pick(
            meta(container, "productID"),
            container["data-pid"],
            container["data-cnstrc-item-id"],
            product.get("id"),
        )
        text_fields = {
            "title": title.text,
            "product_id": product_id,
            "sku": pick(meta(container, "sku"), product_id),
            "name": pick(
                meta(container, "name"),
                container["data-cnstrc-item-name"],
                product.get("name"),
                display_name,
            ),
            "brand": pick(
                container["data-brand"], product.get("brand"), brand_heading.text
            ),
            "category": pick(product.get("category")),
            "department": pick(product.get("departmentName")),
            "price_currency": pick(
                meta(container, "priceCurrency"), product.get("priceCurrency"), "MXN"
            ),
            "availability": pick(
                meta(container, "availability"), product.get("availability")
            ),
            "image_url": pick(meta(container, "image")),
            "enlace": resolve_url(
                page, tile.first(match_selector("a", has="href"))["href"]
            ),
        }
        price_fields = build_price_fields(
            *(
                amount(pick(element["content"], element.text))
                for element in (old_node, reduced_node or sales_node)
            )
        )
        rows.append({**page, "pos": pos, **text_fields, **price_fields})
    return rows


def _parse_search_prices(tile: Element) -> dict:
    price_elements = (
        tile.first(
            match_selector(
                ".value", match_any_selector("del", ".strike-through.list"), "content"
            ),
            match_selector(".prices__value--original"),
        ),
        tile.first(
            match_selector(".value", inside=match_selector(".sales")),
            match_selector(".prices__value--discount"),
        ),
    )
    explicit_prices = [
        amount(element.attributes.get("content", element.text))
        for element in price_elements
    ]
    container = tile.first(
        match_any_selector(
            ".product-tile__price", ".product-tile__prices", ".prices", ".product-price"
        )
    )
    amounts = [
        amount(pick(element["content"], element.text)) or 0
        for element in container.all(match_selector(".value"))
    ]
    valid_amounts = [value for value in amounts if 0 < value < 1e6]
    prices = [
        agg_fn(valid_amounts, default=None) if price is None else price
        for price, agg_fn in zip(explicit_prices, (max, min))
    ]
    return {**build_price_fields(*prices), "used_fallback": prices != explicit_prices}


def parse_search_tiles(page: dict, house_brand: str | None = None) -> list[dict]:
    if page["runner"] != "search" or (page["status"] or 400) >= 400:
        return []
    tile_selectors = (
        "article.product-tile",
        "div.product-tile",
        "li.product-tile",
        "div.product-list__item",
        "li.grid-tile",
    )
    rows = []
    for pos, tile in enumerate(
        parse(page["html"]).all(match_any_selector(*tile_selectors, "article.product"))
    ):
        product = extract_product(tile["data-analytics"], or_itself=True) or {}
        href = tile.first(match_selector("a", has="href"))["href"]
        pid_element = tile.first(match_selector("", has="data-pid"))
        sku = (
            pick(pid_element["data-pid"].strip())
            if pid_element
            else pick(*re.findall("[0-9]{8,}", href or ""))
        )
        name = tile.first(
            match_any_selector(
                ".product-tile__name", ".product__name", ".product-name", "h3"
            )
        )
        name_link = tile.first(
            match_selector(
                "a",
                inside=match_any_selector(
                    ".product-tile__name", ".product__name", "h3"
                ),
            )
        )
        brand = tile.first(
            match_any_selector(".product-tile__brand", ".product__brand", ".brand")
        )
        src_attributes = ("data-src", "data-original", "src")
        image = tile.first(
            *(match_selector("img", has=attribute) for attribute in src_attributes)
        )
        text_fields = {
            "product_id": pick(sku, product.get("id")),
            "sku": sku,
            "name": pick(
                name.text if name else meta(tile, "name"), product.get("name")
            ),
            "brand": pick(product.get("brand"), brand.text, house_brand),
            "category": pick(product.get("category")),
            "department": pick(
                product.get("departmentName"), product.get("department")
            ),
            "enlace": resolve_url(page, pick(name_link["href"], href)),
            "image_url": resolve_url(
                page, pick(*(image[attribute] for attribute in src_attributes))
            ),
            "availability": (
                "out_of_stock"
                if tile.all(
                    match_any_selector(".out-of-stock", ".sold-out", ".no-stock")
                )
                else None
            ),
        }
        rows.append({**page, "pos": pos, **text_fields, **_parse_search_prices(tile)})
    return rows


def _attribute_matcher(attribute: str, pattern: str, tag: str = "") -> Test:
    return lambda element: tag in ("", element.tag) and bool(
        re.search(pattern, element[attribute] or "")
    )


def parse_raw_cards(page: dict) -> list[dict]:
    if page["runner"] != "raw" or page["status"] != 200:
        return []
    root = parse(page["html"])
    id_attributes = ("data-product-id", "data-pid", "data-sku")
    document_order = {
        id(element): index for index, element in enumerate([root, *root.descendants()])
    }
    links = root.all(_attribute_matcher("href", "/p/|/product/|pid=", "a"))
    cards_by_strategy = [
        *(
            root.all(
                _attribute_matcher(
                    "class", "(?i)product.*card|grid-tile|product-tile", tag
                )
            )
            for tag in ("article", "div", "li")
        ),
        root.all(*(match_selector("", has=attribute) for attribute in id_attributes)),
        sorted(
            (link.parent for link in links),
            key=lambda parent: document_order[id(parent)],
        ),
    ]
    rows = [
        {
            **page,
            "pos": pos,
            "title": collapse_whitespace(
                (
                    card.first(_attribute_matcher("class", "(?i)name|title"))
                    or card.first(match_selector("h3"))
                    or card.first(match_selector("h2"))
                ).text
            ),
            "price_raw": pick(
                collapse_whitespace(
                    card.first(
                        _attribute_matcher("class", "(?i)price|pricing|sales|value")
                    ).text
                ),
                *re.findall(r"\$\s?[0-9.,]+", collapse_whitespace(card.text)),
            )
            or "",
            "brand": collapse_whitespace(
                card.first(_attribute_matcher("class", "(?i)brand")).text
            ),
            "url": resolve_root_relative_url(
                page, strip_text(card.first(match_selector("a", has="href"))["href"])
            ),
            "pid": pick(*(card[attribute] for attribute in id_attributes)),
        }
        for pos, card in enumerate(next(filter(None, cards_by_strategy), []))
    ]
    return [row for row in rows if row["title"] or row["url"]]


def _parts(tile: dict, column: str) -> list[dict]:
    return [item or {} for item in tile[column] or []]


def _parse_price(price: dict) -> float | None:
    return amount(pick(price.get("content_attr"), price.get("caption")))


def first_href(tile: dict) -> str | None:
    return pick(*(link.get("href") for link in _parts(tile, "links")[:1]))


def jsonfirst_row(tile: dict) -> dict:
    product = extract_product(tile["analytics"]) or {}
    dom_fields = tile["shown"] or {}
    hrefs = {
        link.get("kind"): link.get("href") for link in reversed(_parts(tile, "links"))
    }
    dom_prices = {
        price.get("kind"): _parse_price(price)
        for price in reversed(_parts(tile, "prices"))
    }
    payload_prices = {
        "old": number(product.get("metric1")),
        "sales": number(product.get("price")),
    }
    list_price, sale_price = (
        dom_prices.get(kind) if price is None else price
        for kind, price in payload_prices.items()
    )
    is_payload_valid = tile["analytics"] == "" or isinstance(
        try_parse_json(tile["analytics"]), dict
    )
    product_links = [
        link["href"]
        for link in _parts(tile, "links")
        if "/p/" in (link.get("href") or "")
    ]
    return {
        **tile,
        "product_id": (
            pick(tile["data_pid"], product.get("id")) if is_payload_valid else None
        ),
        "name": pick(product.get("name"), strip_text(dom_fields.get("name"))),
        "brand": pick(
            collapse_whitespace(
                pick(product.get("brand"), dom_fields.get("brand")) or ""
            ).upper()
        ),
        "category": pick(product.get("category"), product.get("departmentName")),
        "department": pick(product.get("departmentName")),
        "promo": pick(strip_text(dom_fields.get("promo"))),
        "enlace": pick(
            hrefs.get("name"), hrefs.get("image"), hrefs.get("heading"), *product_links
        ),
        "list_price": list_price,
        "sale_price": sale_price,
        "discount_pct": (
            round((list_price - sale_price) / list_price * 100, 2)
            if sale_price is not None and (list_price or 0) > 0
            else None
        ),
    }


def dom_row(tile: dict) -> dict:
    product = extract_product(html.unescape(tile["analytics"] or "")) or {}
    dom_fields = tile["shown"] or {}
    parsed_prices = [
        (price["kind"], _parse_price(price))
        for price in _parts(tile, "prices")
        if _parse_price(price) is not None
    ]
    price_by_kind = dict(parsed_prices)
    amounts = [value for _, value in parsed_prices]
    if len(amounts) > 1 or (amounts and not price_by_kind.keys() & {"old", "sales"}):
        price_by_kind = {"old": max(amounts), "sales": min(amounts)} | price_by_kind
    image_urls = [
        pick(image.get("src"), image.get("data_src")) or ""
        for image in _parts(tile, "images")
    ]
    return {
        **tile,
        "product_id": pick(
            product.get("id"), *re.findall("/([0-9]{5,})", first_href(tile) or "")
        ),
        "name": pick(product.get("name"), strip_text(dom_fields.get("name"))),
        "brand": pick(product.get("brand"), strip_text(dom_fields.get("brand"))),
        "enlace": first_href(tile),
        "image_url": pick(*(url for url in image_urls if url.startswith("http"))),
        **build_price_fields(price_by_kind.get("old"), price_by_kind.get("sales")),
    }


def payload_class(tile: dict) -> str:
    payload = tile["analytics"] or ""
    conditions = {
        "stale": tile["stale"],
        "missing": not payload,
        "ok": extract_product(payload) is not None,
        "no_product": try_parse_json(payload) is not UNPARSABLE,
        "encoded": extract_product(html.unescape(payload)) is not None,
    }
    return next((name for name, matched in conditions.items() if matched), "malformed")


def next_rule(page_html: str | None) -> str | None:
    active_elements = [
        element
        for element in parse(page_html).descendants()
        if not {"hidden", "disabled"} & element.attributes.keys()
    ]
    anchors = [element for element in active_elements if element.tag == "a"]
    pagination_links = [
        anchor for anchor in anchors if anchor["data-js-pagination-link"] is not None
    ]
    labels = [
        element.text.lower()
        for element in active_elements
        if element.tag in ("a", "button")
    ]
    conditions = {
        "rel": any(anchor["rel"] == "next" for anchor in anchors),
        "aria": any(
            re.search("Siguiente|Next", anchor["aria-label"] or "")
            for anchor in anchors
        ),
        "pagination": any(
            a["data-page-number"] is not None
            or match_selector(".b-pagination-elements_next")(a)
            for a in pagination_links
        ),
        "icon": any(
            icon in active_elements
            for anchor in anchors
            for icon in anchor.all(match_selector("i.i-arrow-right-after"))
        ),
        "text": any("siguiente" in label or label == "next" for label in labels),
    }
    return next((name for name, matched in conditions.items() if matched), None)


def menu_links(capture: dict) -> list[dict]:
    labels, root = {}, parse(capture["html"])
    for level in (1, 2, 3):
        for anchor in root.all(
            match_selector(f"a.b-categories_navigation-link_{level}", has="href")
        ):
            if anchor["href"].strip() and anchor.text:
                labels.setdefault(
                    (level, resolve_root_relative_url(capture, anchor["href"].strip())),
                    collapse_whitespace(anchor.text),
                )
    return [
        {
            **capture,
            "menu_level": level,
            "url": url,
            "label": label,
            "link_no": link_no,
            "in_preview": link_no <= 250,
        }
        for link_no, ((level, url), label) in enumerate(labels.items(), start=1)
    ]
