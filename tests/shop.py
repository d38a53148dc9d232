"""Test data for a synthetic shop with two categories, small enough to verify job output by hand.

``moda`` has a stored run on day 0 and pending runs on days 30 and 31. ``marcas`` has an unreadable run
on day 0, a pending run on day 30, and a pending run with no fetched pages on day 31.
"""

import html
import json

from pyspark.sql import SparkSession

from catalogwatch.sources.tables import CrawlTables
from tests.support import day, create_df, snapshot

LIST_PRICE = 100.0

# Sale price by product ID for each pending run. All products belong to the brand on the watchlist.
DISPLAYED_PRICES = {
    ("moda", 30): {"10001": 100.0, "10002": 40.0, "10004": 30.0},
    ("moda", 31): {"10001": 100.0, "10002": 40.0},
    ("marcas", 30): {"10005": 90.0},
}
STORED_PRICES = {"10001": 100.0, "10002": 80.0, "10003": 100.0}


def _payload(product_id: str, price: float) -> str:
    return json.dumps(
        {
            "product": {
                "id": product_id,
                "name": "Añil",
                "brand": "Polo",
                "price": price,
                "metric1": LIST_PRICE,
            }
        }
    )


def _render_tile(product_id: str, price: float) -> str:
    """Render a product tile that all three HTML runners can parse."""
    return (
        f'<div class="product-tile" data-analytics="{html.escape(_payload(product_id, price))}">'
        f'<meta itemprop="image" content="https://shop.example/i.jpg"><a href="/p/{product_id}">ver</a>'
        f'<del><div class="b-product_price-old"><span class="b-product_price-value value" content="{LIST_PRICE}"></del>'
        '<div class="b-product_price-sales sales">'
        f'<span class="b-product_price-value value">${price}</span></div></div>'
    )


def fetch(
    prefix: str,
    day_offset: int,
    products: dict[str, float],
    runner: str = "offset",
    **overrides,
) -> dict:
    """Build the ``page_fetches`` row for the first page of the run on day ``day_offset``."""
    return {
        "fetch_id": day_offset * 100 + len(prefix),
        "prefix": prefix,
        "runner": runner,
        **dict.fromkeys(("stamp", "fetched_at", "logged_at"), day(day_offset)),
        "page_idx": 0,
        "attempt": 1,
        "url": f"https://shop.example/{prefix}/",
        "status": 200,
        "html": "".join(_render_tile(*product) for product in products.items()),
        **overrides,
    }


def shop(spark: SparkSession, runner: str, **overrides: list[dict]) -> CrawlTables:
    """Build the shop's tables as crawled by ``runner``, replacing any tables given in ``overrides``."""
    fetches = {
        run: fetch(*run, products, runner) for run, products in DISPLAYED_PRICES.items()
    }
    stored_products = [
        {
            "product_id": key,
            "list_price": LIST_PRICE,
            "sale_price": price,
            "discount_pct": LIST_PRICE - price or None,
        }
        for key, price in STORED_PRICES.items()
    ]
    tables = {
        "listings": [
            {
                "prefix": prefix,
                "site": "shop.example",
                "category": prefix,
                "runner": runner,
                "base_url": f"https://shop.example/{prefix}/",
                "max_pages": 5,
                "forced_gender": gender,
            }
            for prefix, gender in (("moda", "mujer"), ("marcas", None))
        ],
        "crawl_runs": [
            {
                "prefix": prefix,
                "stamp": day(days),
                "batch_id": days,
                "run_state": "pending" if days else first_state,
            }
            for prefix, first_state in (("moda", "stored"), ("marcas", "unreadable"))
            for days in (0, 30, 31)
        ],
        "snapshot_rows": snapshot(0, *stored_products, prefix="moda") * 2,
        "page_fetches": list(fetches.values()) * 2,
        "browser_tiles": [
            {
                **fetches[run],
                "pos": pos,
                "seen_at": fetches[run]["fetched_at"],
                "stale": price is None,
                "analytics": _payload(key, price),
                "prices": [
                    {"kind": "old", "caption": f"${LIST_PRICE}"},
                    {"kind": "sales", "caption": f"${price}"},
                ],
            }
            for run, products in DISPLAYED_PRICES.items()
            for pos, (key, price) in enumerate({**products, "10009": None}.items())
        ],
        "watchlists": [{"watchlist_id": 1, "prefix": "moda", "terms": "polo"}],
    }
    return CrawlTables(
        spark,
        **{
            name: create_df(spark, name, rows)
            for name, rows in (tables | overrides).items()
        },
    )
