"""Generate small, randomized crawl tables that are dense in edge cases.

All data is synthetic, and much of it is deliberately malformed. Values are sampled from small pools,
so ties, duplicates, nulls, empty strings and boundary values are common. Only the table invariants
hold: key columns are non-null, and rows with the same key are exact duplicates.
"""

import html
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import create_arrow_table

RUNNERS = ("offset", "search", "raw", "jsonfirst", "dom")
SITES = ("a.example", "b.example", "ñ.example")
IDS = (None, "", "10", "15", "007", "21", "22", "23", "123456789", "É1")
BRANDS = (
    None,
    "",
    " ",
    "Polo Ralph",
    " polo\xa0 ralph ",
    "Straße",
    "STRASSE",
    "Pimxantave",
    "Pimxantavé",
    "Pimxantav",
)
NAMES = (
    None,
    "",
    "Camisa lino azul corta",
    "camisa  LINO azul corta nueva",
    "Bolso para mujer piel",
    "uno dos tres cuatro cinco seis siete ocho nueve",
    "uno dos tres cuatro cinco seis siete ocho diez",
    "uno dos tres cuatro cinco seis siete ocho",
    ' 55" pantalla, \\ 100%\r\nnueva\r✨ ',
)
LINKS = (
    None,
    "",
    "https://a.example/p/123456",
    "https://a.example/p/123456?c=1",
    "https://a.example/manga/7#x",
    "?x",
    "10",
)
PRICES = (
    None,
    -1.0,
    0.0,
    0.5,
    10.0,
    10.01,
    10.0000001,
    50.0,
    100.0,
    100.0,
    100.01,
    111.0,
    120.0,
    2000.0,
)
DISCOUNTS = (None, None, -1.0, 0.0, 16.67, 30.0, 50.0, 50.005, 51.0, 60.0, 70.0, 140.0)
PRICE_TEXTS = (
    "",
    "$1,299.00",
    "$ 50",
    "1.299,00",
    "1.2.3",
    "$.",
    "5.",
    "0",
    "$200 $100 50 %",
    "150%",
    "$1,500,000",
    "n/a",
)
HREFS = (
    "",
    "#",
    "/p/123456789",
    " /p/1 ",
    "../p/2?a=1&amp;copy=2",
    "./x/../p/3#f",
    "//c.example/p/4",
    "p/5",
    "?pid=6",
)
FAILURE_STATUSES = (None, 204, 403, 404, 429, 500, 520, 524)
TIMESTAMP_TEXTS = (
    None,
    "NaT",
    "2025-01-31T23:59:59Z",
    "2025-01-31T23:59:59-06:00",
    "2025-03-09 02:30:00+0530",
    "2025-03-09T02:30:00-00:30",
    "2025-02-30T00:00:00Z",
    "2025-01-31T23:59:59+18:01",
    "2025-01-31T23:59:59Z\n",
    "2025-01-31 23:59:59Z",
)
PATHS = ("", "/", "/Más/X/", "/moda", "/" + "ab/" * 25)
QUERY_STRINGS = (
    "",
    "#top",
    "?q=a&q=b&z=&&nuevo#lista",
    "?page=4&t=M%20L&f=a*b~c%zz&ñ=%C3%B1",
    "?c=1&params=%7B%22page%22%3A+7%2C%22q%22%3A%22ni%C3%B1o%22%2C%22n%22%3A1.50%7D&c=2&params=x",
    "?params=%5B1%5D",
)
PAGE_FRAGMENTS = (
    '<a rel="next" href="?n=2">›</a>',
    "<A REL=next hidden>›</A>",
    '<a aria-label="Página Siguiente">›</a>',
    '<a aria-label="next">x</a>',
    '<a data-js-pagination-link data-page-number="3">3</a>',
    "<a data-js-pagination-link class='x b-pagination-elements_next'></a>",
    '<a><span><i class="i-arrow-right-after"></i></span></a>',
    "<button> NEXT&nbsp;</button>",
    "<button disabled>Siguiente</button>",
    '<!-- <a rel="next"></a> <title>Just a moment</title> -->',
    "<script>var a = '<a rel=\"next\">';</script>",
    "<title>JUST A MOMENT...</title>",
    "<p>Ningún resultado</p>",
    "<p class='captcha Cloudflare'>10 resultados",
)


class EdgeCaseTableGenerator:
    """Generate a reproducible set of crawl tables from a random seed."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self.pick = self._random.choice
        listings = [self._listing(index) for index in range(20)]
        runners = {listing["prefix"]: listing["runner"] for listing in listings} | {
            "unlisted": "offset"
        }
        runs = [run for prefix in runners for run in self._runs(prefix)]
        fetches = [
            fetch
            for run in runs
            for fetch in self._fetches(run, runners[run["prefix"]])
        ]
        for fetch_id, fetch in enumerate(self._random.sample(fetches, len(fetches))):
            fetch["fetch_id"] = fetch_id
        last_attempts = {
            (fetch["prefix"], fetch["stamp"], fetch["page_idx"]): fetch
            for fetch in fetches
        }
        self.tables = {
            "listings": listings,
            "crawl_runs": [run for run in runs if self.often()],
            "snapshot_rows": self._with_copies(
                [row for run in runs for row in self._snapshot(run)]
            ),
            "raw_snapshot_rows": self._with_copies(
                [self._card(row_no) for row_no in range(40)]
            ),
            "snapshot_files": list(
                {
                    file["file_path"]: file for run in runs for file in self._files(run)
                }.values()
            ),
            "page_fetches": self._with_copies(
                [fetch for fetch in fetches if self.often()]
            ),
            "browser_tiles": self._with_copies(
                [tile for page in last_attempts.values() for tile in self._tiles(page)]
            ),
            "watchlists": [
                self._watchlist(index, self.pick(list(runners))) for index in range(60)
            ],
            "home_pages": [self._home_page(index) for index in range(20)],
            "crawl_requests": [self._request(index) for index in range(20)],
        }
        self.tables["snapshot_rows"] += self._weeks_with_sales()

    @staticmethod
    def _weeks_with_sales() -> list[dict]:
        """Return rows for two early sale events in one listing, since random data alone produces none.

        The first event spans a week with no crawl.
        """
        prices_by_week = {0: 90.0, 1: 80.0, 3: 60.0, 4: 60.0, 5: 50.0}
        return [
            dict(
                prefix="x",
                stamp=stamp,
                loaded_at=stamp,
                page_idx=0,
                pos=n,
                product_id=f"s{n}",
                sale_price=price + n,
            )
            for week, price in prices_by_week.items()
            for stamp in [datetime(2024, 11, 18) + timedelta(weeks=week)]
            for n in range(13)
        ]

    def write(self, output_dir: Path) -> str:
        for name, rows in self.tables.items():
            pq.write_table(
                create_arrow_table(name, rows), output_dir / f"{name}.parquet"
            )
        return str(output_dir)

    def often(self, probability: float = 0.93) -> bool:
        return self._random.random() < probability

    def some(self, pool, max_count: int) -> list:
        return [self.pick(pool) for _ in range(self._random.randint(0, max_count))]

    def maybe(self, text: str) -> str:
        return text if self.often(0.55) else ""

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + [row for row in rows if not self.often(0.85)]
        return self._random.sample(rows, len(rows))

    def _listing(self, index: int) -> dict:
        site = self.pick(SITES)
        return {
            "prefix": ("", "x", "x_y", "a/b=c")[index] if index < 4 else f"shop{index}",
            "site": site,
            "category": self.pick(("moda", "marcas", "Hogar", "")),
            "runner": RUNNERS[(index + 1) % 5],
            "base_url": f"https://{site}{self.pick(PATHS)}{QUERY_STRINGS[index % 6]}",
            "first_page": self.pick((None, 0, 1, 5)),
            "page_size": self.pick((None, 0, 4)),
            "page_step": self.pick((None, 0, 3, 5)),
            "max_pages": self.pick((0, 2, 3, 4, 4, 9, 9, 9, 9)),
            "page_param": self.pick((None, "", "p", "pá gina")),
            "extra_params": self.pick((None, "", "q=mujer&lang", "vista=&page=9")),
            "forced_gender": self.pick((None, "", "mujer", "hombre")),
            "house_brand": self.pick((None, "", "Casa")),
            "omit_image_url": self.pick((None, False, True)),
        }

    def _runs(self, prefix: str) -> list[dict]:
        day_offsets = sorted(
            self._random.sample(
                (0, 0.5, 1, 2, 7, 14, 30, 30.5, 31, 32, 60, 61, 62, 69.1), 11
            )
        )
        states = [
            self.pick(("stored",) * 6 + ("unreadable", "pending")) for _ in range(8)
        ] + ["pending"] * 3
        return [
            {
                "prefix": prefix,
                "stamp": datetime(2024, 12, 30) + timedelta(day_offset),
                "batch_id": int(day_offset),
                "run_state": state,
            }
            for day_offset, state in zip(day_offsets, states)
        ]

    def _snapshot(self, run: dict) -> list[dict]:
        if not self.often(0.9 if run["run_state"] == "stored" else 0.1):
            return []
        has_ids = self.often(0.85)
        delay_days = self.pick((0, 0, 1, 20, -1))
        positions = self._random.sample(
            [(page, pos) for page in range(4) for pos in range(4)],
            self.pick((1, 8, 12, 12)),
        )
        return [
            {
                **run,
                "page_idx": page,
                "pos": pos,
                "product_id": self.pick(IDS) if has_ids else None,
                "sku": self.pick(
                    (
                        None,
                        None,
                        "",
                        *(f"S{self._random.randrange(900)}" for _ in range(3)),
                        "S1",
                    )
                ),
                "name": self.pick(NAMES),
                "brand": self.pick(BRANDS),
                "category": self.pick((None, "", "hombre", "Bolsos")),
                "department": self.pick((None, "", "Moda")),
                "gender": self.pick((None, None, "", "unisex")),
                "price_currency": self.pick((None, "", "MXN", "USD")),
                "list_price": self.pick(PRICES),
                "sale_price": self.pick(PRICES),
                "discount_pct": self.pick(DISCOUNTS),
                "promo": self.pick((None, "", " 2x1\xa0", "2x1", "2X1")),
                "availability": self.pick(
                    (None, "InStock", "OutOfStock", "out_of_stock")
                ),
                "enlace": self.pick(LINKS) if self.often(0.3) else None,
                "captured_at": self.pick(TIMESTAMP_TEXTS),
                "loaded_at": run["stamp"]
                + timedelta(delay_days if self.often() else 35),
            }
            for page, pos in positions
        ]

    def _card(self, row_no: int) -> dict:
        return {
            "prefix": "x",
            "stamp": datetime(2025, 1, self.pick((1, 2, 3))),
            "row_no": row_no,
            "pid": self.pick(IDS),
            "url": self.pick(LINKS),
            "price_raw": " ".join(self.some(PRICE_TEXTS, 2)),
            "categoria": "moda",
        }

    def _files(self, run: dict) -> list[dict]:
        stem = f"{run['prefix']}_snapshot_{run['stamp']:%Y%m%d_%H%M%S}"
        return [
            {
                "file_path": f"{directory}{stem}{self.pick(('.parquet',) * 4 + ('.PARQUET', '.parquet\n', '.csv'))}",
                "modified_at": self.pick((run["stamp"], datetime(2025, 4, 1))),
                "size_bytes": self.pick((0, 10, 20, 30, 40)),
            }
            for directory in self.some(("", "history/", "history/backup/"), 3)
        ]

    def _fetches(self, run: dict, runner: str) -> list[dict]:
        if not self.often(0.93 if run["run_state"] == "pending" else 0.05):
            return []
        fetches = []
        success_rate = self.pick((1, 0.9, 0.3))
        for page in range(self.pick((1, 3, 5, 7))):
            for attempt in self.pick(((1,), (1,), (1,), (1, 2), (1, 1, 2))):
                fetch_runner = runner if self.often(0.97) else self.pick(RUNNERS)
                fetched_at = run["stamp"] + timedelta(
                    seconds=self.pick((0, 1, 299, 300, 600, 601, 901.5))
                )
                query = self.pick(
                    (f"?start={page * 5}",) * 5
                    + ("", "?start&start=1", "?restart=1&start=007#x", "?start=1x")
                )
                fetches.append(
                    {
                        **run,
                        "runner": fetch_runner,
                        "page_idx": page,
                        "attempt": attempt,
                        "page_size": self.pick((None, 0, 3, 4, 5, 12)),
                        "url": f"https://{self.pick(SITES[:2])}/moda/lista{query if self.often(0.7) else ''}",
                        "status": (
                            200
                            if self.often(success_rate)
                            else self.pick(FAILURE_STATUSES)
                        ),
                        "elapsed_ms": self.pick((None, 5, 900)),
                        "fetched_at": fetched_at,
                        "logged_at": fetched_at
                        + timedelta(hours=self.pick((0, 1, 1.01, 48, 2000))),
                        "html": self._page(fetch_runner),
                    }
                )
        return fetches

    def _page(self, runner: str) -> str | None:
        if not self.often():
            return self.pick((None, "", " "))
        render = {
            "offset": self._offset_tile,
            "search": self._search_tile,
            "raw": self._raw_card,
        }.get(runner, str)
        body = "".join(
            render() for _ in range(self.pick((0, 2, 3, 4, 4, 6, 6)))
        ) + "".join(self.some(PAGE_FRAGMENTS, 5))
        return f"<!DOCTYPE html><html><body></p>{body}{self.maybe('</body></html>')}"

    def _text(self, pool) -> str:
        return html.escape(self.pick(pool) or "")

    def _attribute(self, name: str, pool) -> str:
        return self.maybe(f' {name}="{self._text(pool)}"')

    def _link(self, text: str = "ver") -> str:
        return self.maybe(f'<a href="{self.pick(HREFS)}">{text}</a>')

    def _amount(self, classes: str) -> str:
        return f'<span class="{classes}"{self._attribute("content", PRICE_TEXTS)}>{self._text(PRICE_TEXTS)}</span>'

    def _payload(self) -> str | None:
        product = {
            "id": self.pick((*IDS, 77)),
            "name": self.pick(NAMES),
            "brand": self.pick(BRANDS),
            "category": self.pick((None, "", "A &amp; B")),
            self.pick(("departmentName", "department")): self.pick(("", "Moda")),
            "price": self.pick((None, "", "N/A", 0, 49.5, "1e2", " 12 ")),
            "metric1": self.pick((None, "NaN", "5d", 0, 200, "199.90")),
            "priceCurrency": self.pick((None, "USD")),
            "availability": self.pick((None, "InStock")),
        }
        valid = json.dumps({"product": product}, ensure_ascii=self.often(0.5))
        edge_cases = (
            None,
            "",
            "[]",
            "{}",
            "null",
            '{"product":null,"id":5}',
            '{"product":"x"}',
            "{'product':{}}",
        )
        return self.pick(
            (valid,) * 8
            + (
                json.dumps(product),
                html.escape(valid),
                valid[:-1],
                valid[:30],
                valid + "x",
                *edge_cases,
            )
        )

    def _offset_tile(self) -> str:
        attributes = "".join(
            self._attribute(name, pool)
            for name, pool in (
                ("data-pid", IDS),
                ("data-cnstrc-item-id", IDS),
                ("data-cnstrc-item-name", NAMES),
                ("data-brand", BRANDS),
                ("data-analytics", [self._payload()]),
            )
        )
        meta_tags = "".join(
            f'<meta itemprop={name}{self._attribute("content", (" 21 ", "", "15"))}>'
            for name in self.some(
                ("productID", "sku", "name", "image", "priceCurrency", "availability"),
                3,
            )
        )
        prices = "".join(
            f'<div class="b-product_price-{kind}">{self._amount("b-product_price-value")}</div>'
            for kind in ("old", *self.some(("sales", "sales m-reduced"), 3))
        )
        inner = (
            self.maybe(
                f'<div class="b-product_tile-brand"> de <h4>{self._text(BRANDS)}</h4></div>'
            )
            + self.maybe(
                f"<h3 class='b-product_tile-name'>{self._text(NAMES)}<!-- x --> <b>ya</h3>"
            )
            + f"{self._link()}{meta_tags}{prices}"
        )
        depth = self.pick((0, 6, 7))
        nested = f"{'<section>' * depth}<article class=b-product_tile_item>{inner}</article>{'</section>' * depth}"
        return self.pick(
            (
                f'<div class="b-product"{attributes}>{inner}</div>',
                f"<DIV CLASS='product-tile'{attributes}>{inner}</DIV>",
                f'<span class="b-product"{attributes}>{nested}</span>',
                f'<div class="x b-product"{attributes}>{nested}</div>',
            )
        )

    def _search_tile(self) -> str:
        image_attrs = "".join(
            self._attribute(name, ("", "/i.jpg", "//c.example/j.jpg"))
            for name in ("data-src", "data-original", "src")
        )
        prices = (
            self.maybe(f"<del>{self._amount('value')}</del>")
            + self.maybe(f"<b class='sales'>{self._amount('value')}</b>")
            + "".join(
                map(
                    self._amount,
                    self.some(
                        (
                            "value",
                            "value",
                            "prices__value--original",
                            "prices__value--discount",
                        ),
                        2,
                    ),
                )
            )
        )
        return (
            f'<li class="grid-tile"{self._attribute("data-analytics", [self._payload()])}>'
            f"<div{self._attribute('data-pid', (' 10 ', '', '21', '22'))}><img{image_attrs}/>{self._link()}</div>"
            + self.maybe(f"<h3>{self._link(self._text(NAMES))}</h3>")
            + self.maybe(f'<meta itemprop="name" content="{self._text(NAMES)}">')
            + self.maybe(f'<i class="brand">{self._text(BRANDS)}</i>')
            + self.maybe('<i class="sold-out"></i>')
            + f'<div class="{self.pick(("prices", "prices", "other"))}">{prices}</div>{"</li>" if self.often() else ""}'
        )

    def _raw_card(self) -> str:
        tag, classes = self.pick(
            (("section", ""),) * 6 + (("div", "Product big-CARD"), ("li", "grid-tile"))
        )
        id_attrs = "".join(
            self._attribute(name, IDS)
            for name in self.some(("data-product-id", "data-pid", "data-sku"), 1)
        )
        return (
            f'<{tag} class="{classes}"{id_attrs}>{self._link()}{self._link()}'
            + self.maybe(f'<b class="Card-Title">{self._text(NAMES)}</b>')
            + self.maybe(f"<h2>{self._text(NAMES)}</h2>")
            + self.maybe(f"<h3>{self._text(NAMES)}</h3>")
            + self.maybe(f'<em class="item-brand">{self._text(BRANDS)}</em>')
            + self.maybe(f'<i class="pricing">{self._text(PRICE_TEXTS)}</i>')
            + f"<p>por {self._text(PRICE_TEXTS)}</p></{tag}>"
        )

    def _tiles(self, page: dict) -> list[dict]:
        if page["runner"] not in ("jsonfirst", "dom") or not self.often(0.88):
            return []
        images = [
            {"src": src, "data_src": data_src}
            for src in (None, "", "data:x", "http://i/1")
            for data_src in (None, "http://i/2")
        ]
        links = [
            {"kind": kind, "href": href}
            for kind in ("name", "image", "heading", "other", None)
            for href in LINKS
        ]
        prices = [
            {"kind": kind, "content_attr": content, "caption": caption}
            for kind in ("old", "sales", "other")
            for content in (None, "", "80")
            for caption in (None, *PRICE_TEXTS)
        ]
        return [
            {
                **page,
                "pos": pos,
                "seen_at": page["fetched_at"]
                + timedelta(seconds=self.pick((-1, 0, 5, 600, 601))),
                "stale": not self.often(0.88),
                "data_pid": self.pick(IDS),
                "analytics": self._payload(),
                "shown": self.pick(
                    (
                        None,
                        {
                            "brand": self.pick(BRANDS),
                            "name": self.pick(NAMES),
                            "promo": self.pick((None, " ", " 2x1")),
                        },
                    )
                ),
                "links": self.some([*links, None], 3) if self.often() else None,
                "images": self.some([*images, None], 3) if self.often() else None,
                "prices": self.some([*prices, None], 3) if self.often() else None,
            }
            for pos in self._random.sample(range(6), self.pick((1, 2, 4)))
        ]

    def _typed_list(self, pool) -> str | None:
        items = [
            f"{item or ''}{self.pick((',', ';', '\n', '\r\n', ' ,'))}"
            for item in self.some(pool, 7)
        ]
        return "".join(items) if self.often() else None

    def _watchlist(self, watchlist_id: int, prefix: str) -> dict:
        terms = self._typed_list((*BRANDS, "lino", ".*", "100%", "o"))
        return {
            "watchlist_id": watchlist_id,
            "prefix": prefix,
            "terms": terms,
            "threshold": self.pick((None, 0.0, 30.0, 60.0)),
        }

    def _home_page(self, capture_id: int) -> dict:
        site = self.pick(SITES)
        anchors = "".join(
            f'<a class="{" ".join(f"b-categories_navigation-link_{level}" for level in self.some((1, 2, 3, 10), 2))}"'
            f' href="{href}">{self.pick(("Moda", "moda", " Casa&nbsp; <b>hoy</b>", "<img src=x>"))}</a>'
            for href in self.some(
                ("/moda/", "/moda?x", " /Más/X ", "hogar", "", "/", "/a/../b"), 12
            )
        )
        return {
            "capture_id": capture_id,
            "site": site,
            "url": f"https://{site}/",
            "fetched_at": datetime(2025, 1, self.pick((1, 2, 3))),
            "html": (
                f"<nav>\r\n{anchors}" if self.often(0.85) else self.pick((None, ""))
            ),
        }

    def _request(self, request_id: int) -> dict:
        urls = (
            "https://a.example/moda",
            "https://b.example/",
            " # nota",
            "",
            "https://a.example/buscar?q=ni%C3%B1o",
        )
        return {
            "request_id": request_id,
            "site": self.pick(SITES),
            "requested_at": datetime(2025, 1, 1),
            "urls_file": self.pick((None, "\r\n".join(self.some(urls, 3)))),
            "urls": self.pick((None, "\n".join(self.some(urls, 3)))),
            "presets": self._typed_list(("MODA", "marcas", "Hogar", "nada")),
            "search_terms": self.pick(
                (None, self._typed_list(("niño", "a*b~c d", "")))
            ),
        }
