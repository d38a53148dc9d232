"""Pure-Python reference model for the page-level queries and end-to-end jobs.

Runs and pages are processed sequentially. Each :class:`CrawlModel` method named
after a query returns the expected rows for that query.
"""

import json
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from datetime import UTC, datetime, timedelta
from functools import cached_property
from itertools import pairwise, product
from operator import itemgetter
from urllib.parse import parse_qsl, urlencode, urlsplit

import pyarrow.parquet as pq

from tests.models import tiles
from tests.models.tiles import pick, collapse_whitespace
from tests.models.trees import match_selector, parse

PRICE_COLUMNS = ("list_price", "sale_price", "discount_pct")
run_of = itemgetter("prefix", "stamp")
page_of = itemgetter("prefix", "stamp", "page_idx")
get_row_key = itemgetter("prefix", "stamp", "page_idx", "pos")


def group_rows(rows: Iterable[dict], key: Callable) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def _exceeds_tolerance(
    old: dict, new: dict, column: str, tolerance: float = 0.01
) -> bool:
    return (
        None not in (old[column], new[column])
        and abs(old[column] - new[column]) > tolerance
    )


def _nullness_changed(old: dict, new: dict, column: str) -> bool:
    return (old[column] is None) != (new[column] is None)


def is_changed(runner: str, old: dict, new: dict) -> bool:
    if runner == "jsonfirst":
        prices_changed = any(
            _exceeds_tolerance(old, new, column, 1e-6)
            or _nullness_changed(old, new, column)
            for column in PRICE_COLUMNS
        )
        return prices_changed or pick(old["promo"]) != pick(new["promo"])
    return any(_exceeds_tolerance(old, new, column) for column in PRICE_COLUMNS) or (
        runner != "dom" and _nullness_changed(old, new, "sale_price")
    )


def choose_key_column(runner: str, old_rows: list[dict], new_rows: list[dict]) -> str:
    had_ids, has_ids = (
        any(row["product_id"] is not None for row in snapshot)
        for snapshot in (old_rows, new_rows)
    )
    if runner == "dom":
        return "product_id" if has_ids else "enlace"
    return (
        "product_id"
        if runner == "jsonfirst" or (has_ids and (had_ids or not old_rows))
        else "sku"
    )


def differences(runner: str, old_rows: list[dict], new_rows: list[dict]) -> list[dict]:
    key_column = choose_key_column(runner, old_rows, new_rows)
    old_by_key = group_rows(old_rows, itemgetter(key_column))
    new_by_key = group_rows(new_rows, itemgetter(key_column))
    return [
        {
            "change_type": "CHANGED" if old and new else "NEW" if new else "REMOVED",
            "diff_key": key,
            "old": old,
            "new": new,
        }
        for key in {*old_by_key, *new_by_key}
        for old, new in product(old_by_key.get(key, [{}]), new_by_key.get(key, [{}]))
        if not (old and new) or is_changed(runner, old, new)
    ]


def terms(watchlist: dict, separators: str) -> list[str]:
    return [
        term.strip()
        for term in re.split(f"[{separators}]", watchlist["terms"] or "")
        if term.strip()
    ]


def threshold(watchlist: dict) -> float:
    return 51 if watchlist["threshold"] is None else watchlist["threshold"]


def with_query(url: str, parameters: Iterable[tuple]) -> str:
    return urlsplit(url)._replace(query=urlencode(list(parameters))).geturl()


class CrawlModel:
    """In-memory model of a directory of crawl tables, deduplicated by key on load."""

    def __init__(self, data_dir: str):
        def read_table(table: str, key: Callable) -> list[dict]:
            rows_by_key = {
                key(row): row
                for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
            }
            return [rows_by_key[row_key] for row_key in sorted(rows_by_key)]

        self.listings = {
            row["prefix"]: row for row in read_table("listings", itemgetter("prefix"))
        }
        self.runs = read_table("crawl_runs", run_of)
        self.stored = group_rows(read_table("snapshot_rows", get_row_key), run_of)
        self.fetches = read_table(
            "page_fetches",
            itemgetter("prefix", "stamp", "page_idx", "attempt", "fetch_id"),
        )
        self.tiles = read_table("browser_tiles", get_row_key)
        self.tiles_on = group_rows(self.tiles, page_of)
        self.watchlists = group_rows(
            read_table("watchlists", itemgetter("watchlist_id")), itemgetter("prefix")
        )
        self.captures = read_table("home_pages", itemgetter("fetched_at", "capture_id"))

    def extract_offset_tiles(self) -> list[dict]:
        return [row for page in self.fetches for row in tiles.parse_offset_tiles(page)]

    stream_page_extraction = extract_offset_tiles

    def _search_tiles(self, page: dict) -> list[dict]:
        return tiles.parse_search_tiles(
            page, self.listings.get(page["prefix"], {}).get("house_brand")
        )

    def extract_search_tiles(self) -> list[dict]:
        return [row for page in self.fetches for row in self._search_tiles(page)]

    extract_search_prices = extract_search_tiles

    def extract_raw_tiles(self) -> list[dict]:
        return [row for page in self.fetches for row in tiles.parse_raw_cards(page)]

    def extract_jsonfirst_tiles(self) -> list[dict]:
        return [tiles.jsonfirst_row(tile) for tile in self.tiles if not tile["stale"]]

    def extract_dom_tiles(self) -> list[dict]:
        return [tiles.dom_row(tile) for tile in self.tiles if not tile["stale"]]

    def analytics_payload_audit(self) -> list[dict]:
        return [
            {
                **class_tiles[0],
                "payload_class": payload_class,
                "n_tiles": len(class_tiles),
                "n_with_pid": sum(bool(tile["data_pid"]) for tile in class_tiles),
                "share": len(class_tiles) / len(run_tiles),
            }
            for run_tiles in group_rows(self.tiles, run_of).values()
            for payload_class, class_tiles in group_rows(
                run_tiles, tiles.payload_class
            ).items()
        ]

    def discover_menu_links(self) -> list[dict]:
        return [link for capture in self.captures for link in tiles.menu_links(capture)]

    def menu_changes(self) -> list[dict]:
        def normalize_url(url: str) -> str:
            return re.split("[?#]", url)[0].rstrip("/")

        tracked_urls = {
            (listing["site"], normalize_url(listing["base_url"]))
            for listing in self.listings.values()
        }
        changes = []
        for site, links in group_rows(
            self.discover_menu_links(), itemgetter("site")
        ).items():
            for menu_pair in pairwise(
                group_rows(links, itemgetter("capture_id")).values()
            ):
                old, new = (
                    {(link["menu_level"], link["url"]): link["label"] for link in menu}
                    for menu in menu_pair
                )
                changes += [
                    {
                        **menu_pair[1][0],
                        "menu_level": link_key[0],
                        "url": link_key[1],
                        "change_type": (
                            "ADDED"
                            if link_key not in old
                            else "RENAMED" if link_key in new else "DROPPED"
                        ),
                        "label_old": old.get(link_key),
                        "label_new": new.get(link_key),
                        "is_tracked": (site, normalize_url(link_key[1]))
                        in tracked_urls,
                    }
                    for link_key in {*old, *new}
                    if old.get(link_key) != new.get(link_key)
                ]
        return changes

    def numbered_page_plan(self) -> list[dict]:
        pages = []
        for listing in self.listings.values():
            for page_idx in range(
                listing["max_pages"] if listing["runner"] == "search" else 0
            ):
                page_num = page_idx + (
                    1 if listing["first_page"] is None else listing["first_page"]
                )
                base_params, extra_params = (
                    parse_qsl(q or "", True)
                    for q in (
                        urlsplit(listing["base_url"]).query,
                        listing["extra_params"],
                    )
                )
                url = with_query(
                    listing["base_url"],
                    dict(
                        [
                            *base_params,
                            (listing["page_param"] or "page", page_num),
                            *extra_params,
                        ]
                    ).items(),
                )
                pages.append(
                    {**listing, "page_idx": page_idx, "page_num": page_num, "url": url}
                )
        return pages

    def json_param_page_plan(self) -> list[dict]:
        pages = []
        for listing in self.listings.values():
            params_by_name = group_rows(
                parse_qsl(urlsplit(listing["base_url"]).query, True) + [("params", "")],
                itemgetter(0),
            )
            base_payload = tiles.try_parse_json(params_by_name["params"][0][1])
            for page_num in range(
                1, listing["max_pages"] + 1 if listing["runner"] == "jsonfirst" else 0
            ):
                page_payload = {
                    **(base_payload if isinstance(base_payload, dict) else {}),
                    "page": page_num,
                }
                params_by_name["params"] = [
                    ("params", json.dumps(page_payload, separators=(",", ":")))
                ]
                url = with_query(listing["base_url"], sum(params_by_name.values(), []))
                pages.append(
                    {
                        **listing,
                        "page_num": page_num,
                        "url": url if page_num > 1 else listing["base_url"],
                    }
                )
        return pages

    def normalize_capture_times(self) -> list[dict]:
        def parse_to_utc(text: str | None) -> datetime | None:
            try:
                timestamp = datetime.fromisoformat(text or "")
            except ValueError:
                return None
            is_supported_format = re.fullmatch(
                r".{10}(T.{8}(Z|[+-]..:..)| .{8}[+-]\d{4})", text
            )
            if not is_supported_format or abs(timestamp.utcoffset()) > timedelta(
                hours=18
            ):
                return None
            return timestamp.astimezone(UTC).replace(tzinfo=None)

        time_ranges = []
        for rows in filter(None, self.stored.values()):
            timestamps = [
                timestamp
                for row in rows
                if (timestamp := parse_to_utc(row["captured_at"]))
            ]
            first_utc = min(timestamps, default=None)
            counts = {"n_rows": len(rows), "n_unreadable": len(rows) - len(timestamps)}
            formatted_times = {
                "file_stamp": first_utc and f"{first_utc:%Y%m%d_%H%M%S}",
                "capture_month": first_utc and f"{first_utc:%Y-%m}",
            }
            time_ranges.append(
                {
                    **rows[0],
                    **counts,
                    "first_utc": first_utc,
                    "last_utc": max(timestamps, default=None),
                    **formatted_times,
                }
            )
        return time_ranges

    @cached_property
    def browser_pages(self) -> list[dict]:
        pages = []
        browser_fetches = [
            fetch for fetch in self.fetches if fetch["runner"] in ("jsonfirst", "dom")
        ]
        for run_fetches in group_rows(
            {page_of(fetch): fetch for fetch in browser_fetches}.values(), run_of
        ).values():
            prev_page = None
            for fetch in run_fetches:
                page_tiles = self.tiles_on[page_of(fetch)]
                page_html = (fetch["html"] or "").lower()
                blocked = re.search(
                    "access denied|request blocked|unusual traffic|i am not a robot|captcha|/cdn-cgi/",
                    page_html,
                )
                no_results = re.search(
                    "no se encontraron|sin resultados|0 resultados|ningún resultado",
                    page_html,
                )
                title = parse(page_html).first(match_selector("title")).text or ""
                first_row = (
                    tiles.dom_row(page_tiles[0])
                    if page_tiles and not page_tiles[0]["stale"]
                    else {}
                )
                first_key = pick(first_row.get("product_id"), first_row.get("enlace"))
                next_rule = tiles.next_rule(fetch["html"])
                prev_page = {
                    **fetch,
                    "n_tiles": len(page_tiles),
                    "page_status": (
                        "ok"
                        if page_tiles
                        else "blocked" if blocked else "end" if no_results else "empty"
                    ),
                    "challenge": not page_tiles
                    and ("cloudflare" in page_html or "just a moment" in title),
                    "next_rule": next_rule,
                    "has_next": next_rule is not None,
                    "reached": not prev_page
                    or (prev_page["reached"] and prev_page["has_next"]),
                    "first_key": first_key,
                    "stalled": bool(prev_page)
                    and prev_page["url"] == fetch["url"]
                    and len({first_key, prev_page["first_key"]} - {None}) < 2,
                }
                pages.append(prev_page)
        return pages

    def browser_page_status(self) -> list[dict]:
        return self.browser_pages

    next_page_links = stalled_pagination = browser_page_status

    def offset_page_yields(self) -> list[dict]:
        page_stats = []
        for (prefix, stamp), pages in self._winners("offset").items():
            seen_keys, empty_streaks = {None}, [0]
            for page_idx, fetch in pages:
                keys = (
                    [
                        pick(row["product_id"], row["enlace"])
                        for row in tiles.parse_offset_tiles(fetch)
                    ]
                    if fetch
                    else []
                )
                counts = {"n_tiles": len(keys), "n_new": len(set(keys) - seen_keys)}
                visited_flags = {
                    "visited_1": max(empty_streaks) < 1,
                    "visited_2": max(empty_streaks) < 2,
                }
                seen_keys.update(keys)
                empty_streaks.append(0 if counts["n_new"] else empty_streaks[-1] + 1)
                page = {
                    "prefix": prefix,
                    "stamp": stamp,
                    "page_idx": page_idx,
                    "empty_streak": empty_streaks[-1],
                }
                page_stats.append(page | counts | visited_flags)
        return page_stats

    @cached_property
    def winners(self) -> dict[tuple, list[tuple[int, dict | None]]]:
        return self._winners("offset", "search", "raw")

    def _winners(self, *runners: str) -> dict[tuple, list[tuple[int, dict | None]]]:
        """Map each run to ``(page_idx, fetch)`` pairs.

        ``fetch`` is the page's first attempt with a non-retryable status, or None if
        that attempt failed or there is no such attempt.
        """
        retryable_statuses = {
            "offset": {520, 522, 523, 524},
            "raw": {None, 403, 429, *range(500, 600)},
            "search": set(),
        }
        pages_by_run = defaultdict(list)
        for (*run_key, page_idx), attempts in group_rows(
            (f for f in self.fetches if f["runner"] in runners), page_of
        ).items():
            selected = next(
                (
                    fetch
                    for fetch in attempts
                    if fetch["status"] not in retryable_statuses[fetch["runner"]]
                ),
                None,
            )
            if (
                selected
                and selected["runner"] == "raw"
                and not (selected["status"] == 200 and selected["html"])
            ):
                selected = None
            pages_by_run[tuple(run_key)].append(
                (
                    page_idx,
                    (
                        selected
                        if selected and (selected["status"] or 400) < 400
                        else None
                    ),
                )
            )
        return pages_by_run

    def _pages(
        self, run: dict, runner: str
    ) -> list[tuple[int, list[dict] | None, bool]]:
        """Return ``(page_idx, rows, has_next)`` for each page of a run; ``rows`` is None if the page aborts the run."""
        if runner == "offset":
            return [
                (page_idx, tiles.parse_offset_tiles(fetch) if fetch else [], True)
                for page_idx, fetch in self.winners[run_of(run)]
            ]
        if runner == "search":
            return [
                (page_idx, fetch and self._search_tiles(fetch), True)
                for page_idx, fetch in self.winners[run_of(run)]
            ]
        fetch_by_page = {
            fetch["page_idx"]: fetch
            for fetch in (self.browser_pages if runner == "dom" else self.fetches)
            if run_of(fetch) == run_of(run)
        }
        parse_tile = tiles.dom_row if runner == "dom" else tiles.jsonfirst_row
        return [
            (
                page_idx,
                (
                    [
                        parse_tile(tile)
                        for tile in self.tiles_on[page_of(fetch)]
                        if not tile["stale"]
                    ]
                    if fetch.get("n_tiles", 1)
                    else None
                ),
                fetch.get("has_next", True),
            )
            for page_idx, fetch in fetch_by_page.items()
        ]

    def _snapshot(self, run: dict, listing: dict) -> list[dict] | None:
        max_empty_streak = {"search": 2, "dom": None}.get(listing["runner"], 1)
        products, cumulative_counts = {}, [0]
        for page_idx, rows, has_next in self._pages(run, listing["runner"]):
            if page_idx >= listing["max_pages"]:
                break
            if rows is None:
                return None
            for row in rows:
                products.setdefault(pick(row["product_id"], row["enlace"]), row)
            products.pop(None, None)
            if (
                cumulative_counts.count(len(products)) == max_empty_streak
                or not has_next
            ):
                break
            cumulative_counts.append(len(products))
        return list(products.values())

    def reports(self, runner: str) -> list[dict]:
        """Return a report for each pending run of ``runner``.

        Each report includes the run's snapshot (``rows``), the previous snapshot
        (``before``) and the diff between them (``differences``).
        """
        reports, latest_snapshots = [], {}
        for run in self.runs:
            listing = self.listings.get(run["prefix"], {})
            if listing.get("runner") != runner:
                continue
            if run["run_state"] != "pending":
                if run["run_state"] == "stored":
                    latest_snapshots[run["prefix"]] = (
                        run["stamp"],
                        self.stored[run_of(run)],
                    )
                elif runner in ("offset", "dom"):
                    latest_snapshots[run["prefix"]] = run["stamp"], []
                continue
            prev_stamp, prev_rows = latest_snapshots.get(run["prefix"], (None, []))
            snapshot = self._snapshot(run, listing)
            rows = snapshot or []
            changes = (
                differences(runner, prev_rows, rows)
                if rows or (runner == "dom" and snapshot is not None)
                else []
            )
            change_counts = Counter(change["change_type"] for change in changes)
            reports.append(
                {
                    **run,
                    **{
                        f"n_{change_type.lower()}": change_counts[change_type]
                        for change_type in ("NEW", "CHANGED", "REMOVED")
                    },
                    "listing": listing,
                    "prev_stamp": prev_stamp,
                    "aborted": snapshot is None,
                    "rows": rows,
                    "before": prev_rows,
                    "differences": changes,
                    "candidates": [change for change in changes if change["new"]],
                    "n_rows": len(rows),
                    "n_big": sum((row["discount_pct"] or 0) >= 51 for row in rows),
                }
            )
            if snapshot is not None:
                latest_snapshots[run["prefix"]] = run["stamp"], rows
        return reports

    def offset_catalog_run(self) -> list[dict]:
        return self.reports("offset")

    stream_catalog_runs = offset_catalog_run

    def all_categories_run(self) -> list[dict]:
        return [
            {
                **change["new"],
                **change,
                **report,
                "run_category": report["listing"]["category"],
                **{
                    f"{column}_{side}": change[side].get(column)
                    for column in PRICE_COLUMNS
                    for side in ("old", "new")
                },
            }
            for report in self.reports("offset")
            for change in report["candidates"]
        ]

    def category_group_run(self) -> list[dict]:
        return [
            {
                **row,
                "category": row["category"] or report["listing"]["category"],
                "band": max(
                    (
                        band
                        for band in (30, 50, 60, 70)
                        if (row["discount_pct"] or 0) >= band
                    ),
                    default=None,
                ),
            }
            for report in self.reports("offset")
            for row in report["rows"]
        ]

    def brand_alert_run(self) -> list[dict]:
        discounted_changes = [
            {
                **change,
                **{
                    column: change[column] or change["old"].get(column)
                    for column in ("brand", "name")
                },
            }
            for change in self.all_categories_run()
            if (change["discount_pct"] or 0) > 0
        ]
        return [
            {**change, **watchlist}
            for change in discounted_changes
            for watchlist in self.watchlists[change["prefix"]]
            if any(
                term.lower() in (change[column] or "").lower()
                for term in terms(watchlist, ",;")
                for column in ("brand", "name")
            )
        ]

    def search_catalog_run(self) -> list[dict]:
        rows = []
        for report in self.reports("search"):
            key_column = choose_key_column("search", report["before"], report["rows"])
            prev_discounts = {
                row[key_column]: row["discount_pct"]
                for row in reversed(report["before"])
            } | {None: None}
            for row in report["rows"]:
                search_text = f"{row['enlace'] or ''} {row['category'] or ''} {row['name'] or ''}".lower()
                gender_patterns = {
                    "mujer": "/mujer|/woman| mujer ",
                    "hombre": "/hombre|/man| hombre ",
                }
                derived_columns = {
                    "snapshot_month": f"{row['stamp']:%Y-%m}",
                    "gender": pick(
                        report["listing"]["forced_gender"],
                        *(
                            g
                            for g in gender_patterns
                            if re.search(gender_patterns[g], search_text)
                        ),
                    ),
                    "discount_pct_prev": prev_discounts.get(row[key_column]),
                    "highlight": (row["discount_pct"] or 0) >= 60,
                }
                rows.append(row | derived_columns)
        return rows

    def jsonfirst_catalog_run(self) -> list[dict]:
        def should_alert(row: dict, watchlist: dict) -> bool:
            is_watched = row["brand"] in {
                collapse_whitespace(term).upper() for term in terms(watchlist, "\n,;")
            }
            return (
                is_watched
                and row["discount_pct"] is not None
                and row["discount_pct"] >= threshold(watchlist)
            )

        return self._with_alerts("jsonfirst", should_alert)

    def dom_catalog_run(self) -> list[dict]:
        def should_alert(row: dict, watchlist: dict) -> bool:
            is_watched = (row["brand"] or "").casefold() in {
                term.casefold() for term in terms(watchlist, "\r\n")
            }
            return is_watched and (row["discount_pct"] or 0) >= threshold(watchlist)

        return self._with_alerts("dom", should_alert)

    def _with_alerts(
        self, runner: str, should_alert: Callable[[dict, dict], bool]
    ) -> list[dict]:
        return [
            {
                **report,
                "n_alerts": sum(
                    should_alert(change["new"], watchlist)
                    for change, watchlist in product(
                        report["candidates"], self.watchlists[report["prefix"]]
                    )
                ),
            }
            for report in self.reports(runner)
        ]

    def raw_listing_run(self) -> list[dict]:
        summaries = []
        for run in self.runs:
            listing = self.listings.get(run["prefix"], {})
            if run["run_state"] != "pending" or listing.get("runner") != "raw":
                continue
            pages = [
                fetch and tiles.parse_raw_cards(fetch)
                for _, fetch in self.winners[run_of(run)]
            ]
            # Encode pages as F (failed), E (empty) or R (has rows). An empty page and the next count once toward max_pages.
            page_codes = "".join(
                "F" if cards is None else "R" if cards else "E" for cards in pages
            )
            codes_within_limit = "".join(
                re.findall("E.?|.", page_codes)[: max(listing["max_pages"], 0)]
            )
            stop_match = re.search(
                "(?P<errors>FFF)|(?P<empty>E(?!R))", codes_within_limit
            )
            cards = [
                card
                for cards in pages[
                    : stop_match.end() if stop_match else len(codes_within_limit)
                ]
                for card in cards or []
            ]
            counts = {
                "n_rows": len(cards),
                "n_mentions": sum(
                    bool(re.search("50 ?%", card["price_raw"])) for card in cards
                ),
            }
            summaries.append(
                {
                    **run,
                    **counts,
                    "categoria": listing["category"],
                    "stop_reason": stop_match.lastgroup if stop_match else "end",
                }
            )
        return summaries
