"""End-to-end tests for job outputs, input validation and rerun behavior."""

from pathlib import Path

import pytest

from catalogwatch.errors import Refused
from catalogwatch.jobs.alerts import replay_alerts
from catalogwatch.jobs.backlog import Backlog, RunOptions
from catalogwatch.jobs.browser import run_dom_catalog, run_jsonfirst_catalog
from catalogwatch.jobs.offset import (
    run_all_categories,
    run_brand_alerts,
    run_category_group,
    run_offset_catalog,
)
from catalogwatch.jobs.planning import (
    collect_urls,
    discover_links,
    plan_resumption,
    register_urls,
    with_registered_listings,
)
from catalogwatch.jobs.raw import run_raw_listings
from catalogwatch.jobs.search import run_search_catalog
from catalogwatch.plans.requests import build_manual_request
from catalogwatch.sources import schemas
from catalogwatch.sources.store import Store
from catalogwatch.sources.tables import CrawlTables
from tests.shop import DISPLAYED_PRICES, fetch, shop
from tests.support import (
    SimulatedCrash,
    day,
    create_df,
    read_parquet_rows,
    collect_dicts,
    snapshot,
    stopping_before_promotion,
    collect_tuples,
)

COUNT_COLUMNS = ("prefix", "stamp", "n_rows", "n_new", "n_changed", "n_removed")


def read_table_files(store, table: str, suffix: str) -> dict[str, bytes]:
    """Return the contents of a table's data files, keyed by partition directory."""
    table_dir = Path(store.folder(table))
    return {
        str(file.parent.relative_to(table_dir)): file.read_bytes()
        for file in table_dir.rglob(f"*.{suffix}")
    }


def test_offset_job_recovers_from_crash_and_publishes_each_run_once(
    spark, store, caplog
):
    tables = shop(spark, "offset")
    with stopping_before_promotion(), pytest.raises(SimulatedCrash):
        run_offset_catalog(tables, store)
    assert not store.has("history")

    run_offset_catalog(tables, store)
    summaries_df = run_offset_catalog(tables, store)
    assert store.labels() == ["offset"]
    assert collect_tuples(summaries_df, *COUNT_COLUMNS, "prev_state") == [
        ("marcas", day(30), 1, 1, 0, 0, "unreadable"),
        ("marcas", day(31), 0, 0, 0, 0, "pending"),
        ("moda", day(30), 3, 1, 1, 1, "stored"),
        ("moda", day(31), 2, 0, 0, 1, "pending"),
    ]
    assert "unreadable snapshot" in caplog.text
    history_df = store.read("history")
    assert set(schemas.SNAPSHOT_ROWS.names) < set(history_df.columns)
    assert (
        collect_tuples(history_df, "prefix", "image_url")
        == [("marcas", None)] + [("moda", "https://shop.example/i.jpg")] * 5
    )
    assert collect_tuples(
        store.read("snapshot").filter("band IS NOT NULL"), "band"
    ) == [(60,), (60,), (70,)]
    assert collect_tuples(store.read("new"), "product_id", "sale_price") == [
        ("10004", 30.0),
        ("10005", 90.0),
    ]
    assert collect_tuples(
        store.read("changes"), "diff_key", "sale_price_old", "sale_price_new"
    ) == [("10002", 80.0, 40.0)]
    assert collect_tuples(store.read("removed"), "product_id", "stamp") == [
        ("10003", day(30)),
        ("10004", day(31)),
    ]


def test_rebuild_overwrites_output_of_resumed_crawl(spark, store):
    run_offset_catalog(
        shop(
            spark,
            "offset",
            page_fetches=[fetch("moda", 31, DISPLAYED_PRICES["moda", 31])],
        ),
        store,
    )
    assert collect_tuples(store.read("new"), "product_id") == [("10001",), ("10002",)]
    summaries_df = run_offset_catalog(
        shop(spark, "offset"), store, "moda", RunOptions(rebuild=True)
    )
    assert collect_tuples(summaries_df, "prefix", "n_rows") == [
        ("marcas", 0),
        ("marcas", 0),
        ("moda", 2),
        ("moda", 3),
    ]
    assert collect_tuples(store.read("new"), "product_id") == [("10004",)]
    assert (
        store.read("history").count()
        == len(read_parquet_rows(store, "history", "pos"))
        == 5
    )


def test_published_run_remains_baseline_after_its_pages_are_deleted(spark, store):
    first_run, second_run = (
        {"prefix": "moda", "stamp": day(day_offset), "run_state": "pending"}
        for day_offset in (30, 31)
    )
    run_offset_catalog(shop(spark, "offset", crawl_runs=[first_run]), store)
    runs = [first_run | {"run_state": "stored"}, second_run]
    pages = [fetch("moda", 31, DISPLAYED_PRICES["moda", 31])]
    summaries_df = run_offset_catalog(
        shop(spark, "offset", crawl_runs=runs, page_fetches=pages), store
    )
    assert collect_tuples(summaries_df, *COUNT_COLUMNS) == [
        ("moda", day(30), 3, 3, 0, 0),
        ("moda", day(31), 2, 0, 0, 1),
    ]


def test_empty_previous_snapshot_can_be_skipped(spark, store):
    tables = shop(
        spark, "offset", page_fetches=[fetch("moda", 31, DISPLAYED_PRICES["moda", 31])]
    )
    summaries_df = run_offset_catalog(
        tables, store, "moda", RunOptions(skip_empty_previous=True)
    )
    assert collect_tuples(summaries_df, *COUNT_COLUMNS, "prev_stamp")[1] == (
        "moda",
        day(31),
        2,
        0,
        1,
        1,
        day(0),
    )


@pytest.mark.parametrize("batches", [(30, 31), (31, 30)])
def test_batches_can_be_consolidated_in_any_order(spark, store, batches):
    tables = shop(spark, "offset")
    assert (
        collect_tuples(run_all_categories(tables, store, batches[0]), "batch_id")
        == [(batches[0],)] * 2
    )
    summaries_df = run_all_categories(tables, store, batches[1]).filter(
        "prefix = 'moda'"
    )
    assert collect_tuples(summaries_df, *COUNT_COLUMNS) == [
        ("moda", day(30), 3, 1, 1, 1),
        ("moda", day(31), 2, 0, 0, 1),
    ]
    assert store.read("history").count() == 6
    assert collect_tuples(
        store.read("consolidated_new"), "batch_id", "run_category"
    ) == [(30, "marcas"), (30, "moda")]
    assert collect_tuples(
        store.read("consolidated_changes"), "batch_id", "diff_key"
    ) == [(30, "10002")]


def test_category_group_job_populates_category_in_all_outputs(spark, store):
    run_category_group(
        shop(spark, "offset"), store, group=["moda", "marcas"], category="moda"
    )
    for table in ("history", "snapshot", "new", "removed"):
        assert set(collect_tuples(store.read(table), "prefix", "category")) == {
            ("moda", "moda")
        }
    assert collect_tuples(store.read("changes"), "category_old", "category_new") == [
        ("moda", "moda")
    ]


def test_brand_alerts_job_writes_csv_and_is_idempotent(spark, store):
    for _ in range(2):
        run_brand_alerts(
            shop(spark, "offset"), store, "moda", RunOptions(first_page=24)
        )
    csv_files = read_table_files(store, "hits_csv", "csv")
    assert csv_files.keys() == {"change_type=NEW", "change_type=CHANGED"}
    assert all(
        content.decode("utf-8-sig").startswith("watchlist_id,")
        and "Añil".encode() in content
        for content in csv_files.values()
    )
    assert collect_tuples(store.read("hits_csv"), "change_type", "diff_key") == [
        ("CHANGED", "10002"),
        ("NEW", "10004"),
    ]
    counts = collect_tuples(
        store.read("alert_counts"), "run_category", "change_type", "n_hits"
    )
    assert counts == [("moda", "CHANGED", 1), ("moda", "NEW", 1)]
    assert set(collect_tuples(store.read("history"), "page_start")) == {(24,)}


def test_brand_alerts_job_writes_no_csv_without_hits(spark, store):
    summaries_df = run_brand_alerts(
        shop(spark, "offset"), store, options=RunOptions(max_pages=0)
    )
    assert set(collect_tuples(summaries_df, "n_rows", "n_alerts")) == {(0, 0)}
    assert read_table_files(store, "hits_csv", "csv") == {}


def test_search_job_partitions_by_month_and_skips_aborted_runs(spark, store):
    pages = [
        fetch(*run, products, "search", status=503 if run == ("moda", 30) else 200)
        for run, products in DISPLAYED_PRICES.items()
    ]
    summaries_df = run_search_catalog(
        shop(spark, "search", page_fetches=pages),
        store,
        "both",
        ["https://shop.example/marcas/"],
    )
    assert collect_tuples(summaries_df, *COUNT_COLUMNS, "aborted") == [
        ("marcas", day(30), 1, 0, 0, 0, False),
        ("marcas", day(31), 0, 0, 0, 0, False),
        ("moda", day(30), 0, 0, 0, 0, True),
        ("moda", day(31), 2, 0, 1, 1, False),
    ]
    partitions = {
        "prefix=marcas/snapshot_month=2025-02",
        "prefix=moda/snapshot_month=2025-02",
    }
    assert (
        read_table_files(store, "history", "parquet").keys()
        == read_table_files(store, "history_csv", "csv").keys()
        == partitions
    )
    assert collect_tuples(
        store.read("history_csv"),
        "product_id",
        "gender",
        "discount_pct_prev",
        "highlight",
    ) == [
        ("10001", "mujer", None, False),
        ("10002", "mujer", 20.0, True),
        ("10005", None, None, False),
    ]


def test_raw_job_isolates_failures_per_category(spark, store):
    failed_fetches = [
        fetch("marcas", 30, {}, "raw", fetch_id=page, page_idx=page, status=503)
        for page in range(3)
    ]
    tables = shop(
        spark,
        "raw",
        page_fetches=[
            *failed_fetches,
            fetch("moda", 30, DISPLAYED_PRICES["moda", 30], "raw"),
        ],
    )
    run_raw_listings(tables, store, ["moda", "marcas"])
    assert collect_tuples(
        run_raw_listings(tables, store),
        "categoria",
        "stamp",
        "n_rows",
        "stop_reason",
        "n_failed_pages",
    ) == [
        ("marcas", day(30), 0, "errors", 3),
        ("marcas", day(31), 0, "end", 0),
        ("moda", day(30), 3, "end", 0),
        ("moda", day(31), 0, "end", 0),
    ]
    assert store.read("history").columns == [
        *schemas.RAW_SNAPSHOT_ROWS.names,
        "snapshot_month",
    ]
    assert collect_tuples(store.read("history"), "row_no") == [(0,), (1,), (2,)]


def test_jsonfirst_job_counts_stale_tiles_and_reports_runs_without_hits(spark, store):
    for _ in range(2):
        summaries_df = run_jsonfirst_catalog(
            shop(spark, "jsonfirst"), store, ["moda"], threshold=0
        )
    assert collect_tuples(summaries_df, "stamp", "n_rows", "n_stale", "n_alerts") == [
        (day(30), 3, 1, 3),
        (day(31), 2, 1, 0),
    ]
    assert collect_tuples(
        store.read("hits"), "change_type", "alert_no", "discount_pct"
    ) == [
        ("CHANGED", 1, 60.0),
        ("CHANGED", 2, 0.0),
        ("NEW", 1, 70.0),
    ]
    assert collect_tuples(store.read("changes"), "changed_fields") == [
        ("discount_pct",),
        ("sale_price, discount_pct",),
    ]


def test_dom_job_aborts_run_when_page_has_no_tiles(spark, store):
    pages = [
        fetch(*run, {}, "dom", html='<a rel="next"></a>') for run in DISPLAYED_PRICES
    ]
    pages.append(fetch("moda", 30, {}, "dom", fetch_id=1, page_idx=1))
    for _ in range(2):
        summaries_df = run_dom_catalog(
            shop(spark, "dom", page_fetches=pages),
            store,
            urls=["https://shop.example/moda/"],
        )
    assert collect_tuples(summaries_df, *COUNT_COLUMNS, "aborted") == [
        ("moda", day(30), 0, 0, 0, 0, True),
        ("moda", day(31), 2, 0, 1, 1, False),
    ]
    assert collect_tuples(store.read("history"), "stamp") == [(day(31),)] * 2
    assert read_table_files(store, "hits", "parquet").keys() == {"change_type=CHANGED"}


@pytest.mark.parametrize(
    ("job", "runner", "options"),
    [
        (run_offset_catalog, "offset", {"category": "nada"}),
        (run_offset_catalog, "raw", {"category": "moda"}),
        (run_all_categories, "offset", {"batch_id": 5}),
        (run_category_group, "offset", {"group": ["moda"], "category": "marcas"}),
        (run_brand_alerts, "offset", {"category": "nada"}),
        (run_search_catalog, "search", {"gender": "nada"}),
        (run_search_catalog, "search", {"extra_urls": ["https://other.example/"]}),
        (run_raw_listings, "raw", {"categories": ["moda", "nada"]}),
        (run_jsonfirst_catalog, "jsonfirst", {"prefixes": []}),
        (run_dom_catalog, "dom", {"presets": ["nada"]}),
    ],
)
def test_jobs_reject_unknown_and_empty_selections(spark, store, job, runner, options):
    with pytest.raises(Refused):
        job(shop(spark, runner), store, **options)
    assert store.labels() == []


def test_replay_alerts_appends_only_alerts_from_new_runs(spark, store):
    deal = {"brand": "POLO", "discount_pct": 70.0}
    history_rows = snapshot(0, deal | {"product_id": "1"}, prefix="moda")
    replay_alerts(shop(spark, "offset", snapshot_rows=history_rows), store)
    history_rows += snapshot(
        1, deal | {"product_id": "1"}, deal | {"product_id": "2"}, prefix="moda"
    )
    alerts_df = replay_alerts(shop(spark, "offset", snapshot_rows=history_rows), store)
    assert collect_tuples(alerts_df, "stamp", "product_id", "alert_no") == [
        (day(0), "1", 1),
        (day(1), "2", 1),
    ]


def test_late_hit_alerts_once_with_next_alert_number_in_run(spark, store):
    deals = (
        {"product_id": str(n), "brand": "POLO", "discount_pct": 70.0 + n}
        for n in range(2)
    )
    history_rows = snapshot(0, *deals, prefix="moda")
    for available_rows in (history_rows[:1], history_rows, history_rows):
        alerts_df = replay_alerts(
            shop(spark, "offset", snapshot_rows=available_rows), store
        )
    assert collect_tuples(alerts_df, "product_id", "alert_no") == [("0", 1), ("1", 2)]


def make_crawl_runs(*run_specs: tuple[str, int, str]) -> list[dict]:
    return [
        {"prefix": prefix, "stamp": day(n), "batch_id": n, "run_state": state}
        for prefix, n, state in run_specs
    ]


@pytest.mark.parametrize(
    ("job", "runner", "state", "expected"),
    [
        (run_offset_catalog, "offset", "unreadable", (day(30), 2, 0, 0)),
        (run_dom_catalog, "dom", "stored", (day(30), 2, 0, 0)),
        (run_search_catalog, "search", "stored", (day(0), 0, 1, 1)),
    ],
)
def test_corrupt_published_snapshot_affects_only_next_run(
    spark, store, caplog, job, runner, state, expected
):
    job(shop(spark, runner, crawl_runs=make_crawl_runs(("moda", 30, "pending"))), store)
    # Simulate corruption by truncating the Parquet files.
    for file in Path(store.folder("history")).rglob("*.parquet"):
        file.write_bytes(file.read_bytes()[:100])
    job(
        shop(spark, runner, crawl_runs=make_crawl_runs(("marcas", 30, "pending"))),
        store,
    )

    previous_runs = ("moda", 0, "stored"), ("moda", 30, state), ("marcas", 30, "stored")
    tables = shop(
        spark,
        runner,
        crawl_runs=make_crawl_runs(
            *previous_runs, ("moda", 31, "pending"), ("marcas", 31, "pending")
        ),
    )
    latest_df = job(tables, store).filter("batch_id = 31")
    assert collect_tuples(
        latest_df.filter("prefix = 'moda'"),
        "prev_stamp",
        "n_new",
        "n_changed",
        "n_removed",
    ) == [expected]
    assert collect_tuples(
        latest_df.filter("prefix = 'marcas'"), "prev_stamp", "prev_state"
    ) == [(day(30), "published")]
    assert "unreadable" in caplog.text


def test_parses_only_pages_of_unpublished_runs_within_page_limit(spark, store):
    run_offset_catalog(
        shop(spark, "offset", crawl_runs=make_crawl_runs(("moda", 30, "pending"))),
        store,
    )
    pages = [
        fetch("moda", 30, {}),
        fetch("moda", 31, {}),
        fetch("moda", 31, {}, page_idx=5),
    ]
    tables = shop(spark, "offset", page_fetches=pages)
    pages_to_parse_df = Backlog(tables, store, "offset").worth_parsing(
        tables.page_fetches
    )
    assert collect_tuples(pages_to_parse_df, "stamp", "page_idx") == [(day(31), 0)]


def test_register_urls_creates_one_runnable_listing_per_new_url(spark, store, tmp_path):
    tables = shop(spark, "offset")
    request_kwargs = {
        "site": "shop.example",
        "preset": ["moda", "nada"],
        "search": ["polo", "ñu"],
    }
    plan_df = register_urls(
        tables, store, url=["ftp://x", "https://"], **request_kwargs
    )
    assert collect_tuples(plan_df.groupBy("slug", "runner", "is_new").count()) == [
        ("buscar", "jsonfirst", True, 20),
        ("moda", "offset", False, 5),
    ]
    assert collect_tuples(plan_df.filter("page_idx = 1"), "page_url")[1:] == [
        ("https://shop.example/buscar?q=polo&params=%7B%22page%22%3A2%7D",),
        ("https://shop.example/moda/?start=200&sz=200",),
    ]
    assert collect_tuples(store.read("set_aside_urls"), "base_url") == [
        ("ftp://x",),
        ("https://",),
    ]
    assert collect_tuples(store.read("request_reviews"), "unknown_presets") == [
        (["nada"],)
    ]

    initial_listings = collect_tuples(store.read("listings"), "prefix", "base_url")
    register_urls(
        tables, store, url=["HTTP://Other.example/buscar?q=polo"], **request_kwargs
    )
    listings = collect_tuples(store.read("listings"), "prefix", "base_url")
    assert (
        set(initial_listings) < set(listings)
        and len(dict(listings)) == len(listings) == 3
    )

    pending_tables = tables.replacing(
        crawl_runs=create_df(
            spark,
            "crawl_runs",
            make_crawl_runs((initial_listings[0][0], 40, "pending")),
        )
    )
    summaries_df = run_jsonfirst_catalog(
        with_registered_listings(pending_tables, store),
        Store(spark, f"{tmp_path}/runs"),
    )
    assert collect_tuples(summaries_df, "prefix") == [(initial_listings[0][0],)]


def test_register_urls_avoids_prefix_collisions(spark, store, tmp_path):
    [(prefix,)] = collect_tuples(
        register_urls(shop(spark, "dom"), store, url=["https://s/a"])
        .select("prefix")
        .distinct()
    )
    listings = [collect_dicts(store.read("listings"))[0] | {"base_url": "https://s/b"}]
    plan_df = register_urls(
        shop(spark, "dom", listings=listings),
        Store(spark, f"{tmp_path}/b"),
        url=["https://s/a"],
    )
    assert set(collect_tuples(plan_df, "prefix")) == {(f"{prefix}_",)}


def test_discover_links_counts_links_and_previews_first_250(spark, store):
    menu_html = "".join(
        f'<a class="b-categories_navigation-link_{2 - n % 2}" href="/{n}">x</a>'
        for n in range(300)
    )
    captures = [
        {"capture_id": n, "site": "s", "url": "https://s/", "html": html}
        for n, html in enumerate([menu_html, None])
    ]
    links_df = discover_links(shop(spark, "dom", home_pages=captures), store)
    assert collect_tuples(
        links_df.filter("in_preview").groupBy("menu_level").count()
    ) == [(1, 150), (2, 100)]
    assert collect_tuples(store.read("link_counts"), "capture_id", "n_links") == [
        (0, 300),
        (1, 0),
    ]


def test_collect_urls_reports_unknown_presets_and_rejects_empty_requests(spark, store):
    requests = [
        {"request_id": n, "site": "shop.example", "presets": presets}
        for n, presets in enumerate(["MODA, nada", "x", None])
    ]
    urls_df = collect_urls(shop(spark, "dom", crawl_requests=requests), store)
    assert collect_tuples(urls_df) == [(0, 1, "https://shop.example/moda/", "preset")]
    reviews = collect_tuples(
        store.read("request_reviews"), "request_id", "unknown_presets", "refused"
    )
    assert reviews == [(0, ["nada"], False), (1, ["x"], True), (2, [], True)]


def test_manual_request_reads_urls_from_file(spark, store, tmp_path):
    (tmp_path / "urls.txt").write_text(
        "# ofertas\r\n https://s/b \r\n\r\nhttps://s/a\nhttps://s/b"
    )
    requests_df = build_manual_request(
        spark, "s", str(tmp_path / "urls.txt"), [], [], []
    )
    urls_df = collect_urls(
        CrawlTables(
            spark, crawl_requests=requests_df, listings=shop(spark, "dom").listings
        ),
        store,
    )
    assert collect_tuples(urls_df, "url_no", "url", "origin") == [
        (1, "https://s/b", "file"),
        (2, "https://s/a", "file"),
    ]


def test_plan_resumption_overwrites_previous_worklist(spark, store):
    assert plan_resumption(shop(spark, "offset", page_fetches=[]), store).count() == 4
    assert collect_tuples(plan_resumption(shop(spark, "offset"), store)) == [
        ("marcas", day(31), 0, 4, 0)
    ]
