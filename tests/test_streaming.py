"""Tests for streaming jobs that are stopped and restarted between out-of-order input batches."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from catalogwatch.sources.schemas import TABLES
from catalogwatch.sources.store import Store
from catalogwatch.streaming import fetches, prices, products
from catalogwatch.streaming.arrivals import (
    ReplaySource,
    refresh_file_listing,
    read_table_stream,
    replay,
)
from catalogwatch.streaming.static_tables import StaticTables
from tests.shop import DISPLAYED_PRICES, fetch, shop
from tests.support import (
    START,
    SimulatedCrash,
    create_arrow_table,
    counting_scanned_rows,
    day,
    get_file_versions,
    create_df,
    snapshot,
    spark_settings,
    corrupt_files,
    stopping_before_promotion,
    collect_tuples,
)

SECOND_IN_DAYS = 1 / 86400


class StreamHarness:
    """Write input files for a streaming job and run it from its checkpoint until all available data is processed."""

    def __init__(self, spark, input_dir: Path):
        self._spark = spark
        self._folder = input_dir
        self._files = 0

    def stream(self, table: str):
        (self._folder / table).mkdir(exist_ok=True)
        return read_table_stream(self._spark, str(self._folder / table), table)

    def static(self, table: str):
        (self._folder / table).mkdir(exist_ok=True)
        return self._spark.read.schema(TABLES[table]).parquet(str(self._folder / table))

    def put(self, **tables: list[dict]) -> None:
        for table, rows in tables.items():
            self._files += 1
            pq.write_table(create_arrow_table(table, rows), self._folder / "incoming")
            (self._folder / "incoming").rename(
                self._folder / table / f"{self._files}.parquet"
            )

    def deliver(self, writer, **tables: list[dict]) -> int:
        """Write the input rows, run the query to completion, and return the number of state store rows."""
        self.put(**tables)
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return sum(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        )


@pytest.fixture
def inbox(spark, tmp_path):
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield StreamHarness(spark, tmp_path)


def make_failed_fetch(offset_seconds: int, status: int | None = 503) -> dict:
    return fetch(
        "moda",
        0,
        {},
        fetch_id=offset_seconds,
        status=status,
        fetched_at=day(offset_seconds * SECOND_IN_DAYS),
    )


def price(number: float, sale_price: float, **overrides) -> list[dict]:
    return snapshot(
        number,
        {"product_id": "1", "brand": "Polo", "sale_price": sale_price, **overrides},
        prefix="moda",
    )


def logged_run(number: int, run_state: str | None, prefix: str | None = "moda") -> dict:
    return {
        "prefix": prefix,
        "stamp": day(number),
        "batch_id": number,
        "run_state": run_state,
    }


def write_static_tables(
    inbox: StreamHarness, crawl_runs: list[dict], snapshot_rows: list[dict]
) -> dict:
    """Write an offset listing with the given runs and snapshot rows, and return file-backed DataFrames by name."""
    listings = [
        {
            "prefix": "moda",
            "site": "s",
            "category": "moda",
            "runner": "offset",
            "max_pages": 2,
        }
    ]
    tables = {
        "listings": listings,
        "crawl_runs": crawl_runs,
        "snapshot_rows": snapshot_rows,
    }
    dfs = {name: inbox.static(name) for name in tables}
    inbox.put(**tables)
    return {name: refresh_file_listing(df) for name, df in dfs.items()}


def test_crash_before_or_after_commit_does_not_lose_or_duplicate_rows(
    inbox, store, monkeypatch
):
    writer = products.page_extraction(inbox.stream("page_fetches"), store)
    first_fetch = fetch("moda", 0, {"1": 5.0})
    second_fetch = fetch("moda", 1, {"2": 5.0})
    with stopping_before_promotion(), pytest.raises(StreamingQueryException):
        inbox.deliver(writer, page_fetches=[first_fetch])

    def publish_and_crash(tables, label):
        Store.publish(store, tables, label)
        raise SimulatedCrash

    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        patcher.setattr(store, "publish", publish_and_crash)
        inbox.deliver(writer)

    inbox.deliver(writer, page_fetches=[first_fetch, second_fetch, second_fetch])
    assert collect_tuples(store.read("product_rows"), "product_id") == [("1",), ("2",)]


def test_late_page_updates_its_run_and_the_next_run(spark, inbox, store):
    tables = shop(spark, "offset")
    writer = products.catalog_runs(
        inbox.stream("page_fetches"),
        tables.listings,
        tables.crawl_runs,
        tables.snapshot_rows,
        store,
    )
    columns = ("stamp", "n_rows", "n_new", "n_changed", "n_removed")

    inbox.deliver(
        writer, page_fetches=[fetch("moda", 31, DISPLAYED_PRICES["moda", 31])]
    )
    assert collect_tuples(store.read("runs").filter("prefix = 'moda'"), *columns) == [
        (day(30), 0, 0, 0, 0),
        (day(31), 2, 2, 0, 0),
    ]
    inbox.deliver(
        writer, page_fetches=[fetch("moda", 30, DISPLAYED_PRICES["moda", 30])]
    )
    assert collect_tuples(store.read("runs").filter("prefix = 'moda'"), *columns) == [
        (day(30), 3, 1, 1, 1),
        (day(31), 2, 0, 0, 1),
    ]
    assert [
        store.read(table).count() for table in ("runs", "history", "differences")
    ] == [4, 5, 4]


def test_later_batches_do_not_reread_unchanged_run_log_or_history(
    inbox, store, tmp_path
):
    tables = write_static_tables(
        inbox, [logged_run(0, "stored"), logged_run(1, "pending")], price(0, 9.0)
    )
    writer = products.catalog_runs(
        inbox.stream("page_fetches"), *tables.values(), store
    )
    inbox.deliver(writer, page_fetches=[fetch("moda", 1, {"2": 5.0}, fetch_id=1)])
    file_versions = get_file_versions(tmp_path / "crawl_runs") | get_file_versions(
        tmp_path / "snapshot_rows"
    )
    for file, (_, mtime_ns) in file_versions.items():
        corrupt_files([file])
        os.utime(file, ns=(0, mtime_ns))
    inbox.deliver(
        writer, page_fetches=[fetch("moda", 1, {"1": 5.0}, fetch_id=2, page_idx=1)]
    )
    counts = collect_tuples(
        store.read("runs"), "prev_stamp", "n_rows", "n_new", "n_changed", "n_removed"
    )
    assert counts == [(day(0), 2, 1, 1, 0)]


def test_extract_preserves_duplicates_and_nulls_and_skips_runs_with_null_state(
    spark, inbox
):
    states = [
        "stored",
        "stored",
        None,
        "pending",
        "stored",
        "unreadable",
        "pending",
        "stored",
    ]
    runs = [
        *map(logged_run, range(8), states),
        logged_run(3, "pending"),
        logged_run(3, "pending", None),
    ]
    rows = (
        price(0, 1.0)
        + price(1, None, product_id=None) * 2
        + price(2, 2.0)
        + price(4, 4.0)
        + price(5, 5.0)
    )
    extract = StaticTables(
        spark, "offset", **write_static_tables(inbox, runs, rows)
    ).current()
    assert collect_tuples(extract.crawl_runs, "stamp") == [
        (day(day_offset),) for day_offset in (1, 3, 3, 5, 6)
    ]
    assert (
        collect_tuples(extract.snapshot_rows, "stamp", "product_id", "sale_price")
        == [(day(1), None, None)] * 2
    )


def test_extract_is_cached_for_files_with_epoch_mtime(spark, inbox, tmp_path):
    static_tables = StaticTables(
        spark, "offset", **write_static_tables(inbox, [logged_run(1, "pending")], [])
    )
    for file in get_file_versions(tmp_path):
        os.utime(file, (0, 0))
    after_change, cached, reused = (static_tables.current() for _ in range(3))
    assert after_change is not cached and cached is reused


@pytest.mark.parametrize(
    "root", ["{}", "viewfs://mounted/tables"], ids=["local", "viewfs"]
)
def test_added_or_rewritten_file_is_visible_to_all_later_batches(
    spark, inbox, tmp_path, root
):
    tables = write_static_tables(
        inbox, [logged_run(0, "stored"), logged_run(1, "pending")], []
    )
    reader = spark.read.option(
        "fs.viewfs.mounttable.mounted.link./tables", tmp_path.as_uri()
    )
    tables["snapshot_rows"] = reader.schema(TABLES["snapshot_rows"]).parquet(
        f"{root.format(tmp_path)}/snapshot_rows"
    )
    static_tables = StaticTables(spark, "offset", **tables)
    assert static_tables.current().snapshot_rows.isEmpty()
    for sale_price in (7.0, 8.0):
        pq.write_table(
            create_arrow_table("snapshot_rows", price(0, sale_price)),
            tmp_path / "snapshot_rows/late.parquet",
        )
        assert [
            collect_tuples(static_tables.current().snapshot_rows, "sale_price")
            for _ in range(2)
        ] == [[(sale_price,)]] * 2


def test_tile_with_earlier_position_replaces_stored_tile(inbox, store):
    writer = products.first_appearances(inbox.stream("browser_tiles"), store)
    tile = {"prefix": "moda", "stamp": START, "pos": 0, "stale": False, "data_pid": "1"}
    inbox.deliver(writer, browser_tiles=[tile | {"page_idx": 3, "seen_at": day(0)}])
    inbox.deliver(
        writer,
        browser_tiles=[
            tile | {"page_idx": 1, "seen_at": day(9)},
            tile | {"page_idx": 0, "stale": True},
        ],
    )
    assert collect_tuples(
        store.read("kept_tiles"), "page_idx", "seen_at", "last_page_idx"
    ) == [(1, day(9), 3)]


def test_late_fetches_are_counted_once_per_sliding_window(spark, inbox, store):
    writer = fetches.fetch_health(
        inbox.stream("page_fetches"), shop(spark, "offset").listings, store
    )
    inbox.deliver(
        writer,
        page_fetches=[
            make_failed_fetch(0),
            make_failed_fetch(1),
            make_failed_fetch(900_000),
        ],
    )
    inbox.deliver(
        writer, page_fetches=[make_failed_fetch(1), make_failed_fetch(299, 429)]
    )
    unhealthy_windows = collect_tuples(
        store.read("fetch_health").filter("unhealthy"),
        "window_start",
        "n_fetches",
        "n_throttled",
    )
    assert unhealthy_windows == [(day(-300 * SECOND_IN_DAYS), 3, 1), (day(0), 3, 1)]


def test_late_failure_merges_two_outage_sessions(inbox, store):
    writer = fetches.outage_sessions(inbox.stream("page_fetches"), store)
    inbox.deliver(
        writer,
        page_fetches=[
            make_failed_fetch(seconds) for seconds in (0, 1, 2, 602, 603, 604, 905)
        ],
    )
    assert collect_tuples(store.read("outages"), "n_failures") == [(3,), (3,)]
    inbox.deliver(
        writer, page_fetches=[make_failed_fetch(302, None), make_failed_fetch(0)]
    )
    assert collect_tuples(
        store.read("outages"), "started_at", "ended_at", "n_failures"
    ) == [(day(0), day(604 * SECOND_IN_DAYS), 7)]


def test_counts_tiles_arriving_before_and_after_their_page(inbox, store):
    writer = fetches.page_tile_counts(
        inbox.stream("page_fetches"), inbox.stream("browser_tiles"), store
    )
    page = fetch("moda", 0, {}, "dom", fetch_id=1)
    empty_page = fetch("moda", 0, {}, "dom", fetch_id=2)
    tiles = [
        page
        | {
            "pos": seconds,
            "seen_at": day(seconds * SECOND_IN_DAYS),
            "stale": seconds == 0,
        }
        for seconds in (0, 600, 601)
    ]
    inbox.deliver(writer, browser_tiles=tiles[:1])
    inbox.deliver(writer, page_fetches=[page, empty_page])
    inbox.deliver(writer, page_fetches=[page], browser_tiles=tiles)
    counts = collect_tuples(
        store.read("page_tiles"), "fetch_id", "n_tiles", "n_stale", "last_seen_at"
    )
    assert counts == [(1, 2, 1, day(600 * SECOND_IN_DAYS)), (2, 0, 0, None)]


def test_late_rows_update_and_retract_price_changes(inbox, store):
    writer = prices.price_changes(inbox.stream("snapshot_rows"), store)
    inbox.deliver(writer, snapshot_rows=price(0, 10.0, pos=1) + price(2, 8.0))
    assert collect_tuples(store.read("price_changes"), "stamp", "direction") == [
        (day(2), "down")
    ]
    inbox.deliver(writer, snapshot_rows=price(1, 8.0))
    assert collect_tuples(store.read("price_changes"), "stamp", "direction") == [
        (day(1), "down")
    ]
    inbox.deliver(writer, snapshot_rows=price(0, 8.0, pos=0))
    assert collect_tuples(store.read("price_changes")) == []
    assert store.labels() == ["batch-0", "batch-1", "batch-2"]


def test_in_order_rows_do_not_read_past_observations_or_rewrite_past_changes(
    inbox, store
):
    writer = prices.price_changes(inbox.stream("snapshot_rows"), store)
    assert (
        inbox.deliver(
            writer, snapshot_rows=price(0, 10.0) + price(1, 8.0) + price(2, None)
        )
        == 0
    )
    corrupt_files(get_file_versions(store.folder("sightings")))
    previous_versions = get_file_versions(store.folder("price_changes"))
    inbox.deliver(writer, snapshot_rows=price(3, 9.0))
    assert (
        previous_versions.items()
        < get_file_versions(store.folder("price_changes")).items()
    )
    assert collect_tuples(store.read("price_changes"), "stamp", "prev_stamp") == [
        (day(1), day(0)),
        (day(3), day(1)),
    ]


def test_stable_price_batch_is_scanned_only_for_product_keys_timelines_and_write(
    inbox, store
):
    writer = prices.price_changes(inbox.stream("snapshot_rows"), store)
    inbox.deliver(writer, snapshot_rows=price(0, 10.0))
    with counting_scanned_rows() as scanned_row_counts:
        inbox.deliver(
            writer,
            snapshot_rows=[
                row for day_offset in range(1, 201) for row in price(day_offset, 8.0)
            ],
        )
    assert collect_tuples(store.read("price_changes"), "stamp", "prev_stamp") == [
        (day(1), day(0))
    ]
    assert 200 <= sum(scanned_row_counts) < 4 * 200


def test_nulls_duplicates_and_empty_batches_produce_no_price_changes(inbox, store):
    writer = prices.price_changes(inbox.stream("snapshot_rows"), store)
    null_id_rows = price(0, 1.0, product_id=None, pos=1) + price(
        3, 2.0, product_id=None, pos=1
    )
    rows = (
        price(0, 10.0)
        + price(3, 8.0)
        + price(4, None)
        + price(4, None, product_id="", pos=1)
        + null_id_rows
    )
    for batch in (rows * 2, [], price(1, None) + price(3, 8.0)):
        inbox.deliver(writer, snapshot_rows=batch)
        assert collect_tuples(store.read("price_changes")) == [
            ("moda", "1", day(3), day(0), 10.0, 8.0, "down")
        ]
        assert collect_tuples(store.read("last_prices")) == [
            ("moda", "", day(4), None, None),
            ("moda", "1", day(4), day(3), 8.0),
        ]


def test_watchlist_alerts_upsert_one_row_per_deal(spark, inbox, store):
    writer = prices.watchlist_alerts(
        inbox.stream("snapshot_rows"), shop(spark, "offset").watchlists, store
    )
    inbox.deliver(writer, snapshot_rows=price(5, 9.999, discount_pct=60.0))
    inbox.deliver(
        writer,
        snapshot_rows=price(1, 10.0, discount_pct=51.0)
        + price(0, 20.0, discount_pct=50.0),
    )
    assert collect_tuples(store.read("alerts")) == [(1, "1", 1000, day(1), 60.0)]


def test_late_row_updates_lowest_price_but_not_latest_price(spark, inbox, store):
    writer = prices.latest_prices(
        inbox.stream("snapshot_rows"), shop(spark, "offset").listings, store
    )
    inbox.deliver(writer, snapshot_rows=price(5, 10.0))
    inbox.deliver(writer, snapshot_rows=price(1, 7.0) + price(9, 0.0))
    assert collect_tuples(
        store.read("latest_prices"), "stamp", "sale_price", "lowest_price", "lowest_at"
    ) == [(day(5), 10.0, 7.0, day(1))]


@pytest.mark.parametrize(
    ("job", "streamed", "table", "entries"),
    [
        (products.page_extraction, ["page_fetches"], "product_rows", 1),
        (products.first_appearances, ["browser_tiles"], "kept_tiles", 1),
        (fetches.outage_sessions, ["page_fetches"], "failure_slots", 2),
        (fetches.page_tile_counts, ["page_fetches", "browser_tiles"], "page_tiles", 4),
    ],
)
def test_watermark_evicts_old_state_and_preserves_results(
    inbox, store, job, streamed, table, entries
):
    runner, status = {"page_tiles": ("dom", 200), "failure_slots": ("raw", 503)}.get(
        table, ("offset", 200)
    )
    tile = {"pos": 0, "stale": False, "data_pid": "1"}
    rows = [
        fetch("moda", n, {"1": 5.0}, runner, status=status, seen_at=day(n), **tile)
        for n in (0, 10, 20)
    ]
    writer = job(*map(inbox.stream, streamed), store, max_delay="3 days")
    assert inbox.deliver(writer, **dict.fromkeys(streamed, rows)) == entries
    assert store.read(table).count() == 3


def test_page_extraction_keeps_one_state_entry_per_page(inbox, store):
    writer = products.page_extraction(inbox.stream("page_fetches"), store)
    assert (
        inbox.deliver(
            writer, page_fetches=[fetch("moda", 30, DISPLAYED_PRICES["moda", 30])] * 2
        )
        == 1
    )
    assert store.read("product_rows").count() == 3


@pytest.mark.parametrize(
    ("job", "streamed", "static", "table"),
    [
        (prices.latest_prices, "snapshot_rows", ["listings"], "latest_prices"),
        (prices.watchlist_alerts, "snapshot_rows", ["watchlists"], "alerts"),
        (fetches.fetch_health, "page_fetches", ["listings"], "fetch_health"),
        (
            products.catalog_runs,
            "page_fetches",
            ["listings", "crawl_runs", "snapshot_rows"],
            "history",
        ),
    ],
)
def test_running_stream_picks_up_rows_added_to_static_tables(
    inbox, store, job, streamed, static, table
):
    new_rows_by_table = {
        "listings": [
            {
                "prefix": "moda",
                "site": "s",
                "category": "moda",
                "runner": "offset",
                "max_pages": 1,
            }
        ],
        "crawl_runs": [
            {"prefix": "moda", "stamp": day(1), "batch_id": 1, "run_state": "pending"}
        ],
        "watchlists": [{"watchlist_id": 1, "prefix": "moda", "terms": "polo"}],
        "snapshot_rows": price(0, 5.0, discount_pct=60.0),
        "page_fetches": [fetch("moda", 1, {"1": 5.0})],
    }
    query = job(inbox.stream(streamed), *map(inbox.static, static), store).start()
    try:
        query.processAllAvailable()
        inbox.put(**{name: new_rows_by_table[name] for name in (*static, streamed)})
        query.processAllAvailable()
    finally:
        query.stop()
    assert not store.read(table).isEmpty()


def test_replay_emits_all_rows_in_arrival_order(spark):
    snapshot_df = create_df(
        spark,
        "snapshot_rows",
        [
            row
            for day_offset in range(9)
            for row in price(-day_offset, 1.0, loaded_at=day(day_offset))
        ],
    )
    batches = []
    replay(
        lambda stream_df: stream_df.writeStream.foreachBatch(
            lambda batch_df, _: batches.append(collect_tuples(batch_df, "loaded_at"))
        ),
        ReplaySource(snapshot_df, "loaded_at"),
    )
    assert batches == [
        [(day(3 * batch_idx + i),) for i in range(3)] for batch_idx in range(3)
    ]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_replay_does_not_modify_caller_session_config(spark):
    session_configs = {}

    def build_writer(stream_df):
        for name, session in (("caller", spark), ("stream", stream_df.sparkSession)):
            session_configs[name] = tuple(
                map(
                    session.conf.get,
                    ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone"),
                )
            )
        return stream_df.writeStream.foreachBatch(lambda batch_df, _: None)

    replay(
        build_writer,
        ReplaySource(create_df(spark, "snapshot_rows", price(0, 1.0)), "loaded_at"),
        batches=1,
    )
    assert session_configs == {
        "caller": ("8", "America/Los_Angeles"),
        "stream": ("2", "America/Los_Angeles"),
    }
