"""Incrementally build product rows and full snapshots from the page and tile streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from catalogwatch.extraction.browser import tile_key
from catalogwatch.extraction.offset import (
    OFFSET_PAGE_FILTER,
    parse_tile_products,
    with_raw_tiles,
)
from catalogwatch.jobs import offset
from catalogwatch.jobs.backlog import Backlog
from catalogwatch.jobs.reports import HISTORY, RUNS, run_table
from catalogwatch.operators.joins import lookup
from catalogwatch.operators.snapshots import ROW_POSITION_EXPR
from catalogwatch.sources.published import Table
from catalogwatch.sources.schemas import PAGE_KEY, RUN_KEY
from catalogwatch.sources.store import Store
from catalogwatch.sources.workspace import materialize
from catalogwatch.streaming.lateness import with_event_time
from catalogwatch.streaming.sinks import publish_batches, upsert_updates
from catalogwatch.streaming.static_tables import StaticTables

PRODUCT_ROWS = Table("product_rows")
KEPT_TILES = Table("kept_tiles", key=(*RUN_KEY, "tile_key"))
PARSED_ATTEMPTS = Table("parsed_attempts")
DIFFERENCES = run_table("differences")


def page_extraction(
    fetches: DataFrame, store: Store, max_delay: str | None = None
) -> DataStreamWriter:
    """Append the tiles of offset pages to ``product_rows``, deduplicating redelivered pages.

    Pages are parsed before the shuffle, and state holds one entry per page.
    """
    parsed_df = with_raw_tiles(
        fetches.filter(OFFSET_PAGE_FILTER).select(
            "fetch_id", *PAGE_KEY, "fetched_at", "url", "html"
        )
    )
    deduplicated_df = with_event_time(
        parsed_df, "fetched_at", max_delay
    ).dropDuplicates(["fetch_id", "event_time"])
    tiles_df = parse_tile_products(
        deduplicated_df, "fetch_id", *PAGE_KEY, "fetched_at"
    ).filter("pos IS NOT NULL")
    return publish_batches(tiles_df, store, lambda batch_df: {PRODUCT_ROWS: batch_df})


def first_appearances(
    tiles: DataFrame, store: Store, max_delay: str | None = None
) -> DataStreamWriter:
    """Maintain ``kept_tiles``: each product's first position in its run, regardless of arrival order.

    ``max_delay`` is measured from the start of the run.
    """
    first_tiles_df = (
        with_event_time(tiles, "stamp", max_delay)
        .withColumn("tile_key", tile_key())
        .filter("tile_key IS NOT NULL")
        .groupBy(*KEPT_TILES.key, "event_time")
        .agg(
            *(
                F.expr(f"min_by({column}, {ROW_POSITION_EXPR}) AS {column}")
                for column in ("page_idx", "pos", "seen_at")
            ),
            F.expr("max(page_idx) AS last_page_idx"),
        )
    )
    return upsert_updates(first_tiles_df.drop("event_time"), store, KEPT_TILES)


def catalog_runs(
    fetches: DataFrame,
    listings: DataFrame,
    crawl_runs: DataFrame,
    stored_rows: DataFrame,
    store: Store,
) -> DataStreamWriter:
    """Run the offset job continuously, maintaining ``runs``, ``history`` and ``differences``.

    Each page is parsed once, on arrival. It may change its run's selected attempts, first appearances and stop
    page, and therefore the next run's diff, so each micro-batch rebuilds every affected listing's
    pending runs from the earliest affected run onward. Runs with no pages yet are reported as empty.
    Every micro-batch sees the current version of the three static tables; see :class:`StaticTables`.
    """
    static_tables = StaticTables(
        store.spark,
        offset.RUNNER,
        listings=listings,
        crawl_runs=crawl_runs,
        snapshot_rows=stored_rows,
    )

    def build_tables(batch_df: DataFrame) -> dict[Table, DataFrame]:
        tables = static_tables.current()
        incoming_df = attempts_df = offset.parse_offset_attempts(batch_df)
        earliest_stamps_df = incoming_df.groupBy("prefix").agg(
            F.min("stamp").alias("since")
        )
        affected_runs_df = tables.crawl_runs.join(earliest_stamps_df, "prefix").filter(
            "stamp >= since"
        )
        backlog = Backlog(tables, store, offset.RUNNER, redo=affected_runs_df)
        if store.has(PARSED_ATTEMPTS.name):
            existing_df = backlog.on_its_days(store.read(PARSED_ATTEMPTS.name))
            attempts_df = materialize(
                lookup(existing_df, backlog.runs, RUN_KEY, "left_semi"), "earlier-tiles"
            ).unionByName(incoming_df)
        report = offset.build_report(backlog, attempts_df)
        return {
            PARSED_ATTEMPTS: incoming_df,
            RUNS: report.summary(),
            HISTORY: report.history(),
            DIFFERENCES: report.differences,
        }

    return publish_batches(fetches, store, build_tables)
