"""Monitor a running crawl using the page fetch and browser tile streams."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from catalogwatch.functions.fetches import is_ok_with_body, is_throttled
from catalogwatch.operators.attempts import get_browser_attempts
from catalogwatch.operators.snapshots import with_site
from catalogwatch.sources.published import Table
from catalogwatch.sources.schemas import ROW_KEY
from catalogwatch.sources.store import Store
from catalogwatch.sources.workspace import materialize
from catalogwatch.streaming.arrivals import refresh_file_listing
from catalogwatch.streaming.lateness import window_start, with_event_time
from catalogwatch.streaming.sinks import merge_batches, publish_batches

HEALTH_WINDOW = "10 minutes"
HEALTH_SLIDE = "5 minutes"
OUTAGE_GAP = "300 SECONDS"
# Minimum number of failures required to flag an unhealthy window or an outage.
MIN_FAILURES = 3
TILE_DEADLINE = "10 MINUTES"


def _aggregate_health(rows: DataFrame) -> DataFrame:
    sums = (
        F.sum(column).alias(column) for column in ("n_fetches", "n_ok", "n_throttled")
    )
    windows_df = rows.groupBy(*FETCH_HEALTH.key).agg(
        *sums, F.max("max_elapsed_ms").alias("max_elapsed_ms")
    )
    return windows_df.selectExpr(
        "*", f"n_fetches - n_ok >= {MIN_FAILURES} AND n_fetches > 2 * n_ok AS unhealthy"
    )


def _aggregate_tile_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("fetch_id", "prefix", "page_idx").agg(
        F.expr("sum(n_tiles) AS n_tiles"),
        F.expr("sum(n_stale) AS n_stale"),
        F.expr("max(last_seen_at) AS last_seen_at"),
    )


FETCH_HEALTH = Table(
    "fetch_health", key=("site", "window_start"), merge=_aggregate_health
)
FAILURE_SLOTS = Table("failure_slots", key=("prefix", "slot"), bucket_by=("prefix",))
OUTAGES = Table(
    "outages", key=("prefix",), listed_in=FAILURE_SLOTS.name, bucket_by=("prefix",)
)
PAGE_TILES = Table("page_tiles", key=("fetch_id",), merge=_aggregate_tile_counts)


def _deduplicate_fetches(fetches: DataFrame, max_delay: str | None) -> DataFrame:
    return with_event_time(fetches, "fetched_at", max_delay).dropDuplicates(
        ["fetch_id", "event_time"]
    )


def fetch_health(
    fetches: DataFrame, listings: DataFrame, store: Store, max_delay: str | None = None
) -> DataStreamWriter:
    """Maintain ``fetch_health``: successes, throttling and latency per site in ten-minute sliding windows."""
    flagged_df = fetches.select(
        "fetch_id",
        "prefix",
        "fetched_at",
        "elapsed_ms",
        is_ok_with_body().alias("ok"),
        is_throttled().alias("throttled"),
    )

    def build_health_rows(batch_df: DataFrame) -> DataFrame:
        return (
            with_site(batch_df, refresh_file_listing(listings))
            .select("*", F.window("event_time", HEALTH_WINDOW, HEALTH_SLIDE))
            .withColumn("window_start", window_start())
            .selectExpr(
                *FETCH_HEALTH.key,
                "1L AS n_fetches",
                "bigint(ok <=> true) AS n_ok",
                "bigint(throttled <=> true) AS n_throttled",
                "elapsed_ms AS max_elapsed_ms",
            )
        )

    return merge_batches(
        _deduplicate_fetches(flagged_df, max_delay),
        store,
        FETCH_HEALTH,
        build_health_rows,
    )


def outage_sessions(
    fetches: DataFrame, store: Store, max_delay: str | None = None
) -> DataStreamWriter:
    """Maintain ``outages``: per-listing sessions of failed fetches at most five minutes apart.

    Failures are counted in tumbling windows (slots) as long as the session gap, so a slot never spans two outages.
    Each micro-batch re-sessionizes the slots of its listings, which lets a late failure merge two outages.
    """
    slots_df = (
        _deduplicate_fetches(
            fetches.filter(~is_ok_with_body()).select(
                "fetch_id", "prefix", "fetched_at", "status"
            ),
            max_delay,
        )
        .groupBy("prefix", F.window("event_time", OUTAGE_GAP))
        .agg(
            F.expr("min(fetched_at) AS started_at"),
            F.expr("max(fetched_at) AS ended_at"),
            F.expr("count(*) AS n_failures"),
            F.count_if(is_throttled()).alias("n_throttled"),
        )
        .withColumn("slot", window_start())
        .drop("window")
    )

    def build_tables(batch_df: DataFrame) -> dict[Table, DataFrame]:
        updated_df = current_df = materialize(batch_df, "failure-slots", store.spark)
        if store.has(FAILURE_SLOTS.name):
            existing_df = store.near(FAILURE_SLOTS.name, updated_df.select("prefix"))
            existing_df = existing_df.join(updated_df, "prefix", "left_semi")
            current_df = existing_df.join(
                updated_df, list(FAILURE_SLOTS.key), "left_anti"
            ).unionByName(updated_df)
        return {FAILURE_SLOTS: updated_df, OUTAGES: _sessionize_failures(current_df)}

    return publish_batches(slots_df, store, build_tables, "update")


def _sessionize_failures(slots_df: DataFrame) -> DataFrame:
    listing_window = Window.partitionBy("prefix").orderBy("slot")
    is_new_session = F.col("started_at") > F.lag("ended_at").over(
        listing_window
    ) + F.expr(f"INTERVAL {OUTAGE_GAP}")
    return (
        slots_df.withColumn("opens", is_new_session)
        .withColumn("outage", F.count_if("opens").over(listing_window))
        .groupBy("prefix", "outage")
        .agg(
            F.expr("min(started_at) AS started_at"),
            F.expr("max(ended_at) AS ended_at"),
            F.expr("sum(n_failures) AS n_failures"),
            F.expr("sum(n_throttled) AS n_throttled"),
        )
        .filter(f"n_failures >= {MIN_FAILURES}")
        .drop("outage")
    )


def page_tile_counts(
    fetches: DataFrame, tiles: DataFrame, store: Store, max_delay: str | None = None
) -> DataStreamWriter:
    """Maintain ``page_tiles``: counts of the tiles seen within ten minutes of each browser page load.

    Either side of the join may arrive first. An outer join would have to wait for the watermark, so each page is
    emitted immediately with zero counts, which are incremented as the inner join produces matches.
    """
    page_columns = ["fetch_id", "prefix", "page_idx"]
    pages_df = (
        get_browser_attempts(fetches)
        .filter("status = 200")
        .select(*page_columns, "fetched_at")
    )
    unique_tiles_df = (
        with_event_time(
            tiles.select(*ROW_KEY, "fetch_id", "seen_at", "stale"),
            "seen_at",
            max_delay,
            "tile_time",
        )
        .dropDuplicates([*ROW_KEY, "tile_time"])
        .drop(*ROW_KEY)
    )
    matched_df = (
        _deduplicate_fetches(pages_df, max_delay)
        .join(unique_tiles_df, "fetch_id")
        .filter(
            f"tile_time >= event_time AND tile_time <= event_time + INTERVAL {TILE_DEADLINE}"
        )
        .selectExpr(
            *page_columns,
            "1L AS n_tiles",
            "bigint(stale) AS n_stale",
            "seen_at AS last_seen_at",
        )
    )
    increments_df = matched_df.unionByName(
        pages_df.selectExpr(*page_columns, "0L AS n_tiles", "0L AS n_stale"),
        allowMissingColumns=True,
    )
    return publish_batches(
        increments_df, store, lambda batch_df: {PAGE_TILES: batch_df}
    )
