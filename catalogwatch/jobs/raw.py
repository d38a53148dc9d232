"""Job for listings with an unknown layout. Stores raw product cards without diffing snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogwatch.extraction.raw import (
    CARD_COLUMNS,
    MENTIONED_PERCENT,
    RAW_PAGES,
    mentions_percent,
    raw_cards,
)
from catalogwatch.history.monthly import filed_by_month
from catalogwatch.jobs.backlog import Backlog, RunOptions
from catalogwatch.jobs.fetched import parse_attempts, resolve_pages, get_resolved_tiles
from catalogwatch.jobs.reports import HISTORY, RUNS
from catalogwatch.jobs.selection import select
from catalogwatch.operators.snapshots import select_distinct_rows
from catalogwatch.operators.walks import paginate_skipping_failures
from catalogwatch.sources.schemas import RAW_SNAPSHOT_ROWS, RUN_KEY, conform_to_schema
from catalogwatch.sources.store import Store
from catalogwatch.sources.tables import CrawlTables
from catalogwatch.sources.workspace import temporary_tables

RUNNER = "raw"


@temporary_tables()
def run_raw_listings(
    tables: CrawlTables,
    store: Store,
    categories: Sequence[str] | None = None,
    options: RunOptions = RunOptions(),
    percent: int = MENTIONED_PERCENT,
) -> DataFrame:
    """Publish the cards from the pending runs of ``categories`` (default: all); return the run summaries.

    Failures are recorded rather than raised: a category with failed or unparsable pages gets a
    ``stop_reason`` and keeps the cards collected so far, and other categories are unaffected.
    ``n_mentions`` counts the cards whose price text mentions ``percent``.
    """
    tables = select(tables, RUNNER, "category", categories)
    backlog = Backlog(tables, store, RUNNER, options)
    if backlog.is_settled():
        return store.read(RUNS.name)

    parsed_attempts = parse_attempts(
        backlog.worth_parsing(tables.page_fetches, capped=False), raw_cards, RAW_PAGES
    )
    pages = backlog.with_settings(resolve_pages(parsed_attempts))
    pagination = paginate_skipping_failures(
        pages,
        select_distinct_rows(get_resolved_tiles(parsed_attempts, pages), *CARD_COLUMNS),
    )
    cards = conform_to_schema(
        backlog.with_settings(pagination.rows).withColumnRenamed(
            "run_category", "categoria"
        ),
        RAW_SNAPSHOT_ROWS,
    )
    card_counts = pagination.rows.groupBy(*RUN_KEY).agg(
        F.expr("count(*) AS n_rows"),
        F.count_if(mentions_percent(percent)).alias("n_mentions"),
    )
    summary = (
        backlog.runs.join(card_counts, list(RUN_KEY), "left")
        .join(pagination.ends, list(RUN_KEY), "left")
        .selectExpr(
            *RUN_KEY,
            "run_category AS categoria",
            "n_rows",
            "n_mentions",
            "stop_reason",
            "n_failed_pages"
        )
        .fillna(
            {"n_rows": 0, "n_mentions": 0, "stop_reason": "end", "n_failed_pages": 0}
        )
    )
    store.publish(
        {RUNS: summary, HISTORY: filed_by_month(cards, HISTORY, ["row_no"])}, "raw"
    )
    return store.read(RUNS.name)
