"""Job for search results paginated by page number. Snapshots include each product's previous discount."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogwatch.errors import Refused
from catalogwatch.extraction.search import SEARCH_PAGE_FILTER, search_tiles
from catalogwatch.functions.prices import HIGHLIGHT_DISCOUNT, is_highlighted
from catalogwatch.functions.products import GENDER_MARKERS, infer_gender
from catalogwatch.functions.text import first_non_empty
from catalogwatch.history.monthly import filed_by_month
from catalogwatch.jobs.backlog import Backlog, DiffPolicy, RunOptions
from catalogwatch.jobs.fetched import parse_attempts, resolve_pages, get_resolved_tiles
from catalogwatch.jobs.reports import HISTORY, RUNS, Report, run_table
from catalogwatch.jobs.selection import listings_of, pick
from catalogwatch.operators.diff import SEARCH_RULE
from catalogwatch.operators.ordering import page_block
from catalogwatch.operators.walks import paginate_until_no_new_products
from catalogwatch.plans.pages import page_number
from catalogwatch.sources.store import Store
from catalogwatch.sources.tables import CrawlTables
from catalogwatch.sources.workspace import choose_task_count, temporary_tables

RUNNER = "search"
POLICY = DiffPolicy(
    SEARCH_RULE, reports_first=False, skips_unreadable=True, adds_previous_discount=True
)
BOTH_GENDERS = "both"

# Search results sometimes repeat a page, so stop only after two consecutive pages with no new products.
MAX_STALLED_PAGES = 2

MONTHLY_HISTORY = replace(
    HISTORY, partition_by=("prefix", "snapshot_month"), small_files=True
)
MONTHLY_CSV = run_table(
    "history_csv",
    partition_by=MONTHLY_HISTORY.partition_by,
    as_csv=True,
    small_files=True,
)


def _select_listings(
    tables: CrawlTables, gender: str | None, extra_urls: Sequence[str]
) -> CrawlTables:
    if gender is None and not extra_urls:
        return tables
    if gender not in (None, BOTH_GENDERS, *GENDER_MARKERS):
        raise Refused(f"unknown gender: {gender}")
    listings = listings_of(tables, RUNNER)
    genders = [
        candidate for candidate in GENDER_MARKERS if gender in (candidate, BOTH_GENDERS)
    ]
    gender_listings = listings.filter(F.col("forced_gender").isin(genders))
    return tables.narrowed_to(
        gender_listings.unionByName(pick(listings, "base_url", extra_urls)).distinct()
    )


def _build_report(backlog: Backlog, fetches: DataFrame, highlight: float) -> Report:
    parsed_attempts = parse_attempts(
        backlog.worth_parsing(fetches), search_tiles, SEARCH_PAGE_FILTER
    )
    pages = backlog.within_cap(resolve_pages(parsed_attempts))
    pagination = paginate_until_no_new_products(
        pages,
        get_resolved_tiles(parsed_attempts, pages),
        MAX_STALLED_PAGES,
        abort_on=F.col("failed"),
    )
    snapshots = backlog.with_settings(pagination.rows).withColumns(
        {
            "brand": first_non_empty("brand", "house_brand"),
            "gender": first_non_empty("forced_gender", infer_gender()),
            "page_num": page_number(),
        }
    )
    report = backlog.compare(
        snapshots, POLICY, aborted=pagination.ends.filter("aborted")
    )
    highlighted = report.snapshots.withColumn(
        "highlight", is_highlighted("discount_pct", highlight)
    )
    return replace(report, snapshots=highlighted)


def _repartition_by_listing(snapshots: DataFrame) -> DataFrame:
    """Repartition by listing to write one file per output partition; only very long runs span multiple tasks."""
    n_partitions = choose_task_count(snapshots.sparkSession)
    return filed_by_month(
        snapshots.repartition(n_partitions, "prefix", page_block()), MONTHLY_HISTORY
    )


@temporary_tables()
def run_search_catalog(
    tables: CrawlTables,
    store: Store,
    gender: str | None = None,
    extra_urls: Sequence[str] = (),
    options: RunOptions = RunOptions(),
    highlight: float = HIGHLIGHT_DISCOUNT,
) -> DataFrame:
    """Publish the pending search runs as Parquet and CSV, partitioned by listing and month.

    Selects the searches for one ``gender`` (or ``both``) plus those in ``extra_urls``, or all searches
    if neither is given. A run that reaches a failed page is aborted: it appears in the returned
    summaries, but nothing else is written for it. A first or empty snapshot reports no differences.
    """
    tables = _select_listings(tables, gender, extra_urls)
    backlog = Backlog(tables, store, RUNNER, options)
    if not backlog.is_settled():
        report = _build_report(backlog, tables.page_fetches, highlight)
        report_tables = {
            table: df for table, df in report.tables().items() if table != HISTORY
        }
        monthly_snapshots = _repartition_by_listing(report.snapshots)
        store.publish(
            report_tables
            | {MONTHLY_HISTORY: monthly_snapshots, MONTHLY_CSV: monthly_snapshots},
            "search",
        )
    return store.read(RUNS.name)
