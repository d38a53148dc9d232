"""Jobs for offset-paginated listings: basic, consolidated, category group and brand alerts.

All of them share the same snapshot and diff logic. Pagination stops at the first page that failed or
added no new products. A run with no readable previous snapshot reports every product as NEW. An empty
run reports no differences, since a blocked crawl is more likely than an empty catalog.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogwatch.errors import Refused
from catalogwatch.extraction.offset import OFFSET_PAGE_FILTER, offset_tiles
from catalogwatch.functions.prices import BIG_DISCOUNT
from catalogwatch.jobs.backlog import Backlog, DiffPolicy, RunOptions
from catalogwatch.jobs.fetched import parse_attempts, resolve_pages, get_resolved_tiles
from catalogwatch.jobs.reports import (
    RUNS,
    Report,
    changed_products,
    new_products,
    run_table,
)
from catalogwatch.jobs.selection import listings_of, select
from catalogwatch.operators.diff import (
    OFFSET_RULE,
    side_select_exprs,
    old_and_new_columns,
)
from catalogwatch.operators.walks import paginate_until_no_new_products
from catalogwatch.operators.watchlists import find_substring_matches
from catalogwatch.plans.pages import page_start
from catalogwatch.sources.schemas import RUN_KEY
from catalogwatch.sources.store import Store
from catalogwatch.sources.tables import CrawlTables
from catalogwatch.sources.workspace import materialize, temporary_tables

RUNNER = "offset"
POLICY = DiffPolicy(OFFSET_RULE)

# Snapshots of the brand directory are always stored without image URLs.
CATEGORY_WITHOUT_IMAGES = "marcas"

CONSOLIDATED_NEW = run_table("consolidated_new")
CONSOLIDATED_CHANGES = run_table("consolidated_changes")
HITS_CSV = run_table("hits_csv", partition_by=("change_type",), as_csv=True)
ALERT_COUNTS = run_table("alert_counts")


def parse_offset_attempts(fetches: DataFrame) -> DataFrame:
    return parse_attempts(fetches, offset_tiles, OFFSET_PAGE_FILTER)


def _parse_backlog(backlog: Backlog, tables: CrawlTables) -> DataFrame:
    return parse_offset_attempts(backlog.worth_parsing(tables.page_fetches))


def build_report(
    backlog: Backlog, parsed_attempts: DataFrame, fill_category: bool = False
) -> Report:
    """Build and diff the backlog's snapshots from the output of :func:`parse_offset_attempts`."""
    pages = backlog.within_cap(resolve_pages(parsed_attempts))
    pagination = paginate_until_no_new_products(
        pages, get_resolved_tiles(parsed_attempts, pages)
    )
    include_images = F.expr(
        f"NOT omit_image_url <=> true AND run_category != '{CATEGORY_WITHOUT_IMAGES}'"
    )
    snapshots = backlog.with_settings(pagination.rows).withColumns(
        {
            "image_url": F.when(include_images, F.col("image_url")),
            "page_start": page_start(),
        }
    )
    if not fill_category:
        return backlog.compare(snapshots, POLICY)

    report = backlog.compare(
        snapshots.withColumn("category", F.coalesce("category", "run_category")), POLICY
    )
    filled_old_category = F.expr(
        "if(change_type = 'NEW', NULL, nvl(category_old, run_category))"
    )
    differences = report.tagged_differences().withColumn(
        "category_old", filled_old_category
    )
    return replace(
        report, differences=differences.selectExpr(*report.differences.columns)
    )


@temporary_tables()
def run_offset_catalog(
    tables: CrawlTables,
    store: Store,
    category: str | None = None,
    options: RunOptions = RunOptions(),
    big_discount: float = BIG_DISCOUNT,
) -> DataFrame:
    """Publish snapshots and reports for the pending runs of one or all categories; return the run summaries."""
    tables = select(tables, RUNNER, "category", category)
    backlog = Backlog(tables, store, RUNNER, options)
    if not backlog.is_settled():
        report = build_report(backlog, _parse_backlog(backlog, tables))
        store.publish(report.tables(big_discount), "offset")
    return store.read(RUNS.name)


@temporary_tables()
def run_all_categories(
    tables: CrawlTables,
    store: Store,
    batch_id: int | None = None,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Process every category in one or all batches and consolidate the new and changed products.

    In addition to the standard tables, publishes ``consolidated_new`` and ``consolidated_changes``,
    sorted by batch. Batches with no new or changed products are omitted. Returns the run summaries.
    """
    batch_filter = None
    if batch_id is not None:
        batch_filter = F.col("batch_id") == batch_id
        batch_listings = listings_of(tables, RUNNER).join(
            tables.crawl_runs.filter(batch_filter), "prefix", "left_semi"
        )
        if batch_listings.isEmpty():
            raise Refused(f"unknown batch: {batch_id}")
        tables = tables.narrowed_to(batch_listings)
    backlog = Backlog(tables, store, RUNNER, options, due=batch_filter)
    if not backlog.is_settled():
        report = build_report(backlog, _parse_backlog(backlog, tables))
        differences = report.tagged_differences().sortWithinPartitions(
            "batch_id", "run_category"
        )
        consolidated = {
            CONSOLIDATED_NEW: new_products(differences, "batch_id", "run_category"),
            CONSOLIDATED_CHANGES: changed_products(differences),
        }
        store.publish(report.tables() | consolidated, "all-categories")
    return store.read(RUNS.name)


def read_consolidated(store: Store) -> DataFrame:
    """Union the two consolidated tables into one row per new or changed product, with old and new prices."""
    run_columns = ["batch_id", "run_category", *RUN_KEY]
    text_columns = ["name", "brand", "enlace"]
    price_columns = ["list_price", "sale_price", "discount_pct"]
    changed = store.read(CONSOLIDATED_CHANGES.name).selectExpr(
        *run_columns,
        "'CHANGED' AS change_type",
        "diff_key",
        *side_select_exprs("new", *text_columns),
        *old_and_new_columns(*price_columns),
    )
    new = store.read(CONSOLIDATED_NEW.name).selectExpr(
        *run_columns,
        "'NEW' AS change_type",
        "diff_key",
        *text_columns,
        *(f"{column} AS {column}_new" for column in price_columns),
    )
    return changed.unionByName(new, allowMissingColumns=True)


@temporary_tables()
def run_category_group(
    tables: CrawlTables,
    store: Store,
    group: Sequence[str] | None = None,
    category: str | None = None,
    options: RunOptions = RunOptions(),
    big_discount: float = BIG_DISCOUNT,
) -> DataFrame:
    """Publish the pending runs of a category ``group``, or of one ``category`` in it; return the run summaries.

    A missing product category defaults to the listing's category in the history and all report tables.
    """
    tables = select(
        select(tables, RUNNER, "category", group), RUNNER, "category", category
    )
    backlog = Backlog(tables, store, RUNNER, options)
    if not backlog.is_settled():
        report = build_report(
            backlog, _parse_backlog(backlog, tables), fill_category=True
        )
        store.publish(report.tables(big_discount), "category-group")
    return store.read(RUNS.name)


def match_brand_watchlists(report: Report, watchlists: DataFrame) -> DataFrame:
    """For each watchlist, return the new or changed discounted products whose brand or name contains a term."""
    candidates = (
        report.tagged_differences()
        .filter("discount_pct_new > 0")
        .selectExpr(
            "run_category",
            *RUN_KEY,
            "change_type",
            "diff_key",
            *(
                f"if({column}_new != '', {column}_new, {column}_old) AS {column}"
                for column in ("brand", "name")
            ),
            "sale_price_old",
            *side_select_exprs("new", "sale_price", "discount_pct", "enlace"),
            *old_and_new_columns("page_idx", "pos"),
        )
    )
    return find_substring_matches(candidates, watchlists).drop(
        *old_and_new_columns("page_idx", "pos")
    )


@temporary_tables()
def run_brand_alerts(
    tables: CrawlTables,
    store: Store,
    category: str | None = None,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Publish the pending runs of one or all categories and generate alerts for watchlist terms.

    Matches are written to ``hits`` and, for emailing, to ``hits_csv``. ``alert_counts`` holds the
    number of hits per run, category and change type.
    """
    tables = select(tables, RUNNER, "category", category)
    backlog = Backlog(tables, store, RUNNER, options)
    if not backlog.is_settled():
        report = build_report(backlog, _parse_backlog(backlog, tables))
        hits = materialize(match_brand_watchlists(report, tables.watchlists), "hits")
        hit_counts = hits.groupBy("run_category", *RUN_KEY, "change_type").agg(
            F.expr("count(*) AS n_hits")
        )
        store.publish(
            report.tables(hits=hits) | {HITS_CSV: hits, ALERT_COUNTS: hit_counts},
            "brand-alerts",
        )
    return store.read(RUNS.name)
