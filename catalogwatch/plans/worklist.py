"""Find the pages that an interrupted crawl still has to fetch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogwatch.functions.fetches import is_ok_with_body
from catalogwatch.operators.joins import lookup
from catalogwatch.operators.ordering import page_block, with_preceding_aggregates
from catalogwatch.sources.schemas import PAGE_KEY, RUN_KEY
from catalogwatch.sources.workspace import materialize


def find_missing_page_ranges(
    crawl_runs: DataFrame, listings: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Return each pending run's maximal contiguous ranges of missing pages, with their fetch attempt counts.

    A run requires every page up to the last one it attempted, capped at ``max_pages``; a run with no
    attempts requires all pages. Ranges are derived from the successfully fetched pages that bound
    them, so the pages inside a range are never enumerated.
    """
    pending_runs = (
        crawl_runs.filter("run_state = 'pending'")
        .join(listings, "prefix")
        .select(*RUN_KEY, "max_pages")
    )
    attempted_pages = (
        fetches.select(*PAGE_KEY, "fetch_id", is_ok_with_body().alias("done"))
        .distinct()
        .groupBy(*PAGE_KEY)
        .agg(F.expr("count(*) AS n_attempts"), F.expr("bool_or(done) AS done"))
    )
    attempted_pages = materialize(
        lookup(attempted_pages, pending_runs, RUN_KEY), "tried-pages"
    )
    unstarted_runs = pending_runs.join(
        attempted_pages.select(*RUN_KEY).distinct(), list(RUN_KEY), "left_anti"
    )
    # A page index at or beyond max_pages ends the last range, just as a successfully fetched page would.
    pages = (
        attempted_pages.unionByName(
            unstarted_runs.withColumn("page_idx", F.col("max_pages")),
            allowMissingColumns=True,
        )
        .filter("page_idx >= 0")
        .withColumn("closes", F.expr("done OR page_idx >= max_pages"))
    )
    previous_boundary = {"closed_at": F.expr("if(closes, page_idx, NULL)")}
    pages = with_preceding_aggregates(
        pages, RUN_KEY, ["page_idx"], page_block(), maxima=previous_boundary
    )
    return (
        pages.groupBy(*RUN_KEY, F.expr("nvl(closed_at + 1, 0) AS from_page"))
        .agg(
            F.expr(
                "max(if(closes, least(page_idx, max_pages) - 1, page_idx)) AS to_page"
            ),
            F.expr("sum(if(closes, 0, n_attempts)) AS n_attempts"),
        )
        .filter("from_page <= to_page")
    )
