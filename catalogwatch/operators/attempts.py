"""Resolve logged fetch attempts into pages. Page bodies are classified map-side and never shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogwatch.functions.fetches import (
    BROWSER_RUNNERS,
    HTML_RUNNERS,
    classify_attempt,
    classify_fetch,
    is_ok_with_body,
)
from catalogwatch.functions.times import day_of
from catalogwatch.functions.urls import url_query
from catalogwatch.operators.joins import lookup
from catalogwatch.operators.ordering import with_preceding_aggregates
from catalogwatch.operators.snapshots import with_site
from catalogwatch.sources.schemas import PAGE_KEY, RUN_KEY
from catalogwatch.sources.workspace import materialize

# Input columns required by resolve_attempts.
ATTEMPT_COLUMNS = (*PAGE_KEY, "attempt", "fetch_id", "page_size", "verdict")

POSITIONS_PER_BLOCK = 100_000


def classify_attempts(fetches: DataFrame) -> DataFrame:
    """Return the attempts made by HTML runners, with a runner-specific ``verdict`` column."""
    return fetches.filter(F.col("runner").isin(*HTML_RUNNERS)).withColumn(
        "verdict", classify_attempt()
    )


def resolve_attempts(attempts: DataFrame) -> DataFrame:
    """Select the attempt that supplies each page from the output of :func:`classify_attempts`.

    The first non-retryable attempt determines the ``outcome``: either ``ok``, in which case that attempt
    supplies the page, or ``fatal``. If every attempt was retryable, the outcome is ``exhausted``.
    """
    return (
        attempts.groupBy(*PAGE_KEY)
        .agg(
            F.expr(
                "min(if(verdict = 'retry', NULL, struct(attempt, fetch_id, verdict, page_size))) AS deciding"
            ),
            F.expr("count(DISTINCT fetch_id) AS n_attempts"),
        )
        .selectExpr(
            *PAGE_KEY,
            "nvl(deciding.verdict, 'exhausted') AS outcome",
            "if(deciding.verdict = 'ok', deciding.fetch_id, NULL) AS fetch_id",
            "if(deciding.verdict = 'ok', deciding.page_size, NULL) AS used_size",
            "n_attempts",
        )
    )


def summarize_size_fallbacks(fetches: DataFrame, listings: DataFrame) -> DataFrame:
    """Count retries of offset pages, and the pages they recovered, per site and page size.

    ``n_unread`` counts the positions missed because recovered pages were smaller than their listing's page size.
    """
    attempts = classify_attempts(
        fetches.filter("runner = 'offset'").withColumn("html", F.lit(""))
    )
    successful_fetches = (
        resolve_attempts(attempts)
        .filter("outcome = 'ok'")
        .selectExpr("fetch_id", "true AS won")
    )
    return (
        attempts.filter("attempt > 1")
        .select("fetch_id", "prefix", "page_size")
        .distinct()
        .join(successful_fetches, "fetch_id", "left")
        .transform(
            lookup,
            listings.selectExpr("prefix", "site", "page_size AS usual_size"),
            "prefix",
        )
        .groupBy("site", "page_size")
        .agg(
            F.expr("count(*) AS n_retries"),
            F.expr("count(won) AS n_rescued"),
            F.expr("sum(if(won, greatest(usual_size - page_size, 0), 0)) AS n_unread"),
        )
    )


def get_browser_attempts(fetches: DataFrame) -> DataFrame:
    """Return the attempts made by browser-based runners."""
    return fetches.filter(F.col("runner").isin(*BROWSER_RUNNERS))


def get_last_attempts(attempts: DataFrame, *columns: str) -> DataFrame:
    """Return one row per page with the ``columns`` of its last attempt, which reflects the final browser state."""
    last_attempt = F.max(F.struct("attempt", "fetch_id", *columns)).alias("last")
    return (
        attempts.groupBy(*PAGE_KEY)
        .agg(last_attempt)
        .selectExpr(*PAGE_KEY, *(f"last.{column}" for column in columns))
    )


def count_outcomes(fetches: DataFrame, listings: DataFrame) -> DataFrame:
    """Aggregate fetches, retries, late log entries and latency per site, day and outcome."""
    classified_fetches = fetches.select(
        "fetch_id",
        "prefix",
        "attempt",
        "elapsed_ms",
        day_of("fetched_at").alias("fetch_day"),
        classify_fetch().alias("outcome"),
        F.expr("logged_at > fetched_at + INTERVAL 1 HOUR AS is_late"),
    )
    return (
        with_site(classified_fetches.distinct(), listings)
        .groupBy("site", "fetch_day", "outcome")
        .agg(
            F.expr("count(*) AS n_fetches"),
            F.expr("count_if(attempt > 1) AS n_retries"),
            F.expr("count_if(is_late) AS n_late"),
            F.expr("avg(elapsed_ms) AS avg_elapsed_ms"),
            F.expr("max(elapsed_ms) AS max_elapsed_ms"),
        )
    )


def find_coverage_gaps(fetches: DataFrame) -> DataFrame:
    """Return the ranges of listing positions that an offset-paginated run skipped.

    Gaps are caused by offset steps larger than the page size, retries with a smaller page size, and failed pages.
    """
    start_offset = F.regexp_extract(
        url_query("url"), r"(?:^|&)start(?:=([^&]*))?(?:&|\z)", 1
    )
    covered_ranges = (
        fetches.filter("runner IN ('offset', 'raw') AND page_size > 0")
        .filter(is_ok_with_body() & start_offset.rlike(r"^[0-9]{1,15}\z"))
        .select(*RUN_KEY, start_offset.try_cast("long").alias("start"), "page_size")
        .distinct()
    )
    with_gap_start = with_preceding_aggregates(
        materialize(covered_ranges, "coverage"),
        RUN_KEY,
        ["start"],
        F.expr(f"start DIV {POSITIONS_PER_BLOCK}"),
        maxima={"gap_start": F.expr("start + page_size")},
    )
    return with_gap_start.filter("gap_start < start").selectExpr(
        *RUN_KEY, "gap_start", "start - 1 AS gap_end", "start - gap_start AS n_missed"
    )
