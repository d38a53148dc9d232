"""Apply the stop conditions of a sequential, paginated crawl to all runs at once.

Pages are prefetched, so a run contains pages beyond its logical end. These functions find that end
with aggregations and block-wise windows, and keep the product tiles up to it. Pages are processed
in ascending ``page_idx`` order; missing indexes are skipped.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogwatch.errors import Refused
from catalogwatch.operators.joins import lookup
from catalogwatch.operators.ordering import (
    page_block,
    with_preceding_aggregates,
    with_streak,
)
from catalogwatch.operators.snapshots import get_observations_by_product_key
from catalogwatch.sources.schemas import PAGE_KEY, RUN_KEY
from catalogwatch.sources.workspace import materialize

# Number of consecutive failed pages at which paginate_skipping_failures stops.
FAILURE_LIMIT = 3


@dataclass(frozen=True)
class PaginationResult:
    """The retained ``rows``, and in ``ends`` the pagination outcome of each run that has pages."""

    rows: DataFrame
    ends: DataFrame


def _get_first_tile_per_product(tiles: DataFrame) -> DataFrame:
    """Return each product's first tile. Later pages cannot change it, so this is safe to run before truncation."""
    return get_observations_by_product_key(
        tiles, *(column for column in tiles.columns if column not in RUN_KEY)
    ).drop("product_key")


def _truncate_runs(
    pages: DataFrame, products: DataFrame, is_last: Column, is_fatal: Column
) -> PaginationResult:
    """Truncate each run at its first ``is_last`` page; abort the run if that page or an earlier one ``is_fatal``."""
    page_idx = F.col("page_idx")
    run_ends = (
        pages.groupBy(*RUN_KEY)
        .agg(
            F.coalesce(F.min(F.when(is_last, page_idx)), F.max(page_idx)).alias(
                "last_page"
            ),
            F.min(F.when(is_fatal, page_idx)).alias("fatal_page"),
        )
        .selectExpr(
            *RUN_KEY, "last_page", "nvl(fatal_page <= last_page, false) AS aborted"
        )
    )
    run_ends = materialize(run_ends, "run-ends")
    retained_rows = lookup(products, run_ends.filter("NOT aborted"), RUN_KEY).filter(
        "page_idx <= last_page"
    )
    return PaginationResult(retained_rows.drop("last_page", "aborted"), run_ends)


def paginate_until_no_new_products(
    pages: DataFrame,
    tiles: DataFrame,
    patience: int = 1,
    abort_on: Column | None = None,
) -> PaginationResult:
    """Keep each product's first tile, stopping after ``patience`` consecutive pages with no new products.

    ``pages`` has one row per page, and ``tiles`` has the product rows of those pages. Tiles with neither
    an id nor a link are dropped. A run that reaches a page matching ``abort_on`` returns no rows.
    """
    if patience < 1:
        raise Refused("a walk must tolerate at least one page that adds nothing")
    products = _get_first_tile_per_product(tiles)
    pages_with_new_products = products.selectExpr(*PAGE_KEY, "true AS adds").distinct()
    pages = pages.join(pages_with_new_products, list(PAGE_KEY), "left")
    is_last = F.isnull("adds")
    if patience > 1:
        pages = with_streak(
            materialize(pages, "page-yields"),
            RUN_KEY,
            ["page_idx"],
            page_block(),
            is_last,
            "dry_pages",
        )
        is_last = F.col("dry_pages") >= patience
    return _truncate_runs(
        pages, products, is_last, F.lit(False) if abort_on is None else abort_on
    )


def paginate_by_next_links(pages: DataFrame, tiles: DataFrame) -> PaginationResult:
    """Keep each product's first tile, up to and including the first page where ``has_next`` is false.

    Reaching a page where ``has_tiles`` is false aborts the run.
    """
    return _truncate_runs(
        pages,
        _get_first_tile_per_product(tiles),
        F.expr("NOT has_next"),
        F.expr("NOT has_tiles"),
    )


def paginate_skipping_failures(pages: DataFrame, cards: DataFrame) -> PaginationResult:
    """Keep all cards, including duplicate products, skipping isolated failed or empty pages.

    ``pages`` must have ``failed`` and the run's ``max_pages``; ``cards`` must be unique per page and
    position. After an empty page, the next page is checked at no extra cost against ``max_pages``, and
    pagination stops unless it has cards. Rows get a zero-based ``row_no``. ``ends`` has the
    ``stop_reason`` (``errors``, ``empty`` or ``end``) and ``n_failed_pages``.
    """
    card_counts = cards.groupBy(*PAGE_KEY).agg(F.expr("count(*) AS n_cards"))
    pages = pages.join(card_counts, list(PAGE_KEY), "left").selectExpr(
        *PAGE_KEY,
        "max_pages",
        "failed",
        "nvl(n_cards, 0) AS n_cards",
        "NOT failed AND n_cards IS NULL AS is_empty",
    )
    pages = with_streak(
        materialize(pages, "pages"),
        RUN_KEY,
        ["page_idx"],
        page_block(),
        F.col("failed"),
        "failures",
    )
    # An empty page and the lookahead to the next page together count as one page toward max_pages.
    pages = with_preceding_aggregates(
        pages,
        RUN_KEY,
        ["page_idx"],
        page_block(),
        sums={
            "spent": F.expr("int(NOT is_empty)"),
            "cards_before": F.col("n_cards"),
            "lost": F.expr("int(failed)"),
        },
        maxima={"before": F.struct("page_idx", "is_empty")},
    )
    early_stop_expr = f"""
        CASE WHEN before.is_empty AND n_cards = 0 THEN 'empty'
             WHEN failures >= {FAILURE_LIMIT} THEN 'errors'
        END"""
    # The run's outcome if it were to stop at this page.
    candidate_outcome = F.struct(
        F.col("page_idx").alias("last_page"),
        F.expr("nvl(trouble, if(is_empty, 'empty', 'end')) AS stop_reason"),
        F.expr("lost + int(failed) AS n_failed_pages"),
    )
    eligible_pages = pages.filter("spent < max_pages").withColumn(
        "trouble", F.expr(early_stop_expr)
    )
    eligible_pages = materialize(
        eligible_pages.select(
            *PAGE_KEY, "cards_before", "trouble", candidate_outcome.alias("ending")
        ),
        "pages",
    )
    final_outcome = F.expr(
        "coalesce(min(ending) FILTER (WHERE trouble IS NOT NULL), max(ending)) AS ending"
    )
    run_ends = materialize(
        eligible_pages.groupBy(*RUN_KEY)
        .agg(final_outcome)
        .select(*RUN_KEY, "ending.*"),
        "run-ends",
    )
    visited_pages = (
        lookup(eligible_pages, run_ends, RUN_KEY)
        .filter("page_idx <= last_page")
        .select(*PAGE_KEY, "cards_before")
    )
    row_no = (
        F.col("cards_before")
        + F.row_number().over(Window.partitionBy(*PAGE_KEY).orderBy("pos"))
        - 1
    )
    return PaginationResult(
        cards.join(visited_pages, list(PAGE_KEY))
        .withColumn("row_no", row_no)
        .drop("cards_before"),
        run_ends,
    )
