"""Common views of the snapshot history, used as inputs to most analyses.

A *snapshot* is the rows of one run. Rows may have been loaded twice, and a product may appear
twice. Every function here reduces such duplicates on the map side and shuffles only the requested
columns.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from catalogwatch.functions.products import product_key
from catalogwatch.functions.text import has_text, normalize_label
from catalogwatch.functions.times import day_of
from catalogwatch.operators import joins
from catalogwatch.operators.pruning import DatedRuns
from catalogwatch.operators.sieve import bloom_prefilter
from catalogwatch.sources.schemas import ROW_KEY, RUN_KEY
from catalogwatch.sources.workspace import is_small_input, choose_task_count

# Packs a row's position in its snapshot into one number that sorts by page, then by position on the page.
ROW_POSITION_EXPR = "shiftleft(bigint(page_idx), 32) + pos"

# Sorts a site's rows newest first, breaking ties by listing, page and position.
NEWEST_FIRST_SORT_KEY = (
    "struct(TIMESTAMP_NTZ '1970-01-01 00:00:00' - stamp AS age, prefix, page_idx, pos)"
)

# Maximum number of runs to broadcast when filtering the history by run.
MAX_BROADCAST_RUNS = 1_000_000

# Co-locates one year of a listing's adjacent pages, which contain mostly the same products in every snapshot.
_LOCALITY_HASH = "hash(prefix, year(stamp), page_idx DIV 16, pos DIV 1024)"


def select_distinct_rows(rows: DataFrame, *columns: str) -> DataFrame:
    """Select the row key and ``columns``, dropping duplicates."""
    return rows.selectExpr(*dict.fromkeys([*ROW_KEY, *columns])).distinct()


def deduplicate_rows(rows: DataFrame) -> DataFrame:
    """Drop duplicate rows and cluster the result by product.

    ``distinct`` alone scatters a product's rows across partitions. Clustering lets their repeated strings compress
    much better in files and shuffles, and lets later aggregations combine them on the map side.
    """
    partitioned = rows.withColumn("_near", F.expr(_LOCALITY_HASH)).repartition(
        choose_task_count(rows.sparkSession), "_near"
    )
    return (
        partitioned.distinct()
        .drop("_near")
        .sortWithinPartitions("prefix", "product_id", "enlace", "stamp")
    )


def get_first_row_per_key(
    rows: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the first row, by page and position, for each snapshot and non-null ``key``."""
    keyed_rows = rows.filter(f"{key} IS NOT NULL")
    if not columns:
        return keyed_rows.select(*RUN_KEY, key).distinct()
    first_values = [
        F.expr(f"min_by({column}, {ROW_POSITION_EXPR}) AS {column}")
        for column in columns
    ]
    return keyed_rows.groupBy(key, *RUN_KEY).agg(*first_values)


def observations(rows: DataFrame, *columns: str) -> DataFrame:
    """Return one *observation* per snapshot and product id, with the ``columns`` of its first row."""
    return get_first_row_per_key(rows, "product_id", columns)


def get_observations_by_product_key(rows: DataFrame, *columns: str) -> DataFrame:
    """Like :func:`observations`, but keyed by ``product_key``, which falls back to the link if the id is missing."""
    return get_first_row_per_key(
        rows.withColumn("product_key", product_key()), "product_key", columns
    )


def product_timeline_window() -> WindowSpec:
    """Return a window over a product's :func:`observations` in one listing, oldest first (at most one per run)."""
    return Window.partitionBy("product_id", "prefix").orderBy("stamp")


def build_snapshot_sequence(rows: DataFrame) -> DataFrame:
    """Return one row per snapshot with its sequence number ``seq`` in the listing, ``prev_stamp`` and ``next_stamp``."""
    listing_window = Window.partitionBy("prefix").orderBy("stamp")
    return (
        rows.select(*RUN_KEY)
        .distinct()
        .select(
            *RUN_KEY,
            F.row_number().over(listing_window).alias("seq"),
            F.lag("stamp").over(listing_window).alias("prev_stamp"),
            F.lead("stamp").over(listing_window).alias("next_stamp"),
        )
    )


def get_latest_stamps(rows: DataFrame) -> DataFrame:
    """Return the ``prefix`` and ``stamp`` of each listing's latest snapshot."""
    return rows.groupBy("prefix").agg(F.max("stamp").alias("stamp"))


def filter_to_runs(rows: DataFrame, target_runs: DatedRuns) -> DataFrame:
    """Filter rows to ``target_runs``, which are expected to be mostly recent, without scanning the full history.

    Only the days on which the runs started are scanned. Spark broadcasts a small set of runs automatically. For a
    large set, the oldest runs are broadcast up to the limit, and rows from later days are prefiltered with a Bloom
    filter to reduce the shuffle.
    """
    rows = target_runs.confine(rows)
    runs = target_runs.runs.select(*RUN_KEY)
    if is_small_input(runs, joins.BROADCAST_BYTES):
        return joins.lookup(rows, runs, RUN_KEY, "left_semi")
    daily_counts = sorted(runs.groupBy(day_of("stamp")).count().collect())
    running_totals = accumulate(count for _, count in daily_counts)
    cutoff = next(
        (
            day
            for (day, _), total in zip(daily_counts, running_totals)
            if total > MAX_BROADCAST_RUNS
        ),
        None,
    )
    is_old = F.expr(f"stamp < TIMESTAMP_NTZ '{cutoff}'" if cutoff else "true")
    old_rows = rows.filter(is_old).join(
        F.broadcast(runs.filter(is_old)), list(RUN_KEY), "left_semi"
    )
    recent_rows = bloom_prefilter(
        rows.filter(~is_old),
        runs.filter(~is_old),
        sum(count for _, count in daily_counts),
    )
    return old_rows.unionByName(joins.lookup(recent_rows, runs, RUN_KEY, "left_semi"))


def get_latest_snapshot_rows(
    rows: DataFrame, runs: DataFrame | None = None
) -> DataFrame:
    """Return the rows of each listing's latest snapshot, including duplicates.

    Pass the ``runs`` that have rows to avoid scanning ``rows`` for the latest timestamps.
    """
    return filter_to_runs(
        rows, DatedRuns.of(get_latest_stamps(rows if runs is None else runs))
    )


def with_site(rows: DataFrame, listings: DataFrame) -> DataFrame:
    """Add the listing's ``site``, dropping rows whose prefix is not in ``listings``."""
    return joins.lookup(rows, listings.select("prefix", "site"), "prefix")


def get_latest_site_products(
    rows: DataFrame, listings: DataFrame, *columns: str
) -> DataFrame:
    """Return ``columns`` from the latest row for each ``site`` and ``product_id``."""
    latest_values = F.expr(
        f"min_by(struct({', '.join(columns)}), {NEWEST_FIRST_SORT_KEY}) AS newest"
    )
    return (
        with_site(rows.filter("product_id IS NOT NULL"), listings)
        .groupBy("product_id", "site")
        .agg(latest_values)
        .select("site", "product_id", "newest.*")
    )


def sum_by_brand(rows: DataFrame, **sums: str) -> DataFrame:
    """Sum SQL expressions per normalized ``brand``, dropping rows without a brand.

    Rows are pre-aggregated by raw brand, so each distinct spelling is normalized only once.
    """
    return (
        rows.filter(has_text("brand"))
        .groupBy("brand")
        .agg(
            *(
                F.expr(f"sum({expression}) AS {name}")
                for name, expression in sums.items()
            )
        )
        .groupBy(normalize_label("brand").alias("brand"))
        .agg(*(F.sum(name).alias(name) for name in sums))
    )


def get_stored_product_runs(crawl_runs: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the stored runs expected to have product rows, which excludes those of the raw runner."""
    stored_runs = crawl_runs.filter("run_state = 'stored'").select(*RUN_KEY)
    return stored_runs.join(listings.filter("runner = 'raw'"), "prefix", "left_anti")
