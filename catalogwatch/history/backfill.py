"""Backfill run summaries for history that was stored without them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogwatch.functions.prices import BIG_DISCOUNT
from catalogwatch.functions.products import product_key
from catalogwatch.functions.times import month_start
from catalogwatch.history.loads import in_month_range
from catalogwatch.operators.diff import OFFSET_RULE
from catalogwatch.operators.joins import lookup
from catalogwatch.operators.sieve import bloom_prefilter
from catalogwatch.operators.snapshots import (
    get_first_row_per_key,
    get_stored_product_runs,
)
from catalogwatch.sources.published import Table
from catalogwatch.sources.schemas import ROW_KEY, RUN_KEY
from catalogwatch.sources.store import Store
from catalogwatch.sources.tables import CrawlTables
from catalogwatch.sources.workspace import materialize, temporary_tables

SUMMARIES = Table("run_summaries", key=RUN_KEY)


def with_baselines(runs: DataFrame, snapshot_rows: DataFrame) -> DataFrame:
    """Add a ``has_products`` flag and ``prev_stamp``, the timestamp of the previous non-empty run.

    Empty runs are skipped so that a blocked crawl does not make every product in the next run look new.
    """
    non_empty_runs = (
        snapshot_rows.filter(product_key().isNotNull())
        .selectExpr(*RUN_KEY, "true AS has_products")
        .distinct()
    )
    preceding_window = (
        Window.partitionBy("prefix")
        .orderBy("stamp")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.join(non_empty_runs, list(RUN_KEY), "left")
        .fillna(False, ["has_products"])
        .withColumn(
            "prev_stamp",
            F.max(F.expr("if(has_products, stamp, NULL)")).over(preceding_window),
        )
    )


def summarize_runs(runs: DataFrame, snapshot_rows: DataFrame) -> DataFrame:
    """Count products and changes for each run from :func:`with_baselines`. All counts are 0 for an empty run.

    Only counts are needed, so there is no self-join of snapshots: the new and removed counts are the run's
    and the baseline's product counts, respectively, minus the number of products they share.
    """
    runs_and_baselines = runs.filter("has_products").selectExpr(
        "prefix", "stack(2, stamp, prev_stamp, prev_stamp, NULL) AS (stamp, prev_stamp)"
    )
    runs_and_baselines = runs_and_baselines.groupBy(*RUN_KEY).agg(
        F.max("prev_stamp").alias("prev_stamp")
    )
    product_window = Window.partitionBy("product_key", "prefix").orderBy("stamp")
    price_columns = {f"{price}_new": F.col(price) for price in OFFSET_RULE.tests}
    price_columns |= {
        f"{price}_old": F.lag(price).over(product_window) for price in OFFSET_RULE.tests
    }
    keyed_rows = snapshot_rows.select(
        *ROW_KEY, product_key().alias("product_key"), *OFFSET_RULE.tests
    )
    counts = (
        get_first_row_per_key(
            lookup(keyed_rows, runs_and_baselines, RUN_KEY),
            "product_key",
            ["prev_stamp", *OFFSET_RULE.tests],
        )
        .withColumns(
            price_columns
            | {"is_shared": F.lag("stamp").over(product_window) == F.col("prev_stamp")}
        )
        .groupBy(*RUN_KEY)
        .agg(
            F.expr("count(*) AS n_products"),
            F.expr(f"count_if(discount_pct >= {BIG_DISCOUNT}) AS n_big"),
            F.expr("count_if(is_shared) AS n_shared"),
            F.count_if(F.col("is_shared") & OFFSET_RULE.is_changed()).alias(
                "n_changed"
            ),
        )
        .withColumn(
            "n_before",
            F.lag("n_products", 1, 0).over(
                Window.partitionBy("prefix").orderBy("stamp")
            ),
        )
    )
    return (
        runs.join(counts, list(RUN_KEY), "left")
        .selectExpr(
            *RUN_KEY,
            "prev_stamp",
            "n_products",
            "n_big",
            "n_products - n_shared AS n_new",
            "n_changed",
            "n_before - n_shared AS n_removed",
        )
        .fillna(0)
    )


@temporary_tables()
def backfill_summaries(tables: CrawlTables, store: Store) -> DataFrame:
    """Summarize every stored run, publishing one load per month, and return all summaries.

    Each load's label acts as a checkpoint, so a restart processes only incomplete months and those that
    have since gained runs or snapshots.
    """
    store.finish_promotion()
    snapshot_rows = tables.snapshot_rows
    runs = materialize(
        with_baselines(
            get_stored_product_runs(tables.crawl_runs, tables.listings), snapshot_rows
        ),
        "baselines",
    )
    monthly_stats = runs.groupBy(month_start("stamp")).agg(
        month_start(F.min(F.least("prev_stamp", "stamp"))),
        F.expr("count(*) + count_if(has_products)"),
    )
    completed_labels = set(store.labels())
    cumulative_count = 0
    for month, earliest_month, month_count in sorted(monthly_stats.collect()):
        # Baselines can be in earlier months, so new data there must also invalidate this month's checkpoint.
        cumulative_count += month_count
        label = f"month-{month:%Y-%m}-{cumulative_count}"
        if label not in completed_labels:
            in_month = in_month_range("stamp", month, month)
            month_runs = runs.filter(in_month)
            # A single old baseline can extend the scan by many months, so prefilter those to the baseline rows.
            baselines = month_runs.selectExpr("prefix", "prev_stamp AS stamp").filter(
                ~in_month
            )
            baseline_rows = bloom_prefilter(
                snapshot_rows.filter(
                    in_month_range("stamp", earliest_month, month) & ~in_month
                ),
                baselines,
                month_count,
            )
            store.publish(
                {
                    SUMMARIES: summarize_runs(
                        month_runs,
                        snapshot_rows.filter(in_month).unionByName(baseline_rows),
                    )
                },
                label,
            )
    if not store.has(SUMMARIES.name):
        store.publish({SUMMARIES: summarize_runs(runs, snapshot_rows)}, "empty")
    return store.read(SUMMARIES.name)
