"""Prioritize listings for recrawling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogwatch.functions.times import epoch_micros
from catalogwatch.operators.ordering import with_preceding_aggregates
from catalogwatch.operators.pruning import DatedRuns
from catalogwatch.operators.snapshots import filter_to_runs, with_site
from catalogwatch.sources.schemas import RUN_KEY
from catalogwatch.sources.tables import CrawlTables

_MICROS_PER_DAY = 86_400e6


def rank_by_expected_changes(summaries: DataFrame, tables: CrawlTables) -> DataFrame:
    """Rank each site's listings by expected changes per page, highest first.

    A listing's change rate is computed from the run ``summaries`` that have products and a previous run. It is
    extrapolated over the time from the last of those runs to the latest run in the crawl log.
    """
    change_rates = (
        summaries.filter("n_products > 0 AND prev_stamp IS NOT NULL")
        .groupBy("prefix")
        .agg(
            F.max("stamp").alias("stamp"),
            F.expr("sum(n_new + n_changed + n_removed) AS n_differences"),
            (
                F.sum(epoch_micros("stamp") - epoch_micros("prev_stamp"))
                / _MICROS_PER_DAY
            ).alias("n_days"),
        )
    )
    change_rates = DatedRuns.of(with_site(change_rates, tables.listings))
    page_counts = (
        filter_to_runs(tables.snapshot_rows, change_rates)
        .groupBy(*RUN_KEY)
        .agg(F.count_distinct("page_idx").alias("n_pages"))
    )
    latest_run_micros = tables.crawl_runs.agg(F.max(epoch_micros("stamp"))).first()[0]
    estimates = (
        change_rates.runs.join(page_counts, list(RUN_KEY))
        .withColumn("changes_per_day", F.col("n_differences") / F.col("n_days"))
        .withColumn(
            "expected_changes",
            F.col("changes_per_day")
            * ((latest_run_micros - epoch_micros("stamp")) / _MICROS_PER_DAY),
        )
    )

    changes_per_page = F.col("expected_changes") / F.col("n_pages")
    ranked = with_preceding_aggregates(
        estimates,
        ["site"],
        [changes_per_page.desc(), "prefix"],
        F.floor(-16 * F.log1p(changes_per_page)),
        {"n_ahead": F.lit(1)},
    )
    metric_columns = ["n_pages", "n_differences", "changes_per_day", "expected_changes"]
    return ranked.selectExpr(
        "prefix",
        "site",
        "stamp AS last_stamp",
        *metric_columns,
        "int(n_ahead + 1) AS priority",
    )
