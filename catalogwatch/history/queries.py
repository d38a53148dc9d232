"""History maintenance jobs over a directory of crawl tables. Each publishes to a new store in the shared directory."""

from pyspark.sql import DataFrame, SparkSession

from catalogwatch.history import backfill, bucketed, repair
from catalogwatch.operators.diff import OFFSET_RULE, old_and_new_columns
from catalogwatch.operators.pruning import DatedRuns
from catalogwatch.operators.sieve import anti_join_keys
from catalogwatch.operators.snapshots import get_latest_stamps, get_latest_snapshot_rows
from catalogwatch.sources.schemas import ROW_KEY, PRICES, RUN_KEY
from catalogwatch.sources.store import create_scratch_store
from catalogwatch.sources.tables import CrawlTables

_DESCRIPTION_COLUMNS = ("product_id", "name", "brand")


def diff_newest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each listing's latest snapshot against its predecessor, using a bucketed history."""
    rows = CrawlTables(spark, data_dir).snapshot_rows
    store = create_scratch_store(spark, "bucketed-history")
    latest = DatedRuns.of(get_latest_stamps(rows))
    bucketed.add_snapshots(anti_join_keys(rows, latest.runs, latest.size), store)
    differences = bucketed.diff_against_stored(
        get_latest_snapshot_rows(rows), store, OFFSET_RULE
    )
    return differences.select(
        *RUN_KEY,
        "prev_stamp",
        "change_type",
        "diff_key",
        *old_and_new_columns("name", "brand", *PRICES)
    )


def repair_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history with missing ids, names and brands filled in and incorrect discounts recomputed."""
    repaired = repair.repair_history(
        CrawlTables(spark, data_dir), create_scratch_store(spark, "repair")
    )
    return repaired.select(
        *ROW_KEY, *_DESCRIPTION_COLUMNS, *PRICES, "enlace", "repairs"
    )


def backfill_run_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the product and difference counts for every stored run."""
    return backfill.backfill_summaries(
        CrawlTables(spark, data_dir), create_scratch_store(spark, "run-summaries")
    )
