"""Cache the static tables a stream reads in every micro-batch, to avoid rescanning their full history."""

import hashlib
import re
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalogwatch.jobs.selection import listings_of
from catalogwatch.operators.pruning import DatedRuns
from catalogwatch.operators.snapshots import filter_to_runs
from catalogwatch.sources.schemas import ROW_KEY, PRODUCT_COLUMNS
from catalogwatch.sources.tables import CrawlTables
from catalogwatch.sources.workspace import materialize, tables_owned_by
from catalogwatch.streaming.arrivals import refresh_file_listing


class StaticTables:
    """Cache of ``listings``, ``crawl_runs`` and ``snapshot_rows`` for a stream that builds a runner's pending runs.

    While the source files are unchanged, micro-batches reuse one extract in the shared directory: the pending runs,
    their immediate predecessors, and the predecessors' rows. A batch that detects an added, removed or replaced file
    invalidates the extract and reads the source tables directly, so constantly changing tables are never copied.
    A stream's last extract is left to the cluster's retention policy.
    """

    def __init__(self, spark: SparkSession, runner: str, **tables: DataFrame):
        self._spark = spark
        self._runner = runner
        self._tables = tables
        self._versions = [_fingerprint_table_files(df) for df in tables.values()]
        self._extract: CrawlTables | None = None
        self._cleanup = ExitStack()

    def current(self) -> CrawlTables:
        """Return the current tables, possibly pruned to the rows relevant to pending runs."""
        refreshed_dfs = {
            name: refresh_file_listing(df) for name, df in self._tables.items()
        }
        tables = CrawlTables(self._spark, **refreshed_dfs)
        fingerprints = [_fingerprint_table_files(df) for df in refreshed_dfs.values()]
        if None in fingerprints or fingerprints != self._versions:
            self._versions, self._extract = fingerprints, None
            self._cleanup.close()
            return tables
        if self._extract is None:
            with tables_owned_by(self._cleanup):
                self._extract = _prune_to_pending_runs(tables, self._runner)
        return self._extract


def _prune_to_pending_runs(tables: CrawlTables, runner: str) -> CrawlTables:
    runs_df = tables.crawl_runs.filter("run_state IS NOT NULL").join(
        listings_of(tables, runner), "prefix", "left_semi"
    )
    next_state = F.lead("run_state").over(Window.partitionBy("prefix").orderBy("stamp"))
    required_runs_df = runs_df.withColumn("next_state", next_state).filter(
        "'pending' IN (run_state, next_state)"
    )
    is_stored = "run_state = 'stored'"
    dated_runs = DatedRuns.of(required_runs_df.drop("next_state"), counted=is_stored)
    rows_df = filter_to_runs(
        tables.snapshot_rows,
        dated_runs._replace(runs=dated_runs.runs.filter(is_stored)),
    )
    rows_df = materialize(
        rows_df.select(*ROW_KEY, *PRODUCT_COLUMNS), "stored-predecessors"
    )
    return tables.replacing(crawl_runs=dated_runs.runs, snapshot_rows=rows_df)


def _fingerprint_table_files(df: DataFrame) -> str | None:
    """Hash the paths, sizes and modification times in Spark's file index for a table.

    Return None if changes could go undetected: for anything other than a plain file scan, and on file systems
    such as ViewFs that omit these fields from their file status strings.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    if (
        plan.nodeName() != "LogicalRelation"
        or plan.relation().getClass().getSimpleName() != "HadoopFsRelation"
    ):
        return None
    file_index = plan.relation().location()
    if file_index.getClass().getSimpleName() != "InMemoryFileIndex":
        return None
    # Fetch all file statuses as one string to avoid several JVM round trips per file.
    files = file_index.allFiles()
    file_statuses = sorted(
        re.findall(r"path=(?!null;).*; modification_time=\d+", files.mkString("\n"))
    )
    return (
        hashlib.sha256("\n".join(file_statuses).encode()).hexdigest()
        if len(file_statuses) == files.size()
        else None
    )
