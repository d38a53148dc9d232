"""Select a job's unpublished pending runs and diff them against their previous snapshots."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogwatch.functions.times import format_capture_time
from catalogwatch.jobs.reports import HISTORY, RUNS, Report
from catalogwatch.jobs.selection import listings_of
from catalogwatch.operators import diff
from catalogwatch.operators.joins import lookup
from catalogwatch.operators.pruning import DatedRuns
from catalogwatch.operators.sieve import bloom_prefilter
from catalogwatch.operators.snapshots import (
    MAX_BROADCAST_RUNS,
    select_distinct_rows,
    filter_to_runs,
)
from catalogwatch.plans.pages import PagingOverrides
from catalogwatch.sources import schemas
from catalogwatch.sources.schemas import ROW_KEY, PRODUCT_COLUMNS, RUN_KEY
from catalogwatch.sources.store import Store
from catalogwatch.sources.tables import CrawlTables
from catalogwatch.sources.workspace import materialize, materialize_with_metrics

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunOptions(PagingOverrides):
    """Options common to all catalogue jobs, in addition to the paging overrides.

    ``rebuild``: also reprocess published runs and overwrite their output, for example after a crawl was resumed.
    ``skip_empty_previous``: diff against the last non-empty snapshot, so that one blocked crawl does
    not make every product in the next one look new.
    ``null_keys``: how to handle rows with a null join key; see :data:`diff.NULL_KEY_POLICIES`.
    """

    rebuild: bool = False
    skip_empty_previous: bool = False
    null_keys: str = "match"


@dataclass(frozen=True)
class DiffPolicy:
    """Settings for how a job diffs a run against its predecessor.

    ``reports_first``: report every row of a run without a predecessor as NEW, instead of reporting no differences.
    ``reports_empty``: report every product as REMOVED for an empty run, instead of treating the crawl as blocked.
    ``skips_unreadable``: skip an unreadable snapshot, instead of treating it as empty.
    ``adds_previous_discount``: add a ``discount_pct_prev`` column to the snapshots.
    """

    rule: diff.DiffRule
    reports_first: bool = True
    reports_empty: bool = False
    skips_unreadable: bool = False
    adds_previous_discount: bool = False

    def compared(self, runs: DataFrame) -> DataFrame:
        """Filter to the runs that should be diffed under this policy."""
        runs = runs.filter("NOT aborted" if self.reports_empty else "n_rows > 0")
        return runs if self.reports_first else runs.filter("prev_stamp IS NOT NULL")


class Backlog:
    """A runner's pending runs that have not been published to the store yet.

    ``runs`` has one row per run, joined with its listing's settings; the listing's category is renamed to
    ``run_category``. Runs in ``redo`` are treated as unpublished. If ``due`` is given, only the runs that meet
    that condition are reported, and the others serve as their predecessors.
    """

    def __init__(
        self,
        tables: CrawlTables,
        store: Store,
        runner: str,
        options: RunOptions = RunOptions(),
        redo: DataFrame | None = None,
        due: Column | None = None,
    ):
        store.finish_promotion()
        self._tables = tables
        self._store = store
        self._options = options
        listings = options.apply_to(listings_of(tables, runner)).withColumnRenamed(
            "category", "run_category"
        )
        pending = tables.crawl_runs.filter("run_state = 'pending'")
        self._published = None
        if store.has(RUNS.name):
            published = store.read(RUNS.name).join(pending, "prefix", "left_semi")
            redo = pending if options.rebuild else redo
            if redo is not None:
                published = published.join(redo, list(RUN_KEY), "left_anti")
            self._published = materialize(published, "published-runs")
            pending = pending.join(self._published, list(RUN_KEY), "left_anti")
        runs = pending.join(listings, "prefix").withColumn(
            "is_due", F.lit(True) if due is None else due
        )
        self._dated = DatedRuns.of(runs)
        self.runs = self._dated.runs

    def is_settled(self) -> bool:
        """Return whether the job has published before and no due runs remain."""
        return self._published is not None and self.runs.filter("is_due").isEmpty()

    def with_settings(self, rows: DataFrame) -> DataFrame:
        """Join ``rows`` to ``runs`` to add the run settings; rows of other runs are dropped."""
        return lookup(rows, self.runs, RUN_KEY)

    def on_its_days(self, rows: DataFrame) -> DataFrame:
        """Prune a scan to the start dates of the backlog's runs."""
        return self._dated.confine(rows)

    def worth_parsing(self, fetches: DataFrame, capped: bool = True) -> DataFrame:
        """Filter fetches to the backlog's runs and, if ``capped``, to pages below ``max_pages``, without a shuffle.

        The scan is pruned to the dates of these runs. If there are too many runs to broadcast, a Bloom filter is
        used instead, which keeps all their pages regardless of the cap, plus a few false positives.
        """
        fetches = self.on_its_days(fetches)
        if self._dated.size > MAX_BROADCAST_RUNS:
            return bloom_prefilter(
                fetches, self.runs.select(*RUN_KEY), self._dated.size
            )
        runs = self.runs.selectExpr(
            "prefix AS run_prefix", "stamp AS run_stamp", "max_pages"
        )
        join_condition = f"prefix = run_prefix AND stamp = run_stamp AND (NOT {capped} OR page_idx < max_pages)"
        return fetches.join(F.broadcast(runs), F.expr(join_condition), "left_semi")

    def within_cap(self, pages: DataFrame) -> DataFrame:
        """Return the pages of the backlog's runs whose index is below their listing's ``max_pages``."""
        capped = self.with_settings(pages).filter("page_idx < max_pages")
        return materialize(capped.selectExpr(*pages.columns), "pages")

    def compare(
        self, snapshots: DataFrame, policy: DiffPolicy, aborted: DataFrame | None = None
    ) -> Report:
        """Diff each run's new snapshot against its listing's previous one.

        ``snapshots`` holds the rows built for ``runs``, with the columns from :meth:`with_settings` and the
        ``seen_at`` and ``loaded_at`` timestamps. The previous snapshot may come from the same batch, previously
        published output or the crawl tables. ``aborted`` runs have no snapshot and are skipped.
        """
        completed_runs = (
            self.runs
            if aborted is None
            else self.runs.join(aborted, list(RUN_KEY), "left_anti")
        )
        timeline, previous_rows = self._predecessors(completed_runs, policy)
        snapshots = snapshots.withColumn("captured_at", format_capture_time("seen_at"))
        new_rows = schemas.conform_to_schema(
            snapshots, schemas.HISTORY, keep=["is_due"]
        )
        rows = materialize(
            new_rows.unionByName(previous_rows, allowMissingColumns=True), "snapshots"
        )

        runs = self._paired_runs(timeline, rows, policy)
        differences = diff.compare_snapshots(
            rows,
            policy.compared(runs),
            policy.rule,
            PRODUCT_COLUMNS,
            self._options.null_keys,
            has_copies=False,
        )
        if policy.adds_previous_discount:
            rows = materialize(diff.with_previous_discount(rows, runs), "snapshots")
        return Report(
            runs.drop("prev_rows"),
            rows.filter("is_due").drop("is_due"),
            materialize(differences, "differences"),
        )

    def _predecessors(
        self, batch_runs: DataFrame, policy: DiffPolicy
    ) -> tuple[DataFrame, DataFrame]:
        """Return the run timeline and the deduplicated rows of the predecessors outside the current batch.

        A published predecessor is marked unreadable if the row count read back differs from the count written.
        If the policy then falls back to an older snapshot, that one is checked too.
        """

        def select_rows_by_state(history: DataFrame, run_state: str) -> DataFrame:
            matching_runs = timeline._replace(
                runs=timeline.runs.filter(F.col("run_state") == run_state)
            )
            return filter_to_runs(history, matching_runs).selectExpr(
                *ROW_KEY, *PRODUCT_COLUMNS
            )

        unreadable = self._tables.crawl_runs.filter("run_state = 'unreadable'").select(
            *RUN_KEY
        )
        timeline, published_rows = self._timeline(batch_runs, policy, unreadable), None
        while self._published is not None:
            published_rows = materialize(
                select_rows_by_state(
                    self._store.read(HISTORY.name, skip_damaged=True), "published"
                ),
                "previous",
            )
            expected = self._published.join(
                timeline.runs.filter("run_state = 'published'"),
                list(RUN_KEY),
                "left_semi",
            )
            corrupt = expected.filter("n_rows > 0").join(
                diff.snapshot_sizes(published_rows), [*RUN_KEY, "n_rows"], "left_anti"
            )
            if not (n_corrupt := corrupt.count()):
                break
            log.warning("%d published snapshots turn out to be unreadable", n_corrupt)
            unreadable = unreadable.unionByName(corrupt.select(*RUN_KEY))
            timeline = self._timeline(batch_runs, policy, unreadable)
        rows = select_rows_by_state(self._tables.snapshot_rows, "stored")
        return timeline.runs, select_distinct_rows(
            rows if published_rows is None else rows.unionByName(published_rows),
            *PRODUCT_COLUMNS,
        )

    def _timeline(
        self, batch_runs: DataFrame, policy: DiffPolicy, unreadable: DataFrame
    ) -> DatedRuns:
        """Return the batch's runs and their immediate predecessors, each with its ``run_state``.

        The dates used for scan pruning come only from the predecessors outside the batch.
        """
        prior_runs = self._tables.crawl_runs.filter("run_state != 'pending'")
        usable_condition = "NOT aborted"
        if self._options.skip_empty_previous:
            non_empty_runs = self._tables.snapshot_rows.select(*RUN_KEY).distinct()
            prior_runs = prior_runs.join(non_empty_runs, list(RUN_KEY))
            usable_condition = "n_rows > 0"
        prior_runs = prior_runs.select(*RUN_KEY, "run_state")
        if self._published is not None:
            published = self._published.filter(usable_condition).select(*RUN_KEY)
            published = published.join(
                unreadable.withColumn("run_state", F.lit("unreadable")),
                list(RUN_KEY),
                "left",
            )
            prior_runs = prior_runs.join(
                self._published, list(RUN_KEY), "left_anti"
            ).unionByName(published.fillna("published"))
        if policy.skips_unreadable or self._options.skip_empty_previous:
            prior_runs = prior_runs.filter("run_state != 'unreadable'")
        runs = prior_runs.unionByName(batch_runs.select(*RUN_KEY, "run_state"))
        next_state = F.lead("run_state").over(
            Window.partitionBy("prefix").orderBy("stamp")
        )
        required_runs = runs.withColumn("next_state", next_state).filter(
            "'pending' IN (run_state, next_state)"
        )
        return DatedRuns.of(
            required_runs.drop("next_state"), counted="run_state != 'pending'"
        )

    def _paired_runs(
        self, timeline: DataFrame, rows: DataFrame, policy: DiffPolicy
    ) -> DataFrame:
        """Return the due runs, each with its row count, its predecessor and the join key for the diff."""
        sizes = timeline.join(diff.snapshot_sizes(rows), list(RUN_KEY), "left").fillna(
            0, ["n_rows", "n_ids"]
        )
        pairs = diff.pair_with_previous(
            sizes, policy.rule, self._options.skip_empty_previous
        )
        runs = (
            self.runs.filter("is_due")
            .join(pairs, list(RUN_KEY), "left")
            .selectExpr(
                *RUN_KEY,
                "batch_id",
                "run_category",
                "key_col IS NULL AS aborted",
                "prev_stamp",
                "previous.run_state AS prev_state",
                "prev_rows",
                "key_col",
                "nvl(n_rows, 0) AS n_rows",
            )
        )
        runs, metrics = materialize_with_metrics(
            runs,
            "pairs",
            unreadable="count_if(prev_state = 'unreadable')",
            aborted="count_if(aborted)",
        )
        if metrics["unreadable"]:
            log.warning(
                "%d runs follow an unreadable snapshot and count as first runs",
                metrics["unreadable"],
            )
        if metrics["aborted"]:
            log.warning(
                "%d runs were aborted, and only their summaries are written",
                metrics["aborted"],
            )
        return runs
