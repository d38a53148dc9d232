"""Snapshot history bucketed and sorted by product, so that a diff only shuffles the new snapshots.

Most diffs join on ``product_id``, by which the stored rows are already bucketed. The remaining cases fall back to
:func:`~catalogwatch.operators.diff.compare_snapshots`: rows without an id, snapshots that use a fallback join key
or have heavily skewed ids, and snapshots whose predecessor is not stored.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogwatch.functions.times import format_month
from catalogwatch.operators import diff, joins, snapshots
from catalogwatch.operators.joins import lookup
from catalogwatch.operators.pruning import DatedRuns
from catalogwatch.operators.sieve import bloom_prefilter
from catalogwatch.sources.published import Table
from catalogwatch.sources.schemas import ROW_KEY, PRODUCT_COLUMNS, RUN_KEY
from catalogwatch.sources.store import Store
from catalogwatch.sources.workspace import (
    materialize,
    materialize_with_metrics,
    temporary_tables,
)

SNAPSHOT_SIZES = Table("snapshot_sizes", key=RUN_KEY, bucket_by=("prefix",))
BUCKETED_HISTORY = Table(
    "bucketed_history",
    key=RUN_KEY,
    listed_in=SNAPSHOT_SIZES.name,
    partition_by=("snapshot_month",),
    bucket_by=("prefix", "bucket_key"),
)
DIFFERENCES = Table("differences", key=RUN_KEY)

_PASSTHROUGH_COLUMNS = ("page_idx", "pos", *PRODUCT_COLUMNS)


@temporary_tables()
def add_snapshots(
    rows: DataFrame,
    store: Store,
    rule: diff.DiffRule | None = None,
    null_keys: str = "match",
) -> None:
    """Upsert complete snapshots into ``bucketed_history``, replacing any stored for the same runs.

    If ``rule`` is given, diff each snapshot against its predecessor and write the result to ``differences``.
    A late-arriving snapshot also causes the diff of its stored successor to be recomputed.
    """
    store.finish_promotion()
    batch = _prepare_batch(rows)
    sizes = materialize(_compute_snapshot_sizes(batch), "sizes")
    # Bucket rows without an id by page; otherwise a large snapshot without ids would skew into a single bucket.
    layout_columns = {
        "bucket_key": F.expr("nvl(product_id, string(page_idx))"),
        "snapshot_month": format_month("stamp"),
    }
    tables = {
        BUCKETED_HISTORY: batch.withColumns(layout_columns),
        SNAPSHOT_SIZES: sizes,
    }
    if rule is None:
        store.publish(tables, "snapshots")
        return
    pairs, differences = _diff_batch(batch, sizes, store, rule, null_keys)
    store.publish(
        {DIFFERENCES: differences} | tables, "snapshots", replacing={DIFFERENCES: pairs}
    )


def diff_against_stored(
    rows: DataFrame, store: Store, rule: diff.DiffRule, null_keys: str = "match"
) -> DataFrame:
    """Return the differences that :func:`add_snapshots` would publish, without modifying the store."""
    batch = _prepare_batch(rows)
    return _diff_batch(
        batch,
        materialize(_compute_snapshot_sizes(batch), "sizes"),
        store,
        rule,
        null_keys,
    )[1]


def filter_unstored_snapshots(rows: DataFrame, store: Store) -> DataFrame:
    """Return the rows of snapshots that are missing from the store or stored with a different row count."""
    if not store.has(SNAPSHOT_SIZES.name):
        return rows
    sizes = rows.groupBy(*RUN_KEY).agg(
        F.count_distinct("page_idx", "pos").alias("n_rows")
    )
    return snapshots.filter_to_runs(
        rows,
        DatedRuns.of(
            sizes.join(store.read(SNAPSHOT_SIZES.name), sizes.columns, "left_anti")
        ),
    )


def _prepare_batch(rows: DataFrame) -> DataFrame:
    return materialize(
        snapshots.deduplicate_rows(rows.select(*ROW_KEY, *PRODUCT_COLUMNS)), "load"
    )


def _compute_snapshot_sizes(batch: DataFrame) -> DataFrame:
    return (
        batch.groupBy("product_id", *RUN_KEY)
        .agg(F.expr("count(*) AS n_rows"), F.expr("count(product_id) AS n_ids"))
        .groupBy(*RUN_KEY)
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(n_ids) AS n_ids"),
            F.expr("max(n_ids) AS most_repeats"),
        )
    )


def _diff_batch(
    batch: DataFrame,
    sizes: DataFrame,
    store: Store,
    rule: diff.DiffRule,
    null_keys: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the snapshot pairs that involve the batch, and their differences."""
    timeline = sizes.withColumn("is_loaded", F.lit(True))
    if store.has(SNAPSHOT_SIZES.name):
        stored_sizes = store.near(SNAPSHOT_SIZES.name, sizes.select("prefix")).join(
            sizes, "prefix", "left_semi"
        )
        timeline = timeline.unionByName(
            stored_sizes.join(sizes, list(RUN_KEY), "left_anti").withColumn(
                "is_loaded", F.lit(False)
            )
        )
    pairs = (
        diff.pair_with_previous(timeline, rule)
        .filter("is_loaded OR previous.is_loaded")
        .selectExpr(
            "* EXCEPT (previous)",
            "n_ids < n_rows OR previous.n_ids < prev_rows AS lacks_ids",
            f"previous.is_loaded <=> false AND key_col = 'product_id'"
            f" AND greatest(most_repeats, previous.most_repeats) <= {joins.ROWS_PER_BUCKET} AS in_buckets",
        )
    )
    pairs, counts = materialize_with_metrics(
        pairs,
        "pairs",
        in_buckets="count_if(in_buckets)",
        lacking_ids="count_if(in_buckets AND lacks_ids)",
        others="count_if(NOT in_buckets)",
    )

    def diff_unbucketed(selected_pairs: DataFrame, condition: str) -> DataFrame:
        rows = batch
        if store.has(BUCKETED_HISTORY.name):
            runs = selected_pairs.select(
                "prefix",
                F.explode(F.array_compact(F.array("stamp", "prev_stamp"))).alias(
                    "stamp"
                ),
            )
            stored = snapshots.filter_to_runs(
                store.read(BUCKETED_HISTORY.name),
                DatedRuns.of(runs.subtract(sizes.select(*RUN_KEY))),
            )
            rows = rows.unionByName(stored.select(*ROW_KEY, *PRODUCT_COLUMNS))
        return diff.compare_snapshots(
            rows.filter(condition),
            selected_pairs,
            rule,
            PRODUCT_COLUMNS,
            null_keys,
            has_copies=False,
        )

    diffs = (
        [_diff_bucketed(batch, pairs.filter("in_buckets"), store, rule)]
        if counts["in_buckets"]
        else []
    )
    if counts["lacking_ids"]:
        diffs.append(
            diff_unbucketed(
                pairs.filter("in_buckets AND lacks_ids"), "product_id IS NULL"
            )
        )
    if counts["others"] or not diffs:
        diffs.append(diff_unbucketed(pairs.filter("NOT in_buckets"), "true"))
    return pairs, reduce(DataFrame.unionByName, diffs)


def _diff_bucketed(
    batch: DataFrame, pairs: DataFrame, store: Store, rule: diff.DiffRule
) -> DataFrame:
    """Diff the rows that have an id using a bucketed join, which shuffles only the incoming side.

    The scan is pruned to the dates of the previous snapshots. If there are too many snapshots to broadcast, a Bloom
    filter is used instead; its few false positives stay unmatched in the join and are dropped afterwards.
    """
    pairs = pairs.select(*RUN_KEY, "prev_stamp")
    previous = DatedRuns.of(pairs.selectExpr("prefix", "prev_stamp AS stamp"))
    stored = previous.confine(
        store.table(BUCKETED_HISTORY.name).through_catalog()
    ).filter("product_id IS NOT NULL")
    if previous.size <= snapshots.MAX_BROADCAST_RUNS:
        stored = stored.join(F.broadcast(previous.runs), list(RUN_KEY), "left_semi")
    else:
        stored = bloom_prefilter(stored, previous.runs, previous.size)
    incoming = lookup(
        batch.filter("product_id IS NOT NULL"), pairs, RUN_KEY
    ).withColumn("bucket_key", F.col("product_id"))
    old, new = (
        side.selectExpr(
            *(
                f"{name} AS {name}_{suffix}"
                for name in (
                    "prefix",
                    "bucket_key",
                    "prev_stamp",
                    *_PASSTHROUGH_COLUMNS,
                )
            )
        )
        for suffix, side in (
            ("old", stored.withColumnRenamed("stamp", "prev_stamp")),
            ("new", incoming),
        )
    )
    # Compare the stamps with >= and <=: an equality would add a third join key that the stored rows are not bucketed by.
    join_condition = """prefix_old = prefix_new AND bucket_key_old = bucket_key_new
        AND prev_stamp_old >= prev_stamp_new AND prev_stamp_old <= prev_stamp_new"""
    joined = old.join(new.hint("merge"), F.expr(join_condition), "full").selectExpr(
        "*",
        "nvl(prefix_old, prefix_new) AS prefix",
        "nvl(product_id_old, product_id_new) AS diff_key",
    )
    changes = diff.classify_changes(joined, rule, ["prefix"], _PASSTHROUGH_COLUMNS)
    return lookup(changes, pairs, ["prefix", "prev_stamp"]).select(
        *RUN_KEY, *changes.columns[1:]
    )
