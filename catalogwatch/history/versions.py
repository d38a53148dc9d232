"""Price history with validity intervals (SCD Type 2).

A *version* is a maximal sequence of a listing's consecutive snapshots in which a product has the same
list and sale price. It is valid from the first of these snapshots until the one that follows the
last. The underlying observations are retained so that a late-arriving snapshot can split or extend versions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogwatch.operators.joins import lookup
from catalogwatch.operators.pruning import filter_from_min_timestamp
from catalogwatch.operators.snapshots import ROW_POSITION_EXPR, build_snapshot_sequence
from catalogwatch.sources.published import Table
from catalogwatch.sources.schemas import RUN_KEY
from catalogwatch.sources.store import Store
from catalogwatch.sources.workspace import materialize, temporary_tables

OBSERVATIONS = Table("observations")
SNAPSHOTS = Table("snapshots")
# Versions are keyed by the run of their last snapshot, so that a load replaces only the versions it affects.
VERSIONS = Table("versions", key=RUN_KEY, listed_in=SNAPSHOTS.name)

_PRODUCT_KEY = ("prefix", "product_id")
_PRICE_COLUMNS = ("list_price", "sale_price")


@temporary_tables()
def merge_into_versions(load: DataFrame, store: Store, label: str) -> None:
    """Merge a load into the price history, closing, extending, splitting and opening versions of its listings.

    History before a listing's earliest snapshot in the load cannot change. Versions already closed by then
    are left untouched; the others are truncated at that point and rebuilt from the observations that follow.
    """
    store.finish_promotion()
    # Keep one null-id row per snapshot, because a snapshot without any ids still closes versions.
    first_prices = [
        F.expr(f"min_by({price}, {ROW_POSITION_EXPR}) AS {price}")
        for price in _PRICE_COLUMNS
    ]
    incoming = load.groupBy("product_id", *RUN_KEY).agg(
        F.expr(f"min({ROW_POSITION_EXPR}) AS place"), *first_prices
    )
    observations = incoming = materialize(incoming, "observations")
    known_runs = incoming.select(*RUN_KEY)
    has_versions = store.has(VERSIONS.name)
    if has_versions:
        observations = observations.unionByName(
            filter_from_min_timestamp(store.read(OBSERVATIONS.name), incoming, "stamp")
        )
        known_runs = known_runs.unionByName(
            store.near(SNAPSHOTS.name, incoming.select("prefix"))
        )

    cutoffs = incoming.groupBy("prefix").agg(F.min("stamp").alias("since"))
    timeline = materialize(
        build_snapshot_sequence(known_runs).join(cutoffs, "prefix"), "timeline"
    )
    intervals = lookup(
        observations.filter("product_id IS NOT NULL"),
        timeline.filter("stamp >= since"),
        RUN_KEY,
    ).selectExpr(
        *_PRODUCT_KEY,
        "stamp AS valid_from",
        "next_stamp AS valid_to",
        *_PRICE_COLUMNS,
        "1L AS n_snapshots",
        "stamp",
        "place",
    )
    affected_runs = timeline.filter("stamp >= since OR next_stamp = since").select(
        *RUN_KEY
    )
    if has_versions:
        stored_versions = filter_from_min_timestamp(
            store.read(VERSIONS.name), affected_runs, "stamp"
        )
        intervals = intervals.unionByName(
            _truncate_versions(stored_versions, timeline), allowMissingColumns=True
        )
    store.publish(
        {
            VERSIONS: _merge_adjacent_intervals(intervals),
            OBSERVATIONS: incoming,
            SNAPSHOTS: affected_runs,
        },
        label,
    )


def read_versions(store: Store) -> DataFrame:
    """Read all price versions; ``valid_to`` is null for those that are still open."""
    return store.read(VERSIONS.name).drop("stamp")


def _truncate_versions(versions: DataFrame, timeline: DataFrame) -> DataFrame:
    """Return the stored versions that start before and last until their listing's ``since``, truncated at that point."""
    latest_first_window = Window.partitionBy("prefix").orderBy(F.desc("stamp"))
    prior_snapshots = timeline.filter("stamp < since").select(
        "prefix",
        "since",
        F.col("stamp").alias("valid_from"),
        F.first("stamp").over(latest_first_window).alias("last_settled"),
        F.row_number().over(latest_first_window).alias("n_settled"),
    )
    return (
        lookup(versions, prior_snapshots, ["prefix", "valid_from"])
        .filter("stamp >= last_settled")
        .selectExpr(
            *_PRODUCT_KEY,
            "valid_from",
            "since AS valid_to",
            *_PRICE_COLUMNS,
            "n_settled AS n_snapshots",
            "last_settled AS stamp",
        )
    )


def _merge_adjacent_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each product's adjacent intervals that have the same prices (gaps and islands).

    A snapshot split across several loads may contain a product in each; the row with the lowest position is kept.
    """
    product_window = Window.partitionBy("product_id", "prefix").orderBy(
        "valid_from", "place"
    )
    extends_previous = (
        F.lag("valid_to").over(product_window).eqNullSafe(F.col("valid_from"))
    )
    for price in _PRICE_COLUMNS:
        extends_previous &= F.lag(price).over(product_window).eqNullSafe(F.col(price))
    return (
        intervals.withColumn(
            "is_repeat",
            F.lag("valid_from").over(product_window).eqNullSafe(F.col("valid_from")),
        )
        .filter("NOT is_repeat")
        .withColumn("opens", ~extends_previous)
        .withColumn("version", F.count_if("opens").over(product_window))
        .groupBy(*_PRODUCT_KEY, "version")
        .agg(
            F.min("valid_from").alias("valid_from"),
            *(
                F.max_by(column, "valid_from").alias(column)
                for column in ("valid_to", *_PRICE_COLUMNS)
            ),
            F.sum("n_snapshots").alias("n_snapshots"),
            F.max("stamp").alias("stamp"),
        )
        .drop("version")
    )
