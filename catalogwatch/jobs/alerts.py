"""Replay the full history to generate watchlist alerts, for example after adding subscribers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogwatch.operators.diff import (
    STRICT_RULE,
    compare_snapshots,
    pair_consecutive_snapshots,
)
from catalogwatch.operators.joins import lookup
from catalogwatch.operators.pruning import filter_by_values_or_range
from catalogwatch.operators.snapshots import select_distinct_rows
from catalogwatch.operators.watchlists import (
    ALERT_COLUMNS,
    get_alert_candidates,
    find_exact_matches,
    rank_alerts,
)
from catalogwatch.sources.published import Table
from catalogwatch.sources.store import Store
from catalogwatch.sources.tables import CrawlTables
from catalogwatch.sources.workspace import materialize, temporary_tables

ALERTS = Table("alerts")

_REPORT_KEY = ["watchlist_id", "stamp", "change_type"]
# The report key plus the new and old row positions uniquely identify a match. A new product's old position is -1.
_POSITION_COLUMNS = ["page_idx", "pos", "page_idx_old", "pos_old"]


@temporary_tables()
def replay_alerts(tables: CrawlTables, store: Store) -> DataFrame:
    """Append alerts for new or changed products of watched brands, and return the full alerts table.

    Each match produces exactly one alert. Alerts for late-arriving rows are numbered after their run's existing alerts.
    """
    store.finish_promotion()
    store.publish(
        {ALERTS: _number_new_alerts(match_history_to_watchlists(tables), store)},
        "alerts",
    )
    return store.read(ALERTS.name)


def match_history_to_watchlists(tables: CrawlTables) -> DataFrame:
    """Return, per watchlist, every new or changed product in the history that meets its brand and discount criteria."""
    rows = filter_by_values_or_range(tables.snapshot_rows, tables.watchlists, "prefix")
    rows = rows.withColumn("product", F.expr("nvl(product_id, '')"))
    # Few products ever reach a watchlist's discount threshold, so filter to those before diffing.
    product_keys = materialize(
        find_exact_matches(rows, tables.watchlists)
        .select("prefix", "product")
        .distinct(),
        "products",
    )
    watched_rows = materialize(
        select_distinct_rows(
            lookup(rows, product_keys, ["prefix", "product"]), *ALERT_COLUMNS
        ),
        "watched",
    )
    pairs = pair_consecutive_snapshots(rows, STRICT_RULE)
    differences = compare_snapshots(
        watched_rows, pairs, STRICT_RULE, ALERT_COLUMNS, has_copies=False
    )
    candidates = get_alert_candidates(differences, *_POSITION_COLUMNS[2:]).fillna(
        -1, _POSITION_COLUMNS[2:]
    )
    return find_exact_matches(candidates, tables.watchlists)


def _number_new_alerts(matches: DataFrame, store: Store) -> DataFrame:
    if not store.has(ALERTS.name):
        return rank_alerts(matches)
    existing_alerts = store.read(ALERTS.name)
    new_alerts = rank_alerts(
        matches.join(existing_alerts, _REPORT_KEY + _POSITION_COLUMNS, "left_anti")
    )
    offsets = existing_alerts.groupBy(*_REPORT_KEY).agg(
        F.max("alert_no").alias("n_raised")
    )
    return lookup(new_alerts, offsets, _REPORT_KEY, "left").selectExpr(
        *matches.columns, "alert_no + nvl(n_raised, 0) AS alert_no"
    )
