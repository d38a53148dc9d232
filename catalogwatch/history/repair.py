"""Repair missing and inconsistent values in a history using its own data.

A crawl may miss a product's id, name or brand, which makes it look new or hides it from watchlists, and some crawlers
stored discounts that do not match the prices. Other observations from the same site usually have the correct values.
Only the incomplete rows, and narrow aggregates of the others, take part in the joins.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogwatch.functions.prices import discount
from catalogwatch.functions.text import non_empty
from catalogwatch.history.validation import CHECKS
from catalogwatch.operators.joins import lookup
from catalogwatch.operators.sieve import bloom_prefilter, anti_join_keys
from catalogwatch.operators.snapshots import deduplicate_rows
from catalogwatch.sources.published import Table
from catalogwatch.sources.schemas import ROW_KEY
from catalogwatch.sources.store import Store
from catalogwatch.sources.tables import CrawlTables
from catalogwatch.sources.workspace import (
    materialize,
    materialize_with_metrics,
    temporary_tables,
)

REPAIRED_HISTORY = Table("repaired_history", whole=True)
CORRECTIONS = Table("corrections", whole=True)

_DESCRIPTION_COLUMNS = ("name", "brand")
_TEXT_COLUMNS = ("product_id", *_DESCRIPTION_COLUMNS)
REPAIRABLE_COLUMNS = (*_TEXT_COLUMNS, "discount_pct")
_LINK = ["link", "scope"]
_PRODUCT = ["product_id", "scope"]
# True if a row has a null or empty text column or an incorrect discount; never evaluates to null.
_NEEDS_REPAIR = " OR ".join(
    [
        *(f"nvl({name}, '') = ''" for name in _TEXT_COLUMNS),
        f"({CHECKS['discount_mismatch']}) IS TRUE",
    ]
)


@temporary_tables()
def repair_history(tables: CrawlTables, store: Store) -> DataFrame:
    """Publish and return a copy of the history with missing ids, names and brands filled in and discounts corrected.

    ``repaired_history`` contains every distinct row with all columns, and lists the changed columns in ``repairs``.
    ``corrections`` records each change with its row key, ``column_name``, ``old_value`` and ``new_value``. A rerun
    overwrites both tables, and repairing an already repaired history produces no corrections.
    """
    rows = tables.snapshot_rows.drop("repairs")
    invalid = materialize(rows.filter(_NEEDS_REPAIR), "faulty")
    valid = deduplicate_rows(rows.filter(f"NOT ({_NEEDS_REPAIR})")).withColumn(
        "repairs", F.lit("")
    )
    corrected = materialize(
        with_corrections(invalid, tables.listings, history=rows), "mended"
    )
    repairs = F.concat_ws(
        ",", *(F.when(F.isnotnull(f"{name}_new"), name) for name in REPAIRABLE_COLUMNS)
    )
    repaired = corrected.withColumns(
        {name: F.coalesce(f"{name}_new", name) for name in REPAIRABLE_COLUMNS}
    )
    stack_args = ", ".join(
        f"'{name}', string({name}), string({name}_new)" for name in REPAIRABLE_COLUMNS
    )
    corrections = corrected.selectExpr(
        *ROW_KEY,
        f"stack({len(REPAIRABLE_COLUMNS)}, {stack_args}) AS (column_name, old_value, new_value)",
    ).filter("new_value IS NOT NULL")
    repaired = repaired.select(*rows.columns, repairs.alias("repairs")).unionByName(
        valid
    )
    store.publish({REPAIRED_HISTORY: repaired, CORRECTIONS: corrections}, "repair")
    return store.read(REPAIRED_HISTORY.name)


def with_corrections(
    rows: DataFrame, listings: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Deduplicate rows and add a ``_new`` column for each of :data:`REPAIRABLE_COLUMNS`, null if there is no correction.

    An id is filled in if the site has exactly one id for that URL, ignoring the query string and fragment. Names and
    brands are forward-filled per product, falling back to the earliest known value. Empty strings count as missing.
    A prefix that is not in ``listings`` is treated as its own site.
    If ``rows`` is a subset of ``history``, values are looked up in the full history.
    """
    observations = _build_observations(rows if history is None else history, listings)
    incomplete = (
        _build_observations(rows, listings)
        .filter(" OR ".join(f"{name} IS NULL" for name in _TEXT_COLUMNS))
        .distinct()
    )
    incomplete = _with_restored_ids(materialize(incomplete, "lacking"), observations)
    incomplete, metrics = materialize_with_metrics(
        incomplete, "identified", size="count(*)"
    )
    enriched = lookup(
        incomplete,
        _build_description_history(incomplete, observations),
        [*_PRODUCT, "stamp"],
        "left",
    )
    restored = enriched.selectExpr(
        *ROW_KEY,
        "product_id_new",
        *(
            f"if({name} IS NULL, {name}_new, NULL) AS {name}_new"
            for name in _DESCRIPTION_COLUMNS
        ),
    )
    recomputed_discount = F.when(
        F.expr(CHECKS["discount_mismatch"]), discount("list_price", "sale_price")
    )
    row_keys = incomplete.select(*ROW_KEY)
    corrected = (
        bloom_prefilter(rows, row_keys, metrics["size"])
        .repartition(*ROW_KEY)
        .distinct()
        .join(restored, list(ROW_KEY))
    )
    complete = deduplicate_rows(anti_join_keys(rows, row_keys, metrics["size"]))
    return corrected.unionByName(complete, allowMissingColumns=True).withColumn(
        "discount_pct_new", recomputed_discount
    )


def _build_observations(rows: DataFrame, listings: DataFrame) -> DataFrame:
    return lookup(rows, listings.select("prefix", "site"), "prefix", "left").select(
        *ROW_KEY,
        F.expr("nvl('site ' || site, 'listing ' || prefix) AS scope"),
        non_empty(F.substring_index(F.substring_index("enlace", "?", 1), "#", 1)).alias(
            "link"
        ),
        *(non_empty(name).alias(name) for name in _TEXT_COLUMNS),
    )


def _filter_by_keys(observations: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join observations to ``keys``. A Bloom filter drops most non-matching rows before the shuffle."""
    keys, metrics = materialize_with_metrics(keys.distinct(), "wanted", size="count(*)")
    return lookup(
        bloom_prefilter(observations, keys, metrics["size"]),
        keys,
        keys.columns,
        "left_semi",
    )


def _with_restored_ids(incomplete: DataFrame, observations: DataFrame) -> DataFrame:
    link_matches = _filter_by_keys(
        observations, incomplete.filter("product_id IS NULL").select(*_LINK)
    )
    unique_id = F.expr(
        "if(min(product_id) = max(product_id), min(product_id), NULL) AS only_id"
    )
    return (
        lookup(incomplete, link_matches.groupBy(*_LINK).agg(unique_id), _LINK, "left")
        .withColumn("product_id_new", F.expr("if(product_id IS NULL, only_id, NULL)"))
        .withColumn("product_id", F.coalesce("product_id", "only_id"))
        .drop("only_id")
    )


def _build_description_history(
    incomplete: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return the name and brand as of each observed stamp, for products that are missing either in any row."""
    product_keys = incomplete.filter(
        " OR ".join(f"{name} IS NULL" for name in _DESCRIPTION_COLUMNS)
    ).select(*_PRODUCT)
    matched = _filter_by_keys(
        observations.unionByName(incomplete.drop("product_id_new")), product_keys
    )
    by_stamp = matched.groupBy(*_PRODUCT, "stamp").agg(
        *(F.min(name).alias(name) for name in _DESCRIPTION_COLUMNS)
    )
    running_window = Window.partitionBy(*_PRODUCT).orderBy("stamp")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    filled_columns = (
        F.coalesce(
            F.last(name, True).over(running_window),
            F.first(name, True).over(full_window),
        ).alias(f"{name}_new")
        for name in _DESCRIPTION_COLUMNS
    )
    return by_stamp.select(*_PRODUCT, "stamp", *filled_columns)
