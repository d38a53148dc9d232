"""Price feeds and alerts built from the snapshot row stream, where snapshots may arrive out of order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from catalogwatch.functions.prices import moved
from catalogwatch.operators.snapshots import (
    NEWEST_FIRST_SORT_KEY,
    ROW_POSITION_EXPR,
    with_site,
)
from catalogwatch.operators.watchlists import find_exact_matches
from catalogwatch.sources.published import Table
from catalogwatch.sources.store import Store
from catalogwatch.sources.workspace import materialize
from catalogwatch.streaming.arrivals import refresh_file_listing
from catalogwatch.streaming.sinks import for_each_batch_once, merge_batches

_PRODUCT_KEY = ("prefix", "product_id")
_DEAL_KEY = ("watchlist_id", "product_id", "price_cents")
_SITE_PRODUCT_KEY = ("site", "product_id")
_LATEST_PRICE_COLUMNS = (
    "stamp",
    "prefix",
    "page_idx",
    "pos",
    "sale_price",
    "discount_pct",
)


def _deduplicate_deals(hits: DataFrame) -> DataFrame:
    return hits.groupBy(*_DEAL_KEY).agg(
        F.min("first_stamp").alias("first_stamp"),
        F.max("best_discount").alias("best_discount"),
    )


def _merge_latest_and_lowest_prices(prices: DataFrame) -> DataFrame:
    merged_df = prices.groupBy(*_SITE_PRODUCT_KEY).agg(
        F.min_by(F.struct(*_LATEST_PRICE_COLUMNS), F.expr(NEWEST_FIRST_SORT_KEY)).alias(
            "newest"
        ),
        F.min(F.struct("lowest_price", "lowest_at")).alias("lowest"),
    )
    return merged_df.select(*_SITE_PRODUCT_KEY, "newest.*", "lowest.*")


SIGHTINGS = Table("sightings", bucket_by=_PRODUCT_KEY)
LAST_PRICES = Table("last_prices", key=_PRODUCT_KEY, bucket_by=_PRODUCT_KEY)
PRICE_CHANGES = Table("price_changes", key=(*_PRODUCT_KEY, "stamp"))
ALERTS = Table("alerts", key=_DEAL_KEY, merge=_deduplicate_deals, bucket_by=_DEAL_KEY)
LATEST_PRICES = Table(
    "latest_prices",
    key=_SITE_PRODUCT_KEY,
    merge=_merge_latest_and_lowest_prices,
    bucket_by=_SITE_PRODUCT_KEY,
)


def price_changes(rows: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain ``price_changes``: sale prices that differ from the product's last known price by more than a cent.

    In-order rows only need the product's ``last_prices`` entry. For a late snapshot, the product's history is read
    from ``sightings``, and its changes from that snapshot onward are inserted, updated or deleted.
    The streaming query itself is stateless.
    """

    def load_batch(batch_df: DataFrame, label: str) -> None:
        grouped = batch_df.withColumn("place", F.expr(ROW_POSITION_EXPR)).groupBy(
            *PRICE_CHANGES.key
        )
        incoming_df = grouped.agg(
            F.min("place").alias("place"),
            F.min_by("sale_price", "place").alias("sale_price"),
        )
        incoming_df = materialize(incoming_df, "sightings", store.spark)
        sightings_df = incoming_df.withColumn("is_new", F.lit(True))
        keys_to_replace = {}
        if store.has(LAST_PRICES.name):
            known_products_df = keys_to_replace[LAST_PRICES] = _lookup_known_products(
                incoming_df, store
            )
            sightings_df = sightings_df.unionByName(
                _load_prior_sightings(known_products_df, store).withColumn(
                    "is_new", F.lit(False)
                )
            )
        updates_df = materialize(
            _build_price_timelines(sightings_df).filter(
                "is_change OR is_redone OR is_last"
            ),
            "updates",
        )
        if store.has(PRICE_CHANGES.name):
            keys_to_replace[PRICE_CHANGES] = materialize(
                updates_df.filter("is_redone").select(*PRICE_CHANGES.key), "redone"
            )
        changes_df = updates_df.filter("is_change").selectExpr(
            *PRICE_CHANGES.key,
            "before.stamp AS prev_stamp",
            "before.sale_price AS sale_price_old",
            "sale_price AS sale_price_new",
            "if(sale_price < before.sale_price, 'down', 'up') AS direction",
        )
        last_prices_df = updates_df.filter("is_last").selectExpr(
            *_PRODUCT_KEY, "stamp AS last_seen", "so_far.*"
        )
        store.publish(
            {
                PRICE_CHANGES: changes_df,
                SIGHTINGS: incoming_df,
                LAST_PRICES: last_prices_df,
            },
            label,
            keys_to_replace,
        )

    products_df = rows.filter("product_id IS NOT NULL").select(
        *PRICE_CHANGES.key, "page_idx", "pos", "sale_price"
    )
    return for_each_batch_once(products_df, store, load_batch)


def _lookup_known_products(incoming_df: DataFrame, store: Store) -> DataFrame:
    """Return each incoming product's ``last_prices`` entry, with its earliest incoming stamp as ``since``."""
    products_df = materialize(
        incoming_df.groupBy(*_PRODUCT_KEY).agg(F.min("stamp").alias("since")),
        "products",
    )
    known_products_df = store.near(
        LAST_PRICES.name, products_df.select(*_PRODUCT_KEY)
    ).join(products_df, list(_PRODUCT_KEY))
    return materialize(known_products_df, "known-products")


def _load_prior_sightings(known_products_df: DataFrame, store: Store) -> DataFrame:
    """Return each known product's last priced sighting, or its full history if it has late or redelivered rows."""
    # Materialize for accurate size statistics: Spark estimates a filtered table at its full size, and would
    # shuffle all sightings to join these few keys.
    late_products_df = materialize(
        known_products_df.filter("last_seen >= since").select(*_PRODUCT_KEY),
        "late-products",
    )
    last_priced_df = known_products_df.filter(
        "last_seen < since AND stamp IS NOT NULL"
    ).select(*PRICE_CHANGES.key, "sale_price")
    history_df = store.near(SIGHTINGS.name, late_products_df).join(
        late_products_df, list(_PRODUCT_KEY), "left_semi"
    )
    return history_df.unionByName(last_priced_df, allowMissingColumns=True)


def _build_price_timelines(sightings_df: DataFrame) -> DataFrame:
    """Deduplicate to the first sighting per product and snapshot, and flag price changes.

    ``before`` and ``so_far`` hold the last priced sighting, excluding and including the current row respectively.
    From the product's earliest incoming stamp onward, ``is_change`` marks a price change, and ``is_redone`` marks
    a previously stored sighting, whose change record (if any) is now stale.
    """
    first_sightings_df = (
        sightings_df.repartition(*_PRODUCT_KEY)
        .groupBy(*PRICE_CHANGES.key)
        .agg(
            F.expr("min_by(sale_price, nvl(place, 0)) AS sale_price"),
            F.expr("bool_or(is_new) AS has_arrived"),
            F.expr("NOT bool_and(is_new) AS was_stored"),
        )
    )
    product_window = Window.partitionBy(*_PRODUCT_KEY).orderBy("stamp")
    last_priced = F.last(
        F.expr("if(sale_price IS NULL, NULL, struct(stamp, sale_price))"),
        ignorenulls=True,
    )
    timelines_df = first_sightings_df.withColumns(
        {
            "since": F.min(F.expr("if(has_arrived, stamp, NULL)")).over(product_window),
            "before": last_priced.over(
                product_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "so_far": last_priced.over(product_window),
            "is_last": F.lead("stamp").over(product_window).isNull(),
        }
    )
    is_affected = F.expr("stamp >= since")
    is_change = (
        is_affected & moved(F.col("before.sale_price"), F.col("sale_price"))
    ).alias("is_change")
    is_recomputed = (is_affected & F.col("was_stored")).alias("is_redone")
    return timelines_df.select(
        *PRICE_CHANGES.key,
        "sale_price",
        "before",
        "so_far",
        is_change,
        is_recomputed,
        "is_last",
    )


def watchlist_alerts(
    rows: DataFrame, watchlists: DataFrame, store: Store
) -> DataStreamWriter:
    """Maintain ``alerts``: one row per watchlist, product and price, deduplicated across snapshots.

    Each micro-batch is matched against the current watchlists.
    """

    def build_alert_rows(batch_df: DataFrame) -> DataFrame:
        matched_df = find_exact_matches(
            batch_df, refresh_file_listing(watchlists)
        ).selectExpr("*", "floor(sale_price * 100 + 0.5D) AS price_cents")
        return matched_df.selectExpr(
            *ALERTS.key, "stamp AS first_stamp", "discount_pct AS best_discount"
        )

    priced_df = rows.filter(
        "product_id IS NOT NULL AND sale_price IS NOT NULL AND discount_pct IS NOT NULL"
    )
    priced_df = priced_df.select(
        "prefix", "stamp", "product_id", "brand", "sale_price", "discount_pct"
    )
    return merge_batches(priced_df, store, ALERTS, build_alert_rows)


def latest_prices(
    rows: DataFrame, listings: DataFrame, store: Store
) -> DataStreamWriter:
    """Maintain ``latest_prices``: the latest price, its listing position and the all-time low per site and product.

    Each micro-batch is joined with the current listings.
    """

    def build_price_rows(batch_df: DataFrame) -> DataFrame:
        lowest_price_exprs = "sale_price AS lowest_price", "stamp AS lowest_at"
        return with_site(batch_df, refresh_file_listing(listings)).selectExpr(
            *LATEST_PRICES.key, *_LATEST_PRICE_COLUMNS, *lowest_price_exprs
        )

    priced_df = rows.filter("product_id IS NOT NULL AND sale_price > 0").select(
        "product_id", *_LATEST_PRICE_COLUMNS
    )
    return merge_batches(priced_df, store, LATEST_PRICES, build_price_rows)
