"""The current catalogue: one row per listing and product, with its latest observed values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogwatch.operators.joins import lookup
from catalogwatch.operators.snapshots import ROW_POSITION_EXPR, get_latest_stamps
from catalogwatch.sources.published import Table
from catalogwatch.sources.schemas import PRICES
from catalogwatch.sources.store import Store

_PRODUCT_KEY = ("prefix", "product_id")
_VALUE_COLUMNS = ("name", "brand", *PRICES)


def _merge_product_records(sightings: DataFrame) -> DataFrame:
    merged = sightings.groupBy(*_PRODUCT_KEY).agg(
        F.expr("min(first_stamp) AS first_stamp"),
        F.expr(
            f"max_by(struct(last_stamp, place, {', '.join(_VALUE_COLUMNS)}), struct(last_stamp, -place)) AS newest"
        ),
    )
    return merged.select(*_PRODUCT_KEY, "first_stamp", "newest.*")


CATALOG = Table(
    "catalog", key=_PRODUCT_KEY, merge=_merge_product_records, bucket_by=_PRODUCT_KEY
)
LATEST_SNAPSHOTS = Table("newest_snapshots")


def upsert_catalog(load: DataFrame, store: Store, label: str) -> None:
    """Upsert the load's products into the catalogue, reading and writing only the affected buckets.

    The latest observation is kept regardless of arrival order, so the upsert is idempotent and order-independent.
    """
    observations = load.filter("product_id IS NOT NULL").selectExpr(
        *_PRODUCT_KEY,
        "stamp AS first_stamp",
        "stamp AS last_stamp",
        f"{ROW_POSITION_EXPR} AS place",
        *_VALUE_COLUMNS,
    )
    store.publish(
        {CATALOG: observations, LATEST_SNAPSHOTS: get_latest_stamps(load)}, label
    )


def read_catalog(store: Store) -> DataFrame:
    """Read the catalogue. ``is_listed`` is true for products in their listing's latest snapshot."""
    latest = get_latest_stamps(store.read(LATEST_SNAPSHOTS.name)).selectExpr(
        "prefix", "stamp AS last_stamp", "1 AS shown"
    )
    return (
        store.read(CATALOG.name)
        .transform(lookup, latest, ["prefix", "last_stamp"], "left")
        .selectExpr(
            *CATALOG.key,
            "first_stamp",
            "last_stamp",
            *_VALUE_COLUMNS,
            "shown IS NOT NULL AS is_listed",
        )
    )
