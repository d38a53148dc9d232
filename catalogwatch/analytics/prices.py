"""Price discrepancies across listings, across sites, and within a product's price history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogwatch.functions.prices import DEFAULT_CURRENCY, ONE_CENT
from catalogwatch.functions.text import first_non_empty, has_text, normalize_label
from catalogwatch.operators.joins import lookup
from catalogwatch.operators.snapshots import (
    observations,
    get_latest_snapshot_rows,
    with_site,
)
from catalogwatch.sources.schemas import RUN_KEY

# A price is an outlier if it differs from the median by more than this factor, given enough observations.
OUTLIER_FACTOR = 10
OUTLIER_MIN_OBSERVATIONS = 5


def find_price_conflicts(rows: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Find products whose price differs between listings within the same crawl batch."""
    return (
        observations(rows, "sale_price")
        .filter("sale_price > 0")
        .transform(lookup, crawl_runs, RUN_KEY)
        .groupBy("product_id", "batch_id", "prefix")
        .agg(F.expr("min(sale_price) AS low"), F.expr("max(sale_price) AS high"))
        .groupBy("product_id", "batch_id")
        .agg(
            F.expr("count(*) AS n_listings"),
            F.expr("min(low) AS min_price"),
            F.expr("max(high) AS max_price"),
            F.expr("min(struct(low, prefix)).prefix AS cheapest_prefix"),
            F.expr("min(struct(-high, prefix)).prefix AS dearest_prefix"),
        )
        .filter(f"n_listings >= 2 AND max_price - min_price > {ONE_CENT}")
        .select(
            "batch_id",
            "product_id",
            "n_listings",
            "min_price",
            "max_price",
            "cheapest_prefix",
            "dearest_prefix",
        )
    )


def compute_cross_site_gaps(rows: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute the current price range of products on multiple sites, matched by brand, name and currency."""
    product_key = ("brand", "name", "price_currency")
    return (
        with_site(get_latest_snapshot_rows(rows).filter("sale_price > 0"), listings)
        .filter(has_text("brand") & has_text("name"))
        .withColumns(
            {
                "brand": normalize_label("brand"),
                "name": normalize_label("name"),
                "price_currency": first_non_empty(
                    "price_currency", F.lit(DEFAULT_CURRENCY)
                ),
            }
        )
        .groupBy(*product_key, "site")
        .agg(F.min("sale_price").alias("price"))
        .groupBy(*product_key)
        .agg(
            F.expr("count(*) AS n_sites"),
            F.expr("min(price) AS min_price"),
            F.expr("max(price) AS max_price"),
            F.expr("min(struct(price, site)).site AS cheapest_site"),
            F.expr("max(price) / min(price) AS spread"),
        )
        .filter("n_sites >= 2")
    )


def find_price_outliers(rows: DataFrame, listings: DataFrame) -> DataFrame:
    """Find observations priced far from the product's median on its site, likely parsing or pricing errors."""
    priced_rows = with_site(observations(rows, "sale_price"), listings)

    def is_low_outlier(price_col: str) -> str:
        return f"{price_col} * {OUTLIER_FACTOR} < median_price"

    def is_high_outlier(price_col: str) -> str:
        return f"{price_col} > {OUTLIER_FACTOR} * median_price"

    # Few products have any outliers, so filter to those before joining back to the observations.
    outlier_products = (
        priced_rows.groupBy("product_id", "site")
        .agg(
            F.expr("median(if(sale_price > 0, sale_price, NULL)) AS median_price"),
            F.expr("count_if(sale_price > 0) AS n_prices"),
            F.expr("min(sale_price) AS low"),
            F.expr("max(sale_price) AS high"),
        )
        .filter(
            f"n_prices >= {OUTLIER_MIN_OBSERVATIONS} AND ({is_low_outlier('low')} OR {is_high_outlier('high')})"
        )
    )
    return (
        lookup(priced_rows, outlier_products, ["product_id", "site"])
        .filter(f"{is_low_outlier('sale_price')} OR {is_high_outlier('sale_price')}")
        .selectExpr(
            *RUN_KEY,
            "product_id",
            "sale_price",
            "median_price",
            f"if({is_low_outlier('sale_price')}, 'low', 'high') AS direction",
        )
    )
