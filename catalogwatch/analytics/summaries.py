"""Market-wide metrics from sketches and aggregates whose size does not grow with the history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogwatch.functions.prices import BIG_DISCOUNT
from catalogwatch.functions.text import has_text, normalize_label
from catalogwatch.functions.times import format_month, month_start
from catalogwatch.operators.snapshots import (
    sum_by_brand,
    select_distinct_rows,
    with_site,
)
from catalogwatch.sources.published import Table
from catalogwatch.sources.store import Store

PRODUCT_SKETCHES = Table("product_sketches")

# A theta sketch retains the 2**14 smallest hashes: exact up to that many products, about 0.8% error beyond.
SKETCH_BITS = 14

PRICE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def append_product_sketches(rows: DataFrame, listings: DataFrame, store: Store) -> None:
    """Append a mergeable sketch of the distinct products per brand and month.

    A theta sketch depends only on the set of input values, so overlapping or repeated loads are safe.
    """
    sketches = (
        with_site(rows.filter("product_id IS NOT NULL"), listings)
        .groupBy("brand", month_start("stamp").alias("month"))
        .agg(
            F.theta_sketch_agg(F.xxhash64("site", "product_id"), SKETCH_BITS).alias(
                "sketch"
            )
        )
        .filter(has_text("brand"))
        .groupBy(
            normalize_label("brand").alias("brand"),
            format_month("month").alias("month"),
        )
        .agg(F.theta_union_agg("sketch", SKETCH_BITS).alias("sketch"))
    )
    store.publish({PRODUCT_SKETCHES: sketches}, "sketches")


def estimate_distinct_products(store: Store) -> DataFrame:
    """Estimate each brand's distinct product count per month and over ``all`` months from the stored sketches."""
    return (
        store.read(PRODUCT_SKETCHES.name)
        .withColumn("time_span", F.expr("explode(array(month, 'all'))"))
        .groupBy("brand", "time_span")
        .agg(
            F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_BITS)).alias(
                "n_products"
            )
        )
    )


def estimate_price_quantiles(rows: DataFrame) -> DataFrame:
    """Estimate sale price quantiles per category and month. Results are observed prices, never interpolated."""
    quantiles = F.percentile_approx(
        "sale_price", list(PRICE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        select_distinct_rows(rows.filter("sale_price > 0"), "category", "sale_price")
        .groupBy(
            F.expr("nvl(category, '') AS category"), month_start("stamp").alias("month")
        )
        .agg(F.expr("count(*) AS n_rows"), quantiles.alias("points"))
        .select(
            "category",
            format_month("month").alias("snapshot_month"),
            "n_rows",
            *(
                F.col("points")[index].alias(name)
                for index, name in enumerate(PRICE_QUANTILES)
            ),
        )
    )


def find_frequent_brands(rows: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find brands that account for at least ``min_share`` of all big discounts, as watchlist candidates.

    Brand cardinality is low enough that no sketch is needed, so ``n_estimate`` is exact.
    """
    brand_counts = sum_by_brand(
        select_distinct_rows(rows.filter(f"discount_pct >= {BIG_DISCOUNT}"), "brand"),
        n_estimate="1",
    )
    return brand_counts.withColumn(
        "n_total", brand_counts.select(F.sum("n_estimate")).scalar()
    ).filter(F.expr("n_estimate / n_total") >= min_share)
