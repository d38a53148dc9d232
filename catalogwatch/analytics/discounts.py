"""Discount analytics: discount depth, top deals, markdowns and misleading discount detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogwatch.functions.prices import (
    BIG_DISCOUNT,
    DISCOUNT_BANDS,
    ONE_CENT,
    discount_band,
)
from catalogwatch.functions.products import is_out_of_stock, regular_price
from catalogwatch.functions.text import non_empty, normalize_label, strip
from catalogwatch.functions.times import (
    MICROS_PER_DAY,
    epoch_micros,
    format_month,
    month_start,
)
from catalogwatch.operators.intervals import with_interval_minimum
from catalogwatch.operators.joins import lookup
from catalogwatch.operators.ordering import exact_medians
from catalogwatch.operators.snapshots import (
    select_distinct_rows,
    observations,
    get_latest_snapshot_rows,
    product_timeline_window,
    build_snapshot_sequence,
    with_site,
)
from catalogwatch.sources.schemas import PRICES, RUN_KEY
from catalogwatch.sources.workspace import materialize

# A list price is inflated if it rose by more than 10% while the sale price fell by at most 1%.
INFLATION_FACTOR = 1.1
UNCHANGED_FACTOR = 0.99


def count_by_discount_band(
    rows: DataFrame, big_discount_threshold: float = BIG_DISCOUNT
) -> DataFrame:
    """Count each snapshot's rows per discount band, and those at or above ``big_discount_threshold``."""
    return (
        select_distinct_rows(rows, "discount_pct")
        .withColumn("band", discount_band("discount_pct"))
        .groupBy(*RUN_KEY)
        .agg(
            F.expr("count(*) AS n_rows"),
            *(
                F.expr(f"count_if(band = {band}) AS n_{band}")
                for band in DISCOUNT_BANDS
            ),
            F.expr("count_if(band IS NULL) AS n_unbanded"),
            F.count_if(F.col("discount_pct") >= big_discount_threshold).alias("n_big"),
        )
    )


def get_top_deals(rows: DataFrame, listings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each site's ``top_n`` largest in-stock discounts in the latest snapshots, deduplicated by product."""
    offers = get_latest_snapshot_rows(rows).filter(
        "product_id IS NOT NULL AND sale_price > 0 AND discount_pct > 0"
    )
    best_offer_expr = f"min_by(struct(prefix, name, brand, {', '.join(PRICES)}), struct(-discount_pct, prefix, page_idx, pos))"
    rank_window = Window.partitionBy("site").orderBy(
        F.desc("discount_pct"), "sale_price", "product_id"
    )
    return (
        with_site(offers.filter(~is_out_of_stock()), listings)
        .groupBy("product_id", "site")
        .agg(F.expr(best_offer_expr).alias("best"))
        .select("site", "product_id", "best.*")
        .withColumn("deal_rank", F.row_number().over(rank_window))
        .filter(F.col("deal_rank") <= top_n)
        .select("site", "deal_rank", "prefix", "product_id", "name", "brand", *PRICES)
    )


def compare_to_recent_low(
    rows: DataFrame, listings: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """Compare each discounted price with the product's lowest price on the site in the prior ``lookback_days``."""
    priced_rows = with_site(
        observations(rows, "sale_price", "discount_pct").filter("sale_price > 0"),
        listings,
    )
    lookback_micros = lookback_days * MICROS_PER_DAY
    prior_lows = with_interval_minimum(
        priced_rows.filter("discount_pct > 0"),
        priced_rows.withColumns(
            {"at": epoch_micros("stamp"), "value": F.col("sale_price")}
        ),
        ["product_id", "site"],
        start=epoch_micros("stamp") - lookback_micros,
        length=lookback_micros,
        name="prior_low",
    )
    return prior_lows.selectExpr(
        *RUN_KEY,
        "product_id",
        "sale_price",
        "discount_pct",
        "prior_low",
        "sale_price / prior_low AS price_ratio",
        f"nvl(prior_low - sale_price > {ONE_CENT}, false) AS is_new_low",
    )


def inflated_discounts(rows: DataFrame) -> DataFrame:
    """Find discounts created by raising the list price instead of lowering the sale price."""
    product_window = product_timeline_window()
    return (
        observations(rows, "list_price", "sale_price")
        .filter("sale_price > 0")
        .select(
            *RUN_KEY,
            "product_id",
            F.lag("stamp").over(product_window).alias("prev_stamp"),
            F.lag(regular_price()).over(product_window).alias("regular_old"),
            F.lag("sale_price").over(product_window).alias("sale_price_old"),
            "list_price",
            "sale_price",
        )
        .filter(
            f"list_price > sale_price AND list_price > {INFLATION_FACTOR} * regular_old"
        )
        .filter(f"sale_price >= {UNCHANGED_FACTOR} * sale_price_old")
        .withColumn("raise_factor", F.expr("list_price / regular_old"))
    )


def repeated_markdowns(rows: DataFrame) -> DataFrame:
    """Find each product's streaks of two or more price cuts with no price increase in between."""
    product_window = product_timeline_window()
    return (
        observations(rows, "sale_price")
        .filter("sale_price > 0")
        .withColumn("before", F.lag("sale_price").over(product_window))
        .withColumn(
            "n_rises",
            F.count_if(F.expr(f"sale_price - before > {ONE_CENT}")).over(
                product_window
            ),
        )
        .filter(f"before - sale_price > {ONE_CENT}")
        .groupBy("prefix", "product_id", "n_rises")
        .agg(
            F.expr("min(stamp) AS first_cut"),
            F.expr("max(stamp) AS last_cut"),
            F.expr("count(*) AS n_cuts"),
            F.expr("min_by(before, stamp) AS price_before"),
            F.expr("max_by(sale_price, stamp) AS price_after"),
        )
        .filter("n_cuts >= 2")
        .drop("n_rises")
    )


def compute_promotion_effects(rows: DataFrame) -> DataFrame:
    """Summarize, per promotion badge, the sale price change from the previous snapshot when the badge appears."""
    normalized_rows = rows.withColumn("promo", non_empty(strip("promo")))
    promo_starts = (
        observations(normalized_rows, "promo", "sale_price")
        .filter("sale_price > 0")
        .withColumn(
            "before",
            F.lag(F.struct("stamp", "promo", "sale_price")).over(
                product_timeline_window()
            ),
        )
        .filter("promo IS NOT NULL AND NOT promo <=> before.promo")
        .withColumn("prev_stamp", F.col("before.stamp"))
        .transform(
            lookup, build_snapshot_sequence(rows), [*RUN_KEY, "prev_stamp"], "left_semi"
        )
    )
    ratio_counts = promo_starts.groupBy(
        "promo", F.expr("sale_price / before.sale_price AS ratio")
    ).agg(
        F.expr("count(*) AS n"),
        F.expr(f"count_if(before.sale_price - sale_price > {ONE_CENT}) AS n_cheaper"),
        F.expr(f"count_if(sale_price - before.sale_price > {ONE_CENT}) AS n_dearer"),
    )
    ratio_counts = materialize(ratio_counts, "price-ratios")
    medians = exact_medians(
        ratio_counts, ["promo"], "ratio", block=F.expr("floor(log1p(ratio) * 10000)")
    )
    totals = ratio_counts.groupBy("promo").agg(
        F.sum("n").alias("n_starts"),
        F.sum("n_cheaper").alias("n_cheaper"),
        F.sum("n_dearer").alias("n_dearer"),
    )
    return totals.join(medians.withColumnRenamed("median", "median_ratio"), "promo")


def build_brand_rollup(rows: DataFrame, listings: DataFrame) -> DataFrame:
    """Roll up assortment size and discount depth by month, site and brand, with subtotals marked ``*``.

    ``grain`` is the number of dimensions that a row is grouped by.
    """
    dimensions = ("snapshot_month", "site", "brand")
    measures = ("n_observations", "n_discounted", "n_big", "discounts")
    product_stats = (
        with_site(observations(rows, "brand", "discount_pct"), listings)
        .groupBy(month_start("stamp").alias("month"), "site", "brand", "product_id")
        .agg(
            F.expr("count(*) AS n_observations"),
            F.expr("count_if(discount_pct > 0) AS n_discounted"),
            F.expr(f"count_if(discount_pct >= {BIG_DISCOUNT}) AS n_big"),
            F.expr("sum(discount_pct) FILTER (WHERE discount_pct > 0) AS discounts"),
        )
        .withColumns(
            {"snapshot_month": format_month("month"), "brand": normalize_label("brand")}
        )
    )
    return (
        product_stats.rollup(*dimensions)
        .agg(
            F.expr("count(DISTINCT site, product_id) AS n_products"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .selectExpr(
            " + ".join(f"int({dimension} IS NOT NULL)" for dimension in dimensions)
            + " AS grain",
            *(f"nvl({dimension}, '*') AS {dimension}" for dimension in dimensions),
            "n_observations",
            "n_products",
            "n_discounted",
            "n_big",
            "try_divide(discounts, n_discounted) AS avg_discount",
        )
    )
