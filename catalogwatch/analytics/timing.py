"""Purchase timing analytics: deal outcomes, full-price survival and sale period detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogwatch.functions.prices import ONE_CENT
from catalogwatch.functions.products import is_out_of_stock
from catalogwatch.functions.text import normalize_label
from catalogwatch.functions.times import MICROS_PER_DAY, epoch_micros, week_start
from catalogwatch.operators.joins import lookup
from catalogwatch.operators.ordering import exact_medians
from catalogwatch.operators.snapshots import (
    observations,
    product_timeline_window,
    build_snapshot_sequence,
    with_site,
)
from catalogwatch.sources.schemas import RUN_KEY
from catalogwatch.sources.workspace import materialize

# A week is a sale week if its price cut rate is more than this many standard deviations above the site's baseline.
SALE_DEVIATIONS = 2

_PRODUCT_KEY = ["product_id", "prefix"]
# Number of range buckets used to compute the exact median price cut.
_CUT_RANGES = 1000


def compute_deal_outcomes(alerts: DataFrame, snapshot_rows: DataFrame) -> DataFrame:
    """Return the deal outcome and the lowest subsequent in-stock price for each alert on a priced product.

    A deal ends at the listing's first later snapshot in which the product is ``gone``, ``sold_out``, ``cheaper`` or
    ``dearer``, and is ``open`` until then. Each deal is evaluated once, regardless of how many subscribers were alerted.
    """
    alerts = materialize(
        alerts.select("watchlist_id", *_PRODUCT_KEY, "stamp").distinct(), "alerts"
    )
    history = observations(
        lookup(snapshot_rows, alerts, _PRODUCT_KEY, "left_semi"),
        "sale_price",
        "availability",
    )
    is_in_next_snapshot = (
        F.lead("stamp").over(product_timeline_window()).eqNullSafe(F.col("next_stamp"))
    )
    history = lookup(history, build_snapshot_sequence(snapshot_rows), RUN_KEY).select(
        *_PRODUCT_KEY,
        "stamp",
        "seq",
        F.expr("if(sale_price > 0, sale_price, NULL) AS price"),
        is_out_of_stock().alias("sold_out"),
        F.when(~is_in_next_snapshot, F.col("next_stamp")).alias("gone_at"),
    )
    history = materialize(history, "sightings")
    deals = history.filter("price IS NOT NULL").join(
        alerts, [*_PRODUCT_KEY, "stamp"], "left_semi"
    )
    deals = deals.selectExpr(
        *_PRODUCT_KEY, "stamp AS alerted_at", "seq AS alert_seq", "price AS alert_price"
    )

    outcome_sql = f"""CASE WHEN seq = alert_seq THEN NULL WHEN sold_out THEN 'sold_out'
        WHEN alert_price - price > {ONE_CENT}D THEN 'cheaper'
        WHEN price - alert_price > {ONE_CENT}D THEN 'dearer' END"""
    end_event_sql = """CASE WHEN outcome IS NOT NULL THEN struct(seq, stamp, outcome)
        WHEN gone_at IS NOT NULL THEN struct(seq + 1 AS seq, gone_at AS stamp, 'gone' AS outcome) END"""
    outcomes = (
        deals.join(history, _PRODUCT_KEY)
        .filter("seq >= alert_seq")
        .withColumn("outcome", F.expr(outcome_sql))
        .groupBy(*_PRODUCT_KEY, "alerted_at", "alert_seq", "alert_price")
        .agg(
            F.expr(f"min({end_event_sql}) AS ending"),
            F.expr("max(seq) AS last_seq"),
            F.expr(
                "min(price) FILTER (WHERE seq > alert_seq AND NOT sold_out) AS later_low"
            ),
        )
        .withColumnRenamed("alerted_at", "stamp")
    )
    return lookup(alerts, outcomes, [*_PRODUCT_KEY, "stamp"]).selectExpr(
        "watchlist_id",
        "stamp",
        *_PRODUCT_KEY,
        "alert_price",
        "nvl(ending.outcome, 'open') AS outcome",
        "ending.stamp AS ended_at",
        "bigint(nvl(ending.seq - 1, last_seq) - alert_seq) AS n_survived",
        "later_low",
    )


def estimate_full_price_survival(
    snapshot_rows: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return the Kaplan-Meier estimate of the share of new products still at full price, by brand and age in days.

    A product is new if its first observation is undiscounted and later than its listing's first snapshot. Products
    that are never marked down are right-censored at their last observation.
    """
    products = (
        with_site(observations(snapshot_rows, "brand", "discount_pct"), listings)
        .groupBy("product_id", "site")
        .agg(
            F.expr("min(struct(stamp, prefix, discount_pct, brand)) AS first"),
            F.expr("min(stamp) FILTER (WHERE discount_pct > 0) AS marked_down_at"),
            F.expr("max(stamp) AS last_seen"),
        )
        .select("first.*", "marked_down_at", "last_seen")
    )
    first_snapshots = snapshot_rows.groupBy("prefix").agg(
        F.min("stamp").alias("tracked_since")
    )
    new_products = lookup(
        products.filter("nvl(discount_pct, 0) <= 0"), first_snapshots, "prefix"
    ).filter("stamp > tracked_since")
    counts_by_age = (
        new_products.withColumn(
            "age",
            epoch_micros(F.coalesce("marked_down_at", "last_seen"))
            - epoch_micros("stamp"),
        )
        .groupBy(
            normalize_label("brand").alias("brand"),
            F.expr(f"int(age DIV {MICROS_PER_DAY}) AS age_days"),
        )
        .agg(
            F.count("marked_down_at").alias("n_marked_down"),
            F.expr("count_if(marked_down_at IS NULL) AS n_censored"),
        )
    )
    brand_window = Window.partitionBy("brand")
    at_risk = F.sum(F.col("n_marked_down") + F.col("n_censored")).over(
        brand_window.orderBy(F.desc("age_days"))
    )
    survival = F.product(1 - F.col("n_marked_down") / F.col("n_at_risk")).over(
        brand_window.orderBy("age_days")
    )
    return counts_by_age.withColumn("n_at_risk", at_risk).select(
        "brand",
        "age_days",
        "n_at_risk",
        "n_marked_down",
        "n_censored",
        survival.alias("share_full_price"),
    )


def detect_sale_periods(snapshot_rows: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each site's periods of consecutive weeks with unusually many price cuts, and each period's median cut.

    Each price is compared with the product's previous price in the same listing. Weeks without comparisons are skipped.
    """
    prices = observations(snapshot_rows, "sale_price").filter("sale_price > 0")
    price_pairs = prices.withColumn(
        "earlier", F.lag("sale_price").over(product_timeline_window())
    ).filter("earlier IS NOT NULL")
    cut_fraction = F.expr(
        f"if(earlier - sale_price > {ONE_CENT}D, 1 - sale_price / earlier, NULL) AS cut"
    )
    cut_counts = with_site(price_pairs, listings).groupBy(
        "site", week_start("stamp").alias("week"), cut_fraction
    )
    cut_counts = materialize(cut_counts.agg(F.count("*").alias("n")), "cuts")

    site_window = Window.partitionBy("site")
    expected_cuts = F.col("n_compared") * F.col("usual_share")
    sale_threshold = expected_cuts + SALE_DEVIATIONS * F.sqrt(
        expected_cuts * (1 - F.col("usual_share"))
    )
    weeks = (
        cut_counts.groupBy("site", "week")
        .agg(
            F.sum("n").alias("n_compared"),
            F.expr("sum(if(cut IS NULL, 0, n)) AS n_cuts"),
        )
        .withColumn(
            "usual_share",
            F.sum("n_cuts").over(site_window) / F.sum("n_compared").over(site_window),
        )
        .withColumn("is_usual", F.col("n_cuts") <= sale_threshold)
        .withColumn("period", F.count_if("is_usual").over(site_window.orderBy("week")))
    )
    weeks = materialize(weeks.filter("NOT is_usual"), "sale-weeks")
    period_key = ["site", "period"]
    grouped_cuts = lookup(
        cut_counts.filter("cut IS NOT NULL"), weeks, ["site", "week"]
    ).groupBy(*period_key, "cut")
    medians = exact_medians(
        grouped_cuts.agg(F.sum("n").alias("n")),
        period_key,
        "cut",
        F.floor(F.col("cut") * _CUT_RANGES),
    )
    totals = weeks.groupBy(*period_key).agg(
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
        *(F.sum(col_name).alias(col_name) for col_name in ("n_compared", "n_cuts")),
        F.max("usual_share").alias("usual_share"),
    )
    return totals.join(
        medians.withColumnRenamed("median", "median_cut"), period_key
    ).drop("period")
