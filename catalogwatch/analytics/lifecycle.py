"""Product lifecycle analytics: presence, stockouts, removals and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogwatch.functions.products import is_out_of_stock
from catalogwatch.functions.times import (
    MICROS_PER_DAY,
    day_of,
    epoch_micros,
    week_start,
)
from catalogwatch.operators.intervals import with_interval_minimum
from catalogwatch.operators.joins import lookup
from catalogwatch.operators.snapshots import (
    observations,
    product_timeline_window,
    build_snapshot_sequence,
    with_site,
)
from catalogwatch.sources.schemas import RUN_KEY
from catalogwatch.sources.workspace import materialize


def summarize_products(rows: DataFrame, listings: DataFrame) -> DataFrame:
    """Summarize first and last observation times, listing count and price statistics per site and product."""
    price_order_expr = "if(price IS NULL, NULL, struct(stamp, prefix))"
    return (
        with_site(observations(rows, "sale_price", "discount_pct"), listings)
        .withColumn("price", F.expr("if(sale_price > 0, sale_price, NULL)"))
        .groupBy("site", "product_id")
        .agg(
            F.expr("min(stamp) AS first_stamp"),
            F.expr("max(stamp) AS last_stamp"),
            F.expr("count(*) AS n_observations"),
            F.expr("count(DISTINCT prefix) AS n_listings"),
            F.expr(f"min_by(price, {price_order_expr}) AS first_price"),
            F.expr(f"max_by(price, {price_order_expr}) AS last_price"),
            F.expr("min(price) AS min_price"),
            F.expr("max(price) AS max_price"),
            F.expr("median(price) AS median_price"),
            F.expr("max(discount_pct) AS max_discount"),
        )
    )


def compute_presence_spells(rows: DataFrame) -> DataFrame:
    """Find each product's spells of consecutive snapshots in a listing; ``n_missed`` is the gap since the prior spell."""
    spell_window = Window.partitionBy("product_id", "prefix").orderBy("absences")
    # Gaps and islands: a product's cumulative count of missed snapshots is constant within a spell.
    return (
        observations(rows)
        .transform(lookup, build_snapshot_sequence(rows), RUN_KEY)
        .withColumn(
            "absences", F.col("seq") - F.row_number().over(product_timeline_window())
        )
        .groupBy("product_id", "prefix", "absences")
        .agg(
            F.expr("min(stamp) AS first_stamp"),
            F.expr("max(stamp) AS last_stamp"),
            F.expr("count(*) AS n_snapshots"),
            F.expr("bool_or(next_stamp IS NULL) AS is_open"),
        )
        .select(
            "prefix",
            "product_id",
            F.row_number().over(spell_window).alias("spell_no"),
            "first_stamp",
            "last_stamp",
            "n_snapshots",
            (F.col("absences") - F.lag("absences").over(spell_window))
            .cast("long")
            .alias("n_missed"),
            "is_open",
        )
    )


def stockouts(rows: DataFrame) -> DataFrame:
    """Find each product's out-of-stock periods, with its price before the stockout and at restock."""
    product_window = product_timeline_window()
    return (
        observations(
            rows.withColumn("sold_out", is_out_of_stock()), "sold_out", "sale_price"
        )
        .withColumns(
            {
                "n_in_stock": F.count_if(~F.col("sold_out")).over(product_window),
                "earlier_price": F.lag("sale_price").over(product_window),
                "later_price": F.lead("sale_price").over(product_window),
                "later_stamp": F.lead("stamp").over(product_window),
            }
        )
        .filter("sold_out")
        .groupBy("prefix", "product_id", "n_in_stock")
        .agg(
            F.expr("min(stamp) AS out_from"),
            F.expr("count(*) AS n_observations"),
            F.expr("max_by(later_stamp, stamp) AS restocked_at"),
            F.expr("min_by(earlier_price, stamp) AS price_before"),
            F.expr("max_by(later_price, stamp) AS price_after"),
        )
        .drop("n_in_stock")
    )


def classify_removals(rows: DataFrame, listings: DataFrame) -> DataFrame:
    """Classify each product that is missing from its listing's next snapshot.

    It is ``reissued`` if another product ID now has its SKU, ``moved`` if it appears in another listing
    of the site within a day, ``returned`` if it later reappears in this listing, and otherwise ``gone``.
    ``detail`` holds the new product ID or the other listing's prefix.
    """
    observed_rows = materialize(observations(rows, "sku"), "observations")
    removals = (
        lookup(
            observed_rows, with_site(build_snapshot_sequence(rows), listings), RUN_KEY
        )
        .withColumn("seen_next", F.lead("stamp").over(product_timeline_window()))
        .filter("next_stamp IS NOT NULL AND NOT seen_next <=> next_stamp")
        .selectExpr(
            "site",
            "prefix",
            "next_stamp AS stamp",
            "product_id",
            "sku",
            "seen_next IS NOT NULL AS returns",
        )
    )
    removals = materialize(removals, "removals")

    # Removals are rare, so pre-filter the observations to those that could match one.
    day_keys = removals.selectExpr(
        "product_id",
        "site",
        "explode(sequence(date(stamp) - 1, date(stamp) + 1)) AS day",
    )
    move_candidates = lookup(
        with_site(observed_rows, listings).withColumn("day", day_of("stamp")),
        day_keys.distinct(),
        day_keys.columns,
    )
    sku_matches = lookup(
        observed_rows.filter("sku != ''"),
        removals.select("sku", *RUN_KEY).distinct(),
        ["sku", *RUN_KEY],
    )
    removals_with_moves = with_interval_minimum(
        removals,
        move_candidates.withColumns(
            {"at": epoch_micros("stamp"), "value": F.col("prefix")}
        ),
        ["product_id", "site"],
        start=epoch_micros("stamp") - MICROS_PER_DAY,
        length=2 * MICROS_PER_DAY,
        name="moved_to",
        include_end=True,
        other_than="prefix",
    )
    replacement_ids = sku_matches.groupBy("sku", *RUN_KEY).agg(
        F.min("product_id").alias("heir")
    )
    classification_expr = """
        CASE WHEN heir IS NOT NULL THEN 'reissued'
             WHEN moved_to IS NOT NULL THEN 'moved'
             WHEN returns THEN 'returned'
             ELSE 'gone'
        END AS fate"""
    return lookup(
        removals_with_moves, replacement_ids, ["sku", *RUN_KEY], "left"
    ).selectExpr(
        *RUN_KEY,
        "product_id",
        classification_expr,
        "coalesce(heir, moved_to) AS detail",
    )


def compute_weekly_retention(rows: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute product retention in each crawled week, by site and first-seen week cohort."""
    weekly_rows = with_site(
        rows.select("prefix", "product_id", week_start("stamp").alias("week")), listings
    )
    retained_counts = (
        weekly_rows.filter("product_id IS NOT NULL")
        .groupBy("product_id", "site")
        .agg(F.collect_set("week").alias("weeks"))
        .selectExpr("site", "array_min(weeks) AS cohort_week", "explode(weeks) AS week")
        .groupBy("site", "cohort_week", "week")
        .count()
    )
    cohorts = retained_counts.groupBy("site", "cohort_week").agg(
        F.expr("map_from_entries(collect_list(struct(week, count))) AS present")
    )
    return (
        cohorts.join(weekly_rows.select("site", "week").distinct(), "site")
        .filter("week >= cohort_week")
        .selectExpr(
            "site",
            "cohort_week",
            "int(datediff(week, cohort_week) / 7) AS age_weeks",
            "present[cohort_week] AS n_cohort",
            "nvl(present[week], 0) AS n_present",
        )
        .withColumn("retention", F.expr("n_present / n_cohort"))
    )
