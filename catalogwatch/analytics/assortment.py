"""Assortment analytics: weekly point-in-time catalogues and product overlap between listings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogwatch.functions.prices import BIG_DISCOUNT
from catalogwatch.functions.times import monday_at_or_after, week_start
from catalogwatch.operators.joins import lookup
from catalogwatch.operators.snapshots import with_site
from catalogwatch.sources.schemas import RUN_KEY
from catalogwatch.sources.workspace import materialize, choose_task_count

# Chunk size for pair generation: splits a large listing set so its pairs are spread across tasks.
LISTINGS_PER_TASK = 100


def get_weekly_as_of_snapshots(rows: DataFrame) -> DataFrame:
    """Return each listing's latest available snapshot for every Monday ``as_of`` in the load period.

    A snapshot is available once it has been captured and all its rows have been loaded.
    """
    snapshots = materialize(
        rows.groupBy(*RUN_KEY).agg(F.max("loaded_at").alias("loaded_at")), "arrivals"
    )
    last_monday = snapshots.select(week_start(F.max("loaded_at"))).scalar()
    newer_window = (
        Window.partitionBy("prefix")
        .orderBy(F.desc("stamp"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        snapshots.withColumn(
            "known_from", monday_at_or_after(F.greatest("stamp", "loaded_at"))
        )
        .withColumn("superseded", F.min("known_from").over(newer_window))
        .withColumn("known_until", F.least(F.date_sub("superseded", 7), last_monday))
        .filter("known_from <= known_until")
        .selectExpr(
            *RUN_KEY,
            "explode(sequence(known_from, known_until, INTERVAL 7 DAYS)) AS as_of",
        )
    )


def summarize_weekly_catalogs(rows: DataFrame, listings: DataFrame) -> DataFrame:
    """Summarize each site's catalogue using the data available at the start of every week."""
    as_of_snapshots = with_site(get_weekly_as_of_snapshots(rows), listings)
    coverage = as_of_snapshots.groupBy("site", "as_of").agg(
        F.expr("count(*) AS n_listings"), F.expr("min(stamp) AS oldest_stamp")
    )
    product_counts = (
        rows.filter("product_id IS NOT NULL")
        .transform(lookup, as_of_snapshots, RUN_KEY)
        .groupBy("site", "as_of", "product_id")
        .agg(F.max("discount_pct").alias("discount_pct"))
        .groupBy("site", "as_of")
        .agg(
            F.expr("count(*) AS n_products"),
            F.expr(f"count_if(discount_pct >= {BIG_DISCOUNT}) AS n_big"),
        )
    )
    return coverage.join(product_counts, ["site", "as_of"], "left").fillna(
        0, ["n_products", "n_big"]
    )


def compute_listing_overlap(rows: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute Jaccard similarity and containment for each pair of a site's listings that share a product.

    Products are pre-aggregated by the set of listings they ever appeared in, so pairs are generated
    once per distinct set rather than once per product. Set size is bounded by the site's listing count.
    """
    listing_sets = (
        with_site(
            rows.filter("product_id IS NOT NULL")
            .select("prefix", "product_id")
            .distinct(),
            listings,
        )
        .groupBy("product_id", "site")
        .agg(F.sort_array(F.collect_list("prefix")).alias("prefixes"))
        .groupBy("site", "prefixes")
        .count()
    )
    # Include self-pairs, which give each listing's total product count.
    pair_counts = (
        listing_sets.selectExpr(
            "*", f"explode(sequence(1, size(prefixes), {LISTINGS_PER_TASK})) AS start"
        )
        .repartition(choose_task_count(rows.sparkSession), "prefixes", "start")
        .selectExpr(
            "*",
            f"posexplode(slice(prefixes, start, {LISTINGS_PER_TASK})) AS (at, prefix_a)",
        )
        .selectExpr(
            "site",
            "count",
            "prefix_a",
            "explode(slice(prefixes, start + at, size(prefixes))) AS prefix_b",
        )
        .groupBy("site", "prefix_a", "prefix_b")
        .agg(F.sum("count").alias("n_shared"))
    )
    pair_counts = materialize(pair_counts, "shared-products")
    listing_sizes = pair_counts.filter("prefix_a = prefix_b")
    return (
        pair_counts.filter("prefix_a < prefix_b")
        .transform(
            lookup, listing_sizes.selectExpr("prefix_a", "n_shared AS n_a"), "prefix_a"
        )
        .transform(
            lookup, listing_sizes.selectExpr("prefix_b", "n_shared AS n_b"), "prefix_b"
        )
        .selectExpr(
            "prefix_a",
            "prefix_b",
            "site",
            "n_a",
            "n_b",
            "n_shared",
            "n_shared / (n_a + n_b - n_shared) AS jaccard",
            "n_shared / least(n_a, n_b) AS containment",
        )
    )
