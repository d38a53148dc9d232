"""Query entry points that run the historical analytics on a directory of crawl tables."""

from pyspark.sql import DataFrame, SparkSession

from catalogwatch.analytics import (
    assortment,
    discounts,
    indexes,
    lifecycle,
    prices,
    quality,
    summaries,
    timing,
)
from catalogwatch.jobs.alerts import match_history_to_watchlists
from catalogwatch.operators.snapshots import get_stored_product_runs
from catalogwatch.sources.store import create_scratch_store
from catalogwatch.sources.tables import CrawlTables


def _read_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return CrawlTables(spark, data_dir).snapshot_rows


def _read_rows_and_listings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = CrawlTables(spark, data_dir)
    return tables.snapshot_rows, tables.listings


def discount_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each snapshot's rows per discount band."""
    return discounts.count_by_discount_band(_read_rows(spark, data_dir))


def top_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's ten largest discounts on currently listed, in-stock products."""
    return discounts.get_top_deals(*_read_rows_and_listings(spark, data_dir))


def prior_30_day_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each discounted price with the product's lowest price in the previous 30 days."""
    return discounts.compare_to_recent_low(*_read_rows_and_listings(spark, data_dir))


def inflated_list_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find discounts created by raising the list price."""
    return discounts.inflated_discounts(_read_rows(spark, data_dir))


def markdown_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's streaks of two or more markdowns."""
    return discounts.repeated_markdowns(_read_rows(spark, data_dir))


def promo_price_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether prices fall when each promotion badge appears."""
    return discounts.compute_promotion_effects(_read_rows(spark, data_dir))


def brand_discount_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up assortment size and discount depth by month, site and brand, with subtotals."""
    return discounts.build_brand_rollup(*_read_rows_and_listings(spark, data_dir))


def cross_listing_price_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose price differs between listings within the same crawl batch."""
    tables = CrawlTables(spark, data_dir)
    return prices.find_price_conflicts(tables.snapshot_rows, tables.crawl_runs)


def cross_site_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price range and cheapest site for products matched by brand, name and currency."""
    return prices.compute_cross_site_gaps(*_read_rows_and_listings(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that differ from the product's median by more than a factor of ten."""
    return prices.find_price_outliers(*_read_rows_and_listings(spark, data_dir))


def product_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize observation times, listing count and price statistics per site and product."""
    return lifecycle.summarize_products(*_read_rows_and_listings(spark, data_dir))


def product_presence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's spells of consecutive snapshots in a listing."""
    return lifecycle.compute_presence_spells(_read_rows(spark, data_dir))


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's out-of-stock periods, with the restock time and price."""
    return lifecycle.stockouts(_read_rows(spark, data_dir))


def removed_or_moved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each removed product as ``reissued``, ``moved``, ``returned`` or ``gone``."""
    return lifecycle.classify_removals(*_read_rows_and_listings(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly product retention by site and first-seen week cohort."""
    return lifecycle.compute_weekly_retention(*_read_rows_and_listings(spark, data_dir))


def catalog_as_of_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each site's catalogue using the data available at the start of every week."""
    return assortment.summarize_weekly_catalogs(
        *_read_rows_and_listings(spark, data_dir)
    )


def listing_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise product overlap between each site's listings."""
    return assortment.compute_listing_overlap(*_read_rows_and_listings(spark, data_dir))


def chained_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's price index, chained across consecutive snapshots."""
    return indexes.compute_chained_index(_read_rows(spark, data_dir))


def fixed_effects_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each listing's price index with a fixed-effects regression over all its snapshots."""
    return indexes.compute_fixed_effects_index(_read_rows(spark, data_dir))


def broken_snapshot_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each stored run is empty, truncated or missing a normally populated column."""
    tables = CrawlTables(spark, data_dir)
    return quality.classify_snapshot_quality(
        get_stored_product_runs(tables.crawl_runs, tables.listings),
        tables.snapshot_rows,
    )


def snapshot_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each listing's text columns: missing values, distinct values and report widths."""
    return quality.profile_columns(_read_rows(spark, data_dir))


def normalize_capture_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's capture time range in UTC."""
    return quality.summarize_capture_times(_read_rows(spark, data_dir))


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each brand's distinct product count, per month and overall."""
    store = create_scratch_store(spark, "product-sketches")
    summaries.append_product_sketches(*_read_rows_and_listings(spark, data_dir), store)
    return summaries.estimate_distinct_products(store)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sale price quantiles per product category and month."""
    return summaries.estimate_price_quantiles(_read_rows(spark, data_dir))


def approx_frequent_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find brands that account for at least 1% of all big discounts."""
    return summaries.find_frequent_brands(_read_rows(spark, data_dir))


def alert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deal duration, end reason and lowest subsequent price for each watchlist alert."""
    tables = CrawlTables(spark, data_dir)
    return timing.compute_deal_outcomes(
        match_history_to_watchlists(tables), tables.snapshot_rows
    )


def time_to_first_markdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each brand's survival curve: the share of new products still at full price at each age."""
    return timing.estimate_full_price_survival(
        *_read_rows_and_listings(spark, data_dir)
    )


def sale_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each site's sale periods: consecutive weeks with unusually many price cuts."""
    return timing.detect_sale_periods(*_read_rows_and_listings(spark, data_dir))
