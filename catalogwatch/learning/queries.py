"""Queries that train models on a directory of crawl tables. Each model is saved to a new shared scratch path."""

from pyspark.sql import DataFrame, SparkSession

from catalogwatch.learning import brand_habits, descriptions, markdowns, selectors
from catalogwatch.sources.schemas import RUN_KEY
from catalogwatch.sources.tables import CrawlTables
from catalogwatch.sources.workspace import materialize, new_scratch_path


def learn_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its name and brand."""
    tables = CrawlTables(spark, data_dir)
    products = descriptions.build_product_dataset(tables.snapshot_rows, tables.listings)
    scored = descriptions.train_category_model(
        products, new_scratch_path(spark, "category-model")
    ).scored
    return scored.select(
        "site", "product_id", "category", "held_out", "predicted", "confidence"
    )


def learn_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's regular price from its name, brand and category."""
    tables = CrawlTables(spark, data_dir)
    products = descriptions.build_product_dataset(tables.snapshot_rows, tables.listings)
    scored = descriptions.train_price_model(
        products, new_scratch_path(spark, "price-model")
    ).scored
    return scored.select(
        "site", "product_id", "regular_price", "held_out", "predicted_price"
    )


def learn_markdown_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk of a price cut in the next snapshot for products in each listing's last two snapshots."""
    observations = markdowns.build_price_observations(
        CrawlTables(spark, data_dir).snapshot_rows
    )
    scored = markdowns.train_markdown_model(
        observations, new_scratch_path(spark, "markdown-model")
    ).scored
    return scored.select(*RUN_KEY, "product_id", "was_cut", "risk")


def cluster_brand_discounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group brands into four clusters by discount frequency and depth."""
    return brand_habits.cluster_brands(
        brand_habits.build_discount_features(CrawlTables(spark, data_dir).snapshot_rows)
    )


def learn_tile_selectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the CSS selectors for each site's product cards, names and prices from its pages."""
    return selectors.learn_selectors(
        selectors.page_contents(CrawlTables(spark, data_dir).page_fetches)
    )


def extract_learned_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract product cards from all HTML pages using learned selectors instead of hand-written ones."""
    contents = selectors.page_contents(CrawlTables(spark, data_dir).page_fetches)
    return selectors.extract_with_selectors(
        contents, materialize(selectors.learn_selectors(contents), "selectors")
    )
