"""Entity resolution queries over the snapshot history in a directory of crawl tables."""

from pyspark.sql import DataFrame, SparkSession

from catalogwatch.matching import brands, identities, names
from catalogwatch.sources.tables import CrawlTables


def product_identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one identity to each group of a site's product ids that are connected by shared SKUs or URLs."""
    tables = CrawlTables(spark, data_dir)
    return identities.resolve_product_identities(tables.snapshot_rows, tables.listings)


def brand_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every brand spelling in the snapshot history to its canonical spelling."""
    return brands.cluster_spellings(CrawlTables(spark, data_dir).snapshot_rows)


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-site product pairs whose names have a word-level Jaccard similarity of at least 0.8."""
    tables = CrawlTables(spark, data_dir)
    return names.find_similar_products(tables.snapshot_rows, tables.listings)
