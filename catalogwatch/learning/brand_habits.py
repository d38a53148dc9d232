"""Cluster brands by discount frequency and depth."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogwatch.functions.prices import BIG_DISCOUNT
from catalogwatch.operators.snapshots import sum_by_brand, select_distinct_rows
from catalogwatch.sources.workspace import materialize

DISCOUNT_FEATURES = ("share_discounted", "share_big", "mean_depth")
MIN_ROWS = 20


def build_discount_features(snapshots: DataFrame) -> DataFrame:
    """Compute three discount features, each in [0, 1], for every brand with at least ``MIN_ROWS`` rows."""
    brand_totals = sum_by_brand(
        select_distinct_rows(snapshots, "brand", "discount_pct"),
        n_rows="1",
        n_discounted="if(discount_pct > 0, 1, 0)",
        n_big=f"if(discount_pct >= {BIG_DISCOUNT}, 1, 0)",
        depth="least(greatest(discount_pct, 0), 100)",
    )
    return brand_totals.filter(f"n_rows >= {MIN_ROWS}").selectExpr(
        "brand",
        "n_discounted / n_rows AS share_discounted",
        "n_big / n_rows AS share_big",
        "depth / n_rows / 100 AS mean_depth",
    )


def cluster_brands(brand_features: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Run k-means on the output of :func:`build_discount_features` and add each brand's ``cluster_id``."""
    brand_features = materialize(brand_features, "habits")
    if len(brand_features.select(*DISCOUNT_FEATURES).distinct().take(2)) < 2:
        return brand_features.withColumn("cluster_id", F.lit(0))
    assembled = VectorAssembler(
        inputCols=list(DISCOUNT_FEATURES), outputCol="features"
    ).transform(brand_features)
    model = KMeans(k=n_clusters, seed=1, tol=1e-3, predictionCol="cluster_id").fit(
        assembled
    )
    return model.transform(assembled).drop("features")
