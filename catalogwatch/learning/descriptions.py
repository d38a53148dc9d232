"""Predict a product's category and regular price from its text attributes.

Products whose ID ends in 0 or 5 form the holdout set: they are scored but never trained on, so the
reported metrics are out-of-sample. No minimum frequency is applied to words, brands or categories.
"""

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogwatch.functions.products import regular_price
from catalogwatch.functions.text import non_empty, normalize_label, words
from catalogwatch.learning.outcome import Outcome, round_score
from catalogwatch.operators.joins import lookup
from catalogwatch.operators.snapshots import get_latest_site_products
from catalogwatch.sources.workspace import materialize

# Top categories per term scored in the first pass. The depth grows while the rest could change the prediction.
FIRST_DEPTH = 16

# L2 strength, expressed as the number of products at which a word's price coefficient is shrunk by half.
PRICE_REGULARIZATION = 1.0
NUM_PRICE_FEATURES = 2**18

# Weights are stored as integer multiples of this unit, so their sums do not depend on summation order.
_WEIGHT_UNIT = 1e-6


def build_product_dataset(rows: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the latest record per site and product, with ``regular_price`` and a ``held_out`` flag."""
    products = get_latest_site_products(
        rows.withColumn("regular_price", regular_price()),
        listings,
        "name",
        "brand",
        "category",
        "regular_price",
    )
    columns = {
        "category": non_empty("category"),
        "held_out": F.expr("right(product_id, 1) IN ('0', '5')"),
    }
    return materialize(products.withColumns(columns), "products")


def _tokenize(*categorical_columns: str) -> Column:
    """Return the words in the product name, one term per categorical column, and a constant bias term."""
    categorical_terms = (
        F.concat_ws(":", F.lit(column), normalize_label(column))
        for column in categorical_columns
    )
    return F.concat(words("name"), F.array(*categorical_terms, F.lit("")))


def train_category_model(products: DataFrame, model_path: str) -> Outcome:
    """Train on name and brand, save the model, and add ``predicted`` and ``confidence`` to all products.

    The model is a sparse table of term weights. As in complement naive Bayes, which is robust to class imbalance,
    a term's weight for a category measures how much rarer it is across all other categories than overall.
    """
    training = products.filter("category IS NOT NULL AND NOT held_out")
    term_counts = (
        training.select("category", F.explode(_tokenize("brand")).alias("term"))
        .groupBy("term", "category")
        .count()
    )
    term_counts = materialize(term_counts, "term-counts")
    n_tokens, vocab_size = term_counts.agg(
        F.sum("count"), F.count_distinct("term")
    ).first()
    if not n_tokens:
        return Outcome(
            products.selectExpr(
                "*", "string(NULL) AS predicted", "double(NULL) AS confidence"
            ),
            {},
        )

    term_window = Window.partitionBy("term")
    log_ratio = f"ln((of_term + 1) / (of_term - count + 1)) + ln(1 - of_category / {n_tokens + vocab_size})"
    weights = (
        lookup(
            term_counts,
            term_counts.groupBy("category").agg(F.sum("count").alias("of_category")),
            "category",
        )
        .withColumn("of_term", F.sum("count").over(term_window))
        .selectExpr(
            "term",
            "category",
            "of_category",
            f"greatest(bigint(({log_ratio}) / {_WEIGHT_UNIT}), 0) AS weight",
        )
        .withColumn(
            "rank",
            F.row_number().over(
                term_window.orderBy(*map(F.desc, ("weight", "of_category", "category")))
            ),
        )
    )
    weights.filter("weight > 0 OR rank = 1").write.parquet(f"{model_path}/weights")

    predictions = predict_categories(products, model_path)
    metrics = predictions.filter("held_out").selectExpr(
        "count(category) AS n_held_out", "avg(int(predicted = category)) AS accuracy"
    )
    return Outcome.reported(predictions, metrics.first().asDict(), model_path)


def predict_categories(products: DataFrame, model_path: str) -> DataFrame:
    """Add the highest-scoring category as ``predicted``, using a model saved by :func:`train_category_model`.

    Common words have small weights for many categories, so products are first scored on each term's top-weighted
    categories. Only products whose prediction could still change are rescored at a greater depth.
    """
    weights = products.sparkSession.read.parquet(f"{model_path}/weights")
    products = products.withColumn("product", F.struct("site", "product_id"))
    unresolved = products
    depth = FIRST_DEPTH
    resolved_batches = []
    while True:
        predictions = materialize(
            _score_top_categories(unresolved, weights, depth), "categories"
        )
        resolved_batches.append(predictions.filter("is_safe").drop("is_safe"))
        if predictions.filter("NOT is_safe").isEmpty():
            return products.join(
                reduce(DataFrame.unionByName, resolved_batches), "product"
            ).drop("product")
        unresolved = products.join(
            predictions.filter("NOT is_safe"), "product", "left_semi"
        )
        depth = depth * 16


def _score_top_categories(
    products: DataFrame, weights: DataFrame, depth: int
) -> DataFrame:
    """Predict categories from each term's top ``depth`` weights; ``is_safe`` means the rest cannot change the result."""
    terms = products.select("product", F.explode(_tokenize("brand")).alias("term"))
    score_struct = "struct(score, of_category, category)"
    return (
        lookup(terms, weights.filter(F.col("rank") <= depth + 1), "term")
        .groupBy(
            "product",
            F.when(F.col("rank") <= depth, F.col("category")).alias("category"),
        )
        .agg(F.sum("weight").alias("score"), F.max("of_category").alias("of_category"))
        .groupBy("product")
        .agg(
            F.expr(
                f"sort_array(collect_list({score_struct}) FILTER (WHERE category IS NOT NULL), false) AS ranking"
            ),
            F.expr("sum(score) FILTER (WHERE category IS NULL) AS unread"),
        )
        .selectExpr(
            "product",
            "ranking[0].category AS predicted",
            f"1 / aggregate(ranking, 0D, (odds, each) -> odds + exp((each.score - ranking[0].score) * {_WEIGHT_UNIT}))"
            " AS confidence",
            "unread IS NULL OR ranking[0].score - nvl(get(ranking, 1).score, 0) > unread AS is_safe",
        )
    )


def train_price_model(
    products: DataFrame, model_path: str, n_features: int = NUM_PRICE_FEATURES
) -> Outcome:
    """Fit a ridge regression on log price, save it, and add ``predicted_price`` to all products.

    All terms are hashed into ``n_features`` features. The error metric is the mean of ``|ln(predicted / actual)|``;
    the baseline always predicts the median.
    """
    training = products.filter("regular_price IS NOT NULL AND NOT held_out").select(
        _tokenize("brand", "category").alias("terms"),
        F.log("regular_price").alias("label"),
    )
    n_samples, median, stddev = training.selectExpr(
        "count(*)", "percentile_approx(label, 0.5)", "stddev_pop(label)"
    ).first()
    if not n_samples:
        return Outcome(products.selectExpr("*", "double(NULL) AS predicted_price"), {})

    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=n_features
    )
    # Compensate for Spark dividing regParam by the standard deviation of the labels.
    reg_param = PRICE_REGULARIZATION * stddev / n_samples
    ridge = LinearRegression(
        regParam=reg_param, standardization=False, solver="l-bfgs", maxIter=25
    )
    PipelineModel([hashing_tf, ridge.fit(hashing_tf.transform(training))]).save(
        model_path
    )

    predictions = predict_prices(products, model_path)
    metrics = predictions.filter("held_out").selectExpr(
        "count(regular_price) AS n_held_out",
        "avg(abs(ln(predicted_price / regular_price))) AS error",
        f"avg(abs(ln(regular_price) - ({median}D))) AS baseline_error",
    )
    return Outcome.reported(predictions, metrics.first().asDict(), model_path)


def predict_prices(products: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_price`` using a model saved by :func:`train_price_model`."""
    predictions = PipelineModel.load(model_path).transform(
        products.withColumn("terms", _tokenize("brand", "category"))
    )
    return predictions.select(
        *products.columns,
        F.exp(round_score(F.col("prediction"))).alias("predicted_price"),
    )
