"""Predict which products will be marked down in their listing's next snapshot."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogwatch.functions.prices import ONE_CENT
from catalogwatch.functions.text import normalize_label
from catalogwatch.learning.outcome import Outcome, round_score
from catalogwatch.operators.joins import lookup
from catalogwatch.operators.snapshots import (
    observations,
    product_timeline_window,
    build_snapshot_sequence,
)
from catalogwatch.sources.schemas import RUN_KEY
from catalogwatch.sources.workspace import materialize

# Smoothing pseudocounts for every brand: one price cut and nine non-cuts. Unseen brands use this prior alone.
PRIOR_CUTS, PRIOR_HOLDS = 1, 9
PRIOR_RISK = PRIOR_CUTS / (PRIOR_CUTS + PRIOR_HOLDS)

# Brand statistics are computed out of fold, so a product's own future prices never leak into its features.
NUM_FOLDS = 8

# One-hot discount depth (in 10% buckets off the highest price so far), plus price history and brand features.
_FEATURES = {
    **{f"depth_{bucket}": f"int(depth = {bucket})" for bucket in range(1, 10)},
    "just_cut": "int(last_move < 0)",
    "just_raised": "int(last_move > 0)",
    "cut_before": "int(n_cuts > 0)",
    "brand_odds": f"round(ln((brand_cuts + {PRIOR_CUTS}) / (brand_holds + {PRIOR_HOLDS})), 1)",
}


def build_price_observations(snapshots: DataFrame) -> DataFrame:
    """Return each priced observation with point-in-time features and the ``was_cut`` label (null if unknown).

    Observations from a listing's last two snapshots are flagged as ``held_out``.
    """
    product_window = product_timeline_window()
    price = F.col("sale_price")
    snapshot_splits = build_snapshot_sequence(snapshots).withColumn(
        "held_out",
        F.lead("next_stamp")
        .over(Window.partitionBy("prefix").orderBy("stamp"))
        .isNull(),
    )
    price_change = price - F.lag(price).over(product_window)
    is_in_next_snapshot = F.lead("stamp").over(product_window) == F.col("next_stamp")
    price_observations = (
        observations(snapshots, "brand", "list_price", "sale_price")
        .filter("sale_price > 0")
        .transform(lookup, snapshot_splits, RUN_KEY)
        .withColumn(
            "last_move",
            F.when(F.abs(price_change) > ONE_CENT, F.signum(price_change)).otherwise(0),
        )
        .select(
            *RUN_KEY,
            "product_id",
            "held_out",
            F.when(
                is_in_next_snapshot,
                price - F.lead(price).over(product_window) > ONE_CENT,
            ).alias("was_cut"),
            normalize_label("brand").alias("brand"),
            F.expr(f"pmod(hash(product_id), {NUM_FOLDS}) AS fold"),
            F.round(
                10
                - 10
                * price
                / F.max(F.greatest("list_price", price)).over(product_window)
            ).alias("depth"),
            "last_move",
            F.count_if(F.col("last_move") < 0).over(product_window).alias("n_cuts"),
        )
    )
    return materialize(price_observations, "situations")


def _out_of_fold_brand_stats(training: DataFrame) -> DataFrame:
    """For each brand and fold, count the price cuts and non-cuts in all other folds."""
    return (
        training.groupBy("brand", "fold")
        .agg(
            F.expr("count_if(was_cut) AS cuts"),
            F.expr("count_if(NOT was_cut) AS holds"),
        )
        .withColumn(
            "fold", F.expr(f"explode(array_remove(sequence(0, {NUM_FOLDS - 1}), fold))")
        )
        .groupBy("brand", "fold")
        .agg(F.sum("cuts").alias("brand_cuts"), F.sum("holds").alias("brand_holds"))
    )


def _with_features(price_observations: DataFrame, model_path: str) -> DataFrame:
    brand_stats = price_observations.sparkSession.read.parquet(f"{model_path}/brands")
    enriched = lookup(
        price_observations, brand_stats, ["brand", "fold"], "left"
    ).fillna(0, ["brand_cuts", "brand_holds"])
    return enriched.selectExpr(
        *price_observations.columns,
        *(f"{expr} AS {name}" for name, expr in _FEATURES.items()),
    )


def train_markdown_model(price_observations: DataFrame, model_path: str) -> Outcome:
    """Fit a logistic regression, save it, and return the held-out observations with their predicted ``risk``."""
    training = price_observations.filter("NOT held_out AND was_cut IS NOT NULL")
    held_out = price_observations.filter("held_out")
    if training.isEmpty():
        return Outcome(held_out.withColumn("risk", F.lit(PRIOR_RISK)), {})

    _out_of_fold_brand_stats(training).write.parquet(f"{model_path}/brands")
    # The features have low cardinality, so grouping identical rows leaves only a few thousand weighted rows to fit.
    weighted_rows = (
        _with_features(training, model_path)
        .groupBy(*_FEATURES, F.expr("double(was_cut) AS label"))
        .count()
    )
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    regression = LogisticRegression(
        weightCol="count", family="binomial", regParam=1e-3, maxIter=15
    )
    model = regression.fit(assembler.transform(materialize(weighted_rows, "training")))
    PipelineModel([assembler, model]).save(f"{model_path}/regression")

    predictions = predict_markdowns(held_out, model_path)
    labeled_predictions = predictions.filter("was_cut IS NOT NULL").selectExpr(
        "risk", "double(was_cut) AS label"
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(
        labeled_predictions
    )
    return Outcome.reported(predictions, {"area_under_roc": auc}, model_path)


def predict_markdowns(price_observations: DataFrame, model_path: str) -> DataFrame:
    """Add ``risk`` to :func:`build_price_observations` output using a model saved by :func:`train_markdown_model`."""
    predictions = PipelineModel.load(f"{model_path}/regression").transform(
        _with_features(price_observations, model_path)
    )
    return predictions.select(
        *price_observations.columns,
        round_score(vector_to_array("probability")[1]).alias("risk"),
    )
