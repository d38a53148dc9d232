"""Result type and scoring helpers for model training."""

import json
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogwatch.sources.filesystem import FileSystem

log = logging.getLogger(__name__)

QUALITY_FILE = "quality.json"


def round_score(score: Column) -> Column:
    """Round a model score to six decimals, since later digits vary with task completion order."""
    return F.rint(score * 1e6) / 1e6


@dataclass(frozen=True)
class Outcome:
    """Training result: the ``scored`` rows and holdout metrics. ``quality`` is empty if there was no training data."""

    scored: DataFrame
    quality: dict[str, float | None]

    @classmethod
    def reported(
        cls, predictions: DataFrame, metrics: dict[str, float | None], model_path: str
    ) -> "Outcome":
        """Log the metrics, write them alongside the saved model, and return the outcome."""
        log.info("Held-out quality of %s: %s", model_path, metrics)
        FileSystem(predictions.sparkSession, model_path).write_text(
            f"{model_path}/{QUALITY_FILE}", json.dumps(metrics)
        )
        return cls(predictions, metrics)
