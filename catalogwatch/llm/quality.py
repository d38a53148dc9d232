"""Compression-based text quality scoring.

Good text compresses better with a Zstandard dictionary trained on good text than with one trained on bad
text. The bytes saved per byte of text are converted to a probability by a logistic regression fitted on
out-of-fold texts, which the dictionaries were not trained on.
"""

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogwatch.llm.documents import text_or_empty
from catalogwatch.llm.sampling import count_labels, sample_per_label
from catalogwatch.sources.workspace import (
    materialize,
    materialize_with_metrics,
    choose_task_count,
    temporary_tables,
)

SAMPLE_ROWS = 6000
DICTIONARY_BYTES = 110 * 1024
TRAINER_BYTES = 32 << 20

# Compress in chunks: further into a text, back-references to the text itself outweigh any dictionary.
_CHUNK_BYTES = 1024
_MIN_TRAINING_BYTES = 16 * _CHUNK_BYTES
_COMPRESSION_LEVEL = 3
_NUM_FOLDS = 3
# Smoothing term: for texts of about this size, a difference of a few bytes is noise.
_NOISE_BYTES = 128
_RIDGE_PENALTY = 0.1


@dataclass(frozen=True)
class QualityClassifier:
    """A quality model made of the (bad, good) compression ``dictionaries`` and the calibration ``coefficients``."""

    dictionaries: tuple[bytes, bytes]
    coefficients: tuple[float, float, float]

    @classmethod
    @temporary_tables()
    def fit(
        cls, docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS
    ) -> "QualityClassifier":
        """Fit on the documents for at most ``sample_rows`` rows of ``labels`` (``doc_id``, ``quality`` 0 or 1).

        Sampled texts are used in full. Other label values and labels without a matching document are ignored.
        Duplicate rows count once, and a document with both labels counts for both. If either label has no text, as
        with an empty table, every text is scored with the smoothed prior of label 1.
        """
        labels = labels.select("doc_id", F.col("quality").cast("int").alias("label"))
        labels = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)").distinct()
        counts = {0: 0, 1: 0} | count_labels(labels)
        prior = (counts[1] + 1) / (counts[0] + counts[1] + 2)
        prior_only_model = cls(
            (b"", b""), (float(np.log(prior / (1 - prior))), 0.0, 0.0)
        )
        if not all(counts.values()):
            return prior_only_model

        sampled_labels = F.broadcast(
            sample_per_label(labels, counts, max(sample_rows // 2, 1))
        )
        sample = docs.select(
            "doc_id", text_or_empty().cast("binary").alias("text")
        ).join(sampled_labels, "doc_id")
        sample = sample.groupBy("label", "draw").agg(F.max("text").alias("text"))
        sample, text_counts = materialize_with_metrics(
            sample,
            "quality-sample",
            **{
                f"n{label}": f"count_if(label = {label} AND text != X'')"
                for label in (0, 1)
            },
        )
        if not all(text_counts.values()):
            return prior_only_model

        *fold_dictionaries, dictionaries = _train_dictionary_pairs(
            _condense_chunks(_pieces(sample))
        )
        features = _calibration_features(
            F.col("text"), fold_dictionaries, F.col("draw") % _NUM_FOLDS
        )
        out_of_fold = np.array(
            sorted(sample.select("label", *features).collect()), float
        )
        coefficients = _calibrate(out_of_fold[:, 1:], out_of_fold[:, 0] == 1, prior)
        return cls(dictionaries, coefficients)

    def score(self, text: Column) -> Column:
        """Return the probability of label 1, computed from the full text. A null text is treated as empty."""
        features = _calibration_features(
            F.coalesce(text.cast("binary"), F.lit(b"")), [self.dictionaries], F.lit(0)
        )
        log_odds = sum(
            coefficient * feature
            for coefficient, feature in zip(self.coefficients, features)
        )
        return (1 + F.tanh(log_odds / 2)) / 2


def _pieces(texts: DataFrame) -> DataFrame:
    """Split each text into chunks (``piece``), keeping its ``label`` and replacing ``draw`` with its fold index."""
    offsets_expr = f"explode(sequence(1, octet_length(text), {_CHUNK_BYTES})) AS start"
    chunks = texts.filter("text != X''").selectExpr("*", offsets_expr)
    chunk_expr = f"substring(text, start, {_CHUNK_BYTES}) AS piece"
    return chunks.selectExpr(
        "label",
        f"draw % {_NUM_FOLDS} AS draw",
        "xxhash64(draw, start) AS lot",
        chunk_expr,
    )


def _train_dictionaries(chunks: DataFrame, *group: str) -> DataFrame:
    """Train one dictionary per ``label``, ``draw`` and ``group`` key, and return it in the ``text`` column."""

    def train(table: pa.Table) -> pa.Table:
        samples = sorted(
            table["piece"].to_pylist(), key=lambda chunk: (zlib.crc32(chunk), chunk)
        )
        # The trainer rejects very small inputs, so repeat the samples to reach the minimum size.
        samples *= -(-_MIN_TRAINING_BYTES // sum(map(len, samples)))
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES,
            samples,
            k=200,
            d=8,
            level=_COMPRESSION_LEVEL,
            split_point=1.0,
        )
        return table.select(["label", "draw"])[:1].append_column(
            "text", pa.array([dictionary.as_bytes()])
        )

    group = ["label", "draw", *group]
    partitioned = chunks.repartition(choose_task_count(chunks.sparkSession), *group)
    return partitioned.groupBy(*group).applyInArrow(
        train, "label int, draw int, text binary"
    )


def _condense_chunks(chunks: DataFrame) -> DataFrame:
    """Reduce the chunks until they fit in a single trainer.

    Oversized input is hash-partitioned across trainers, and the resulting dictionaries become the new chunks.
    """
    while (
        total_bytes := chunks.agg(F.sum(F.octet_length("piece"))).first()[0]
    ) > TRAINER_BYTES:
        bucketed = chunks.withColumn(
            "trainer",
            F.pmod(F.xxhash64("piece", "lot"), F.lit(total_bytes // TRAINER_BYTES)),
        )
        chunks = _pieces(
            materialize(_train_dictionaries(bucketed, "trainer"), "dictionaries")
        )
    return chunks


def _train_dictionary_pairs(chunks: DataFrame) -> list[tuple[bytes, bytes]]:
    """Train a (bad, good) dictionary pair with each fold held out in turn, followed by one pair on all folds."""
    held_out_fold = F.explode(
        F.array_remove(F.lit(list(range(_NUM_FOLDS + 1))), F.col("draw"))
    )
    rows = _train_dictionaries(chunks.withColumn("draw", held_out_fold)).collect()
    dictionaries = {(row.draw, row.label): bytes(row.text) for row in rows}
    return [
        tuple(dictionaries.get((fold, label), b"") for label in (0, 1))
        for fold in range(_NUM_FOLDS + 1)
    ]


def _calibration_features(
    text: Column, dictionary_pairs: list[tuple[bytes, bytes]], pair_index: Column
) -> list[Column]:
    """Return the calibration features: an intercept, the normalised compressed-size difference and an inverse length."""

    @F.arrow_udf("long")
    def bytes_saved(texts: pa.Array, pair_indices: pa.Array) -> pa.Array:
        compressors = [
            list(map(_make_compressor, dictionaries))
            for dictionaries in dictionary_pairs
        ]
        savings = (
            _bytes_saved(value.as_py(), *compressors[index])
            for value, index in zip(texts, pair_indices.to_pylist())
        )
        return pa.array(savings, pa.int64())

    smoothed_size = F.octet_length(text) + _NOISE_BYTES
    return [
        F.lit(1.0),
        100 * bytes_saved(text, pair_index) / smoothed_size,
        _NOISE_BYTES / smoothed_size,
    ]


def _make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    )


def _bytes_saved(
    text: bytes,
    bad_compressor: zstandard.ZstdCompressor,
    good_compressor: zstandard.ZstdCompressor,
) -> int:
    chunks = (
        text[start : start + _CHUNK_BYTES]
        for start in range(0, len(text), _CHUNK_BYTES)
    )
    return sum(
        len(bad_compressor.compress(chunk)) - len(good_compressor.compress(chunk))
        for chunk in chunks
    )


def _calibrate(
    features: np.ndarray, is_good: np.ndarray, prior: float
) -> tuple[float, float, float]:
    """Fit Platt scaling, reweighting the sample to match ``prior``, the fraction of good texts among all labels."""
    n_good, n_bad = is_good.sum(), (~is_good).sum()
    targets = np.where(is_good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    weights = len(is_good) * np.where(is_good, prior / n_good, (1 - prior) / n_bad)
    coefficients = np.zeros(features.shape[1])
    ridge = _RIDGE_PENALTY * np.eye(features.shape[1])
    rhs = (weights * (targets - 0.5)) @ features
    # Minimising the Jaakkola-Jordan quadratic bound converges even when the classes are separable.
    for _ in range(500):
        margins = np.abs(features @ coefficients).clip(min=1e-6)
        curvature = weights * np.tanh(margins / 2) / (2 * margins)
        coefficients = np.linalg.solve((features.T * curvature) @ features + ridge, rhs)
    return tuple(coefficients.tolist())
