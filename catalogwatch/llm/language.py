"""Language identification with error-correcting output codes.

Every language has a codeword. Each bit splits the languages in two and has its own logistic classifier on
character n-grams. A text is assigned the language whose codeword has the lowest loss, with each bit weighted by
its classifier's accuracy on that language (the loss-weighted decoding of Escalera, Pujol and Radeva).
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogwatch.llm.arrays import unpacked
from catalogwatch.llm.sampling import count_labels, sample_per_label

UNDETERMINED = "und"
SAMPLE_ROWS = 8000

_FEATURE_BITS = 15
_MAX_NGRAM_LENGTH = 4
_LETTERS_PER_STEP = 1 << 16
_LETTERS_ONLY_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)
)
_MAX_EXHAUSTIVE_CODE_LANGUAGES = 6
_ROWS_PER_TRAINER = 1000
_EPOCHS = 3
_LEARNING_RATE = 0.5
_FRAGMENT_WORDS = 4


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language classifier.

    ``codewords`` (+1 or -1) and ``reliabilities`` are indexed by language and bit, and ``weights`` by n-gram and bit.
    """

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliabilities: np.ndarray

    @classmethod
    def fit(
        cls, examples: DataFrame, sample_rows: int = SAMPLE_ROWS
    ) -> "LanguageIdentifier":
        """Train on ``text`` and ``lang``, sampling at most ``sample_rows`` full texts split evenly across languages.

        Rows with no language or no letters are ignored, and duplicate rows count once. Any number of languages is
        supported, each with at least one text. Shards of the sample are trained in parallel and their weights averaged;
        a language with fewer texts than shards has its texts replicated. Empty input gives a model with no languages.
        """
        examples = examples.filter(F.col("text").cast("string").rlike(r"\p{L}"))
        examples = examples.select(
            F.col("lang").cast("string").alias("label"), F.col("text").cast("binary")
        )
        counts = count_labels(examples)
        languages = list(counts)
        codewords = make_codewords(len(counts))
        if len(languages) < 2:
            return cls(
                languages,
                codewords,
                np.zeros((1 << _FEATURE_BITS, 0), np.float32),
                codewords,
            )

        def train_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by([("draw", "ascending"), ("label", "ascending")])
            labels = [languages.index(label) for label in shard["label"].to_pylist()]
            weights, correct_counts = _train(
                shard["text"].to_pylist(), labels, codewords
            )
            return pa.table(
                {
                    "trainer": shard["trainer"][:1],
                    "weights": [weights.ravel()],
                    "hits": [correct_counts.ravel()],
                }
            )

        rows_per_language = max(sample_rows // len(languages), 1)
        n_trainers = -(
            -sum(min(count, rows_per_language) for count in counts.values())
            // _ROWS_PER_TRAINER
        )
        n_sampled = F.count("*").over(Window.partitionBy("label")).cast("int")
        sample = sample_per_label(examples, counts, rows_per_language).withColumn(
            "n_drawn", n_sampled
        )
        sample = sample.selectExpr(
            "*",
            f"explode(sequence(draw % {n_trainers}, {n_trainers - 1}, n_drawn)) AS trainer",
        )
        models = sample.groupBy("trainer").applyInArrow(
            train_shard, "trainer int, weights array<float>, hits array<float>"
        )
        models = models.toArrow().sort_by("trainer")
        weights = (
            unpacked(models, "weights")
            .reshape(len(models), -1, codewords.shape[1])
            .mean(axis=0)
        )
        correct_counts = (
            unpacked(models, "hits").reshape(len(models), *codewords.shape).sum(axis=0)
            + 1
        )
        return cls(
            languages,
            codewords,
            weights,
            correct_counts / correct_counts.sum(axis=1, keepdims=True),
        )

    def identify(self, text: Column, min_lead: float = 0.1) -> Column:
        """Return a struct of the predicted ``lang``, its ``score`` from 0 to 1, and an ``ambiguous`` flag.

        A prediction is ambiguous if the top two scores differ by less than ``min_lead``. If the text is null or has
        no letters, or the model has no languages, the result is :data:`UNDETERMINED` and ambiguous, with score 0.
        Exact ties go to the language whose name sorts first.
        """

        @F.arrow_udf("lang string, score double, ambiguous boolean")
        def identify_language(texts: pa.Array) -> pa.Array:
            predictions = [
                self._decode(value.as_py() or b"", min_lead) for value in texts
            ]
            return pa.array(
                predictions,
                pa.struct(
                    {
                        "lang": pa.string(),
                        "score": pa.float64(),
                        "ambiguous": pa.bool_(),
                    }
                ),
            )

        return identify_language(text.cast("binary"))

    def _decode(self, text: bytes, min_lead: float) -> tuple[str, float, bool]:
        text = text.decode(errors="replace")
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        indices, values = _extract_features(text)
        margins = values @ self.weights.take(indices, axis=0)
        losses = (self.reliabilities * np.logaddexp(0, -self.codewords * margins)).sum(
            axis=1, dtype=float
        )
        # Two codewords differ in about half their bits, so twice the mean loss is on the scale of log odds.
        scores = np.exp(2 * (losses.min() - losses))
        runner_up, best = np.sort(np.append(scores / scores.sum(), 0))[-2:]
        return (
            self.languages[losses.argmin()],
            float(best),
            bool(best - runner_up < min_lead),
        )


def make_codewords(n_languages: int) -> np.ndarray:
    """Build one +1/-1 codeword per language: an exhaustive code for a few languages, else a well-separated random one."""
    if n_languages <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        splits = np.arange(1, 2**n_languages // 2)
        return (2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1).astype(
            np.float32
        )
    rng = np.random.default_rng(0)
    n_bits = int(10 * np.log2(n_languages))
    balanced_code = np.tile(np.resize(np.float32([1, -1]), (n_languages, 1)), n_bits)
    codes = (rng.permuted(balanced_code, axis=0) for _ in range(50))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max()
    )


def _extract_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed byte n-grams of the lowercased letters, and the square roots of their relative frequencies."""
    letters = np.frombuffer(
        f" {text.lower()} ".encode().translate(_LETTERS_ONLY_TABLE), np.uint8
    )
    letters = letters[np.append(True, (letters[1:] != 0x20) | (letters[:-1] != 0x20))]
    counts = reduce(
        np.add,
        (
            _count_ngrams(letters[start:])
            for start in range(0, len(letters), _LETTERS_PER_STEP)
        ),
    )
    indices = np.flatnonzero(counts > 0)
    counts = counts[indices]
    return indices, np.sqrt(counts / counts.sum(), dtype=np.float32)


def _count_ngrams(letters: np.ndarray) -> np.ndarray:
    """Count the n-grams that start in the first chunk, by hash bucket. Chunking bounds memory use for long texts."""
    ngrams = [letters[: _LETTERS_PER_STEP + _MAX_NGRAM_LENGTH - 1].astype(np.uint32)]
    for length in range(1, _MAX_NGRAM_LENGTH):
        ngrams.append(ngrams[-1][:-1] << 8 | ngrams[0][length:])
    hashes = np.concatenate(
        [packed[:_LETTERS_PER_STEP] for packed in ngrams]
    ) * np.uint32(0x9E3779B1)
    return np.bincount(hashes >> (32 - _FEATURE_BITS), minlength=1 << _FEATURE_BITS)


def _train(
    texts: list[bytes], labels: list[int], codewords: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one classifier per bit with AdaGrad. Return the weights and the correct prediction counts by language and bit.

    Each text is used both in full and as a fragment of a few words, so that short texts are recognised too.
    """
    rng = np.random.default_rng(0)
    weights = np.zeros((1 << _FEATURE_BITS, codewords.shape[1]), np.float32)
    squared_grads = np.full_like(weights, 1e-4)
    correct_counts = np.zeros_like(codewords)
    for _ in range(_EPOCHS):
        for index in rng.permutation(len(texts)):
            text = texts[index].decode(errors="replace")
            bits = codewords[labels[index]]
            words = text.split()
            start = rng.integers(max(len(words) - _FRAGMENT_WORDS, 0) + 1)
            for features, values in map(
                _extract_features,
                (text, " ".join(words[start : start + _FRAGMENT_WORDS])),
            ):
                active_weights = weights.take(features, axis=0)
                margins = bits * (values @ active_weights)
                correct_counts[labels[index]] += margins > 0
                neg_grad = np.outer(values, bits * np.exp(-np.logaddexp(0, margins)))
                squared_grads[features] = accumulated = (
                    squared_grads.take(features, axis=0) + neg_grad**2
                )
                weights[features] = (
                    active_weights + _LEARNING_RATE * neg_grad / np.sqrt(accumulated)
                )
    return weights, correct_counts
