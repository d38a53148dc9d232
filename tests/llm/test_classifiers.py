"""Tests for the language and quality classifiers, including accuracy on held-out texts."""

import math
import random

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from catalogwatch.llm import language, quality, queries
from catalogwatch.llm.language import LanguageIdentifier, make_codewords
from catalogwatch.llm.quality import QualityClassifier
from catalogwatch.llm.sampling import count_labels, sample_per_label
from tests.llm.corpora import SYLLABLES, to_multiset, create_df, prose

EXAMPLES_SCHEMA = "text string, lang string"
LABELS_SCHEMA = "doc_id long, quality int"


def apply_classifier(spark, classify, texts: list) -> list:
    predictions_df = spark.createDataFrame(zip(texts), "text string").select(
        classify(F.col("text"))
    )
    return [row[0] for row in predictions_df.collect()]


def shouted(rng: random.Random, n_words: int) -> str:
    """Generate synthetic low-quality text: uppercase words followed by exclamation marks."""
    return " ".join(f"{word.upper()}!!" for word in prose(rng, n_words).split())


@pytest.fixture(scope="module")
def identifier(spark) -> LanguageIdentifier:
    rng = random.Random(0)
    rows = [(prose(rng, 40, lang), lang) for lang in SYLLABLES for _ in range(25)]
    edge_case_rows = [
        (None, "north"),
        ("123", "digits"),
        (prose(rng, 9), None),
        *rows[:1] * 50,
    ]
    return LanguageIdentifier.fit(
        create_df(spark, rows + edge_case_rows, EXAMPLES_SCHEMA)
    )


def test_identifies_language_of_short_and_very_long_texts(spark, identifier):
    rng = random.Random(1)
    cases = [
        (prose(rng, n_words, lang), lang)
        for lang in SYLLABLES
        for n_words in (3, 30, 50_000)
    ]
    cases.append(
        (f"{prose(rng, 500, 'north')} {prose(rng, 20_000, 'south')}".upper(), "south")
    )
    predictions = apply_classifier(
        spark, identifier.identify, [text for text, _ in cases]
    )
    assert [pred.lang for pred in predictions] == [lang for _, lang in cases]
    assert all(0.5 < pred.score <= 1 and not pred.ambiguous for pred in predictions)


def test_texts_without_letters_are_undetermined(spark, identifier):
    assert identifier.languages == sorted(SYLLABLES)
    assert to_multiset(
        apply_classifier(spark, identifier.identify, [None, "", " 12 ½ _ !"])
    ) == {("und", 0.0, True): 3}


def test_mixed_language_text_is_ambiguous(spark, identifier):
    north, south = (
        prose(random.Random(2), 200, lang).split() for lang in ("north", "south")
    )
    predictions = apply_classifier(
        spark,
        identifier.identify,
        [" ".join(north[:split] + south[split:]) for split in range(201)],
    )
    ambiguous_splits = [
        split for split, pred in enumerate(predictions) if pred.ambiguous
    ]
    assert ambiguous_splits and all(60 < split < 140 for split in ambiguous_splits)


@pytest.mark.parametrize(
    ("rows", "verdict"),
    [([], ("und", 0.0, True)), ([("abc", "only")], ("only", 1.0, False))],
)
def test_fit_with_fewer_than_two_languages(spark, rows, verdict):
    assert apply_classifier(
        spark,
        LanguageIdentifier.fit(create_df(spark, rows, EXAMPLES_SCHEMA)).identify,
        ["word"],
    ) == [verdict]


def test_identifies_many_languages_with_random_codewords(spark):
    rng = random.Random(3)
    alphabets = {
        f"l{i}": rng.sample("abcdefghijklmnopqrstuvwxyz", 6) + [" "] for i in range(12)
    }
    rows = [
        ("".join(rng.choices(letters, k=200)), lang)
        for _ in range(11)
        for lang, letters in alphabets.items()
    ]
    model = LanguageIdentifier.fit(create_df(spark, rows[12:], EXAMPLES_SCHEMA))
    assert [
        pred.lang
        for pred in apply_classifier(
            spark, model.identify, [text for text, _ in rows[:12]]
        )
    ] == list(alphabets)


@pytest.mark.parametrize(
    ("n_languages", "distance"), [(2, 1), (4, 4), (6, 16), (7, 10), (100, 15)]
)
def test_codewords_meet_minimum_hamming_distance(n_languages, distance):
    codewords = make_codewords(n_languages)
    assert (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(n_languages, 1)
    ].min() >= distance
    assert (np.ptp(codewords, axis=0) == 2).all()


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.language_id(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang_pred = lang))")
        .first()[0]
        >= 0.98
    )


def test_quality_accuracy_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.quality_scores(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    metrics_df = predictions_df.filter("held_out").selectExpr(
        "avg(int(predicted = quality))", "avg(pow(score - quality, 2))"
    )
    accuracy, mse = metrics_df.first()
    assert accuracy >= 0.95 and mse <= 0.04


@pytest.mark.parametrize("n_each", [4, 60])
def test_quality_classifier_fits_small_and_large_dirty_datasets(spark, n_each):
    rng = random.Random(n_each)
    rows = [
        (doc_id, (shouted, prose)[doc_id % 2](rng, 150)) for doc_id in range(2 * n_each)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id, _ in rows] + [
        (0, 0),
        (None, 1),
        (1, None),
        (900, 1),
        (901, 0),
        (2, 7),
    ]
    classifier = QualityClassifier.fit(
        create_df(spark, [*rows, rows[0], (900, None)]),
        create_df(spark, labels, LABELS_SCHEMA),
    )

    good = [prose(rng, 100), prose(rng, 50_000)]
    bad = [shouted(rng, 100), prose(rng, 300) + shouted(rng, 50_000)]
    *scores, null_score, empty_score = apply_classifier(
        spark, classifier.score, [*good, *bad, None, ""]
    )
    assert [score >= 0.5 for score in scores] == [True, True, False, False]
    assert 0 <= null_score == empty_score <= 1


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 1), (9, 0)], 0.5)]
)
def test_quality_score_is_constant_when_a_class_is_missing(spark, labels, score):
    classifier = QualityClassifier.fit(
        create_df(spark, [(1, "a"), (2, "b")]), create_df(spark, labels, LABELS_SCHEMA)
    )
    assert apply_classifier(
        spark, classifier.score, ["any text", None]
    ) == pytest.approx([score, score])


def test_samples_are_bounded_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr(
        "id", "CASE WHEN id < 7 THEN 'rare' WHEN id > 20 THEN 'common' END AS label"
    )
    sample = to_multiset(sample_per_label(df, count_labels(df), 100))
    assert to_multiset((label,) for _, label, _ in sample) == {
        ("rare",): 7,
        ("common",): 100,
    }
    assert sample == to_multiset(
        sample_per_label(df.repartition(3), count_labels(df), 100)
    )


def test_duplicates_do_not_displace_distinct_rows_from_sample(spark):
    df = spark.range(200_000).selectExpr("least(id, 5) AS text", "'only' AS label")
    assert sample_per_label(df, count_labels(df), 10).count() == 6


def test_rare_language_is_replicated_to_every_trainer(spark, monkeypatch):
    monkeypatch.setattr(language, "_ROWS_PER_TRAINER", 10)
    row_counts = []
    original_unpacked = language.unpacked
    monkeypatch.setattr(
        language,
        "unpacked",
        lambda table, name: row_counts.append(len(table))
        or original_unpacked(table, name),
    )
    rng = random.Random(4)
    rows = [(prose(rng, 40, lang), lang) for lang in ["north", "south"] * 20 + ["east"]]
    model = LanguageIdentifier.fit(create_df(spark, rows, EXAMPLES_SCHEMA))
    assert (
        row_counts[0] == 5
        and apply_classifier(spark, model.identify, [prose(rng, 30, "east")])[0].lang
        == "east"
    )


def test_count_labels_supports_high_cardinality(spark):
    assert len(count_labels(spark.range(1500).toDF("label"))) == 1500


def test_decoding_matches_weighted_loss_reference_and_breaks_ties_by_name(
    spark, identifier
):
    text = "skør cióndo thing"
    ngrams, values = language._extract_features(text)
    margins = [
        sum(float(value * weights[ngram]) for ngram, value in zip(ngrams, values))
        for weights in identifier.weights.T
    ]
    odds = [
        math.exp(
            -2
            * sum(
                reliability * math.log1p(math.exp(-bit * margin))
                for bit, reliability, margin in zip(*lang_params, margins)
            )
        )
        for lang_params in zip(identifier.codewords, identifier.reliabilities)
    ]
    [prediction] = apply_classifier(spark, identifier.identify, [text])
    assert prediction[:2] == (
        identifier.languages[np.argmax(odds)],
        pytest.approx(max(odds) / sum(odds), rel=1e-4),
    )
    zero_weight_model = LanguageIdentifier(
        ["a", "b"], make_codewords(2), 0 * identifier.weights[:, :1], np.ones((2, 1))
    )
    assert apply_classifier(spark, zero_weight_model.identify, [text]) == [
        ("a", 0.5, True)
    ]


def test_training_covers_end_of_long_texts_and_scores_match_compression_reference(
    spark, monkeypatch
):
    monkeypatch.setattr(quality, "TRAINER_BYTES", 2 << 20)
    rng = random.Random(5)
    rows = [
        (doc_id, f"{'.' * 400_000} {(shouted, prose)[doc_id % 2](rng, 3000)}")
        for doc_id in range(12)
    ]
    labels_df = create_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(12)], LABELS_SCHEMA
    )
    classifier = QualityClassifier.fit(create_df(spark, rows), labels_df)
    texts = [shouted(rng, 300), prose(rng, 300)]
    savings = []
    for text in map(str.encode, texts):
        compress_bad, compress_good = (
            zstandard.ZstdCompressor(
                3, zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
            ).compress
            for dictionary in classifier.dictionaries
        )
        chunks = [text[start : start + 1024] for start in range(0, len(text), 1024)]
        savings.append(
            (
                sum(
                    len(compress_bad(chunk)) - len(compress_good(chunk))
                    for chunk in chunks
                ),
                len(text) + 128,
            )
        )
    assert savings[0][0] < 0 < savings[1][0]
    logits = [
        np.dot(classifier.coefficients, [1, 100 * bytes_saved / size, 128 / size])
        for bytes_saved, size in savings
    ]
    assert apply_classifier(spark, classifier.score, texts) == pytest.approx(
        [(1 + math.tanh(logit / 2)) / 2 for logit in logits]
    )


@pytest.mark.parametrize("rows", [[], [(1, "a"), (2, "b")]])
def test_quality_classifier_handles_empty_or_tiny_training_data(spark, rows):
    classifier = QualityClassifier.fit(
        create_df(spark, rows), create_df(spark, [(1, 1), (2, 0)], LABELS_SCHEMA)
    )
    assert apply_classifier(spark, classifier.score, [""]) == pytest.approx(
        [0.5], abs=0.2
    )
