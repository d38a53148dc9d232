"""Tests for the corpus pipeline stages, run in sequence. All PII in these documents is synthetic."""

import random

import pytest

import corpus_pipeline
from catalogwatch.sources.workspace import materialize
from tests.llm.corpora import SYLLABLES, create_df, prose

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = prose(random.Random(1), 25)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    rng = random.Random(0)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    clean_docs = [
        (prose(rng, 60, language), language)
        for language in SYLLABLES
        for _ in range(10)
    ]
    edge_cases = {
        100: (None, "west"),
        101: ("12 34", None),
        102: clean_docs[0],
        103: (clean_docs[35][0].upper(), "west"),
        104: (f"{prose(rng, 50)} {BENCHMARK_ITEM}", "west"),
        105: (f"{prose(rng, 50)} kim@example.org", "west"),
        106: (prose(rng, 20_000, "east"), None),
    }
    rows = [
        (doc_id, text, language, (None, "a", "b")[doc_id % 3], text and len(text))
        for doc_id, (text, language) in [
            *enumerate(clean_docs),
            (1, clean_docs[1]),
            *edge_cases.items(),
        ]
    ]
    create_df(spark, rows, DOCS_SCHEMA).write.parquet(f"{corpus_dir}/documents.parquet")
    create_df(
        spark, [(1, BENCHMARK_ITEM), (2, None)], "item_id long, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_transforms_rows_and_preserves_schema(spark, data_dir):
    docs, dropped_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs, data_dir))
        assert result_df.dtypes == docs.dtypes
        dropped_ids[name] = sorted(
            row.doc_id
            for row in docs.select("doc_id")
            .exceptAll(result_df.select("doc_id"))
            .collect()
        )
        docs = result_df
    assert list(dropped_ids.values()) == [[100, 101], [1, 102, 103], [104], []]
    rows = {row.doc_id: row for row in docs.collect()}
    assert rows[105].text.endswith(" <EMAIL>") and rows[105].n_chars == len(
        rows[105].text
    )
    assert rows[106].lang == "east"


def test_mix_upsamples_clean_documents_to_150_percent_of_word_count(spark, data_dir):
    pieces = corpus_pipeline.run(spark, data_dir).collect()
    assert {piece.doc_id for piece in pieces} == {*range(40), 105, 106}
    assert sum(len(piece.text.split()) for piece in pieces) == pytest.approx(
        1.5 * (40 * 60 + 51 + 20_000), abs=1
    )
    assert not any("@" in piece.text for piece in pieces)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_empty_input_returns_no_rows(spark, data_dir, stage):
    assert (
        dict(corpus_pipeline.STAGES)[stage](
            spark, create_df(spark, [], DOCS_SCHEMA), data_dir
        ).collect()
        == []
    )


def test_language_filter_without_labels_drops_only_texts_without_letters(
    spark, data_dir
):
    docs = create_df(
        spark,
        [(1, "word", None, None, None), (2, "?", None, None, None), (None,) * 5],
        DOCS_SCHEMA,
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_identified_languages(
            spark, docs, data_dir
        ).collect()
    ] == [1]
