"""Tests for benchmark leak detection, and for block-max WAND against brute-force scoring. Items are synthetic."""

import random
from math import log

import numpy as np
import pytest

from catalogwatch.llm import queries
from catalogwatch.llm.arrays import mix_hash64
from catalogwatch.llm.bm25 import Bm25Index
from catalogwatch.llm.decontamination import drop_contaminated, find_leaks
from tests.llm.corpora import to_multiset, create_df, prose

ITEMS_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("threshold", [0.05, 0.8, 1.5, 2.5])
def test_wand_retrieves_all_items_above_threshold(threshold):
    rng = np.random.default_rng(0)
    items = [
        rng.zipf(1.3, rng.integers(0, 30)).clip(max=200).tolist() for _ in range(400)
    ]
    index = Bm25Index([mix_hash64(np.array(item, np.uint64)) for item in items])
    avg_length = sum(map(len, items)) / len(items)

    def idf(doc_freq: int) -> float:
        return log(1 + (len(items) - doc_freq + 0.5) / (doc_freq + 0.5))

    for _ in range(20):
        query = rng.zipf(1.2, 40).clip(max=300).tolist()
        weights = {
            term: idf(sum(term in item for item in items)) / idf(1)
            for term in set(query)
        }
        scores = [
            sum(
                weight
                * item.count(term)
                * 2.2
                / (item.count(term) + 1.2 * (0.25 + 0.75 * len(item) / avg_length))
                for term, weight in weights.items()
            )
            for item in items
        ]
        _, terms = index.known_terms(mix_hash64(np.array(query, np.uint64)))
        expected = {
            item_id: score for item_id, score in enumerate(scores) if score >= threshold
        }
        assert dict(index.search(terms, threshold)) == pytest.approx(expected)


@pytest.mark.parametrize("index_bytes", [1 << 20, 3000])
def test_detects_injected_items_regardless_of_position_or_formatting(
    spark, index_bytes
):
    rng = random.Random(0)
    items = [
        (item_id, prose(rng, 20, "south"), prose(rng, 2, "north"))
        for item_id in range(20)
    ]
    items += [
        (20, prose(rng, 900), None),
        (21, prose(rng, 8), prose(rng, 30)),
        (22, *items[0][1:]),
        items[1],
    ]
    items += [(23, None, None), (24, "", "yes")]
    edited_words = items[2][1].split()
    edited_words[9] = "other"
    contaminated_docs = {
        1: (f"{prose(rng, 50)} {items[0][1]} {items[0][2]}", [0, 22]),
        2: (items[1][1].upper().replace(" ", ",\n“"), [1]),
        3: (f"{prose(rng, 250)} {' '.join(edited_words)} {prose(rng, 250)}", [2]),
        4: (f"{prose(rng, 200_000)} {items[3][1]}", [3]),
        5: (" ".join(items[20][1].split()[400:480]), [20]),
        6: (f"{prose(rng, 10)} {items[21][2]}", [21]),
        None: (f"{items[4][1]}. {items[5][1]}", [4, 5]),
        **{
            100 + offset: (f"{prose(rng, offset)} {items[6][1]}", [6])
            for offset in range(0, 300, 7)
        },
    }
    fragmented_text = f" {prose(rng, 300)} ".join(
        " ".join(items[7][1].split()[i : i + 5]) for i in range(0, 20, 5)
    )
    clean_docs = [
        (10, None),
        (11, ""),
        (12, prose(rng, 3000, "south")),
        (13, fragmented_text),
        (14, "yes"),
        (14, "yes"),
        (1, "x"),
    ]
    docs_df = create_df(
        spark,
        [(doc_id, text) for doc_id, (text, _) in contaminated_docs.items()]
        + clean_docs,
    )

    leaks_df = find_leaks(
        docs_df, create_df(spark, items, ITEMS_SCHEMA), index_bytes=index_bytes
    )
    expected = [
        (doc_id, item_id)
        for doc_id, (_, item_ids) in contaminated_docs.items()
        for item_id in item_ids
    ]
    assert to_multiset(leaks_df.select("doc_id", "item_id")) == to_multiset(expected)
    overlaps_df = (
        leaks_df.filter("item_id < 3")
        .orderBy("item_id")
        .select("question_overlap", "answer_overlap")
    )
    assert overlaps_df.collect() == [(1.0, 1.0), (1.0, 0.0), (15 / 18, 0.0)]
    clean_df = drop_contaminated(docs_df, create_df(spark, items, ITEMS_SCHEMA))
    assert clean_df.columns == docs_df.columns and to_multiset(
        clean_df.select("doc_id", "text")
    ) == to_multiset(clean_docs)


@pytest.mark.parametrize("items", [[], [(1, None, "no")]])
def test_keeps_all_documents_when_no_items_are_usable(spark, items):
    assert (
        drop_contaminated(
            create_df(spark, [(1, "no no no"), (2, None)]),
            create_df(spark, items, ITEMS_SCHEMA),
        ).count()
        == 2
    )


def test_empty_input_returns_no_leaks(spark):
    assert (
        find_leaks(
            create_df(spark, []),
            create_df(spark, [(1, "a b c d e f", None)], ITEMS_SCHEMA),
        ).collect()
        == []
    )


def test_query_flags_sample_documents_sharing_an_8gram_with_an_item(spark, sample_dir):
    def extract_ngrams(text: str) -> set:
        words = text.split()
        return set(zip(*(words[offset:] for offset in range(8))))

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(row.question)
            for row in queries.read_benchmark_items(spark, sample_dir).collect()
        )
    )
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    actual_df = queries.benchmark_contamination(spark, sample_dir).select(
        "doc_id", "contaminated"
    )
    assert to_multiset(actual_df) == to_multiset(
        (row.doc_id, bool(extract_ngrams(row.text) & benchmark_ngrams)) for row in docs
    )


def test_detects_short_excerpts_of_long_items(spark):
    rng = random.Random(1)
    question = prose(rng, 8)
    answer_words = prose(rng, 900, "north").split()
    items = [
        (0, question, " ".join(answer_words)),
        *((item_id, prose(rng, 9, "south"), "a") for item_id in range(1, 100)),
    ]
    excerpts = [
        question,
        *(" ".join(answer_words[start : start + 13]) for start in (*range(40), 887)),
    ]
    docs = [
        (doc_id, f"{prose(rng, 20, 'east')} {excerpt}")
        for doc_id, excerpt in enumerate(excerpts)
    ]
    too_short_doc = (-1, " ".join(answer_words[:12]))
    leaks_df = find_leaks(
        create_df(spark, [*docs, too_short_doc]), create_df(spark, items, ITEMS_SCHEMA)
    )
    assert to_multiset(leaks_df.select("doc_id", "item_id")) == to_multiset(
        (doc_id, 0) for doc_id, _ in docs
    )


def test_reports_metrics_from_passage_with_highest_question_overlap(spark):
    rng = random.Random(2)
    question = prose(rng, 100, "south")
    docs_df = create_df(
        spark,
        [
            (offset, f"{prose(rng, offset)} {question}")
            for offset in range(150, 250, 10)
        ],
    )
    leaks_df = find_leaks(
        docs_df, create_df(spark, [(1, question, None)], ITEMS_SCHEMA)
    )
    assert to_multiset(leaks_df.select("question_overlap")) == {(1.0,): 10}


@pytest.mark.parametrize(
    "n_words, n_templated, n_others",
    [(10, 1000, 2000), (16, 200, 0), (36, 1500, 0), (3, 5, 5)],
)
def test_flags_templated_items_but_not_the_template_alone(
    spark, n_words, n_templated, n_others
):
    rng = random.Random(3)
    template = prose(rng, n_words - 1, "south")
    questions = [f"{template} town{i}?" for i in range(n_templated)]
    docs = [
        (doc_id, f"{prose(rng, 20)} {question} {prose(rng, 20)}")
        for doc_id, question in enumerate(questions)
    ]
    docs += [(-1, template), (-2, f"{template} nowhere?")]
    questions += [prose(rng, n_words, "north") for _ in range(n_others)]
    leaks_df = find_leaks(
        create_df(spark, docs),
        create_df(spark, list(enumerate(questions)), "item_id long, question string"),
    )
    assert leaks_df.count() == n_templated
    assert to_multiset(leaks_df.select("doc_id", "item_id")) == to_multiset(
        (i, i) for i in range(n_templated)
    )
    assert leaks_df.filter("score >= 2.5").isEmpty()


def test_detects_templated_question_or_answer_independently(spark):
    rng = random.Random(4)
    question = prose(rng, 9, "south")
    answer = prose(rng, 15, "north")
    items = [
        (item_id, f"{question} town{item_id}", f"{answer} river{item_id}")
        for item_id in range(200)
    ]
    docs = [(1, items[1][1]), (2, items[2][2]), (3, f"{question} {answer}")]
    leaks_df = find_leaks(create_df(spark, docs), create_df(spark, items, ITEMS_SCHEMA))
    assert to_multiset(leaks_df.select("doc_id", "item_id")) == to_multiset(
        [(1, 1), (2, 2)]
    )


def test_template_is_not_flagged_when_all_items_share_an_answer(spark):
    rng = random.Random(5)
    question = prose(rng, 9, "south")
    answer = prose(rng, 15, "north")
    items = [(item_id, f"{question} town{item_id}", answer) for item_id in range(200)]
    leaks_df = find_leaks(
        create_df(spark, [(1, items[1][1]), (2, question)]),
        create_df(spark, items, ITEMS_SCHEMA),
    )
    assert to_multiset(leaks_df.select("doc_id", "item_id")) == to_multiset([(1, 1)])


@pytest.mark.parametrize("n_words", [240, 1200])
def test_question_spanning_multiple_passages_is_verified_in_full(spark, n_words):
    rng = random.Random(6)
    question_words = [f"word{i}" for i in range(n_words)]
    answer = prose(rng, 400, "north")
    edited_words = [
        "other" if i % 12 == 11 else word for i, word in enumerate(question_words)
    ]
    excerpts = [[*question_words, answer], edited_words, edited_words[: n_words // 2]]
    docs = [
        (doc_id, " ".join([prose(rng, 700), *excerpt, prose(rng, 700)]))
        for doc_id, excerpt in enumerate(excerpts)
    ]
    leaks_df = find_leaks(
        create_df(spark, docs).coalesce(1),
        create_df(spark, [(1, " ".join(question_words), answer)], ITEMS_SCHEMA),
    )
    overlaps = sorted(
        to_multiset(leaks_df.select("doc_id", "question_overlap", "answer_overlap"))
    )
    assert overlaps == [(0, 1.0, 1.0), (1, 0.75 * n_words / (n_words - 2), 0.0)]


def test_sharded_index_matches_unsharded_scores_and_scans_documents_once(
    spark, monkeypatch
):
    rng = random.Random(7)
    template = prose(rng, 15, "south")
    items = [(item_id, f"{template} town{item_id}", None) for item_id in range(12)]
    items += [
        (item_id, prose(rng, 2 * item_id - 19, "north"), prose(rng, 4))
        for item_id in range(12, 40)
    ]
    rows = [(-1, template), *((item_id, question) for item_id, question, _ in items)]
    items = create_df(
        spark, [*items, items[0], (None, *items[1][1:]), (41, "", "yes")], ITEMS_SCHEMA
    ).coalesce(2)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = create_df(spark, rows).coalesce(2)
    unsharded_scores = {
        (row.doc_id, row.item_id): row.score
        for row in find_leaks(docs_df, items).collect()
    }
    original_collect = type(docs_df).collect
    collected_columns = []
    with monkeypatch.context() as patch:
        patch.setattr(
            type(docs_df),
            "collect",
            lambda df: collected_columns.extend(df.columns) or original_collect(df),
        )
        sharded_df = find_leaks(
            docs_df.mapInArrow(count_rows, docs_df.schema), items, index_bytes=2000
        )
    sharded_scores = {
        (row.doc_id, row.item_id): row.score for row in sharded_df.collect()
    }
    assert sharded_scores == pytest.approx(
        unsharded_scores
    ) and sharded_df.count() == len(unsharded_scores)
    assert sharded_scores.keys() >= {(1, None), *((i, i) for i in range(40))}
    assert rows_read.value == len(rows) and "question" not in collected_columns


def test_sharded_index_without_terms_returns_no_leaks(spark):
    items_df = create_df(
        spark, [(item_id, None, f"no{item_id}") for item_id in range(4)], ITEMS_SCHEMA
    )
    assert (
        find_leaks(
            create_df(spark, [(1, "no1 no2 no3")]), items_df, index_bytes=10
        ).collect()
        == []
    )


def test_flags_short_and_cjk_questions_but_not_common_phrases(spark):
    prefix = "Which of the following statements is true about"
    filler = prose(random.Random(8), 40)
    items = [
        (1, "中国的首都是哪一座城市，它有多少人口？", None),
        (2, "Define photosynthesis.", None),
        (3, "What is it?", "A barn owl"),
        (4, f"{prefix} enzymes?", None),
        (5, f"{prefix} ocean tides?", "The moon causes them"),
        (6, "How many of the people who live in Lima fish?", None),
        (7, "Mitochondria?", None),
    ]
    contaminated_cases = [
        (1, items[0][1]),
        (1, f"今天的问题{items[0][1]}请回答。"),
        (2, "define photosynthesis"),
        (2, f"{filler} Define photosynthesis. {filler}"),
        (3, "What is it?"),
        (3, f"{filler} what is it - it is a barn owl {filler}"),
        (4, f"{filler} {prefix.upper()} enzymes {filler}"),
        (7, f"{filler} Mitochondria?"),
    ]
    clean_texts = [
        f"{filler} I wonder what is it that keeps them going. {filler}",
        f"What is it? she asked. {filler} A barn owl flew by.",
        f"{prefix} your last holiday? Tell us.",
        f"How many of the people who live in this street own a car? {filler}",
        f"{filler} cells have mitochondria",
        "中国的河流很多，它们都很长。",
    ]
    docs_df = create_df(
        spark,
        list(enumerate([*(text for _, text in contaminated_cases), *clean_texts])),
    )
    leaks_df = find_leaks(docs_df, create_df(spark, items, ITEMS_SCHEMA))
    assert to_multiset(leaks_df.select("doc_id", "item_id")) == to_multiset(
        enumerate(item_id for item_id, _ in contaminated_cases)
    )
