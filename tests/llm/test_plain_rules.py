"""Tests for PII bootstrapping and leak detection against pure-Python references. All texts and handles are synthetic."""

import random
from collections import Counter, defaultdict
from itertools import groupby, pairwise, takewhile
from math import log, prod

import pytest

from catalogwatch.llm.decontamination import LeakRule, find_leaks
from catalogwatch.llm.pii import LEARNED_KIND, BootstrapConfig, find_personal_data
from tests.llm.corpora import create_df, prose


def count_token_contexts(tokenized_texts: list[list[str]]) -> dict[str, Counter]:
    """Count the context patterns around each non-alphabetic token. Assumes at most one such token per text."""
    contexts = defaultdict(Counter)
    for tokens in tokenized_texts:
        before = tuple(takewhile(str.isalpha, tokens))
        if len(before) < len(tokens):
            value, *after = tokens[len(before) :]
            contexts[value].update(
                ("before", before[-width:]) for width in (1, 2) if len(before) >= width
            )
            contexts[value].update(
                ("after", tuple(after[:width]))
                for width in (1, 2)
                if len(after) >= width
            )
    return contexts


def reference_learned_values(
    tokenized_texts: list[list[str]], config: BootstrapConfig
) -> set[str]:
    contexts = count_token_contexts(tokenized_texts)
    word_lists = [list(filter(str.isalpha, tokens)) for tokens in tokenized_texts]
    phrase_counts = Counter(
        phrase for words in word_lists for phrase in (*zip(words), *pairwise(words))
    )
    known_values = seeds = {
        value: 1.0 for value in contexts if value.endswith("@example.org")
    }
    total_confidence = 0.0
    while True:
        pattern_hits = defaultdict(list)
        for value, confidence in known_values.items():
            for pattern, count in contexts[value].items():
                pattern_hits[pattern].append(count * confidence)
        trusted_patterns = {
            pattern: confidence
            for pattern, hits in pattern_hits.items()
            if len(hits) >= config.min_support
            and (confidence := sum(hits) / (phrase_counts[pattern[1]] + 1))
            >= config.min_confidence
        }
        known_values = {
            value: 1
            - prod(
                1 - trusted_patterns[pattern]
                for pattern in counts.keys() & trusted_patterns
            )
            for value, counts in contexts.items()
            if sum(counts[pattern] for pattern in trusted_patterns) / counts.total()
            >= config.min_share
        } | seeds
        previous_total = total_confidence
        total_confidence = sum(known_values.values())
        if total_confidence - previous_total < 0.01:
            return known_values.keys() - seeds


def test_learned_identifiers_match_reference_bootstrap(spark):
    rng, config = random.Random(5), BootstrapConfig()
    addresses, handles = (
        [template % number for number in range(24)]
        for template in ("user%d@example.org", "hx%dq")
    )
    values_by_context = {
        "write to": addresses + handles[:5],
        "ping": handles[:5] * 3 + handles[5:9],
        "known as": handles[5:9] * 4 + handles[9:11],
        "see page": handles[:3] + handles[12:],
        "cc": addresses[:2] * 4 + handles[11:12],
    }
    lines = [
        f"{context} {value}"
        for context, values in values_by_context.items()
        for value in values
    ] + ["as good as to"] * 40
    texts = [f"{prose(rng, 4)} {line} {prose(rng, 4)}" for line in lines]
    learned = reference_learned_values([text.split() for text in texts], config)
    assert learned == set(handles[:11])

    results = find_personal_data(
        create_df(spark, list(enumerate(texts))), config
    ).collect()
    spans = {
        (row.doc_id, span.start, span.end)
        for row in results
        for span in row.spans
        if span.kind == LEARNED_KIND
    }
    assert spans == {
        (doc_id, text.index(value), text.index(value) + len(value))
        for doc_id, text in enumerate(texts)
        for value in learned.intersection(text.split())
    }


def trigrams(text: str) -> list[tuple]:
    words = text.split()
    return list(zip(words, words[1:], words[2:]))


def reference_leak_scores(
    texts: list[str], questions: list[str], rule: LeakRule
) -> dict[tuple[int, int], float]:
    """Return the BM25 score of each leaked pair. Assumes single-passage texts and 6-34 word questions with no answer."""
    items = list(map(trigrams, questions))
    doc_freq = Counter(term for item in items for term in set(item))
    mean_length = sum(map(len, items)) / len(items)

    def bm25_score(item: list[tuple], terms: set[tuple]) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * len(item) / mean_length)
        return sum(
            log((len(items) + 1) / (doc_freq[term] + 0.5), (len(items) + 1) / 1.5)
            * term_freq
            * 2.2
            / (term_freq + length_norm)
            for term, term_freq in Counter(item).items()
            if term in terms
        )

    def is_leak(item: list[tuple], terms: set[tuple]) -> bool:
        if bm25_score(item, terms) < min(
            rule.min_score, rule.min_copy_share * bm25_score(item, set(item))
        ):
            return False
        run_lengths = [
            len(list(run))
            for is_match, run in groupby(term in terms for term in item)
            if is_match
        ]
        rarest_matches = [
            term in terms
            for term in item
            if doc_freq[term] == min(map(doc_freq.get, item))
        ]
        overlap = min(
            sum(run_lengths) / len(item), sum(rarest_matches) / len(rarest_matches)
        )
        is_edited_copy = len(run_lengths) > 1 and overlap >= rule.min_overlap
        return (
            max(run_lengths) + 2 >= rule.min_run
            or sum(run_lengths) == len(item)
            or is_edited_copy
        )

    return {
        (doc_id, item_id): bm25_score(item, terms)
        for doc_id, terms in enumerate(set(trigrams(text)) for text in texts)
        for item_id, item in enumerate(items)
        if is_leak(item, terms)
    }


def test_leaks_match_brute_force_reference(spark):
    rng, rule = random.Random(2), LeakRule()
    prefixes = ["", "", prose(rng, 8), prose(rng, 15)]
    questions = [
        f"{prefix} {prose(rng, rng.randint(1 if prefix else 6, 19))}".strip()
        for prefix in prefixes * 15
    ]
    texts = []
    for _ in range(400):
        words, edit_rate = rng.choice(questions).split(), rng.choice([0, 0.05, 0.2])
        excerpt = (
            prose(rng, 1) if rng.random() < edit_rate else word
            for word in words[: rng.randint(3, 34)]
        )
        texts.append(" ".join([prose(rng, 30), *excerpt, prose(rng, 30)]))
    expected = reference_leak_scores(texts, questions, rule)
    assert 100 < len({doc_id for doc_id, _ in expected}) < 300

    items_df = spark.createDataFrame(
        list(enumerate(questions)), "item_id long, question string"
    )
    results = find_leaks(
        create_df(spark, list(enumerate(texts))), items_df, rule
    ).collect()
    assert {(row.doc_id, row.item_id): row.score for row in results} == pytest.approx(
        expected
    )
