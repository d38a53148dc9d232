"""Tests for PII detection against reference regexes. All addresses, numbers and handles are synthetic."""

import hashlib
import random
import re

import pytest

from catalogwatch.llm import pii, queries
from catalogwatch.llm.pii import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.corpora import to_multiset, create_df, prose


def digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def is_card(text: str) -> bool:
    luhn_terms = (
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(digits(text)))
    )
    return 12 <= len(digits(text)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: all(int(octet) <= 255 for octet in text.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
}


def reference_spans(text: str | None) -> tuple:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match.group())
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def test_seed_spans_are_leftmost_valid_matches(spark):
    rng = random.Random(0)
    fragments = [
        *"@.-+ ()01a😀é\n",
        "a@b.c",
        "10.0.0.1",
        "256",
        "007",
        "4111 1111 1111 1111",
        "+1 (555) 010-0199",
        "0000",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)]
    texts += [None, "", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8"]
    rows = [*enumerate(texts), (0, texts[0]), (None, "x@y.z"), (1, "x@y.z")]
    results = find_personal_data(create_df(spark, rows)).collect()
    seeds = [
        (row.doc_id, tuple(span for span in row.spans if span.kind != pii.LEARNED_KIND))
        for row in results
    ]
    assert to_multiset(seeds) == to_multiset(
        (doc_id, reference_spans(text)) for doc_id, text in rows
    )
    for row in results:
        for learned in (span for span in row.spans if span.kind == pii.LEARNED_KIND):
            assert [
                span
                for span in row.spans
                if span.start < learned.end and learned.start < span.end
            ] == [learned]


def test_handles_long_character_runs_and_many_matches(spark):
    texts = [
        "a" * 300_000 + " 1",
        "1 " * 200_000,
        "7" * 300_000,
        "x@y" + ".z" * 100_000,
        "é x@y.z " * 20_000,
    ]
    redacted = (
        redact_personal_data(create_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in redacted] == [
        *texts[:3],
        "<EMAIL>",
        "é <EMAIL> " * 20_000,
    ]


@pytest.fixture(scope="module")
def chained_rows() -> list[tuple]:
    """Rows where seed emails support "write to", which finds three handles; those support "ping", which finds a fourth."""
    rng = random.Random(1)
    lines = [f"Write to: user{number}@example.org" for number in range(12)]
    lines += [f"write to @handle{number}" for number in range(3)] + [
        f"ping @handle{number}" for number in range(4)
    ]
    lines += ["seen as @handle3", "go to page 12345", "part A-77123"] + [
        "to be or not to be"
    ] * 20
    return [
        (doc_id, f"{prose(rng, 5)} {line} {prose(rng, 5)}")
        for doc_id, line in enumerate(lines)
    ]


def collect_learned_values(
    spark, rows: list[tuple], config: BootstrapConfig
) -> list[str]:
    results = find_personal_data(create_df(spark, rows), config).collect()
    texts = dict(rows)
    learned = [
        (row.doc_id, span)
        for row in results
        for span in row.spans
        if span.kind == pii.LEARNED_KIND
    ]
    return sorted(texts[doc_id][span.start : span.end] for doc_id, span in learned)


def test_bootstrap_learns_identifiers_and_patterns_iteratively(spark, chained_rows):
    first_iteration = sorted([f"@handle{number}" for number in range(3)] * 2)
    assert (
        collect_learned_values(spark, chained_rows, BootstrapConfig(max_iterations=1))
        == first_iteration
    )
    assert collect_learned_values(spark, chained_rows, BootstrapConfig()) == [
        *first_iteration,
        "@handle3",
        "@handle3",
    ]


def test_result_is_unchanged_when_phrases_exceed_broadcast_limit(
    spark, chained_rows, monkeypatch
):
    monkeypatch.setattr(pii, "_MAX_BROADCAST_PHRASES", 0)
    assert len(collect_learned_values(spark, chained_rows, BootstrapConfig())) == 8


def test_duplicate_documents_do_not_add_pattern_support(spark):
    rows = [*enumerate(["order from a@b.example"] * 50), (50, "order from 55555")]
    assert collect_learned_values(spark, rows, BootstrapConfig()) == []


def test_redaction_preserves_rows_and_schema(spark):
    cases = [
        (
            1,
            "😀 ana@example.org, 10.1.2.3 y +52 (55) 5555-0100.",
            "😀 <EMAIL>, <IP> y <PHONE>.",
        ),
        (2, "4111111111111111@example.org", "<EMAIL>"),
        (3, "4111 1111 1111 1111@example.org!", "<CARD>!"),
        (3, "version 1.2.3.400", "version 1.2.3.400"),
        *[(None, "a@b.c", "<EMAIL>")] * 2,
        (4, None, None),
        (
            6,
            f'token = "{"0a" * 20}" or commit {"1b" * 20}',
            f'token = "<SECRET>" or commit {"1b" * 20}',
        ),
        (5, "", ""),
    ]
    docs = create_df(spark, [case[:2] for case in cases])
    redacted = redact_personal_data(docs)
    assert redacted.dtypes == docs.dtypes
    assert to_multiset(redacted.select("doc_id", "text")) == to_multiset(
        (doc_id, text) for doc_id, _, text in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(create_df(spark, [])).collect() == []


def test_query_matches_reference_on_sample_documents(spark, sample_dir):
    expected = []
    for row in queries.read_table(spark, sample_dir, "documents").collect():
        spans = reference_spans(row.text)
        base_spans_str = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        secrets = [
            ("secret", *match.span())
            for match in re.finditer('(?<=token = ")[0-9a-f]{40}|AKIA\\w+', row.text)
        ]
        all_spans_str = ",".join(
            ":".join(map(str, span))
            for span in sorted([*spans, *secrets], key=lambda span: span[1])
        )
        expected.append(
            (
                row.doc_id,
                *counts,
                hashlib.sha256(base_spans_str.encode()).hexdigest(),
                all_spans_str,
            )
        )
    assert to_multiset(queries.personal_data(spark, sample_dir)) == to_multiset(
        expected
    )


@pytest.fixture(scope="module")
def six_generations() -> list[tuple]:
    """Synthetic emails and handles: each context word precedes three known values often and three new ones once."""
    lines, known_values = [], [f"user{number}@example.org" for number in range(3)]
    for context in ("mail", "ping", "call", "page", "text", "buzz"):
        new_values = [f"@{context}{number}" for number in range(3)]
        lines += [f"{context} {value}" for value in known_values * 30 + new_values]
        known_values = new_values
    return list(enumerate(lines))


def test_bootstrap_runs_until_convergence(spark, six_generations):
    assert (
        len(set(collect_learned_values(spark, six_generations, BootstrapConfig())))
        == 18
    )


def test_warns_when_max_iterations_is_reached_before_convergence(
    spark, six_generations
):
    with pytest.warns(RuntimeWarning, match="max_iterations"):
        assert (
            len(
                set(
                    collect_learned_values(
                        spark, six_generations, BootstrapConfig(max_iterations=1)
                    )
                )
            )
            == 3
        )


def test_learns_short_identifiers_from_distant_context_but_ignores_common_numbers(
    spark,
):
    context = f"{'w' * 100} {'.' * 100}"
    lines = [f"{context} user{number}@example.org" for number in range(12)] + [
        f"{context} k9",
        f"{context} 3",
        "chapter 3 " * 200,
    ]
    assert collect_learned_values(spark, list(enumerate(lines)), BootstrapConfig()) == [
        "k9"
    ]
