"""Tests for byte-pair encoding: round trips and comparison with a reference that merges one pair at a time."""

import hashlib
import random
from itertools import pairwise

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from catalogwatch.errors import Refused
from catalogwatch.llm import queries
from catalogwatch.llm.byte_bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    rank_file_path,
    read_ranks,
    split_segments,
)
from tests.llm.corpora import to_multiset, create_df, prose

TEXT_FRAGMENTS = [
    *" \n\t\xa0\x1c\x85'.!_7é中。😀́\U00011f04",
    "  ",
    "'s",
    "'re",
    "ll",
    "the",
    "<|endoftext|>",
    "\r\n",
    "42",
]


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return read_ranks(rank_file_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def unsplit(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "whole texts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec(spark) -> BytePairCodec:
    return BytePairCodec(spark, rank_file_path("byte_bpe_50k.tiktoken"))


def reference_token_ids(text: str, ranks: dict[bytes, int]) -> tuple[int, ...]:
    token_ids = []
    for match in regex.findall(SPLIT_PATTERN, text):
        parts = [bytes([byte]) for byte in match.encode()]
        while merges := [
            (ranks[a + b], i)
            for i, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]:
            i = min(merges)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        token_ids += map(ranks.get, parts)
    return tuple(token_ids)


@settings(max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), st.integers(1, 5))
def test_splitting_at_safe_boundaries_preserves_token_ids(unsplit, text, size):
    segments = list(split_segments(text, size))
    assert "".join(segments) == text
    assert [
        token for segment in segments for token in unsplit.encode_ordinary(segment)
    ] == unsplit.encode_ordinary(text)


def test_splits_text_without_spaces():
    assert max(map(len, split_segments("中国的首都。" * 1000, 100))) < 110


@pytest.mark.parametrize("segment_characters", [3, 1 << 16])
def test_token_ids_match_reference_and_round_trip(
    spark, codec, ranks, segment_characters
):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(300)
    ]
    rows = [
        *enumerate([*texts, None, "", "a" + "\n" * 1100 + " b" + "\n" * 1025]),
        (0, texts[0]),
        (None, "x"),
    ]
    actual = codec.decode(
        codec.encode(create_df(spark, rows), segment_characters)
    ).collect()
    expected = [
        (doc_id, reference_token_ids(text or "", ranks), (text or "").encode())
        for doc_id, text in rows
    ]
    assert to_multiset(
        (row.doc_id, tuple(row.token_ids), bytes(row.decoded)) for row in actual
    ) == to_multiset(expected)


def test_round_trips_very_long_texts_words_and_whitespace(spark, codec, unsplit):
    texts = [
        prose(random.Random(1), 200_000, "south"),
        "ab" * 200_000,
        "x" + " " * 1_500_000 + "y",
    ]
    actual = (
        codec.decode(codec.encode(create_df(spark, list(enumerate(texts)))))
        .toArrow()
        .sort_by("doc_id")
    )
    assert actual["decoded"].to_pylist() == [text.encode() for text in texts]
    x_ids, space_ids, y_ids = map(unsplit.encode_ordinary, ("x", " ", " y"))
    assert actual["token_ids"].to_pylist() == [
        *map(unsplit.encode_ordinary, texts[:2]),
        x_ids + space_ids * 1_499_999 + y_ids,
    ]


def test_decode_returns_raw_bytes_or_null_for_unknown_ids(spark, codec, ranks):
    cases = [([ranks[b"\xe4"]], b"\xe4"), ([], b"")]
    cases += [(ids, None) for ids in (None, [1, None], [-1], [2**40], [60_000])]
    tokens_df = create_df(
        spark,
        list(enumerate(ids for ids, _ in cases)),
        "doc_id long, token_ids array<long>",
    )
    assert codec.decode(tokens_df).toArrow().sort_by("doc_id")[
        "decoded"
    ].to_pylist() == [expected for _, expected in cases]


def test_empty_input_returns_no_rows(spark, codec):
    assert codec.decode(codec.encode(create_df(spark, []))).collect() == []


def test_rejects_vocabulary_with_missing_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(Refused):
        read_ranks(rank_file_path("ranks", str(tmp_path)))


def test_round_trip_query_on_sample_documents(spark, sample_dir, unsplit):
    expected = []
    for row in queries.read_table(spark, sample_dir, "documents").collect():
        token_ids = unsplit.encode_ordinary(row.text)
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, token_ids)), row.text)
        )
        expected.append((row.doc_id, len(token_ids), *digests))
    assert to_multiset(queries.byte_bpe_round_trip(spark, sample_dir)) == to_multiset(
        expected
    )
