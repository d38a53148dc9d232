"""Tests that chunked text processing matches unchunked results and keeps peak memory close to the input size."""

import random
import tracemalloc

import numpy as np
import pytest

from catalogwatch.llm import language, simhash
from catalogwatch.llm.arrays import count_words
from tests.llm.corpora import prose
from tests.llm.test_simhash import reference_simhash

LONG_WHITESPACE = " \n" * 100_000
TEXTS = {
    "prose": prose(random.Random(0), 40_000, "east"),
    "one word": "x" * 200_000,
    "two words far apart": f"One{LONG_WHITESPACE}two",
    "four words far apart": LONG_WHITESPACE.join("abcd"),
    "no word": LONG_WHITESPACE,
}


@pytest.mark.parametrize("text", TEXTS.values(), ids=TEXTS)
def test_words_and_shingles_span_chunk_boundaries(text):
    assert count_words(text.encode()) == len(text.split())
    assert simhash._simhash(text.encode(), 3) % 2**64 == reference_simhash(text)


def test_character_ngrams_span_chunk_boundaries(monkeypatch):
    text = TEXTS["prose"][:500]
    unchunked_features = language._extract_features(text)
    monkeypatch.setattr(language, "_LETTERS_PER_STEP", 7)
    assert all(
        map(np.array_equal, language._extract_features(text), unchunked_features)
    )


@pytest.mark.parametrize(
    ("read", "times_the_text"),
    [
        (count_words, 1),
        (lambda text: simhash._simhash(text, 3), 2),
        (lambda text: language._extract_features(text.decode()), 8),
    ],
    ids=["words", "fingerprint", "character grams"],
)
def test_peak_memory_is_bounded_by_a_multiple_of_text_size(read, times_the_text):
    text = prose(random.Random(0), 1000).encode() * 500
    tracemalloc.start()
    read(text)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < times_the_text * len(text)
