"""Tests for the word encoding cache, using a stub tokenizer that emits a word's bytes as IDs."""

from collections import Counter

import pyarrow as pa
import pytest

from orderlake.llm import words
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose


def make_counting_cache() -> tuple[words.WordCache, Counter]:
    miss_counts = Counter()

    def encode_words(uncached_words: list[bytes]) -> pa.Array:
        miss_counts.update(uncached_words)
        return pa.array(map(list, uncached_words), pa.list_(pa.int32()))

    return words.WordCache(encode_words), miss_counts


def round_trip(cache: words.WordCache, texts: list[str]) -> list[str]:
    ids, offsets = cache.encode(pa.array(texts, pa.binary()))
    return [
        bytes(ids[start:end].tolist()).decode()
        for start, end in zip(offsets, offsets[1:])
    ]


@pytest.mark.parametrize("capacity", [0, 1, 50, 100_000])
def test_cache_respects_capacity_without_changing_token_ids(monkeypatch, capacity):
    monkeypatch.setattr(words, "CACHED_WORDS", capacity)
    cache, _ = make_counting_cache()
    for texts in (
        [""],
        EDGE_CASE_TEXTS[1:],
        *([generate_prose(n, 200), generate_prose(n + 1, 20)] for n in range(9)),
        [""],
    ):
        assert round_trip(cache, texts) == texts
        assert len(cache) <= capacity


def test_cache_retains_frequent_words_and_skips_long_words(monkeypatch):
    monkeypatch.setattr(words, "CACHED_WORDS", 40)
    cache, miss_counts = make_counting_cache()
    long_word = "x" * (words.MAX_CACHED_WORD_LENGTH + 1)
    for i in range(400):
        round_trip(cache, ["frequent", long_word] if i % 2 else [str(i)])
    assert (miss_counts[b"frequent"], miss_counts[long_word.encode()]) == (1, 200)
