"""Tests for suffix arrays, anchors and repeated span removal."""

import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm import anchors, queries, repeated_spans
from orderlake.llm.arrays import flat_bytes
from orderlake.llm.repeated_spans import remove_repeated_spans
from orderlake.llm.suffix_sort import suffix_arrays
from tests.compare import collect_by_key, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_id_documents,
    generate_prose,
    load_texts,
)

REPETITIVE_BYTES_STRATEGY = st.lists(
    st.sampled_from([b"a", b"b", b"ab", b"aab", b"\0", b"\xff"])
).map(b"".join)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(REPETITIVE_BYTES_STRATEGY | st.binary()))
def test_suffix_arrays_match_naive_suffix_sort(texts):
    data, offsets = flat_bytes(pa.array(texts, pa.binary()))
    expected = [
        base + start
        for base, text in zip(offsets, texts)
        for start in sorted(range(len(text)), key=lambda start: text[start:])
    ]
    assert suffix_arrays(data, offsets).tolist() == expected


@pytest.mark.parametrize("anchor_bytes", [1, 6, 11, 12])
def test_spans_cover_each_window_once_and_equal_windows_share_anchor(
    monkeypatch, anchor_bytes
):
    monkeypatch.setattr(anchors, "_BLOCK", 97)
    rng = random.Random(anchor_bytes)
    texts = [
        bytes(rng.choices(b"ab", [5, 1], k=rng.randint(0, 200))) for _ in range(40)
    ]
    anchor_spans = anchors.find_anchor_spans(
        *flat_bytes(pa.array(texts)), 12, anchor_bytes
    )
    windows = []
    anchors_by_substring = defaultdict(set)
    for row, first, n_windows, anchor, periodic in zip(*anchor_spans):
        starts = range(first, first + n_windows)
        substrings = {texts[row][start : start + 12] for start in starts}
        assert periodic or len(substrings) == n_windows
        windows += [(row, start) for start in starts]
        for substring in substrings:
            anchors_by_substring[substring].add(anchor)
    assert windows == [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - 11)
    ]
    assert {len(anchor_set) for anchor_set in anchors_by_substring.values()} == {1}


def brute_force(texts: dict, window: int) -> dict:
    encoded_texts = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    window_counts = Counter(
        data[offset : offset + window]
        for data in encoded_texts.values()
        for offset in range(len(data) - window + 1)
    )
    result = {}
    for doc_id, data in encoded_texts.items():
        removal_mask, spans, position = bytearray(len(data)), [], 0
        for offset in range(len(data) - window + 1):
            if window_counts[data[offset : offset + window]] > 1:
                removal_mask[offset : offset + window] = b"\1" * window
        for is_removed, run in groupby(removal_mask):
            start = position
            position = position + len(list(run))
            spans += [(start, position)] * is_removed
        result[doc_id] = (
            len(data),
            spans,
            bytes(byte for byte, masked in zip(data, removal_mask) if not masked),
        )
    return result


def collect_results(df) -> dict:
    return collect_by_key(df, "doc_id", "n_bytes", "spans", "kept")


def test_repeated_span_requires_full_window_within_one_document(spark):
    texts = [
        "1abcde2",
        "3abcde4",
        "5abcd6",
        "7ab",
        "cde8",
        "zzzzz",
        "yyyyyy",
        "abcdeyyyyy",
    ]
    actual = collect_by_key(
        remove_repeated_spans(make_documents(spark, texts), 5),
        "doc_id",
        "spans",
        "kept",
    )
    assert actual == {
        0: ([(1, 6)], b"12"),
        1: ([(1, 6)], b"34"),
        2: ([], b"5abcd6"),
        3: ([], b"7ab"),
        4: ([], b"cde8"),
        5: ([], b"zzzzz"),
        6: ([(0, 6)], b""),
        7: ([(0, 10)], b""),
    }


@pytest.mark.parametrize("window, shard_passages", [(2, 1), (24, 2), (24, 256)])
def test_repetitive_and_edge_case_texts_match_brute_force(
    spark, many_partitions, window, shard_passages
):
    rng = random.Random(window)
    fragments = ["a", "b", "é", "\0", "ab" * 9, "a" * 20]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(150)]
    texts = dict(enumerate([*EDGE_CASE_TEXTS, *texts, *texts[:9]], -5))
    result_df = remove_repeated_spans(
        make_documents(spark, texts), window, shard_passages
    )
    assert collect_results(result_df) == brute_force(texts, window)


def test_frequent_passages_do_not_cause_shard_skew(spark, monkeypatch):
    passages = [
        generate_prose(-1, 99)[:150],
        generate_prose(-2, 99)[:199],
        generate_prose(-3, 99)[:450],
        "",
    ]
    texts = {
        n: generate_prose(n, 30) + passages[n % 4] + generate_prose(n + 1000, 30)
        for n in range(10, 610)
    }
    max_shard_sizes = []
    original_unique_windows = repeated_spans._unique_windows

    def record_max_shard_size(shards, window):
        max_shard_sizes.append(
            shards.groupBy("anchor").count().agg({"count": "max"}).first()[0]
        )
        return original_unique_windows(shards, window)

    monkeypatch.setattr(repeated_spans, "_unique_windows", record_max_shard_size)
    result_df = remove_repeated_spans(make_documents(spark, texts), shard_passages=8)
    assert collect_results(result_df) == brute_force(texts, 200)
    assert max_shard_sizes[0] <= 8


def test_very_long_text_is_fully_scanned(spark):
    passage, filler = "#" + generate_prose(1, 99)[:298] + "#", generate_prose(
        2, 1_000_000
    )
    actual = collect_results(
        remove_repeated_spans(make_documents(spark, [passage + filler + passage]))
    )
    size = len(filler) + 600
    assert actual == {0: (size, [(0, 300), (size - 300, size)], filler.encode())}


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    text = generate_prose(0, 100)
    assert collect_results(
        remove_repeated_spans(make_edge_case_id_documents(spark, text))
    ) == brute_force({1: text}, 200)
    assert collect_results(remove_repeated_spans(make_documents(spark, []))) == {}


def test_query_matches_brute_force(spark, data_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (size, spans, retained_bytes) in brute_force(
            load_texts(spark, data_dir), 200
        ).items()
    ]
    assert values(queries.suffix_array_dedup(spark, data_dir)) == sorted(expected)
