"""Tests for deduplication of repeated line sequences."""

import random
from collections import Counter
from itertools import accumulate, pairwise

import pytest

from orderlake.llm import queries
from orderlake.llm.line_chunks import Chunker, remove_repeated_chunks
from tests.compare import collect_by_key, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_id_documents,
    load_texts,
)

PASSAGE = [f"shared line {i}" for i in range(40)]


def split_into_chunks(text: str | None) -> list[tuple[str, ...]]:
    chunks = Chunker().chunks((text or "").encode())
    return [tuple(line.decode() for line in chunk) for chunk in chunks]


def extract_passages(
    chunks: list[tuple[str, ...]],
) -> list[tuple[range, tuple[str, ...]]]:
    """Return (line numbers, lines) for each multi-line chunk and each window of 2-4 non-blank lines."""
    lines = [line for chunk in chunks for line in chunk]
    is_nonblank = [bool(line.strip(" \t\r\v\f")) for line in lines]
    nonblank = [i for i in range(len(lines)) if is_nonblank[i]]
    bounds = {
        (start, end)
        for start, end in get_chunk_bounds(chunks)
        if sum(is_nonblank[start:end]) > 1
    }
    bounds |= {
        (first, last + 1)
        for n in (1, 2, 3)
        for first, last in zip(nonblank, nonblank[n:])
    }
    return [
        (range(start, end), tuple(lines[start:end])) for start, end in sorted(bounds)
    ]


def get_chunk_bounds(chunks: list[tuple[str, ...]]) -> list[tuple[int, int]]:
    return list(pairwise(accumulate(map(len, chunks), initial=0)))


def brute_force(texts: dict, keep_first: bool = True) -> dict:
    chunks_by_id = {
        doc_id: split_into_chunks(text) for doc_id, text in sorted(texts.items())
    }
    passages = {
        doc_id: extract_passages(chunks) for doc_id, chunks in chunks_by_id.items()
    }
    passage_counts = Counter(
        passage for doc_passages in passages.values() for _, passage in doc_passages
    )
    seen, result = set(), {}
    for doc_id, chunks in chunks_by_id.items():
        removed = set()
        for line_numbers, passage in passages[doc_id]:
            if passage in seen if keep_first else passage_counts[passage] > 1:
                removed.update(line_numbers)
            seen.add(passage)
        lines = (line for chunk in chunks for line in chunk)
        text = "\n".join(line for i, line in enumerate(lines) if i not in removed)
        n_removed_chunks = sum(
            removed.issuperset(range(*bounds)) for bounds in get_chunk_bounds(chunks)
        )
        result[doc_id] = (text, len(chunks), n_removed_chunks, len(removed))
    return result


def collect_results(df) -> dict:
    return collect_by_key(
        df, "doc_id", "text", "n_chunks", "n_removed_chunks", "n_removed_lines"
    )


def make_overlapping_texts() -> dict:
    rng = random.Random(1)
    lines = ["", "é", *PASSAGE[:4]]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 30))) for _ in range(60)]
    return dict(enumerate([*EDGE_CASE_TEXTS, *texts, *texts[:5]], -3))


def test_chunk_boundaries_are_stable_when_lines_are_prepended():
    inner_chunks = set(split_into_chunks("\n".join(PASSAGE))[2:-1])
    assert len(inner_chunks) > 5
    for shift in range(1, 8):
        lines = [f"own line {i}" for i in range(shift)] + PASSAGE + ["the end"]
        assert inner_chunks <= set(split_into_chunks("\n".join(lines)))


def test_chunk_sizes_are_within_bounds_except_short_final_chunk():
    for lines in (PASSAGE, *([f"same {i}"] * 100 for i in range(8))):
        sizes = [
            sum(map(bool, chunk)) for chunk in split_into_chunks("\n\n".join(lines))
        ]
        assert 2 <= min(sizes[:-1]) and max(sizes) <= 32


def test_keeps_first_passage_occurrence_and_single_line_duplicates(spark):
    texts = ["\n".join([*[f"intro {i}"] * i, *PASSAGE]) for i in (1, 2)]
    texts.append(f"own line\n{PASSAGE[5]}\nanother own line")
    actual = collect_results(remove_repeated_chunks(make_documents(spark, texts)))
    assert [actual[0][0], actual[2][0]] == [texts[0], texts[2]]
    assert actual[1][0].startswith("intro 2\nintro 2") and actual[1][3] > 25


@pytest.mark.parametrize("keep_first", [True, False])
def test_short_duplicate_passages_are_fully_removed_in_any_context(spark, keep_first):
    rng, texts, expected = random.Random(2), [], []
    for passage_id, n_lines in enumerate([*range(2, 9)] * 20):
        passage = [f"passage {passage_id} line {line}" for line in range(n_lines)]
        passage = rng.choice(["\n", "\n\n"]).join(passage)
        for copy_index in range(3):
            unique_lines = [
                f"text {len(texts)} line {line}" for line in range(rng.randint(0, 9))
            ]
            offset = rng.randint(0, len(unique_lines))
            texts.append(
                "\n".join([*unique_lines[:offset], passage, *unique_lines[offset:]])
            )
            expected.append(
                texts[-1] if keep_first and not copy_index else "\n".join(unique_lines)
            )
    result_df = remove_repeated_chunks(
        make_documents(spark, texts), keep_first=keep_first
    )
    assert collect_by_key(result_df, "doc_id", "text") == dict(enumerate(expected))


@pytest.mark.parametrize("keep_first", [True, False])
def test_edge_case_and_overlapping_texts_match_brute_force(spark, keep_first):
    texts = make_overlapping_texts()
    result_df = remove_repeated_chunks(
        make_documents(spark, texts), keep_first=keep_first
    )
    assert collect_results(result_df) == brute_force(texts, keep_first)


def test_hash_collisions_do_not_remove_distinct_chunks(spark):
    class CollidingChunker(Chunker):
        def digest(self, chunk: bytes) -> int:
            return 0

    texts = make_overlapping_texts()
    result_df = remove_repeated_chunks(make_documents(spark, texts), CollidingChunker())
    assert collect_results(result_df) == brute_force(texts)


def test_very_long_text_is_fully_deduplicated(spark):
    lines = [*PASSAGE, *(f"line {i} {'x' * 40}" for i in range(120_000)), *PASSAGE]
    texts = {1: "\n".join(lines)}
    actual = collect_results(remove_repeated_chunks(make_documents(spark, texts)))
    assert actual == brute_force(texts) and actual[1][3] > 25


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    text = "\n".join(PASSAGE)
    assert values(
        remove_repeated_chunks(make_edge_case_id_documents(spark, text)),
        "doc_id",
        "text",
    ) == [(1, text)]
    assert collect_results(remove_repeated_chunks(make_documents(spark, []))) == {}


def test_query_matches_brute_force(spark, data_dir):
    expected = brute_force(load_texts(spark, data_dir))
    assert collect_results(queries.line_chunk_dedup(spark, data_dir)) == expected
