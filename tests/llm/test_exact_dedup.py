"""Tests for exact deduplication."""

import re

import pytest

from orderlake.llm import corpus, queries
from orderlake.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from orderlake.operators import skew
from tests.compare import assert_matches_sql, collect_by_key, values
from tests.llm.corpora import make_documents, make_edge_case_id_documents
from tests.test_query_plans import get_query_plan

LONG_TEXT = "x" * 3_000_000
DUPLICATE_GROUPS = [
    [None, ""],
    ["Same Text", "sAME tEXT", "same text"],
    ["same text "],
    ["same test"],
    ["Éa", "ÉA"],
    ["éa"],
    ["k"],
    ["\N{KELVIN SIGN}"],
    [f"{LONG_TEXT}a", f"{LONG_TEXT.upper()}A"],
    [f"{LONG_TEXT}b"],
]


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_matching_ignores_only_ascii_case(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    expected = {}
    for group in DUPLICATE_GROUPS:
        ids = range(len(expected), len(expected) + len(group))
        expected |= {doc_id: (ids[-1], len(group), doc_id == ids[-1]) for doc_id in ids}
    result = exact_duplicates(
        make_documents(spark, [text for group in DUPLICATE_GROUPS for text in group])
    )
    assert collect_by_key(result, "doc_id", "keep_id", "group_size", "kept") == expected


def test_fully_hashes_only_candidates_and_uses_no_python_udfs(spark, monkeypatch):
    captured_dfs, materialize = [], corpus.materialize
    monkeypatch.setattr(
        corpus, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    texts = ["alone in its length", "prefix a", "prefix b", "another!", "PREFIX A"]
    captured_dfs.append(exact_duplicates(make_documents(spark, texts), prefix_bytes=6))
    [hashed] = [df for df in captured_dfs if "digest" in df.columns]
    assert values(hashed, "doc_id") == [(1,), (2,), (4,)]
    assert not any(
        re.search("Python|Pandas|Arrow", get_query_plan(df)) for df in captured_dfs
    )


def test_large_duplicate_group_keeps_one_row_with_all_columns(spark, many_partitions):
    docs = make_documents(
        spark, [f"text {n}" if n % 3 else "copy" for n in range(3000)]
    )
    deduplicated = drop_exact_duplicates(docs)
    assert (deduplicated.columns, deduplicated.count()) == (docs.columns, 2001)
    assert values(deduplicated.where("text = 'copy'"), "doc_id") == [(2997,)]


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    assert values(exact_duplicates(make_edge_case_id_documents(spark, "text"))) == [
        (1, 1, 1, True)
    ]
    assert values(
        drop_exact_duplicates(make_edge_case_id_documents(spark, "text")),
        "doc_id",
        "text",
    ) == [(1, "text")]
    assert values(exact_duplicates(make_documents(spark, [])), "doc_id", "kept") == []


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.exact_dedup(spark, data_dir), queries.EXACT_DUPLICATES_SQL, data_dir
    )
