"""Tests for exact top-k search, validated against brute-force pairwise scoring."""

import math
import random

import numpy as np
import pytest

from orderlake.llm import queries
from orderlake.llm.maxscore import InvertedIndex, quantize, top_k
from tests.compare import assert_matches_sql, collect_by_key, values
from tests.llm.corpora import with_conflicting_columns
from tests.shop import frame


def make_vectors(spark, rows):
    return with_conflicting_columns(
        frame(spark, "vec_id long, weights map<long, long>", rows)
    )


def brute_force(query_vectors: dict, corpus_vectors: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in sorted(query_vectors.items()):
        scores = {
            vec_id: sum(weight * row.get(term, 0) for term, weight in query.items())
            for vec_id, row in corpus_vectors.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


@pytest.mark.parametrize(
    "n_terms, lowest, highest",
    [(12, -100, 100), (12, -1, 1), (300, 1, 9), (300, -9, 9)],
    ids=["dense", "many ties", "sparse", "sparse and signed"],
)
def test_many_shards_and_blocks_match_brute_force(spark, n_terms, lowest, highest):
    rng = random.Random(n_terms + highest)

    def generate_vector() -> dict:
        terms = rng.sample(range(n_terms), rng.randint(0, 12))
        return {term: rng.randint(lowest, highest) for term in terms}

    duplicate_vector = generate_vector()
    corpus_vectors = {
        vec_id: generate_vector() if vec_id % 3 else duplicate_vector
        for vec_id in range(-100, 300)
    }
    query_vectors = {
        vec_id: row for vec_id, row in corpus_vectors.items() if vec_id % 2
    } | {999: {-1: 5}}
    result_df = top_k(
        make_vectors(spark, query_vectors.items()),
        make_vectors(spark, corpus_vectors.items()),
        5,
        True,
        700,
    )
    assert values(result_df) == brute_force(query_vectors, corpus_vectors, 5)


def test_non_essential_posting_lists_are_not_traversed(monkeypatch):
    rows = [{0: 1, 1: 1, 2: 1} | ({3: 50} if i % 100 == 0 else {}) for i in range(1000)]
    index = InvertedIndex(
        np.array([term for row in rows for term in row]),
        np.array([weight for row in rows for weight in row.values()]),
        np.cumsum([0, *map(len, rows)]),
    )
    traversed, original_traverse = [], index._traverse
    monkeypatch.setattr(
        index,
        "_traverse",
        lambda lists, *args: (traversed.extend(lists), original_traverse(lists, *args)),
    )
    top_ids, scores = index.search(
        np.arange(4), np.ones(4, np.int64), np.arange(1000), 3
    )
    assert (top_ids.tolist(), scores.tolist(), traversed) == (
        [0, 100, 200],
        [53] * 3,
        [3],
    )


def test_scores_match_matrix_product_with_common_and_rare_terms():
    rng = np.random.default_rng(0)
    matrix = rng.integers(-50, 50, (400, 40)) * (
        rng.random((400, 40)) < np.arange(40) / 39
    )
    rows, terms = matrix.nonzero()
    index = InvertedIndex(terms, matrix[rows, terms], rows.searchsorted(np.arange(401)))
    for query in matrix[:100]:
        top_ids, scores = index.search(np.arange(40), query, np.arange(400), 5)
        expected = (-matrix @ query).argsort(kind="stable")[:5]
        assert top_ids.tolist() == expected.tolist()
        assert scores.tolist() == (matrix[expected] @ query).tolist()


def test_quantize_drops_invalid_embeddings_and_rounds_down(spark):
    rows = [
        [0.5, -0.001],
        [],
        None,
        [1.0, None],
        [math.nan],
        [math.inf],
        [-math.inf, 1.0],
    ]
    embeddings = frame(spark, "vec_id long, embedding array<float>", enumerate(rows))
    quantized = quantize(with_conflicting_columns(embeddings))
    assert collect_by_key(quantized, "vec_id", "weights") == {0: {0: 128, 1: -1}, 1: {}}


def test_scores_saturate_and_tie_on_int64_overflow(spark):
    vectors_df = make_vectors(
        spark, [(1, {0: 2**62}), (2, {0: 2**62 + 1}), (3, {0: 1}), (4, {0: -(2**62)})]
    )
    result_df = top_k(make_vectors(spark, [(9, {0: 2**40})]), vectors_df, 9)
    assert values(result_df, "rank", "vec_id", "score") == [
        (1, 1, 2**63 - 1),
        (2, 2, 2**63 - 1),
        (3, 3, 2**40),
        (4, 4, -(2**63)),
    ]


def test_handles_nulls_duplicate_ids_and_very_long_vectors(spark):
    long_vector = dict.fromkeys(range(100_000), 1)
    vectors = [
        (None, {0: 9}),
        (1, None),
        (2, {0: 1}),
        (2, {0: 2}),
        (2, {0: 2}),
        (3, {0: None}),
    ]
    vectors = make_vectors(spark, [*vectors, (4, long_vector)])
    result_df = top_k(vectors.filter("vec_id = 4"), vectors, 5, skip_own_id=False)
    assert values(result_df) == [(4, 1, 4, 100_000), (4, 2, 2, 2), (4, 3, 3, 0)]


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_df = make_vectors(spark, [(1, {0: 1})])
    empty_df = make_vectors(spark, [])
    for query_df, corpus_df in (
        (single_df, single_df),
        (single_df, empty_df),
        (empty_df, single_df),
        (empty_df, empty_df),
    ):
        assert (
            values(top_k(query_df, corpus_df, 5), "query_id", "rank", "vec_id", "score")
            == []
        )


def test_query_matches_reference_sql(spark, data_dir):
    result_df = queries.maxscore_top_k(spark, data_dir)
    assert_matches_sql(result_df, queries.HIGHEST_INNER_PRODUCTS_SQL, data_dir)
