"""Exact top-k search by inner product with MaxScore.

See Turtle and Flood, "Query evaluation: strategies and optimizations" (1995). Each query term has
an upper bound on its score contribution. The lowest-bound terms, which together cannot reach the
k-th best score, are non-essential. Only essential posting lists are traversed; the others are
probed for a row as long as it can still enter the top k. Weights may be negative.

A vector is a ``vec_id`` with ``weights``, a map from integer terms to integer weights. Rows are
hash-partitioned into shards and queries into blocks. Each block is searched against each shard's
local inverted index, and the per-shard results are merged. Neither side is broadcast.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    map_entries,
    map_from_arrays,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from orderlake.llm.arrays import flat_values, offsets_from_lengths
from orderlake.llm.batches import Columns, map_groups
from orderlake.llm.corpus import deduplicate_by_key

PART_POSTINGS = 1 << 20
PROBE_BATCH_SIZE = 4
_LONG = np.iinfo(np.int64)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each ``embedding`` into ``weights``, a map from position to ``floor(scale * x)``.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    values = col("embedding").cast("array<double>")
    weights = transform(values, lambda x: floor(x * scale))
    positions = transform(values, lambda _, position: position)
    finite = embeddings.filter(forall(values, lambda x: F.abs(x) < math.inf))
    return finite.select("vec_id", map_from_arrays(positions, weights).alias("weights"))


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    skip_own_id: bool = True,
    postings_per_partition: int = PART_POSTINGS,
) -> DataFrame:
    """Return up to ``k`` best matches per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Ties are broken by ascending id. ``postings_per_partition`` sets the target size of shards and
    blocks and does not affect the result.

    Missing terms and null weights count as 0, so an empty vector scores 0 and vectors may have any
    length. Scores are clamped to the range of a long. Vectors with a null id or map are dropped,
    and duplicate ids are resolved by keeping the greatest vector. Other columns are ignored, and
    no rows are returned if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _prepare_vectors(queries)
    corpus = _prepare_vectors(corpus)
    n_blocks = _num_partitions(queries, postings_per_partition)
    n_shards = _num_partitions(corpus, postings_per_partition)
    query_rows = _dealt(queries, "block", n_blocks, "shard", n_shards).withColumn(
        "asks", lit(True)
    )
    corpus_rows = _dealt(corpus, "shard", n_shards, "block", n_blocks).withColumn(
        "asks", lit(False)
    )
    matches = map_groups(
        query_rows.unionByName(corpus_rows),
        ["shard", "block"],
        lambda group: _search_shard(group, k, skip_own_id),
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    entries = map_entries(col("weights").cast("map<long, long>"))
    postings = F.filter(entries, lambda entry: entry["value"] != 0).alias("postings")
    vectors = df.filter("weights IS NOT NULL").select(
        col("vec_id").cast("long"), postings
    )
    return deduplicate_by_key(vectors, "vec_id", "postings").selectExpr(
        "vec_id", "postings.key AS terms", "postings.value AS weights"
    )


def _num_partitions(vectors: DataFrame, postings_per_partition: int) -> int:
    n_postings = vectors.agg(F.sum(size("terms") + 1)).first()[0]
    return math.ceil((n_postings or 1) / postings_per_partition)


def _dealt(
    vectors: DataFrame,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    """Assign each vector a hash partition and replicate it to every partition of the other side."""
    partition_id = pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")
    replica_id = explode(sequence(lit(0), lit(n_replicas - 1)))
    return vectors.select(
        "*", partition_id.alias(partition_col), replica_id.alias(replica_col)
    )


def _search_shard(group: pa.Table, k: int, skip_own_id: bool) -> Columns:
    is_query = group["asks"].to_numpy()
    ids, *postings = _flat_vectors(group.filter(~is_query).sort_by("vec_id"))
    index = InvertedIndex(*postings)
    query_ids, terms, weights, offsets = _flat_vectors(group.filter(is_query))

    results = [(ids[:0],) * 3]
    for query_id, start, end in zip(query_ids, offsets, offsets[1:]):
        eligible = (
            (ids != query_id).nonzero()[0] if skip_own_id else np.arange(len(ids))
        )
        top_rows, scores = index.search(
            terms[start:end], weights[start:end], eligible, k
        )
        results.append((np.full(len(top_rows), query_id), ids[top_rows], scores))
    return [np.concatenate(column) for column in zip(*results)]


def _flat_vectors(vectors: pa.Table) -> tuple[np.ndarray, ...]:
    terms, offsets = flat_values(vectors["terms"].combine_chunks())
    weights, _ = flat_values(vectors["weights"].combine_chunks())
    return vectors["vec_id"].to_numpy(), terms, weights, offsets


class InvertedIndex:
    """One shard's postings, sorted by term and row, with each term's minimum and maximum weight.

    Terms present in at least half the rows are also stored as dense arrays. These are at most twice
    the size of the sparse weights and need no row lookup to traverse and no search to probe.
    """

    def __init__(self, terms: np.ndarray, weights: np.ndarray, offsets: np.ndarray):
        self._size = len(offsets) - 1
        self._terms, list_ids, lengths = np.unique(
            terms, return_inverse=True, return_counts=True
        )
        order = list_ids.argsort(kind="stable")
        self._starts = offsets_from_lengths(lengths)
        self._rows = np.arange(self._size).repeat(np.diff(offsets))[order]
        self._weights = weights[order]
        self._lowest = np.minimum.reduceat(self._weights, self._starts[:-1]).clip(max=0)
        self._highest = np.maximum.reduceat(self._weights, self._starts[:-1]).clip(
            min=0
        )

        self._by_row: dict[int, np.ndarray] = {}
        for list_id in (2 * lengths >= self._size).nonzero()[0].tolist():
            rows, posting_weights = self._postings(list_id)
            self._by_row[list_id] = np.zeros(self._size, np.int64)
            self._by_row[list_id][rows] = posting_weights

    def search(
        self, terms: np.ndarray, weights: np.ndarray, eligible: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows of ``eligible`` (must be sorted ascending) and their scores."""
        if not len(eligible):
            return eligible, eligible
        k = min(k, len(eligible))
        list_ids, weights, remaining_bounds = self._by_falling_bound(terms, weights)
        scores = np.zeros(self._size, weights.dtype)

        # Get a pruning threshold by fully scoring the top rows for the highest-bound terms.
        n_initial = math.ceil(len(list_ids) / 4)
        self._traverse(list_ids[:n_initial], weights[:n_initial], scores)
        n_seeds = min(4 * k, len(eligible))
        seeds = eligible[scores[eligible].argpartition(-n_seeds)[-n_seeds:]]
        threshold = np.sort(
            scores[seeds]
            + self._probe(list_ids[n_initial:], weights[n_initial:], seeds)
        )[-k]
        threshold = min(threshold, _LONG.max) if threshold > _LONG.min else -math.inf

        n_essential = max(n_initial, np.count_nonzero(remaining_bounds >= threshold))
        self._traverse(
            list_ids[n_initial:n_essential], weights[n_initial:n_essential], scores
        )
        rows, scores = eligible, scores[eligible]
        for start in range(n_essential, len(list_ids), PROBE_BATCH_SIZE):
            competitive = (scores + remaining_bounds[start] >= threshold).nonzero()[0]
            rows = rows[competitive]
            batch = slice(start, start + PROBE_BATCH_SIZE)
            scores = scores[competitive] + self._probe(
                list_ids[batch], weights[batch], rows
            )

        meets_threshold = scores >= threshold
        rows = rows[meets_threshold]
        scores = scores[meets_threshold].clip(_LONG.min, _LONG.max)
        top_indices = (-scores).argsort(kind="stable")[:k]
        return rows[top_indices], scores[top_indices].astype(np.int64)

    def _by_falling_bound(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return posting list ids and weights by descending bound, with the bounds' suffix sums."""
        list_ids = self._terms.searchsorted(terms)
        is_indexed = self._terms.searchsorted(terms, "right") > list_ids
        list_ids = list_ids[is_indexed]
        weights = weights[is_indexed]
        lowest = self._lowest[list_ids]
        highest = self._highest[list_ids]
        if (
            np.abs(weights, dtype=float) @ np.subtract(highest, lowest, dtype=float)
            > _LONG.max / 4
        ):
            weights = weights.astype(object)
        bounds = np.maximum(weights * lowest, weights * highest)
        order = bounds.argsort()
        return list_ids[order][::-1], weights[order][::-1], bounds[order].cumsum()[::-1]

    def _postings(self, list_id: int) -> tuple[np.ndarray, np.ndarray]:
        postings = slice(self._starts[list_id], self._starts[list_id + 1])
        return self._rows[postings], self._weights[postings]

    def _traverse(
        self, list_ids: np.ndarray, weights: np.ndarray, scores: np.ndarray
    ) -> None:
        for list_id, weight in zip(list_ids.tolist(), weights[:, None]):
            if list_id in self._by_row:
                scores += weight * self._by_row[list_id]
            else:
                rows, posting_weights = self._postings(list_id)
                np.add.at(scores, rows, weight * posting_weights)

    def _probe(
        self, list_ids: np.ndarray, weights: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return these terms' score contributions for ``rows``. Sparse lists use binary search."""
        contributions = np.zeros(len(rows), weights.dtype)
        for list_id, weight in zip(list_ids.tolist(), weights[:, None]):
            if list_id in self._by_row:
                contributions += weight * self._by_row[list_id].take(rows)
            else:
                posting_rows, posting_weights = self._postings(list_id)
                idx = posting_rows.searchsorted(rows).clip(max=len(posting_rows) - 1)
                contributions += weight * np.where(
                    posting_rows[idx] == rows, posting_weights[idx], 0
                )
        return contributions
