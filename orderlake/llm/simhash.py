"""Near-duplicate detection using SimHash fingerprints and exact, tiled Hamming comparisons.

Fingerprints are sorted by population count and split into tiles. Two tiles are compared with one
XOR and one bit count, unless their population counts differ by more than the radius.

To avoid a quadratic all-pairs comparison, fingerprints are bucketed first. Two fingerprints within
radius r agree in k of any r + k bit fields (Manku et al., "Detecting Near-Duplicates for Web
Crawling", 2007), so bucketing on every combination of k fields misses no matches. Oversized buckets
are split into blocks, and each pair of blocks is compared in a separate task.

In column names, ``lane`` refers to a bucket and ``slab`` to a block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, islice, pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)
from xxhash import xxh64_intdigest

from orderlake.llm.batches import Columns, map_batches, map_groups
from orderlake.llm.corpus import document_bytes, settle, exclude_documents
from orderlake.operators.components import connected_components
from orderlake.operators.skew import broadcast_if_small

SEED = 42
TILE_ROWS = 256
BUCKET_ROWS = 4096
BLOCK_ROWS = 32_768


def fingerprint(data: bytes, shingle_size: int) -> int:
    """Compute a text's SimHash: the bits set in over half the XXH64 hashes of its word shingles.

    A-Z are lowercased and words are split on ASCII whitespace. A text with fewer than
    ``shingle_size`` words is a single shingle, and a text with no words has fingerprint zero.
    """
    words = data.lower().split()
    width = min(shingle_size, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def fingerprints(docs: DataFrame, shingle_size: int = 3) -> DataFrame:
    """Return each ``doc_id`` with its 64-bit ``fingerprint`` as a long."""

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["data"].to_pylist()
        return batch["doc_id"], [fingerprint(data, shingle_size) for data in texts]

    return map_batches(
        document_bytes(docs), fingerprint_batch, "doc_id long, fingerprint long"
    )


def near_duplicates(
    docs: DataFrame, shingle_size: int = 3, radius: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest connected ``doc_id``.

    Null, empty and blank texts have fingerprint zero, which is matched like any other. Long texts
    are not truncated, and identical texts always share a component.
    Rows with a null id are dropped, and duplicate ids are resolved by keeping the greatest text.
    Other columns are not read, and empty input returns no rows.
    """
    return hamming_components(settle(fingerprints(docs, shingle_size)), radius)


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns."""
    components = near_duplicates(docs, shingle_size, radius)
    return exclude_documents(docs, components.filter("doc_id <> component_id"))


def hamming_components(
    simhashes: DataFrame,
    radius: int,
    bucket_rows: int = BUCKET_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``component_id``, connecting fingerprints within a Hamming distance of ``radius``.

    Fingerprints are deduplicated for comparison. Bucket and block sizes do not affect the result.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must be between 0 and 63 bits")
    nodes = settle(simhashes.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    edges = map_groups(
        _block_pairs(nodes, radius, bucket_rows, block_rows),
        ["mask", "lane", "low_slab", "high_slab"],
        lambda block_pair: _spanning_forest_edges(block_pair, radius),
        "node long, parent long",
    )
    labels = nodes.join(connected_components(edges), "node", "left").select(
        "fingerprint", coalesce("parent", "node").alias("component_id")
    )
    return simhashes.join(settle(labels), "fingerprint").select(
        *simhashes.columns, "component_id"
    )


def _block_pairs(
    nodes: DataFrame, radius: int, bucket_rows: int, block_rows: int
) -> DataFrame:
    """Replicate each fingerprint once for every block pair it belongs to."""
    count = nodes.count()
    n_buckets = lit(max(1, math.ceil(count / bucket_rows)))
    keys = map(col("fingerprint").bitwiseAND, bucket_masks(radius, count / bucket_rows))
    buckets = [pmod(xxhash64(key), n_buckets) for key in keys]
    bucketed = nodes.select("*", posexplode(array(*buckets)).alias("mask", "lane"))

    sizes = bucketed.groupBy("mask", "lane").agg(
        ceil(F.count("*") / block_rows).alias("n_slabs")
    )
    oversized_buckets = broadcast_if_small(settle(sizes.filter("n_slabs > 1")))
    return (
        bucketed.join(oversized_buckets, ["mask", "lane"], "left")
        .fillna({"n_slabs": 1})
        .withColumn("slab", pmod(xxhash64("node"), "n_slabs"))
        .withColumn("other", explode(sequence(lit(0), col("n_slabs") - 1)))
        .withColumn("low_slab", least("slab", "other"))
        .withColumn("high_slab", greatest("slab", "other"))
        .drop("n_slabs", "other")
    )


def bucket_masks(radius: int, target_buckets: float) -> list[int]:
    """Return bit masks, as longs, such that fingerprints within ``radius`` match under one of them.

    Wider masks distinguish more buckets, but more masks are needed. The width with the lowest
    estimated comparison cost is used.
    """

    def estimate_cost(k: int) -> float:
        return math.comb(radius + k, k) * max(
            1, target_buckets / 2 ** (64 * k / (radius + k))
        )

    k = min(range(1, 65 - radius), key=estimate_cost)
    boundaries = (64 * field // (radius + k) for field in range(radius + k + 1))
    fields = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
    return (
        np.fromiter(map(sum, combinations(fields, k)), np.uint64)
        .view(np.int64)
        .tolist()
    )


class _Tile(NamedTuple):
    rows: np.ndarray
    prints: np.ndarray
    fewest_ones: int
    most_ones: int


def _tiles(simhashes: np.ndarray, rows: np.ndarray) -> Iterator[_Tile]:
    rows = rows[np.bitwise_count(simhashes[rows]).argsort(kind="stable")]
    for start in range(0, len(rows), TILE_ROWS):
        chunk = rows[start : start + TILE_ROWS]
        yield _Tile(
            chunk,
            simhashes[chunk],
            *np.bitwise_count(simhashes[chunk[[0, -1]]]).tolist(),
        )


def _spanning_forest_edges(block_pair: pa.Table, radius: int) -> Columns:
    """Return a spanning forest of the matches between two blocks, with at most one edge per row."""
    block_pair = block_pair.sort_by("node")
    nodes = block_pair["node"].to_numpy()
    blocks = block_pair["slab"].to_numpy()
    simhashes = block_pair["fingerprint"].to_numpy().view(np.uint64)
    low = block_pair["low_slab"][0].as_py()
    high = block_pair["high_slab"][0].as_py()
    high_tiles = list(_tiles(simhashes, (blocks == high).nonzero()[0]))

    roots = np.arange(len(nodes))
    for index, tile in enumerate(_tiles(simhashes, (blocks == low).nonzero()[0])):
        for other in high_tiles[index:] if low == high else high_tiles:
            gap = max(
                tile.fewest_ones - other.most_ones, other.fewest_ones - tile.most_ones
            )
            if gap > radius:
                continue
            distances = np.bitwise_count(tile.prints[:, None] ^ other.prints)
            left, right = np.divmod(
                np.flatnonzero(distances <= radius), len(other.rows)
            )
            _union_sets(roots, tile.rows[left], other.rows[right])
    has_parent = roots != np.arange(len(nodes))
    return nodes[has_parent], nodes[roots[has_parent]]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, so every row points to the lowest row index in its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
