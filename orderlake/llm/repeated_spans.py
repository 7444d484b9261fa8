"""Remove long repeated substrings from a corpus using sharded suffix arrays.

A window is a substring of the minimum repeat length. Windows are sharded by anchor, so identical
windows always land in the same shard and are adjacent in its suffix array.

1. Shuffle only anchors and positions. A window whose anchor occurs once is unique.
2. Extract the other windows as passages and deduplicate them, keeping an occurrence count.
3. Split oversized shards using progressively longer anchors, up to the full window.
4. Use each shard's suffix array to find the candidate windows that are actually unique.
5. Remove the remaining windows from their documents.

Hashes are only used for sharding. Window equality is always checked by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline

from orderlake.llm.anchors import find_anchor_spans
from orderlake.llm.arrays import (
    binary_column,
    flat_bytes,
    list_column,
    offsets_from_lengths,
    find_runs,
)
from orderlake.llm.batches import Columns, map_batches, map_partitions
from orderlake.llm.corpus import collect_by_document, document_bytes, settle, join_texts
from orderlake.llm.suffix_sort import suffix_arrays
from orderlake.operators.skew import broadcast_if_small
from orderlake.session import shuffle_partitions

SHARD_PASSAGES = 256
SORT_BATCH_BYTES = 1 << 20


def remove_repeated_spans(
    docs: DataFrame, window: int = 200, shard_passages: int = SHARD_PASSAGES
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document.
    Substrings never cross document boundaries. Returns ``doc_id``, ``n_bytes``, the maximal removed
    ``spans`` (``start``, ``end``) and ``kept``, which is binary because a span may end inside a
    character. ``shard_passages`` limits the suffix array size and does not affect the result.

    Nothing is removed from text that is null, empty or shorter than ``window``, and long text is
    not truncated. Rows with a null id are dropped, and duplicate ids are resolved by keeping the
    greatest text. Other columns are ignored, and empty input returns no rows.
    """
    if window < 2:
        raise ValueError("the window must be at least two bytes long")
    corpus = document_bytes(docs)
    first_anchor, *longer_anchors = sorted(
        {window - window // 2, window - window // 12, window}
    )
    candidates = settle(
        collect_by_document(
            _shared_anchor_spans(corpus, window, first_anchor), "suspects"
        )
    )
    texts = join_texts(candidates, corpus).selectExpr("*", "0 AS base", "1L AS copies")
    passages = _distinct_passages(texts, window)
    shards = _bounded_shards(passages, window, longer_anchors, shard_passages)
    unique_spans = settle(
        collect_by_document(_unique_windows(shards, window), "cleared")
    )

    doc_spans = candidates.join(unique_spans, "doc_id", "left").hint("shuffle_hash")
    return map_batches(
        corpus.join(doc_spans, "doc_id", "left"),
        lambda batch: _remove_spans(batch, window),
        "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
    )


def _shared_anchor_spans(
    corpus: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Return all spans whose anchor occurs more than once, plus a few false positives.

    Range partitioning by (anchor, document) spreads a hot anchor across tasks. The first and last
    rows of a batch cannot be compared with both neighbours, so they are always kept.
    """

    def find_anchors(batch: pa.RecordBatch) -> Columns:
        spans = find_anchor_spans(*flat_bytes(batch["data"]), window, anchor_bytes)
        return batch["doc_id"].take(spans.row), *spans[1:]

    def filter_shared_anchors(batch: pa.RecordBatch) -> Columns:
        same_anchor = np.concatenate(
            ([True], np.diff(batch["anchor"].to_numpy()) == 0, [True])
        )
        periodic = batch["periodic"].to_numpy(zero_copy_only=False)
        return (
            batch.drop_columns("periodic")
            .filter(same_anchor[:-1] | same_anchor[1:] | periodic)
            .columns
        )

    schema = "doc_id long, start int, n_windows int, anchor long"
    anchor_spans = map_batches(corpus, find_anchors, f"{schema}, periodic boolean")
    sorted_spans = anchor_spans.repartitionByRange(
        "anchor", "doc_id"
    ).sortWithinPartitions("anchor")
    return map_batches(sorted_spans, filter_shared_anchors, schema)


def _distinct_passages(texts: DataFrame, window: int) -> DataFrame:
    """Extract and deduplicate the ``suspects`` passages from texts starting at offset ``base``.

    A passage's position is only used when it has a single occurrence.
    """
    passages = texts.select(
        "doc_id", "base", "copies", "data", inline("suspects")
    ).selectExpr(
        "anchor",
        f"substring(data, start + 1, n_windows + {window - 1}) AS data",
        "copies",
        "doc_id",
        "base + start AS start",
    )
    deduplicated = passages.groupBy("anchor", "data").agg(
        F.sum("copies").alias("copies"),
        F.min("doc_id").alias("doc_id"),
        F.min("start").alias("start"),
    )
    return settle(deduplicated)


def _bounded_shards(
    passages: DataFrame, window: int, anchor_lengths: list[int], max_passages: int
) -> DataFrame:
    """Split oversized shards to at most ``max_passages`` per anchor, preserving all windows."""
    bounded = []
    for anchor_bytes in anchor_lengths:
        sizes = passages.groupBy("anchor").count()
        hot_anchors = settle(sizes.filter(col("count") > max_passages).select("anchor"))
        if hot_anchors.isEmpty():
            break
        hot_anchors = broadcast_if_small(hot_anchors)
        bounded.append(passages.join(hot_anchors, "anchor", "left_anti"))
        passages = _reanchor_passages(
            passages.join(hot_anchors, "anchor", "left_semi"), window, anchor_bytes
        )
    return reduce(DataFrame.unionByName, bounded, passages)


def _reanchor_passages(
    passages: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    def find_anchors(batch: pa.RecordBatch) -> Columns:
        spans = find_anchor_spans(*flat_bytes(batch["data"]), window, anchor_bytes)
        fields = pa.StructArray.from_arrays(spans[1:4], spans._fields[1:4])
        offsets = spans.row.searchsorted(np.arange(batch.num_rows + 1))
        return *batch.columns, list_column(fields, offsets)

    schema = (
        "doc_id long, base int, copies long, data binary, "
        "suspects array<struct<start: int, n_windows: int, anchor: long>>"
    )
    reanchored = map_batches(
        passages.select("doc_id", "start", "copies", "data"), find_anchors, schema
    )
    return _distinct_passages(reanchored, window)


def _unique_windows(passages: DataFrame, window: int) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _search_shards(shards, window)
            for shards in _filter_unresolved_shards(batches)
        )

    partitioned = passages.repartition(
        shuffle_partitions(passages.sparkSession), "anchor"
    )
    return map_partitions(
        partitioned.sortWithinPartitions("anchor"),
        search_partition,
        "doc_id long, start int, n_windows int",
        SORT_BATCH_BYTES // 2,
    )


def _filter_unresolved_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield batches of complete shards, skipping shards that contain only duplicate passages."""
    buffered: list[pa.RecordBatch] = []
    for shards in _align_batches_to_shards(batches):
        shard_starts, sizes = find_runs(np.diff(shards["anchor"].to_numpy()) != 0)
        is_unresolved = (
            np.minimum.reduceat(shards["copies"].to_numpy(), shard_starts) == 1
        )
        if is_unresolved.any():
            buffered.append(shards.filter(is_unresolved.repeat(sizes)))
        if sum(batch.nbytes for batch in buffered) >= SORT_BATCH_BYTES:
            yield pa.concat_batches(buffered)
            buffered = []
    if buffered:
        yield pa.concat_batches(buffered)


def _align_batches_to_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by anchor so that no shard is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        anchors = batch["anchor"].to_numpy()
        last_shard_start = anchors.searchsorted(anchors[-1])
        if last_shard_start:
            yield batch.slice(0, last_shard_start)
        pending = [batch.slice(last_shard_start)]
    yield from pending


def _search_shards(passages: pa.RecordBatch, window: int) -> Columns:
    """Return the runs of single-copy windows that differ from both neighbours in suffix order."""
    data, offsets = flat_bytes(passages["data"])
    shard_starts = find_runs(np.diff(passages["anchor"].to_numpy()) != 0)[0]
    order = suffix_arrays(data, np.append(offsets[shard_starts], len(data)))

    starts = offsets[:-1]
    n_windows = np.diff(offsets) - window + 1
    order = order[_ranges_to_mask(len(data), starts, n_windows)[order]]
    sorted_windows = np.ndarray(len(data) - window + 1, f"S{window}", data, strides=1)[
        order
    ]
    equals_next = sorted_windows[1:] == sorted_windows[:-1]
    is_single_copy = passages["copies"].to_numpy() == 1
    is_unique = _ranges_to_mask(
        len(data), starts[is_single_copy], n_windows[is_single_copy]
    )
    is_unique[order[1:][equals_next]] = is_unique[order[:-1][equals_next]] = False

    run_start, run_end = _true_runs(is_unique)
    row = offsets.searchsorted(run_start, "right") - 1
    start = passages["start"].to_numpy()[row] + run_start - offsets[row]
    return passages["doc_id"].take(row), start, run_end - run_start


def _remove_spans(batch: pa.RecordBatch, window: int) -> Columns:
    data, offsets = flat_bytes(batch["data"])

    def build_window_mask(span_lists: pa.Array) -> np.ndarray:
        base = offsets[:-1].repeat(span_lists.value_lengths().fill_null(0).to_numpy())
        start, n_windows = (
            field.to_numpy() for field in span_lists.flatten().flatten()[:2]
        )
        return _ranges_to_mask(len(data), base + start, n_windows)

    start, end = _true_runs(
        build_window_mask(batch["suspects"]) & ~build_window_mask(batch["cleared"])
    )
    end = end + window - 1
    row = offsets.searchsorted(start, "right") - 1
    is_new_span = np.ones(len(start), bool)
    is_new_span[1:] = (start[1:] > end[:-1]) | (row[1:] != row[:-1])
    start, end, row = (
        start[is_new_span],
        end[np.roll(is_new_span, -1)],
        row[is_new_span],
    )

    span_offsets = row.searchsorted(np.arange(batch.num_rows + 1))
    spans = pa.StructArray.from_arrays(
        [start - offsets[row], end - offsets[row]], ["start", "end"]
    )
    retained_bytes = binary_column(
        data[~_ranges_to_mask(len(data), start, end - start)],
        offsets - offsets_from_lengths(end - start)[span_offsets],
    )
    return (
        batch["doc_id"],
        np.diff(offsets),
        list_column(spans, span_offsets),
        retained_bytes,
    )


def _ranges_to_mask(size: int, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build a boolean mask from ranges, which must be non-empty and non-overlapping."""
    edges = np.zeros(size + 1, np.int8)
    edges[starts] = 1
    edges[starts + lengths] -= 1
    return edges[:-1].cumsum(dtype=np.int8).view(bool)


def _true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.diff(mask, prepend=False, append=False).nonzero()[0]
    return edges[::2], edges[1::2]
