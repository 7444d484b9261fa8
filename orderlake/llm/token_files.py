"""Store a corpus as one Huffman-coded stream of token ids, in ascending ``doc_id`` order.

The output is three Parquet tables, so Spark's commit protocol protects writes on any file system:

- ``code``: the code length (``n_bits``) of every observed ``token_id``, which determines the code.
- ``segments``: partitioned by ``shard``, with one row per run of documents: their ``doc_ids`` and
  ``n_tokens``, their token offset within the shard (``shard_offset``), their encoded ``bits``, and
  the bit offset of every block (``checkpoints``).
- ``shards``: the global token offset of each shard (``shard_start``). This table is written last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode

from orderlake.llm.arrays import (
    binary_column,
    flat_bytes,
    offsets_from_lengths,
    find_runs,
)
from orderlake.llm.batches import Columns, map_partitions
from orderlake.llm.corpus import document_bytes, settle
from orderlake.llm.huffman import HuffmanCode, code_lengths
from orderlake.llm.json_tokenizer import JsonTokenizer
from orderlake.operators.ordered import RunningSum, scan_in_order
from orderlake.operators.skew import broadcast_if_small

_SEGMENT_SCHEMA = (
    "shard int, shard_offset long, doc_ids array<long>, n_tokens array<long>, "
    "checkpoints array<long>, bits binary"
)
# Huffman-coded data does not compress further, and small row groups bound reader memory usage.
_SEGMENT_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


def write_token_files(
    docs: DataFrame, tokenizer: JsonTokenizer, folder: str, max_code_bits: int = 20
) -> None:
    """Write the documents' token ids to a new ``folder``, with one shard per shuffle partition.

    Existing tables are never overwritten. Code lengths break frequency ties by token id.

    Null or empty text yields only the end token, and a very long text gets its own segment.
    Rows with a null id are dropped, and duplicate ids are resolved by keeping the greatest text.
    Other columns are not read, and empty input reads back as no rows.
    """
    spark = docs.sparkSession
    tokens = settle(_tokenize_in_order(document_bytes(docs), tokenizer))
    ids, counts = _collect_vocab_columns(_count_token_ids(tokens))
    lengths = code_lengths(counts, max_code_bits)
    code_df = spark.createDataFrame(pa.table({"token_id": ids, "n_bits": lengths}))
    code_df.coalesce(1).write.parquet(f"{folder}/code")

    segments = _encode_segments(tokens, HuffmanCode(ids, lengths))
    writer = segments.sortWithinPartitions("shard", "shard_offset").write.partitionBy(
        "shard"
    )
    writer.options(**_SEGMENT_WRITE_OPTIONS).parquet(f"{folder}/segments")
    _compute_shard_offsets(_read_segments(spark, folder)).write.parquet(
        f"{folder}/shards"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    ``ids`` is binary: little-endian unsigned 32-bit integers, including the end token.
    """
    code = HuffmanCode(*_collect_vocab_columns(spark.read.parquet(f"{folder}/code")))
    shards = broadcast_if_small(spark.read.parquet(f"{folder}/shards"))
    segments = _read_segments(spark, folder).join(shards, "shard")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for segment in (row for batch in batches for row in batch.to_pylist()):
            offsets = offsets_from_lengths(segment["n_tokens"])
            ids = code.decode(segment["bits"], segment["checkpoints"], offsets[-1])
            starts = segment["shard_start"] + segment["shard_offset"] + offsets[:-1]
            packed_ids = binary_column(ids.astype("<u4", copy=False), 4 * offsets)
            yield segment["doc_ids"], starts, segment["n_tokens"], packed_ids

    return map_partitions(
        segments, decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_segments(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{folder}/segments")


def _tokenize_in_order(corpus: DataFrame, tokenizer: JsonTokenizer) -> DataFrame:
    """Range-partition by ``doc_id`` and return each document's raw ``ids``, shard and offset."""
    broadcast_tokenizer = corpus.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        base_offset = 0
        for batch in batches:
            ids, offsets = broadcast_tokenizer.value.encode(batch["data"])
            shard = np.full(batch.num_rows, TaskContext.get().partitionId())
            yield batch["doc_id"], shard, base_offset + offsets[:-1], binary_column(
                ids, 4 * offsets
            )
            base_offset += len(ids)

    sorted_docs = corpus.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = "doc_id long, shard int, shard_offset long, ids binary"
    return map_partitions(sorted_docs, tokenize, schema)


def _unpack_token_ids(packed_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flat_bytes(packed_ids)
    return data.view("<i4"), offsets // 4


def _count_token_ids(tokens: DataFrame) -> DataFrame:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(0, np.int64)
        for batch in batches:
            counts = np.bincount(
                _unpack_token_ids(batch["ids"])[0], minlength=len(totals)
            )
            counts[: len(totals)] += totals
            totals = counts
        yield totals.nonzero()[0], totals[totals > 0]

    partial_counts = map_partitions(
        tokens.select("ids"), count_tokens, "token_id long, n long"
    )
    return partial_counts.groupBy("token_id").agg(F.sum("n"))


def _collect_vocab_columns(vocab_df: DataFrame) -> list[np.ndarray]:
    """Collect each column to the driver in ``token_id`` order. The vocabulary bounds the size."""
    return [
        column.to_numpy() for column in vocab_df.toArrow().sort_by("token_id").columns
    ]


def _encode_segments(tokens: DataFrame, code: HuffmanCode) -> DataFrame:
    """Encode one segment for each run of rows in a batch that are contiguous in the stream."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            shard = batch["shard"].to_numpy()
            offset = batch["shard_offset"].to_numpy()
            shift = offset - _unpack_token_ids(batch["ids"])[1][:-1]
            for start, size in zip(
                *find_runs((np.diff(shard) != 0) | (np.diff(shift) != 0))
            ):
                ids, offsets = _unpack_token_ids(batch["ids"].slice(start, size))
                bits, checkpoints = code.encode(ids)
                doc_ids = batch["doc_id"].slice(start, size).to_numpy()
                segment = (
                    shard[start],
                    offset[start],
                    doc_ids,
                    np.diff(offsets),
                    checkpoints,
                    bits,
                )
                yield [[value] for value in segment]

    return map_partitions(tokens, encode, _SEGMENT_SCHEMA)


def _compute_shard_offsets(segments: DataFrame) -> DataFrame:
    doc_lengths = segments.select("shard", explode("n_tokens").alias("n_tokens"))
    shard_sizes = doc_lengths.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_ends = scan_in_order(shard_sizes, [], ["shard"], shard_end=RunningSum("size"))
    return shard_ends.selectExpr("shard", "shard_end - size AS shard_start")
