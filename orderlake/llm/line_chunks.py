"""Remove multi-line passages that repeat across a corpus, such as licences, menus and footers.

Chunk boundaries are content-defined, using a rolling hash of the last few lines. The first
boundaries in a repeated passage depend on the preceding text, so its copies may share no chunk.
A sliding window of the minimum repeat length is therefore also compared at every line, across chunk
boundaries. These windows cover the whole repeated passage, regardless of the surrounding text.
Chunk and window hashes are shuffled first; content is shuffled only for duplicate hashes.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, inline, struct
from xxhash import xxh3_64_intdigest

from orderlake.llm.batches import Columns, map_batches
from orderlake.llm.corpus import (
    collect_by_document,
    document_bytes,
    filter_duplicate_keys,
    settle,
    join_all_texts,
    join_texts,
)

_MODULUS = (1 << 61) - 1
_BASE = 1_000_003


@dataclass(frozen=True)
class Chunker:
    """Split text where the hash of the last ``window_lines`` lines is divisible by ``divisor``.

    Blank lines are neither hashed nor counted. Chunks have ``min_lines`` to ``max_lines`` lines.
    The final chunk may be shorter, in which case it does not count as a duplicate on its own.
    """

    window_lines: int = 2
    divisor: int = 2
    min_lines: int = 2
    max_lines: int = 32

    def chunks(self, data: bytes) -> Iterator[list[bytes]]:
        """Yield the lines of each chunk, without newlines. Empty text yields no chunks."""
        window = deque([0] * self.window_lines)
        drop_factor = pow(_BASE, self.window_lines, _MODULUS)
        chunk, n_lines, rolling_hash = [], 0, 0
        for line in data.split(b"\n") if data else ():
            chunk.append(line)
            if not line.strip():
                continue
            n_lines += 1
            window.append(xxh3_64_intdigest(line))
            rolling_hash = (
                rolling_hash * _BASE + window[-1] - window.popleft() * drop_factor
            ) % _MODULUS
            if n_lines >= (
                self.max_lines if rolling_hash % self.divisor else self.min_lines
            ):
                yield chunk
                chunk, n_lines = [], 0
        if chunk:
            yield chunk

    def spans(self, data: bytes) -> list[tuple[int, int]]:
        """Return the byte range of each ``min_lines`` window and each chunk at least that long."""
        spans = set()
        line_starts = deque(maxlen=self.min_lines)
        offset = 0
        for lines in self.chunks(data):
            start, n_lines = offset, 0
            for line in lines:
                if line.strip():
                    n_lines += 1
                    line_starts.append(offset)
                    if len(line_starts) == self.min_lines:
                        spans.add((line_starts[0], offset + len(line)))
                offset += len(line) + 1
            if n_lines >= self.min_lines:
                spans.add((start, offset - 1))
        return sorted(spans)

    def digest(self, chunk: bytes) -> int:
        return xxh3_64_intdigest(chunk) >> 1


def remove_repeated_chunks(
    docs: DataFrame, chunker: Chunker = Chunker(), keep_first: bool = True
) -> DataFrame:
    """Remove byte-identical multi-line passages repeated within or across documents.

    With ``keep_first``, the first occurrence in the document with the smallest id is kept, except
    for lines that overlap a later copy of some passage. Every non-blank line is thus kept at least
    once. Returns ``doc_id``, the remaining lines as ``text``, ``n_chunks``, ``n_removed_chunks``
    (chunks with no remaining lines) and ``n_removed_lines``.

    Null or empty text produces empty text with no chunks, and long text is not truncated.
    Rows with a null id are dropped, and duplicate ids are resolved by keeping the greatest text.
    Other columns are ignored, and empty input returns no rows.
    """
    corpus = document_bytes(docs)
    index = map_batches(
        corpus,
        lambda batch: _index_chunks(batch, chunker),
        "doc_id long, start int, end int, digest long",
    )
    candidates = settle(
        collect_by_document(
            filter_duplicate_keys(settle(index), ["digest"]).drop("digest"), "spans"
        )
    )

    span_key = ["doc_id", "start", "end"]
    contents = map_batches(
        join_texts(candidates, corpus),
        _extract_chunk_contents,
        "doc_id long, start int, end int, content binary",
    )
    occurrences = contents.groupBy("content").agg(
        F.min(struct(*span_key)).alias("first"), count("*").alias("copies")
    )
    retained = (occurrences if keep_first else occurrences.filter("copies = 1")).select(
        "first.*"
    )
    removed = candidates.select("doc_id", inline("spans")).join(
        retained, span_key, "left_anti"
    )
    removed = settle(collect_by_document(removed, "removed"))
    return map_batches(
        join_all_texts(removed, corpus),
        lambda batch: _rebuild_documents(batch, chunker),
        "doc_id long, text string, n_chunks long, n_removed_chunks long, n_removed_lines long",
    )


def _index_chunks(batch: pa.RecordBatch, chunker: Chunker) -> Columns:
    rows = [
        (doc_id, start, end, chunker.digest(data[start:end]))
        for doc_id, data in zip(batch["doc_id"].to_pylist(), batch["data"].to_pylist())
        for start, end in chunker.spans(data)
    ]
    return list(zip(*rows)) or [()] * 4


def _extract_chunk_contents(batch: pa.RecordBatch) -> Columns:
    rows = [
        (
            doc["doc_id"],
            span["start"],
            span["end"],
            doc["data"][span["start"] : span["end"]],
        )
        for doc in batch.to_pylist()
        for span in doc["spans"]
    ]
    return list(zip(*rows))


def _rebuild_documents(batch: pa.RecordBatch, chunker: Chunker) -> Columns:
    rows = []
    for data, spans in zip(batch["data"].to_pylist(), batch["removed"].to_pylist()):
        # Include each span's trailing newline so that an empty last line is also marked.
        is_removed = bytearray(len(data) + 1)
        for span in spans or ():
            start, stop = span["start"], span["end"] + 1
            is_removed[start:stop] = b"\1" * (stop - start)
        chunks = list(chunker.chunks(data))
        retained_lines = []
        n_removed_chunks = 0
        offset = 0
        for lines in chunks:
            n_retained_before = len(retained_lines)
            for line in lines:
                if not is_removed[offset]:
                    retained_lines.append(line)
                offset += len(line) + 1
            n_removed_chunks += len(retained_lines) == n_retained_before
        text = b"\n".join(retained_lines).decode(errors="replace")
        rows.append(
            (
                text,
                len(chunks),
                n_removed_chunks,
                sum(map(len, chunks)) - len(retained_lines),
            )
        )
    return batch["doc_id"], *zip(*rows)
