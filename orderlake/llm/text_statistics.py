"""Language-agnostic text quality features based on structure, byte distribution and repetition."""

from __future__ import annotations

import math
import string
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderlake.llm.arrays import matrix_column
from orderlake.llm.batches import Columns, map_batches
from orderlake.llm.corpus import document_bytes

_PROSE_PUNCTUATION = ".,;:'\"()-?"
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "prose_marks": _PROSE_PUNCTUATION.encode(),
    "symbols": bytes(
        ord(char) for char in string.punctuation if char not in _PROSE_PUNCTUATION
    ),
    "white_space": string.whitespace.encode(),
    "beyond_ascii": bytes(range(0x80, 0x100)),
}
_IN_CLASS = np.array(
    [np.isin(range(256), list(members)) for members in _BYTE_CLASSES.values()]
)
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')


def compute_statistics(data: bytes) -> dict[str, float]:
    """Compute named statistics for one UTF-8 text. All values are finite, even for empty text."""
    byte_freqs = np.bincount(np.frombuffer(data, np.uint8), minlength=256) / max(
        len(data), 1
    )
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    words = data.lower().split()
    word_counts = Counter(words)
    n_words = max(len(words), 1)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    lines = list(filter(None, map(bytes.strip, data.split(b"\n"))))
    n_lines = max(len(lines), 1)
    return dict(zip(_BYTE_CLASSES, _IN_CLASS @ byte_freqs)) | {
        "byte_entropy": -nonzero_freqs @ np.log2(nonzero_freqs),
        "log_words": math.log(n_words),
        "log_word_length": math.log1p(word_lengths.sum() / n_words),
        "short_words": np.count_nonzero((word_lengths > 1) & (word_lengths < 4))
        / n_words,
        "commonest_word": (max(word_counts.values(), default=1) - 1) / n_words,
        "repeated_words": (len(words) - len(word_counts)) / n_words,
        "repeated_word_pairs": (n_words - 1 - len(set(pairwise(words)))) / n_words,
        "log_line_words": math.log(n_words / n_lines),
        "repeated_lines": (len(lines) - len(set(lines))) / n_lines,
        "finished_lines": sum(line.endswith(_SENTENCE_ENDS) for line in lines)
        / n_lines,
    }


STATISTICS = tuple(compute_statistics(b""))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with the ``statistics`` of its full text, in ``STATISTICS`` order."""

    def compute_batch(batch: pa.RecordBatch) -> Columns:
        rows = [
            list(compute_statistics(data).values())
            for data in batch["data"].to_pylist()
        ]
        return batch["doc_id"], matrix_column(np.array(rows, np.float32))

    return map_batches(
        document_bytes(docs), compute_batch, "doc_id long, statistics array<float>"
    )
