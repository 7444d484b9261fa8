"""Soft domain classification of texts, using naive Bayes over hashed byte 4-grams."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from orderlake.llm.arrays import flat_bytes, matrix_column
from orderlake.llm.batches import Columns, map_batches, sum_batches
from orderlake.llm.corpus import document_bytes

BUCKET_BITS = 14
# Overlapping n-grams are highly correlated. Cap the effective n-gram count per text, so that a
# mixed-domain text keeps some probability for each of its domains regardless of length.
EVIDENCE = 8.0

_BUCKETS = 1 << BUCKET_BITS


@dataclass(frozen=True)
class DomainModel:
    """Naive Bayes model holding the log probability of each n-gram bucket per domain."""

    domains: tuple[str, ...]
    log_likelihoods: np.ndarray

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return one row of domain probabilities per text, assuming a uniform prior."""
        rows, buckets = _hash_byte_ngrams(texts)
        sums = [
            np.bincount(rows, log_p[buckets], len(texts))
            for log_p in self.log_likelihoods
        ]
        temperature = np.maximum(np.bincount(rows, minlength=len(texts)) / EVIDENCE, 1)
        logits = (np.array(sums) / temperature).T
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def memberships(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens`` (split on whitespace) and ``posterior`` per document."""
        model_bc = docs.sparkSession.sparkContext.broadcast(self)

        def classify(batch: pa.RecordBatch) -> Columns:
            n_tokens = [len(data.split()) for data in batch["data"].to_pylist()]
            return (
                batch["doc_id"],
                n_tokens,
                matrix_column(model_bc.value.posteriors(batch["data"])),
            )

        schema = "doc_id long, n_tokens long, posterior array<double>"
        return map_batches(document_bytes(docs), classify, schema, 1 << 20)


def fit_domains(examples: DataFrame, domains: Sequence[str]) -> DomainModel:
    """Fit a model for ``domains`` on all rows of a labelled table with ``text`` and ``domain``.

    Rows with an unlisted or null domain are ignored. Domains without training text are omitted
    from the model. If no domain has any, all are kept and every text gets a uniform posterior.
    """
    label = array_position(lit(list(domains)), col("domain").cast("string")) - 1
    labelled = examples.select(col("text").cast("binary"), label.alias("label"))
    shape = len(domains), _BUCKETS

    def count_ngrams(batch: pa.RecordBatch) -> np.ndarray:
        rows, buckets = _hash_byte_ngrams(batch["text"])
        flat_indices = (batch["label"].to_numpy() * _BUCKETS)[rows] + buckets
        return np.bincount(flat_indices, minlength=np.prod(shape)).reshape(shape)

    counts = sum_batches(
        labelled.filter("label >= 0 AND text IS NOT NULL"), count_ngrams, shape
    )
    if not counts.any():
        return DomainModel(tuple(domains), counts)
    has_data = counts.any(axis=1)
    frequencies = counts[has_data] / counts[has_data].sum(axis=1, keepdims=True)
    # Smooth relative frequencies instead of counts, so the effect is independent of domain size.
    smoothed = 0.99 * frequencies + 0.01 / _BUCKETS
    return DomainModel(tuple(np.array(domains)[has_data].tolist()), np.log(smoothed))


def _hash_byte_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every byte 4-gram that lies within a single text."""
    data, offsets = flat_bytes(texts)
    rows = np.arange(len(texts), dtype=np.int32).repeat(np.diff(offsets))
    same_row = rows[:-3] == rows[3:]
    ngrams = np.ndarray(len(same_row), "<u4", data, strides=1)[same_row]
    return rows[3:][same_row], (ngrams * np.uint32(0x9E3779B1)) >> (32 - BUCKET_BITS)
