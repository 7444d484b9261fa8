"""Exact deduplication by progressive refinement, using only DataFrame functions.

Documents are grouped by length. Groups with multiple documents are then split by a prefix hash,
and the remaining candidates are compared by the SHA-256 of their full text. No text is shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    decode,
    encode,
    length,
    sha2,
    substring,
    translate,
    unhex,
    xxhash64,
)

from orderlake.llm.corpus import (
    document_bytes,
    filter_duplicate_keys,
    prefilter_by_ids,
    settle,
    exclude_documents,
)
from orderlake.operators.skew import with_group_aggregates

PREFIX_BYTES = 64


def lower_ascii(data: Column) -> Column:
    """Lowercase A-Z in binary ``data``. The Latin-1 round trip is safe for arbitrary bytes."""
    text = decode(data, "ISO-8859-1")
    return encode(
        translate(text, string.ascii_uppercase, string.ascii_lowercase), "ISO-8859-1"
    )


def exact_duplicates(docs: DataFrame, prefix_bytes: int = PREFIX_BYTES) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and a ``kept`` flag for each document.

    Comparison is ASCII case-insensitive, and the largest id in each duplicate group is kept.

    Null and empty texts form one group, and long texts are never truncated.
    Rows with a null id are ignored, and rows that share an id are deduplicated to the one with the
    maximum text. Other columns are not read, and empty input returns no rows.
    """
    corpus = document_bytes(docs)
    prefix_hash = xxhash64(lower_ascii(substring("data", 1, prefix_bytes)))
    fingerprints = settle(
        corpus.select(
            "doc_id", length("data").alias("n_bytes"), prefix_hash.alias("prefix")
        )
    )
    same_length = filter_duplicate_keys(fingerprints, ["n_bytes"])
    same_prefix = filter_duplicate_keys(same_length, ["n_bytes", "prefix"])

    digest = unhex(sha2(lower_ascii(col("data")), 256))
    digests = settle(
        prefilter_by_ids(corpus, same_prefix).select("doc_id", digest.alias("digest"))
    )
    groups = with_group_aggregates(
        digests, ["digest"], "doc_id", keep_id=F.max("doc_id"), group_size=count("*")
    )
    return (
        fingerprints.join(groups, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "coalesce(keep_id, doc_id) AS keep_id",
            "coalesce(group_size, 1) AS group_size",
        )
        .withColumn("kept", col("doc_id") == col("keep_id"))
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents that ``exact_duplicates`` keeps, with all their columns."""
    return exclude_documents(docs, exact_duplicates(docs).filter("NOT kept"))
