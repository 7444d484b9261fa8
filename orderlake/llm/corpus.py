"""Shared DataFrame helpers for the corpus operators. None of them runs Python on the executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from orderlake.operators.skew import BROADCAST_ROWS, broadcast_if_small, can_broadcast
from orderlake.session import default_settings
from orderlake.sources.scratch import materialize

_LOW_DISK_USAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def settle(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared scratch directory and clean up upstream shuffle files."""
    with default_settings(rows.sparkSession, _LOW_DISK_USAGE_CONF):
        return materialize(rows)


def deduplicate_by_key(
    rows: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the maximum ``order_col`` per key.

    Ties are broken by the whole row cast to a string, so task retries are deterministic.
    Duplicate detection reads only the key column, and a table without duplicates is not shuffled.
    """
    rows = rows.filter(col(key).isNotNull())
    counts = rows.groupBy(key).agg(count("*").alias("n_rows"))
    dup_keys = counts.filter("n_rows > 1").select(key)
    if not dup_keys.count():
        return rows
    dup_keys = broadcast_if_small(settle(dup_keys))
    row_struct = struct("*")
    max_row = max_by(row_struct, struct(order_col, row_struct.cast("string"))).alias(
        "row"
    )
    deduped = (
        rows.join(dup_keys, key, "left_semi").groupBy(key).agg(max_row).select("row.*")
    )
    return (
        rows.join(dup_keys, key, "left_anti")
        .unionByName(deduped)
        .select(quoted_columns(rows))
    )


def quoted_columns(rows: DataFrame, alias: str = "") -> list[str]:
    """Return the column names in backticks, so that dots and spaces are treated literally."""
    prefix = f"{alias}." if alias else ""
    return [f"{prefix}`{name.replace('`', '``')}`" for name in rows.columns]


def text_bytes(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``data`` (the UTF-8 encoded text) for every row."""
    data = coalesce(col("text").cast("binary"), lit(b""))
    return docs.select(col("doc_id").cast("long"), data.alias("data"))


def document_bytes(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``data`` (the UTF-8 encoded text), deduplicated by id."""
    return text_bytes(deduplicate_by_key(docs.select("doc_id", "text")))


def filter_duplicate_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return the rows whose ``keys``, which should be narrow columns, occur more than once.

    Joining to a materialized table lets Spark split skewed keys.
    """
    dup_keys = settle(rows.groupBy(*keys).count().filter("count > 1").select(*keys))
    return rows.join(broadcast_if_small(dup_keys), keys, "left_semi")


def collect_by_document(rows: DataFrame, name: str) -> DataFrame:
    """Collect rows into one array of structs per ``doc_id``. Document length bounds its size."""
    fields = struct(*rows.drop("doc_id").columns)
    return rows.groupBy("doc_id").agg(collect_list(fields).alias(name))


def prefilter_by_ids(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Filter ``docs`` to the ids in ``wanted`` without shuffling it, allowing false positives.

    The ids are hashed into a bitmap of at most ``BROADCAST_ROWS`` words. The false positive rate
    grows with the number of ids, so an exact join or comparison must follow.
    """
    return _bitmap_filter(docs, wanted, "left_semi")


def join_texts(rows: DataFrame, corpus: DataFrame) -> DataFrame:
    """Inner join one row per document to the corpus, prefiltering it to minimize the shuffle."""
    return prefilter_by_ids(corpus, rows).join(rows.hint("shuffle_hash"), "doc_id")


def join_all_texts(rows: DataFrame, corpus: DataFrame) -> DataFrame:
    """Left join ``rows`` to the corpus. Like ``join_texts``, but keeps unmatched documents.

    These come from a second scan and are not shuffled, unless ``rows`` would saturate the bitmap.
    """
    build_side = rows.hint("shuffle_hash")
    if rows.count() > 64 * BROADCAST_ROWS:
        return corpus.join(build_side, "doc_id", "left")
    joined = prefilter_by_ids(corpus, rows).join(build_side, "doc_id", "left")
    return joined.unionByName(
        _bitmap_filter(corpus, rows, "left_anti"), allowMissingColumns=True
    )


def join_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join documents to the distinct rows of a narrow table on ``doc_id``, using an exact bitmap.

    Rows of ``ids`` are grouped by their other columns and packed into one bit each, with 64
    consecutive ids per word. Up to ``BROADCAST_ROWS`` words (32 million consecutive ids) are
    broadcast, so the texts are not shuffled. Above that they are shuffled, but never sorted. The
    two sides are aliased ``docs`` and ``ids``.
    """
    doc_id = col("doc_id").cast("long")
    other_cols = quoted_columns(ids.drop("doc_id"))
    word = shiftright(doc_id, 6)
    bit = _bit_mask(doc_id)
    bitmap = settle(
        ids.groupBy(word.alias("word"), *other_cols).agg(bit_or(bit).alias("bits"))
    )
    bitmap = bitmap.hint(
        "broadcast" if can_broadcast(bitmap.count()) else "shuffle_hash"
    )
    is_set = (word == col("ids.word")) & (bit.bitwiseAND(col("ids.bits")) != 0)
    return docs.alias("docs").join(bitmap.alias("ids"), is_set, how)


def exclude_documents(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by id and drop those in ``excluded_ids``, keeping all columns."""
    return join_ids(
        deduplicate_by_key(docs), excluded_ids.select("doc_id"), "left_anti"
    )


def _bitmap_filter(docs: DataFrame, wanted: DataFrame, how: str) -> DataFrame:
    id_hash = xxhash64("doc_id")
    word = pmod(shiftright(id_hash, 6), lit(BROADCAST_ROWS))
    bit = _bit_mask(id_hash)
    bitmap = wanted.groupBy(word.alias("word")).agg(bit_or(bit).alias("bits"))
    is_set = (word == bitmap["word"]) & (bit.bitwiseAND(bitmap["bits"]) != 0)
    return docs.join(broadcast(bitmap), is_set, how)


def _bit_mask(number: Column) -> Column:
    """Return a long with only bit ``number`` modulo 64 set."""
    return call_function(
        "shiftleft", lit(1).cast("long"), number.bitwiseAND(63).cast("int")
    )
