"""Queries that run each operator with production settings, given a session and an input folder.

The folder holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as ``<name>.parquet``.
Where an operator returns full texts or id lists, its query reports their sizes and digests.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    format_string,
    length,
    sha2,
    size,
)

from orderlake.llm import byte_bpe, maxscore, mixing, quality, simhash, token_files
from orderlake.llm.corpus import document_bytes, join_ids
from orderlake.llm.exact_dedup import exact_duplicates, lower_ascii
from orderlake.llm.html_text import extract_text
from orderlake.llm.json_tokenizer import JsonTokenizer
from orderlake.llm.line_chunks import remove_repeated_chunks
from orderlake.llm.repeated_spans import remove_repeated_spans
from orderlake.llm.words import get_tokenizer_path
from orderlake.sources.scratch import create_scratch_folder

QUALITY_THRESHOLD = 0.3
SHINGLE_WORDS = 3
SIMHASH_RADIUS = 3
REPEAT_BYTES = 200
END_OF_DOCUMENT_ID = 0
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}

EXACT_DUPLICATES_SQL = """
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''),
                             'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM folded
WINDOW copies AS (PARTITION BY text)
"""

HIGHEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, r.vec_id, list_dot_product(q.weights, r.weights)::BIGINT AS score
    FROM vectors q JOIN vectors r ON q.vec_id <> r.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER best)::INTEGER AS rank, vec_id, score
FROM scored
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY row_number() OVER best <= 5
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_holdout() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").filter(~is_holdout())


def standard_vocabulary() -> byte_bpe.ByteBpe:
    return byte_bpe.ByteBpe.from_file(get_tokenizer_path("byte_bpe_50k.tiktoken"))


def plan_languages(docs: DataFrame, labels: DataFrame) -> mixing.Mixture:
    """Plan a mixture matching ``LANGUAGE_WEIGHTS``, upsampling rare languages without a cap.

    Only the ``lang`` of labelled documents is trusted.
    """
    labelled = join_ids(docs, labels.select("doc_id"), "left_semi")
    examples = labelled.selectExpr("text", "lang AS domain")
    return mixing.plan_mixture(docs, examples, LANGUAGE_WEIGHTS, max_rate=math.inf)


def line_chunk_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate multi-line passages across the corpus, keeping the first occurrence."""
    return remove_repeated_chunks(read_table(spark, folder, "documents"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    docs = read_table(spark, folder, "documents")
    return byte_bpe.encode_documents(docs, standard_vocabulary(), decode=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def html_layout_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's visible text, preserving paragraph, list and table layout."""
    return extract_text(read_table(spark, folder, "pages"))


def maxscore_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five other vectors by inner product for each id divisible by 50."""
    vectors = maxscore.quantize(read_table(spark, folder, "embeddings"))
    return maxscore.top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 200-byte substrings; return per-document counts and a digest of the rest."""
    return remove_repeated_spans(
        read_table(spark, folder, "documents"), REPEAT_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id among its near duplicates."""
    docs = read_table(spark, folder, "documents")
    groups = simhash.near_duplicates(docs, SHINGLE_WORDS, SIMHASH_RADIUS)
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's duplicate group, the retained id and the normalized text's digest."""
    docs = read_table(spark, folder, "documents")
    digest = sha2(lower_ascii(col("data")), 256).alias("text_sha256")
    return exact_duplicates(docs).join(
        document_bytes(docs).select("doc_id", digest), "doc_id"
    )


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of high quality and whether it meets the threshold."""
    docs = read_table(spark, folder, "documents")
    return quality.quality_scores(docs, training_labels(spark, folder)).select(
        "doc_id",
        is_holdout().alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def huffman_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write Huffman-coded token files, then read back each document's position and checksum."""
    tokenizer = JsonTokenizer.from_file(
        get_tokenizer_path("byte_bpe_50k.json"), END_OF_DOCUMENT_ID
    )
    output = create_scratch_folder(spark, "tokens")
    token_files.write_token_files(
        read_table(spark, folder, "documents"), tokenizer, output
    )
    stored = token_files.read_token_files(spark, output)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def soft_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's language posterior, sampling rate and copies for the target mix."""
    docs = read_table(spark, folder, "documents")
    return plan_languages(docs, read_table(spark, folder, "labels")).plan
