"""From raw documents to the token ids of a clean, deduplicated and balanced training corpus.

Each stage takes a SparkSession, the previous stage's output and the table directory. All stages
except the last preserve the input columns, regardless of their names. The first four drop rows with
a null ``doc_id`` and deduplicate by ``doc_id``, keeping the row whose text sorts last. Every stage
processes text without truncation, treats null text as empty, and returns no rows for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from orderlake.llm import queries
from orderlake.llm.byte_bpe import encode_documents
from orderlake.llm.corpus import settle
from orderlake.llm.exact_dedup import drop_exact_duplicates
from orderlake.llm.quality import drop_low_quality
from orderlake.llm.simhash import drop_near_duplicates
from orderlake.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below the threshold.

    Scores equal to the threshold pass, and identical texts get the same result. Null labels are
    ignored. If no document is labeled, all documents are kept.
    """
    return drop_low_quality(
        docs, queries.training_labels(spark, sf_dir), queries.QUALITY_THRESHOLD
    )


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id.

    Null and empty texts are treated as duplicates of each other.
    """
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each SimHash near-duplicate cluster.

    Null texts and texts with no words all have a fingerprint of zero.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.SIMHASH_RADIUS)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match each language's target token share.

    Upsampled copies keep their id. Documents whose ``lang`` is null or has no weight are excluded
    from classifier training but still sampled based on their text. Empty texts count toward all
    languages.
    """
    return queries.plan_languages(
        docs, queries.read_table(spark, sf_dir, "labels")
    ).apply(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids``, ``n_tokens`` and SHA-256 of the decoded text.

    Duplicate rows are each encoded. Null or empty text produces no token ids.
    """
    return encode_documents(docs, queries.standard_vocabulary(), decode=True).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", dedup_exact),
    ("simhash_near_dedup", dedup_near),
    ("soft_mixture", mix_languages),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results to Parquet."""
    *filter_stages, (_, final_stage) = STAGES
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in filter_stages:
        docs = settle(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables", required=True, help="folder with documents and labels"
    )
    parser.add_argument("--output", required=True, help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
