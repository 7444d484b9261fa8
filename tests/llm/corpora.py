"""Builders for small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.shop import frame

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "data count row n_rows word bits digest prefix n_bytes kept keep_id fingerprint node parent "
    "component_id score statistics label ids shard start rate copies posterior n_tokens weights "
    "removed suspects plan docs a.b `c"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "a\0b",
    "It's  they'll 'S don't\t\tstop \n next\n\nline  ",
    "naïve café à la crème, Straße \N{NO-BREAK SPACE} x \N{EM SPACE}y\x85 z\x1c w",
    "Привет мир, 你好 世界 📦📦 ½ ² 12345",
    "trailing blanks \n\n",
    "leading <|endoftext|> marker",
]


def make_documents(spark: SparkSession, texts) -> DataFrame:
    """Build documents from a list of texts (ids start at 0) or from an id-to-text mapping."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return make_documents_from_pairs(spark, rows)


def make_documents_from_pairs(spark: SparkSession, rows) -> DataFrame:
    """Build a multi-partition DataFrame of (id, text) pairs, adding columns to catch collisions."""
    docs = frame(spark, "doc_id long, text string", rows).repartition(3)
    return with_conflicting_columns(docs)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.select("*", *extra_columns)


def make_edge_case_id_documents(spark: SparkSession, text: str) -> DataFrame:
    """Build rows with null and duplicate ids that reduce to one document: id 1 with ``text``."""
    return make_documents_from_pairs(
        spark, [(None, text), (1, text), (1, text), (1, None), (1, "")]
    )


def generate_prose(
    seed: int, n_words: int, syllables: str = "ta re mi so lu ke an ob is ur"
) -> str:
    """Generate sentences of random synthetic words, a few sentences per line."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=n_words - 1)
    return "".join(
        word + sep for word, sep in zip(words, [*separators, "."])
    ).capitalize()


def load_texts(spark: SparkSession, data_dir: str) -> dict[int, str]:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return {doc_id: text or "" for doc_id, text in docs.collect()}
