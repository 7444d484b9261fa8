"""Tests that the built-in corpus queries return the expected schemas, even on empty tables."""

import pytest
from pyspark.sql.types import StructType

from orderlake.llm import queries

EXPECTED_SCHEMAS = {
    queries.line_chunk_dedup: (
        "doc_id long, text string, n_chunks long, n_removed_chunks long, n_removed_lines long"
    ),
    queries.byte_bpe_round_trip: (
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    ),
    queries.html_layout_text: "page_id long, text string",
    queries.maxscore_top_k: "query_id long, rank int, vec_id long, score long",
    queries.suffix_array_dedup: (
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    ),
    queries.simhash_near_dedup: "doc_id long, fingerprint string, component_id long",
    queries.exact_dedup: (
        "doc_id long, keep_id long, group_size long, kept boolean, text_sha256 string"
    ),
    queries.quality_classifier: "doc_id long, held_out boolean, score double, predicted int",
    queries.huffman_token_files: "doc_id long, start long, n_tokens long, ids_crc32 long",
    queries.soft_mixture: (
        "doc_id long, n_tokens long, posterior map<string, double>, rate double, copies int"
    ),
}


@pytest.fixture(scope="module")
def empty_tables(spark, data_dir, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "pages", "embeddings"):
        queries.read_table(spark, data_dir, name).limit(0).write.parquet(
            f"{tables_dir}/{name}.parquet"
        )
    return str(tables_dir)


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(spark, empty_tables, query):
    result_df = query(spark, empty_tables)
    assert (
        result_df.schema.simpleString()
        == StructType.fromDDL(EXPECTED_SCHEMAS[query]).simpleString()
    )
    assert result_df.collect() == []
