"""Tests for the corpus pipeline, from raw documents to token IDs."""

from hashlib import sha256

import pytest
from pyspark.sql.functions import col, expr, when

import corpus_pipeline
from orderlake.llm import queries
from tests.compare import collect_by_key, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_prose,
    make_documents_from_pairs,
    load_texts,
)
from tests.llm.test_simhash import brute_force, reference_fingerprint
from tests.shop import frame

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture
def data_dir(spark, data_dir, tmp_path) -> str:
    """Extend the sample corpus with synthetic near-duplicates made by doubling spaces."""
    docs = queries.read_table(spark, data_dir, "documents")
    tables_dir = f"{tmp_path}/tables"
    column_overrides = {
        "doc_id": -1 - col("doc_id"),
        "text": expr("replace(text, ' ', '  ')"),
    }
    near_duplicates_df = docs.filter("doc_id < 20").withColumns(column_overrides)
    docs.union(near_duplicates_df).write.parquet(f"{tables_dir}/documents.parquet")
    queries.read_table(spark, data_dir, "labels").write.parquet(
        f"{tables_dir}/labels.parquet"
    )
    return tables_dir


def test_each_stage_processes_previous_stage_output(
    spark, data_dir, tmp_path, monkeypatch
):
    docs = source_df = queries.read_table(spark, data_dir, "documents")
    texts = load_texts(spark, data_dir)
    ids_per_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == source_df.dtypes
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        ids_per_stage.append([doc_id for (doc_id,) in values(docs, "doc_id")])
    quality_ids, exact_dedup_ids, near_dedup_ids, sampled_ids, encoded_ids = (
        ids_per_stage
    )

    predictions_df = queries.quality_classifier(spark, data_dir)
    assert quality_ids == [
        doc_id for (doc_id,) in values(predictions_df.filter("predicted = 1"), "doc_id")
    ]
    assert exact_dedup_ids == sorted(
        {texts[n].encode().lower(): n for n in quality_ids}.values()
    )
    components = brute_force(
        {n: reference_fingerprint(texts[n]) for n in exact_dedup_ids}, 3
    )
    assert near_dedup_ids == sorted(set(components.values()))
    assert (
        len(texts)
        > len(quality_ids)
        > len(exact_dedup_ids)
        > len(near_dedup_ids)
        > len(set(sampled_ids))
    )
    assert set(sampled_ids) < set(near_dedup_ids) and encoded_ids == sampled_ids

    languages = collect_by_key(source_df, "doc_id", "lang")
    n_english_tokens = sum(
        len(texts[n].split()) for n in sampled_ids if languages[n] == "en"
    )
    assert n_english_tokens / sum(
        len(texts[n].split()) for n in sampled_ids
    ) == pytest.approx(0.4, abs=0.05)
    digests = [(n, sha256(texts[n].encode()).hexdigest()) for n in sampled_ids]
    assert values(docs, "doc_id", "decoded_sha256") == digests

    monkeypatch.setattr(
        "sys.argv", ["", "--tables", data_dir, "--output", f"{tmp_path}/ids"]
    )
    corpus_pipeline.main()
    assert values(spark.read.parquet(f"{tmp_path}/ids")) == values(docs)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, tmp_path, name):
    labels = [(doc_id, 1) for doc_id in range(20)] + [(None, 0), (1, None)]
    frame(spark, "doc_id long, quality int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(0, 300_000)]),
        (None, "no id"),
        (50, "b"),
        (50, "b"),
    ]
    docs = make_documents_from_pairs(spark, rows).withColumn(
        "lang", when(col("doc_id") > 5, "en")
    )

    result_df = STAGES[name](spark, docs, str(tmp_path))
    dropped_ids = {"exact_dedup": {0}, "simhash_near_dedup": {1, 2, 3}}.get(name, set())
    if name == "byte_bpe":
        assert values(result_df, "doc_id") == values(docs, "doc_id")
    else:
        assert result_df.dtypes == docs.dtypes
        expected = sorted({row for row in rows if row[0] not in dropped_ids | {None}})
        assert values(result_df, "doc_id", "text") == expected
    empty_result_df = STAGES[name](spark, docs.limit(0), str(tmp_path))
    assert (empty_result_df.dtypes, empty_result_df.count()) == (result_df.dtypes, 0)
