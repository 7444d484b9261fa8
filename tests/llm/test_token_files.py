"""Tests for Huffman coding and lossless round trips of token files."""

import heapq
import itertools
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from orderlake.llm import queries
from orderlake.llm.huffman import BLOCK_IDS, HuffmanCode, code_lengths
from orderlake.llm.json_tokenizer import JsonTokenizer
from orderlake.llm.token_files import read_token_files, write_token_files
from orderlake.llm.words import get_tokenizer_path
from tests.compare import data_files, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_id_documents,
    generate_prose,
    load_texts,
)
from tests.llm.test_byte_bpe import EDGE_CASE_CHARACTERS

BYTE_BPE_VOCAB_FILE = "byte_bpe_50k.json"
HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(1, 100), min_size=2, max_size=6), st.integers(3, 4))
def test_length_limited_code_is_optimal_and_complete(counts, max_bits):
    lengths = code_lengths(np.array(counts), max_bits)
    candidates = np.array(
        list(itertools.product(range(1, max_bits + 1), repeat=len(counts)))
    )
    min_cost = (candidates[(0.5**candidates).sum(axis=1) <= 1] @ counts).min()
    assert (lengths @ counts, (0.5**lengths).sum()) == (min_cost, 1)
    assert lengths.max() <= max_bits


def test_large_length_limit_matches_unconstrained_huffman_cost():
    counts = np.random.default_rng(0).integers(1, 1000, 500)
    heap, cost = sorted(counts), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        cost += merged
    assert code_lengths(counts, 24) @ counts == cost


def test_code_lengths_rejects_too_many_ids_for_max_bits():
    with pytest.raises(ValueError, match="at most 2 bits"):
        code_lengths(np.ones(5, np.int64), 2)


def test_codes_are_canonical_and_written_msb_first():
    code = HuffmanCode(np.array([9, 3, 7, 5]), np.array([3, 3, 1, 2]))
    bits, _ = code.encode(np.array([7, 5, 3, 9]))
    assert f"{int.from_bytes(bits[:2]):016b}" == "".join(
        ["0", "10", "110", "111"]
    ).ljust(16, "0")


@pytest.mark.parametrize("n_ids, max_bits", [(1, 8), (40, 6), (40, 24)])
def test_blocks_decode_independently_from_checkpoints(n_ids, max_bits):
    code = HuffmanCode(
        np.arange(n_ids) * 1000, code_lengths(2 ** np.arange(n_ids), max_bits)
    )
    ids = np.random.default_rng(0).integers(n_ids, size=3 * BLOCK_IDS + 1) * 1000
    bits, checkpoints = code.encode(ids)
    assert code.decode(bits, checkpoints, len(ids)).tolist() == ids.tolist()
    blocks = np.split(ids, range(BLOCK_IDS, len(ids), BLOCK_IDS))
    for block, checkpoint in zip(blocks, checkpoints, strict=True):
        # Zero the bytes before the block to verify that decoding does not depend on them.
        masked_bits = bytes(int(checkpoint) // 8) + bits[checkpoint // 8 :]
        assert (
            code.decode(masked_bits, [checkpoint], len(block)).tolist()
            == block.tolist()
        )


@pytest.mark.parametrize(
    "name, specials_as_text",
    [
        (BYTE_BPE_VOCAB_FILE, False),
        (BYTE_BPE_VOCAB_FILE, True),
        ("word_bpe_49k.json", False),
    ],
)
def test_cached_word_encoding_matches_full_text_encoding(name, specials_as_text):
    tokenizer = JsonTokenizer.from_file(get_tokenizer_path(name), 7, specials_as_text)
    reference = Tokenizer.from_file(get_tokenizer_path(name))
    reference.encode_special_tokens = specials_as_text

    @HYPOTHESIS_SETTINGS
    @given(
        st.lists(
            st.text()
            | st.text(EDGE_CASE_CHARACTERS)
            | st.sampled_from(EDGE_CASE_TEXTS[1:])
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = tokenizer.encode(
            pa.array([text.encode() for text in texts], pa.binary())
        )
        expected = [
            [*reference.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in itertools.pairwise(offsets)
        ] == expected

    assert_matches_reference()


def expected_rows(texts: dict) -> list[tuple]:
    reference = Tokenizer.from_file(get_tokenizer_path(BYTE_BPE_VOCAB_FILE))
    rows = []
    offset = 0
    for doc_id, text in sorted(texts.items()):
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 0]
        rows.append((doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()))
        offset += len(ids)
    return rows


def round_trip(docs_df, output_dir) -> list[tuple]:
    write_token_files(
        docs_df,
        JsonTokenizer.from_file(get_tokenizer_path(BYTE_BPE_VOCAB_FILE), 0),
        str(output_dir),
    )
    return values(read_token_files(docs_df.sparkSession, str(output_dir)))


def test_edge_case_and_long_texts_round_trip_through_sorted_shards(
    spark, many_partitions, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_prose(0, 500_000),
        *(generate_prose(n, 50) for n in range(200)),
    ]
    texts = {(index * 7919) % 1009 - 500: text for index, text in enumerate(texts)}
    expected = expected_rows(texts)
    assert round_trip(make_documents(spark, texts), tmp_path) == expected

    files = sorted(data_files(tmp_path / "segments"))
    segments = pa.concat_tables(
        pq.ParquetFile(file).read() for file in files
    ).to_pydict()
    assert len(files) > 1
    assert list(itertools.chain(*segments["doc_ids"])) == sorted(texts)
    assert sum(map(len, segments["bits"])) < sum(
        n_tokens for _, _, n_tokens, _ in expected
    )


def test_round_trip_handles_nulls_duplicate_ids_and_empty_inputs(spark, tmp_path):
    assert round_trip(
        make_edge_case_id_documents(spark, "text"), tmp_path / "odd"
    ) == expected_rows({1: "text"})
    empty_texts = {1: None, 2: ""}
    assert round_trip(
        make_documents(spark, empty_texts), tmp_path / "blank"
    ) == expected_rows(empty_texts)
    assert round_trip(make_documents(spark, []), tmp_path / "empty") == []


def test_existing_token_files_are_not_overwritten(spark, tmp_path):
    original_rows = round_trip(make_documents(spark, ["one"]), tmp_path)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        round_trip(make_documents(spark, ["two"]), tmp_path)
    assert values(read_token_files(spark, str(tmp_path))) == original_rows


def test_query_matches_reference_tokenizer(spark, data_dir):
    rows = expected_rows(load_texts(spark, data_dir))
    expected = [(*metadata, zlib.crc32(ids)) for *metadata, ids in rows]
    assert values(queries.huffman_token_files(spark, data_dir)) == expected
