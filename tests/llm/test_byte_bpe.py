"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import random
import time
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm import queries, words
from orderlake.llm.byte_bpe import ByteBpe, decode_documents, encode_documents
from tests.compare import collect_by_key, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_id_documents,
    generate_prose,
    load_texts,
)
from tests.shop import frame

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_CHARACTERS = " \n\t\r'stlAe1.é—你\x1c\x85\xa0\u2003\u3000"


def make_reference_encoder(vocabulary: ByteBpe):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=words.SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


def encode(vocabulary: ByteBpe, texts: list[str]) -> list[list[int]]:
    return vocabulary.encode(pa.array(texts, pa.string())).to_pylist()


@pytest.fixture(scope="module")
def vocabulary() -> ByteBpe:
    return queries.standard_vocabulary()


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_for_arbitrary_text(name):
    vocabulary = ByteBpe.from_file(words.get_tokenizer_path(name))
    reference_encoder = make_reference_encoder(vocabulary)

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(st.lists(st.text() | st.text(EDGE_CASE_CHARACTERS)))
    def assert_matches_reference(texts):
        assert encode(vocabulary, texts) == list(map(reference_encoder, texts))

    assert_matches_reference()


@pytest.mark.parametrize("seed", range(20))
def test_encoding_matches_tiktoken_for_arbitrary_ranks(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(60)
    )
    vocabulary = ByteBpe(
        SINGLE_BYTES | {token: rank for rank, token in enumerate(tokens, 256)}
    )
    texts = ["".join(rng.choices("abc", k=rng.randint(1, 40))) for _ in range(200)]
    assert encode(vocabulary, texts) == list(
        map(make_reference_encoder(vocabulary), texts)
    )


def test_merge_rank_takes_precedence_over_longest_match():
    vocabulary = ByteBpe(SINGLE_BYTES | {b"bc": 256, b"ab": 257})
    assert encode(vocabulary, ["abc", "abd"]) == [[ord("a"), 256], [257, ord("d")]]


def test_encodes_very_long_word_in_linear_time(vocabulary):
    start_time = time.process_time()
    [ids] = encode(vocabulary, ["a" * 1_000_000])
    assert ids == [vocabulary.ranks[b"aaaa"]] * 250_000
    assert time.process_time() - start_time < 30


def test_full_cache_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(words, "CACHED_WORDS", 20)
    vocabulary = queries.standard_vocabulary()
    reference_encoder = make_reference_encoder(vocabulary)
    for text in (generate_prose(seed, 50) for seed in range(5)):
        assert encode(vocabulary, [text]) == [reference_encoder(text)]


def test_invalid_utf8_round_trips(vocabulary):
    # These byte sequences are intentionally invalid UTF-8.
    invalid_utf8 = [b"caf\xc3 \xff\xfe ok", b"\xed\xa0\x80"]
    assert (
        vocabulary.decode(vocabulary.encode(pa.array(invalid_utf8))).to_pylist()
        == invalid_utf8
    )


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe({b"a": 0})


def test_edge_case_and_very_long_documents_round_trip(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, generate_prose(0, 1_000_000)]
    encoded = encode_documents(make_documents(spark, texts), vocabulary)
    reference_encoder = make_reference_encoder(vocabulary)
    assert collect_by_key(encoded, "doc_id", "ids") == {
        i: reference_encoder(t or "") for i, t in enumerate(texts)
    }
    decoded = collect_by_key(decode_documents(encoded, vocabulary), "doc_id", "decoded")
    assert decoded == {
        doc_id: (text or "").encode() for doc_id, text in enumerate(texts)
    }


def test_decodes_null_list_as_empty_and_unknown_ids_as_replacement_character(
    spark, vocabulary
):
    encoded = frame(
        spark, "doc_id long, ids array<int>", [(1, None), (2, [64, None, -1, 10**6])]
    )
    decoded = collect_by_key(
        decode_documents(encoded, vocabulary), "doc_id", "string(decoded)"
    )
    assert decoded == {1: "", 2: "a" + "\N{REPLACEMENT CHARACTER}" * 3}


def test_emits_one_row_per_input_row_and_handles_empty_input(spark, vocabulary):
    encoded = encode_documents(make_edge_case_id_documents(spark, "a"), vocabulary)
    assert values(encoded) == [(None, [64]), (1, []), (1, []), (1, [64]), (1, [64])]
    assert (
        values(encode_documents(make_documents(spark, []), vocabulary, decode=True))
        == []
    )


def test_query_matches_tiktoken(spark, data_dir, vocabulary):
    reference_encoder = make_reference_encoder(vocabulary)
    expected = []
    for doc_id, text in sorted(load_texts(spark, data_dir).items()):
        ids = reference_encoder(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert values(queries.byte_bpe_round_trip(spark, data_dir)) == expected
