"""Linear-time byte-level BPE using longest-match search with backtracking.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning that encoding the pair's bytes alone yields the same two tokens (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). The encoder picks the longest token compatible with the
previous one and backtracks if there is none. Every prefix has a unique encoding, so no position
is visited twice and each match is tried at most once.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Mapping
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderlake.llm.arrays import (
    binary_column,
    flat_bytes,
    list_column,
    offsets_from_lengths,
)
from orderlake.llm.batches import map_batches
from orderlake.llm.corpus import text_bytes
from orderlake.llm.words import SPLIT_PATTERN, WordCache

PAIR_CACHE_SIZE = 1 << 17


class PieceEncoder:
    """Encoder for one split-pattern match. Bytes are decoded as Latin-1 for the automaton."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._shorter = {token: self._longest_prefix(token) for token in self._ranks}
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)
        self._automaton = ahocorasick.Automaton()
        for token in self._ranks:
            self._automaton.add_word(token, token)
        self._automaton.make_automaton()

    def encode(self, piece: str) -> list[int]:
        if piece in self._ranks:
            return [self._ranks[piece]]
        longest_matches = [""] * len(piece)
        for end_index, token in self._automaton.iter(piece):
            longest_matches[end_index + 1 - len(token)] = token

        tokens: list[str] = []
        position, token = 0, longest_matches[0]
        while True:
            if not token:
                position -= len(tokens[-1])
                token = self._shorter[tokens.pop()]
            elif tokens and not self._compatible(tokens[-1], token):
                token = self._shorter[token]
            else:
                tokens.append(token)
                position += len(token)
                if position == len(piece):
                    return [self._ranks[token] for token in tokens]
                token = longest_matches[position]

    def _longest_prefix(self, token: str) -> str:
        prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
        return next((prefix for prefix in prefixes if prefix in self._ranks), "")

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether merging the pair's bytes, lowest rank first, yields the same pair."""
        get_rank = self._ranks.get
        parts = list(left + right)
        while True:
            pair_ranks = [
                get_rank(first + second, math.inf) for first, second in pairwise(parts)
            ]
            min_rank = min(pair_ranks, default=math.inf)
            if min_rank == math.inf:
                return parts == [left, right]
            index = pair_ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]


class ByteBpe:
    """Byte-level BPE tokenizer whose ranks serve as both merge priorities and token IDs."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        """Load a ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    def __reduce__(self):
        """Serialize only the ranks. Each worker builds its own automaton and caches."""
        return ByteBpe, (self.ranks,)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token IDs. Invalid UTF-8 bytes are split like punctuation."""
        return list_column(*self._words.encode(texts))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode ID lists to bytes. Null lists count as empty; null or unknown IDs yield U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy().astype(np.uint32)
        data, offsets = flat_bytes(
            self._tokens.take(np.minimum(flat_ids, len(self._tokens) - 1))
        )
        return binary_column(
            data,
            offsets[offsets_from_lengths(ids.value_lengths().fill_null(0).to_numpy())],
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens = ["\N{REPLACEMENT CHARACTER}".encode()] * (max(self.ranks.values()) + 2)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        return pa.array(tokens, pa.large_binary())

    @cached_property
    def _words(self) -> WordCache:
        split = regex.compile(SPLIT_PATTERN).findall
        encode_piece = PieceEncoder(self.ranks).encode

        def encode_word(word: bytes) -> list[int]:
            ids = []
            for piece in split(word.decode(errors="surrogateescape")):
                ids += encode_piece(
                    piece.encode(errors="surrogateescape").decode("latin-1")
                )
            return ids

        return WordCache(
            lambda words: pa.array(map(encode_word, words), pa.list_(pa.int32()))
        )


def encode_documents(
    docs: DataFrame, tokenizer: ByteBpe, decode: bool = False
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` per row, plus the ``decoded`` bytes if ``decode`` is set.

    No special tokens are used, and ties between merges resolve leftmost first. Requires no shuffle.

    Null or empty text yields no tokens, and long text is not truncated. Each input row produces
    one output row, even if its ``doc_id`` is null or duplicated. Other columns are ignored, and
    empty input produces an empty result.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        ids = tokenizer_bc.value.encode(batch["data"])
        return [batch["doc_id"], ids] + (
            [tokenizer_bc.value.decode(ids)] if decode else []
        )

    schema = "doc_id long, ids array<int>" + (", decoded binary" if decode else "")
    return map_batches(text_bytes(docs), encode_batch, schema)


def decode_documents(encoded_docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Return ``doc_id`` and the ``decoded`` bytes of each row's ``ids``. See ``ByteBpe.decode``."""
    tokenizer_bc = encoded_docs.sparkSession.sparkContext.broadcast(tokenizer)
    return map_batches(
        encoded_docs.select(col("doc_id").cast("long"), col("ids").cast("array<int>")),
        lambda batch: (batch["doc_id"], tokenizer_bc.value.decode(batch["ids"])),
        "doc_id long, decoded binary",
    )
