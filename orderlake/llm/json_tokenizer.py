"""Tokenize batches of documents with the ``tokenizers`` library, using one core per task."""

from __future__ import annotations

from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from orderlake.llm.arrays import flat_bytes, list_column, offsets_from_lengths
from orderlake.llm.words import WordCache, find_joinable_run_offsets


class JsonTokenizer:
    """A tokenizer loaded from a JSON definition that appends ``end_id`` to each document.

    No other special tokens are added. A special token appearing literally in a text is encoded as
    its id (the library default) unless ``specials_as_text`` is set. Plain byte-level BPE encodes
    each distinct word once and caches it; any other tokenizer encodes full texts.
    """

    def __init__(self, definition: str, end_id: int, specials_as_text: bool = False):
        self.definition = definition
        self.end_id = end_id
        self.specials_as_text = specials_as_text

    @classmethod
    def from_file(
        cls, path: str, end_id: int, specials_as_text: bool = False
    ) -> JsonTokenizer:
        return cls(Path(path).read_text(encoding="utf-8"), end_id, specials_as_text)

    def __reduce__(self):
        """Pickle only the constructor arguments. Each worker builds its own tokenizer and cache."""
        return JsonTokenizer, (self.definition, self.end_id, self.specials_as_text)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        unsplit = [
            row
            for row, text in enumerate(texts.to_pylist())
            if not self._is_plain(text)
        ]
        ids, offsets = self._words.encode(texts, unsplit)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        """Encode words in chunks to amortize call overhead, then split by token byte lengths."""
        texts = [word.decode(errors="replace") for word in words]
        data, offsets = flat_bytes(pa.array(texts, pa.large_string()))
        if not self._is_plain(data.tobytes()):
            return pa.array(map(self._ids_of, texts), pa.list_(pa.int32()))
        chunks = (
            str(data[a:b], "utf-8")
            for a, b in pairwise(find_joinable_run_offsets(data, offsets))
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids_of, chunks)), np.int32)
        return list_column(
            ids, offsets_from_lengths(self._token_bytes[ids]).searchsorted(offsets)
        )

    def _is_plain(self, text: bytes) -> bool:
        """Return whether ``text`` can be encoded word by word without changing the result."""
        added_tokens = self._added_tokens.values()
        return self._is_byte_level and not any(token in text for token in added_tokens)

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = self.specials_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _words(self) -> WordCache:
        return WordCache(self._encode_words)

    @cached_property
    def _is_byte_level(self) -> bool:
        """Whether pre-tokenization uses the standard regex and each byte is in exactly one token."""
        tokenizer = self._tokenizer
        pre_tokenizer = tokenizer.pre_tokenizer
        model = tokenizer.model
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        return (
            isinstance(pre_tokenizer, ByteLevel)
            and isinstance(model, BPE)
            and pre_tokenizer.use_regex
            and not (pre_tokenizer.add_prefix_space or tokenizer.normalizer)
            and not (model.continuing_subword_prefix or model.end_of_word_suffix)
            and not any(token.lstrip or token.rstrip for token in added_tokens)
            and None not in map(model.token_to_id, ByteLevel.alphabet())
        )

    @cached_property
    def _added_tokens(self) -> dict[int, bytes]:
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        return {
            token_id: token.content.encode() for token_id, token in added_tokens.items()
        }

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. The vocabulary uses one character per byte."""
        tokens = {
            token_id: token for token, token_id in self._tokenizer.get_vocab().items()
        }
        tokens |= self._added_tokens
        return np.array(
            [len(tokens.get(token_id, "")) for token_id in range(max(tokens) + 1)]
        )
