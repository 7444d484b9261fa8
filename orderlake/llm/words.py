"""Word-level caching to avoid re-tokenizing repeated words.

A byte-level BPE tokenizer splits a text with ``SPLIT_PATTERN`` and encodes the matches separately.
Two kinds of boundary end a match regardless of context: between an ASCII letter and an ASCII
non-letter, and before the last whitespace preceding a non-whitespace character. Splitting there
yields words that encode the same in isolation as in context. Most words recur, so few reach the
tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderlake.llm.arrays import binary_column, flat_bytes, flat_values

# Matches contractions, letters, numbers, other non-whitespace characters and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CACHED_WORDS = 800_000
MAX_CACHED_WORD_LENGTH = 48
WORDS_PER_RUN = 256

_WHITESPACE_LEAD_BYTES = [
    chr(code).encode()[0] for code in range(0x3001) if chr(code).isspace()
]
_IS_NON_WHITESPACE_LEAD_BYTE = ~np.isin(np.arange(256), _WHITESPACE_LEAD_BYTES)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def find_word_offsets(
    data: np.ndarray, offsets: np.ndarray, unsplit_rows: Iterable[int] = ()
) -> np.ndarray:
    """Return all word offsets in a batch of texts. Texts at ``unsplit_rows`` are not split."""
    is_letter = ((data | 0x20) - ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[:-2] |= _word_boundary_mask(data)
    # Do not split trailing whitespace based on the next text's first character.
    is_boundary[offsets[1:] - 1] = False
    for row in unsplit_rows:
        is_boundary[offsets[row] : offsets[row + 1]] = False
    is_boundary[offsets] = True
    return is_boundary.nonzero()[0]


def find_joinable_run_offsets(data: np.ndarray, offsets: np.ndarray) -> list[int]:
    """Return the offsets of runs of words that encode the same concatenated as individually."""
    starts = offsets[:-1]
    is_multibyte = np.diff(offsets) > 1
    joinable = is_multibyte & (np.arange(len(starts)) % WORDS_PER_RUN > 0)
    joinable[joinable] = _word_boundary_mask(data)[starts[joinable]]
    return [*starts[~joinable].tolist(), len(data)]


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    return ((data == ord(" ")) | (data == ord("\n")))[
        :-1
    ] & _IS_NON_WHITESPACE_LEAD_BYTE[data[1:]]


class WordCache:
    """Encodes batches of texts with ``encode_words``, caching a bounded number of words.

    Words and token ids are stored in Arrow arrays, which use far less memory than Python objects.
    When full, the cache evicts its least frequently used half. Usage is counted once per batch, and
    counts are halved on eviction to favor recent use.
    """

    def __init__(self, encode_words: Callable[[list[bytes]], pa.Array]):
        self._encode_words = encode_words
        self._words = self._ids = pa.array([], pa.large_binary())
        self._uses = np.zeros(0, np.int32)

    def __len__(self) -> int:
        return len(self._words)

    def encode(
        self, texts: pa.Array, unsplit_rows: Iterable[int] = ()
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, offsets = flat_bytes(texts)
        boundaries = find_word_offsets(data, offsets, unsplit_rows)
        words = binary_column(data, boundaries).dictionary_encode()
        ids, word_offsets = flat_bytes(
            self._packed_ids(words.dictionary).take(words.indices)
        )
        return ids.view("<i4"), word_offsets[boundaries.searchsorted(offsets)] // 4

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids packed as bytes. ``words`` must be distinct."""
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = (word_indices >= 0).nonzero()[0]
        self._uses[hits] += 1
        order = np.full(len(words), -1)
        order[word_indices[hits]] = np.arange(len(hits))
        misses = (order < 0).nonzero()[0]
        order[misses] = np.arange(len(hits), len(words))

        new_words = words.take(misses)
        encoded = self._encode_words(new_words.to_numpy(zero_copy_only=False).tolist())
        values, offsets = flat_values(encoded)
        new_ids = binary_column(values, 4 * offsets)
        packed_ids = pa.concat_arrays([self._ids.take(hits), new_ids]).take(order)
        self._remember(new_words, new_ids)
        return packed_ids

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        cacheable = pc.less_equal(pc.binary_length(words), MAX_CACHED_WORD_LENGTH)
        self._words = pa.concat_arrays([self._words, words.filter(cacheable)])
        self._ids = pa.concat_arrays([self._ids, ids.filter(cacheable)])
        self._uses = np.append(self._uses, np.ones(cacheable.true_count, np.int32))
        if len(self) > CACHED_WORDS:
            retained = np.sort(
                self._uses.argsort(kind="stable")[len(self) - CACHED_WORDS // 2 :]
            )
            self._words, self._ids = self._words.take(retained), self._ids.take(
                retained
            )
            self._uses = self._uses[retained] // 2
