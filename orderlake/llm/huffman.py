"""Canonical length-limited Huffman codes for token ids.

Codes are written most significant bit first. The bit offset of every ``BLOCK_IDS``-th id is stored
as a checkpoint, so blocks decode independently and decoding is vectorized across blocks.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

from orderlake.llm.arrays import offsets_from_lengths, find_runs

BLOCK_IDS = 512
# Bounds the decoding table, which has an entry for every bit pattern of the maximum code length.
LONGEST_CODE = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` for the given symbol counts.

    Uses package-merge (Larmore and Hirschberg, "A fast algorithm for optimal length-limited
    Huffman codes", 1990).
    """
    if not 0 < max_bits <= LONGEST_CODE or len(counts) > 1 << max_bits:
        raise ValueError(
            f"cannot give {len(counts)} ids codes of at most {max_bits} bits"
        )
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    count_order = np.argsort(counts, kind="stable")
    leaves = counts[count_order]

    packages, levels = leaves[:0], []
    for _ in range(max_bits):
        weights = np.concatenate((leaves, packages))
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(leaves))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.int64)
    n_selected = 2 * len(counts) - 2
    for is_leaf in reversed(levels):
        n_selected_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[count_order[:n_selected_leaves]] += 1
        n_selected = 2 * (n_selected - n_selected_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code for the given ``lengths``, assigned in order of length, then id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self._ids = ids[order]
        self._lengths = lengths[order]
        self._width = int(lengths.max(initial=1))
        self._patterns = 1 << (self._width - self._lengths)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Encode non-empty ``ids`` into a bitstream padded to 32-bit words, plus checkpoints."""
        codes, lengths = self._encoding_table
        lengths = lengths[ids]
        if not lengths.all():
            raise ValueError(
                "an id has no code; did the input change after it was counted?"
            )
        starts = offsets_from_lengths(lengths)[:-1].view(np.uint64)
        word = starts >> 5
        # Each 64-bit value packs the codes that start in a word and their overflow into the next.
        packed = np.bitwise_or.reduceat(
            codes[ids] >> (starts & 31), find_runs(word[1:] != word[:-1])[0]
        )
        words = np.append(packed >> 32, np.uint64(0))
        words[1:] |= packed & 0xFFFFFFFF
        return words.astype(">u4").tobytes(), starts[::BLOCK_IDS].astype(np.int64)

    def decode(self, bits: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """Decode the first ``count`` ids from the blocks that start at ``checkpoints``."""
        ids, lengths = self._decoding_table
        windows = np.ndarray(len(bits), ">u4", bits + bytes(3), strides=1).astype(
            np.uint32
        )
        bit_pos = np.array(checkpoints, np.int64)
        decoded = np.empty((min(count, BLOCK_IDS), len(bit_pos)), np.uint32)
        for row in decoded:
            lookahead = windows.take(bit_pos >> 3, mode="clip") >> (
                32 - self._width - (bit_pos & 7)
            )
            pattern = lookahead & ((1 << self._width) - 1)
            row[:] = ids[pattern]
            bit_pos += lengths[pattern]
        return decoded.T.ravel()[:count]

    @cached_property
    def _encoding_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup table from id to its code (left-aligned in 64 bits) and code length."""
        size = self._ids.max(initial=0) + 1
        codes = np.zeros(size, np.uint64)
        lengths = np.zeros(size, np.uint8)
        codes[self._ids] = offsets_from_lengths(self._patterns)[:-1].view(
            np.uint64
        ) << (64 - self._width)
        lengths[self._ids] = self._lengths
        return codes, lengths

    @cached_property
    def _decoding_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup table from bit pattern to the id and length of the code that prefixes it."""
        indices = np.resize(
            np.arange(len(self._ids)).repeat(self._patterns), 1 << self._width
        )
        return (
            self._ids.astype(np.uint32)[indices],
            self._lengths.astype(np.uint8)[indices],
        )
