"""Content-defined partition keys (minimizers) that co-locate identical byte windows.

A window's anchor is its fixed-length substring with the lowest hash (Roberts et al., "Reducing
storage requirements for biological sequence comparison", 2004). Identical windows have the same
anchor, and adjacent windows usually do too, so a text splits into a small number of spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from orderlake.llm.arrays import find_runs

# Number of windows hashed per block, sized to fit in the CPU cache.
_BLOCK = 1 << 15
_MULTIPLIERS = np.random.SeedSequence(0).generate_state(64, np.uint64) | np.uint64(1)


class AnchorSpans(NamedTuple):
    """Spans of consecutive windows sharing an anchor. Each window belongs to exactly one span."""

    row: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    # Whether the anchor repeats within the span, which may then contain duplicate windows.
    periodic: np.ndarray


def find_anchor_spans(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> AnchorSpans:
    """Group each text's ``window``-byte substrings into spans of under ``2 * window`` windows."""
    block_starts = range(0, len(data) - window + 1, _BLOCK)
    block_results = [
        _anchor_changes(data, offset, window, anchor_bytes) for offset in block_starts
    ]
    has_window = np.diff(offsets) >= window
    if not has_window.any():
        return AnchorSpans(*np.empty((4, 0), np.int64), np.empty(0, bool))
    changes, anchors = map(np.concatenate, zip(*block_results))

    stops = offsets[1:] - window + 1
    start = np.union1d(changes, offsets[:-1][has_window])
    row = offsets.searchsorted(start, "right") - 1
    n_windows = np.minimum(np.append(start[1:], len(data)), stops[row]) - start
    start, row, n_windows = (
        column[n_windows > 0] for column in (start, row, n_windows)
    )
    anchor = anchors[changes.searchsorted(start, "right") - 1]
    start -= offsets[row]

    # Periodic text repeats its anchor in every period, so merge nearby spans with the same anchor.
    bucket = start // (window - anchor_bytes + 1)
    run_starts, run_lengths = find_runs(
        (np.diff(row) != 0) | (np.diff(bucket) != 0) | (np.diff(anchor) != 0)
    )
    n_windows = np.add.reduceat(n_windows, run_starts)
    return AnchorSpans(
        row[run_starts],
        start[run_starts],
        n_windows,
        anchor[run_starts],
        run_lengths > 1,
    )


def _anchor_changes(
    data: np.ndarray, at: int, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and anchor hashes of a block's windows where the anchor position changes."""
    hashes = data[at : at + _BLOCK + window - 1].astype(np.uint64)
    for shift, multiplier in zip(_doubling_shifts(anchor_bytes), _MULTIPLIERS):
        hashes = hashes[:-shift] * multiplier + hashes[shift:]
    hashes *= _MULTIPLIERS[-1]

    # Pack the position into the low 32 bits so that ties resolve to the leftmost hash.
    minimizers = hashes & 0xFFFFFFFF00000000 | np.arange(len(hashes), dtype=np.uint64)
    for shift in _doubling_shifts(window - anchor_bytes + 1):
        minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
    changes = find_runs(minimizers[1:] != minimizers[:-1])[0]
    return at + changes, hashes[minimizers[changes] & 0xFFFFFFFF].view(np.int64)


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield shifts for combining an array with itself until each item covers ``width`` items."""
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        yield shift
        covered += shift
