"""Suffix array construction by Lyndon grouping, without recursion or renaming.

See Baier, "Linear-time Suffix Sorting - A New Approach for Suffix Array Construction" (CPM 2016).
Suffixes are initially grouped by their first byte. Groups are processed in descending order, and
each appends its prefix to that of its members' previous smaller suffixes, splitting their groups.
Each final group holds the suffixes that share a longest Lyndon prefix. A second, ascending pass
sorts each group by what follows that prefix: a smaller suffix, whose rank is already known.

The algorithm is sequential within a text, so it is vectorized across many short texts: each NumPy
step processes the highest remaining group of every text. A step visits only that group's members
and their parents, and orders them with NumPy's sort where the paper uses buckets.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from orderlake.llm.arrays import concat_ranges, find_runs

# Sentinel for a missing position. It indexes the extra last entry of position-indexed arrays.
_NONE = -1


class _FinishedGroups(NamedTuple):
    """Groups whose Lyndon prefix is complete, at most one per text."""

    first: np.ndarray
    end: np.ndarray
    members: np.ndarray
    # Per member: the group's first slot plus the prefix repeat count, and the suffix that follows.
    tier: np.ndarray
    successor: np.ndarray


def suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the texts ``data[offsets[i]:offsets[i + 1]]``.

    Entries are positions in ``data``. Suffixes do not cross text boundaries.
    """
    order = np.empty(len(data), np.int32)
    if not len(data):
        return order
    steps = _lyndon_groups(data, np.unique(offsets))
    rank = np.zeros(len(data) + 1, np.int32)
    while steps:
        step = steps.pop()
        sort_key = step.tier.astype(np.int64) << 32 | rank.take(step.successor)
        members = step.members.take(sort_key.argsort(kind="stable"))
        slots = concat_ranges(step.first, step.end - step.first)
        order[slots] = members
        rank[members] = slots + 1
    return order


def _lyndon_groups(data: np.ndarray, offsets: np.ndarray) -> list[_FinishedGroups]:
    groups = _Groups(data, offsets)
    # Processed groups are removed from this linked list, so it points to nearest smaller suffixes.
    prev_pos = np.arange(-1, len(data), dtype=np.int32)
    next_pos = np.arange(1, len(data) + 2, dtype=np.int32)
    prev_pos[offsets[:-1]] = next_pos[offsets[1:] - 1] = _NONE

    steps = []
    text_start, end = offsets[:-1], offsets[1:]
    while len(end):
        first, members = groups.ending_at(end)
        # Consecutive members repeat the prefix and share a previous smaller suffix.
        predecessors = prev_pos.take(members)
        heads, repeats = find_runs(predecessors[1:] != members[:-1])
        tails = heads + repeats - 1
        parents = predecessors.take(heads)
        successors = next_pos.take(members.take(tails))
        next_pos[parents], prev_pos[successors] = successors, parents

        tier = (
            first.repeat(end - first) + tails.repeat(repeats) - np.arange(len(members))
        )
        steps.append(
            _FinishedGroups(
                first, end, members, tier.astype(np.int32), successors.repeat(repeats)
            )
        )
        has_parent = parents != _NONE
        groups.promote(parents[has_parent], repeats[has_parent])
        unfinished = first > text_start
        text_start = text_start[unfinished]
        end = first[unfinished]
    return steps


class _Groups:
    """An ordered partition of the suffixes. Each group is a slot range, keyed by its first slot.

    Members are listed in text order when a group is created, and stale entries are never removed.
    Each suffix promotes at most one other, so all lists fit in twice the length of the data.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self._group_of = np.empty(len(data), np.int32)
        self._first_by_end = np.empty(len(data) + 1, np.int32)
        self._end, self._list_start, self._list_length = np.empty(
            (3, len(data)), np.int32
        )
        self._lists = np.empty(2 * len(data), np.int32)
        self._listed = 0

        key = np.arange(len(offsets) - 1).repeat(np.diff(offsets)) << 8 | data
        byte_order = data.argsort(kind="stable")
        key = key[byte_order]
        heads, sizes = find_runs(key[1:] != key[:-1])
        text_order = key[heads].argsort()
        first = np.empty_like(heads)
        first[text_order] = sizes[text_order].cumsum() - sizes[text_order]
        self._make(byte_order, heads, sizes, first)

    def ending_at(self, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first slots and members of the groups with these exclusive end slots."""
        first = self._first_by_end.take(end)
        lengths = self._list_length.take(first)
        candidates = self._lists.take(
            concat_ranges(self._list_start.take(first), lengths)
        )
        return (
            first,
            candidates[self._group_of.take(candidates) == first.repeat(lengths)],
        )

    def promote(self, suffixes: np.ndarray, repeats: np.ndarray) -> None:
        """Split suffixes into new groups at the end of their old ones, by ascending ``repeats``."""
        if not len(suffixes):
            return
        key = self._group_of.take(suffixes).astype(np.int64) << 32 | repeats
        order = key.argsort(kind="stable")
        suffixes = suffixes.take(order)
        key = key.take(order)

        old_groups = key >> 32
        old_heads, n_promoted = find_runs(old_groups[1:] != old_groups[:-1])
        old_groups = old_groups.take(old_heads)
        self._end[old_groups] = end = self._end.take(old_groups) - n_promoted
        non_empty = end > old_groups
        self._first_by_end[end[non_empty]] = old_groups[non_empty]

        heads, sizes = find_runs(key[1:] != key[:-1])
        self._make(suffixes, heads, sizes, concat_ranges(end, n_promoted).take(heads))

    def _make(
        self,
        suffixes: np.ndarray,
        heads: np.ndarray,
        sizes: np.ndarray,
        first: np.ndarray,
    ):
        self._group_of[suffixes] = first.repeat(sizes)
        self._end[first] = end = first + sizes
        self._first_by_end[end] = first
        self._list_start[first] = self._listed + heads
        self._list_length[first] = sizes
        self._lists[self._listed : self._listed + len(suffixes)] = suffixes
        self._listed += len(suffixes)
