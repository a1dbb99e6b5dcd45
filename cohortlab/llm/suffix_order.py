"""Suffix arrays of many short texts at once, in two linear phases.

The first phase groups the suffixes of each text by their Lyndon prefixes: it
takes the groups in descending order, points every member to the nearest earlier
suffix of a smaller group, and moves the suffixes pointed at to new groups
right after their own. The second phase fills in the order from the smallest
suffix on, following the same pointers. No suffix is renamed or sorted
recursively.

All texts advance together, one group or one suffix of each at a time, so
every step is an array operation.
"""

from __future__ import annotations

import numpy as np


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for every start, one range after the other."""
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - before, sizes)


def _classes(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of the (sorted) keys begins."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(new)


def _lyndon_groups(letters: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every suffix, the first place of its group in the order, and its pointer (below its text: none)."""
    n, text = len(letters), np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((letters, text))
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    starts = _classes(text[order], letters[order])
    size = np.zeros(n, np.int64)
    size[starts] = np.diff(np.append(starts, n))
    group = np.empty(n, np.int64)
    group[order] = np.repeat(starts, size[starts])
    pointer, done = np.full(n, -1), np.zeros(n, bool)
    marked_place, marked = np.zeros(n, bool), np.zeros(n, bool)

    base = first[:-1]
    now = group[order[first[1:] - 1]]  # the group that each text is at
    while len(now):
        members = order[ranges(now, size[now])]
        own, floor = np.repeat(now, size[now]), np.repeat(base, size[now])
        to = members - 1
        left = np.flatnonzero((to >= floor) & (group[to] >= own))
        while len(left):
            at = to[left]
            to[left] = np.where(done[at], pointer[at], at - 1)
            at = to[left]
            left = left[(at >= floor[left]) & (group[at] >= own[left])]
        pointer[members], done[members] = to, True

        moved, times = np.unique(to[to >= floor], return_counts=True)
        if len(moved):
            old = group[moved]
            by = np.lexsort((times, old))
            moved, times, old = moved[by], times[by], old[by]
            begin = _classes(old)
            count = np.diff(np.append(begin, len(old)))
            target = ranges(old[begin] + size[old[begin]] - count, count)
            marked_place[target], marked[moved] = True, True
            free = np.sort(place[moved][~marked_place[place[moved]]])
            pushed = order[target][~marked[order[target]]]
            marked_place[target], marked[moved] = False, False
            order[free], place[pushed] = pushed, free
            order[target], place[moved] = moved, target
            size[old[begin]] -= count
            begin = _classes(old, times)
            count = np.diff(np.append(begin, len(old)))
            size[target[begin]] = count
            group[moved] = np.repeat(target[begin], count)

        more = now > base
        base, now = base[more], now[more]
        now = group[order[now - 1]]
    return group, pointer


def suffix_order(letters: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Start places of all suffixes of the texts ``letters[first[i]:first[i + 1]]``, sorted within each text.

    Every text must end in a letter that is smaller than all its others.
    """
    group, pointer = _lyndon_groups(letters, first)
    out, free, placed = np.full(len(letters), -1), np.arange(len(letters)), np.zeros(len(letters), bool)
    base, end = first[:-1], first[1:]
    out[base], placed[end - 1] = end - 1, True
    at, suffix = base.copy(), end - 2
    while len(at):
        put = suffix >= base
        put[put] = ~placed[suffix[put]]
        new = suffix[put]
        slot = free[group[new]]
        out[slot], placed[new] = new, True
        free[group[new]] += 1
        at = at + ~put
        going = at < end
        suffix = np.where(put, pointer[suffix], out[np.minimum(at, len(out) - 1)] - 1)[going]
        base, end, at = base[going], end[going], at[going]
    return out
