"""Suffix arrays of many small texts at once, in linear work, by grouping suffixes.

The construction has two phases.  First, suffixes are grouped by their longest Lyndon prefix: groups
are taken in descending order, and each suffix of the current group extends the prefix of its parent,
the nearest suffix to its left in a lower group.  Parents that were extended by more members move
further up within their own group.  Then one pass in ascending order fills the groups: whatever
precedes a placed suffix is next in its own group, and so are its parents until one has been placed.
No text is renamed or sorted recursively.  All texts advance side by side, one group each per step.
"""

from __future__ import annotations

import numpy as np

from retentio.functions.portable import pickle_by_value


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The whole numbers of all ranges [start, start + size), one range after the other."""
    return np.arange(size.sum()) + np.repeat(start - (np.cumsum(size) - size), size)


def lyndon_groups(symbols: np.ndarray, base: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of each suffix's group in suffix order, and each suffix's parent (or ``len(symbols)``).

    Text k occupies ``size[k]`` symbols from ``base[k]`` on and ends with its only 0.
    """
    n = len(symbols)
    key = np.repeat(np.arange(len(base)), size) * (int(symbols.max(initial=0)) + 1) + symbols
    at = np.argsort(key, kind="stable")                       # suffixes in the order of their groups
    place = np.empty(n, np.int64)
    place[at] = np.arange(n)
    first = np.flatnonzero(np.diff(key[at], prepend=-1))
    group = np.full(n + 1, -1, np.int64)
    group[at] = np.repeat(first, np.diff(np.append(first, n)))
    end = np.zeros(n, np.int64)
    end[first] = np.append(first[1:], n)
    parent = np.full(n + 1, n, np.int64)
    before = np.arange(-1, n)
    before[base] = n                                          # nothing precedes the first suffix of a text
    moved = np.zeros(n, bool)
    top, bottom = base + size, base
    while len(top):
        start = group[at[top - 1]]
        count = top - start
        member, current = at[ranges(start, count)], np.repeat(start, count)
        up = before[member]
        higher = np.flatnonzero(group[up] > current)
        while len(higher):
            up[higher] = parent[up[higher]]
            higher = higher[group[up[higher]] > current[higher]]
        parent[member] = up
        equal = np.flatnonzero(group[up] == current)
        while len(equal):                                     # members that follow a member share its parent
            up[equal] = parent[up[equal]]
            parent[member[equal]] = up[equal]
            equal = equal[group[up[equal]] == current[equal]]
        above, times = np.unique(up, return_counts=True)
        if len(above) and above[-1] == n:
            above, times = above[:-1], times[:-1]
        if len(above):
            own = group[above]
            order = np.lexsort((times, own))
            above, times, own = above[order], times[order], own[order]
            new = np.diff(own, prepend=-1) != 0
            run = np.flatnonzero(new)
            many = np.diff(np.append(run, len(own)))
            target_start = np.repeat(end[own[run]] - many, many)
            target = target_start + np.arange(len(own)) - np.repeat(run, many)
            moved[above] = True
            old = place[above]
            stays = at[target]
            stays = stays[~moved[stays]]                      # those that make room
            free = old[old < target_start]
            at[free], place[stays] = stays, free
            at[target], place[above] = above, target
            moved[above] = False
            end[own[run]] = target_start[run]
            piece = np.flatnonzero(new | (np.diff(times, prepend=-1) != 0))
            length = np.diff(np.append(piece, len(own)))
            group[above] = np.repeat(target[piece], length)
            end[target[piece]] = target[piece] + length
        going = start > bottom
        top, bottom = start[going], bottom[going]
    return group[:n], parent[:n]


def suffix_orders(symbols: np.ndarray, base: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Suffix arrays of all texts, one after the other; see ``lyndon_groups`` for the arguments."""
    n = len(symbols)
    group, parent = lyndon_groups(symbols, base, size)
    order = np.zeros(n, np.int64)
    free = np.arange(n)                                       # next free place of each group
    placed = np.zeros(n + 1, bool)
    placed[n] = True
    before = np.arange(-1, n)
    before[base] = n
    last = base + size - 1
    order[base] = last
    placed[last] = True
    free[group[last]] += 1
    read, stop = base.copy(), base + size
    suffix = before[order[read]]
    while len(read):
        todo = ~placed[suffix]
        now = suffix[todo]
        slot = free[group[now]]
        free[group[now]] += 1
        order[slot] = now
        placed[now] = True
        suffix[todo] = parent[now]
        done = np.flatnonzero(placed[suffix])                 # on to the next suffix in order
        read[done] += 1
        going = read < stop
        if not going.all():
            read, stop, suffix = read[going], stop[going], suffix[going]
            done = np.flatnonzero(placed[suffix])
        suffix[done] = before[order[read[done]]]
    return order


pickle_by_value(__name__)
