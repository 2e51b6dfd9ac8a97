"""Suffix sorting in linear time by grouping.

Suffixes start in groups by their first symbol.  Taking the groups from the
highest down, every suffix points to the nearest earlier one in a lower
group; suffixes pointed at are followed by what the group has in common, so
they rise above the rest of their own group.  When all groups are done, each
holds the suffixes that share a Lyndon prefix.  One pass over the growing
result then puts every suffix in order within its group: the suffix before
a placed one is next in its group, and so are those its pointers lead to.
No symbols are renamed and nothing recurses.
"""

from __future__ import annotations

import sys
from collections import Counter

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``symbols`` (integers) in ascending order.

    A suffix that is a prefix of another comes first."""
    n = len(symbols)
    # The end of the text sorts below every symbol.
    text = np.append(symbols.astype(np.int64) - int(symbols.min(initial=0)) + 1, 0)
    order_ = np.argsort(text, kind="stable")
    ranked = text[order_]
    starts = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
    sizes_ = np.diff(np.append(starts, n + 1))
    group_ = np.empty(n + 1, np.int64)
    group_[order_] = np.repeat(starts, sizes_)
    place_ = np.empty(n + 1, np.int64)
    place_[order_] = np.arange(n + 1)
    size_ = np.zeros(n + 2, np.int64)
    size_[starts] = sizes_
    # A group is named by its first position in ``order``, so names compare
    # like groups.  Index -1 is the end of the text, whose group is lowest:
    # it also stands before the first suffix, where pointers end.
    order, group, place, size = order_.tolist(), group_.tolist(), place_.tolist(), size_.tolist()
    lower = [-1] * (n + 1)

    end = n + 1
    while end > 1:
        i = order[end - 1]
        name = group[i]
        if name == end - 1:
            end = name
            j = i - 1
            while group[j] >= name:
                j = lower[j]
            lower[i] = j
            if j >= 0:
                g = group[j]
                if size[g] > 1:
                    # What _raise does, for one suffix.
                    size[g] = last = size[g] - 1
                    last += g
                    at, other = place[j], order[last]
                    order[at], order[last] = other, j
                    place[other], place[j] = at, last
                    group[j], size[last] = last, 1
            continue
        members = sorted(order[name:end])
        end = name
        pointed = []
        for i in members:
            j = i - 1
            while group[j] >= name:
                j = lower[j]
            lower[i] = j
            if j >= 0:
                pointed.append(j)
        # Suffixes with more pointers are followed by more repetitions of
        # what the group has in common, and rise higher.
        times = Counter(pointed)
        if len(times) == len(pointed):
            _raise(pointed, order, group, place, size)
        else:
            waves: dict[int, list[int]] = {}
            for j, count in times.items():
                waves.setdefault(count, []).append(j)
            for count in sorted(waves, reverse=True):
                _raise(waves[count], order, group, place, size)

    head = list(range(n + 2))
    result = [-1] * (n + 1)
    placed = bytearray(n + 1)
    result[0] = n
    placed[n] = 1
    for i in range(n + 1):
        j = result[i] - 1
        while not placed[j]:
            g = group[j]
            result[head[g]] = j
            head[g] += 1
            placed[j] = 1
            j = lower[j]
    return np.array(result[1:], np.int64)


def _raise(wave: list[int], order: list[int], group: list[int], place: list[int], size: list[int]) -> None:
    """Put the suffixes of ``wave`` that share a group into a new group of
    their own, just above the rest of the old one."""
    old = [group[j] for j in wave]
    for j, g in zip(wave, old, strict=True):
        size[g] = left = size[g] - 1
        last, at = g + left, place[j]
        if at != last:
            other = order[last]
            order[at], order[last] = other, j
            place[other], place[j] = at, last
    new = [g + size[g] for g in old]
    for j, g in zip(wave, new, strict=True):
        group[j] = g
        size[g] += 1
