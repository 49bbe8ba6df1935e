"""Suffix arrays by induced sorting, and permuted common prefixes, on NumPy arrays.

Induced sorting walks over the suffix array and lets each entry place its left neighbour. The walk
is done a stretch at a time: a stretch ends before the first place that it fills itself, so every
entry is final when it is read. Names of substrings differ so much that stretches would be short; there
the walk goes entry by entry.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from shroud.llm import hashing


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each element's number among equal keys so far; the distinct keys and their counts."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    first = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
    counts = np.diff(np.append(first, len(keys)))
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.arange(len(keys)) - np.repeat(first, counts)
    return ranks, ranked[first], counts


def _induce(text: np.ndarray, smaller: np.ndarray, bounds: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost-smaller ones in order."""
    n = len(text)
    array = np.full(n, -1, np.int32)
    ranks, _, _ = _ranks(text[seeds[::-1]])
    array[bounds[1:][text[seeds[::-1]]] - 1 - ranks] = seeds[::-1]

    head, at, stretch = bounds[:-1].copy(), 0, 1024
    while at < n:
        found = array[at : at + stretch]
        left = found[found > 0] - 1
        left = left[~smaller[left]]
        end = min(at + stretch, n)
        if len(left):
            keys = text[left]
            ranks, distinct, counts = _ranks(keys)
            places = head[keys] + ranks
            if (stop := int(places.min())) < end:
                # Entries from ``stop`` on are not final yet: keep what comes before it.
                before = array[at:stop]
                before = before[before > 0] - 1
                kept = int((~smaller[before]).sum())
                left, places, end = left[:kept], places[:kept], stop
                distinct, counts = np.unique(keys[:kept], return_counts=True)
            array[places] = left
            head[distinct] += counts
        stretch = min(max(64, 2 * (end - at)), 1 << 16)
        at = end

    sentinel = array[0]
    array[(array >= 0) & smaller[array]] = -1
    array[0] = sentinel
    tail, at, stretch = bounds[1:] - 1, n, 1024
    while at > 0:
        begin = max(0, at - stretch)
        found = array[begin:at][::-1]
        left = found[found > 0] - 1
        left = left[smaller[left]]
        if len(left):
            keys = text[left]
            ranks, distinct, counts = _ranks(keys)
            places = tail[keys] - ranks
            if (stop := int(places.max()) + 1) > begin:
                before = array[stop:at]
                before = before[before > 0] - 1
                kept = int(smaller[before].sum())
                left, places, begin = left[:kept], places[:kept], stop
                distinct, counts = np.unique(keys[:kept], return_counts=True)
            array[places] = left
            tail[distinct] -= counts
        stretch = min(max(64, 2 * (at - begin)), 1 << 16)
        at = begin
    return array


def _induce_names(text: np.ndarray, smaller: np.ndarray, bounds: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The same as :func:`_induce`, entry by entry."""
    values, small = text.tolist(), smaller.tolist()
    head, tail, array = bounds[:-1].tolist(), bounds[1:].tolist(), [0] * len(values)
    for i in reversed(seeds.tolist()):
        tail[values[i]] -= 1
        array[tail[values[i]]] = i
    # Free places hold 0, which like the first suffix has no left neighbour to place.
    for i in array:
        if i and not small[i - 1]:
            value = values[i - 1]
            array[head[value]] = i - 1
            head[value] += 1
    tail = bounds[1:].tolist()
    for at in range(len(array) - 1, -1, -1):
        i = array[at]
        if i and small[i - 1]:
            value = values[i - 1]
            tail[value] -= 1
            array[tail[value]] = i - 1
    return np.array(array, np.int32)


def suffix_array(text: np.ndarray, induce: Callable = _induce) -> np.ndarray:
    """The starts of all suffixes in order. The last value must be 0 and stand nowhere else."""
    n = len(text)
    if n < 3:
        return np.arange(n)[::-1].copy()
    if text.max() < 1 << 16:
        text = text.astype(np.uint16)  # short values sort in linear time
    # A suffix is smaller than its right neighbour if its next different value is larger.
    change = np.flatnonzero(text[1:] != text[:-1])
    rising = text[change + 1] > text[change]
    smaller = np.ones(n, bool)
    smaller[:-1] = rising[np.searchsorted(change, np.arange(n - 1))]
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    bounds = np.concatenate(([0], np.cumsum(np.bincount(text))))
    if len(leftmost) < 2:
        return induce(text, smaller, bounds, leftmost)

    # Sort the substrings between leftmost-smaller suffixes, and name equal ones alike.
    rough = induce(text, smaller, bounds, leftmost)
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    rough = rough[is_leftmost[rough]]
    ends = np.append(leftmost[1:] + 1, n)
    total = hashing.running(hashing.mix(text.astype(np.uint64) + np.uint64(1)))
    content = np.zeros(n, np.uint64)
    content[leftmost] = (total[ends] - total[leftmost]) * hashing.powers(n)[1][leftmost]
    length = np.zeros(n, np.int32)
    length[leftmost] = ends - leftmost
    new = (content[rough[1:]] != content[rough[:-1]]) | (length[rough[1:]] != length[rough[:-1]])
    names = np.zeros(n, np.int32)
    names[rough] = np.concatenate(([0], np.cumsum(new)))
    if new.all():
        return induce(text, smaller, bounds, rough)
    return induce(text, smaller, bounds, leftmost[suffix_array(names[leftmost], _induce_names)])


def common_prefixes(data: bytes, array: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place in ``data``: the suffix before it in order, and how many bytes they share.

    ``array`` orders the places of ``data``. Only places whose left neighbours differ are compared
    byte by byte; each other one shares one byte less than the place before it.
    """
    n = len(array)
    previous = np.full(n, -1, np.int32)
    previous[array[1:]] = array[:-1]
    padded = np.frombuffer(data + bytes(16), np.uint8)
    eight = np.ndarray((n + 8,), np.dtype("<u8"), buffer=padded, strides=(1,))
    places = np.arange(n, dtype=np.int32)
    new = (previous <= 0) | (places == 0)
    new |= padded[places - 1] != padded[previous - 1]
    new[1:] |= previous[:-1] < 0
    active = np.flatnonzero(new & (previous >= 0))
    shared = np.zeros(n, np.int32)
    while len(active):
        a, b = active + shared[active], previous[active] + shared[active]
        differ = eight[a] ^ eight[b]
        low = differ & (~differ + np.uint64(1))
        shared[active] += np.where(differ == 0, 8, np.log2(np.maximum(low, 1).astype(np.float64)).astype(np.int32) // 8)
        active = active[(differ == 0) & (np.maximum(a, b) + 8 < n)]
    shared = np.minimum(shared, n - np.maximum(places, previous))
    source = np.maximum.accumulate(np.where(new, places, 0))
    return previous, np.maximum(shared[source] - (places - source), 0)
