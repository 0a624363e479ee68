"""Suffix arrays by two-stage sorting, for finding repeated strings of a fixed length.

Only suffixes that are smaller than their successor are sorted directly. All others
follow from one scan over the buckets of first bytes: a suffix larger than its
successor stands in its bucket in the order of the successors. Adjacent suffixes
are then compared for a common prefix of the wanted length.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np


def windows(data: np.ndarray, length: int) -> np.ndarray:
    """All strings of ``length`` bytes in ``data``, without copying."""
    return np.lib.stride_tricks.as_strided(data, (len(data) - length + 1, length), (1, 1), writeable=False)


def _strings(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    return np.ascontiguousarray(windows(data, length)[at]).view(f"S{length}").ravel()


def sorted_suffixes(data: np.ndarray, wanted: np.ndarray, length: int) -> np.ndarray:
    """The places marked in ``wanted``, ordered by the ``length`` bytes that begin there.

    Every wanted place has ``length`` bytes in ``data``. Places that share these bytes
    stand together, in any order.
    """
    n = len(data)
    change = np.zeros(n, np.int8)
    change[:-1] = np.sign(data[1:].astype(np.int16) - data[:-1])
    # In a run of equal bytes, the byte after the run decides for all; the end counts as smaller.
    after = np.where(change != 0, np.arange(n), n)
    after = np.minimum.accumulate(after[::-1])[::-1]
    smaller = np.append(change, -1)[np.minimum(after, n)] > 0
    # A larger suffix needs its successors' order up to the next smaller one.
    used, stops = wanted.copy(), np.flatnonzero(smaller)
    edges = np.flatnonzero(wanted[:-1] & ~wanted[1:] & ~smaller[:-1])
    ends = np.append(stops, n - 1)[np.searchsorted(stops, edges)]
    depth = np.zeros(n + 1, np.int64)
    np.add.at(depth, edges, 1)
    np.add.at(depth, ends + 1, -1)
    used |= np.cumsum(depth[:-1]) > 0
    direct = np.flatnonzero(used & smaller)
    padded = np.concatenate([data, np.zeros(length, np.uint8)])
    direct = direct[np.argsort(_strings(padded, direct, length), kind="stable")]

    larger = used & ~smaller
    bounds = np.searchsorted(data[direct], np.arange(257))
    buckets: dict[int, list[np.ndarray]] = defaultdict(list)
    if larger[n - 1]:
        buckets[int(data[n - 1])].append(np.array([n - 1]))  # its successor, the empty suffix, is the smallest of all
    order = []

    def induce(places: np.ndarray) -> None:
        before = places[places > 0] - 1
        before = before[larger[before]]
        if len(before):
            first = data[before]
            before = before[np.argsort(first, kind="stable")]
            values, starts = np.unique(data[before], return_index=True)
            for value, part in zip(values.tolist(), np.split(before, starts[1:])):
                buckets[value].append(part)

    for byte in range(256):
        while buckets[byte]:
            part = buckets[byte].pop(0)
            order.append(part)
            induce(part)
        part = direct[bounds[byte] : bounds[byte + 1]]
        if len(part):
            order.append(part)
            induce(part)
    places = np.concatenate(order) if order else np.empty(0, np.int64)
    return places[wanted[places]]


def later_copies(data: np.ndarray, wanted: np.ndarray, length: int) -> np.ndarray:
    """The wanted places whose ``length`` bytes also begin at an earlier wanted place, ascending."""
    places = sorted_suffixes(data, wanted, length)
    if len(places) < 2:
        return places[:0]
    same = np.empty(len(places), bool)
    same[0] = False
    for at in range(1, len(places), 1 << 18):  # in parts, to bound the copied strings
        strings = _strings(data, places[at - 1 : at + (1 << 18)], length)
        same[at : at + (1 << 18)] = strings[1:] == strings[:-1]
    starts = np.flatnonzero(~same)
    first = np.repeat(np.minimum.reduceat(places, starts), np.diff(np.append(starts, len(places))))
    return np.sort(places[places > first])
