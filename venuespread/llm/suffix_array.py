"""Two-stage suffix sorting, down to a fixed depth."""

from __future__ import annotations

from collections import defaultdict

import numpy as np


def windows(data: np.ndarray, size: int) -> np.ndarray:
    """The `size` bytes from every position on, as byte strings; data must go on for `size` bytes more."""
    return np.ndarray((len(data) - size,), f"S{size}", data, strides=(1,))


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions of all suffixes in order of their first `depth` bytes or more.

    data: bytes from 1 on, and a 0 behind each text.  Only suffixes smaller than
    their successors are sorted directly.  Every other suffix follows from its
    successor's place: a scan over the buckets of first bytes, in order, puts the
    predecessors of the suffixes it meets behind each other into their buckets.
    """
    size = len(data)
    if not size:
        return np.zeros(0, np.int64)
    steps = np.diff(data.astype(np.int16), append=-1)
    # The sign of the next change of byte tells whether a suffix is smaller than its successor.
    change = np.where(steps != 0, np.arange(size), size)
    change = np.minimum.accumulate(change[::-1])[::-1]
    smaller = steps[np.minimum(change, size - 1)] > 0
    smaller[data == 0] = True
    direct = np.flatnonzero(smaller)
    padded = np.concatenate([data, np.zeros(depth + 1, np.uint8)])
    direct = direct[np.argsort(windows(padded, depth)[direct], kind="stable")]
    first = data[direct]
    sorted_directly = {int(first[part[0]]): direct[part] for part in np.split(np.arange(len(direct)), np.flatnonzero(np.diff(first)) + 1) if len(part)}
    waiting: dict[int, list[np.ndarray]] = defaultdict(list)
    order = []

    def induce(found: np.ndarray) -> None:
        order.append(found)
        before = found[found > 0] - 1
        before = before[~smaller[before]]
        if len(before):
            byte = data[before]
            place = np.argsort(byte, kind="stable")
            before, byte = before[place], byte[place]
            for part in np.split(np.arange(len(before)), np.flatnonzero(np.diff(byte)) + 1):
                waiting[int(byte[part[0]])].append(before[part])

    for byte in range(256):
        done = 0
        while done < len(waiting[byte]):
            induce(waiting[byte][done])
            done += 1
        del waiting[byte]
        if byte in sorted_directly:
            induce(sorted_directly[byte])
    return np.concatenate(order)


def repeated_windows(data: np.ndarray, wanted: np.ndarray, size: int) -> np.ndarray:
    """Of the wanted positions, those whose next `size` bytes also start at another wanted position."""
    order = suffix_array(data, size)
    flags = np.zeros(len(data), bool)
    flags[wanted] = True
    order = order[flags[order]]
    texts = windows(np.concatenate([data, np.zeros(size + 1, np.uint8)]), size)
    repeated = np.zeros(len(order), bool)
    for at in range(0, len(order) - 1, 50_000):
        part = texts[order[at:at + 50_001]]
        # Neighbours whose common prefix reaches the whole size.
        same = part[1:] == part[:-1]
        repeated[at:at + len(same)] |= same
        repeated[at + 1:at + 1 + len(same)] |= same
    return order[repeated]
