"""Content-defined segments of byte strings.

Every window of ``length`` bytes has an anchor, its run of ``ANCHOR`` bytes
with the smallest hash.  Equal windows have equal anchors at the same place,
so windows need only be compared with windows of an equal anchor.  Windows
next to each other mostly share one anchor; such a row of windows is a
segment.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ANCHOR = 32
MIXERS = np.random.default_rng(9).integers(1, 2 ** 63, 12, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    values = values ^ (values >> np.uint64(32))
    values *= MIXERS[0]
    values ^= values >> np.uint64(29)
    return values


def run_hashes(data: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """For each of ``lengths`` the hash of every run of so many bytes, by the place where it starts."""
    power = {1: data.astype(np.uint64) + np.uint64(1)}
    size = 1
    while size * 2 <= max(lengths):
        h = power[size]
        if len(h) <= size:
            break
        power[size * 2] = h[:-size] * MIXERS[size.bit_length()] + h[size:]
        size *= 2
    out = []
    for length in lengths:
        parts, place = None, 0
        for size in sorted(power, reverse=True):
            if length - place >= size:
                count = max(len(data) - length + 1, 0)
                here = power[size][place:place + count]
                parts = here.copy() if parts is None else parts * MIXERS[11] + here
                place += size
        out.append(mixed(parts) if place == length else np.zeros(0, np.uint64))
    return out


@dataclass
class Segments:
    """Rows of ``count`` windows from ``start``, with hashes of their anchor and of all their bytes."""

    start: np.ndarray
    count: np.ndarray
    key: np.ndarray
    content: np.ndarray


def segments(data: np.ndarray, ends: np.ndarray, length: int) -> Segments:
    """The segments of the texts that lie one after the other in ``data``; windows do not cross ``ends``."""
    places = len(data) - length + 1
    if places <= 0:
        none = np.zeros(0, np.int64)
        return Segments(none, none, none.astype(np.uint64), none.astype(np.uint64))
    short, whole = run_hashes(data, ANCHOR, length)
    # The place in the low bits makes the leftmost of equal hashes the smallest, and tells where it is.
    low = np.uint64((1 << int(len(data)).bit_length()) - 1)
    least = (short & ~low) | np.arange(len(short), dtype=np.uint64)
    span, size = length - ANCHOR + 1, 1
    while size * 2 <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if span > size:
        least = np.minimum(least[:places], least[span - size:span - size + places])
    anchor = (least[:places] & low).astype(np.int64)
    for end in ends[:-1].tolist():
        anchor[max(0, end - length + 1):end] = -1
    edges = np.concatenate([[0], np.flatnonzero(np.diff(anchor)) + 1, [places]])
    start, count = edges[:-1], np.diff(edges)
    there = anchor[start] >= 0
    start, count = start[there], count[there]
    at = anchor[start]
    last = start + count - 1  # the first and last window cover the segment, as it has fewer than ``length``
    content = mixed(whole[start] * MIXERS[2] + whole[last] * MIXERS[3] + (count * 256 + at - start).astype(np.uint64))
    return Segments(start, count, mixed(short[at] + MIXERS[4]), content)
