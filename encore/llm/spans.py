"""Vectorised hashing of runs of units (bytes or words) in many sequences.

A batch of sequences lies end to end in one array of 64-bit unit values.
:class:`Grams` hashes any run of it in constant time; :func:`segments` cuts
every sequence's fixed-length windows into groups that share a *minimiser*,
the smallest hash of a shorter gram inside the window. Equal windows have
equal minimisers at equal places, wherever they stand, so comparing the few
groups with a common minimiser finds every repeated window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

U64 = np.uint64
#: The odd multiplier of the rolling hash.
MULTIPLIER = 0x9E3779B97F4A7C15
#: Bits for a unit's place in one call of :func:`segments`.
PLACE_BITS = 18
_powers: dict[int, np.ndarray] = {}


def _power(multiplier: int, n: int) -> np.ndarray:
    """``multiplier ** i`` modulo 2**64 for i below n (kept between calls)."""
    known = _powers.get(multiplier)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), multiplier, dtype=U64)
        steps[0] = 1
        known = _powers[multiplier] = np.multiply.accumulate(steps)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that order is arbitrary."""
    x = x ^ (x >> U64(32))
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    return x


#: Arbitrary values that stand for the 256 bytes.
BYTE_VALUES = mix(np.arange(1, 257, dtype=U64))


class Grams:
    """Constant-time hashes of any run of ``values``."""

    def __init__(self, values: np.ndarray, multiplier: int = MULTIPLIER):
        n = len(values)
        self.inverse = pow(multiplier, -1, 1 << 64)
        self.sums = np.empty(n + 1, dtype=U64)
        self.sums[0] = 0
        np.cumsum(values * _power(multiplier, n), out=self.sums[1:])

    def all(self, length: int) -> np.ndarray:
        """Hash of the run of ``length`` units from every start."""
        runs = self.sums[length:] - self.sums[:-length]
        runs *= _power(self.inverse, len(runs))
        return mix(runs)

    def at(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Hash of each run ``[start, stop)``."""
        runs = self.sums[stop] - self.sums[start]
        runs *= _power(self.inverse, len(self.sums))[start]
        return mix(runs)


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from block-wise running minima."""
    n = len(x)
    if width == 1:
        return x
    blocks = -(-n // width)
    padded = np.full(blocks * width, np.iinfo(x.dtype).max, dtype=x.dtype)
    padded[:n] = x
    table = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(table, axis=1).reshape(-1)
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def chunks(lengths: np.ndarray, window: int, limit: int) -> Iterator[list[tuple[int, int, int]]]:
    """Groups of pieces ``(sequence, start, stop)`` of about ``limit`` units.

    A sequence longer than the limit is cut into pieces that overlap by
    ``window - 1`` units, so every window lies in exactly one piece. Sequences
    shorter than a window have none and are left out.
    """
    group: list[tuple[int, int, int]] = []
    size = 0
    for i in np.flatnonzero(lengths >= window):
        n, start = int(lengths[i]), 0
        while start + window <= n:
            stop = min(n, start + limit + window - 1)
            group.append((int(i), start, stop))
            size += stop - start
            start = stop - window + 1
            if size >= limit:
                yield group
                group, size = [], 0
    if group:
        yield group


def segments(values: np.ndarray, bounds: np.ndarray, window: int, gram: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring windows that share a minimiser.

    ``bounds`` holds where each piece starts in ``values``, and the end. One
    entry per run: ``piece``, ``start`` (of the first window, within the
    piece), ``windows`` (how many), ``offset`` and ``anchor`` (the minimiser's place
    after ``start`` and its hash) and ``span_a``, ``span_b`` (the hashes of the two
    halves of the covered units, which together identify them).
    """
    grams = Grams(values)
    keys = grams.all(gram)
    # As many bits for places in every call, so equal windows are cut alike.
    low = U64((1 << max(PLACE_BITS, len(keys).bit_length())) - 1)
    packed = (keys & ~low) | np.arange(len(keys), dtype=U64)
    place = (sliding_min(packed, window - gram + 1) & low).astype(np.int64)
    inside = np.zeros(len(place) + 1, dtype=np.int8)
    np.add.at(inside, bounds[:-1], 1)
    np.add.at(inside, bounds[1:] - window + 1, -1)
    valid = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    new = np.empty(len(place) + 1, dtype=bool)
    new[0] = new[-1] = True
    new[1:-1] = (place[1:] != place[:-1]) | (inside[1:-1] != 0)
    new[bounds[:-1]] = True
    edge = np.flatnonzero(new)
    start, stop = edge[:-1], edge[1:]
    keep = valid[start]
    start, stop = start[keep], stop[keep]
    anchor = place[start]
    offset = (anchor - start).astype(U64)
    piece = np.searchsorted(bounds, start, side="right") - 1
    end = stop + window - 1
    middle = start + (end - start) // 2
    shape = mix(offset * U64(MULTIPLIER) + (stop - start).astype(U64))
    return {
        "piece": piece,
        "start": start - bounds[piece],
        "windows": stop - start,
        "offset": anchor - start,
        "anchor": keys[anchor].view(np.int64),
        "span_a": (grams.at(start, middle) ^ shape).view(np.int64),
        "span_b": (grams.at(middle, end) + shape).view(np.int64),
    }
