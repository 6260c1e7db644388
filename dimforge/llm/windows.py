"""Hashes of every window of a symbol sequence, and the anchor that each window picks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np

# Odd multipliers of two polynomial hashes modulo 2**64.
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
# Windows handled at a time, so that a very long text needs no more memory than this.
STEP = 1 << 17


@lru_cache(maxsize=8)
def _powers(which: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    base = MULTIPLIERS[which]
    return np.cumprod(np.full(size, base, np.uint64)), np.cumprod(np.full(size, pow(base, -1, 2**64), np.uint64))


@lru_cache(maxsize=1)
def byte_numbers() -> np.ndarray:
    """A fixed random odd 64-bit number for each byte value."""
    return np.random.default_rng(20240229).integers(0, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that any bits of them can serve as a key."""
    h = h ^ (h >> np.uint64(31))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def window_hashes(symbols: np.ndarray, length: int, which: int = 0) -> np.ndarray:
    """One hash for each run of ``length`` symbols; ``symbols`` are 64-bit numbers."""
    if len(symbols) < length:
        return np.zeros(0, np.uint64)
    size = 1 << max(12, int(len(symbols)).bit_length())
    power, inverse = _powers(which, size)
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * power[: len(symbols)], out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * inverse[: len(sums) - length])


def hashes_at(symbols: np.ndarray, places: np.ndarray, length: int, which: int = 0) -> np.ndarray:
    """Hashes of the windows that begin at ``places``, which are in order."""
    out = [np.zeros(0, np.uint64)]
    for a in range(0, len(symbols), STEP):
        some = places[np.searchsorted(places, a) : np.searchsorted(places, a + STEP)]
        if len(some):
            out.append(window_hashes(symbols[a : a + STEP + length - 1], length, which)[some - a])
    return np.concatenate(out)


def _sliding_minimum(a: np.ndarray, width: int) -> np.ndarray:
    step = 1
    while step * 2 <= width:
        a = np.minimum(a[:-step], a[step:])
        step *= 2
    return np.minimum(a[: -(width - step)], a[width - step :]) if width > step else a


def anchor_runs(symbols: np.ndarray, length: int, core: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchors of all windows of ``length`` symbols, as runs of equal anchors.

    A window's anchor is the smallest hash among its stretches of ``core``
    symbols, so equal windows have equal anchors wherever they stand.  The
    smallest hashes are small numbers; they are scrambled once more, so that
    ranges of anchors are equally full.  Returns each run's anchor and first
    window; a run ends where the next begins.
    """
    windows = len(symbols) - length + 1
    if windows <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    anchors, starts = [], []
    for a in range(0, windows, STEP):
        part = symbols[a : a + STEP + length - 1]
        least = _sliding_minimum(window_hashes(part, core), length - core + 1)
        change = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        anchors.append(mix(least[change]))
        starts.append(change + a)
    return np.concatenate(anchors), np.concatenate(starts)


def anchors_of_texts(texts: Iterable[np.ndarray], length: int, core: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor runs of many texts, a group of texts at a time: (text, anchor, first window, end of windows)."""
    group, held, first = [], 0, 0
    for text in chain(texts, [None]):
        if text is not None:
            group.append(text)
            held += len(text)
        if group and (text is None or held >= STEP // 2):
            sizes = np.array([len(t) for t in group])
            ends = np.cumsum(sizes)
            begins = ends - sizes
            anchors, starts = anchor_runs(np.concatenate(group), length, core)
            if len(starts):
                cuts = np.union1d(starts, begins)
                cuts = cuts[cuts <= ends[-1] - length]
                of = np.searchsorted(begins, cuts, "right") - 1
                until = np.minimum(np.append(cuts[1:], ends[-1]), ends[of] - length + 1)
                real = until > cuts
                cuts, of, until = cuts[real], of[real], until[real]
                yield of + first, anchors[np.searchsorted(starts, cuts, "right") - 1], cuts - begins[of], until - begins[of]
            first += len(group)
            group, held = [], 0
