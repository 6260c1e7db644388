"""Words of a text, as pieces and as numbers."""

from __future__ import annotations

import numpy as np

from dimforge.llm.windows import MULTIPLIERS, _powers, byte_numbers, mix

# ASCII white space: U+0009 to U+000D and the blank.
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# Everything in ASCII but letters and digits separates the words of a phrase.
_BREAK = np.ones(256, bool)
_BREAK[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def phrase_table() -> bytes:
    """For ``bytes.translate``: A to Z lowered, and a blank for all that separates the words of a phrase."""
    return np.where(_BREAK[_LOWER], 32, _LOWER).astype(np.uint8).tobytes()


def lowered(body: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A to Z as a to z."""
    return _LOWER[body]


def _bounds(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).view(np.int8)))
    return edges[::2], edges[1::2]


def word_bounds(body: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of each run of anything but ASCII white space."""
    return _bounds(~_SPACE[body])


def term_bounds(lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of each run of a-z, 0-9 and non-ASCII characters."""
    return _bounds(~_BREAK[lower])


def numbers_of(body: np.ndarray, bounds: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """A 64-bit number for each piece of ``body``; equal pieces have equal numbers."""
    starts, ends = bounds
    if not len(starts):
        return np.zeros(0, np.uint64)
    power, inverse = _powers(1, 1 << max(12, int(len(body)).bit_length()))
    sums = np.zeros(len(body) + 1, np.uint64)
    np.cumsum(byte_numbers()[body] * power[: len(body)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64) * np.uint64(MULTIPLIERS[0]))
