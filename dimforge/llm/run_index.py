"""A run-length index: a run-compressed Burrows-Wheeler transform with sampled run ends."""

from __future__ import annotations

import numpy as np

# Windows of a pattern that are streamed in one lane; lanes advance together.
LANE = 512
# Bytes that UTF-8 never uses: one ends each indexed string, the other ends the text.
BETWEEN, LAST = 0xFF, 0xFE


def eights(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, zeros behind the end."""
    wide = np.concatenate([text, np.zeros(7, np.uint8)]).astype(np.uint64)
    out = wide[: len(text)].copy()
    for j in range(1, 8):
        out = (out << np.uint64(8)) | wide[j : j + len(text)]
    return out


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``text`` in order.

    ``text`` holds bytes and ends in one that stands nowhere else.
    Ties are sorted again by twice as many symbols until none is left.
    """
    n = len(text)
    key = eights(text)
    order = np.argsort(key, kind="stable")
    slots, key, seen = np.arange(n), key[order], 8
    rank = np.empty(n, np.int64)
    while True:
        new = np.concatenate([[True], key[1:] != key[:-1]])
        first = slots[new][np.cumsum(new) - 1]
        rank[order[slots]] = first
        alone = new & np.concatenate([new[1:], [True]])
        slots = slots[~alone]
        if not len(slots):
            return order
        tied = order[slots]
        key = rank[tied] * n + rank[tied + seen]
        again = np.argsort(key, kind="stable")
        order[slots], key = tied[again], key[again]
        seen *= 2


class RunLengthIndex:
    """Matching statistics against a set of UTF-8 strings, in space of the transform's runs.

    Kept are the runs of the transform, where each run maps to one step to the
    left, and the text position at both ends of each run; besides, the text for
    comparing two positions, and the run of each row for speed.
    """

    def __init__(self, fragments: list[np.ndarray], length: int):
        self.length = length
        between = np.array([BETWEEN], np.uint8)
        text = np.concatenate([*(part for f in fragments for part in (f, between)), np.array([LAST], np.uint8)])
        order = suffix_order(text)
        last = text[order - 1]
        first_of_run = np.concatenate([[True], last[1:] != last[:-1]])
        self.run_of = (np.cumsum(first_of_run) - 1).astype(np.int32)
        self.start = np.flatnonzero(first_of_run)
        self.symbol = last[self.start]
        ends = np.append(self.start[1:], len(text))
        self.head, self.tail, self.end = order[self.start], order[ends - 1], ends - 1
        # Runs by symbol, then place: the transform's rows of one symbol keep their order one step to the left.
        self.runs = np.argsort(self.symbol, kind="stable")
        sizes = (ends - self.start)[self.runs]
        self.step = np.empty(len(self.start), np.int64)
        self.step[self.runs] = np.cumsum(sizes) - sizes
        self.step -= self.start
        self.keys = self.symbol[self.runs].astype(np.int64) * len(self.start) + self.runs
        self.eights = eights(np.concatenate([text, np.zeros(length + 8, np.uint8)]))

    def _common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes two text positions share, up to the match length."""
        out, live = np.full(len(a), self.length), np.arange(len(a))
        for done in range(0, self.length, 8):
            differ = self.eights[a + done] ^ self.eights[b + done]
            over = differ != 0
            ended = differ[over]
            same = np.zeros(len(ended), np.int64)
            for k in range(1, 8):
                same += ended < np.uint64(1 << (64 - 8 * k))
            out[live[over]] = np.minimum(same + done, self.length)
            live, a, b = live[~over], a[~over], b[~over]
            if not len(live):
                break
        return out

    def matches(self, patterns: list[np.ndarray]) -> list[np.ndarray]:
        """For each pattern, which of its windows of the match length stand in the indexed strings."""
        found = [np.zeros(max(0, len(p) - self.length + 1), bool) for p in patterns]
        span = LANE + self.length - 1
        lanes = [(min(span, len(patterns[i]) - a), i, a) for i, f in enumerate(found) for a in range(0, len(f), LANE)]
        lanes.sort(reverse=True)
        for some in range(0, len(lanes), 1 << 14):
            self._stream(patterns, found, lanes[some : some + (1 << 14)])
        return found

    def _stream(self, patterns: list[np.ndarray], found: list[np.ndarray], lanes: list[tuple[int, int, int]]) -> None:
        """Read all lanes from right to left, keeping each one's longest match so far; long lanes come first."""
        sizes = np.array([size for size, _, _ in lanes])
        grid = np.zeros((sizes[0], len(lanes)), np.uint8)
        for k, (size, i, a) in enumerate(lanes):
            grid[:size, k] = patterns[i][a : a + size][::-1]
        row, at = np.zeros(len(lanes), np.int64), np.full(len(lanes), self.head[0])
        matched, hits = np.zeros(len(lanes), np.int64), np.zeros(grid.shape, bool)
        running = np.searchsorted(-sizes, -np.arange(sizes[0]), "left")
        for step, n in enumerate(running.tolist()):
            row, at, matched, symbol = row[:n], at[:n], matched[:n], grid[step, :n]
            run = self.run_of[row]
            off = np.flatnonzero(self.symbol[run] != symbol)
            lost = off[:0]
            if len(off):
                # The match can't grow here: go on from the nearest run of this symbol above or below, whichever shares more.
                to_run, to_row, to_at, share = self._nearest(run[off], symbol[off], at[off])
                run[off], row[off], at[off] = to_run, to_row, to_at
                matched[off] = np.minimum(matched[off], share)
                lost = off[share < 0]
            row = row + self.step[run]
            at = at - 1
            matched = np.minimum(matched + 1, self.length)
            if len(lost):  # the symbol stands nowhere in the index
                row[lost], at[lost], matched[lost] = 0, self.head[0], 0
            hits[step, :n] = matched == self.length
        for k, (size, i, a) in enumerate(lanes):
            found[i][a : a + size - self.length + 1] = hits[self.length - 1 : size, k][::-1]

    def _nearest(self, run: np.ndarray, symbol: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
        runs = len(self.start)
        below = np.searchsorted(self.keys, symbol.astype(np.int64) * runs + run)
        low, high = self.runs[np.minimum(below, runs - 1)], self.runs[np.maximum(below - 1, 0)]
        share_low = np.where((below < runs) & (self.symbol[low] == symbol), self._common(self.head[low], at), -1)
        share_high = np.where((below > 0) & (self.symbol[high] == symbol), self._common(self.tail[high], at), -1)
        down = share_low >= share_high
        return np.where(down, low, high), np.where(down, self.start[low], self.end[high]), np.where(down, self.head[low], self.tail[high]), np.maximum(share_low, share_high)
