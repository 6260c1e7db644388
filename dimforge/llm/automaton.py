"""A suffix automaton over word numbers."""

from __future__ import annotations

import numpy as np


class SuffixAutomaton:
    """Accepts every stretch of the word sequences it was built from."""

    def __init__(self, fragments: list[np.ndarray], length: int):
        self.length = length
        self.next: list[dict[int, int]] = [{}]
        self.link, self.size = [-1], [0]
        last = 0
        for number, fragment in enumerate(fragments):
            # A negative number, used once, ends each fragment: no match runs across it.
            for word in (*fragment.tolist(), -1 - number):
                last = self._add(last, word)

    def _add(self, last: int, word: int) -> int:
        nexts, link, size = self.next, self.link, self.size
        new = len(nexts)
        nexts.append({})
        size.append(size[last] + 1)
        link.append(0)
        p = last
        while p != -1 and word not in nexts[p]:
            nexts[p][word] = new
            p = link[p]
        if p == -1:
            return new
        q = nexts[p][word]
        if size[p] + 1 == size[q]:
            link[new] = q
            return new
        copy = len(nexts)
        nexts.append(dict(nexts[q]))
        size.append(size[p] + 1)
        link.append(link[q])
        while p != -1 and nexts[p].get(word) == q:
            nexts[p][word] = copy
            p = link[p]
        link[q] = link[new] = copy
        return new

    def matches(self, patterns: list[np.ndarray]) -> list[np.ndarray]:
        """For each pattern, which of its windows of the match length stand in the automaton's texts."""
        nexts, link, size, length = self.next, self.link, self.size, self.length
        out = []
        for pattern in patterns:
            state = matched = 0
            found = np.zeros(max(0, len(pattern) - length + 1), bool)
            for end, word in enumerate(pattern.tolist()):
                while state and word not in nexts[state]:
                    state = link[state]
                    matched = size[state]
                state = nexts[state].get(word, 0)
                matched = matched + 1 if state else 0
                if matched >= length:
                    found[end - length + 1] = True
            out.append(found)
        return out
