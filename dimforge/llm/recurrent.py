"""A gated recurrent network that predicts the next word by its class and its place in the class, in numpy."""

from __future__ import annotations

import numpy as np

# Words of a text between two updates in training; the state goes on, the gradient doesn't.
WINDOW = 24
# Steps whose chances are worked out together when texts are scored.
TOGETHER = 16


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _lanes(texts: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Texts by falling length, so that those still running are always the first lanes."""
    order = np.argsort([-len(t) for t in texts], kind="stable")
    return order, [texts[i] for i in order]


class GatedNetwork:
    """One gated recurrent layer between class embeddings and a softmax in two steps: over classes, then over the words of one.

    ``sizes`` has the number of words of each class.  Words are numbered class
    by class, from 0; the number after the last word marks the beginning of a text.
    """

    def __init__(self, sizes: list[int] | np.ndarray, hidden: int = 12, seed: int = 7):
        r = np.random.default_rng(seed)
        classes = len(sizes)
        self.classes, self.hidden = classes, hidden
        self.first = np.append(0, np.cumsum(sizes))
        self.begin = int(self.first[-1])
        self.class_of = np.append(np.repeat(np.arange(classes), sizes), classes)
        draw = lambda *shape: (r.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        # The last input class stands for the beginning of a text.
        self.weights = {
            "input": draw(classes + 1, 3 * hidden) * np.float32(0.3), "gates": draw(hidden, 2 * hidden), "state": draw(hidden, hidden),
            "output": draw(hidden, classes) * np.float32(0.1), "bias": np.zeros(classes, np.float32),
            "words": np.zeros((self.begin, hidden), np.float32), "word_bias": np.zeros(self.begin, np.float32),
        }

    def flat(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([w.ravel() for w in self.weights.values()]).astype(np.float64)

    def set_flat(self, values: np.ndarray) -> None:
        """Take all weights from one row."""
        cuts = np.cumsum([w.size for w in self.weights.values()])[:-1]
        self.weights = {k: v.reshape(w.shape).astype(np.float32) for (k, w), v in zip(self.weights.items(), np.split(values, cuts))}

    def _step(self, drive: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state from what the last word's class feeds in and the state before."""
        w, h = self.weights, self.hidden
        gates = _sigmoid(drive[:, : 2 * h] + state @ w["gates"])
        keep, reset = gates[:, :h], gates[:, h:]
        new = np.tanh(drive[:, 2 * h :] + (reset * state) @ w["state"])
        return keep * state + (1 - keep) * new, keep, reset, new

    def _within(self, states: np.ndarray, nexts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Chances of all words of each next word's class, with rows ordered by class.

        Also returns that order, where each class begins in it, and the states in it.
        Beginning marks come last and have no chances of use.
        """
        order = np.argsort(nexts, kind="stable")
        cuts = np.searchsorted(nexts[order], self.first)
        states = states[order]
        share = np.full((len(nexts), int(np.diff(self.first).max())), -1e4, states.dtype)
        words, bias = self.weights["words"], self.weights["word_bias"]
        for a, b, low, high in zip(cuts[:-1], cuts[1:], self.first[:-1], self.first[1:]):
            if a < b:
                share[a:b, : high - low] = states[a:b] @ words[low:high].T + bias[low:high]
        share -= share.max(axis=1, keepdims=True)
        np.exp(share, out=share)
        share /= share.sum(axis=1, keepdims=True)
        return share, order, cuts, states

    def _log_chances(self, states: np.ndarray, nexts: np.ndarray) -> np.ndarray:
        """Natural log probability of each next word after its state."""
        kinds, all_rows = self.class_of[nexts], np.arange(len(nexts))
        logits = states @ self.weights["output"] + self.weights["bias"]
        out = logits[all_rows, kinds] - np.log(np.exp(logits).sum(axis=1))
        share, order, _, _ = self._within(states, nexts)
        out[order] += np.log(np.maximum(share[all_rows, (nexts - self.first[kinds])[order]], 1e-30))
        return out

    def log_likelihoods(self, texts: list[np.ndarray]) -> np.ndarray:
        """Sum of natural log probabilities of all words of each text; the state runs through the whole text."""
        out = np.zeros(len(texts))
        order, texts = _lanes(texts)
        sizes = np.array([len(t) for t in texts])
        if not len(sizes) or not sizes[0]:
            return out
        running = len(texts)
        state = np.zeros((running, self.hidden), np.float32)
        before = np.full(running, self.classes)
        total = np.zeros(running)
        # Texts of one length band share a grid, read row by row.
        for begin in range(0, int(sizes[0]), 256):
            running = int(np.searchsorted(-sizes, -begin, "left"))
            grid = np.zeros((min(256, int(sizes[0]) - begin), running), np.int64)
            for k in range(running):
                part = texts[k][begin : begin + 256]
                grid[: len(part), k] = part
            states, nexts = [], []
            for step, now in enumerate(grid):
                n = int(np.searchsorted(-sizes, -(begin + step), "left"))
                state = self._step(self.weights["input"][before[:n]], state[:n])[0]
                states.append(state)
                nexts.append(now[:n])
                before = self.class_of[now[:n]]
                if len(states) == TOGETHER or step == len(grid) - 1:
                    chances = self._log_chances(np.concatenate(states), np.concatenate(nexts))
                    for part in np.split(chances, np.cumsum([len(x) for x in nexts])[:-1]):
                        total[: len(part)] += part
                    states, nexts = [], []
        out[order] = total
        return out

    def fit(self, texts: list[np.ndarray], updates: int = 1_000, rate: float = 0.01, lanes: int = 64, most_lanes: int = 512, begun: bool = False) -> None:
        """Truncated backpropagation: windows in order, the state carried from one to the next.

        All windows are passed over at least once, and again until ``updates``
        are made.  More text runs in more lanes, up to ``most_lanes``.  With
        ``begun``, training goes on from the weights as they are.
        """
        if not texts:
            return
        moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.weights.items()}
        # All texts in a row, each after its beginning mark, cut into equal lanes; the end is filled up with beginning marks.
        stream = np.concatenate([np.concatenate([[self.begin], t]) for t in texts])
        width = min(max(lanes, min(most_lanes, len(stream) // (WINDOW * updates))), max(1, len(stream) // 2))
        length = -(-len(stream) // width)
        stream = np.concatenate([stream, np.full(width * length - len(stream), self.begin)]).reshape(width, length).T
        if not begun:
            counts = np.bincount(stream.ravel(), minlength=self.begin)[: self.begin] + 0.5
            self.weights["word_bias"] = np.log(counts / counts.sum()).astype(np.float32)
            self.weights["bias"] = np.log(np.add.reduceat(counts, self.first[:-1]) / counts.sum()).astype(np.float32)
        made = 0
        while made < updates and length > 1:
            state = np.zeros((width, self.hidden), np.float32)
            for begin in range(0, length - 1, WINDOW):
                if made >= updates and made * WINDOW >= length - 1:
                    break
                rows = stream[begin : begin + WINDOW + 1]
                state, slopes = self._window(rows, state)
                made += 1
                for name, slope in slopes.items():
                    first, second = moments[name]
                    np.clip(slope, -1, 1, out=slope)
                    first += 0.1 * (slope - first)
                    second += 0.01 * (slope * slope - second)
                    self.weights[name] -= rate * (first / (1 - 0.9**made)) / (np.sqrt(second / (1 - 0.99**made)) + 1e-6)

    def _window(self, rows: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        w, h, kept = self.weights, self.hidden, []
        before = self.class_of[rows[:-1]]
        goes_on = (before != self.classes)[:, :, None]
        for drive, same_text in zip(w["input"][before], goes_on):
            state = state * same_text
            after, *gates = self._step(drive, state)
            kept.append((state, *gates, after))
            state = after
        old, keep, reset, new, afters = (np.stack(x) for x in zip(*kept))
        afters = afters.reshape(-1, h)
        slopes = {k: np.zeros_like(v) for k, v in w.items()}
        # The softmax of all steps at once.
        words = rows[1:].ravel()
        nexts, real = self.class_of[words], words != self.begin
        weight = np.float32(1 / max(1, real.sum()))
        logits = afters @ w["output"] + w["bias"]
        share = np.exp(logits - logits.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        share[np.flatnonzero(real), nexts[real]] -= 1
        share *= (real * weight)[:, None]
        slopes["output"], slopes["bias"] = afters.T @ share, share.sum(axis=0)
        wrong = share @ w["output"].T
        share, order, cuts, states = self._within(afters, words)
        known = np.arange(cuts[-1])
        share[known, (words[order] - self.first[np.minimum(nexts, self.classes - 1)[order]])[known]] -= 1
        share *= weight
        errors = np.zeros_like(states)
        for a, b, low, high in zip(cuts[:-1], cuts[1:], self.first[:-1], self.first[1:]):
            if a < b and high - low > 1:
                part = share[a:b, : high - low]
                slopes["words"][low:high], slopes["word_bias"][low:high] = part.T @ states[a:b], part.sum(axis=0)
                errors[a:b] = part @ w["words"][low:high]
        wrong[order] += errors
        # Back through the steps; what doesn't depend on later steps is worked out for all at once.
        wrong = wrong.reshape(old.shape)
        to_new, to_keep, to_reset = (1 - keep) * (1 - new * new), (old - new) * keep * (1 - keep), old * reset * (1 - reset)
        drives = np.empty((*old.shape[:2], 3 * h), old.dtype)
        back = np.zeros_like(state)
        for t in reversed(range(len(old))):
            back = back + wrong[t]
            at = drives[t]
            at[:, 2 * h :] = back * to_new[t]
            through = at[:, 2 * h :] @ w["state"].T
            at[:, :h] = back * to_keep[t]
            at[:, h : 2 * h] = through * to_reset[t]
            back = (back * keep[t] + through * reset[t] + at[:, : 2 * h] @ w["gates"].T) * goes_on[t]
        drives = drives.reshape(-1, 3 * h)
        slopes["gates"] = old.reshape(-1, h).T @ drives[:, : 2 * h]
        slopes["state"] = (reset * old).reshape(-1, h).T @ drives[:, 2 * h :]
        slopes["input"] = (np.arange(self.classes + 1)[:, None] == before.ravel()).astype(drives.dtype) @ drives
        return state, slopes
