"""Linear models over the words and word beginnings of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from dimforge.llm.blocks import joined
from dimforge.llm.words import lowered, numbers_of, term_bounds

# Lengths of word beginnings, in bytes, that count as terms besides the whole word.
BEGINNINGS = (4, 5)
# Between texts: a word that only this can give.
_END = b" \xff "


def row_terms(column: pa.ChunkedArray | pa.Array):
    """Yield (first row, rows, row of each term, term) for pieces of a text column."""
    first = 0
    for body in joined(column, _END):
        body = lowered(body)
        starts, ends = term_bounds(body)
        mark = body[starts] == 0xFF
        row = np.cumsum(mark) - mark
        starts, ends, row = starts[~mark], ends[~mark], row[~mark]
        terms = [numbers_of(body, (starts, ends))]
        for size in BEGINNINGS:
            long = ends - starts > size
            terms.append(np.where(long, numbers_of(body, (starts, np.minimum(ends, starts + size))) + np.uint64(size), np.uint64(0)))
        yield first, int(mark.sum()), np.tile(row, len(terms)), np.concatenate(terms)
        first += int(mark.sum())


def distinct_terms(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct terms, as (row, term)."""
    rows, terms = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for first, _, row, term in row_terms(column):
        order = np.lexsort((term, row))
        row, term = row[order], term[order]
        new = np.concatenate([[True], (row[1:] != row[:-1]) | (term[1:] != term[:-1])])[: len(row)]
        rows.append(row[new] + first)
        terms.append(term[new])
    return np.concatenate(rows), np.concatenate(terms)


def logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, ridge: float = 1e-3, steps: int = 400) -> np.ndarray:
    """Weights of a logistic regression on ``x`` (its last column should be 1) for soft labels ``y``."""
    x = x.astype(np.float32)
    weight = np.ones(len(y)) if weight is None else weight
    w, first, second = (np.zeros(x.shape[1]) for _ in range(3))
    for step in range(1, steps + 1):
        slope = x.T @ ((sigmoid(x @ w.astype(np.float32)) - y) * weight).astype(np.float32) / max(weight.sum(), 1) + ridge * np.append(w[:-1], 0)
        first += 0.1 * (slope - first)
        second += 0.01 * (slope * slope - second)
        w -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return w


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def telling_terms(row: np.ndarray, term: np.ndarray, y: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The terms that set soft labels ``y`` apart best, and how much (positive: they speak for 1).

    Terms are ranked by the log ratio of their shares in both classes, times the
    square root of how many texts have them; a term in fewer than three texts
    tells nothing.
    """
    names, where, count = np.unique(term, return_inverse=True, return_counts=True)
    yes = np.bincount(where, y[row], len(names))
    all_yes, all_no = y.sum() + 1, (1 - y).sum() + 1
    tells = np.log((yes + 0.5) / all_yes) - np.log((count - yes + 0.5) / all_no)
    worth = np.where(count > 2, np.abs(tells) * np.sqrt(count), 0)
    best = np.argsort(-worth, kind="stable")[:most]
    best = best[worth[best] > 0]
    return names[best], tells[best]


@dataclass
class TermModel:
    """A logistic regression on the presence of chosen terms."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, row: np.ndarray, term: np.ndarray, y: np.ndarray, terms: np.ndarray) -> TermModel:
        """Fit to soft labels ``y`` of texts whose distinct terms are (row, term)."""
        terms = np.sort(terms)
        x = np.zeros((len(y), len(terms) + 1), np.float32)
        x[:, -1] = 1
        known, at = _places(terms, term)
        x[row[known], at] = 1
        w = logistic(x, y)
        return cls(terms, w[:-1], float(w[-1]))

    def odds(self, row: np.ndarray, term: np.ndarray, rows: int) -> np.ndarray:
        """Log odds of ``rows`` texts whose distinct terms are (row, term)."""
        known, at = _places(self.terms, term)
        return self.bias + np.bincount(row[known], self.weights[at], rows)

    def margins(self, column: pa.ChunkedArray | pa.Array) -> np.ndarray:
        """Log odds of each text."""
        out = np.full(len(column), self.bias)
        if not len(self.terms):
            return out
        for first, rows, row, term in row_terms(column):
            known, at = _places(self.terms, term)
            pairs = np.unique(row[known] * len(self.terms) + at)
            out[first : first + rows] += np.bincount(pairs // len(self.terms), self.weights[pairs % len(self.terms)], rows)
        return out


def _places(terms: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``term`` are among the sorted ``terms``, and where."""
    if not len(terms):
        return np.zeros(len(term), bool), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
    known = terms[at] == term
    return known, at[known]
