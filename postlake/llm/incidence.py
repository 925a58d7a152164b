"""Sparse matrices in compressed rows, and their product row by row."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Rows:
    """A sparse matrix: row i has ``values[k]`` in column ``columns[k]`` for k from ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def row_numbers(self) -> np.ndarray:
        """The row of each stored value."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self) -> Rows:
        order = np.argsort(self.columns, kind="stable")
        starts = np.concatenate(([0], np.cumsum(np.bincount(self.columns, minlength=self.width))))
        return Rows(starts, self.row_numbers()[order], self.values[order], len(self.starts) - 1)

    def taken(self, rows: np.ndarray) -> Rows:
        """The matrix of the given rows."""
        at, sizes = _ranges(self.starts, rows)
        return Rows(np.concatenate(([0], np.cumsum(sizes))), self.columns[at], self.values[at], self.width)


def _ranges(starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the values of ``rows`` are stored, one row after another, and how many each has."""
    sizes = starts[rows + 1] - starts[rows]
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[rows] - ends + sizes, sizes), sizes


def memberships(groups: np.ndarray, width: int) -> Rows:
    """A matrix with a single one in each row, in the column of the row's group."""
    return Rows(np.arange(len(groups) + 1), groups, np.ones(len(groups), np.int64), width)


def product(left: Rows, right: Rows) -> Rows:
    """``left`` times ``right``: each row is the weighted sum of the right rows that its columns name."""
    at, sizes = _ranges(right.starts, left.columns)
    keys = np.repeat(left.row_numbers(), sizes) * right.width + right.columns[at]
    values = np.repeat(left.values, sizes) * right.values[at]
    if len(keys) and (keys[1:] < keys[:-1]).any():
        order = np.argsort(keys, kind="stable")
        keys, values = keys[order], values[order]
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1])))
    rows, columns = np.divmod(keys[first], max(1, right.width))
    starts = np.concatenate(([0], np.cumsum(np.bincount(rows, minlength=len(left.starts) - 1))))
    return Rows(starts, columns, np.add.reduceat(values, first) if len(first) else values, right.width)
