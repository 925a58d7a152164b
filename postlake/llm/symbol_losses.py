"""Losses of folded characters after short contexts, from dense counts."""

from __future__ import annotations

import numpy as np

from postlake.llm.text import SYMBOL_BITS

SYMBOLS = 1 << SYMBOL_BITS
# Weight of the shorter context in each estimate, in symbols.
SMOOTHING = 5.0


def losses(counts: np.ndarray, smoothing: float = SMOOTHING) -> np.ndarray:
    """Loss of each symbol after each context, from dense counts of symbol runs.

    An estimate leans on that of the next shorter context; the shortest leans on equal shares.
    """
    order = round(np.log2(len(counts)) / SYMBOL_BITS)
    estimate = np.full(SYMBOLS, 1 / SYMBOLS, np.float32)
    for n in range(1, order + 1):
        seen = counts.reshape(SYMBOLS ** (order - n), -1).sum(axis=0).reshape(-1, SYMBOLS)
        shorter = np.broadcast_to(estimate.reshape(1, -1), (len(seen) * SYMBOLS // len(estimate), len(estimate)))
        estimate = (seen + smoothing * shorter.reshape(seen.shape)) / (seen.sum(axis=1, keepdims=True) + smoothing)
        estimate = estimate.astype(np.float32).reshape(-1)
    return -np.log(estimate)
