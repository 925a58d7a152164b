"""Vectorised statistics of texts, shared by the operators that read whole texts.

Everything here works on a few megabytes of text at a time with numpy, inside
a Spark task. A *word* is a run of ASCII letters, digits and non-ASCII
characters, lower-cased; everything else separates words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

# Bytes of text handled at once; a single longer text is handled alone.
SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_BYTES = np.arange(256)
_IS_WORD = (
    ((_BYTES >= ord("a")) & (_BYTES <= ord("z"))) | ((_BYTES >= ord("0")) & (_BYTES <= ord("9"))) | (_BYTES >= 128)
)

# Characters are folded to 64 symbols: 0 starts a text, then letters without
# case, digits, spaces, line ends, the low bits of non-ASCII bytes, the rest.
SYMBOL_BITS = 6
_SYMBOLS = np.full(256, 63, np.uint8)
_SYMBOLS[ord("a") : ord("z") + 1] = np.arange(1, 27)
_SYMBOLS[ord("A") : ord("Z") + 1] = np.arange(1, 27)
_SYMBOLS[ord("0") : ord("9") + 1] = 27
_SYMBOLS[[9, 32]] = 28
_SYMBOLS[[10, 13]] = 29
_SYMBOLS[128:] = 30 + (_BYTES[128:] & 31)
_SYMBOLS[[ord(c) for c in ".,;:!?'\"-()"]] = 62
_SYMBOLS[0] = 0
# Which symbols stand for letters.
IS_LETTER = np.isin(np.arange(64), np.concatenate((_SYMBOLS[ord("a") : ord("z") + 1], _SYMBOLS[128:])))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    ones = np.ones(size, np.uint64)
    up, down = ones * _BASE, ones * _INVERSE
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def slices(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive runs of texts as UTF-8, with the index of each run's first text.

    A null text counts as an empty one.
    """
    first, run, size = 0, [], 0
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "replace")
        if run and size + len(data) > SLICE_BYTES:
            yield first, run
            first, run, size = i, [], 0
        run.append(data)
        size += len(data) + 1
    if run:
        yield first, run


def lower(texts: list[str | None]) -> list[str]:
    return [(t or "").lower() for t in texts]


def word_spans(run: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a run of lower-case texts.

    Returns a 64-bit hash per word, the bounds of each text in that list (one
    more entry than texts), and each word's first and last byte (exclusive)
    within its own text.
    """
    data = np.frombuffer(b"\n".join(run) + b"\n", np.uint8)
    size = max(SLICE_BYTES * 2, 1 << int(len(data)).bit_length())
    up, down = _powers(size)
    is_word = np.concatenate(([False], _IS_WORD[data]))
    edges = np.flatnonzero(is_word[1:] != is_word[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate(([np.uint64(0)], np.cumsum((data + np.uint64(1)) * up[: len(data)], dtype=np.uint64)))
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    offsets = np.concatenate(([0], np.cumsum([len(x) + 1 for x in run])))
    bounds = np.searchsorted(starts, offsets)
    base = np.repeat(offsets[:-1], np.diff(bounds))
    return hashes, bounds, starts - base, ends - base


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` consecutive words; one for all words of a shorter list."""
    if not len(words):
        return words
    n = min(n, len(words))
    total = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        total = (total + words[i : len(words) - n + 1 + i]) * _BASE
    return mix(total)


def shingles(texts: list[str | None], n: int) -> Iterator[np.ndarray]:
    """Per text, the hashes of its word shingles in order, repeats included."""
    for _, run in slices(lower(texts)):
        words, bounds, _, _ = word_spans(run)
        every = shingle_hashes(words, n) if len(words) >= n else words[:0]
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield every[a : b - n + 1] if b - a >= n else shingle_hashes(words[a:b], n)


def symbol_grams(run: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the ``order``-symbol windows that end at each byte of a run of texts.

    Windows reach over the start of a text with start symbols. Also returns
    the bounds of each text in that array (one more entry than texts).
    """
    pad = b"\0" * (order - 1)
    symbols = _SYMBOLS[np.frombuffer(pad + pad.join(run), np.uint8)].astype(np.uint32)
    codes = symbols[order - 1 :].copy()
    for back in range(1, order):
        codes |= symbols[order - 1 - back : len(symbols) - back] << np.uint32(SYMBOL_BITS * back)
    lengths = np.array([len(x) for x in run])
    keep = np.ones(len(codes), bool)
    gaps = np.cumsum(lengths[:-1] + order - 1)
    for i in range(1, order):
        keep[gaps - i] = False
    return codes[keep], np.concatenate(([0], np.cumsum(lengths)))


def add_counts(held: tuple[np.ndarray, np.ndarray] | None, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct codes with their counts, added to those held so far."""
    values, counts = np.unique(codes, return_counts=True)
    if held is None:
        return values, counts
    both, where = np.unique(np.concatenate((held[0], values)), return_inverse=True)
    return both, np.bincount(where, np.concatenate((held[1], counts)), len(both)).astype(np.int64)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` per text; 0 for empty texts."""
    total = np.concatenate((np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)))
    return total[bounds[1:]] - total[bounds[:-1]]
