"""Suffix arrays by two-stage sorting, in numpy.

Only the suffixes that are smaller than their successor are sorted directly.
The text between two of them is their name; names are ranked, and ranks of
ever longer runs of names are combined until all differ. The other suffixes
follow by one scan over the buckets of first bytes: a suffix that is larger than
its successor gets its place when the scan reaches that successor.

The common prefixes of neighbours come from the rule that the prefix of a
suffix is at most one shorter than that of the suffix before it in the text.
Only where two neighbours have different bytes before them is it measured.
"""

from __future__ import annotations

import numpy as np

# Longest text: the ranks of two directly sorted suffixes and an index share one 64-bit word.
MAX_BYTES = (1 << 20) - 1
_INDEX_BITS = 21


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number, in the order of texts; zeros beyond the end."""
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    words = np.zeros(len(text) + 1, np.uint64)
    for i in range(8):
        words = (words << np.uint64(8)) | padded[i : i + len(words)]
    return words


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Ranks of keys of up to 42 bits; equal keys share one, and ranks have no gaps."""
    n = len(keys)
    packed = (keys << _INDEX_BITS) | np.arange(n)
    packed.sort()
    ordered = packed >> _INDEX_BITS
    ranks = np.empty(n, np.int64)
    ranks[packed & ((1 << _INDEX_BITS) - 1)] = np.cumsum(np.concatenate(([False], ordered[1:] != ordered[:-1])))
    return ranks


def _rises(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each suffix is smaller than its successor, and how many times its first byte follows it at once."""
    n = len(text)
    ends = np.flatnonzero(np.concatenate((text[1:] != text[:-1], [True])))
    lengths = np.diff(np.concatenate(([-1], ends)))
    # The empty suffix after the text is the smallest.
    up = np.concatenate((text[ends[:-1] + 1] > text[ends[:-1]], [False]))
    return np.repeat(up, lengths), np.repeat(ends, lengths) - np.arange(n)


def _sorted_rises(text: np.ndarray, rises: np.ndarray, run: np.ndarray) -> np.ndarray:
    """The suffixes that are smaller than their successor, in order."""
    at = np.flatnonzero(rises & (run == 0))
    if not len(at):
        return at
    words = _words(text)
    ranks = _dense_ranks((words[at] >> np.uint64(24)).astype(np.int64))
    # A name reaches to the byte after the next such suffix.
    reach = np.diff(np.concatenate((at, [len(text)]))) + 2
    for depth in range(5, int(reach.max()), 5):
        long = np.flatnonzero(reach > depth)
        following = words[np.minimum(at[long] + depth, len(text))]
        more = np.zeros(len(at), np.int64)
        more[long] = _dense_ranks((following >> np.uint64(24)).astype(np.int64)) + 1
        ranks = _dense_ranks((ranks << _INDEX_BITS) | more)
    step = 1
    while ranks.max() + 1 < len(ranks):
        ahead = np.zeros(len(ranks), np.int64)
        ahead[:-step] = ranks[step:] + 1
        ranks = _dense_ranks((ranks << _INDEX_BITS) | ahead)
        step *= 2
    # Runs of one byte end in such a suffix; a longer run comes first, as a larger byte follows it.
    every = np.flatnonzero(rises)
    rank_at = np.empty(len(text), np.int64)
    rank_at[at] = ranks
    key = (text[every].astype(np.int64) << 42) | ((MAX_BYTES - run[every]) << _INDEX_BITS) | rank_at[every + run[every]]
    key.sort()
    by_rank = np.empty(len(at), np.int64)
    by_rank[ranks] = at
    low = (1 << _INDEX_BITS) - 1
    return by_rank[key & low] - (MAX_BYTES - ((key >> _INDEX_BITS) & low))


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start of each suffix of ``text`` (bytes), in order. A suffix comes before those it begins."""
    n = len(text)
    if n > MAX_BYTES:
        raise ValueError(f"text of {n} bytes; at most {MAX_BYTES} can be sorted at once")
    if not n:
        return np.empty(0, np.int64)
    rises, run = _rises(text)
    direct = _sorted_rises(text, rises, run)
    bounds = np.searchsorted(text[direct], np.arange(257))
    # Suffixes larger than their successor, by first byte, in the order in which the scan finds them.
    found: list[list[np.ndarray]] = [[] for _ in range(256)]
    found[text[-1]].append(np.array([n - 1]))
    buckets = []
    for byte in np.flatnonzero(np.bincount(text, minlength=256)):
        parts = found[byte]
        fresh = np.concatenate(parts) if parts else np.empty(0, np.int64)
        parts = [fresh]
        while len(fresh):
            # The same byte before a suffix of this bucket: the next place in the bucket.
            fresh = fresh[fresh > 0] - 1
            fresh = fresh[text[fresh] == byte]
            parts.append(fresh)
        bucket = np.concatenate((*parts, direct[bounds[byte] : bounds[byte + 1]]))
        buckets.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[text[before] > byte]
        first = text[before]
        order = np.argsort(first, kind="stable")
        cuts = np.searchsorted(first[order], np.arange(byte + 1, 257))
        for larger in np.flatnonzero(np.diff(cuts)):
            found[byte + 1 + larger].append(before[order[cuts[larger] : cuts[larger + 1]]])
    return np.concatenate(buckets)


def common_prefixes(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Bytes that each suffix shares with the one before it in order; 0 for the first."""
    n = len(text)
    if not n:
        return np.empty(0, np.int64)
    before = np.full(n, -1)
    before[suffixes[1:]] = suffixes[:-1]
    previous = np.concatenate(([0], text[:-1]))
    measured = (before <= 0) | (np.arange(n) == 0) | (previous != previous[before])
    at = np.flatnonzero(measured)
    other = before[at]
    words = _words(text)
    length = np.zeros(len(at), np.int64)
    active = np.flatnonzero(other >= 0)
    while len(active):
        a, b = at[active] + length[active], other[active] + length[active]
        inside = np.maximum(a, b) + 8 <= n
        same = inside & (words[np.minimum(a, n)] == words[np.minimum(b, n)])
        # The last bytes one at a time, as numbers: count equal leading bytes.
        rest = active[~same]
        if len(rest):
            a, b = a[~same], b[~same]
            differ = words[np.minimum(a, n)] ^ words[np.minimum(b, n)]
            shared = np.zeros(len(rest), np.int64)
            for k in range(1, 9):
                shared += (differ >> np.uint64(64 - 8 * k)) == 0
            length[rest] += np.minimum(shared, n - np.maximum(a, b))
        active = active[same]
        length[active] += 8
    # Elsewhere it is one less than that of the suffix before it in the text.
    last = np.maximum.accumulate(np.where(measured, np.arange(n), 0))
    whole = np.zeros(n, np.int64)
    whole[at] = length
    in_text = whole[last] - (np.arange(n) - last)
    return in_text[suffixes]
