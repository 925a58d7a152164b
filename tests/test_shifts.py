"""Levels of daily counts against all ways to cut a short series."""

import datetime as dt
from itertools import combinations

import numpy as np

from builders import posts_frame
from postlake.operators.shifts import stretches, volume_shifts


def exhaustive(counts, least):
    values, n = 2 * np.sqrt(counts + 0.375), len(counts)
    ways = []
    for k in range(n // least):
        for cuts in combinations(range(1, n), k):
            parts = np.split(values, cuts)
            if min(map(len, parts)) >= least:
                ways.append((sum(((p - p.mean()) ** 2).sum() for p in parts) + 3 * np.log(n) * k, list(cuts)))
    return min(ways)[1]


def test_stretches_equal_exhaustive_search():
    draw, found = np.random.default_rng(4), 0
    for _ in range(60):
        levels = np.repeat(draw.integers(0, 60, 3), draw.integers(2, 6, 3))
        counts = draw.poisson(levels).astype(float)
        if len(counts) >= 4:
            cuts = stretches(counts, 2)
            assert cuts == exhaustive(counts, 2)
            found += len(cuts)
    assert found


def test_shift_of_a_term(spark):
    # Made-up posts: two a day, then none for a day, then forty a day; a quiet term beside it.
    start, rows = dt.date(2024, 3, 1), []
    for day, n in enumerate([2, 2, 0, 2, 2, 40, 40, 40, 40]):
        for i in range(n):
            rows.append({"id": f"{day}-{i}", "created_at": f"{start + dt.timedelta(days=day)}T10:00:00.000Z"})
        rows.append({"id": f"q{day}", "created_at": f"{start + dt.timedelta(days=day)}T10:00:00.000Z", "query": "quiet"})
    posts = posts_frame(spark, [*rows, *rows[:9], {"id": "x", "created_at": "junk"}])
    assert [tuple(r) for r in volume_shifts(posts).collect()] == [("acme", dt.date(2024, 3, 6), 1.6, 40.0)]
    assert volume_shifts(posts.limit(0)).collect() == []
