"""Lasting changes of the daily number of posts.

A term's days are cut into stretches of even level such that the spread within
them, plus a price for each cut, is as small as it can be. Only daily counts reach
the search, one row per term and day, whatever the number of posts.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.columns import event_date
from postlake.functions.shipping import ship_module

# Days that a level must last.
LEAST_DAYS = 3
SHIFTS_TYPE = "query string, shift_date date, level_before double, level_after double"


def stretches(counts: np.ndarray, least: int = LEAST_DAYS) -> list[int]:
    """Where the stretches of the best partition of daily counts begin, the first one aside.

    Counts are put on a scale where chance spreads all levels alike (about 1), so a
    cut costs three times the logarithm of the number of days.
    """
    n = len(counts)
    if n < 2 * least:
        return []
    values = 2 * np.sqrt(counts + 0.375)
    sums, squares = (np.concatenate(([0.0], np.cumsum(v))) for v in (values, values**2))
    price = 3 * np.log(n)
    best, begins = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = -price
    for end in range(least, n + 1):
        start = np.arange(end - least + 1)
        spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        total = best[start] + spread + price
        begins[end] = int(total.argmin())
        best[end] = total[begins[end]]
    cuts, at = [], n
    while begins[at]:
        at = int(begins[at])
        cuts.append(at)
    return cuts[::-1]


def _shifts(days: pd.DataFrame) -> pd.DataFrame:
    """Shifts of one term: days without posts count as zero."""
    days = days.sort_values("created_date")
    first = days["created_date"].iloc[0]
    at = np.array([(d - first).days for d in days["created_date"]])
    counts = np.zeros(at[-1] + 1)
    counts[at] = days["n_posts"]
    cuts = stretches(counts)
    levels = [part.mean() for part in np.split(counts, cuts)]
    rows = [(days["query"].iloc[0], first + dt.timedelta(days=c), *pair) for c, pair in zip(cuts, zip(levels, levels[1:]))]
    return pd.DataFrame(rows, columns=["query", "shift_date", "level_before", "level_after"])


def volume_shifts(posts: DataFrame) -> DataFrame:
    """Per term, the dates from which its posts per day kept to another level, with both levels.

    Posts count once per term, on their creation date; posts without a valid time don't count.
    """
    daily = posts.groupBy("query", event_date("created_at").alias("created_date")).agg(F.count_distinct("id").alias("n_posts"))
    return daily.where("created_date is not null").groupBy("query").applyInPandas(_shifts, SHIFTS_TYPE)


ship_module(__name__)
