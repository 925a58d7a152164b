"""Rising words: each post counts once for a word, and posts are not taken apart before they are grouped."""

import datetime as dt
import re

from builders import posts_frame
from postlake.operators.trends import rising_words_daily

MONDAY, TUESDAY = "2024-03-04T10:00:00.000Z", "2024-03-05T10:00:00.000Z"


def test_posts_loaded_again_count_once_per_word(spark):
    """Made-up posts: post 1 was loaded three times, with two texts; some rows lack an id, a text or a valid time."""
    rows = [
        ("1", "Rain, rain", MONDAY), ("1", "Rain, rain", MONDAY), ("1", "RAIN again", MONDAY), ("1", "rain", TUESDAY),
        ("2", "no rain", MONDAY), ("3", None, MONDAY), ("4", "", MONDAY), ("5", "12 + 7", MONDAY), (None, "rain", MONDAY), ("6", "rain", "2024-02-30T10:00:00.000Z"),
    ]
    found = rising_words_daily(posts_frame(spark, [{"id": i, "text": t, "created_at": at} for i, t, at in rows]))
    monday, tuesday = dt.date(2024, 3, 4), dt.date(2024, 3, 5)
    assert sorted(tuple(r) for r in found.collect()) == [
        (monday, 1, "rain", 2, 14), (monday, 2, "again", 1, 7), (monday, 3, "no", 1, 7), (tuesday, 1, "rain", 1, 5),
    ]


def test_words_are_not_shuffled_with_their_posts(spark):
    plan = rising_words_daily(posts_frame(spark, [{"id": "1", "created_at": MONDAY}]))._jdf.queryExecution().executedPlan().toString()
    shuffled_by = re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    assert any("word#" in keys for keys in shuffled_by)
    assert not any("word#" in keys and re.search(r"\bid#", keys) for keys in shuffled_by)
