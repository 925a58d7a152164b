"""Tracked terms in posts, all at once, against one search per term."""

import datetime as dt
import os
from collections import Counter

from builders import posts_frame
from conftest import data_dir
from postlake.operators import sketches
from postlake.operators.selection import keyword_posts
from postlake.operators.terms import term_mentions
from postlake.sources.lake import read_table

# Terms and texts made up for the test.
TERMS = ["acme", "Acme Corp", "#acme", "naïve", "ΟΔΟΣ", "İzmir", "straße", "c++", "\\E.*", "🙂", "a_b", "42", "corp"]
TEXTS = [
    "ACME", "acmes", "my acme corp!", "#Acme", "x#acme", "acme_corp", "NAÏVE idea", "οδος", "οδός", "izmir İZMİR", "STRAßE", "STRAẞE",
    "strasse", "C++", "c++x", "a\\E.*b", "so \\E.* it is", "🙂", "word🙂word", "a_b", "A_B c", "answer:42", "142", "", None, "acme acme", "acme",
    "aKelvin K k", "ıcorp corp",
]


def same_as_single_searches(spark, posts, terms):
    watchlist = spark.createDataFrame([(t,) for t in terms], "query string")
    got = Counter((r.term, r.id, r.text) for r in term_mentions(posts, watchlist).collect())
    want = Counter((t, r.id, r.text) for t in terms for r in keyword_posts(posts, t).collect())
    assert got == want and want


def test_mentions_equal_one_search_per_term(spark):
    same_as_single_searches(spark, posts_frame(spark, [{"id": str(i), "text": t} for i, t in enumerate(TEXTS)]), TERMS)


def test_mentions_in_the_lake(spark):
    root = os.path.join(data_dir(), "odd")
    terms = [r.query for r in read_table(spark, root, "watchlist").collect()]
    same_as_single_searches(spark, read_table(spark, root, "posts"), [*terms, "the", "de la"])


def test_rolling_authors_from_stored_summaries(spark, scratch_dir):
    """Summaries of posts that arrive in two parts, some of them twice, against exact counts."""
    posts = read_table(spark, os.path.join(data_dir(), "sf0.01"), "posts")
    late = posts.where("pmod(hash(id), 3) = 0")
    sketches.add_author_sketches(late, f"{scratch_dir}/store")
    stored = sketches.add_author_sketches(posts, f"{scratch_dir}/store")
    active = {}
    for r in posts.selectExpr("author_id", "try_to_date(substring(created_at, 1, 10), 'yyyy-MM-dd') as d", "created_at").collect():
        if r.author_id is not None and r.d is not None and len(r.created_at) == 24:
            active.setdefault(r.d, set()).add(r.author_id)

    def exact(day, n):
        return len(set().union(*(active.get(day - dt.timedelta(days=i), set()) for i in range(n))))

    def close(estimate, count):
        return abs(estimate - count) <= (1 if count < 20 else 0.05 * count)

    rows = sketches.active_authors_rolling(stored).collect()
    assert {r.created_date for r in rows} == set(active)
    for r in rows:
        assert close(r.authors_1d, exact(r.created_date, 1))
        assert close(r.authors_7d, exact(r.created_date, 7))
        assert close(r.authors_28d, exact(r.created_date, 28))
    last = max(active)
    assert close(sketches.authors_between(stored, last - dt.timedelta(days=9), last), exact(last, 10))
