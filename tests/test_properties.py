"""Property tests over generated small inputs (all values made up)."""

import datetime as dt
import tempfile
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import posts_frame
from postlake.operators.engagement import daily_engagement
from postlake.sources.sinks import export_csv

IDS = st.sampled_from(["1", "2", "3", "7", None])
CONVS = st.sampled_from(["10", "11", "12", None])
TIMES = st.sampled_from([
    "2024-03-04T08:59:59.000Z", "2024-03-04T09:00:00.000Z", "2024-03-05T00:00:00.000Z", "junk", "", None,
])
POST = st.fixed_dictionaries({
    "id": st.sampled_from(["100", "101", "102", "103", "104"]),
    "author_id": IDS,
    "conversation_id": CONVS,
    "in_reply_to_user_id": IDS,
    "created_at": TIMES,
    "process_date": st.sampled_from([dt.date(2024, 3, 5), dt.date(2024, 3, 6)]),
})
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def brute_pairs(rows, focal):
    """Literal left join with every focal row of the conversation, then per-day sums."""
    out = defaultdict(lambda: [set(), set(), 0, 0])
    for p in rows:
        t = p["created_at"]
        day = dt.date.fromisoformat(t[:10]) if t and t[0].isdigit() else None
        matches = [
            f for f in rows
            if f["author_id"] == focal and p["conversation_id"] is not None
            and f["conversation_id"] == p["conversation_id"]
            and p["author_id"] is not None and p["author_id"] != focal
        ]
        acc = out[day]
        acc[0].add(p["id"])
        if p["conversation_id"] is not None:
            acc[1].add(p["conversation_id"])
        acc[2] += len(matches)
        if p["in_reply_to_user_id"] == focal:
            acc[3] += max(1, len(matches))
    return {d: (len(a[0]), len(a[1]), a[2], a[3]) for d, a in out.items()}


@SETTINGS
@given(st.lists(POST, min_size=1, max_size=12))
def test_pairs_mode_equals_literal_join(spark, rows):
    got = {r.created_date: (r.n_posts, r.n_conversation, r.focal_conversation, r.reply_focal)
           for r in daily_engagement(posts_frame(spark, rows), "7", "pairs").collect()}
    assert got == brute_pairs(rows, "7")


@SETTINGS
@given(st.lists(POST, min_size=1, max_size=10), st.integers(min_value=0, max_value=9))
def test_posts_mode_ignores_duplicate_rows(spark, rows, k):
    once = posts_frame(spark, rows)
    more = posts_frame(spark, rows + rows[: k % len(rows) + 1])
    a = Counter(tuple(r) for r in daily_engagement(once, "7", "posts").collect())
    b = Counter(tuple(r) for r in daily_engagement(more, "7", "posts").collect())
    assert a == b


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(max_size=12)), min_size=1, max_size=8))
def test_csv_round_trip_for_any_text(spark, texts):
    # Generated texts; the NUL character is the reader's null marker and is left out.
    texts = [t.replace("\x00", "") if t is not None else None for t in texts]
    df = posts_frame(spark, [{"id": str(i), "text": t} for i, t in enumerate(texts)])
    with tempfile.TemporaryDirectory() as d:
        back = export_csv(df, f"{d}/csv")
        assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in df.collect())
