"""Streams fed in several micro-batches, stopped and restarted, end where batch jobs end."""

import os
import time

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from postlake.plans import gold, silver
from postlake.plans.params import focal_account
from postlake.streaming import jobs
from reference import assert_same, rows_of_spark

SOURCE = "odd"


def stage(spark, table, order_col, folder, groups=4):
    """Split a table into ``groups`` files in ``order_col`` order, oldest file first."""
    df = spark.read.parquet(os.path.join(data_dir(), SOURCE, f"{table}.parquet"))
    values = sorted(r[0] for r in df.select(order_col).distinct().collect())
    chunks = [sorted(values)[i * len(values) // groups:(i + 1) * len(values) // groups] for i in range(groups)]
    os.makedirs(folder, exist_ok=True)
    files = []
    for i, chunk in enumerate(chunks):
        part = df.where(F.col(order_col).isin(chunk)).toArrow()
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(part, path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))
        files.append(path)
    return files


def _aside(f):
    table = os.path.basename(os.path.dirname(f))
    return os.path.join(os.path.dirname(os.path.dirname(f)), f"later-{table}-{os.path.basename(f)}")


def hide(files):
    """Move staged files out of the table so a first run sees only the earlier ones."""
    for f in files:
        os.rename(f, _aside(f))


def reveal(files):
    for f in files:
        os.rename(_aside(f), f)


def connection(root):
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for name in ("posts", "search_pages", "watchlist"):
        con.execute(f"create view {name} as select * from read_parquet('{root}/{name}/*.parquet')")
    return con


@pytest.fixture
def lake(spark, scratch_dir):
    root = f"{scratch_dir}/lake"
    posts = stage(spark, "posts", "process_date", f"{root}/posts")
    pages = stage(spark, "search_pages", "landed_at", f"{root}/search_pages")
    os.makedirs(f"{root}/watchlist")
    pq.write_table(pq.read_table(os.path.join(data_dir(), SOURCE, "watchlist.parquet")),
                   f"{root}/watchlist/part-000.parquet")
    return root, posts, pages


def run_twice(run, files):
    hide(files[2:])
    run()
    reveal(files[2:])
    return run()


def test_interval_counts_survive_restart(spark, lake, scratch_dir):
    root, posts, _ = lake
    state = f"{scratch_dir}/state"
    out = run_twice(lambda: jobs.stream_interval_counts(spark, root, state, maxFilesPerTrigger=1), posts)
    assert_same(out, connection(root), jobs.STREAM_INTERVAL_COUNTS_SQL)


def test_small_batch_replaces_only_its_days(spark, scratch_dir):
    import datetime as dt
    import glob

    from builders import posts_frame

    def run(post_id, day):
        # A made-up post of that day.
        posts_frame(spark, [{"id": post_id, "created_at": f"{day}T10:00:00.000Z", "process_date": dt.date(2024, 3, 9)}]
                    ).write.mode("append").parquet(f"{scratch_dir}/lake/posts")
        out = jobs.stream_interval_counts(spark, f"{scratch_dir}/lake", f"{scratch_dir}/state")
        counts = {str(r.interval_date): r.n_posts for r in out.collect()}
        return counts, set(glob.glob(f"{scratch_dir}/state/parts/part=*/*.parquet"))

    run("1", "2024-03-04")
    _, before = run("2", "2024-03-05")
    counts, after = run("3", "2024-03-05")
    assert counts == {"2024-03-04": 1, "2024-03-05": 2}
    assert {f for f in before if "part=2024-03-04" in f} == {f for f in after if "part=2024-03-04" in f}
    assert not {f for f in before & after if "part=2024-03-05" in f}


def test_seen_posts_stay_seen_without_the_output(spark, scratch_dir):
    import datetime as dt

    from builders import page_row, pages_frame

    def run(run_id, *ids):
        # Made-up pages; the second run brings a known post again.
        t = dt.datetime(2024, 3, 5, 9, run_id)
        posts = [(i, "1", i, None, "2024-03-04T10:00:00.000Z") for i in ids]
        pages_frame(spark, [page_row(run_id, "acme", dt.date(2024, 3, 4), 1, t, posts, ["1"])]).write.mode(
            "append").parquet(f"{scratch_dir}/lake/search_pages")
        return jobs.stream_dedup_posts(spark, f"{scratch_dir}/lake", f"{scratch_dir}/state")

    assert sorted(r.id for r in run(1, "11", "12").collect()) == ["11", "12"]
    os.rename(f"{scratch_dir}/state/emitted", f"{scratch_dir}/archived")
    assert [r.id for r in run(2, "12", "13").collect()] == ["13"]


def test_continuous_engagement_restates_and_replaces(spark, lake, scratch_dir):
    root, posts, _ = lake
    state = f"{scratch_dir}/state"
    focal = focal_account(spark, root)
    out = run_twice(lambda: jobs.continuous_engagement(spark, root, state, focal, maxFilesPerTrigger=1), posts)
    assert_same(out, connection(root), gold.DAILY_ENGAGEMENT_POSTS_SQL)


def test_engagement_reads_only_what_a_batch_touches(spark, scratch_dir):
    import datetime as dt
    import glob

    from builders import posts_frame

    def run(rows, day):
        # Made-up posts around focal account 7: (id, author, conversation, date).
        posts_frame(spark, [
            {"id": i, "author_id": a, "conversation_id": c, "created_at": f"{d}T10:00:00.000Z", "process_date": dt.date(2024, 3, day)}
            for i, a, c, d in rows
        ]).write.mode("append").parquet(f"{scratch_dir}/lake/posts")
        out = jobs.continuous_engagement(spark, f"{scratch_dir}/lake", f"{scratch_dir}/state", "7")
        return {str(r.created_date): (r.n_posts, r.n_conversation, r.focal_conversation) for r in out.collect()}

    assert run([("100011", "1", "100011", "2024-03-01"), ("200011", "1", "200011", "2024-03-04")], 4) == {
        "2024-03-01": (1, 1, 0), "2024-03-04": (1, 1, 0)
    }
    # Stored posts and conversations of other days are broken on purpose: reading one would fail.
    other = glob.glob(f"{scratch_dir}/state/*/batch_id=0/bucket=6-1000/*.parquet")
    assert len(other) == 2
    for path in other:
        with open(path, "w") as file:
            file.write("not a table")
    # A late focal post restates its conversation's first day; a post moves to another day.
    assert run([("200021", "7", "200011", "2024-03-06")], 6) == {
        "2024-03-01": (1, 1, 0), "2024-03-04": (1, 1, 1), "2024-03-06": (1, 1, 0)
    }
    assert run([("200011", "1", "200011", "2024-03-05")], 7) == {
        "2024-03-01": (1, 1, 0), "2024-03-05": (1, 1, 1), "2024-03-06": (1, 1, 0)
    }


def test_author_sessions_merge_late_rows(spark, lake, scratch_dir):
    root, posts, _ = lake
    state = f"{scratch_dir}/state"
    out = run_twice(lambda: jobs.author_sessions(spark, root, state, maxFilesPerTrigger=1), posts)
    assert_same(out, connection(root), jobs.AUTHOR_SESSIONS_SQL)


def test_incremental_silver_follows_relanded_intervals(spark, lake, scratch_dir):
    root, _, pages = lake
    base = f"{scratch_dir}/silver"
    out = run_twice(
        lambda: jobs.incremental_silver(spark, root, f"{base}/lake", f"{base}/ckpt", maxFilesPerTrigger=1), pages
    )
    assert_same(out, connection(root), silver.BACKFILL_SILVER_SQL)
    silver.backfill_silver(spark.read.parquet(f"{root}/search_pages"), f"{base}/whole")
    streamed, whole = (
        rows_of_spark(silver.read_silver(spark, f"{base}/{lake_}", "users")) for lake_ in ("lake", "whole")
    )
    assert streamed and streamed == whole


def test_dedup_emits_each_post_once(spark, lake, scratch_dir):
    root, _, pages = lake
    state = f"{scratch_dir}/state"
    out = run_twice(lambda: jobs.stream_dedup_posts(spark, root, state, maxFilesPerTrigger=1), pages)
    assert out.count() == out.select("id").distinct().count()
    assert_same(out, connection(root), jobs.STREAM_DEDUP_POSTS_SQL)


def test_focal_replies_with_static_watchlist(spark, lake, scratch_dir):
    root, _, pages = lake
    state = f"{scratch_dir}/state"
    out = run_twice(lambda: jobs.stream_focal_replies(spark, root, state, maxFilesPerTrigger=1), pages)
    assert_same(out, connection(root), jobs.STREAM_FOCAL_REPLIES_SQL)


def test_late_focal_post_restates_earlier_days(spark, scratch_dir):
    import datetime as dt

    from builders import posts_frame
    from postlake.operators.engagement import daily_engagement_posts

    root = f"{scratch_dir}/lake"
    d1, d2 = dt.date(2024, 3, 4), dt.date(2024, 3, 6)
    first = [
        {"id": "1", "author_id": "2", "conversation_id": "c", "created_at": "2024-03-04T10:00:00.000Z",
         "process_date": d1},
        {"id": "2", "author_id": "3", "conversation_id": "d", "created_at": "2024-03-05T10:00:00.000Z",
         "process_date": d1},
    ]
    # Later load: a focal post in conversation c and post 2 re-delivered with another time.
    second = [
        {"id": "9", "author_id": "7", "conversation_id": "c", "created_at": "2024-03-06T10:00:00.000Z",
         "process_date": d2},
        {"id": "2", "author_id": "3", "conversation_id": "d", "created_at": "2024-03-06T11:00:00.000Z",
         "process_date": d2},
    ]
    for rows in (first, second):
        posts_frame(spark, rows).write.mode("append").parquet(f"{root}/posts")
        gold2 = jobs.continuous_engagement(spark, root, f"{scratch_dir}/state", "7").collect()
    expected = sorted(tuple(r) for r in daily_engagement_posts(posts_frame(spark, first + second), "7").collect())
    assert sorted(tuple(r) for r in gold2) == expected
    day1 = [r for r in gold2 if r.created_date == d1][0]
    assert day1.focal_conversation == 1
    assert not [r for r in gold2 if r.created_date == dt.date(2024, 3, 5)]


def test_continuous_silver_matches_scheduled_run(spark, lake, scratch_dir):
    root, _, _ = lake
    query = jobs.start_incremental_silver(spark, root, f"{scratch_dir}/lake-c", f"{scratch_dir}/ckpt-c",
                                          every="1 second", maxFilesPerTrigger=1)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    out = silver.read_silver(spark, f"{scratch_dir}/lake-c")
    assert_same(out, connection(root), silver.BACKFILL_SILVER_SQL)


def test_overdue_intervals_are_reported_once(spark, scratch_dir):
    import datetime as dt

    from builders import page_row, pages_frame
    from postlake.streaming import deadlines

    root, day = f"{scratch_dir}/lake", dt.date(2024, 3, 4)
    spark.createDataFrame([("acme",), ("quiet",)], "query string").write.parquet(f"{root}/watchlist")

    def run(*pages):
        # Made-up pages: (run, days after the first interval, page, hours after the interval's end, next cursor).
        rows = [
            page_row(run_id, "acme", day + dt.timedelta(days=d), no, dt.datetime(2024, 3, 5 + d, 9) + dt.timedelta(hours=h), next_token=token)
            for run_id, d, no, h, token in pages
        ]
        pages_frame(spark, rows).write.mode("append").parquet(f"{root}/search_pages")
        alarms = deadlines.overdue_intervals(spark, root, f"{scratch_dir}/state")
        return sorted((r.query, (r.extract_date - day).days, r.n_pages) for r in alarms.collect())

    # A whole copy, and one that lacks its last page when the next day's pages land.
    assert run((1, 0, 1, 1, "a"), (1, 0, 2, 1, None), (2, 1, 1, 1, "a")) == [("quiet", 0, 0)]
    # The rest lands an hour late: the alarm stays, and comes once.
    assert run((2, 1, 2, 25, None), (3, 2, 1, 2, None)) == [("acme", 1, 1), ("quiet", 0, 0), ("quiet", 1, 0)]
    assert run((4, 2, 1, 3, None)) == [("acme", 1, 1), ("quiet", 0, 0), ("quiet", 1, 0)]
    # An older interval lands long after its deadline.
    assert run((5, -1, 1, 90, None))[:2] == [("acme", -1, 0), ("acme", 1, 1)]
