"""Erased accounts leave every table; everything else stays."""

import datetime as dt
import glob
import json
import os
import re

from pyspark.sql import functions as F

from builders import page_row, pages_frame, posts_frame
from postlake.plans import erasure
from postlake.plans.erasure import erase_accounts

D1, D2 = dt.date(2024, 3, 4), dt.date(2024, 3, 5)
AT = dt.datetime(2024, 3, 6)


def test_tables_are_not_shuffled_to_find_their_partitions(spark, scratch_dir, monkeypatch):
    """Made-up posts, of which account 7 wrote a few."""
    plans = []
    replace = erasure.replace_partitions
    monkeypatch.setattr(erasure, "replace_partitions", lambda df, *rest: plans.append(df._jdf.queryExecution().toString()) or replace(df, *rest))
    rows = [{"id": str(i), "author_id": str(i % 9), "process_date": D1} for i in range(50)]
    posts_frame(spark, rows).write.partitionBy("query", "process_date").parquet(f"{scratch_dir}/posts")
    hit = F.col("author_id") == "7"
    assert erasure._rewrite(spark, f"{scratch_dir}/posts", ("query", "process_date"), hit.cast("int"), lambda r: r.where(~hit), stays=~hit) == 5
    assert len(plans) == 1 and "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]
    assert spark.read.parquet(f"{scratch_dir}/posts").count() == 45


def test_folders_without_the_accounts_are_read_once(spark, scratch_dir, monkeypatch):
    """Made-up posts of two dates and two terms; account 7 wrote under one term on one date, and once without a term."""
    plans = []
    replace = erasure.replace_partitions
    monkeypatch.setattr(erasure, "replace_partitions", lambda df, *rest: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or replace(df, *rest))
    authors = {("acme", D1): "1", ("acme", D2): "7", ("other", D2): "17", (None, D1): "7"}
    rows = [{"id": f"{i}{k}", "author_id": a, "query": q, "process_date": d} for i, ((q, d), who) in enumerate(authors.items()) for k, a in enumerate((who, "2", "2", None))]
    posts_frame(spark, rows).write.partitionBy("query", "process_date").parquet(f"{scratch_dir}/posts")
    hit = F.coalesce(F.col("author_id") == "7", F.lit(False))
    erasure._rewrite(spark, f"{scratch_dir}/posts", ("query", "process_date"), hit.cast("int"), lambda r: r.where(~hit), stays=~hit)
    # Both columns narrow down the folders before any row is read.
    folders = next(line for line in plans[0].splitlines() if "author_id" in line)
    assert re.search(r"query#\d+ (IN|=|INSET) ", folders) and re.search(r"process_date#\d+ (IN|=|INSET) ", folders)
    left = {r.id for r in spark.read.parquet(f"{scratch_dir}/posts").collect()}
    assert "10" not in left and left >= {r["id"] for r in rows if r["author_id"] != "7"}


def test_accounts_leave_all_layers(spark, scratch_dir):
    """Made-up tables in which account 7 wrote something on the second date only."""
    lake = f"{scratch_dir}/lake"
    posts = [("1", "1", D1, "7"), ("2", "7", D2, None), ("3", "17", D2, "7"), ("3", "17", D2, "7"), ("4", None, D2, None)]
    rows = [{"id": i, "author_id": a, "process_date": d, "in_reply_to_user_id": r} for i, a, d, r in posts]
    rows.append({"id": "5", "author_id": "7", "process_date": D2, "query": "it's only 7"})
    posts_frame(spark, rows).write.partitionBy("query", "process_date").parquet(f"{lake}/posts")
    spark.createDataFrame([("7", "acme", D2), ("1", "acme", D1)], "id string, query string, process_date date").write.partitionBy(
        "query", "process_date").parquet(f"{lake}/users")
    pages_frame(spark, [
        page_row(1, "acme", D1, 1, AT, [("1", "1", "1", "7", "t")], ["1"]),
        page_row(2, "acme", D2, 1, AT, [("2", "7", "2", None, "t"), ("3", "17", "2", "7", "t")], ["7", "17"]),
        page_row(3, "acme", D2, 1, AT),
    ]).write.partitionBy("query", "extract_date").parquet(f"{lake}/search_pages")
    good = {"data": [{"id": "3", "author_id": 7, "text": "é"}, {"id": "4", "author_id": "17"}], "includes": {"users": [{"id": "7"}]}}
    answer = '{"data": [{"id":"9", "in_reply_to_user_id":"7","author_id":"1"}]}'
    lines = [json.dumps(good, ensure_ascii=False), answer, '{"data": [{"author_id": "7", "te', '{"data": [{"author_id": "17"', "", None]
    spark.createDataFrame([(i, t, "acme", D2) for i, t in enumerate(lines)], "line_no int, payload string, query string, extract_date date").write.partitionBy(
        "query", "extract_date").parquet(f"{lake}/landed_lines")
    untouched = {f: os.path.getmtime(f) for f in glob.glob(f"{lake}/*/query=acme/*=2024-03-04/*.parquet")}
    assert len(untouched) >= 3

    assert erase_accounts(spark, lake, ["7", "no such"]) == {"posts": 2, "users": 1, "search_pages": 2, "landed_lines": 2}
    assert sorted(r.id for r in spark.read.parquet(f"{lake}/posts").collect()) == ["1", "3", "3", "4"]
    assert [r.id for r in spark.read.parquet(f"{lake}/users").collect()] == ["1"]
    pages = {r.run_id: r for r in spark.read.parquet(f"{lake}/search_pages").collect()}
    assert [p.id for p in pages[2].data] == ["3"] and [u.id for u in pages[2].includes.users] == ["17"]
    assert pages[3].data is None and pages[3].includes is None and [p.id for p in pages[1].data] == ["1"]
    left = {r.line_no: r.payload for r in spark.read.parquet(f"{lake}/landed_lines").collect()}
    assert json.loads(left.pop(0)) == {"data": [{"id": "4", "author_id": "17"}], "includes": {"users": []}}
    assert left == {1: answer, 2: "", 3: lines[3], 4: "", 5: None}
    # No file holds erased rows any more, other partitions keep theirs, and running again changes nothing.
    assert all(os.path.getmtime(f) == t for f, t in untouched.items())
    files = set(glob.glob(f"{lake}/**/*.parquet", recursive=True))
    assert erase_accounts(spark, lake, ["7"]) == {"posts": 0, "users": 0, "search_pages": 0, "landed_lines": 0}
    assert set(glob.glob(f"{lake}/**/*.parquet", recursive=True)) == files
