import datetime as dt
import glob
import os
from collections import Counter

from pyspark.sql import functions as F

from builders import page_row, pages_frame
from postlake.functions.columns import encode_page
from postlake.operators import flatten
from postlake.plans.extract import land_json_lines
from postlake.plans.silver import backfill_silver, bronze_folder_to_silver, bronze_to_silver, read_silver

D1, D2 = dt.date(2024, 3, 4), dt.date(2024, 3, 5)
T = dt.datetime(2024, 3, 6, 9, 30)


def p(i, reply=None):
    return (i, "1", i, reply, "2024-03-04T10:00:00.000Z")


def bronze(spark, extra=()):
    rows = [
        page_row(1, "acme", D1, 1, T, [p("11"), p("12")], ["1"], next_token="t1"),
        page_row(1, "acme", D1, 2, T, [p("13")], ["1"]),
        page_row(2, "acme", D2, 1, T, [p("21")], ["1"]),
        # A retry of D2 landed later replaces run 2 entirely.
        page_row(3, "acme", D2, 1, T + dt.timedelta(hours=2), [p("21"), p("22")], ["1", "2"]),
        *extra,
    ]
    return pages_frame(spark, rows)


def ids(df):
    return Counter((r.id, r.process_date) for r in df.collect())


def test_flatten_counts_every_element(spark):
    b = bronze(spark)
    assert flatten.flatten_posts(b).count() == 6
    assert flatten.flatten_users(b).count() == 5


def test_no_replies_keeps_reply_column(spark):
    flat = flatten.silver_posts(bronze(spark))
    assert "in_reply_to_user_id" in flat.columns
    assert flat.where("in_reply_to_user_id is not null").count() == 0


def test_bronze_to_silver_replaces_only_its_date(spark, scratch_dir):
    lake = f"{scratch_dir}/lake"
    b = bronze(spark)
    bronze_to_silver(b, lake, D1)
    first = sorted(glob.glob(f"{lake}/posts/query=acme/process_date=2024-03-04/*.parquet"))
    stamps = [os.path.getmtime(f) for f in first]
    out = bronze_to_silver(b, lake, D2)
    assert ids(out) == Counter({("21", D2): 1, ("22", D2): 1})
    assert sorted(glob.glob(f"{lake}/posts/query=acme/process_date=2024-03-04/*.parquet")) == first
    assert [os.path.getmtime(f) for f in first] == stamps
    assert ids(read_silver(spark, lake)) == Counter(
        {("11", D1): 1, ("12", D1): 1, ("13", D1): 1, ("21", D2): 1, ("22", D2): 1}
    )
    assert read_silver(spark, lake, "users").where(f"process_date = '{D2}'").count() == 2


def test_empty_current_copy_empties_partitions(spark, scratch_dir):
    lake = f"{scratch_dir}/lake"
    bronze_to_silver(bronze(spark), lake, D2)
    rerun = page_row(4, "acme", D2, 1, T + dt.timedelta(days=1), None, None, result_count=0)
    out = bronze_to_silver(bronze(spark, [rerun]), lake, D2)
    assert out.count() == 0
    assert read_silver(spark, lake, "users").where(f"process_date = '{D2}'").count() == 0


def test_backfill_equals_per_date_runs_and_is_idempotent(spark, scratch_dir):
    b = bronze(spark)
    one = backfill_silver(b, f"{scratch_dir}/a")
    expected = ids(one)
    for day in (D1, D2):
        bronze_to_silver(b, f"{scratch_dir}/b", day)
    assert ids(read_silver(spark, f"{scratch_dir}/b")) == expected
    assert ids(backfill_silver(b, f"{scratch_dir}/a")) == expected


def test_bronze_files_become_silver(spark, scratch_dir):
    """Made-up pages as files: a term that looks like a number, a day without posts, text like a date."""
    day, next_day, at = dt.date(2024, 3, 4), dt.date(2024, 3, 5), dt.datetime(2024, 3, 6)
    pages = pages_frame(spark, [
        page_row(1, "007", day, 1, at, [("0012", "1", "12", None, "2024-03-04")], ["1"], next_token="a"),
        page_row(1, "007", day, 2, at, [("13", "2", "12", "1", "")], ["2"]),
        page_row(2, "1e3", next_day, 1, at),
    ])
    payload = encode_page(F.struct("data", "includes", "meta")).alias("payload")
    lines = pages.select("query", "extract_date", "page_no", payload)
    lake = f"{scratch_dir}/lake"
    # What the folder doesn't cover stays; what it covers is replaced, also by nothing.
    backfill_silver(pages_frame(spark, [
        page_row(1, "1e3", next_day, 1, at, [("1", "1", "1", None, "x")], ["1"]), page_row(1, "other", day, 1, at, [("2", "1", "1", None, "x")], ["1"]),
    ]), lake)
    land_json_lines(lines, f"{scratch_dir}/bronze")
    for _ in range(2):
        posts = bronze_folder_to_silver(spark, f"{scratch_dir}/bronze", lake)
    assert sorted((r.id, r.created_at, r.query, r.process_date) for r in posts.collect()) == [
        ("0012", "2024-03-04", "007", day), ("13", "", "007", day),
    ]
    assert sorted(r.id for r in read_silver(spark, lake).collect()) == ["0012", "13", "2"]
    assert sorted(r.id for r in read_silver(spark, lake, "users").where("query = '007'").collect()) == ["1", "2"]
