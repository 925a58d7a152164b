import datetime as dt
import glob
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from pyspark.sql import functions as F

from builders import posts_frame
from conftest import data_dir
from postlake.functions.packing import pack_rows, unpack_rows
from postlake.operators.engagement import daily_engagement
from postlake.plans import exports
from postlake.sources.lake import read_table
from postlake.sources.sinks import export_csv, publish_json

# Text values made up for the test: every awkward case a CSV round trip can break.
AWKWARD = ["a\nb", "", None, "  pad  ", 'say "hi", ok', "back\\slash \\\"q", "emoji 🙂", "cr\r\nlf", "\\N",
           "null", ",", '"', "tab\there"]


def awkward_posts(spark):
    return posts_frame(spark, [
        {"id": str(i), "author_id": None if i % 3 == 0 else "1", "conversation_id": "1", "text": t,
         "created_at": "2024-03-04T10:00:00.000Z" if i % 2 else "junk", "like_count": None if i == 4 else i}
        for i, t in enumerate(AWKWARD)
    ])


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def data_files(path, pattern="*.json"):
    return [f for f in glob.glob(os.path.join(path, "**", pattern), recursive=True)]


def test_csv_round_trip_is_lossless(spark, scratch_dir):
    df = awkward_posts(spark)
    back = export_csv(df, f"{scratch_dir}/csv")
    assert multiset(back) == multiset(df)
    for f in data_files(f"{scratch_dir}/csv", "*.csv"):
        with open(f, encoding="utf-8") as fh:
            assert fh.readline().startswith("author_id,")


def test_gold_overwrite_and_write_once(spark, scratch_dir):
    gold = daily_engagement(read_table(spark, os.path.join(data_dir(), "sf0.001"), "posts"), "x")
    dest = f"{scratch_dir}/gold"
    first = publish_json(gold, dest, files=1)
    assert multiset(first) == multiset(gold)
    assert len(data_files(dest)) == 1
    publish_json(gold, dest, files=1)
    assert multiset(spark.read.schema(gold.schema).json(dest)) == multiset(gold)
    before = sorted(os.listdir(dest))
    with pytest.raises(AnalysisException):
        publish_json(gold, dest, mode="errorifexists")
    assert sorted(os.listdir(dest)) == before


def test_spread_writes_exactly_n_similar_files(spark, scratch_dir):
    posts = read_table(spark, os.path.join(data_dir(), "sf0.001"), "posts")
    back = exports.export_spread(posts, f"{scratch_dir}/spread", 4)
    files = data_files(f"{scratch_dir}/spread")
    assert len(files) == 4
    sizes = [sum(1 for _ in open(f, encoding="utf-8")) for f in files]
    assert max(sizes) - min(sizes) <= 1
    assert multiset(back) == multiset(posts)


@pytest.mark.parametrize(("rows", "n"), [(8, 8), (16, 12), (3, 5)])
def test_spread_fills_every_file_from_small_partitions(spark, scratch_dir, rows, n):
    posts = posts_frame(spark, [{"id": str(i)} for i in range(rows)]).repartition(7)
    back = exports.export_spread(posts, f"{scratch_dir}/spread", n)
    filled = [f for f in data_files(f"{scratch_dir}/spread") if os.path.getsize(f)]
    assert len(filled) == min(rows, n)
    assert multiset(back) == multiset(posts)


def test_spread_keeps_every_row_of_a_shuffled_input(spark, scratch_dir):
    posts = read_table(spark, os.path.join(data_dir(), "sf0.01"), "posts").dropDuplicates(["id"])
    back = exports.export_spread(posts, f"{scratch_dir}/spread", 4)
    sizes = [sum(1 for _ in open(f, encoding="utf-8")) for f in data_files(f"{scratch_dir}/spread")]
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= 1
    assert {r.id for r in back.select("id").collect()} == {r.id for r in posts.select("id").collect()}


def test_packed_rows_take_less_room_on_their_way(spark):
    posts = read_table(spark, os.path.join(data_dir(), "sf0.01"), "posts")
    rows = posts.select(F.lit(0).alias("file"), F.struct("*").alias("row"))
    packs = pack_rows(rows)
    assert multiset(unpack_rows(packs, posts.schema)) == multiset(posts)
    texts = sum(len(v.encode()) for r in posts.collect() for v in r if isinstance(v, str))
    assert packs.agg(F.sum(F.octet_length("pack"))).first()[0] < texts / 2


def test_compact_writes_at_most_n_files(spark, scratch_dir):
    posts = read_table(spark, os.path.join(data_dir(), "sf0.001"), "posts")
    exports.export_compact(posts, f"{scratch_dir}/one")
    assert len(data_files(f"{scratch_dir}/one")) == 1
    exports.export_compact(posts.repartition(7), f"{scratch_dir}/three", 3)
    assert 1 <= len(data_files(f"{scratch_dir}/three")) <= 3


def test_clustered_puts_each_date_in_one_file(spark, scratch_dir):
    df = awkward_posts(spark).repartition(5)
    back = exports.export_clustered(df, f"{scratch_dir}/clustered")
    assert multiset(back) == multiset(df)
    by_dir = {}
    for f in data_files(f"{scratch_dir}/clustered"):
        by_dir.setdefault(os.path.basename(os.path.dirname(f)), []).append(f)
    assert all(len(v) == 1 for v in by_dir.values())
    assert len(by_dir) == 2


def test_event_date_export_keeps_null_dates(spark, scratch_dir):
    df = awkward_posts(spark)
    back = exports.export_by_event_date(df, f"{scratch_dir}/by-date")
    assert back.count() == df.count()
    assert back.where("created_date is null").count() == df.where("created_at = 'junk'").count()
    dirs = {os.path.basename(p) for p in glob.glob(f"{scratch_dir}/by-date/created_date=*")}
    assert dirs == {"created_date=2024-03-04", "created_date=__HIVE_DEFAULT_PARTITION__"}


def test_rewrite_partition_touches_only_its_date(spark, scratch_dir):
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    rows = [{"id": "1", "process_date": d1}, {"id": "1", "process_date": d1}, {"id": "2", "process_date": d2},
            {"id": "2", "process_date": d2}, {"id": "3", "process_date": d2, "text": " hello"}]
    lake = f"{scratch_dir}/posts"
    posts_frame(spark, rows).write.partitionBy("query", "process_date").parquet(lake)
    other = sorted(glob.glob(f"{lake}/query=acme/process_date=2024-03-01/*.parquet"))
    stamps = [os.path.getmtime(f) for f in other]
    after = exports.rewrite_partition(spark, lake, d2)
    after_rows = multiset(after)
    ids = sorted((r.id, r.process_date) for r in after.collect())
    assert ids == [("1", d1), ("1", d1), ("2", d2), ("3", d2)]
    assert sorted(glob.glob(f"{lake}/query=acme/process_date=2024-03-01/*.parquet")) == other
    assert [os.path.getmtime(f) for f in other] == stamps
    again = exports.rewrite_partition(spark, lake, d2)
    assert multiset(again) == after_rows


def test_like_total_through_named_view(spark):
    df = awkward_posts(spark)
    out = exports.like_total_sql(df, "test_posts_view").collect()[0]
    assert [t.name for t in spark.catalog.listTables() if t.name == "test_posts_view"]
    assert out.n_rows == len(AWKWARD) and out.n_null == 1
    assert out.total_likes == sum(i for i in range(len(AWKWARD)) if i != 4)
    empty = exports.like_total_sql(df.limit(0), "test_empty_view").collect()[0]
    assert empty.total_likes is None and empty.n_rows == 0 and empty.n_null == 0


def test_merge_partitions_one_by_one_equals_all_at_once(spark, scratch_dir):
    posts = read_table(spark, os.path.join(data_dir(), "odd"), "posts")
    days = sorted(r[0] for r in posts.select("process_date").distinct().collect())[:6]
    some = posts.where(posts.process_date.isin(days))
    stepwise = exports.merge_partitions(some, f"{scratch_dir}/current", days)
    at_once = exports.merge_posts(None, some)
    assert multiset(stepwise) == multiset(at_once)
    again = exports.merge_posts(stepwise, some.where(some.process_date == days[-1]))
    assert multiset(again) == multiset(at_once)


def test_event_date_export_replaces_whole_target(spark, scratch_dir):
    df = awkward_posts(spark)
    dest = f"{scratch_dir}/by-date"
    exports.export_by_event_date(df, dest)
    moved = df.withColumn("created_at", F.lit("2024-03-09T10:00:00.000Z"))
    back = exports.export_by_event_date(moved, dest)
    dirs = {os.path.basename(p) for p in glob.glob(f"{dest}/created_date=*")}
    assert dirs == {"created_date=2024-03-09"}
    assert back.count() == df.count()


def test_merge_rewrites_only_touched_buckets(spark, scratch_dir):
    table = f"{scratch_dir}/current"
    old = posts_frame(spark, [{"id": "1111000000000000001", "process_date": dt.date(2024, 3, 1)},
                              {"id": "2222000000000000001", "process_date": dt.date(2024, 3, 1)}])
    exports.merge_into(table, old)
    untouched = sorted(glob.glob(f"{table}/bucket=19-1111/*.parquet"))
    stamps = [os.path.getmtime(f) for f in untouched]
    newer = posts_frame(spark, [{"id": "2222000000000000001", "process_date": dt.date(2024, 3, 2), "like_count": 9}])
    exports.merge_into(table, newer)
    assert sorted(glob.glob(f"{table}/bucket=19-1111/*.parquet")) == untouched
    assert [os.path.getmtime(f) for f in untouched] == stamps
    got = {r.id: (r.like_count, r.first_seen, r.last_seen) for r in exports.read_current(spark, table).collect()}
    assert got["2222000000000000001"] == (9, dt.date(2024, 3, 1), dt.date(2024, 3, 2))
    exports.merge_into(table, newer)
    assert exports.read_current(spark, table).count() == 2


def test_small_batches_leave_merged_files_alone(spark, scratch_dir):
    """A bucket is rewritten only when as many rows were added as it holds."""
    table = f"{scratch_dir}/current"

    def batch(day, ids):
        return posts_frame(spark, [{"id": f"11110{i}", "process_date": dt.date(2024, 3, day), "like_count": day} for i in ids])

    exports.merge_into(table, batch(1, range(6)))
    first = set(data_files(table, "*.parquet"))
    exports.merge_into(table, batch(2, [0, 6]))
    exports.merge_into(table, batch(3, [0, 7]))
    assert first < set(data_files(table, "*.parquet"))
    got = {r.id: (r.like_count, r.first_seen.day, r.last_seen.day) for r in exports.read_current(spark, table).collect()}
    assert got == {"111100": (3, 1, 3), "111106": (2, 2, 2), "111107": (3, 3, 3)} | {f"11110{i}": (1, 1, 1) for i in range(1, 6)}
    exports.merge_into(table, batch(4, [0, 8]))
    assert not first & set(data_files(table, "*.parquet")) and exports.read_current(spark, table).count() == 9


def test_buckets_are_counted_again_only_after_a_rewrite(spark, scratch_dir, monkeypatch):
    """Made-up posts of one bucket: day 1 fills it, days 2 and 3 add rows (one of them twice, one without id), day 4 makes it double."""
    days = {1: [*range(6)], 2: [0, 6], 3: [7, 7, None], 4: [0, 8]}
    rows = [{"id": None if i is None else f"11110{i}", "process_date": dt.date(2024, 3, d)} for d, ids in days.items() for i in ids]
    merge, carried = exports.merge_into, []

    def merge_and_compare(table, batch, known):
        merge(table, batch, known)
        counts = spark.read.parquet(table).groupBy("bucket").agg(F.count_if(~F.col("added")).alias("merged"), F.count_if("added").alias("added")).collect()
        assert known.items() <= {r.bucket: (r.merged, r.added) for r in counts}.items()
        carried.append(dict(known))

    monkeypatch.setattr(exports, "merge_into", merge_and_compare)
    found = exports.merge_partitions(posts_frame(spark, rows), f"{scratch_dir}/current", [dt.date(2024, 3, d) for d in days])
    assert carried == [{}, {"6-1111": (6, 2)}, {"6-1111": (6, 4)}, {}]
    seen = {r.id: (r.first_seen.day, r.last_seen.day) for r in found.collect()}
    assert seen == {f"11110{i}": (1, 1) for i in range(1, 6)} | {"111100": (1, 4), "111106": (2, 2), "111107": (3, 3), "111108": (4, 4)}


def test_files_of_a_curve_are_skipped_by_author_and_by_date(spark, scratch_dir):
    posts = read_table(spark, os.path.join(data_dir(), "sf0.01"), "posts")
    back = exports.export_curve(posts, f"{scratch_dir}/curve", rows_per_file=200)
    assert multiset(back) == multiset(posts)
    files = [pq.read_table(f, columns=["author_id", "created_at"]) for f in glob.glob(f"{scratch_dir}/curve/*.parquet")]
    assert len(files) > 30 and all(f.num_rows <= 200 for f in files)

    def read(column, low, high):
        """Files whose least and greatest value let a filter find something."""
        bounds = [(min(v), max(v)) for f in files if (v := [x for x in f[column].to_pylist() if x is not None])]
        return sum(a <= high and b >= low for a, b in bounds)

    [author] = posts.where("author_id is not null").groupBy("author_id").count().orderBy("count", "author_id").limit(1).collect()
    assert read("author_id", author.author_id, author.author_id) < 0.4 * len(files)
    assert read("created_at", "2025-03-12T", "2025-03-12U") < 0.4 * len(files)
