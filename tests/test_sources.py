import datetime as dt
import glob
import json
import os

from pyspark.sql import functions as F

from builders import page_service
from conftest import data_dir
from postlake.functions.columns import encode_page, interval_labels, page_cursor
from postlake.plans.extract import land_json_lines, load_intervals
from postlake.sources import search
from postlake.sources.lake import read_json_pages, read_partition, read_table
from postlake.sources.recorded import recorded_pages
from postlake.sources.schemas import PAGE_TYPE


def test_json_pages_with_declared_or_inferred_schema(spark, scratch_dir):
    # Two made-up pages: one without posts, one with a key the schema does not declare.
    folder = f"{scratch_dir}/bronze/acme/extract_date=2024-03-04"
    os.makedirs(folder)
    with open(f"{folder}/acme_20240304.json", "w", encoding="utf-8") as fh:
        fh.write(json.dumps({"meta": {"result_count": 0}}) + "\n")
        fh.write(json.dumps({"data": [{"id": "1", "text": "olá", "lang": "pt"}], "meta": {"result_count": 1}},
                            ensure_ascii=False) + "\n")
    declared = read_json_pages(spark, f"{scratch_dir}/bronze/acme")
    assert declared.count() == 2 and "extract_date" in declared.columns
    assert "in_reply_to_user_id" in declared.schema.simpleString()
    assert declared.where(F.col("data").isNull()).count() == 1
    inferred = read_json_pages(spark, f"{scratch_dir}/bronze/acme", schema=None)
    assert "lang" in inferred.select("data").schema.simpleString()


def test_partition_read_prunes_and_keeps_columns(spark, scratch_dir):
    posts = read_table(spark, os.path.join(data_dir(), "sf0.001"), "posts")
    posts.write.partitionBy("process_date").parquet(f"{scratch_dir}/posts")
    day = posts.agg(F.max("process_date")).collect()[0][0]
    part = read_partition(spark, f"{scratch_dir}/posts", process_date=day)
    assert part.count() == posts.where(F.col("process_date") == day).count()
    assert "process_date" in part.columns
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(process_date" in plan


def test_interval_labels_and_page_text(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 4),)], "d date")
    got = df.select(interval_labels("d").alias("l")).collect()[0].l
    assert tuple(got) == ("2024-03-04", "20240304", "2024-03-04T09:00:00.00Z", "2024-03-05T09:00:00.00Z")
    # A made-up response line.
    line = json.dumps({"data": [{"id": "9007199254740993"}], "meta": {"next_token": "abc", "result_count": 1}})
    pages = spark.createDataFrame([(line,)], "payload string").select(
        page_cursor("payload").alias("cursor"), F.from_json("payload", PAGE_TYPE).alias("page")
    )
    row = pages.select("cursor", encode_page("page").alias("text")).collect()[0]
    assert row.cursor == "abc"
    assert json.loads(row.text)["data"][0]["id"] == "9007199254740993"


def test_loading_intervals_replaces_them_and_leaves_the_others_alone(spark, scratch_dir):
    work = [("acme", dt.date(2024, 3, 4)), ("acme", dt.date(2024, 3, 5)), ("bolt", dt.date(2024, 3, 5))]
    # A made-up service whose answers have two pages, with one post each.
    service = page_service({
        (query, str(day)): [[f"{i}1"], [f"{i}2"]] for i, (query, day) in enumerate(work, start=1)
    })

    def load(query, day):
        asked = spark.createDataFrame([(query, day)], "query string, interval_date date")
        return load_intervals(asked, search.fetch_pages(asked, service), f"{scratch_dir}/b", f"{scratch_dir}/s")

    stored = set()
    for i, (query, day) in enumerate(work, start=1):
        assert sorted(r.id for r in load(query, day).posts.collect()) == [f"{i}1", f"{i}2"]
        files = set(glob.glob(f"{scratch_dir}/s/*/*/*/*.parquet"))
        assert stored < files
        stored = files
    assert sorted(r.id for r in load(*work[0]).posts.collect()) == ["11", "12"]
    assert spark.read.parquet(f"{scratch_dir}/s/posts").count() == 6


def test_failed_interval_keeps_its_earlier_landing(spark, scratch_dir):
    asked = spark.createDataFrame(
        [("acme", dt.date(2024, 3, 4)), ("bolt", dt.date(2024, 3, 4))], "query string, interval_date date"
    )
    # Made-up services: the second one can't serve a page that acme's first page points at.
    whole = page_service({("acme", "2024-03-04"): [["11"]], ("bolt", "2024-03-04"): [["21"]]})
    cut = page_service({("acme", "2024-03-04"): [["12"], None], ("bolt", "2024-03-04"): [["22"]]})
    folders = (f"{scratch_dir}/b", f"{scratch_dir}/s")
    assert load_intervals(asked, search.fetch_pages(asked, whole), *folders).failed.count() == 0
    second = load_intervals(asked, search.fetch_pages(asked, cut, tasks=1), *folders)
    assert [r.query for r in second.failed.collect()] == ["acme"]
    assert [r.id for r in second.posts.collect()] == ["22"]
    assert sorted(r.id for r in spark.read.parquet(f"{scratch_dir}/s/posts").collect()) == ["11", "22"]


def test_fetched_pages_land_as_json_lines(spark, scratch_dir):
    asked = spark.createDataFrame([("acme", dt.date(2024, 3, 4))], "query string, interval_date date")
    # A made-up service.
    service = page_service({("acme", "2024-03-04"): [["11"], ["12"]]}, text="olá ✓")
    land_json_lines(search.fetch_pages(asked, service), f"{scratch_dir}/bronze")
    lines = [
        line
        for f in glob.glob(f"{scratch_dir}/bronze/query=acme/extract_date=2024-03-04/*.txt")
        for line in open(f, encoding="utf-8")
    ]
    assert [json.loads(line)["data"][0]["id"] for line in lines] == ["11", "12"] and "olá ✓" in lines[0]
    pages = read_json_pages(spark, f"{scratch_dir}/bronze")
    assert sorted(r.id for r in pages.select(F.explode("data.id").alias("id")).collect()) == ["11", "12"]


def test_recorded_chains(spark):
    t = dt.datetime(2024, 3, 5, 10)
    start, end = dt.datetime(2024, 3, 4, 9), dt.datetime(2024, 3, 5, 9)

    def page(token=None):
        return json.dumps({"meta": {"next_token": token} if token else {}})

    # Made-up recorded answers: (term, cursor asked for, hours later, status, body).
    answers = [
        ("long", f"c{i}" if i else None, 0, 200, page(f"c{i + 1}" if i < 10 else None)) for i in range(11)
    ] + [
        ("loop", None, 0, 200, page("a")), ("loop", "a", 0, 200, page("b")), ("loop", "b", 0, 200, page("a")),
        ("gap", None, 0, 200, page("a")), ("gap", "a", 0, 503, ""),
        ("torn", None, 0, 200, page()[:-1]),
        ("again", None, 0, 200, page("old")), ("again", "old", 0, 200, page()),
        ("again", None, 24, 200, page("new")), ("again", "new", 24, 200, page()), ("again", None, 48, 429, ""),
    ]
    responses = spark.createDataFrame(
        [(i, q, start, end, cursor, t + dt.timedelta(hours=late), status, body)
         for i, (q, cursor, late, status, body) in enumerate(answers)],
        "request_id long, query string, start_time timestamp, end_time timestamp, page_token string, "
        "requested_at timestamp, status int, body string",
    )
    intervals = spark.createDataFrame(
        [(q, start.date(), start, end) for q in ("long", "loop", "gap", "torn", "again", "unknown")],
        "query string, interval_date date, interval_start timestamp, interval_end timestamp",
    )
    got = sorted((r.query, r.page_no, r.payload) for r in recorded_pages(responses, intervals).collect())
    assert got == [("again", 1, page("new")), ("again", 2, page())] + [
        ("long", i + 1, answers[i][4]) for i in range(11)
    ]
    assert recorded_pages(responses, intervals.limit(0)).count() == 0


def test_tables_as_files_or_folders(spark, scratch_dir):
    from postlake.sources.lake import read_stream, table_path

    posts = read_table(spark, os.path.join(data_dir(), "sf0.001"), "posts")
    posts.write.parquet(f"{scratch_dir}/a/posts.parquet")
    posts.write.parquet(f"{scratch_dir}/b/posts")
    assert table_path(f"{scratch_dir}/a", "posts", spark).endswith("posts.parquet")
    assert table_path(f"{scratch_dir}/b", "posts", spark).endswith("/posts")
    for root in (f"{scratch_dir}/a", f"{scratch_dir}/b"):
        assert read_table(spark, root, "posts").count() == posts.count()
        seen = []
        query = (read_stream(spark, root, "posts").writeStream
                 .foreachBatch(lambda df, _: seen.append(df.count()))
                 .option("checkpointLocation", f"{root}-ckpt").trigger(availableNow=True).start())
        query.awaitTermination()
        assert sum(seen) == posts.count()
