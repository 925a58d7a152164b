import datetime as dt
import json
import os
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from postlake.session import configure
from postlake.sources import payloads as pl
from postlake.sources import search
from postlake.sources.lake import read_table


def test_parse_quarantines_bad_lines_without_failing(spark, scratch_dir):
    # Lines made up for the test: one good page, one with extra keys and a numeric id,
    # a truncated line, an empty line and a JSON array.
    good = {"data": [{"id": "5", "author_id": "1", "public_metrics": {"like_count": 1}}],
            "includes": {"users": [{"id": "1", "name": "A"}]}, "meta": {"result_count": 1, "newest_id": "5"}}
    extra = {"data": [{"id": 2017734365395550208, "lang": "en"}], "meta": {"newest_id": 2017734365395550208},
             "errors": [{"title": "x"}]}
    lines = [json.dumps(good), json.dumps(extra), json.dumps(good)[:30], "", "[1, 2]"]
    ts = dt.datetime(2024, 3, 5, 9, 1)
    df = spark.createDataFrame([("f", i + 1, ts, line) for i, line in enumerate(lines)],
                               "file_path string, line_no int, landed_at timestamp, payload string")
    pages, n_bad = pl.parse_and_quarantine(df, f"{scratch_dir}/quarantine")
    got = {r.line_no: r for r in pages.collect()}
    assert set(got) == {1, 2} and n_bad == 3
    assert got[1].n_posts == 1 and got[1].n_users == 1 and not got[1].has_extra_keys
    assert got[2].newest_id == "2017734365395550208" and got[2].n_errors == 1 and got[2].has_extra_keys
    bad = spark.read.parquet(f"{scratch_dir}/quarantine").collect()
    assert sorted(r.line_no for r in bad) == [3, 4, 5] and all(r.file_path == "f" for r in bad)


def test_schema_drift_matches_brute_force(spark):
    payloads = read_table(spark, os.path.join(data_dir(), "sf0.01"), "page_payloads")
    expected_lines, expected_values = Counter(), Counter()
    for row in payloads.select("payload").collect():
        found = pl.key_paths(row.payload)
        for path, kind, n in found or []:
            expected_lines[(path, kind)] += 1
            expected_values[(path, kind)] += n
    got = {(r.path, r.kind): (r.n_lines, r.n_values) for r in pl.schema_drift_report(payloads).collect()}
    assert got == {k: (expected_lines[k], expected_values[k]) for k in expected_lines}
    assert ("data[].public_metrics.like_count", "number") in got


def test_long_lines_reach_python_in_small_batches(spark):
    lines = configure(spark).range(0, 2000, numPartitions=1).select(F.repeat(F.lit("x"), 20_000).alias("payload"))
    sizes = lines.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"size": [b.nbytes]}) for b in batches), "size long").collect()
    assert sum(r.size for r in sizes) >= 40_000_000 and max(r.size for r in sizes) < 10_000_000


def test_key_paths_walks_nested_arrays():
    doc = json.dumps({"a": [{"b": 1, "c": [{"d": None}]}, {"b": "x"}], "e": True})
    got = {(p, k): n for p, k, n in pl.key_paths(doc)}
    assert got == {("a", "array"): 1, ("a[].b", "number"): 1, ("a[].b", "string"): 1,
                   ("a[].c", "array"): 1, ("a[].c[].d", "null"): 1, ("e", "boolean"): 1}
    assert pl.key_paths("[1]") is None and pl.key_paths("{") is None


def test_land_keeps_latest_copy_of_each_file(spark, scratch_dir):
    early, late = dt.datetime(2024, 3, 5, 9), dt.datetime(2024, 3, 6, 9)
    path = "bronze/acme/extract_date=2024-03-04/acme_20240304.json"
    rows = [(path, 1, early, "old 1"), (path, 2, early, "old 2"), (path, 1, late, "néw ✓"),
            ("bronze/acme/extract_date=2024-03-05/acme_20240305.json", 1, early, "")]
    df = spark.createDataFrame(rows, "file_path string, line_no int, landed_at timestamp, payload string")
    out = pl.land_raw_pages(df, f"{scratch_dir}/bronze")
    got = sorted((r.extract_date.isoformat(), r.line_no, r.payload, r.query) for r in out.collect())
    assert got == [("2024-03-04", 1, "néw ✓", "acme"), ("2024-03-05", 1, "", "acme")]


def test_land_keeps_other_terms_of_the_same_date(spark, scratch_dir):
    rows = [(f"bronze/{q}/extract_date=2024-03-04/{q}_20240304.json", 1, dt.datetime(2024, 3, 5), q) for q in ("a", "b")]
    schema = "file_path string, line_no int, landed_at timestamp, payload string"
    for row in rows:
        out = pl.land_raw_pages(spark.createDataFrame([row], schema), f"{scratch_dir}/bronze")
    assert sorted((r.query, r.payload) for r in out.collect()) == [("a", "a"), ("b", "b")]


def test_only_one_whole_object_is_a_good_line(spark):
    good = ['{"meta":{}}', ' {"a": [1, {"b": "]"}]} ', "{}"]
    # Broken lines made up for the test.
    bad = ['{"meta":{}} junk', '{"a":1}{"b":2}', '{"a":1},{"b":2}', "{'a':1}", '{"a":NaN}', "[1]", "", None, '{"a":1']
    df = spark.createDataFrame([(x,) for x in good + bad], "payload string")
    assert [r[0] for r in df.select(pl.one_json_object("payload")).collect()] == [True] * 3 + [False] * len(bad)


def chain(pages):
    """A fake search service answering from a dict of pages by cursor."""
    by_cursor = {None: pages[0]}
    for prev, page in zip(pages, pages[1:]):
        by_cursor[prev["meta"]["next_token"]] = page

    def fetch(query, start, end, cursor):
        if cursor not in by_cursor:
            raise search.FetchError("service error")
        return by_cursor[cursor]

    return fetch


def test_walk_follows_cursors_to_the_last_page():
    pages = [{"meta": {"next_token": "a"}}, {"meta": {"next_token": "b"}}, {"meta": {}}]
    got = list(search.walk_chain(chain(pages), "acme", dt.date(2024, 3, 4)))
    assert [r[2] for r in got] == [1, 2, 3]


def test_walk_rejects_cursor_loops_and_failed_pages():
    looping = [{"meta": {"next_token": "a"}}, {"meta": {"next_token": "b"}}, {"meta": {"next_token": "a"}}]
    with pytest.raises(search.FetchError):
        list(search.walk_chain(chain(looping), "acme", dt.date(2024, 3, 4)))
    # The second page points at a third page the service cannot serve.
    cut = [{"meta": {"next_token": "a"}}, {"meta": {"next_token": "b"}}]
    with pytest.raises(search.FetchError):
        list(search.walk_chain(chain(cut), "acme", dt.date(2024, 3, 4)))


def test_interval_bounds_use_nine_utc():
    assert search.interval_bounds(dt.date(2024, 3, 4)) == ("2024-03-04T09:00:00.00Z", "2024-03-05T09:00:00.00Z")


def test_transient_failures_are_retried_then_given_up():
    calls, waits = [], []
    # A made-up service that is rate limited twice before answering.
    def flaky(query, start, end, cursor):
        calls.append(cursor)
        if len(calls) <= 2:
            raise search.TransientFetchError("429")
        return {"meta": {}}

    fetch = search.with_retries(flaky, attempts=3, backoff_s=0.5, sleep=waits.append)
    assert list(search.walk_chain(fetch, "acme", dt.date(2024, 3, 4)))[0][2] == 1
    assert waits == [0.5, 1.0]

    def down(query, start, end, cursor):
        raise search.TransientFetchError("503")

    with pytest.raises(search.TransientFetchError):
        list(search.walk_chain(search.with_retries(down, attempts=2, sleep=waits.append), "acme",
                               dt.date(2024, 3, 4)))

    def refused(query, start, end, cursor):
        calls.append("refused")
        raise search.FetchError("401")

    before = len(calls)
    with pytest.raises(search.FetchError):
        list(search.walk_chain(search.with_retries(refused, attempts=5, sleep=waits.append), "acme",
                               dt.date(2024, 3, 4)))
    assert len(calls) == before + 1


def test_only_lines_of_exactly_one_object_are_good(spark):
    # Lines made up for the test.
    good = ['{}', ' {"a": 1} ', '{"a":{"b":[1,{"c":null}]}}', '{"a":1,"a":2}', '{"b":"]}"}']
    bad = ['{"a":1}, {"b":2}]', '{"a":1},{"b":2}', '{"a":1}]', '{"a":1}}', '{"a":1},"b":{"c":1', '[{"a":1}]', '{"a":1', '1', '"{}"', 'null',
           '', ' ', '{"a":1} x', '{"a":1},"c":1', None]
    df = spark.createDataFrame([(t,) for t in good + bad], "payload string")
    got = [r.payload for r in df.where(pl.one_json_object("payload")).collect()]
    assert got == good
    # A key that is written twice occurs twice.
    assert pl.key_paths(good[3]) == [("a", "number", 2)]


def test_fields_without_a_column_keep_their_types(spark):
    # Lines made up for the test.
    post = {"id": "5", "lang": "en", "public_metrics": {"like_count": 1, "impression_count": 7}, "tags": ["a"], "sure": True}
    lines = [json.dumps({"data": [post], "includes": {"users": [{"id": "1", "verified": False, "score": None}]}}), "{", '{"data": null}']
    df = spark.createDataFrame([("f", i, dt.datetime(2024, 3, 5), t) for i, t in enumerate(lines)],
                               "file_path string, line_no int, landed_at timestamp, payload string")
    got = {(r.kind, r.id, r.path): (r.type, r.value) for r in pl.extra_fields(df).collect()}
    assert got == {
        ("post", "5", "lang"): ("string", "en"), ("post", "5", "public_metrics.impression_count"): ("bigint", "7"),
        ("post", "5", "tags"): ("array<string>", '["a"]'), ("post", "5", "sure"): ("boolean", "true"),
        ("user", "1", "verified"): ("boolean", "false"), ("user", "1", "score"): ("void", None),
    }
    [row] = pl.typed_records(df).where("kind = 'post'").selectExpr(
        "variant_get(record, '$.public_metrics.impression_count', 'bigint') as n").collect()
    assert row.n == 7
