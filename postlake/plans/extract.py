"""Extract jobs: search-service pages for tracked terms, landed as bronze and loaded into silver.

What to fetch is a table of (term, run interval), built from the watchlist and
the load history. Pages come from the live service (``search.fetch_pages``) or
from its recorded answers (``recorded.recorded_pages``); both give whole
intervals only. They are landed partitioned by (query, extract_date), and a
rerun of an interval replaces its partition and no other.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions.columns import EVENT_DATE_SQL, WEEKDAY_SQL, sql
from postlake.operators.engagement import engagement_pairs_per_term
from postlake.operators.runs import missing_intervals
from postlake.plans.silver import read_silver, write_silver
from postlake.session import configure, fresh_dir
from postlake.sources import search
from postlake.sources.lake import read_table
from postlake.sources.recorded import recorded_pages
from postlake.sources.sinks import publish_json, write_parquet

BRONZE_PARTITIONS = ["query", "extract_date"]


def land_extract(raw: DataFrame, bronze: str) -> DataFrame:
    """Land fetched pages (decoded, with their raw text) and return them read back."""
    pages = search.decode_pages(raw)
    write_parquet(pages, bronze, partition_by=BRONZE_PARTITIONS)
    stored = raw.sparkSession.read.schema(pages.schema).parquet(bronze)
    return stored.join(raw.select(*BRONZE_PARTITIONS).distinct(), BRONZE_PARTITIONS, "left_semi").select(*pages.columns)


def land_json_lines(raw: DataFrame, bronze: str) -> None:
    """Land fetched pages as JSON Lines text, one response per line.

    Files go under ``query=.../extract_date=...`` in page order; only the
    intervals that were fetched are replaced, so a rerun of an interval swaps
    its file and leaves the others. The text is stored exactly as fetched.
    """
    lines = raw.repartition("query", "extract_date").sortWithinPartitions("query", "extract_date", "page_no")
    (
        lines.select("payload", "query", "extract_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("query", "extract_date")
        .text(bronze)
    )


@dataclass
class Load:
    """Silver posts of the intervals that were loaded, and the asked intervals that were not."""

    posts: DataFrame
    failed: DataFrame


def load_intervals(asked: DataFrame, raw: DataFrame, bronze: str, lake: str) -> Load:
    """Land the fetched pages of the asked intervals and rebuild their silver posts and users.

    Rerunning the same intervals gives the same tables. Other intervals in
    ``bronze`` and ``lake`` are neither read nor rewritten.
    """
    spark = configure(asked.sparkSession)
    write_silver(land_extract(raw, bronze), lake)
    loaded = raw.select("query", F.col("extract_date").alias("process_date")).distinct()
    posts = read_silver(spark, lake)
    return Load(
        posts.join(loaded, ["query", "process_date"], "left_semi").select(*posts.columns),
        asked.join(loaded.withColumnRenamed("process_date", "interval_date"), ["query", "interval_date"],
                   "left_anti").select(*asked.columns),
    )


def never_loaded(watchlist: DataFrame, load_runs: DataFrame, start: dt.date | None = None,
                 end: dt.date | None = None) -> DataFrame:
    """Intervals from ``start`` to ``end`` (default: all in the load history) without a successful load."""
    first, last = load_runs.agg(
        F.to_date(F.min("interval_start")), F.to_date(F.max("interval_start"))
    ).collect()[0]
    start, end = start or first, end or last
    if start is None or end is None:
        raise ValueError("the load history is empty: say from which date to which to load")
    ended = dt.datetime.combine(end, dt.time(9), dt.timezone.utc) + dt.timedelta(days=1)
    return missing_intervals(watchlist, load_runs, ended, start, end)


def run_daily_load(spark: SparkSession, root: str, endpoint: str, day: str, token_env: str = "SEARCH_BEARER_TOKEN",
                   bronze: str | None = None, lake: str | None = None, failed: str | None = None) -> DataFrame:
    """Fetch one run interval of every tracked term from the live service and flatten it into silver.

    ``day`` labels the interval, ``token_env`` names the environment variable
    that holds the access token on every machine. Returns the loaded posts; terms that
    couldn't be fetched whole are listed in the table ``failed``.
    """
    configure(spark)
    base = fresh_dir(spark, "daily-load")
    asked = read_table(spark, root, "watchlist").select("query", F.lit(day).cast("date").alias("interval_date"))
    service = search.HttpTransport({"endpoint": endpoint, "token_env": token_env})
    raw = search.fetch_pages(asked, search.with_retries(service.fetch, attempts=3))
    load = load_intervals(asked, raw, bronze or f"{base}/bronze", lake or f"{base}/lake")
    write_parquet(load.failed, failed or f"{base}/failed")
    return load.posts


def run_catch_up_load(spark: SparkSession, root: str, bronze: str | None = None, lake: str | None = None,
                      failed: str | None = None) -> DataFrame:
    """Fetch every interval that no load has brought in yet and flatten it into silver.

    Returns the loaded posts. Intervals without a whole recorded answer are
    listed in the table ``failed``, for the next run.
    """
    configure(spark)
    base = fresh_dir(spark, "catch-up")
    asked = never_loaded(read_table(spark, root, "watchlist"), read_table(spark, root, "load_runs"))
    raw = recorded_pages(read_table(spark, root, "search_responses"), asked)
    load = load_intervals(asked, raw, bronze or f"{base}/bronze", lake or f"{base}/lake")
    write_parquet(load.failed, failed or f"{base}/failed")
    return load.posts


def attempted_intervals(watchlist: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Every interval of a tracked term that a load has tried."""
    return load_runs.join(watchlist, "query", "left_semi").select(
        "query", F.to_date("interval_start").alias("interval_date"), "interval_start", "interval_end"
    )


def run_search_to_gold(spark: SparkSession, root: str, bronze: str | None = None, lake: str | None = None,
                       failed: str | None = None, dest: str | None = None) -> DataFrame:
    """From recorded answers to published gold: fetch, land, flatten, count and publish every attempted interval.

    Gold is each term's daily engagement with its own account, as JSON Lines in
    ``dest``. It is computed from the silver just written. Intervals without a whole
    answer are listed in the table ``failed``. Running again changes nothing.
    """
    configure(spark)
    base = fresh_dir(spark, "search-to-gold")
    watchlist = read_table(spark, root, "watchlist")
    asked = attempted_intervals(watchlist, read_table(spark, root, "load_runs")).distinct()
    raw = recorded_pages(read_table(spark, root, "search_responses"), asked)
    load = load_intervals(asked, raw, bronze or f"{base}/bronze", lake or f"{base}/lake")
    write_parquet(load.failed, failed or f"{base}/failed")
    return publish_json(engagement_pairs_per_term(load.posts, watchlist), dest or f"{base}/gold")


def run_search_extract(spark: SparkSession, root: str, bronze: str | None = None) -> DataFrame:
    """Extract every attempted interval of the tracked terms from recorded answers and land it."""
    configure(spark)
    intervals = attempted_intervals(read_table(spark, root, "watchlist"), read_table(spark, root, "load_runs"))
    raw = recorded_pages(read_table(spark, root, "search_responses"), intervals)
    return land_extract(raw, bronze or fresh_dir(spark, "extract"))


_ANSWERED_POSTS_SQL = """
newest as (select w.query, w.d, r.page_token, r.body, row_number() over (
             partition by w.query, w.d, r.page_token order by r.requested_at desc, r.request_id desc) as rn
           from search_responses r join wanted w on r.query = w.query and r.start_time at time zone 'UTC' = w.t
             and r.end_time at time zone 'UTC' = w.t + interval 1 day
           where r.status = 200),
answers as materialized (
  select query, d, page_token, cast(body as json) as page, json_extract_string(body, '$.meta.next_token') as cursor
  from (select * from newest where rn = 1 and json_valid(body)) where json_type(body) = 'OBJECT'),
chain as (
  select query, d, 1 as n, page, cursor from answers where page_token is null
  union all
  select a.query, a.d, c.n + 1, a.page, a.cursor
  from chain c join answers a on a.query = c.query and a.d = c.d and a.page_token = c.cursor
  where c.n <= (select count(*) from answers)),
posts_found as (
  select query, d, unnest(cast(page -> '$.data' as json[])) as p from chain
  where (query, d) in (select (query, d) from chain where cursor is null))
select p ->> '$.author_id' as author_id, p ->> '$.conversation_id' as conversation_id,
       p ->> '$.created_at' as created_at, p ->> '$.id' as id, p ->> '$.in_reply_to_user_id' as in_reply_to_user_id,
       cast(p ->> '$.public_metrics.like_count' as bigint) as like_count,
       cast(p ->> '$.public_metrics.quote_count' as bigint) as quote_count,
       cast(p ->> '$.public_metrics.reply_count' as bigint) as reply_count,
       cast(p ->> '$.public_metrics.retweet_count' as bigint) as retweet_count,
       p ->> '$.text' as text, query, d as process_date
from posts_found
"""

CATCH_UP_LOAD_SQL = """
with recursive
span as (select cast(min(interval_start at time zone 'UTC') as date) as s,
                cast(max(interval_start at time zone 'UTC') as date) as e from load_runs),
labels as (select query, cast(unnest(generate_series(cast(s as timestamp), cast(e as timestamp), interval 1 day))
                              as date) as d from watchlist, span),
wanted as (select query, d, cast(d as timestamp) + interval 9 hour as t from labels
           where not exists (select 1 from load_runs r where r.query = labels.query and r.state = 'success'
                             and r.interval_start at time zone 'UTC' = cast(d as timestamp) + interval 9 hour)),
""" + _ANSWERED_POSTS_SQL

SEARCH_TO_GOLD_SQL = f"""
with p as (
  with recursive
  wanted as (select distinct query, cast(interval_start at time zone 'UTC' as date) as d, interval_start at time zone 'UTC' as t
             from load_runs where query in (select query from watchlist)),
  {_ANSWERED_POSTS_SQL}),
q as (select p.*, w.focal_account_id as f, {sql(EVENT_DATE_SQL, 'created_at')} as created_date from p join watchlist w using (query)),
c as (select query, conversation_id, count(*) as n from q where author_id = f and conversation_id is not null group by 1, 2),
m as (select q.*, case when author_id <> f then coalesce(c.n, 0) else 0 end as pairs
      from q left join c on q.query = c.query and q.conversation_id = c.conversation_id)
select query, created_date, count(distinct id)::bigint as n_posts, count(distinct conversation_id)::bigint as n_conversation,
       sum(pairs)::bigint as focal_conversation,
       sum(case when in_reply_to_user_id = f then greatest(pairs, 1) else 0 end)::bigint as reply_focal,
       {sql(WEEKDAY_SQL, 'created_date')} as weekday
from m group by 1, 2
"""
