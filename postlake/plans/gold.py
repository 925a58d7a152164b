"""Gold jobs: daily engagement with a focal account.

``run_*`` functions take a session and a lake root and return the result as a
DataFrame; the ``*_SQL`` constants state the same results in DuckDB SQL over
views named after the lake's tables and serve as reference queries in tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlake.functions.columns import EVENT_DATE_SQL, WEEKDAY_SQL, sql
from postlake.operators import engagement as eng
from postlake.plans.params import FOCAL_ID_SQL, focal_account
from postlake.sources.sinks import publish_json
from postlake.session import fresh_dir
from postlake.sources.lake import read_table


def run_daily_engagement(spark: SparkSession, root: str, focal_id: str | None = None) -> DataFrame:
    """Gold rows counted as joined pairs (the lake's historical gold definition)."""
    focal_id = focal_id or focal_account(spark, root)
    return eng.daily_engagement_pairs(read_table(spark, root, "posts"), focal_id)


def run_daily_engagement_posts(spark: SparkSession, root: str, focal_id: str | None = None) -> DataFrame:
    """Gold rows counting each post once."""
    focal_id = focal_id or focal_account(spark, root)
    return eng.daily_engagement_posts(read_table(spark, root, "posts"), focal_id)


def run_focal_conversation_pairs(spark: SparkSession, root: str, focal_id: str | None = None) -> DataFrame:
    focal_id = focal_id or focal_account(spark, root)
    return eng.focal_conversation_pairs(read_table(spark, root, "posts"), focal_id)


def run_engagement_all_watchlist(spark: SparkSession, root: str) -> DataFrame:
    return eng.engagement_per_term(read_table(spark, root, "posts"), read_table(spark, root, "watchlist"))


def run_engagement_rollup(spark: SparkSession, root: str) -> DataFrame:
    return eng.engagement_rollup(read_table(spark, root, "posts"))


def run_refresh_gold(
    spark: SparkSession,
    root: str,
    focal_id: str | None = None,
    count: str = "pairs",
    dest: str | None = None,
    mode: str = "overwrite",
) -> DataFrame:
    """Compute gold and publish it as one unpartitioned JSON Lines table.

    ``mode='overwrite'`` replaces earlier gold; ``mode='errorifexists'`` is the
    write-once variant that fails and leaves existing gold untouched. Returns
    the published table read back.
    """
    focal_id = focal_id or focal_account(spark, root)
    gold = eng.daily_engagement(read_table(spark, root, "posts"), focal_id, count)
    dest = dest or fresh_dir(spark, "gold")
    return publish_json(gold, dest, mode=mode, files=1)


_POSTS_WITH_DATE = f"select *, {sql(EVENT_DATE_SQL, 'created_at')} as created_date from posts"

DAILY_ENGAGEMENT_SQL = f"""
with f as (select {FOCAL_ID_SQL} as fid),
p as ({_POSTS_WITH_DATE}),
fp as (select p.conversation_id from p, f where p.author_id = f.fid),
pairs as (
  select p.*, fp.conversation_id as hit, f.fid
  from p cross join f
  left join fp on p.conversation_id = fp.conversation_id and p.author_id <> f.fid
)
select created_date,
       count(distinct id)::bigint as n_posts,
       count(distinct conversation_id)::bigint as n_conversation,
       sum(case when hit is not null then 1 else 0 end)::bigint as focal_conversation,
       sum(case when in_reply_to_user_id = fid then 1 else 0 end)::bigint as reply_focal,
       {sql(WEEKDAY_SQL, 'created_date')} as weekday
from pairs group by created_date
"""

# One row per post id: latest process_date, then the smallest
# (created_at, author_id, conversation_id, in_reply_to_user_id), nulls first.
KEPT_POSTS_SQL = """
select * exclude (_rn) from (
  select *, row_number() over (
    partition by {keys} order by process_date desc,
      created_at asc nulls first, author_id asc nulls first,
      conversation_id asc nulls first, in_reply_to_user_id asc nulls first) as _rn
  from {src}) where _rn = 1
"""

DAILY_ENGAGEMENT_POSTS_SQL = f"""
with f as (select {FOCAL_ID_SQL} as fid),
k as ({KEPT_POSTS_SQL.format(keys='id', src='posts')}),
kd as (select *, {sql(EVENT_DATE_SQL, 'created_at')} as created_date from k),
fc as (select distinct conversation_id from kd, f where author_id = f.fid and conversation_id is not null)
select created_date,
       count(distinct id)::bigint as n_posts,
       count(distinct kd.conversation_id)::bigint as n_conversation,
       count(*) filter (where author_id is not null and author_id <> f.fid and fc.conversation_id is not null)::bigint
         as focal_conversation,
       count(*) filter (where in_reply_to_user_id = f.fid)::bigint as reply_focal,
       {sql(WEEKDAY_SQL, 'created_date')} as weekday
from kd cross join f left join fc on kd.conversation_id = fc.conversation_id
group by created_date
"""

FOCAL_CONVERSATION_PAIRS_SQL = f"""
with f as (select {FOCAL_ID_SQL} as fid),
fp as (select posts.conversation_id, posts.id, posts.created_at from posts, f where posts.author_id = f.fid)
select p.id, p.author_id, p.conversation_id, p.created_at, p.in_reply_to_user_id,
       fp.id as focal_post_id, fp.created_at as focal_created_at
from posts p cross join f
left join fp on p.conversation_id = fp.conversation_id and p.author_id <> f.fid
"""

ENGAGEMENT_ALL_WATCHLIST_SQL = f"""
with t as (select posts.* from posts where query in (select query from watchlist)),
k as ({KEPT_POSTS_SQL.format(keys='query, id', src='t')}),
kd as (select k.*, w.focal_account_id as fid, {sql(EVENT_DATE_SQL, 'k.created_at')} as created_date
       from k join watchlist w on k.query = w.query),
fc as (select distinct query, conversation_id from kd where author_id = fid and conversation_id is not null)
select kd.query, created_date,
       count(distinct id)::bigint as n_posts,
       count(distinct kd.conversation_id)::bigint as n_conversation,
       count(*) filter (where author_id is not null and author_id <> fid and fc.conversation_id is not null)::bigint
         as focal_conversation,
       count(*) filter (where in_reply_to_user_id = fid)::bigint as reply_focal,
       {sql(WEEKDAY_SQL, 'created_date')} as weekday
from kd left join fc on kd.query = fc.query and kd.conversation_id = fc.conversation_id
group by kd.query, created_date
"""

ENGAGEMENT_ROLLUP_SQL = f"""
with p as (select query, id, conversation_id, author_id, {sql(EVENT_DATE_SQL, 'created_at')} as created_date
           from posts)
select case grouping(query, created_date) when 0 then 'day' when 1 then 'query' else 'all' end as level,
       query, created_date,
       count(distinct id)::bigint as n_posts,
       count(distinct conversation_id)::bigint as n_conversation,
       count(distinct author_id)::bigint as n_authors
from p group by rollup (query, created_date)
"""

REFRESH_GOLD_SQL = DAILY_ENGAGEMENT_SQL
