"""Audit, run-bookkeeping and profile jobs.

``run_*`` functions take a session and a lake root and return a DataFrame;
``*_SQL`` constants state the same results in DuckDB SQL for tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions.columns import INTERVAL_DATE_SQL, VALID_TIME_SQL, sql
from postlake.operators import profiles, quality, runs
from postlake.plans.silver import CURRENT_COPIES_SQL
from postlake.sources.lake import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def latest_interval_end(spark: SparkSession, root: str) -> dt.datetime:
    """Greatest interval end in load_runs, as an aware UTC datetime."""
    micros = _t(spark, root, "load_runs").agg(F.unix_micros(F.max("interval_end"))).collect()[0][0]
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def run_page_validation(spark, root):
    return quality.page_validation(_t(spark, root, "search_pages"))


def run_cursor_chain_audit(spark, root):
    return quality.cursor_chain_audit(_t(spark, root, "search_pages"))


def run_late_landings(spark, root, lag: dt.timedelta = dt.timedelta(days=1)):
    return quality.late_landings(_t(spark, root, "search_pages"), lag)


def run_post_quality_checks(spark, root):
    return quality.post_quality_checks(_t(spark, root, "posts"))


def run_duplicate_report(spark, root):
    return quality.duplicate_report(_t(spark, root, "posts"))


def run_late_arrivals(spark, root):
    return quality.late_arrivals(_t(spark, root, "posts"))


def run_orphan_authors(spark, root):
    return quality.orphan_authors(_t(spark, root, "posts"), _t(spark, root, "accounts"))


def run_bronze_silver_reconcile(spark, root):
    return quality.bronze_silver_reconcile(_t(spark, root, "search_pages"), _t(spark, root, "posts"))


def run_missing_intervals(spark, root, as_of: dt.datetime | None = None,
                          start: dt.date | None = None, end: dt.date | None = None):
    """Catch-up list; ``as_of`` defaults to the latest interval end on record."""
    as_of = as_of or latest_interval_end(spark, root)
    return runs.missing_intervals(_t(spark, root, "watchlist"), _t(spark, root, "load_runs"), as_of, start, end)


def run_rerun_plan(spark, root):
    return runs.rerun_plan(_t(spark, root, "load_runs"))


def run_run_sla_report(spark, root):
    return runs.run_sla_report(_t(spark, root, "load_runs"))


def run_account_profiles_current(spark, root):
    return profiles.account_profiles_current(_t(spark, root, "accounts"))


def run_account_profile_history(spark, root):
    return profiles.account_profile_history(_t(spark, root, "accounts"))


PAGE_VALIDATION_SQL = """
with lp as (select run_id, max(page_no) as last_page_no from search_pages group by 1),
p as (
  select s.run_id, s.page_no, s.query, s.extract_date, s.meta,
         coalesce(list_transform(s.data, lambda x: x.id), []::varchar[]) as ids,
         s.page_no = lp.last_page_no as is_last
  from search_pages s join lp using (run_id)),
c as (
  select run_id, page_no, query, extract_date, list_sort(list_distinct(list_filter([
    case when meta.result_count is distinct from len(ids) then 'count_mismatch' end,
    case when not is_last and meta.next_token is null then 'missing_token' end,
    case when meta.newest_id is distinct from ids[1] then 'newest_mismatch' end,
    case when coalesce(list_bool_or(list_transform(ids, lambda i: i is null)), false) then 'null_id' end,
    case when meta.oldest_id is distinct from (case when len(ids) > 0 then ids[len(ids)] end)
         then 'oldest_mismatch' end,
    case when coalesce(list_bool_or(list_transform(range(1, len(ids)),
         lambda i: try_cast(ids[i + 1] as decimal(38, 0)) >= try_cast(ids[i] as decimal(38, 0)))), false)
         then 'order' end,
    case when is_last and meta.next_token is not null then 'token_on_last' end
  ], lambda x: x is not null))) as violations
  from p)
select * from c where len(violations) > 0
"""

CURSOR_CHAIN_AUDIT_SQL = f"""
with cur as ({CURRENT_COPIES_SQL}),
r as (
  select run_id, min(query) as query, min(extract_date) as extract_date, count(*) as n_pages,
         sum(coalesce(len(data), 0)) as n_posts, min(page_no) as mn, max(page_no) as mx,
         count(distinct page_no) as dp, count(meta.next_token) as nt,
         count(distinct meta.next_token) as dt, count(*) filter (where meta.next_token is null) as nn
  from search_pages group by 1),
lt as (select s.run_id, bool_or(s.meta.next_token is null) as last_null
       from search_pages s join r on s.run_id = r.run_id and s.page_no = r.mx group by 1),
x as (select r.*, not (mn = 1 and mx = n_pages and dp = n_pages) as has_gap, nt > dt as repeated_token,
             lt.last_null from r join lt using (run_id))
select x.run_id, query, extract_date, n_pages::bigint as n_pages, n_posts::bigint as n_posts, has_gap,
       repeated_token, (not has_gap and not repeated_token and last_null and nn = 1) as complete,
       x.run_id in (select run_id from cur) as is_current
from x
"""

_INTERVAL_END_US = "epoch_us(cast(extract_date + 1 as timestamp) + interval 9 hour)"

LATE_LANDINGS_SQL = f"""
with r as (select run_id, min(query) as query, min(extract_date) as extract_date,
                  min(landed_at) as first_landed_at, count(*) as n_pages
           from search_pages group by 1)
select run_id, query, extract_date, first_landed_at at time zone 'UTC' as first_landed_at,
       trunc((epoch_us(first_landed_at) - {_INTERVAL_END_US}) / 1000000)::bigint as lag_seconds,
       n_pages::bigint as n_pages
from r where epoch_us(first_landed_at) - {_INTERVAL_END_US} > 86400000000
"""

POST_QUALITY_CHECKS_SQL = f"""
with g as (select *, count(*) as c from posts group by all)
select query, process_date, sum(c)::bigint as n_rows, (sum(c) - count(*))::bigint as n_dup_rows,
  coalesce(sum(c) filter (where author_id is null), 0)::bigint as n_null_author,
  coalesce(sum(c) filter (where conversation_id is null), 0)::bigint as n_null_conversation,
  coalesce(sum(c) filter (where not {sql(VALID_TIME_SQL, 'created_at')}), 0)::bigint as n_bad_time,
  coalesce(sum(c) filter (where text is null), 0)::bigint as n_null_text,
  coalesce(sum(c) filter (where regexp_full_match(text, '[\\t\\n\\x0B\\f\\r\\p{{Z}}]*')), 0)::bigint as n_blank_text,
  coalesce(sum(c) filter (where like_count is null or quote_count is null or reply_count is null
                                or retweet_count is null), 0)::bigint as n_null_counters,
  coalesce(sum(c) filter (where like_count < 0 or quote_count < 0 or reply_count < 0
                                or retweet_count < 0), 0)::bigint as n_negative
from g group by 1, 2
"""

DUPLICATE_REPORT_SQL = """
with g as (select *, count(*) as c from posts group by all),
e as (select process_date, sum(c) as n_rows, sum(c) - count(*) as n_exact_dups from g group by 1),
pairs as (select distinct id, process_date from posts where id is not null),
f as (select id, min(process_date) as first_date from pairs group by 1),
i as (select p.process_date, count(*) as n_ids, count(*) filter (where f.first_date < p.process_date) as seen
      from pairs p join f using (id) group by 1)
select e.process_date, n_rows::bigint as n_rows, coalesce(n_ids, 0)::bigint as n_ids,
       n_exact_dups::bigint as n_exact_dups, coalesce(seen, 0)::bigint as n_ids_seen_before
from e left join i using (process_date)
"""

LATE_ARRIVALS_SQL = f"""
with p as (select process_date, {sql(INTERVAL_DATE_SQL, 'created_at')} as d from posts)
select process_date, count(*)::bigint as n_rows,
       count(*) filter (where d = process_date)::bigint as n_on_time,
       count(*) filter (where d < process_date)::bigint as n_late,
       count(*) filter (where d > process_date)::bigint as n_early,
       count(*) filter (where d is null)::bigint as n_unknown,
       max(case when d < process_date then process_date - d end)::int as max_lag_days
from p group by 1
"""

ORPHAN_AUTHORS_SQL = """
with a as (select distinct query, process_date, id from accounts)
select p.query, p.process_date, count(*)::bigint as n_rows,
       count(*) filter (where p.author_id is not null and a.id is null)::bigint as n_orphans,
       count(*) filter (where p.author_id is null)::bigint as n_null_author
from posts p left join a on p.query = a.query and p.process_date = a.process_date and p.author_id = a.id
group by 1, 2
"""

BRONZE_SILVER_RECONCILE_SQL = f"""
with cur as ({CURRENT_COPIES_SQL}),
iv as (select distinct query, extract_date from search_pages),
b0 as (select query, extract_date, unnest(list_transform(data, lambda x: x.id)) as id
       from search_pages join cur using (query, extract_date, run_id)),
b as (select distinct query, extract_date, id from b0 where id is not null),
s as (select distinct query, process_date as extract_date, id from posts where id is not null),
j as (select coalesce(b.query, s.query) as query, coalesce(b.extract_date, s.extract_date) as extract_date,
             b.id as bid, s.id as sid
      from b full join s on b.query = s.query and b.extract_date = s.extract_date and b.id = s.id)
select iv.query, iv.extract_date, count(bid)::bigint as n_bronze, count(sid)::bigint as n_silver,
       count(bid) filter (where sid is null)::bigint as only_bronze,
       count(sid) filter (where bid is null)::bigint as only_silver
from iv left join j using (query, extract_date) group by 1, 2
"""

MISSING_INTERVALS_SQL = """
with a as (select max(interval_end) at time zone 'UTC' as a from load_runs),
e as (select cast(a - interval 9 hour as date) - 1 as e, a from a),
lab as (select w.query, cast(unnest(generate_series(cast(e.e - 6 as timestamp), cast(e.e as timestamp),
                                                   interval 1 day)) as date) as interval_date
        from watchlist w, e),
c as (select query, interval_date, cast(interval_date as timestamp) + interval 9 hour as interval_start,
             cast(interval_date + 1 as timestamp) + interval 9 hour as interval_end from lab)
select c.* from c, e
where c.interval_end <= e.a
  and not exists (select 1 from load_runs r where r.query = c.query and r.state = 'success'
                  and (r.interval_start at time zone 'UTC') = c.interval_start)
"""

RERUN_PLAN_SQL = """
with r as (
  select *, row_number() over (partition by query, interval_start
            order by (started_at is null) desc, started_at desc, try_number desc, run_id desc) as rn,
         count(*) over (partition by query, interval_start) as n,
         count(*) filter (where state = 'success') over (partition by query, interval_start) as ns,
         max(interval_end) over (partition by query, interval_start) as ie
  from load_runs)
select query, interval_start at time zone 'UTC' as interval_start, ie at time zone 'UTC' as interval_end,
       n::bigint as n_attempts, state as last_state, run_id as last_run_id
from r where rn = 1 and ns = 0
"""

RUN_SLA_REPORT_SQL = """
with i as (
  select query, interval_start, max(interval_end) as ie,
         count(*) filter (where state = 'success') as ns,
         min(ended_at) filter (where state = 'success') as delivered,
         count(*) filter (where state = 'failed') as f, count(*) filter (where state = 'running') as ru,
         count(*) filter (where state = 'queued') as q
  from load_runs group by 1, 2),
d as (select *, case when ns > 0 then trunc((epoch_us(delivered) - epoch_us(ie)) / 1000000)::bigint end as delay
      from i)
select query, count(*)::bigint as n_intervals, count(*) filter (where ns > 0)::bigint as n_success_intervals,
       sum(f)::bigint as n_failed_runs, sum(ru)::bigint as n_running_runs, sum(q)::bigint as n_queued_runs,
       avg(delay)::double as mean_delay_s, max(delay)::bigint as max_delay_s
from d group by 1
"""

_DAILY_PROFILES_SQL = """
n as (select id, process_date, name, username, count(*) as c from accounts group by all),
np as (select * from (select *, row_number() over (partition by id, process_date
          order by c desc, username asc nulls first, name asc nulls first) as rn from n) where rn = 1),
ca as (select id, process_date, created_at, count(*) as c from accounts group by all),
cp as (select * from (select *, row_number() over (partition by id, process_date
          order by c desc, created_at asc nulls first) as rn from ca) where rn = 1),
d as (select np.id, np.process_date, np.name, np.username, cp.created_at from np join cp using (id, process_date))
"""

ACCOUNT_PROFILES_CURRENT_SQL = f"""
with {_DAILY_PROFILES_SQL},
l as (select *, row_number() over (partition by id order by process_date desc) as rn,
             min(process_date) over (partition by id) as fs, count(*) over (partition by id) as nd from d)
select id, created_at, name, username, fs as first_seen, process_date as last_seen, nd::bigint as n_days
from l where rn = 1
"""

ACCOUNT_PROFILE_HISTORY_SQL = f"""
with {_DAILY_PROFILES_SQL},
x as (select *, lag(name) over w as pn, lag(username) over w as pu, lag(process_date) over w as pd
      from d window w as (partition by id order by process_date)),
s as (select * from x where pd is null or pn is distinct from name or pu is distinct from username)
select id, name, username, process_date as valid_from,
       lead(process_date) over (partition by id order by process_date) as valid_to,
       lead(process_date) over (partition by id order by process_date) is null as is_current
from s
"""
