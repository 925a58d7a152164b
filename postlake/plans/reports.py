"""Report and selection jobs over silver posts and accounts.

``run_*`` functions take a session and a lake root and return a DataFrame.
``*_SQL`` constants state the same results in DuckDB SQL over views named
after the lake's tables; tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from postlake.functions.columns import (
    EVENT_DATE_SQL,
    INTERVAL_DATE_SQL,
    POST_TIME_SQL,
    sql,
    word_match_sql,
)
from postlake.operators import activity, graph, learning, profiles, replies, selection, shifts, sketches, terms, threads, trends
from postlake.plans.gold import KEPT_POSTS_SQL
from postlake.plans.params import (
    FOCAL_ID_SQL,
    LATEST_PROCESS_DATE_SQL,
    TERM_SQL,
    first_term,
    focal_account,
    latest_date,
)
from postlake.session import fresh_dir
from postlake.sources.lake import read_table


def _posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "posts")


def run_daily_post_counts(spark, root):
    return activity.daily_post_counts(_posts(spark, root))


def run_distinct_counts_by_day(spark, root):
    return activity.distinct_counts_by_day(_posts(spark, root))


def run_author_daily_activity(spark, root):
    return activity.author_daily_activity(_posts(spark, root))


def run_new_authors_daily(spark, root):
    return activity.new_authors_daily(_posts(spark, root))


def run_hourly_weekday_pivot(spark, root):
    return activity.hourly_weekday_pivot(_posts(spark, root))


def run_interval_volume(spark, root):
    return activity.interval_volume(_posts(spark, root))


def run_keyword_daily_share(spark, root, term: str | None = None):
    term = term or first_term(spark, root)[0]
    return activity.keyword_daily_share(_posts(spark, root), term)


def run_mention_counts(spark, root):
    return activity.mention_counts(_posts(spark, root))


def run_hashtag_counts(spark, root):
    return activity.hashtag_counts(_posts(spark, root))


def run_reply_edges(spark, root):
    return activity.reply_edges(_posts(spark, root))


def run_conversation_summary(spark, root):
    return activity.conversation_summary(_posts(spark, root))


def run_latest_posts(spark, root):
    return activity.latest_posts(_posts(spark, root))


def run_top_posts_daily(spark, root, n: int = 3):
    return activity.top_posts_daily(_posts(spark, root), n)


def run_counter_growth(spark, root):
    return activity.counter_growth(_posts(spark, root))


def run_posts_for_process_date(spark, root, day: dt.date | None = None):
    day = day or latest_date(spark, root, "posts", "process_date")
    return selection.posts_for_process_date(_posts(spark, root), day)


def run_account_posts(spark, root, account_id: str | None = None):
    account_id = account_id or focal_account(spark, root)
    return selection.account_posts(_posts(spark, root), account_id)


def run_posts_in_time_range(spark, root, start: str | None = None, end: str | None = None):
    return selection.posts_in_time_range(_posts(spark, root), start, end)


def run_keyword_posts(spark, root, term: str | None = None):
    term = term or first_term(spark, root)[0]
    return selection.keyword_posts(_posts(spark, root), term)


def run_rank_posts_by_likes(spark, root):
    return selection.rank_posts_by_likes(_posts(spark, root))


def run_first_posts(spark, root, n: int = 20):
    return selection.first_posts(_posts(spark, root), n)


def run_assign_interval(spark, root):
    return selection.assign_interval(_posts(spark, root))


def run_authors_of_posts(spark, root, day: dt.date | None = None):
    day = day or latest_date(spark, root, "posts", "process_date")
    return selection.authors_of_posts(_posts(spark, root), read_table(spark, root, "accounts"), day)


_D = sql(EVENT_DATE_SQL, "created_at")
_T = sql(POST_TIME_SQL, "created_at")
_I = sql(INTERVAL_DATE_SQL, "created_at")

DAILY_POST_COUNTS_SQL = f"select {_D} as created_date, count(*)::bigint as n_rows from posts group by 1"

DISTINCT_COUNTS_BY_DAY_SQL = f"""
select {_D} as created_date, count(distinct id)::bigint as n_ids,
       count(distinct conversation_id)::bigint as n_conversations,
       count(distinct author_id)::bigint as n_authors,
       count(distinct in_reply_to_user_id)::bigint as n_reply_targets
from posts group by 1
"""

AUTHOR_DAILY_ACTIVITY_SQL = f"""
select author_id, {_D} as created_date, count(distinct id)::bigint as n_posts,
       count(distinct case when in_reply_to_user_id is not null then id end)::bigint as n_replies,
       count(distinct conversation_id)::bigint as n_conversations
from posts where author_id is not null group by 1, 2
"""

NEW_AUTHORS_DAILY_SQL = f"""
with ad as (select distinct author_id, {_D} as created_date from posts
            where author_id is not null and {_D} is not null),
first as (select author_id, min(created_date) as created_date from ad group by 1)
select f.created_date, count(*)::bigint as n_new_authors,
       (select count(*) from ad where ad.created_date = f.created_date)::bigint as n_authors
from first f group by f.created_date
"""

HOURLY_WEEKDAY_PIVOT_SQL = (
    f"with t as (select id, {_T} as ts from posts where id is not null and {_T} is not null)\n"
    "select strftime(ts, '%a') as weekday, "
    + ", ".join(f"count(distinct id) filter (where hour(ts) = {h})::bigint as h{h:02d}" for h in range(24))
    + "\nfrom t group by 1"
)

INTERVAL_VOLUME_SQL = f"""
select query, {_I} as interval_date, count(distinct id)::bigint as n_posts,
       count(distinct author_id)::bigint as n_authors
from posts group by 1, 2
"""


def keyword_daily_share_sql(term_sql: str = TERM_SQL) -> str:
    return f"""
with t as (select {term_sql} as term),
p as (select id, {_D} as created_date,
        case when {word_match_sql('text', 't.term')} then id end as hit from posts, t)
select created_date, count(distinct id)::bigint as n_posts, count(distinct hit)::bigint as n_match,
       count(distinct hit)::double / count(distinct id)::double as share
from p group by 1
"""


KEYWORD_DAILY_SHARE_SQL = keyword_daily_share_sql()

MENTION_COUNTS_SQL = f"""
with m as (
  select id, {_D} as created_date,
         unnest(regexp_extract_all(text, '(?:^|[^\\p{{L}}\\p{{N}}_])@([A-Za-z0-9_]+)', 1)) as handle
  from posts where id is not null)
select created_date, lower(handle) as handle, count(distinct id)::bigint as n_posts
from m group by 1, 2
"""

HASHTAG_COUNTS_SQL = f"""
with m as (
  select id, {_D} as created_date,
         unnest(regexp_extract_all(text, '(?:^|[^\\p{{L}}\\p{{N}}_])#([\\p{{L}}\\p{{N}}_]+)', 1)) as tag
  from posts where id is not null)
select created_date, lower(tag) as hashtag, count(distinct id)::bigint as n_posts
from m group by 1, 2
"""

REPLY_EDGES_SQL = f"""
select author_id, in_reply_to_user_id, count(distinct id)::bigint as n_posts,
       min({_D}) as first_date, max({_D}) as last_date
from posts
where author_id is not null and in_reply_to_user_id is not null and author_id <> in_reply_to_user_id
group by 1, 2
"""

CONVERSATION_SUMMARY_SQL = f"""
with s as (
  select conversation_id, count(*)::bigint as n_rows, count(distinct id)::bigint as n_posts,
         count(distinct author_id)::bigint as n_authors, min({_T}) as first_post_at, max({_T}) as last_post_at
  from posts where conversation_id is not null group by 1),
r as (select id, min(author_id) as root_author from posts where id is not null group by 1)
select s.*, r.id is not null as has_root, r.root_author
from s left join r on s.conversation_id = r.id
"""

_LATEST_SQL = f"""
with l as (select id, max(process_date) as last_process_date, count(*)::bigint as n_rows
           from posts where id is not null group by 1),
c as (select p.id, max(like_count) as like_count, max(retweet_count) as retweet_count,
             max(reply_count) as reply_count, max(quote_count) as quote_count
      from posts p join l on p.id = l.id and p.process_date = l.last_process_date group by 1)
"""

LATEST_POSTS_SQL = _LATEST_SQL + """
select l.id, l.last_process_date, l.n_rows, c.like_count, c.retweet_count, c.reply_count, c.quote_count
from l join c on l.id = c.id
"""

TOP_POSTS_DAILY_SQL = _LATEST_SQL + f""",
d as (select id, cast(min(case when {_D} is not null then created_at end) as varchar) as first_at
      from posts where id is not null group by 1),
s as (select c.id, cast(left(d.first_at, 10) as date) as created_date,
             (coalesce(like_count, 0) + coalesce(retweet_count, 0) + coalesce(reply_count, 0)
              + coalesce(quote_count, 0))::bigint as engagement
      from c join d on c.id = d.id where d.first_at is not null),
r as (select *, row_number() over (partition by created_date order by engagement desc, id asc) as rank from s)
select created_date, rank::int as rank, id, engagement from r where rank <= 3
"""

COUNTER_GROWTH_SQL = """
with b as (select id, min(process_date) as first_date, max(process_date) as last_date
           from posts where id is not null group by 1 having count(distinct process_date) >= 2),
f as (select p.id, max(like_count) as lk, max(retweet_count) as rt
      from posts p join b on p.id = b.id and p.process_date = b.first_date group by 1),
l as (select p.id, max(like_count) as lk, max(retweet_count) as rt
      from posts p join b on p.id = b.id and p.process_date = b.last_date group by 1)
select b.id, b.first_date, b.last_date, (l.lk - f.lk)::bigint as like_growth, (l.rt - f.rt)::bigint as retweet_growth
from b join f on b.id = f.id join l on b.id = l.id
"""

POSTS_FOR_PROCESS_DATE_SQL = f"select * from posts where process_date = {LATEST_PROCESS_DATE_SQL}"

ACCOUNT_POSTS_SQL = f"select * from posts where author_id = {FOCAL_ID_SQL}"

POSTS_IN_TIME_RANGE_SQL = f"select * from posts where {_T} is not null"

KEYWORD_POSTS_SQL = (
    f"select posts.* from posts, (select {TERM_SQL} as term) t "
    f"where {word_match_sql('text', 't.term')}"
)

RANK_POSTS_BY_LIKES_SQL = (
    "select id, like_count, author_id, process_date from posts order by like_count desc nulls last"
)

FIRST_POSTS_SQL = """
select id, process_date, like_count, author_id, text from posts
order by like_count desc nulls last, id asc nulls first, process_date asc nulls first,
  author_id asc nulls first, conversation_id asc nulls first, created_at asc nulls first,
  in_reply_to_user_id asc nulls first, quote_count asc nulls first, reply_count asc nulls first,
  retweet_count asc nulls first, text asc nulls first, query asc nulls first
limit 20
"""

ASSIGN_INTERVAL_SQL = f"""
select id, process_date, created_at, {_T} as post_time, {_I} as interval_date,
       {_I} < process_date as is_late
from posts
"""

AUTHORS_OF_POSTS_SQL = f"""
select distinct a.id, a.created_at, a.name, a.username from accounts a
where a.process_date = {LATEST_PROCESS_DATE_SQL}
  and a.id in (select author_id from posts where process_date = {LATEST_PROCESS_DATE_SQL}
               and author_id is not null)
"""


def run_focal_response_times(spark, root, focal_id: str | None = None):
    focal_id = focal_id or focal_account(spark, root)
    return replies.focal_response_times(_posts(spark, root), focal_id)


def run_unanswered_replies(spark, root, focal_id: str | None = None):
    focal_id = focal_id or focal_account(spark, root)
    return replies.unanswered_replies(_posts(spark, root), focal_id)


FOCAL_RESPONSE_TIMES_SQL = f"""
with f as (select {FOCAL_ID_SQL} as fid),
k as ({KEPT_POSTS_SQL.format(keys='id', src='posts')}),
kt as (select *, {_T} as t from k where {_T} is not null),
r as (select kt.* from kt, f where in_reply_to_user_id = fid and author_id is not null and author_id <> fid),
fp as (select conversation_id, t from kt, f where author_id = fid and conversation_id is not null),
a as (select r.id, r.conversation_id, r.t as replied_at,
             (select min(fp.t) from fp where fp.conversation_id = r.conversation_id and fp.t > r.t) as answered_at
      from r)
select id, conversation_id, replied_at, answered_at,
       trunc((epoch_us(answered_at) - epoch_us(replied_at)) / 1000000)::bigint as response_seconds
from a
"""

UNANSWERED_REPLIES_SQL = f"""
with t as ({FOCAL_RESPONSE_TIMES_SQL})
select cast(replied_at as date) as reply_date, count(*)::bigint as n_replies,
       count(answered_at)::bigint as n_answered, (count(*) - count(answered_at))::bigint as n_unanswered
from t group by 1
"""


def run_approx_distinct_authors_daily(spark, root):
    return sketches.approx_distinct_authors_daily(_posts(spark, root))


def run_approx_like_quantiles(spark, root):
    return sketches.approx_like_quantiles(_posts(spark, root))


def run_approx_top_authors(spark, root):
    return sketches.approx_top_authors(_posts(spark, root))


def run_reply_graph_components(spark, root):
    return graph.connected_components(_posts(spark, root))


def run_account_rank(spark, root):
    return graph.account_rank(_posts(spark, root))


REPLY_GRAPH_COMPONENTS_SQL = """
with recursive e as (
  select distinct author_id as a, in_reply_to_user_id as b from posts
  where author_id is not null and in_reply_to_user_id is not null and author_id <> in_reply_to_user_id
  union
  select distinct in_reply_to_user_id, author_id from posts
  where author_id is not null and in_reply_to_user_id is not null and author_id <> in_reply_to_user_id),
lab(v, c) using key (v) as (
  select a, min(least(a, b)) from e group by a
  union
  select e.b, min(lab.c) from lab join e on lab.v = e.a
  group by e.b having min(lab.c) < (select l2.c from recurring.lab l2 where l2.v = e.b)),
final as (select v, c from lab)
select v as account_id, c as component_id, (count(*) over (partition by c))::bigint as component_size
from final
"""


def run_like_count_model(spark, root, model_path: str | None = None):
    """Train the like-count model, save it, and score the held-out posts."""
    return learning.like_count_model(_posts(spark, root), model_path or fresh_dir(spark, "like-model"))


def run_post_topic_clusters(spark, root):
    return learning.post_topics(_posts(spark, root))


def run_author_retention(spark, root):
    return trends.author_retention(_posts(spark, root))


def run_rising_words_daily(spark, root):
    return trends.rising_words_daily(_posts(spark, root))


def run_term_overlap(spark, root):
    return trends.term_overlap(read_table(spark, root, "term_hits"))


def run_conversation_depth_report(spark, root, focal_id: str | None = None):
    return replies.conversation_depth_report(_posts(spark, root), focal_id or focal_account(spark, root))


def run_posts_with_profiles(spark, root):
    return profiles.posts_with_profiles(_posts(spark, root), read_table(spark, root, "accounts"))


AUTHOR_RETENTION_SQL = f"""
with w as (select distinct author_id, cast(date_trunc('week', {_D}) as date) as week from posts
           where author_id is not null and {_D} is not null),
c as (select author_id, min(week) as cohort_week from w group by 1),
s as (select cohort_week, count(*)::bigint as cohort_size from c group by 1)
select c.cohort_week, (datediff('day', c.cohort_week, w.week) // 7)::int as week_no,
       count(*)::bigint as n_authors, s.cohort_size, count(*)::double / s.cohort_size as share
from w join c using (author_id) join s on s.cohort_week = c.cohort_week
group by c.cohort_week, week_no, s.cohort_size
"""

RISING_WORDS_DAILY_SQL = f"""
with u as (select distinct {_D} as d, id, lower(unnest(regexp_extract_all(text, '\\p{{L}}+'))) as word
           from posts where id is not null and {_D} is not null),
n as (select d, word, count(*)::bigint as n_posts from u group by 1, 2),
r as (select a.d, a.word, a.n_posts, (7 * a.n_posts - coalesce(sum(b.n_posts), 0))::bigint as rise
      from n a left join n b on a.word = b.word and b.d between a.d - 7 and a.d - 1 group by 1, 2, 3)
select d as created_date, (row_number() over (partition by d order by rise desc, word))::int as rank,
       word, n_posts, rise
from r qualify rank <= 10
"""

TERM_OVERLAP_SQL = f"""
with h as (select distinct {_D} as d, id, query from term_hits where id is not null and query is not null),
o as (select d, count(*)::bigint as n_overlap
      from (select d, id from h group by 1, 2 having count(*) > 1) group by 1)
select a.d as created_date, a.query as term_a, b.query as term_b, count(*)::bigint as n_shared,
       max(o.n_overlap) as n_overlap
from h a join h b on a.id = b.id and a.d is not distinct from b.d and a.query < b.query
join o on o.d is not distinct from a.d
group by 1, 2, 3
"""

CONVERSATION_DEPTH_REPORT_SQL = f"""
with r as (select conversation_id, in_reply_to_user_id = {FOCAL_ID_SQL} as to_focal,
                  case when author_id <> in_reply_to_user_id and author_id <> {FOCAL_ID_SQL}
                       then author_id end as replier
           from posts where conversation_id is not null)
select conversation_id, count(distinct replier) filter (where to_focal)::bigint as n_to_focal,
       count(distinct replier) filter (where not to_focal)::bigint as n_to_others
from r group by 1
"""

POSTS_WITH_PROFILES_SQL = """
with n as (select id, process_date, name, username, count(*) as n from accounts group by all),
d as (select id, process_date, name, username from n
      qualify row_number() over (partition by id, process_date
              order by n desc, username nulls first, name nulls first) = 1)
select p.id, p.query, p.process_date, p.created_at, p.author_id,
       d.process_date as profile_date, d.name, d.username
from posts p asof left join d on p.author_id = d.id and p.process_date >= d.process_date
"""


def run_share_of_voice(spark, root):
    return terms.share_of_voice(_posts(spark, root), read_table(spark, root, "watchlist"))


def run_watchlist_mentions(spark, root):
    """Every silver row with every tracked term that its text mentions."""
    return terms.term_mentions(_posts(spark, root), read_table(spark, root, "watchlist"))


def run_active_authors_rolling(spark, root, store: str | None = None):
    """Accounts active in the day, week and four weeks up to each date, from summaries kept in ``store``."""
    kept = sketches.add_author_sketches(_posts(spark, root), store or fresh_dir(spark, "author-sketches"))
    return sketches.active_authors_rolling(kept)


_MENTIONED_SQL = f"select p.*, w.query as term from posts p join watchlist w on {word_match_sql('p.text', 'w.query')}"

WATCHLIST_MENTIONS_SQL = _MENTIONED_SQL

SHARE_OF_VOICE_SQL = f"""
with m as (select distinct {sql(EVENT_DATE_SQL, 'created_at')} as created_date, id, term
           from ({_MENTIONED_SQL}) where id is not null),
d as (select created_date, count(distinct id) as n_any from m group by 1)
select m.created_date, term as query, count(*)::bigint as n_posts, count(*) / any_value(n_any) as share,
       count(*) filter (not exists (select 1 from posts p where p.id = m.id and p.query = m.term))::bigint as n_missed
from m join d on m.created_date is not distinct from d.created_date group by 1, 2
"""


def run_reply_tree(spark, root):
    return threads.reply_tree(_posts(spark, root))


REPLY_TREE_SQL = f"""
with recursive
k as (select *, {sql(POST_TIME_SQL, 'created_at')} as t from ({KEPT_POSTS_SQL.format(keys='id', src='posts')})
      where id is not null and conversation_id is not null and {sql(POST_TIME_SQL, 'created_at')} is not null),
e as materialized (
  select c.conversation_id, c.id, arg_max(p.id, (p.t, p.id)) as parent_id
  from k c left join k p on p.conversation_id = c.conversation_id and p.author_id = c.in_reply_to_user_id
    and p.t < c.t and c.id <> c.conversation_id
  group by 1, 2),
up as (select id, id as a, 0 as n from e
       union all select up.id, e.parent_id, n + 1 from up join e on e.id = up.a where e.parent_id is not null),
r as (select id, arg_max(a, n) as root_id, max(n) as depth from up group by 1),
b as (select a as id, count(*) - 1 as n_below from up group by 1)
select conversation_id, e.id, parent_id, root_id, depth::int as depth, n_below::bigint as n_below
from e join r on e.id = r.id join b on e.id = b.id
"""


def run_volume_shifts(spark, root):
    return shifts.volume_shifts(_posts(spark, root))
