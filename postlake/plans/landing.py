"""Landing-zone jobs: raw response lines to bronze, decoding and drift checks.

``run_*`` functions take a session and a lake root and return a DataFrame;
``*_SQL`` constants state the same results in DuckDB SQL for tests.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions.columns import n_elements
from postlake.plans.silver import SILVER_PARTITIONS
from postlake.session import configure, cut_lineage, fresh_dir
from postlake.sources import payloads as pl
from postlake.sources.lake import read_table
from postlake.sources.schemas import METRIC_FIELDS, POST_FIELDS, USER_FIELDS
from postlake.sources.sinks import replace_partitions, write_parquet

logger = logging.getLogger(__name__)


def run_land_raw_pages(spark: SparkSession, root: str, bronze: str | None = None) -> DataFrame:
    configure(spark)
    return pl.land_raw_pages(read_table(spark, root, "page_payloads"), bronze or fresh_dir(spark, "bronze"))


def run_parse_landed_pages(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Decoded pages; bad lines go to ``quarantine``, and their number to the log."""
    configure(spark)
    payloads = read_table(spark, root, "page_payloads")
    pages, n_bad = pl.parse_and_quarantine(payloads, quarantine or fresh_dir(spark, "quarantine"))
    logger.info("%d landed lines quarantined", n_bad)
    return pages


def run_schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    return pl.schema_drift_report(read_table(spark, root, "page_payloads"))


def run_landed_extra_fields(spark: SparkSession, root: str) -> DataFrame:
    """Fields of landed posts and users that have no column yet, with their types and values."""
    configure(spark)
    return pl.extra_fields(read_table(spark, root, "page_payloads"))


def landed_posts(pages: DataFrame) -> DataFrame:
    """One row per post of open pages; counters without a column go to ``extra_metrics``."""
    metrics = F.col("post.public_metrics")
    return pages.select(*SILVER_PARTITIONS, F.explode("page.data").alias("post")).select(
        *[F.col(f"post.{f}").alias(f) for f in POST_FIELDS if f not in ("public_metrics", "text")],
        *[metrics[m].try_cast("bigint").alias(m) for m in METRIC_FIELDS],
        F.col("post.text").alias("text"),
        pl.other_entries(metrics, METRIC_FIELDS).alias("extra_metrics"),
        *SILVER_PARTITIONS,
    )


def landed_users(pages: DataFrame) -> DataFrame:
    """One row per user of open pages; fields without a column go to ``extra_fields``."""
    return pages.select(*SILVER_PARTITIONS, F.explode("page.includes.users").alias("user")).select(
        *[F.col("user")[f].alias(f) for f in USER_FIELDS],
        pl.other_entries(F.col("user"), USER_FIELDS).alias("extra_fields"),
        *SILVER_PARTITIONS,
    )


def write_landed(rows: DataFrame, covered: DataFrame, size: str, dest: str) -> DataFrame:
    """Replace the covered partitions of one silver table and return them read back."""
    emptied = [r.asDict() for r in covered.where(F.col(size) == 0).select(*SILVER_PARTITIONS).collect()]
    replace_partitions(rows, dest, SILVER_PARTITIONS, emptied)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(dest)
    return stored.join(covered, list(SILVER_PARTITIONS), "left_semi").select(*rows.columns)


def landed_lines_to_silver(payloads: DataFrame, lake: str, quarantine: str) -> tuple[DataFrame, DataFrame]:
    """Turn raw landed lines into the silver posts and users of their intervals.

    Only the latest copy of each file counts. Lines that are not one JSON object
    go to ``quarantine``, and their number to the log. Partitions that no file
    covers stay as they are, so running again changes nothing. Returns the
    posts and users written.
    """
    lines = pl.latest_file_copies(payloads).distinct().withColumn("good", pl.one_json_object("payload"))
    lines = cut_lineage(lines, "landed-lines")
    bad = lines.where(~F.col("good")).select("file_path", "line_no", "landed_at", "payload")
    write_parquet(bad, quarantine)
    logger.info("%d landed lines quarantined", bad.count())

    pages = pl.decode_open(lines.where("good"))
    covered = cut_lineage(pages.groupBy(*SILVER_PARTITIONS).agg(
        F.sum(n_elements("page.data")).alias("n_posts"), F.sum(n_elements("page.includes.users")).alias("n_users")
    ), "landed-intervals")
    posts = write_landed(landed_posts(pages), covered, "n_posts", f"{lake}/posts")
    users = write_landed(landed_users(pages), covered, "n_users", f"{lake}/users")
    return posts, users


def run_landed_lines_to_silver(spark: SparkSession, root: str, lake: str | None = None,
                               quarantine: str | None = None) -> DataFrame:
    """Silver posts of the landed lines, with counters that have no column yet."""
    configure(spark)
    payloads = read_table(spark, root, "page_payloads")
    return landed_lines_to_silver(
        payloads, lake or fresh_dir(spark, "silver"), quarantine or fresh_dir(spark, "quarantine")
    )[0]


def run_landed_users_to_silver(spark: SparkSession, root: str, lake: str | None = None,
                               quarantine: str | None = None) -> DataFrame:
    """Silver users of the landed lines, with every field the service sent."""
    configure(spark)
    payloads = read_table(spark, root, "page_payloads")
    return landed_lines_to_silver(
        payloads, lake or fresh_dir(spark, "silver"), quarantine or fresh_dir(spark, "quarantine")
    )[1]


LAND_RAW_PAGES_SQL = """
with l as (select file_path, max(landed_at) as m from page_payloads group by 1)
select regexp_extract(p.file_path, 'bronze/([^/]+)/', 1) as query,
       try_cast(regexp_extract(p.file_path, 'extract_date=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) as date)
         as extract_date,
       p.file_path, p.line_no, p.landed_at at time zone 'UTC' as landed_at, p.payload
from page_payloads p join l on p.file_path = l.file_path and p.landed_at = l.m
"""

_POST_KEYS = "['author_id', 'conversation_id', 'created_at', 'id', 'in_reply_to_user_id', 'public_metrics', 'text']"
_METRIC_KEYS = "['like_count', 'quote_count', 'reply_count', 'retweet_count']"
_USER_KEYS = "['created_at', 'id', 'name', 'username']"
_META_KEYS = "['newest_id', 'next_token', 'oldest_id', 'result_count']"

PARSE_LANDED_PAGES_SQL = f"""
with g as (
  select file_path, line_no, landed_at, payload::json as j from page_payloads
  where json_valid(payload) and try(json_type(case when json_valid(payload) then payload end)) = 'OBJECT')
select file_path, line_no, landed_at at time zone 'UTC' as landed_at,
  try_cast(json_extract(j, '$.meta.result_count') as bigint) as result_count,
  json_extract_string(j, '$.meta.newest_id') as newest_id,
  json_extract_string(j, '$.meta.oldest_id') as oldest_id,
  json_extract_string(j, '$.meta.next_token') as next_token,
  coalesce(json_array_length(j, '$.data'), 0)::int as n_posts,
  coalesce(json_array_length(j, '$.includes.users'), 0)::int as n_users,
  coalesce(json_array_length(j, '$.errors'), 0)::int as n_errors,
  (not list_has_all(['data', 'includes', 'meta'], json_keys(j))
   or coalesce(list_bool_or(list_transform(coalesce(json_extract(j, '$.data[*]'), []),
        lambda e: not list_has_all({_POST_KEYS}, coalesce(json_keys(e), []))
               or not list_has_all({_METRIC_KEYS}, coalesce(json_keys(e, '$.public_metrics'), [])))), false)
   or not list_has_all(['users'], coalesce(json_keys(j, '$.includes'), []))
   or coalesce(list_bool_or(list_transform(coalesce(json_extract(j, '$.includes.users[*]'), []),
        lambda u: not list_has_all({_USER_KEYS}, coalesce(json_keys(u), [])))), false)
   or not list_has_all({_META_KEYS}, coalesce(json_keys(j, '$.meta'), []))) as has_extra_keys
from g
"""

_LANDED_SQL = """
with c as (select file_path, max(landed_at) as landed_at from page_payloads group by 1),
l as (select distinct p.* from page_payloads p join c using (file_path, landed_at)),
g as (select regexp_extract(file_path, 'bronze/([^/]+)/', 1) as query,
             try_cast(regexp_extract(file_path, 'extract_date=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) as date)
               as process_date,
             payload::json as j
      from l where json_valid(payload)
        and try(json_type(case when json_valid(payload) then payload end)) = 'OBJECT')
"""

_OTHERS_SQL = (
    "list_transform(list_sort(list_filter(coalesce(json_keys({j}), []), lambda k: not list_contains({known}, k))),"
    " lambda k: {{'name': k, 'value': json_extract_string({j}, '$.\"' || k || '\"')}})"
)

LANDED_LINES_TO_SILVER_SQL = f"""{_LANDED_SQL}
select p->>'author_id' as author_id, p->>'conversation_id' as conversation_id,
       p->>'created_at' as created_at, p->>'id' as id, p->>'in_reply_to_user_id' as in_reply_to_user_id,
       try_cast(m->>'like_count' as bigint) as like_count,
       try_cast(m->>'quote_count' as bigint) as quote_count,
       try_cast(m->>'reply_count' as bigint) as reply_count,
       try_cast(m->>'retweet_count' as bigint) as retweet_count, p->>'text' as text,
       {_OTHERS_SQL.format(j='m', known=_METRIC_KEYS)} as extra_metrics, query, process_date
from (select query, process_date, p, p->'public_metrics' as m
      from (select query, process_date, unnest(json_extract(j, '$.data[*]')) as p from g))
"""

LANDED_USERS_TO_SILVER_SQL = f"""{_LANDED_SQL}
select u->>'created_at' as created_at, u->>'id' as id, u->>'name' as name, u->>'username' as username,
       {_OTHERS_SQL.format(j='u', known=_USER_KEYS)} as extra_fields, query, process_date
from (select query, process_date, unnest(json_extract(j, '$.includes.users[*]')) as u from g)
"""
