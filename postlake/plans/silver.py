"""Silver jobs: bronze pages to the post and user tables.

Silver is stored as Parquet partitioned by ``query`` and ``process_date``
(the run label), under ``<lake>/posts`` and ``<lake>/users``. A job replaces
exactly the (query, process_date) partitions it covers and leaves the others
alone, so reruns and backfills are idempotent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions.columns import n_elements
from postlake.operators import flatten as fl
from postlake.plans.params import LATEST_EXTRACT_DATE_SQL, latest_date
from postlake.session import configure, fresh_dir
from postlake.sources.lake import read_json_pages, read_table
from postlake.sources.schemas import BRONZE_FILE_TYPE, SILVER_POSTS_TYPE, SILVER_USERS_TYPE
from postlake.sources.sinks import replace_partitions

SILVER_PARTITIONS = ("query", "process_date")


def read_silver(spark: SparkSession, lake: str, table: str = "posts") -> DataFrame:
    schema = SILVER_POSTS_TYPE if table == "posts" else SILVER_USERS_TYPE
    return spark.read.schema(schema).parquet(f"{lake}/{table}")


def write_silver(pages: DataFrame, lake: str) -> None:
    """Replace the silver partitions of every interval whose current copy is in ``pages``.

    ``pages`` must already be narrowed to current copies. Intervals whose
    current copy has no posts (or no users) get their partitions emptied. The
    per-interval element counts read only the nested ``id`` fields (nested
    column pruning) and give one small row per interval.
    """
    sizes = (
        pages.groupBy("query", F.col("extract_date").alias("process_date"))
        .agg(
            F.sum(n_elements("data.id")).alias("n_posts"),
            F.sum(n_elements("includes.users.id")).alias("n_users"),
        )
        .where((F.col("n_posts") == 0) | (F.col("n_users") == 0))
        .collect()
    )
    no_posts = [{c: r[c] for c in SILVER_PARTITIONS} for r in sizes if r["n_posts"] <= 0]
    no_users = [{c: r[c] for c in SILVER_PARTITIONS} for r in sizes if r["n_users"] <= 0]
    replace_partitions(fl.silver_posts(pages), f"{lake}/posts", SILVER_PARTITIONS, no_posts)
    replace_partitions(fl.silver_users(pages), f"{lake}/users", SILVER_PARTITIONS, no_users)


def bronze_to_silver(bronze: DataFrame, lake: str, day: dt.date | str) -> DataFrame:
    """Flatten the current copies of one interval label into silver.

    Returns the posts partition(s) of that label read back.
    """
    d = F.lit(day).cast("date")
    pages = fl.current_pages(bronze.where(F.col("extract_date") == d), materialize=True)
    write_silver(pages, lake)
    return read_silver(bronze.sparkSession, lake).where(F.col("process_date") == d)


def backfill_silver(bronze: DataFrame, lake: str) -> DataFrame:
    """Rebuild silver for every stored interval in one job; returns silver posts."""
    write_silver(fl.current_pages(bronze, materialize=True), lake)
    covered = bronze.select("query", F.col("extract_date").alias("process_date")).distinct()
    posts = read_silver(bronze.sparkSession, lake)
    return posts.join(covered, ["query", "process_date"], "left_semi").select(*posts.columns)


def bronze_folder_to_silver(spark: SparkSession, folder: str, lake: str) -> DataFrame:
    """Turn a folder of JSON Lines bronze files into silver posts and users.

    Files lie under ``query=.../extract_date=...`` with one response page per
    line. Only the partitions that the folder covers are replaced, so running again
    changes nothing. Returns the posts of these partitions.
    """
    pages = read_json_pages(spark, folder, BRONZE_FILE_TYPE)
    write_silver(pages, lake)
    covered = pages.select("query", F.col("extract_date").alias("process_date")).distinct()
    posts = read_silver(spark, lake)
    return posts.join(covered, list(SILVER_PARTITIONS), "left_semi").select(*posts.columns)


def run_bronze_folder_to_silver(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Silver from the bronze folder ``root``, as ``land_json_lines`` writes it."""
    configure(spark)
    return bronze_folder_to_silver(spark, root, lake or fresh_dir(spark, "silver"))


def run_flatten_posts(spark: SparkSession, root: str) -> DataFrame:
    return fl.flatten_posts(read_table(spark, root, "search_pages"))


def run_flatten_users(spark: SparkSession, root: str) -> DataFrame:
    return fl.flatten_users(read_table(spark, root, "search_pages"))


def run_page_post_ids(spark: SparkSession, root: str) -> DataFrame:
    return fl.page_post_ids(read_table(spark, root, "search_pages"))


def run_bronze_to_silver(spark: SparkSession, root: str, day: dt.date | None = None,
                         lake: str | None = None) -> DataFrame:
    configure(spark)
    day = day or latest_date(spark, root, "search_pages", "extract_date")
    return bronze_to_silver(read_table(spark, root, "search_pages"), lake or fresh_dir(spark, "silver"), day)


def run_backfill_silver(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    configure(spark)
    return backfill_silver(read_table(spark, root, "search_pages"), lake or fresh_dir(spark, "silver"))


_POST_COLS = (
    "d.author_id, d.conversation_id, d.created_at, d.id, d.in_reply_to_user_id, "
    "d.public_metrics.like_count as like_count, d.public_metrics.quote_count as quote_count, "
    "d.public_metrics.reply_count as reply_count, d.public_metrics.retweet_count as retweet_count, d.text"
)

FLATTEN_POSTS_SQL = f"""
select run_id, page_no, query, extract_date, {_POST_COLS}
from (select run_id, page_no, query, extract_date, unnest(data) as d from search_pages)
"""

FLATTEN_USERS_SQL = """
select run_id, page_no, query, extract_date, u.created_at, u.id, u.name, u.username
from (select run_id, page_no, query, extract_date, unnest(includes.users) as u from search_pages)
"""

PAGE_POST_IDS_SQL = """
select run_id, page_no, query, extract_date,
       coalesce(list_transform(data, lambda x: x.id), []::varchar[]) as post_ids,
       coalesce(len(data), 0)::int as n_posts
from search_pages
"""

CURRENT_COPIES_SQL = """
select query, extract_date, arg_max(run_id, (last_landed, run_id)) as run_id
from (select query, extract_date, run_id, max(landed_at) as last_landed
      from search_pages group by 1, 2, 3)
group by 1, 2
"""

_CURRENT_SILVER_SQL = f"""
with cur as ({CURRENT_COPIES_SQL}),
pages as (select s.* from search_pages s join cur using (query, extract_date, run_id) {{where}})
select {_POST_COLS}, query, extract_date as process_date
from (select query, extract_date, unnest(data) as d from pages)
"""

BRONZE_TO_SILVER_SQL = _CURRENT_SILVER_SQL.format(where=f"where s.extract_date = {LATEST_EXTRACT_DATE_SQL}")
BACKFILL_SILVER_SQL = _CURRENT_SILVER_SQL.format(where="")
