"""Streaming jobs of the lake.

Every job reads a lake table as a file stream (new files are new
micro-batches), keeps its progress in a checkpoint folder and can be stopped
and restarted at any point. ``trigger(availableNow=True)`` processes what has
landed and stops, which is how a scheduled run uses them; a long-running
deployment would use a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from postlake.functions.columns import INTERVAL_DATE_SQL, POST_TIME_SQL, interval_date, post_time, sql
from postlake.operators import flatten, sessions
from postlake.operators.dedup import keep_first
from postlake.plans.gold import DAILY_ENGAGEMENT_POSTS_SQL
from postlake.plans.params import focal_account
from postlake.plans.silver import BACKFILL_SILVER_SQL, read_silver, write_silver
from postlake.session import configure, cut_lineage, fresh_dir
from postlake.sources.lake import read_stream, read_table, table_path
from postlake.sources.schemas import SILVER_POSTS_TYPE
from postlake.streaming.engagement import continuous_engagement
from postlake.streaming.incremental import (
    BatchLog,
    KeyedState,
    keyed_batch_handler,
    read_parquet_or_none,
    run_to_end,
    start_continuous,
)


def _finish(result: DataFrame | None, empty: DataFrame) -> DataFrame:
    return empty if result is None else result.select(*empty.columns)


def stream_interval_counts(spark: SparkSession, root: str, state_dir: str, **source_options) -> DataFrame:
    """Distinct posts and rows per (term, run interval), fed by silver as it lands."""
    state = KeyedState(state_dir)
    keys = ("query", "interval_date")

    def prepare(batch: DataFrame) -> DataFrame:
        return batch.select("query", interval_date("created_at").alias("interval_date"), "id")

    def recompute(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(
            F.count_distinct("id").alias("n_posts"), F.count(F.lit(1)).alias("n_rows")
        )

    run_to_end(
        read_stream(spark, root, "posts", **source_options),
        keyed_batch_handler(state, prepare, recompute, F.col("interval_date")),
        state.checkpoint,
    )
    empty = spark.createDataFrame([], "query string, interval_date date, n_posts bigint, n_rows bigint")
    return _finish(read_parquet_or_none(spark, state.parts), empty)


def stream_focal_replies(spark: SparkSession, root: str, state_dir: str, **source_options) -> DataFrame:
    """Per tracked term and interval label: distinct posts and replies to the term's own account.

    The stream of bronze pages is joined with the (static, small) watchlist;
    pages of terms not tracked drop out.
    """
    state = KeyedState(state_dir)
    keys = ("query", "extract_date")
    watchlist = read_table(spark, root, "watchlist").select("query", "focal_account_id")

    def prepare(batch: DataFrame) -> DataFrame:
        posts = batch.join(watchlist, "query").select(
            "query", "extract_date", "focal_account_id", F.explode_outer("data").alias("p")
        )
        return posts.select(
            "query", "extract_date", F.col("p.id").alias("id"),
            F.coalesce(F.col("p.in_reply_to_user_id") == F.col("focal_account_id"), F.lit(False)).alias(
                "is_reply"
            ),
        )

    def recompute(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(
            F.count_distinct("id").alias("n_posts"),
            F.count_distinct(F.when(F.col("is_reply"), F.col("id"))).alias("n_replies"),
        )

    run_to_end(
        read_stream(spark, root, "search_pages", **source_options),
        keyed_batch_handler(state, prepare, recompute, F.col("extract_date")),
        state.checkpoint,
    )
    empty = spark.createDataFrame([], "query string, extract_date date, n_posts bigint, n_replies bigint")
    return _finish(read_parquet_or_none(spark, state.parts), empty)


def author_sessions(spark: SparkSession, root: str, state_dir: str, parts: int = 16, **source_options) -> DataFrame:
    """Sessions per account, recomputed for the parts of accounts each micro-batch touches.

    Late posts are merged into the sessions they belong to: a touched account's
    sessions are rebuilt from all of its stored posts. ``parts`` can't change
    once a state folder is in use; a busy lake wants thousands.
    """
    state = KeyedState(state_dir)

    def prepare(batch: DataFrame) -> DataFrame:
        return batch.select("author_id", "id", post_time("created_at").alias("t")).where(
            F.col("author_id").isNotNull() & F.col("id").isNotNull() & F.col("t").isNotNull()
        )

    run_to_end(
        read_stream(spark, root, "posts", **source_options),
        keyed_batch_handler(
            state, prepare, sessions.sessions, F.pmod(F.xxhash64("author_id"), F.lit(parts))
        ),
        state.checkpoint,
    )
    empty = spark.createDataFrame(
        [], "author_id string, session_start timestamp, session_end timestamp, n_posts bigint"
    )
    return _finish(read_parquet_or_none(spark, state.parts), empty)


EMITTED = StructType([
    StructField("id", StringType()), StructField("first_landed_at", TimestampType()), StructField("run_id", LongType()),
    StructField("page_no", IntegerType()), StructField("query", StringType()), StructField("extract_date", DateType()),
    StructField("author_id", StringType()), StructField("created_at", StringType()),
])


def stream_dedup_posts(spark: SparkSession, root: str, state_dir: str, **source_options) -> DataFrame:
    """Emit each post id once, from its first stored occurrence.

    The ids seen so far have a table of their own next to the append-only output,
    so moving or trimming the output never brings an old id back.
    """
    out = f"{state_dir}/emitted"
    seen = BatchLog(f"{state_dir}/seen", StructType([StructField("id", StringType())]))
    order = ("first_landed_at", "run_id", "page_no", "pos")

    def handle(batch: DataFrame, batch_id: int) -> None:
        posts = batch.select(
            "landed_at", "run_id", "page_no", "query", "extract_date", F.posexplode("data").alias("pos", "p")
        ).where(F.col("p.id").isNotNull())
        rows = posts.select(
            F.col("p.id").alias("id"), F.col("landed_at").alias("first_landed_at"), "run_id", "page_no", "pos",
            "query", "extract_date", F.col("p.author_id").alias("author_id"), F.col("p.created_at").alias("created_at"),
        )
        first = cut_lineage(keep_first(rows, ["id"], [F.col(c) for c in order]).drop("pos"), "first-seen")
        new = first.join(seen.earlier(first, batch_id, "id"), "id", "left_anti")
        new.select(*EMITTED.names).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        seen.write(new.select("id"), batch_id, "id")

    run_to_end(read_stream(spark, root, "search_pages", **source_options), handle, f"{state_dir}/checkpoint")
    return _finish(read_parquet_or_none(spark, out), spark.createDataFrame([], EMITTED))


def _silver_handler(spark: SparkSession, root: str, lake: str):
    bronze_path = table_path(root, "search_pages", spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        touched = batch.select("query", "extract_date").distinct()
        dates = [r.extract_date for r in touched.select("extract_date").distinct().collect()]
        bronze = (
            spark_.read.parquet(bronze_path)
            .where(F.col("extract_date").isin(dates))
            .join(touched, ["query", "extract_date"], "left_semi")
        )
        write_silver(flatten.current_pages(bronze, materialize=True), lake)

    return handle


def start_incremental_silver(spark: SparkSession, root: str, lake: str, checkpoint: str, every: str = "1 minute",
                             **source_options):
    """Keep silver current continuously; returns the running streaming query."""
    configure(spark)
    return start_continuous(
        read_stream(spark, root, "search_pages", **source_options), _silver_handler(spark, root, lake), checkpoint, every
    )


def incremental_silver(spark: SparkSession, root: str, lake: str, checkpoint: str, **source_options) -> DataFrame:
    """Keep silver current from bronze pages read as a stream.

    Each micro-batch only tells which (query, extract_date) intervals received
    pages; those intervals are rebuilt from their current copy in bronze, so a
    re-landed interval replaces its earlier rows and an interval whose current
    copy is empty is emptied. Posts and users are rebuilt together.
    """
    run_to_end(read_stream(spark, root, "search_pages", **source_options), _silver_handler(spark, root, lake), checkpoint)
    if read_parquet_or_none(spark, f"{lake}/posts") is None:
        return spark.createDataFrame([], SILVER_POSTS_TYPE)
    return read_silver(spark, lake)


def run_stream_interval_counts(spark: SparkSession, root: str) -> DataFrame:
    return stream_interval_counts(spark, root, fresh_dir(spark, "stream-interval-counts"))


def run_stream_focal_replies(spark: SparkSession, root: str) -> DataFrame:
    return stream_focal_replies(spark, root, fresh_dir(spark, "stream-focal-replies"))


def run_author_sessions(spark: SparkSession, root: str) -> DataFrame:
    return author_sessions(spark, root, fresh_dir(spark, "author-sessions"))


def run_continuous_engagement(spark: SparkSession, root: str, focal_id: str | None = None) -> DataFrame:
    focal_id = focal_id or focal_account(spark, root)
    return continuous_engagement(spark, root, fresh_dir(spark, "continuous-engagement"), focal_id)


def run_stream_dedup_posts(spark: SparkSession, root: str) -> DataFrame:
    return stream_dedup_posts(spark, root, fresh_dir(spark, "stream-dedup-posts"))


def run_incremental_silver(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    base = fresh_dir(spark, "incremental-silver")
    return incremental_silver(spark, root, f"{base}/lake", f"{base}/checkpoint")


STREAM_INTERVAL_COUNTS_SQL = f"""
select query, {sql(INTERVAL_DATE_SQL, 'created_at')} as interval_date,
       count(distinct id)::bigint as n_posts, count(*)::bigint as n_rows
from posts group by 1, 2
"""

STREAM_FOCAL_REPLIES_SQL = """
with p as (
  select s.query, s.extract_date, w.focal_account_id as fid, unnest(s.data) as d
  from search_pages s join watchlist w on s.query = w.query),
k as (select distinct s.query, s.extract_date from search_pages s join watchlist w on s.query = w.query)
select k.query, k.extract_date, count(distinct p.d.id)::bigint as n_posts,
       count(distinct case when p.d.in_reply_to_user_id = p.fid then p.d.id end)::bigint as n_replies
from k left join p on k.query = p.query and k.extract_date = p.extract_date
group by 1, 2
"""

STREAM_DEDUP_POSTS_SQL = """
with p as (
  select landed_at, run_id, page_no, query, extract_date, unnest(data) as d,
         unnest(range(1, len(data) + 1)) as pos
  from search_pages),
r as (select *, row_number() over (partition by d.id order by landed_at, run_id, page_no, pos) as rn
      from p where d.id is not null)
select d.id as id, landed_at at time zone 'UTC' as first_landed_at, run_id, page_no, query, extract_date,
       d.author_id as author_id, d.created_at as created_at
from r where rn = 1
"""

AUTHOR_SESSIONS_SQL = f"""
with pts as (select distinct author_id, id, {sql(POST_TIME_SQL, 'created_at')} as t from posts
             where author_id is not null and id is not null and {sql(POST_TIME_SQL, 'created_at')} is not null),
g as (select *, case when lag(t) over w is null or t - lag(t) over w > interval 30 minute then 1 else 0 end as s
      from pts window w as (partition by author_id order by t)),
n as (select *, sum(s) over (partition by author_id order by t rows between unbounded preceding and current row)
             as sid from g)
select author_id, min(t) as session_start, max(t) as session_end, count(distinct id)::bigint as n_posts
from n group by author_id, sid
"""

CONTINUOUS_ENGAGEMENT_SQL = DAILY_ENGAGEMENT_POSTS_SQL
INCREMENTAL_SILVER_SQL = BACKFILL_SILVER_SQL
