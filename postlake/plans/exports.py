"""Exports and maintenance of silver posts.

Each export writes through Spark's committer and returns the written files
read back with the declared schema, so the caller sees exactly what landed.
File layout is controlled with the usual Spark tools: ``repartitionById``
(rows placed by number, even files), ``coalesce(n)`` (merge without a shuffle) and
``repartition(key)`` + ``partitionBy`` (one file per key).
"""

from __future__ import annotations

import datetime as dt
import logging
import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from postlake.functions.columns import EVENT_DATE_SQL, event_date, id_bucket, post_time, sql
from postlake.functions.packing import pack_rows, unpack_rows
from postlake.session import configure, cut_lineage, fresh_dir
from postlake.sources.lake import read_table
from postlake.sources.schemas import SILVER_POSTS_TYPE
from postlake.sources.sinks import export_csv, publish_json

logger = logging.getLogger(__name__)

# Default number of files of a spread export.
SPREAD_FILES = 4
# Rows of a file that is ordered by two columns, and ranges of each column.
CURVE_FILE_ROWS = 1_000_000
_CURVE_RANGES = 1024
# Place of a cell on the Hilbert curve: which quarter it is in, then the same within that quarter, turned.
_HILBERT = """
aggregate(
  transform(sequence(10, 0), i -> shiftleft(1, i)),
  named_struct('x', int(author_range), 'y', int(time_range), 'place', 0L),
  (c, half) -> named_struct(
    'x', if((c.y & half) > 0, c.x, if((c.x & half) > 0, 2047 - c.y, c.y)),
    'y', if((c.y & half) > 0, c.y, if((c.x & half) > 0, 2047 - c.x, c.x)),
    'place', c.place + bigint(half) * half * (if((c.x & half) > 0, 3, 0) ^ if((c.y & half) > 0, 1, 0))),
  c -> c.place)
"""


def export_by_event_date(posts: DataFrame, dest: str) -> DataFrame:
    """Rewrite posts as JSON Lines partitioned by the post's own creation date.

    Rows are grouped by date before the write, and a busy day is still written
    by several tasks. Rows without a valid
    time land in the null-date directory.
    """
    dated = posts.withColumn("created_date", event_date("created_at"))
    return publish_json(dated, dest, mode="overwrite", partition_by=("created_date",)).select(*dated.columns)


def export_spread(posts: DataFrame, dest: str, n: int = SPREAD_FILES) -> DataFrame:
    """Exactly ``n`` files whose row counts differ by at most one.

    Rows are numbered across input partitions: each row's place in its partition
    plus the rows of all partitions before it. The number decides the file. With
    fewer than ``n`` rows, each row gets its own file. Rows are written with
    their places before they are counted, as a query behind ``posts`` may deal
    its rows over partitions differently each time it runs. They travel packed, as
    each file has one writer, which takes in its whole share of the table.
    """
    if n < 1:
        raise ValueError("n must be positive")
    # The lower 33 bits of Spark's increasing id are the row's place in its partition.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    rows = cut_lineage(
        posts.select(F.struct("*").alias("row"), F.spark_partition_id().alias("part"), place.alias("place")), "spread"
    )
    sizes = rows.groupBy("part").agg(F.count(F.lit(1)).alias("n_rows"))
    before = F.sum("n_rows").over(Window.orderBy("part")) - F.col("n_rows")
    numbered = rows.join(sizes.select("part", before.alias("before")), "part")
    packs = pack_rows(numbered.withColumn("file", ((F.col("before") + F.col("place")) % n).cast("int")))
    return publish_json(unpack_rows(packs.repartitionById(n, "file"), posts.schema), dest)


def export_compact(posts: DataFrame, dest: str, n: int = 1) -> DataFrame:
    """At most ``n`` files.

    Rows are brought together by a shuffle, so that the table is still read by as
    many tasks as it has parts.
    """
    if n < 1:
        raise ValueError("n must be positive")
    return publish_json(posts.repartition(n), dest)


def export_clustered(posts: DataFrame, dest: str) -> DataFrame:
    """One file per creation date: every row of a date in the same file.

    Rows are hash-partitioned by creation date, so each date is handled by one
    task, which writes it to one file under ``created_date=...``. That puts a
    whole day in one task by design; use ``export_by_event_date`` when days are
    large. The date only decides placement and is not stored in the files.
    """
    spark = posts.sparkSession
    key = event_date("created_at").alias("created_date")
    placed = posts.withColumn("created_date", key).repartition("created_date")
    placed.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("created_date").json(dest)
    return spark.read.schema(posts.schema).option("recursiveFileLookup", "true").json(dest)


def curve_position(posts: DataFrame) -> DataFrame:
    """``posts`` with ``place``: where a row lies on a curve through authors and times at once.

    Authors (in the order of their ids as text) and times are each cut into up to
    1,024 ranges with about as many rows. A Hilbert curve through the grid of ranges
    never jumps, so any stretch of it covers little of both. Rows without an author or a
    valid time have a range of their own.
    """
    # The first seven bytes of an id as a number.
    first = F.rpad(F.substring(F.col("author_id").cast("binary"), 1, 7), 7, F.lit(b"\0"))
    numbers = {"author": F.conv(F.hex(first), 16, 10).cast("double"), "time": F.unix_seconds(post_time("created_at")).cast("double")}
    shares = [i / _CURVE_RANGES for i in range(1, _CURVE_RANGES)]
    cuts = posts.agg(*(F.percentile_approx(n, shares, 10 * _CURVE_RANGES).alias(c) for c, n in numbers.items())).first()
    rows = posts.select(F.struct("*").alias("row"), *(n.alias(c) for c, n in numbers.items()))
    for c in numbers:
        splits = [float("-inf"), *sorted(set(cuts[c] or [])), float("inf")]
        rows = Bucketizer(splits=splits, inputCol=c, outputCol=f"{c}_range", handleInvalid="keep").transform(rows)
    return rows.select("row.*", F.expr(_HILBERT).alias("place"))


def export_curve(posts: DataFrame, dest: str, rows_per_file: int = CURVE_FILE_ROWS) -> DataFrame:
    """Parquet files that a filter on the author and a filter on the time can both skip.

    Files follow a curve through both columns and hold at most ``rows_per_file``
    rows, so each covers a small part of both. An author with very many posts goes on
    over several files.
    """
    n = max(1, math.ceil(posts.count() / rows_per_file))
    order = ["place", "author_id", "created_at", "id"]
    placed = curve_position(posts).repartitionByRange(n, *order).sortWithinPartitions(*order)
    placed.drop("place").write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).parquet(dest)
    return posts.sparkSession.read.schema(posts.schema).parquet(dest)


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per Spark partition, counted on the executors (empty partitions are absent)."""
    return df.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count(F.lit(1)).alias("n_rows"))


def session_views(spark: SparkSession) -> list[str]:
    """Names of the session's temporary views."""
    return [r.viewName for r in spark.sql("SHOW VIEWS").where("isTemporary").collect()]


def like_total_sql(posts: DataFrame, view: str = "silver_posts") -> DataFrame:
    """Total likes through a named SQL view, as an analyst would query it.

    The session's views are listed in the log.
    """
    spark = posts.sparkSession
    posts.createOrReplaceTempView(view)
    views = session_views(spark)
    logger.info("views of this session: %s", ", ".join(views))
    if view not in views:
        raise RuntimeError(f"view {view} was not registered")
    return spark.sql(
        f"SELECT CAST(SUM(like_count) AS BIGINT) AS total_likes, COUNT(*) AS n_rows, "
        f"COUNT(*) - COUNT(like_count) AS n_null FROM `{view}`"
    )


MERGED_COLUMNS = (
    "author_id", "conversation_id", "created_at", "id", "in_reply_to_user_id",
    "like_count", "quote_count", "reply_count", "retweet_count", "text", "query", "first_seen", "last_seen",
)
_COUNTERS = ("like_count", "retweet_count", "reply_count", "quote_count")
_TEXTS = ("text", "query", "created_at", "author_id", "conversation_id", "in_reply_to_user_id")
# A row's rank among those of its id, then what the table keeps of it. Smallest first:
# newest partition, highest counters (nulls last), smallest texts and ids (nulls first).
_RANKED = (
    "struct(-unix_date({seen}) as newest, "
    + ", ".join(f"{c} is null as no_{c}, -{c} as most_{c}" for c in _COUNTERS)
    + f", {', '.join(_TEXTS)}, struct({', '.join(_COUNTERS)}) as counters) as ranked"
)
_KEPT = [f"ranked.{'counters.' if c in _COUNTERS else ''}{c}" for c in MERGED_COLUMNS if c in _COUNTERS + _TEXTS]


def _best_rows(rows: DataFrame) -> DataFrame:
    """One row per id of rows that have been seen from ``first_seen`` to ``last_seen``."""
    ranked = rows.selectExpr("id", _RANKED.format(seen="last_seen"), "first_seen", "last_seen")
    best = ranked.groupBy("id").agg(F.expr("min(ranked) as ranked"), F.expr("min(first_seen) as first_seen"), F.expr("max(last_seen) as last_seen"))
    return best.selectExpr("id", *_KEPT, "first_seen", "last_seen").select(*MERGED_COLUMNS)


def _as_seen(batch: DataFrame) -> DataFrame:
    """Silver rows with an id in the columns of the current-state table."""
    dates = {"first_seen": F.col("process_date"), "last_seen": F.col("process_date")}
    return batch.where("id is not null").withColumns(dates).select(*MERGED_COLUMNS)


def merge_posts(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` (silver rows) into ``current`` (one row per id).

    Both sides become candidate rows per id; the winner is chosen with the
    merge order, and first/last seen dates are combined. Applying a batch
    twice, or all batches at once, gives the same table.
    """
    rows = _as_seen(batch)
    return _best_rows(rows if current is None else rows.union(current.select(*MERGED_COLUMNS)))


def _stored(spark: SparkSession, table: str) -> DataFrame | None:
    """The table's files as they are: merged rows, and ``added`` ones that still await their merge."""
    try:
        found = spark.read.parquet(table)
    except AnalysisException as err:
        if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
    return spark.read.schema(f"{found.select(*MERGED_COLUMNS).schema.toDDL()}, added boolean, bucket string").parquet(table)


def merge_into(table: str, batch: DataFrame, known: dict[str, tuple[int, int]] | None = None) -> None:
    """Upsert silver rows into the current-state table at ``table``.

    Only the id buckets the batch touches change. Rows are added to a bucket until
    they are as many as its merged ones; then the bucket is merged and rewritten.
    So a row is rewritten a few times at most, however many batches follow, and
    ``read_current`` never has more than twice the rows to go through. New files
    replace those of their buckets when all of them are written (dynamic partition
    overwrite). Applying the same batch again changes nothing in what is read.

    ``known`` has the merged and the added rows of buckets and is kept up to date. Given
    again with the next batch, it saves counting buckets that weren't rewritten since.
    """
    known = {} if known is None else known
    rows = _as_seen(batch).withColumn("bucket", id_bucket("id"))
    new = {r.bucket: r["count"] for r in rows.groupBy("bucket").count().collect()}
    current = _stored(batch.sparkSession, table)
    uncounted = [b for b in new if b not in known]
    if current is not None and uncounted:
        some = current.where(F.col("bucket").isin(uncounted))
        for r in some.groupBy("bucket").agg(F.count("*").alias("n"), F.count_if("added").alias("added")).collect():
            known[r.bucket] = (r.n - r.added, r.added)
    merged = {}
    for b in new:
        merged[b], added = known.pop(b, (0, 0))
        new[b] += added
    full = F.col("bucket").isin([b for b in new if new[b] >= merged[b]])
    if any(new[b] < merged[b] for b in new):
        rows.where(~full).withColumn("added", F.lit(True)).write.mode("append").partitionBy("bucket").parquet(table)
    if any(new[b] >= merged[b] for b in new):
        every = rows.where(full).drop("bucket")
        if current is not None:
            every = every.union(current.where(full).select(*MERGED_COLUMNS))
        best = _best_rows(every).withColumns({"added": F.lit(False), "bucket": id_bucket("id")})
        best.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(table)
    known.update({b: (merged[b], new[b]) for b in new if new[b] < merged[b]})


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """One row per id, whether its latest rows have been merged in the files or not."""
    return _best_rows(_stored(spark, table))


def merge_partitions(posts: DataFrame, table: str, days: list[dt.date]) -> DataFrame:
    """Apply silver partitions oldest first into the current-state table at ``table``.

    Posts are first laid out by run date, so that each merge reads its own rows only.
    """
    spark = posts.sparkSession
    by_day = fresh_dir(spark, "posts-by-run")
    posts.where(F.col("process_date").isin(list(days))).write.partitionBy("process_date").parquet(by_day)
    stored = spark.read.schema(posts.schema).parquet(by_day)
    known: dict[str, tuple[int, int]] = {}
    for day in sorted(days):
        merge_into(table, stored.where(F.col("process_date") == F.lit(day)), known)
    return read_current(spark, table)


def run_export_posts_csv(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    return export_csv(read_table(spark, root, "posts"), dest or fresh_dir(spark, "posts-csv"))


def run_export_by_event_date(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    return export_by_event_date(read_table(spark, root, "posts"), dest or fresh_dir(spark, "posts-by-date"))


def run_export_spread(spark: SparkSession, root: str, n: int = SPREAD_FILES, dest: str | None = None):
    return export_spread(read_table(spark, root, "posts"), dest or fresh_dir(spark, "posts-spread"), n)


def run_export_compact(spark: SparkSession, root: str, n: int = 1, dest: str | None = None):
    return export_compact(read_table(spark, root, "posts"), dest or fresh_dir(spark, "posts-compact"), n)


def run_export_clustered(spark: SparkSession, root: str, dest: str | None = None):
    return export_clustered(read_table(spark, root, "posts"), dest or fresh_dir(spark, "posts-clustered"))


def run_export_curve(spark: SparkSession, root: str, rows_per_file: int = CURVE_FILE_ROWS, dest: str | None = None):
    """Silver posts in files that filters on the author or on the time skip."""
    return export_curve(read_table(spark, root, "posts"), dest or fresh_dir(spark, "posts-curve"), rows_per_file=rows_per_file)


def run_partition_profile(spark: SparkSession, root: str) -> DataFrame:
    return partition_profile(read_table(spark, root, "posts"))


def run_like_total_sql(spark: SparkSession, root: str) -> DataFrame:
    return like_total_sql(read_table(spark, root, "posts"))


def run_merge_current_posts(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge the silver partitions, oldest first, into a current-state table."""
    configure(spark)
    posts = read_table(spark, root, "posts")
    days = [r[0] for r in posts.select("process_date").distinct().collect()]
    return merge_partitions(posts, table or fresh_dir(spark, "current-posts"), days)


EXPORT_POSTS_CSV_SQL = "select * from posts"
EXPORT_SPREAD_SQL = "select * from posts"
EXPORT_COMPACT_SQL = "select * from posts"
EXPORT_CURVE_SQL = "select * from posts"
EXPORT_CLUSTERED_SQL = "select * from posts"
EXPORT_BY_EVENT_DATE_SQL = f"select *, {sql(EVENT_DATE_SQL, 'created_at')} as created_date from posts"

LIKE_TOTAL_SQL_SQL = """
select sum(like_count)::bigint as total_likes, count(*)::bigint as n_rows,
       (count(*) - count(like_count))::bigint as n_null
from posts
"""

MERGE_CURRENT_POSTS_SQL = """
with r as (
  select *, row_number() over (partition by id order by process_date desc,
           like_count desc nulls last, retweet_count desc nulls last, reply_count desc nulls last,
           quote_count desc nulls last, text asc nulls first, query asc nulls first,
           created_at asc nulls first, author_id asc nulls first, conversation_id asc nulls first,
           in_reply_to_user_id asc nulls first) as rn,
         min(process_date) over (partition by id) as first_seen,
         max(process_date) over (partition by id) as last_seen
  from posts where id is not null)
select author_id, conversation_id, created_at, id, in_reply_to_user_id, like_count, quote_count,
       reply_count, retweet_count, text, query, first_seen, last_seen
from r where rn = 1
"""


def rewrite_partition(spark: SparkSession, posts_path: str, day: dt.date | str,
                      partition_by: tuple[str, ...] = ("query", "process_date")) -> DataFrame:
    """Drop exact duplicate rows from one run date of a partitioned silver table.

    The run date's rows are de-duplicated (all columns, nulls equal), staged in
    the shared checkpoint folder, and written back with dynamic partition
    overwrite, which replaces only that date's partitions; every other
    partition keeps its files. Returns the whole table after the rewrite.
    Running it again changes nothing.
    """
    configure(spark)
    d = F.lit(day).cast("date")
    table = spark.read.schema(SILVER_POSTS_TYPE).parquet(posts_path)
    cleaned = cut_lineage(table.where(F.col("process_date") == d).distinct())
    (
        cleaned.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(posts_path)
    )
    return spark.read.schema(SILVER_POSTS_TYPE).parquet(posts_path)
