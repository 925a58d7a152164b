"""Sessions of activity per account: posts separated by at most a gap.

A post continues the current session when it is at most ``gap`` after the
account's previous post, else it starts a new session. The computation never
orders a whole account's history in one window partition:

1. Within one (account, UTC hour) posts are ordered by time and a gap to
   the previous post of that hour marks a session start.
2. The first post of an hour needs the account's last post in an earlier
   hour; that comes from a per-(account, hour) summary (one row per active
   hour), ordered per account - a small window even for the busiest account.
3. Posts before the first start of their hour belong to the session carried
   over from earlier hours, taken from the same summary.

An hour of one account is the largest unit ever ordered in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SESSION_GAP = dt.timedelta(minutes=30)


def sessions(points: DataFrame, gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """Sessions from (author_id, id, t) rows; t is a timestamp.

    Returns author_id, session_start, session_end, n_posts.
    """
    gap_us = int(gap.total_seconds() * 1_000_000)
    pts = (
        points.where(F.col("author_id").isNotNull() & F.col("id").isNotNull() & F.col("t").isNotNull())
        .select("author_id", "id", "t")
        .distinct()
        .withColumn("bucket", F.date_trunc("hour", "t"))
    )
    in_bucket = Window.partitionBy("author_id", "bucket").orderBy("t")
    prev_t = F.lag("t").over(in_bucket)
    pts = pts.withColumn(
        "_gap_start", prev_t.isNotNull() & (F.unix_micros("t") - F.unix_micros(prev_t) > gap_us)
    ).withColumn("_first_in_bucket", prev_t.isNull())

    buckets = pts.groupBy("author_id", "bucket").agg(F.min("t").alias("_min_t"), F.max("t").alias("_max_t"))
    by_bucket = Window.partitionBy("author_id").orderBy("bucket")
    buckets = buckets.withColumn("_prev_bucket_max", F.lag("_max_t").over(by_bucket)).withColumn(
        "_bucket_opens",
        F.col("_prev_bucket_max").isNull()
        | (F.unix_micros("_min_t") - F.unix_micros("_prev_bucket_max") > gap_us),
    )

    pts = pts.join(buckets.select("author_id", "bucket", "_bucket_opens"), ["author_id", "bucket"])
    pts = pts.withColumn(
        "_start", F.col("_gap_start") | (F.col("_first_in_bucket") & F.col("_bucket_opens"))
    )
    running = in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    pts = pts.withColumn("_open", F.max(F.when(F.col("_start"), F.col("t"))).over(running))

    # Last session start of each bucket, carried forward to later buckets.
    last_start = pts.groupBy("author_id", "bucket").agg(F.max(F.when(F.col("_start"), F.col("t"))).alias("_ls"))
    carried = last_start.withColumn(
        "_carried",
        F.last("_ls", ignorenulls=True).over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)),
    ).select("author_id", "bucket", "_carried")
    pts = pts.join(carried, ["author_id", "bucket"]).withColumn(
        "session_start", F.coalesce("_open", "_carried")
    )
    return pts.groupBy("author_id", "session_start").agg(
        F.max("t").alias("session_end"),
        F.count_distinct("id").alias("n_posts"),
    )
