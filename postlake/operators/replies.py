"""Replies to the focal account and when the account answered them.

For each reply, the answer is the focal account's earliest post in the same
conversation strictly after the reply: an as-of lookup. It is computed
without pairing replies with focal posts:

1. Within one (conversation, UTC hour), replies and focal posts are ordered
   by time, latest first, and a running ``min`` over the rows before each
   reply gives the next focal post that hour (a linear, spillable window).
2. For answers in a later hour, the focal posts are first reduced to one row
   per (conversation, hour) (their earliest time); a window over those small
   per-conversation lists gives, for every hour, the earliest focal post in
   any later hour.

A long thread therefore never puts more than one of its hours into a window
partition, and no conversation produces reply x answer pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.columns import post_time, whole_seconds
from postlake.operators.dedup import latest_post_rows


def focal_response_times(posts: DataFrame, focal_id: str) -> DataFrame:
    kept = (
        latest_post_rows(posts, columns=("id", "author_id", "conversation_id", "in_reply_to_user_id", "created_at"))
        .withColumn("t", post_time("created_at"))
        .where(F.col("t").isNotNull())
    )
    fid = F.lit(focal_id)
    replies = kept.where(
        (F.col("in_reply_to_user_id") == fid) & F.col("author_id").isNotNull() & (F.col("author_id") != fid)
    ).select("id", "conversation_id", "t", F.lit(False).alias("is_focal"))
    focal = kept.where((F.col("author_id") == fid) & F.col("conversation_id").isNotNull()).select(
        F.lit(None).cast("string").alias("id"), "conversation_id", "t", F.lit(True).alias("is_focal")
    )
    rows = replies.unionByName(focal).withColumn("bucket", F.date_trunc("hour", "t"))

    # 1. Next focal post later the same hour. Latest first; at equal times the
    # reply sorts before the focal post, so a simultaneous post is not "after".
    same_bucket = (
        Window.partitionBy("conversation_id", "bucket")
        .orderBy(F.col("t").desc(), F.col("is_focal").asc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rows = rows.withColumn("_same_bucket", F.min(F.when(F.col("is_focal"), F.col("t"))).over(same_bucket))

    # 2. Earliest focal post in a later hour, from one row per (conversation, hour).
    focal_buckets = focal.groupBy("conversation_id", F.date_trunc("hour", "t").alias("bucket")).agg(
        F.min("t").alias("_first")
    )
    reply_buckets = replies.select("conversation_id", F.date_trunc("hour", "t").alias("bucket")).distinct()
    buckets = reply_buckets.join(focal_buckets, ["conversation_id", "bucket"], "full")
    later = (
        Window.partitionBy("conversation_id")
        .orderBy(F.col("bucket").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_bucket = buckets.withColumn("_later_bucket", F.min("_first").over(later)).select(
        "conversation_id", "bucket", "_later_bucket"
    )

    answered = (
        rows.where(~F.col("is_focal"))
        .join(next_bucket, ["conversation_id", "bucket"], "left")
        .select(
            "id", "conversation_id", F.col("t").alias("replied_at"),
            F.when(F.col("conversation_id").isNotNull(), F.coalesce("_same_bucket", "_later_bucket")).alias(
                "answered_at"
            ),
        )
    )
    return answered.withColumn("response_seconds", whole_seconds("answered_at", "replied_at"))


def unanswered_replies(posts: DataFrame, focal_id: str) -> DataFrame:
    times = focal_response_times(posts, focal_id)
    per_day = times.groupBy(F.to_date("replied_at").alias("reply_date")).agg(
        F.count(F.lit(1)).alias("n_replies"),
        F.count("answered_at").alias("n_answered"),
    )
    return per_day.withColumn("n_unanswered", F.col("n_replies") - F.col("n_answered"))


def conversation_depth_report(posts: DataFrame, focal_id: str) -> DataFrame:
    """Per conversation, the distinct accounts that replied to the focal account and to others."""
    author, target = F.col("author_id"), F.col("in_reply_to_user_id")
    replier = F.when((author != target) & (author != F.lit(focal_id)), author)
    return posts.where(F.col("conversation_id").isNotNull()).groupBy("conversation_id").agg(
        F.count_distinct(F.when(target == F.lit(focal_id), replier)).alias("n_to_focal"),
        F.count_distinct(F.when(target != F.lit(focal_id), replier)).alias("n_to_others"),
    )
