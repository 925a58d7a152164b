"""Row selections and orderings over silver posts.

Filters are plain column predicates so Catalyst pushes them into the Parquet
scan (``PushedFilters``), and a filter on ``process_date`` prunes partitions
when silver is stored partitioned by it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.columns import interval_date, mentions_word, post_time

POST_COLUMNS = (
    "author_id", "conversation_id", "created_at", "id", "in_reply_to_user_id",
    "like_count", "quote_count", "reply_count", "retweet_count", "text", "query", "process_date",
)


def posts_for_process_date(posts: DataFrame, day: dt.date | str) -> DataFrame:
    return posts.where(F.col("process_date") == F.lit(day).cast("date"))


def account_posts(posts: DataFrame, account_id: str) -> DataFrame:
    return posts.where(F.col("author_id") == F.lit(account_id))


def posts_in_time_range(posts: DataFrame, start=None, end=None) -> DataFrame:
    """Rows whose post time is in [start, end); either bound may be omitted."""
    t = post_time("created_at")
    cond = t.isNotNull()
    if start is not None:
        cond = cond & (t >= F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (t < F.lit(end).cast("timestamp"))
    return posts.where(cond)


def keyword_posts(posts: DataFrame, term: str) -> DataFrame:
    return posts.where(mentions_word("text", term))


def rank_posts_by_likes(posts: DataFrame) -> DataFrame:
    """Most liked first. Ties are ordered by id, so many posts with equal likes still spread over tasks."""
    return posts.select("id", "like_count", "author_id", "process_date").orderBy(
        F.col("like_count").desc_nulls_last(), "id"
    )


def first_posts(posts: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows under a total order, most liked first.

    ``orderBy`` + ``limit`` runs as a per-partition top-n followed by one
    merge of at most ``n`` rows per partition.
    """
    rest = [c for c in posts.columns if c not in ("like_count", "id", "process_date")]
    order = [
        F.col("like_count").desc_nulls_last(),
        F.col("id").asc_nulls_first(),
        F.col("process_date").asc_nulls_first(),
        *[F.col(c).asc_nulls_first() for c in rest],
    ]
    return posts.orderBy(*order).limit(n).select("id", "process_date", "like_count", "author_id", "text")


def assign_interval(posts: DataFrame) -> DataFrame:
    """Label each row with the 09:00-to-09:00 UTC run interval of its post time."""
    labelled = posts.select(
        "id", "process_date", "created_at",
        post_time("created_at").alias("post_time"),
        interval_date("created_at").alias("interval_date"),
    )
    return labelled.withColumn("is_late", F.col("interval_date") < F.col("process_date"))


def authors_of_posts(posts: DataFrame, accounts: DataFrame, day: dt.date | str) -> DataFrame:
    """Distinct profiles, on one run date, of the accounts that wrote that date's posts."""
    d = F.lit(day).cast("date")
    authors = posts.where((F.col("process_date") == d) & F.col("author_id").isNotNull()).select(
        F.col("author_id").alias("id")
    )
    profiles = accounts.where(F.col("process_date") == d).select("id", "created_at", "name", "username")
    return profiles.join(authors, "id", "left_semi").distinct()
