"""Trees of replies within conversations.

A reply names an account, not a post. It answers the newest earlier post of that
account in the same conversation. Finding it compares posts within one hour of one
account and conversation, and then whole hours by a summary each, so a thread
that spans the whole lake is spread over many tasks.

Depth, root and number of posts below come from pointers that jump twice as far
in each round, so a thread as deep as a million posts takes twenty rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.columns import post_time
from postlake.operators.dedup import latest_post_rows
from postlake.session import cut_lineage

_HOUR = 3_600_000_000


def answered_posts(posts: DataFrame) -> DataFrame:
    """Each post (unique ids) with the post that it answers: conversation_id, id, parent_id.

    ``posts`` has conversation_id, id, author_id, in_reply_to_user_id and the
    instant ``at`` in microseconds. Of several posts of one instant the one with the
    greatest id is answered.
    """
    key = ["conversation_id", "account", "hour"]
    hour = F.floor(F.col("at") / _HOUR).alias("hour")
    written = posts.select(
        "conversation_id", F.col("author_id").alias("account"), hour, "at", "id", F.struct("at", "id").alias("post")
    )
    asking = posts.where("in_reply_to_user_id is not null and id <> conversation_id").select(
        "conversation_id", F.col("in_reply_to_user_id").alias("account"), hour, "at", "id", F.lit(None).alias("post")
    )
    events = written.where("account is not null").unionByName(asking)
    before = Window.partitionBy(*key).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    within = events.withColumn("same_hour", F.max("post").over(before)).where("post is null")
    hours = events.groupBy(*key).agg(F.max("post").alias("newest"))
    earlier = Window.partitionBy("conversation_id", "account").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(*key, F.max("newest").over(earlier).alias("earlier_hour"))
    found = within.join(hours, key).select("id", F.coalesce("same_hour", "earlier_hour")["id"].alias("parent_id"))
    return posts.select("conversation_id", "id").join(found, "id", "left").select("conversation_id", "id", "parent_id")


def reply_tree(posts: DataFrame) -> DataFrame:
    """Every post with a valid time and a conversation in its tree of replies.

    Returns conversation_id, id, parent_id, root_id, depth (0 for roots) and
    n_below, the number of posts that lead to this one. Of rows with the same id
    the latest load counts.
    """
    columns = ("id", "author_id", "conversation_id", "in_reply_to_user_id", "created_at")
    kept = latest_post_rows(posts, columns=columns).withColumn("at", F.unix_micros(post_time("created_at")))
    kept = cut_lineage(kept.where("at is not null and conversation_id is not null"), "thread-posts")
    tree = cut_lineage(answered_posts(kept), "answered-posts")
    # Where each post's pointer is, how many steps away, and how many posts are less than ``step`` steps below (itself included).
    state = tree.select(
        "id", F.coalesce("parent_id", "id").alias("far"), F.col("parent_id").isNotNull().cast("int").alias("steps"), F.lit(1).cast("long").alias("size")
    )
    step = 1
    while True:
        state = cut_lineage(state, "thread-pointers")
        moving = state.where(F.col("steps") == step)
        if moving.isEmpty():
            break
        target = state.select(F.col("id").alias("far"), F.col("far").alias("next"), F.col("steps").alias("more"))
        jumped = moving.join(target, "far").select("id", "next", "more")
        below = moving.groupBy(F.col("far").alias("id")).agg(F.sum("size").alias("added"))
        state = state.join(jumped, "id", "left").join(below, "id", "left").select(
            "id", F.coalesce("next", "far").alias("far"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            (F.col("size") + F.coalesce("added", F.lit(0))).alias("size"),
        )
        step *= 2
    return tree.join(state, "id").select(
        "conversation_id", "id", "parent_id", F.col("far").alias("root_id"), F.col("steps").alias("depth"), (F.col("size") - 1).alias("n_below")
    )
