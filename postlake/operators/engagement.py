"""Daily engagement with a focal account (the gold table).

For every creation day: distinct posts, distinct conversations, how much the
day's posts took part in the focal account's conversations, and how many
replied to the focal account.

Two counting modes:

* ``pairs`` counts joined pairs, the historical gold definition: a post is
  matched with *every* row written by the focal account in the same
  conversation (any date), so duplicate rows on either side multiply the sums.
* ``posts`` first keeps one row per post id and counts each post at most once.

The pair sums are computed without materialising the pairs: the focal
account's rows are first counted per conversation (one row per key), and each
post is joined to that count. The join is many-to-one on ``conversation_id``;
adaptive execution broadcasts the per-conversation counts when they are small
at run time and otherwise keeps a sort-merge join whose skewed partitions
(a very long thread) it splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.columns import event_date, weekday
from postlake.operators.dedup import latest_post_rows

# Post columns the engagement counts read.
ENGAGEMENT_COLUMNS = ("id", "author_id", "conversation_id", "in_reply_to_user_id", "created_at")

def focal_conversation_counts(posts: DataFrame, focal_id: str) -> DataFrame:
    """Rows written by the focal account, counted per conversation."""
    return (
        posts.where((F.col("author_id") == F.lit(focal_id)) & F.col("conversation_id").isNotNull())
        .groupBy("conversation_id")
        .agg(F.count(F.lit(1)).alias("focal_rows"))
    )


def focal_conversation_pairs(posts: DataFrame, focal_id: str) -> DataFrame:
    """Each post paired with every focal post of its conversation by another author.

    A left join: posts without a partner (including the focal account's own
    posts and rows with a null author or conversation) appear once with null
    focal columns. Duplicates on either side multiply the pairs.
    """
    p = posts.select("id", "author_id", "conversation_id", "created_at", "in_reply_to_user_id")
    f = posts.where(F.col("author_id") == F.lit(focal_id)).select(
        F.col("conversation_id").alias("focal_conversation_id"),
        F.col("id").alias("focal_post_id"),
        F.col("created_at").alias("focal_created_at"),
    )
    cond = (
        (p["conversation_id"] == f["focal_conversation_id"])
        & p["author_id"].isNotNull()
        & (p["author_id"] != F.lit(focal_id))
    )
    return p.join(f, cond, "left").drop("focal_conversation_id")


def daily_engagement_pairs(posts: DataFrame, focal_id: str) -> DataFrame:
    """Gold rows counted as joined pairs (duplicates raise the sums)."""
    counts = focal_conversation_counts(posts, focal_id)
    rows = posts.select(
        "id", "author_id", "conversation_id", "in_reply_to_user_id",
        event_date("created_at").alias("created_date"),
    )
    joined = rows.join(counts, "conversation_id", "left")
    other_author = F.col("author_id").isNotNull() & (F.col("author_id") != F.lit(focal_id))
    m = F.when(other_author, F.coalesce(F.col("focal_rows"), F.lit(0))).otherwise(F.lit(0))
    replies = F.when(F.col("in_reply_to_user_id") == F.lit(focal_id), F.greatest(m, F.lit(1))).otherwise(0)
    return finish_gold(
        joined.groupBy("created_date").agg(
            F.count_distinct("id").alias("n_posts"),
            F.count_distinct("conversation_id").alias("n_conversation"),
            F.sum(m.cast("bigint")).alias("focal_conversation"),
            F.sum(replies.cast("bigint")).alias("reply_focal"),
        )
    )


def engagement_pairs_per_term(posts: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Pairs-mode engagement of every tracked term's own posts with its own account."""
    tracked = posts.join(watchlist.select("query", "focal_account_id"), "query")
    focal = F.col("focal_account_id")
    counts = (
        tracked.where((F.col("author_id") == focal) & F.col("conversation_id").isNotNull())
        .groupBy("query", "conversation_id")
        .agg(F.count(F.lit(1)).alias("focal_rows"))
    )
    pairs = F.when(F.col("author_id") != focal, F.coalesce("focal_rows", F.lit(0))).otherwise(0)
    replies = F.when(F.col("in_reply_to_user_id") == focal, F.greatest(pairs, F.lit(1))).otherwise(0)
    rows = tracked.withColumn("created_date", event_date("created_at")).join(counts, ["query", "conversation_id"], "left")
    return finish_gold(
        rows.groupBy("query", "created_date").agg(
            F.count_distinct("id").alias("n_posts"),
            F.count_distinct("conversation_id").alias("n_conversation"),
            F.sum(pairs).alias("focal_conversation"),
            F.sum(replies).alias("reply_focal"),
        ),
        leading=("query",),
    )


def _focal_flagged(kept: DataFrame, focal_id: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """Kept posts with ``in_focal`` set when their conversation has a focal post."""
    focal_conv = (
        kept.where((F.col("author_id") == F.lit(focal_id)) & F.col("conversation_id").isNotNull())
        .select(*keys, "conversation_id")
        .distinct()
        .withColumn("in_focal", F.lit(True))
    )
    return kept.join(focal_conv, [*keys, "conversation_id"], "left")


def engagement_counts(flagged: DataFrame, focal_id, keys: tuple[str, ...] = ()) -> DataFrame:
    other_author = F.col("author_id").isNotNull() & (F.col("author_id") != focal_id)
    in_focal = other_author & F.coalesce(F.col("in_focal"), F.lit(False))
    return flagged.groupBy(*keys, "created_date").agg(
        F.count_distinct("id").alias("n_posts"),
        F.count_distinct("conversation_id").alias("n_conversation"),
        F.count_if(in_focal).alias("focal_conversation"),
        F.count_if(F.coalesce(F.col("in_reply_to_user_id") == focal_id, F.lit(False))).alias("reply_focal"),
    )


def daily_engagement_posts(posts: DataFrame, focal_id: str) -> DataFrame:
    """Gold rows counting each post id at most once."""
    kept = latest_post_rows(posts, columns=ENGAGEMENT_COLUMNS).withColumn("created_date", event_date("created_at"))
    flagged = _focal_flagged(kept, focal_id)
    return finish_gold(engagement_counts(flagged, F.lit(focal_id)))


def daily_engagement(posts: DataFrame, focal_id: str, count: str = "pairs") -> DataFrame:
    if count == "pairs":
        return daily_engagement_pairs(posts, focal_id)
    if count == "posts":
        return daily_engagement_posts(posts, focal_id)
    raise ValueError(f"count must be 'pairs' or 'posts', not {count!r}")


def engagement_per_term(posts: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Posts-mode engagement for every tracked term against its own focal account.

    Posts are joined to the watchlist on ``query`` (terms not tracked drop
    out), de-duplicated per (query, id) and counted per (query, day).
    """
    terms = watchlist.select("query", "focal_account_id")
    tracked = posts.join(terms, "query", "left_semi")
    kept = (
        latest_post_rows(tracked, keys=("query", "id"), columns=ENGAGEMENT_COLUMNS)
        .join(terms, "query")
        .withColumn("created_date", event_date("created_at"))
    )
    focal_conv = (
        kept.where((F.col("author_id") == F.col("focal_account_id")) & F.col("conversation_id").isNotNull())
        .select("query", "conversation_id")
        .distinct()
        .withColumn("in_focal", F.lit(True))
    )
    flagged = kept.join(focal_conv, ["query", "conversation_id"], "left")
    out = engagement_counts(flagged, F.col("focal_account_id"), keys=("query", "focal_account_id"))
    return finish_gold(out.drop("focal_account_id"), leading=("query",))


def finish_gold(df: DataFrame, leading: tuple[str, ...] = ()) -> DataFrame:
    """Gold columns in order, sums as BIGINT and the weekday name."""
    return df.select(
        *leading,
        "created_date",
        F.col("n_posts").cast("bigint"),
        F.col("n_conversation").cast("bigint"),
        F.coalesce(F.col("focal_conversation"), F.lit(0)).cast("bigint").alias("focal_conversation"),
        F.coalesce(F.col("reply_focal"), F.lit(0)).cast("bigint").alias("reply_focal"),
        weekday("created_date").alias("weekday"),
    )


ROLLUP_COUNTS = {"n_posts": "id", "n_conversation": "conversation_id", "n_authors": "author_id"}


def engagement_rollup(posts: DataFrame) -> DataFrame:
    """Distinct posts, conversations and authors per (term, day), per term and overall.

    Each level's distinct counts are exact, not sums of the level below. Rows
    are first reduced to the distinct values of each term and day. In order of
    term and day, a value then counts for its term where the term is new to it,
    and overall where it comes first, so one pass serves all levels.
    """
    values = F.explode(F.array(*(F.struct(F.lit(n).alias("of"), F.col(c).alias("value")) for n, c in ROLLUP_COUNTS.items())))
    rows = posts.select("query", event_date("created_at").alias("created_date"), *ROLLUP_COUNTS.values())
    seen = rows.select("query", "created_date", values.alias("v")).select("query", "created_date", "v.of", "v.value").distinct()
    days_of_value = Window.partitionBy("of", "value").orderBy("query", "created_date")
    first = F.row_number().over(days_of_value) == 1
    new_to_term = first | ~F.lag("query").over(days_of_value).eqNullSafe(F.col("query"))
    marked = seen.select("query", "created_date", "of", "value", first.alias("first"), new_to_term.alias("new_to_term"))
    levels = {"day": F.lit(True), "query": F.col("new_to_term"), "all": F.col("first")}
    days = marked.groupBy("query", "created_date").agg(*(
        F.count_if((F.col("of") == n) & F.col("value").isNotNull() & counts).alias(f"{level}_{n}")
        for level, counts in levels.items() for n in ROLLUP_COUNTS
    ))
    sums = [F.sum(f"{level}_{n}").alias(f"{level}_{n}") for level in levels for n in ROLLUP_COUNTS]
    rolled = days.rollup("query", "created_date").agg(F.grouping_id().alias("gid"), *sums)
    in_day, in_term = F.col("gid") == 0, F.col("gid") == 1
    return rolled.select(
        F.when(in_day, "day").when(in_term, "query").otherwise("all").alias("level"), "query", "created_date",
        *(F.when(in_day, F.col(f"day_{n}")).when(in_term, F.col(f"query_{n}")).otherwise(F.col(f"all_{n}")).alias(n)
          for n in ROLLUP_COUNTS),
    )
