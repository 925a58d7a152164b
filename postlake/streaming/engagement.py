"""Daily engagement with a focal account, kept current by adding up changes.

Two logs remember what the micro-batches have brought: the kept row of each post
id, and per conversation and creation date how many kept posts there are, how
many of them are by others, and how many by the focal account. A batch looks up
its own posts and their conversations there, and turns what changed into
differences of the published table:

* posts, and replies to the focal account, are added and taken away one by one,
* a conversation counts on a date while it has a post on it,
* participation is a joined count (posts by others x whether the focal account
  takes part). It changes by the new posts times the old factor, plus all posts of
  the conversation times the change of the factor, on whatever date they are.

No other stored post is read, so a batch costs as much as what it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from postlake.functions.columns import event_date
from postlake.operators.dedup import latest_post_rows
from postlake.operators.engagement import ENGAGEMENT_COLUMNS, finish_gold
from postlake.session import cut_lineage
from postlake.sources.lake import read_stream
from postlake.streaming.incremental import BatchLog, KeyedState, run_to_end

_COLUMNS = (*ENGAGEMENT_COLUMNS, "process_date")
_SIZES = ("n_posts", "n_others", "n_focal")
_POST = StructType([*(StructField(c, StringType()) for c in ENGAGEMENT_COLUMNS), StructField("process_date", DateType())])
# A kept post, and what it replaces.
KEPT = StructType([*_POST.fields, StructField("was", _POST)])
CONVERSATIONS = StructType([
    StructField("conversation_id", StringType()), StructField("created_date", DateType()),
    *(StructField(c, LongType()) for c in _SIZES),
])
GOLD = StructType([
    StructField("created_date", DateType()),
    *(StructField(c, LongType()) for c in ("n_posts", "n_conversation", "focal_conversation", "reply_focal")),
    StructField("weekday", StringType()),
])


def replaced_posts(batch: DataFrame, kept: BatchLog, batch_id: int) -> DataFrame:
    """Posts of which the batch brings a newer row, each with the row kept before (``was``)."""
    fresh = cut_lineage(latest_post_rows(batch, columns=_COLUMNS).select(*_COLUMNS), "batch-posts")
    before = latest_post_rows(kept.earlier(fresh, batch_id, "id").select(*_COLUMNS)).select(*_COLUMNS)
    now = latest_post_rows(fresh.unionByName(before)).select("id", F.struct(*_COLUMNS).alias("now"))
    both = now.join(before.select("id", F.struct(*_COLUMNS).alias("was")), "id", "left")
    return both.where(~F.col("now").eqNullSafe(F.col("was"))).select("now.*", "was")


def changed_counts(posts: DataFrame, focal_id: str) -> DataFrame:
    """What replaced posts take away and add: counts per conversation and creation date."""
    columns = [c for c in _COLUMNS if c != "process_date"]
    moves = posts.where(F.col("was").isNotNull()).select(*(F.col(f"was.{c}").alias(c) for c in columns), F.lit(-1).alias("sign"))
    moves = moves.unionByName(posts.select(*columns, F.lit(1).alias("sign")))
    focal = F.col("author_id") == F.lit(focal_id)
    return moves.groupBy("conversation_id", event_date("created_at").alias("created_date")).agg(
        F.sum("sign").alias("n_posts"),
        F.sum(F.when(~focal, F.col("sign")).otherwise(0)).alias("n_others"),
        F.sum(F.when(focal, F.col("sign")).otherwise(0)).alias("n_focal"),
        F.sum(F.when(F.col("in_reply_to_user_id") == F.lit(focal_id), F.col("sign")).otherwise(0)).alias("reply_focal"),
    )


def conversation_changes(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """How changed counts of conversations, added to the stored ones, change each creation date."""
    zero = [F.lit(0).alias(f"{c}_new") for c in _SIZES]
    old = stored.select("conversation_id", "created_date", *_SIZES, *zero)
    new = changes.select("conversation_id", "created_date", *(F.lit(0).alias(c) for c in _SIZES), *(F.col(c).alias(f"{c}_new") for c in _SIZES))
    sums = [F.sum(c).alias(c) for c in old.columns[2:]]
    dates = old.unionByName(new).groupBy("conversation_id", "created_date").agg(*sums)
    focal = dates.groupBy("conversation_id").agg(
        (F.sum("n_focal") > 0).cast("int").alias("before"),
        (F.sum(F.col("n_focal") + F.col("n_focal_new")) > 0).cast("int").alias("after"),
    )
    present = (F.col("n_posts") + F.col("n_posts_new") > 0).cast("int") - (F.col("n_posts") > 0).cast("int")
    joined = F.col("n_others_new") * F.col("before") + (F.col("n_others") + F.col("n_others_new")) * (F.col("after") - F.col("before"))
    return dates.join(focal, "conversation_id").groupBy("created_date").agg(
        F.sum(present).alias("n_conversation"), F.sum(joined).alias("focal_conversation")
    )


def add_changes(published: DataFrame | None, *changes: DataFrame) -> DataFrame:
    """The published table with differences per creation date added; dates left without posts go."""
    names = GOLD.names[1:-1]
    total = None
    for part in (published, *changes):
        if part is None:
            continue
        part = part.select("created_date", *(F.col(c) if c in part.columns else F.lit(0).alias(c) for c in names))
        total = part if total is None else total.unionByName(part)
    sums = total.groupBy("created_date").agg(*(F.sum(c).alias(c) for c in names))
    return finish_gold(sums.where("n_posts > 0"))


def continuous_engagement(spark: SparkSession, root: str, state_dir: str, focal_id: str, **source_options) -> DataFrame:
    """Daily engagement (posts mode) kept current as silver partitions stream in.

    The table is replaced with each batch, never appended. ``state_dir`` belongs
    to one focal account.
    """
    state = KeyedState(state_dir)
    kept = BatchLog(f"{state_dir}/posts", KEPT)
    conversations = BatchLog(f"{state_dir}/conversations", CONVERSATIONS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        kept.write(replaced_posts(batch, kept, batch_id), batch_id, "id")
        changes = cut_lineage(changed_counts(kept.written_by(spark, batch_id), focal_id), "engagement-changes")
        within = changes.where(F.col("conversation_id").isNotNull())
        moved = conversation_changes(within, conversations.earlier(within, batch_id, "conversation_id"))
        conversations.write(within.select(*CONVERSATIONS.names), batch_id, "conversation_id")
        gold = add_changes(state.result(spark, before=batch_id), changes.select("created_date", "n_posts", "reply_focal"), moved)
        gold.write.mode("overwrite").parquet(f"{state.results}/v={batch_id}")

    run_to_end(read_stream(spark, root, "posts", **source_options), handle, state.checkpoint)
    result = state.result(spark)
    return spark.createDataFrame([], GOLD) if result is None else result.select(*GOLD.names)
