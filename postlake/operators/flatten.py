"""Flattening bronze response pages into silver rows.

A bronze page holds ``data`` (posts), ``includes.users`` (author profiles)
and ``meta`` (cursor and counts). ``explode`` (not ``explode_outer``) drops
pages whose arrays are null or empty, as silver wants. Flattening is a narrow
transformation: no shuffle, one output partition per input partition.

An interval may be stored more than once (retry, manual rerun). Its *current
copy* is the run whose latest landing is newest (ties: greater run id); silver
is always built from current copies only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.session import cut_lineage
from postlake.sources.schemas import POST_FIELDS, USER_FIELDS

PAGE_KEYS = ("run_id", "page_no", "query", "extract_date")
COUNTER_FIELDS = ("like_count", "quote_count", "reply_count", "retweet_count")

SILVER_POST_COLUMNS = (
    "author_id", "conversation_id", "created_at", "id", "in_reply_to_user_id",
    *COUNTER_FIELDS, "text",
)
SILVER_USER_COLUMNS = USER_FIELDS


def flatten_posts(pages: DataFrame, keep: tuple[str, ...] = PAGE_KEYS) -> DataFrame:
    """One row per element of ``data`` with the page's ``keep`` columns."""
    post = F.explode("data").alias("post")
    rows = pages.select(*keep, post)
    return rows.select(
        *keep,
        *[F.col(f"post.{f}").alias(f) for f in POST_FIELDS if f not in ("public_metrics", "text")],
        *[F.col(f"post.public_metrics.{c}").alias(c) for c in COUNTER_FIELDS],
        F.col("post.text").alias("text"),
    )


def flatten_users(pages: DataFrame, keep: tuple[str, ...] = PAGE_KEYS) -> DataFrame:
    """One row per element of ``includes.users`` with the page's ``keep`` columns."""
    rows = pages.select(*keep, F.explode("includes.users").alias("user"))
    return rows.select(*keep, *[F.col(f"user.{f}").alias(f) for f in USER_FIELDS])


def page_post_ids(pages: DataFrame) -> DataFrame:
    """The ids of each page's posts, in page order; an empty list for no posts."""
    ids = F.coalesce(F.transform("data", lambda p: p.getField("id")), F.array().cast("array<string>"))
    return pages.select(*PAGE_KEYS, ids.alias("post_ids")).withColumn(
        "n_posts", F.size("post_ids").cast("int")
    )


def current_copies(pages: DataFrame) -> DataFrame:
    """(query, extract_date, run_id) of the current copy of every stored interval.

    Two small aggregations: the latest landing of each run, then the best run
    per interval by (latest landing, run id). Both combine map-side, so an
    interval with very many pages does not reach a single task whole.
    """
    runs = pages.groupBy("query", "extract_date", "run_id").agg(F.max("landed_at").alias("last_landed"))
    best = runs.groupBy("query", "extract_date").agg(
        F.max(F.struct("last_landed", "run_id")).getField("run_id").alias("run_id")
    )
    return best


def current_pages(pages: DataFrame, materialize: bool = False) -> DataFrame:
    """Only the pages of current copies.

    The copy list has one row per stored interval; the semi-join is planned as
    a broadcast when it is small at run time (adaptive execution), otherwise
    as a shuffle join. Jobs that read the pages several times set
    ``materialize`` so the list is computed once and written to the shared
    checkpoint folder.
    """
    copies = current_copies(pages)
    if materialize:
        copies = cut_lineage(copies, "current-copies")
    return pages.join(copies, ["query", "extract_date", "run_id"], "left_semi")


def silver_posts(pages: DataFrame) -> DataFrame:
    """Silver post rows (with query and process_date) of the given pages."""
    flat = flatten_posts(pages, keep=("query", "extract_date"))
    return flat.select(*SILVER_POST_COLUMNS, "query", F.col("extract_date").alias("process_date"))


def silver_users(pages: DataFrame) -> DataFrame:
    flat = flatten_users(pages, keep=("query", "extract_date"))
    return flat.select(*SILVER_USER_COLUMNS, "query", F.col("extract_date").alias("process_date"))
