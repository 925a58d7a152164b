"""Collapsing repeated post rows.

Silver keeps every occurrence of a post: a partition written twice, the same
post loaded again days later with larger counters, the same post found by two
terms. These helpers keep one row per key with an aggregation (``min`` of an
ordering struct), not a window: the aggregation combines map-side first, so
even a key that holds a large share of all rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tie-break order for "one row per post id": latest process_date, then the
# smallest (created_at, author_id, conversation_id, in_reply_to_user_id),
# nulls first.
POST_TIE_BREAK = ("created_at", "author_id", "conversation_id", "in_reply_to_user_id")


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` values are smallest.

    Struct ordering compares fields left to right with nulls first, which is
    the ascending, nulls-first order the callers ask for. The remaining columns
    ride along in the struct so the chosen row stays whole.
    """
    rest = [c for c in df.columns if c not in keys]
    ranked = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
        *[F.col(c).alias(c) for c in rest],
    )
    picked = df.groupBy(*keys).agg(F.min(ranked).alias("_pick"))
    return picked.select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in rest]).select(*df.columns)


def latest_post_rows(
    posts: DataFrame, keys: Sequence[str] = ("id",), columns: Sequence[str] | None = None
) -> DataFrame:
    """One row per post id (or per ``keys``): latest process_date first.

    ``columns`` limits what the chosen rows carry: columns a caller does not
    need (long texts above all) then never enter the shuffle, which Catalyst
    cannot prune from inside the aggregated struct by itself.
    """
    order = [F.lit(0) - F.unix_date("process_date")] + [F.col(c) for c in POST_TIE_BREAK]
    rows = posts.where(F.col("id").isNotNull())
    if columns is not None:
        needed = dict.fromkeys([*keys, *columns, "process_date", *POST_TIE_BREAK])
        rows = rows.select(*needed)
    return keep_first(rows, list(keys), order)
