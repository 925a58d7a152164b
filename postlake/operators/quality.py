"""Data-quality audits of bronze pages and silver posts.

Audits flag problems without changing the data. Each is a handful of
aggregations keyed by page, run or partition; joins are between aggregated,
one-row-per-key frames, so the big inputs are scanned once and shuffled once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions.columns import (
    interval_date,
    interval_end,
    is_valid_time,
    n_elements,
    whole_seconds,
)
from postlake.operators.flatten import current_copies, current_pages

COUNTERS = ("like_count", "quote_count", "reply_count", "retweet_count")

# Text that is empty or only white space (ASCII controls and Unicode separators).
BLANK_TEXT = r"^[\t\n\x0B\f\r\p{Z}]*$"


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def page_validation(pages: DataFrame) -> DataFrame:
    """Pages that break a rule of the search response, with their sorted codes."""
    last_page = pages.groupBy("run_id").agg(F.max("page_no").alias("last_page_no"))
    ids = F.transform(F.coalesce(F.col("data"), F.array()), lambda p: p.getField("id"))
    numeric = F.transform(ids, lambda i: i.try_cast("decimal(38,0)"))
    n = F.size(ids)
    disorder = F.when(
        n >= 2,
        F.exists(
            F.zip_with(F.slice(numeric, 1, n - 1), F.slice(numeric, 2, n - 1), lambda a, b: b >= a),
            lambda x: x,
        ),
    )
    is_last = F.col("page_no") == F.col("last_page_no")
    token = F.col("meta.next_token")
    checks = [
        ("count_mismatch", ~F.col("meta.result_count").eqNullSafe(n_elements("data"))),
        ("missing_token", ~is_last & token.isNull()),
        ("newest_mismatch", ~F.col("meta.newest_id").eqNullSafe(F.get(ids, 0))),
        ("null_id", F.exists(ids, lambda i: i.isNull())),
        ("oldest_mismatch", ~F.col("meta.oldest_id").eqNullSafe(F.get(ids, n - 1))),
        ("order", disorder),
        ("token_on_last", is_last & token.isNotNull()),
    ]
    codes = F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in checks])
    )
    flagged = pages.join(last_page, "run_id").select(
        "run_id", "page_no", "query", "extract_date", F.array_sort(F.array_distinct(codes)).alias("violations")
    )
    return flagged.where(F.size("violations") > 0)


def cursor_chain_audit(pages: DataFrame) -> DataFrame:
    """Whether each stored copy's cursor chain of pages is whole."""
    token = F.col("meta.next_token")
    per_run = pages.groupBy("run_id").agg(
        F.min("query").alias("query"),
        F.min("extract_date").alias("extract_date"),
        F.count(F.lit(1)).alias("n_pages"),
        F.sum(n_elements("data")).alias("n_posts"),
        F.min("page_no").alias("_min_page"),
        F.max("page_no").alias("_max_page"),
        F.count_distinct("page_no").alias("_distinct_pages"),
        F.count(token).alias("_tokens"),
        F.count_distinct(token).alias("_distinct_tokens"),
        F.count_if(token.isNull()).alias("_null_tokens"),
        F.max_by(token, "page_no").alias("_last_token"),
    )
    has_gap = ~(
        (F.col("_min_page") == 1)
        & (F.col("_max_page") == F.col("n_pages"))
        & (F.col("_distinct_pages") == F.col("n_pages"))
    )
    repeated = F.col("_tokens") > F.col("_distinct_tokens")
    complete = ~has_gap & ~repeated & F.col("_last_token").isNull() & (F.col("_null_tokens") == 1)
    current = current_copies(pages).select("run_id", F.lit(True).alias("_current"))
    return per_run.join(current, "run_id", "left").select(
        "run_id", "query", "extract_date",
        F.col("n_pages").cast("bigint"), F.col("n_posts").cast("bigint"),
        has_gap.alias("has_gap"), repeated.alias("repeated_token"), complete.alias("complete"),
        F.coalesce(F.col("_current"), F.lit(False)).alias("is_current"),
    )


def late_landings(pages: DataFrame, lag: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Stored copies whose first page landed more than ``lag`` after the interval ended."""
    per_run = pages.groupBy("run_id").agg(
        F.min("query").alias("query"),
        F.min("extract_date").alias("extract_date"),
        F.min("landed_at").alias("first_landed_at"),
        F.count(F.lit(1)).alias("n_pages"),
    )
    end = interval_end(F.col("extract_date"))
    lag_us = int(lag.total_seconds() * 1_000_000)
    late = per_run.where(F.unix_micros("first_landed_at") - F.unix_micros(end) > F.lit(lag_us))
    return late.select(
        "run_id", "query", "extract_date", "first_landed_at",
        whole_seconds("first_landed_at", end).alias("lag_seconds"),
        F.col("n_pages").cast("bigint"),
    )


def _row_hash(df: DataFrame) -> Column:
    """A 64-bit hash of every column; equal rows (nulls equal) hash alike."""
    return F.xxhash64(*[F.col(c) for c in df.columns])


def distinct_row_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` group: rows and distinct rows (all columns, nulls equal), exactly.

    Whole rows (long texts included) are never shuffled for this. Rows are
    grouped by a 64-bit hash of all columns first; a hash seen once in its
    group is a distinct row for certain. Only rows whose hash repeats are
    compared column by column, so hash collisions cannot miscount.
    """
    hashed = df.withColumn("_h", _row_hash(df))
    per_hash = hashed.groupBy(*keys, "_h").agg(F.count(F.lit(1)).alias("_n"))
    single = per_hash.groupBy(*keys).agg(
        F.sum("_n").alias("n_rows"), F.count_if(F.col("_n") == 1).alias("_unique")
    )
    repeated = per_hash.where(F.col("_n") > 1).select(*keys, "_h")
    candidates = hashed.join(repeated, [*keys, "_h"], "left_semi").drop("_h")
    exact = candidates.distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("_repeated_distinct"))
    counted = single.join(exact, keys, "left")
    return counted.select(
        *keys,
        F.col("n_rows").cast("bigint").alias("n_rows"),
        (F.col("_unique") + F.coalesce(F.col("_repeated_distinct"), F.lit(0))).cast("bigint").alias("n_distinct"),
    )


def post_quality_checks(posts: DataFrame) -> DataFrame:
    any_null = F.lit(False)
    any_negative = F.lit(False)
    for k in COUNTERS:
        any_null = any_null | F.col(k).isNull()
        any_negative = any_negative | F.coalesce(F.col(k) < 0, F.lit(False))
    rules = posts.groupBy("query", "process_date").agg(
        _count_if(F.col("author_id").isNull()).alias("n_null_author"),
        _count_if(F.col("conversation_id").isNull()).alias("n_null_conversation"),
        _count_if(~is_valid_time("created_at")).alias("n_bad_time"),
        _count_if(F.col("text").isNull()).alias("n_null_text"),
        _count_if(F.col("text").rlike(BLANK_TEXT)).alias("n_blank_text"),
        _count_if(any_null).alias("n_null_counters"),
        _count_if(any_negative).alias("n_negative"),
    )
    dups = distinct_row_counts(posts, ["query", "process_date"])
    out = dups.join(rules, ["query", "process_date"]).select(
        "query", "process_date", "n_rows", (F.col("n_rows") - F.col("n_distinct")).alias("n_dup_rows"),
        "n_null_author", "n_null_conversation", "n_bad_time", "n_null_text", "n_blank_text",
        "n_null_counters", "n_negative",
    )
    return out.select("query", "process_date", *[F.col(x).cast("bigint") for x in out.columns[2:]])


def duplicate_report(posts: DataFrame) -> DataFrame:
    exact = distinct_row_counts(posts, ["process_date"]).select(
        "process_date", "n_rows", (F.col("n_rows") - F.col("n_distinct")).alias("n_exact_dups")
    )
    pairs = posts.where(F.col("id").isNotNull()).select("id", "process_date").distinct()
    first = pairs.groupBy("id").agg(F.min("process_date").alias("_first"))
    ids = pairs.join(first, "id").groupBy("process_date").agg(
        F.count(F.lit(1)).alias("n_ids"),
        F.count_if(F.col("_first") < F.col("process_date")).alias("n_ids_seen_before"),
    )
    return exact.join(ids, "process_date", "left").select(
        "process_date",
        F.col("n_rows").cast("bigint"),
        F.coalesce(F.col("n_ids"), F.lit(0)).cast("bigint").alias("n_ids"),
        F.col("n_exact_dups").cast("bigint"),
        F.coalesce(F.col("n_ids_seen_before"), F.lit(0)).cast("bigint").alias("n_ids_seen_before"),
    )


def late_arrivals(posts: DataFrame) -> DataFrame:
    label = interval_date("created_at")
    rows = posts.select("process_date", label.alias("interval_date"))
    late = F.col("interval_date") < F.col("process_date")
    return rows.groupBy("process_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        _count_if(F.col("interval_date") == F.col("process_date")).alias("n_on_time"),
        _count_if(late).alias("n_late"),
        _count_if(F.col("interval_date") > F.col("process_date")).alias("n_early"),
        F.count_if(F.col("interval_date").isNull()).alias("n_unknown"),
        F.max(F.when(late, F.datediff("process_date", "interval_date"))).cast("int").alias("max_lag_days"),
    )


def orphan_authors(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per run partition: posts whose author has no profile in the same partition."""
    profiles = (
        accounts.select("query", "process_date", F.col("id").alias("author_id"))
        .distinct()
        .withColumn("_has_profile", F.lit(True))
    )
    joined = posts.select("query", "process_date", "author_id").join(
        profiles, ["query", "process_date", "author_id"], "left"
    )
    return joined.groupBy("query", "process_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("author_id").isNotNull() & F.col("_has_profile").isNull()).alias("n_orphans"),
        F.count_if(F.col("author_id").isNull()).alias("n_null_author"),
    )


def bronze_silver_reconcile(pages: DataFrame, posts: DataFrame) -> DataFrame:
    """Post ids of each interval's current bronze copy against silver of the same label."""
    intervals = pages.select("query", "extract_date").distinct()
    bronze = (
        current_pages(pages)
        .select("query", "extract_date", F.explode("data.id").alias("id"))
        .where(F.col("id").isNotNull())
        .distinct()
        .withColumn("_b", F.lit(True))
    )
    silver = (
        posts.where(F.col("id").isNotNull())
        .select("query", F.col("process_date").alias("extract_date"), "id")
        .join(intervals, ["query", "extract_date"], "left_semi")
        .distinct()
        .withColumn("_s", F.lit(True))
    )
    both = bronze.join(silver, ["query", "extract_date", "id"], "full")
    counts = both.groupBy("query", "extract_date").agg(
        F.count("_b").alias("n_bronze"),
        F.count("_s").alias("n_silver"),
        F.count_if(F.col("_b").isNotNull() & F.col("_s").isNull()).alias("only_bronze"),
        F.count_if(F.col("_s").isNotNull() & F.col("_b").isNull()).alias("only_silver"),
    )
    out = intervals.join(counts, ["query", "extract_date"], "left")
    return out.select(
        "query", "extract_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("n_bronze", "n_silver", "only_bronze", "only_silver")],
    )

