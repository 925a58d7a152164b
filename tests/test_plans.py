"""Physical plans of the read-only jobs: pushdown, map-side work, no slow paths."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from postlake.plans import audits, gold, reports, silver

READ_ONLY = {
    "daily_engagement": gold.run_daily_engagement,
    "daily_engagement_posts": gold.run_daily_engagement_posts,
    "engagement_all_watchlist": gold.run_engagement_all_watchlist,
    "engagement_rollup": gold.run_engagement_rollup,
    "flatten_posts": silver.run_flatten_posts,
    "page_post_ids": silver.run_page_post_ids,
    **{n: getattr(reports, f"run_{n}") for n in (
        "daily_post_counts", "distinct_counts_by_day", "author_daily_activity", "new_authors_daily",
        "hourly_weekday_pivot", "interval_volume", "keyword_daily_share", "mention_counts", "hashtag_counts",
        "reply_edges", "conversation_summary", "latest_posts", "top_posts_daily", "counter_growth",
        "account_posts", "posts_in_time_range", "keyword_posts", "first_posts", "assign_interval",
        "authors_of_posts", "focal_response_times", "unanswered_replies", "approx_distinct_authors_daily",
        "approx_like_quantiles",
    )},
    **{n: getattr(audits, f"run_{n}") for n in (
        "page_validation", "cursor_chain_audit", "late_landings", "post_quality_checks", "duplicate_report",
        "late_arrivals", "orphan_authors", "bronze_silver_reconcile", "rerun_plan", "run_sla_report",
        "account_profiles_current", "account_profile_history",
    )},
}

SLOW_PATHS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(READ_ONLY))
def test_no_cartesian_or_row_python(spark, name):
    plan = plan_of(READ_ONLY[name](spark, os.path.join(data_dir(), "sf0.001")))
    for bad in SLOW_PATHS:
        assert bad not in plan, f"{name} plans {bad}"


def test_author_filter_reaches_scan(spark):
    plan = plan_of(reports.run_account_posts(spark, os.path.join(data_dir(), "sf0.001")))
    assert "PushedFilters: [IsNotNull(author_id), EqualTo(author_id," in plan


def test_only_needed_columns_are_read(spark):
    plan = plan_of(reports.run_daily_post_counts(spark, os.path.join(data_dir(), "sf0.001")))
    assert "ReadSchema: struct<created_at:string>" in plan


def test_top_posts_limit_before_shuffle(spark):
    plan = plan_of(reports.run_top_posts_daily(spark, os.path.join(data_dir(), "sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_dedup_aggregates_before_shuffle(spark):
    plan = plan_of(gold.run_daily_engagement_posts(spark, os.path.join(data_dir(), "sf0.001")))
    partial = [line for line in plan.splitlines() if "partial_min(struct(" in line]
    assert partial
    assert all("text#" not in line for line in partial)


def test_distinct_rows_are_exact_even_with_equal_hashes(spark):
    from builders import posts_frame
    from postlake.operators import quality

    rows = [{"id": "1", "text": None}, {"id": "1", "text": None}, {"id": "1", "text": ""},
            {"id": "2", "text": "a"}, {"id": "2", "text": "a "}]
    df = posts_frame(spark, rows)
    got = quality.distinct_row_counts(df, ["process_date"]).collect()[0]
    assert (got.n_rows, got.n_distinct) == (5, 4)
    # Force every row into one hash: the exact comparison must still separate them.
    quality_hash = quality._row_hash
    quality._row_hash = lambda frame: F.lit(7).cast("long")
    try:
        got = quality.distinct_row_counts(df, ["process_date"]).collect()[0]
    finally:
        quality._row_hash = quality_hash
    assert (got.n_rows, got.n_distinct) == (5, 4)


def test_quality_checks_group_rows_by_hash(spark):
    plan = plan_of(audits.run_post_quality_checks(spark, os.path.join(data_dir(), "sf0.001")))
    assert "xxhash64(" in plan
    assert any("Exchange hashpartitioning" in line and "_h#" in line for line in plan.splitlines())
