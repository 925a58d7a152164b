"""Every query with a SQL statement of its result agrees with it, on clean and odd data."""

import os

import pytest

from conftest import data_dir
from postlake.plans import audits, exports, extract, gold, landing, reports, silver
from postlake.streaming import deadlines
from postlake.streaming import jobs as streams
from reference import assert_same, duck

CASES = {
    "daily_engagement": (gold.run_daily_engagement, gold.DAILY_ENGAGEMENT_SQL),
    "daily_engagement_posts": (gold.run_daily_engagement_posts, gold.DAILY_ENGAGEMENT_POSTS_SQL),
    "refresh_gold": (gold.run_refresh_gold, gold.REFRESH_GOLD_SQL),
    "focal_conversation_pairs": (gold.run_focal_conversation_pairs, gold.FOCAL_CONVERSATION_PAIRS_SQL),
    "engagement_all_watchlist": (gold.run_engagement_all_watchlist, gold.ENGAGEMENT_ALL_WATCHLIST_SQL),
    "engagement_rollup": (gold.run_engagement_rollup, gold.ENGAGEMENT_ROLLUP_SQL),
    "flatten_posts": (silver.run_flatten_posts, silver.FLATTEN_POSTS_SQL),
    "flatten_users": (silver.run_flatten_users, silver.FLATTEN_USERS_SQL),
    "page_post_ids": (silver.run_page_post_ids, silver.PAGE_POST_IDS_SQL),
    "bronze_to_silver": (silver.run_bronze_to_silver, silver.BRONZE_TO_SILVER_SQL),
    "backfill_silver": (silver.run_backfill_silver, silver.BACKFILL_SILVER_SQL),
    "land_raw_pages": (landing.run_land_raw_pages, landing.LAND_RAW_PAGES_SQL),
    "parse_landed_pages": (landing.run_parse_landed_pages, landing.PARSE_LANDED_PAGES_SQL),
    "landed_lines_to_silver": (landing.run_landed_lines_to_silver, landing.LANDED_LINES_TO_SILVER_SQL),
    "landed_users_to_silver": (landing.run_landed_users_to_silver, landing.LANDED_USERS_TO_SILVER_SQL),
    "export_posts_csv": (exports.run_export_posts_csv, exports.EXPORT_POSTS_CSV_SQL),
    "export_by_event_date": (exports.run_export_by_event_date, exports.EXPORT_BY_EVENT_DATE_SQL),
    "export_spread": (exports.run_export_spread, exports.EXPORT_SPREAD_SQL),
    "export_compact": (exports.run_export_compact, exports.EXPORT_COMPACT_SQL),
    "export_clustered": (exports.run_export_clustered, exports.EXPORT_CLUSTERED_SQL),
    "export_curve": (exports.run_export_curve, exports.EXPORT_CURVE_SQL),
    "stream_overdue_intervals": (deadlines.run_stream_overdue_intervals, deadlines.STREAM_OVERDUE_INTERVALS_SQL),
    "like_total_sql": (exports.run_like_total_sql, exports.LIKE_TOTAL_SQL_SQL),
    "merge_current_posts": (exports.run_merge_current_posts, exports.MERGE_CURRENT_POSTS_SQL),
    "search_to_gold": (extract.run_search_to_gold, extract.SEARCH_TO_GOLD_SQL),
    "catch_up_load": (extract.run_catch_up_load, extract.CATCH_UP_LOAD_SQL),
    "incremental_silver": (streams.run_incremental_silver, streams.INCREMENTAL_SILVER_SQL),
    "stream_interval_counts": (streams.run_stream_interval_counts, streams.STREAM_INTERVAL_COUNTS_SQL),
    "stream_dedup_posts": (streams.run_stream_dedup_posts, streams.STREAM_DEDUP_POSTS_SQL),
    "stream_focal_replies": (streams.run_stream_focal_replies, streams.STREAM_FOCAL_REPLIES_SQL),
    "author_sessions": (streams.run_author_sessions, streams.AUTHOR_SESSIONS_SQL),
    "continuous_engagement": (streams.run_continuous_engagement, streams.CONTINUOUS_ENGAGEMENT_SQL),
    "reply_graph_components": (reports.run_reply_graph_components, reports.REPLY_GRAPH_COMPONENTS_SQL),
}
for _name in (
    "daily_post_counts", "distinct_counts_by_day", "author_daily_activity", "new_authors_daily",
    "hourly_weekday_pivot", "interval_volume", "keyword_daily_share", "mention_counts", "hashtag_counts",
    "reply_edges",
    "conversation_summary", "latest_posts", "top_posts_daily", "counter_growth", "posts_for_process_date",
    "account_posts", "posts_in_time_range", "keyword_posts", "rank_posts_by_likes", "first_posts",
    "assign_interval", "authors_of_posts", "focal_response_times", "unanswered_replies",
    "author_retention", "rising_words_daily", "term_overlap", "conversation_depth_report", "posts_with_profiles",
    "share_of_voice", "watchlist_mentions", "reply_tree",
):
    CASES[_name] = (getattr(reports, f"run_{_name}"), getattr(reports, f"{_name.upper()}_SQL"))
for _name in (
    "page_validation", "cursor_chain_audit", "late_landings", "post_quality_checks", "duplicate_report",
    "late_arrivals", "orphan_authors", "bronze_silver_reconcile", "missing_intervals", "rerun_plan",
    "run_sla_report", "account_profiles_current", "account_profile_history",
):
    CASES[_name] = (getattr(audits, f"run_{_name}"), getattr(audits, f"{_name.upper()}_SQL"))

ROOTS = ("sf0.01", "odd")


@pytest.fixture(scope="module")
def connections():
    return {r: duck(os.path.join(data_dir(), r)) for r in ROOTS}


@pytest.mark.parametrize("root", ROOTS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, connections, name, root):
    run, statement = CASES[name]
    df = run(spark, os.path.join(data_dir(), root))
    assert_same(df, connections[root], statement)
