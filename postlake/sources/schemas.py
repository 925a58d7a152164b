"""Declared schemas of the lake's layers.

Fields are listed in name order, the order JSON inference gives them. Every
field is nullable. Declaring the schema (instead of inferring it) keeps a day
without replies or without posts readable: the column is there and null.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Field names of a post in a response page and of a user profile.
POST_FIELDS = (
    "author_id", "conversation_id", "created_at", "id", "in_reply_to_user_id", "public_metrics", "text",
)
METRIC_FIELDS = ("like_count", "quote_count", "reply_count", "retweet_count")
USER_FIELDS = ("created_at", "id", "name", "username")
META_FIELDS = ("newest_id", "next_token", "oldest_id", "result_count")
PAGE_FIELDS = ("data", "includes", "meta")


def _strings(names) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


METRICS_TYPE = StructType([StructField(n, LongType()) for n in METRIC_FIELDS])
POST_TYPE = StructType(
    _strings(POST_FIELDS[:5]) + [StructField("public_metrics", METRICS_TYPE), StructField("text", StringType())]
)
USER_TYPE = StructType(_strings(USER_FIELDS))
META_TYPE = StructType(_strings(META_FIELDS[:3]) + [StructField("result_count", LongType())])

# One response page as the search service sends it.
PAGE_TYPE = StructType([
    StructField("data", ArrayType(POST_TYPE)),
    StructField("includes", StructType([StructField("users", ArrayType(USER_TYPE))])),
    StructField("meta", META_TYPE),
])

# Bronze: a stored page with its load bookkeeping.
BRONZE_TYPE = StructType([
    StructField("run_id", LongType()),
    StructField("query", StringType()),
    StructField("extract_date", DateType()),
    StructField("page_no", IntegerType()),
    StructField("landed_at", TimestampType()),
    *PAGE_TYPE.fields,
])

# A page in a folder of JSON Lines files, with the columns that folder names give.
BRONZE_FILE_TYPE = StructType([
    *PAGE_TYPE.fields, StructField("query", StringType()), StructField("extract_date", DateType()),
])

# Silver posts and users.
SILVER_POSTS_TYPE = StructType(
    _strings(POST_FIELDS[:5])
    + [StructField(n, LongType()) for n in METRIC_FIELDS]
    + [StructField("text", StringType()), StructField("query", StringType()), StructField("process_date", DateType())]
)
SILVER_USERS_TYPE = StructType(
    _strings(USER_FIELDS) + [StructField("query", StringType()), StructField("process_date", DateType())]
)

# Raw landing zone: one line of a stored JSON Lines file.
PAYLOAD_TYPE = StructType([
    StructField("file_path", StringType()),
    StructField("line_no", IntegerType()),
    StructField("landed_at", TimestampType()),
    StructField("payload", StringType()),
])
