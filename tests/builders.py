"""Small hand-built lake rows for tests (all values are made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from postlake.sources.schemas import SILVER_POSTS_TYPE


def posts_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = SILVER_POSTS_TYPE.fieldNames()
    defaults = {"like_count": 1, "quote_count": 0, "reply_count": 0, "retweet_count": 0,
                "text": "hello", "query": "acme", "process_date": dt.date(2024, 3, 6)}
    filled = [tuple({**defaults, **r}.get(n) for n in names) for r in rows]
    return spark.createDataFrame(filled, SILVER_POSTS_TYPE)


def engagement_case(spark: SparkSession) -> DataFrame:
    """Nine posts around focal account '7' covering fan-out, nulls and midnight."""
    rows = [
        ("101", "1", "101", None, "2024-03-04T09:00:00.000Z"),
        ("102", "7", "101", "1", "2024-03-04T10:00:00.000Z"),
        ("103", "1", "101", "7", "2024-03-04T11:00:00.000Z"),
        ("104", "7", "101", "7", "2024-03-04T23:59:59.000Z"),
        ("105", "2", "101", "7", "2024-03-05T00:00:00.000Z"),
        ("106", "3", "106", "7", "2024-03-05T08:59:59.000Z"),
        ("107", "7", "107", None, "2024-03-05T09:00:00.000Z"),
        ("108", None, "101", None, "2024-03-05T10:00:00.000Z"),
        ("109", "2", None, None, "2024-03-05T11:00:00.000Z"),
    ]
    return posts_frame(spark, [
        {"id": i, "author_id": a, "conversation_id": c, "in_reply_to_user_id": r, "created_at": t}
        for i, a, c, r, t in rows
    ])


def page_row(run_id, query, label, page_no, landed_at, posts=None, users=None, next_token=None,
             result_count=None):
    """One bronze page; ``posts`` are (id, author_id, conversation_id, in_reply_to_user_id, created_at)."""
    data = None
    if posts is not None:
        data = [
            {"author_id": a, "conversation_id": c, "created_at": t, "id": i, "in_reply_to_user_id": r,
             "public_metrics": {"like_count": 1, "quote_count": 0, "reply_count": 0, "retweet_count": 0},
             "text": f"post {i}"}
            for i, a, c, r, t in posts
        ]
    includes = None
    if users is not None:
        includes = {"users": [{"created_at": "2020-01-01T00:00:00.000Z", "id": u, "name": f"N{u}",
                               "username": f"u{u}"} for u in users]}
    meta = {
        "newest_id": posts[0][0] if posts else None,
        "next_token": next_token,
        "oldest_id": posts[-1][0] if posts else None,
        "result_count": len(posts or []) if result_count is None else result_count,
    }
    return {"run_id": run_id, "query": query, "extract_date": label, "page_no": page_no,
            "landed_at": landed_at, "data": data, "includes": includes, "meta": meta}


def pages_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    from postlake.sources.schemas import BRONZE_TYPE

    return spark.createDataFrame([tuple(r[f] for f in BRONZE_TYPE.fieldNames()) for r in rows], BRONZE_TYPE)


def page_service(answers: dict, text: str = "hello"):
    """A made-up search service: {(term, interval label): pages}, a page being its post ids.

    A page that is None cannot be served.
    """
    def fetch(query, start, end, cursor):
        pages = answers[query, start[:10]]
        no = int(cursor or 0)
        if pages[no] is None:
            raise RuntimeError("the service has no such page")
        time = f"{start[:10]}T10:00:00.000Z"
        posts = [{"id": i, "author_id": "1", "text": text, "created_at": time} for i in pages[no]]
        users = [{"id": "1", "username": "u1"}]
        meta = {"result_count": len(posts)} | ({"next_token": str(no + 1)} if no + 1 < len(pages) else {})
        return {"data": posts, "includes": {"users": users}, "meta": meta}

    return fetch
