"""Default parameters of the lake's jobs, taken from the lake itself.

A job that is about one tracked term or one focal account defaults to the
watchlist's first term (smallest ``query`` text) and that term's own account.
A job about one run partition defaults to the newest partition present. The
watchlist is small by design; each default is one scalar brought to the
driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from postlake.sources.lake import read_table

# SQL twins of the defaults, for reference queries.
FOCAL_ID_SQL = "(select focal_account_id from watchlist order by query limit 1)"
TERM_SQL = "(select query from watchlist order by query limit 1)"
LATEST_PROCESS_DATE_SQL = "(select max(process_date) from posts)"
LATEST_EXTRACT_DATE_SQL = "(select max(extract_date) from search_pages)"


def first_term(spark: SparkSession, root: str) -> tuple[str, str]:
    """(query, focal_account_id) of the watchlist's first term."""
    row = (
        read_table(spark, root, "watchlist")
        .select("query", "focal_account_id")
        .orderBy("query")
        .limit(1)
        .collect()
    )
    if not row:
        raise ValueError("the watchlist is empty")
    return row[0]["query"], row[0]["focal_account_id"]


def focal_account(spark: SparkSession, root: str) -> str:
    return first_term(spark, root)[1]


def latest_date(spark: SparkSession, root: str, table: str, column: str) -> dt.date | None:
    return read_table(spark, root, table).agg(F.max(column)).collect()[0][0]
