"""Fetching search results from the live service.

The search service answers one (term, time range) at a time, ten posts a
page, newest first, and links pages with ``meta.next_token``. A cursor chain
is sequential, so parallelism comes from intervals: they are spread over
tasks, and each task walks the chains of its intervals.

Paging is a loop, not recursion. A repeated cursor or a failed request fails
its interval as a whole, so no half interval is landed, and leaves the others
alone. Pages are returned as their JSON text (non-ASCII unescaped) together
with the term, interval label and page number, ready to be landed in bronze.
Rate limits and server errors can be retried with exponential backoff
(``with_retries``).
"""

from __future__ import annotations

import datetime as dt
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, IntegerType, StringType, StructField, StructType

from postlake.functions.shipping import ship_module
from postlake.session import cut_lineage
from postlake.sources.schemas import PAGE_TYPE

# Fields requested from the service, and the page size.
POST_FIELDS_PARAM = "author_id,conversation_id,created_at,id,in_reply_to_user_id,public_metrics,text"
USER_FIELDS_PARAM = "created_at,id,name,username"
PAGE_SIZE = 10

FETCHED_TYPE = StructType([
    StructField("query", StringType()),
    StructField("extract_date", DateType()),
    StructField("page_no", IntegerType()),
    StructField("payload", StringType()),
    StructField("failed", BooleanType()),
])


class FetchError(RuntimeError):
    pass


class TransientFetchError(FetchError):
    """A failure worth retrying: rate limiting, a server error, a timeout."""


def with_retries(fetch, attempts: int = 1, backoff_s: float = 1.0, sleep=time.sleep):
    """Retry transient failures of one page request with exponential backoff.

    Only :class:`TransientFetchError` is retried; any other failure, and the
    last transient one, propagates, so the interval fails as a whole and
    nothing of it is landed.
    """

    def fetch_with_retries(query, start, end, cursor):
        for attempt in range(attempts):
            try:
                return fetch(query, start, end, cursor)
            except TransientFetchError:
                if attempt == attempts - 1:
                    raise
                sleep(backoff_s * (2 ** attempt))
        raise FetchError("no attempt was made")

    return fetch_with_retries


class HttpTransport:
    """The live search service."""

    def __init__(self, options: dict):
        self.endpoint = options["endpoint"]
        self.token_env = options.get("token_env", "SEARCH_BEARER_TOKEN")
        self.timeout = float(options.get("timeout", "30"))

    def fetch(self, query: str, start: str, end: str, cursor: str | None) -> dict:
        params = {
            "query": query,
            "start_time": start,
            "end_time": end,
            "max_results": str(PAGE_SIZE),
            "tweet.fields": POST_FIELDS_PARAM,
            "expansions": "author_id",
            "user.fields": USER_FIELDS_PARAM,
        }
        if cursor:
            params["next_token"] = cursor
        request = urllib.request.Request(
            f"{self.endpoint}?{urllib.parse.urlencode(params)}",
            headers={"Authorization": f"Bearer {os.environ[self.token_env]}"},
        )
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                return json.loads(response.read().decode("utf-8"))
        except urllib.error.HTTPError as err:
            if err.code == 429 or err.code >= 500:
                raise TransientFetchError(f"search service answered {err.code}") from err
            raise FetchError(f"search service answered {err.code}") from err
        except (urllib.error.URLError, TimeoutError) as err:
            raise TransientFetchError(f"search service unreachable: {err}") from err


def interval_bounds(label: dt.date) -> tuple[str, str]:
    """The run interval labelled ``label``: 09:00 UTC to 09:00 UTC next day."""
    start = dt.datetime.combine(label, dt.time(9))
    end = start + dt.timedelta(days=1)
    fmt = "%Y-%m-%dT%H:%M:%S.00Z"
    return start.strftime(fmt), end.strftime(fmt)


def walk_chain(fetch, query: str, label: dt.date) -> Iterator[tuple]:
    """Follow one interval's cursor chain to its end; raise on a repeated cursor."""
    start, end = interval_bounds(label)
    cursor = None
    seen: set[str] = set()
    page_no = 0
    while True:
        page = fetch(query, start, end, cursor)
        page_no += 1
        yield (query, label, page_no, json.dumps(page, ensure_ascii=False, default=str))
        cursor = (page.get("meta") or {}).get("next_token")
        if not cursor:
            return
        if cursor in seen:
            raise FetchError(f"cursor {cursor!r} repeats in {query!r} {label}")
        seen.add(cursor)


def fetch_pages(intervals: DataFrame, fetch, tasks: int | None = None) -> DataFrame:
    """Every page of the intervals that could be fetched whole.

    ``intervals`` has ``query`` and ``interval_date``; ``fetch`` answers one
    request, such as ``HttpTransport(...).fetch``. ``tasks`` bounds how many
    intervals are fetched at the same time, to stay within the service's rate
    limits. The answers are stored first, so the service is asked only once.
    """
    names = FETCHED_TYPE.fieldNames()

    def walk(frames):
        for frame in frames:
            for query, label in zip(frame["query"], frame["interval_date"]):
                try:
                    for page in walk_chain(fetch, query, label):
                        yield pd.DataFrame([(*page, False)], columns=names)
                except (RuntimeError, ValueError):
                    # A fetch function can bring its own copy of FetchError, which is a RuntimeError too.
                    # An answer that isn't JSON is a ValueError.
                    yield pd.DataFrame([(query, label, 0, None, True)], columns=names)

    tasks = tasks or int(intervals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = intervals.select("query", "interval_date").distinct().repartition(tasks, "query", "interval_date")
    fetched = cut_lineage(spread.mapInPandas(walk, FETCHED_TYPE), "fetched")
    failed = fetched.where("failed").select("query", "extract_date")
    return fetched.join(failed, ["query", "extract_date"], "left_anti").drop("failed")


def decode_pages(raw: DataFrame) -> DataFrame:
    """Typed bronze rows from extracted page text."""
    return raw.select("query", "extract_date", "page_no", F.from_json("payload", PAGE_TYPE).alias("page"),
                      "payload").select("query", "extract_date", "page_no", "page.*", "payload")


ship_module(__name__)
