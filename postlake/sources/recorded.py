"""Result pages taken from recorded answers of the search service.

Every answer names the cursor of the next page, so the pages of an interval
form a chain that starts at the request without a cursor. Chains of all
intervals are followed at once by joins that double the distance with every
step: a chain of a thousand pages takes ten steps. Only ids and cursors take
part; the answers themselves are read at the end, for whole chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.columns import page_cursor
from postlake.session import cut_lineage
from postlake.sources.payloads import one_json_object

INTERVAL = ("query", "interval_date")


def _position(cursor: str) -> F.Column:
    """A request's place in its chain: its cursor, or the start of the chain."""
    return F.coalesce(F.concat(F.lit("at "), cursor), F.lit("start"))


def latest_answers(responses: DataFrame, intervals: DataFrame) -> DataFrame:
    """The newest successful answer to each request of the given intervals.

    A request whose newest answer is not one JSON object has none.
    """
    wanted = intervals.select(
        *INTERVAL, F.col("interval_start").alias("start_time"), F.col("interval_end").alias("end_time")
    ).distinct()
    answers = responses.where(F.col("status") == 200).join(wanted, ["query", "start_time", "end_time"])
    newest = (
        answers.select(
            *INTERVAL, _position("page_token").alias("position"),
            F.struct(
                "requested_at", "request_id", one_json_object("body").alias("readable"),
                F.nullif(page_cursor("body"), F.lit("")).alias("cursor"),
            ).alias("answer"),
        )
        .groupBy(*INTERVAL, "position")
        .agg(F.max("answer").alias("answer"))
    )
    return newest.where("answer.readable").select(*INTERVAL, "position", "answer.request_id", "answer.cursor")


def number_pages(answers: DataFrame) -> DataFrame:
    """Pages of whole chains with their ``page_no`` from 1.

    A chain is whole if it gets from its start to a page without a cursor. One
    that leads to a missing page, or back to an earlier one, gives no rows.
    """
    longest = answers.groupBy(*INTERVAL).count().agg(F.max("count")).collect()[0][0] or 0
    # ``ahead`` is the position ``step`` pages later; pages nearer to the start than that have their number.
    pages = answers.select(
        *INTERVAL, "position", "request_id", F.col("cursor").isNull().alias("is_last"),
        F.when(F.col("cursor").isNotNull(), _position("cursor")).alias("ahead"),
        F.when(F.col("position") == "start", F.lit(1)).alias("page_no"),
    )
    step = 1
    while step < longest:
        further = pages.select(*INTERVAL, F.col("position").alias("ahead"), F.col("ahead").alias("further"))
        reached = (
            pages.where(F.col("page_no").isNotNull() & F.col("ahead").isNotNull())
            .groupBy(*INTERVAL, F.col("ahead").alias("position"))
            .agg((F.min("page_no") + step).alias("reached_no"))
        )
        pages = cut_lineage(
            pages.join(further, [*INTERVAL, "ahead"], "left")
            .join(reached, [*INTERVAL, "position"], "left")
            .select(
                *INTERVAL, "position", "request_id", "is_last", F.col("further").alias("ahead"),
                F.coalesce("page_no", "reached_no").alias("page_no"),
            ),
            "chains",
        )
        step *= 2
    numbered = pages.where(F.col("page_no").isNotNull())
    return numbered.join(numbered.where("is_last").select(*INTERVAL), list(INTERVAL), "left_semi").select(
        *INTERVAL, "page_no", "request_id"
    )


def recorded_pages(responses: DataFrame, intervals: DataFrame) -> DataFrame:
    """Every page of the intervals whose recorded chain is whole, as the service sent it.

    ``intervals`` has ``query``, ``interval_date``, ``interval_start`` and
    ``interval_end``. Returns the columns that ``search.fetch_pages`` returns.
    """
    pages = number_pages(cut_lineage(latest_answers(responses, intervals), "answers"))
    return cut_lineage(
        pages.join(responses.select("request_id", F.col("body").alias("payload")), "request_id").select(
            "query", F.col("interval_date").alias("extract_date"), "page_no", "payload"
        ),
        "recorded",
    )
