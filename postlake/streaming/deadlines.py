"""Alarms for run intervals that have no whole copy in bronze when their deadline passes.

Time is the latest landing seen so far. Each micro-batch of bronze pages moves it on,
and the intervals whose deadline it passes are judged once, by the pages that
had landed until then. Judged dates are remembered next to the alarms, so neither a
restart nor a replayed batch repeats or withdraws one. Intervals of which nothing
landed are found too, as terms and dates are known without any page.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from postlake.functions.columns import interval_end
from postlake.session import fresh_dir
from postlake.sources.lake import read_stream, read_table
from postlake.sources.sinks import write_parquet
from postlake.streaming.incremental import read_parquet_or_none, run_to_end

DELAY = dt.timedelta(days=1)
_PAGES = StructType([
    StructField("query", StringType()), StructField("run_id", LongType()), StructField("page_no", IntegerType()),
    StructField("next_token", StringType()), StructField("landed_at", TimestampType()), StructField("extract_date", DateType()),
])
ALARMS = StructType([
    StructField("query", StringType()), StructField("extract_date", DateType()),
    StructField("deadline", TimestampType()), StructField("n_pages", LongType()),
])


def whole_copies(pages: DataFrame) -> DataFrame:
    """(query, extract_date) with a run whose pages are numbered from 1 and linked up to a last one."""
    n = F.count(F.lit(1))
    runs = pages.groupBy("query", "extract_date", "run_id").agg(
        n.alias("n"), F.min("page_no").alias("first"), F.max("page_no").alias("last"), F.count_distinct("page_no").alias("numbers"),
        F.count("next_token").alias("links"), F.count_distinct("next_token").alias("tokens"),
        F.max(F.struct("page_no", F.col("next_token").isNull().alias("ends")))["ends"].alias("ends"),
    )
    whole = "first = 1 and last = n and numbers = n and links = n - 1 and tokens = n - 1 and ends"
    return runs.where(whole).select("query", "extract_date").distinct()


def missed_intervals(pages: DataFrame, watchlist: DataFrame, dates: list[dt.date], delay: dt.timedelta) -> DataFrame:
    """Every term's intervals of ``dates`` without a whole copy among the pages that landed in time."""
    due = watchlist.select("query", F.explode(F.array(*map(F.lit, dates))).alias("extract_date"))
    deadline = interval_end(F.col("extract_date")) + F.lit(delay)
    in_time = pages.where(F.col("extract_date").isin(dates) & (F.col("landed_at") <= deadline))
    landed = in_time.groupBy("query", "extract_date").agg(F.count(F.lit(1)).alias("n"))
    keys = ["query", "extract_date"]
    return due.join(whole_copies(in_time), keys, "left_anti").join(landed, keys, "left").select(
        *keys, deadline.alias("deadline"), F.coalesce("n", F.lit(0)).cast("long").alias("n_pages")
    )


def overdue_intervals(spark: SparkSession, root: str, state_dir: str, delay: dt.timedelta = DELAY, **source_options) -> DataFrame:
    """All alarms so far, one row per overdue (query, extract_date).

    Pages must come in the order in which they landed, those of one instant together.
    """
    watchlist = read_table(spark, root, "watchlist")
    pages_dir, judged_dir, alarms_dir = (f"{state_dir}/{name}" for name in ("pages", "judged", "alarms"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pages = batch.select("query", "run_id", "page_no", F.col("meta.next_token").alias("next_token"), "landed_at", "extract_date")
        write_parquet(pages, f"{pages_dir}/batch_id={batch_id}", partition_by=["extract_date"], replace="static")
        # The latest interval whose deadline is at or before the latest landing.
        past = F.to_date(F.max("landed_at") - F.lit(delay + dt.timedelta(days=1, hours=9)))
        now = pages.agg(F.min("extract_date").alias("first"), past.alias("last")).first()
        judged = read_parquet_or_none(spark, judged_dir)
        before = judged and judged.where(F.col("batch_id") < batch_id).agg(F.min("first").alias("first"), F.max("last").alias("last")).first()
        spans = [r for r in (now, before) if r and r.first is not None]
        if not spans:
            return
        first, last = min(r.first for r in spans), max(r.last for r in spans)
        spark.createDataFrame([(first, last)], "first date, last date").write.mode("overwrite").parquet(f"{judged_dir}/batch_id={batch_id}")
        dates = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
        if before and before.first is not None:
            dates = [d for d in dates if not before.first <= d <= before.last]
        if dates:
            stored = spark.read.schema(StructType([*_PAGES.fields, StructField("batch_id", LongType())])).parquet(pages_dir)
            missed = missed_intervals(stored.where(F.col("batch_id") <= batch_id), watchlist, dates, delay)
            missed.write.mode("overwrite").parquet(f"{alarms_dir}/batch_id={batch_id}")

    run_to_end(read_stream(spark, root, "search_pages", **source_options), handle, f"{state_dir}/checkpoint")
    found = read_parquet_or_none(spark, alarms_dir)
    return spark.createDataFrame([], ALARMS) if found is None else found.select(*ALARMS.names)


def run_stream_overdue_intervals(spark: SparkSession, root: str) -> DataFrame:
    return overdue_intervals(spark, root, fresh_dir(spark, "overdue-intervals"))


STREAM_OVERDUE_INTERVALS_SQL = """
with b as (select min(extract_date) as s, max(landed_at) at time zone 'UTC' as now from search_pages),
d as (select cast(unnest(generate_series(cast(s as timestamp), now, interval 1 day)) as date) as extract_date, now from b),
e as (select w.query, extract_date, extract_date + interval 57 hour as deadline from d, watchlist w
      where extract_date + interval 57 hour <= now),
p as (select s.query, s.extract_date, run_id, page_no, s.meta.next_token as t from search_pages s
      join e on s.query = e.query and s.extract_date = e.extract_date and s.landed_at at time zone 'UTC' <= e.deadline),
r as (select query, extract_date, run_id from p group by 1, 2, 3
      having list_sort(list(page_no)) = range(1, count(*) + 1) and count(t) = count(*) - 1
        and count(distinct t) = count(*) - 1 and max(case when t is null then page_no end) = count(*))
select query, extract_date, deadline, (select count(*) from p where p.query = e.query and p.extract_date = e.extract_date) as n_pages
from e where not exists (select 1 from r where r.query = e.query and r.extract_date = e.extract_date)
"""
