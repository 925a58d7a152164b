"""Load-run bookkeeping: catch-up planning, reruns and delivery delays.

``load_runs`` has one row per load attempt of a (term, run interval). These
operators plan what to load next and report how reliably loads finished.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.columns import interval_end, interval_start, whole_seconds

# How far back the catch-up looks by default: the last complete interval and
# the six before it.
CATCH_UP_DAYS = 6


def last_complete_label(as_of: dt.datetime) -> dt.date:
    """Label of the last run interval that ended at or before ``as_of`` (UTC)."""
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return (as_of - dt.timedelta(hours=9)).date() - dt.timedelta(days=1)


def missing_intervals(
    watchlist: DataFrame,
    load_runs: DataFrame,
    as_of: dt.datetime,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Complete intervals of each tracked term without a successful load.

    Each term's candidate labels are generated with ``sequence``/``explode``
    on its own watchlist row (no cartesian join), then successful loads are
    removed with an anti-join.
    """
    end = end or last_complete_label(as_of)
    start = start or end - dt.timedelta(days=CATCH_UP_DAYS)
    as_of_ts = F.lit(as_of).cast("timestamp")
    labels = watchlist.select(
        "query",
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("interval_date"),
    ).where(F.col("interval_date") >= F.lit(start))
    candidates = labels.select(
        "query", "interval_date",
        interval_start(F.col("interval_date")).alias("interval_start"),
        interval_end(F.col("interval_date")).alias("interval_end"),
    ).where(F.col("interval_end") <= as_of_ts)
    done = load_runs.where(F.col("state") == "success").select("query", "interval_start").distinct()
    return candidates.join(done, ["query", "interval_start"], "left_anti").select(*candidates.columns)


def rerun_plan(load_runs: DataFrame) -> DataFrame:
    """Attempted intervals that never succeeded, with their latest attempt."""
    latest = F.max(
        F.struct(
            F.col("started_at").isNull().alias("queued"),
            F.col("started_at").alias("started_at"),
            F.col("try_number").alias("try_number"),
            F.col("run_id").alias("run_id"),
            F.col("state").alias("state"),
        )
    )
    per_interval = load_runs.groupBy("query", "interval_start").agg(
        F.max("interval_end").alias("interval_end"),
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(F.col("state") == "success").alias("_successes"),
        latest.alias("_last"),
    )
    return per_interval.where(F.col("_successes") == 0).select(
        "query", "interval_start", "interval_end",
        F.col("n_attempts").cast("bigint"),
        F.col("_last.state").alias("last_state"),
        F.col("_last.run_id").alias("last_run_id"),
    )


def run_sla_report(load_runs: DataFrame) -> DataFrame:
    """Per term: intervals, successes, stuck or failed runs and delivery delay."""
    success = F.col("state") == "success"
    per_interval = load_runs.groupBy("query", "interval_start").agg(
        F.max("interval_end").alias("interval_end"),
        F.count_if(success).alias("_successes"),
        F.min(F.when(success, F.col("ended_at"))).alias("_delivered"),
        F.count_if(F.col("state") == "failed").alias("_failed"),
        F.count_if(F.col("state") == "running").alias("_running"),
        F.count_if(F.col("state") == "queued").alias("_queued"),
    )
    delay = F.when(F.col("_successes") > 0, whole_seconds("_delivered", "interval_end"))
    per_query = per_interval.withColumn("_delay", delay).groupBy("query").agg(
        F.count(F.lit(1)).alias("n_intervals"),
        F.count_if(F.col("_successes") > 0).alias("n_success_intervals"),
        F.sum("_failed").alias("n_failed_runs"),
        F.sum("_running").alias("n_running_runs"),
        F.sum("_queued").alias("n_queued_runs"),
        F.avg("_delay").alias("mean_delay_s"),
        F.max("_delay").alias("max_delay_s"),
    )
    return per_query.select(
        "query",
        *[F.col(c).cast("bigint") for c in
          ("n_intervals", "n_success_intervals", "n_failed_runs", "n_running_runs", "n_queued_runs")],
        F.col("mean_delay_s").cast("double"),
        F.col("max_delay_s").cast("bigint"),
    )
