"""Approximate statistics with bounded memory.

* Distinct authors per day: HyperLogLog++ (``approx_count_distinct``), whose
  per-group state is a fixed-size register array, merged across tasks.
* Like-count quantiles per day: ``percentile_approx`` (a Greenwald-Khanna
  style summary) with a fixed accuracy; the answer is always an observed value.
* Distinct authors over any span of dates: one stored summary per creation date
  (``hll_sketch_agg``). Summaries of several dates merge into that of all of them, so
  a span is answered without reading posts again.
* Heaviest authors: a Misra-Gries summary per Spark partition, merged by
  adding the per-partition counters. Each task keeps at most ``capacity``
  counters (plus one Arrow batch), so memory does not grow with the number of
  authors; the estimate undercounts by at most N / (capacity + 1) overall.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from postlake.functions.columns import event_date
from postlake.functions.shipping import ship_module
from postlake.session import cut_lineage
from postlake.sources.sinks import write_parquet

# Relative standard deviation of the distinct-author estimate.
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Misra-Gries counters kept per partition, and the share of rows above which
# an author is reported.
HEAVY_CAPACITY = 2_000
HEAVY_REPORT_SHARE = 0.0075


def approx_distinct_authors_daily(posts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return posts.groupBy(event_date("created_at").alias("created_date")).agg(
        F.approx_count_distinct("author_id", rsd).cast("bigint").alias("n_authors_est"),
        F.count(F.lit(1)).alias("n_rows"),
    )


# Registers of a stored summary, as a power of two: standard error about 0.8 %.
SKETCH_BITS = 14


def daily_author_sketches(posts: DataFrame) -> DataFrame:
    """One mergeable summary of the authors per creation date; rows without author or date don't count."""
    rows = posts.select(event_date("created_at").alias("created_date"), "author_id").where(
        F.col("created_date").isNotNull() & F.col("author_id").isNotNull()
    )
    return rows.groupBy("created_date").agg(F.hll_sketch_agg("author_id", F.lit(SKETCH_BITS)).alias("authors"))


def add_author_sketches(posts: DataFrame, store: str) -> DataFrame:
    """Merge the summaries of new posts into the table at ``store`` and return it.

    Only creation dates among the new posts are replaced. Posts added again, or in
    another order, give the same summaries.
    """
    spark = posts.sparkSession
    new = cut_lineage(daily_author_sketches(posts), "author-sketches")
    schema = new.schema
    try:
        stored = spark.read.schema(schema).parquet(store)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        both = new.unionByName(stored.join(new.select("created_date"), "created_date", "left_semi"))
        merged = both.groupBy("created_date").agg(F.hll_union_agg("authors").alias("authors"))
        new = cut_lineage(merged, "author-sketches")
    write_parquet(new, store, partition_by=["created_date"])
    return spark.read.schema(schema).parquet(store)


def authors_between(sketches: DataFrame, start: dt.date, end: dt.date) -> int:
    """Estimated number of accounts active from ``start`` to ``end``, both included."""
    span = sketches.where(F.col("created_date").between(F.lit(start), F.lit(end)))
    estimate = span.agg(F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("n")).first().n
    return estimate or 0


def active_authors_rolling(sketches: DataFrame, spans: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Estimated accounts active in the last days up to each creation date, for each length of ``spans``."""
    # Each summary goes to the dates whose longest span holds it.
    days = F.sequence(F.lit(0), F.lit(max(spans) - 1))
    sent = sketches.select("authors", F.explode(days).alias("age"), "created_date").select(
        F.date_add("created_date", F.col("age")).alias("created_date"), "age", "authors"
    )
    counts = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("authors")))).alias(f"authors_{n}d") for n in spans
    ]
    return sent.join(sketches.select("created_date"), "created_date", "left_semi").groupBy("created_date").agg(*counts)


def approx_like_quantiles(posts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("like_count", [0.5, 0.9, 0.99], accuracy)
    out = (
        posts.where(F.col("like_count").isNotNull())
        .groupBy(event_date("created_at").alias("created_date"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    )
    return out.select(
        "created_date", "n",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def _misra_gries(batches: Iterator[pd.DataFrame], capacity: int) -> Iterator[pd.DataFrame]:
    counters: dict[str, int] = {}
    seen = 0
    for batch in batches:
        values = batch["author_id"].dropna()
        seen += len(values)
        for key, n in values.value_counts().items():
            counters[key] = counters.get(key, 0) + int(n)
        if len(counters) > capacity:
            # Subtract the (capacity+1)-th largest count from every counter and
            # drop those that reach zero: the mergeable Misra-Gries step.
            cut = sorted(counters.values(), reverse=True)[capacity]
            counters = {k: v - cut for k, v in counters.items() if v > cut}
    yield pd.DataFrame({
        "author_id": list(counters.keys()) + [None],
        "est_rows": list(counters.values()) + [0],
        "rows_seen": [0] * len(counters) + [seen],
    })


def heavy_author_candidates(posts: DataFrame, capacity: int = HEAVY_CAPACITY) -> DataFrame:
    """Merged Misra-Gries counters: (author_id, est_rows), plus the row total under a null id."""
    summaries = posts.select("author_id").mapInPandas(
        lambda it: _misra_gries(it, capacity),
        "author_id string, est_rows long, rows_seen long",
    )
    return summaries.groupBy("author_id").agg(
        F.sum("est_rows").alias("est_rows"), F.sum("rows_seen").alias("rows_seen")
    )


def approx_top_authors(posts: DataFrame, capacity: int = HEAVY_CAPACITY,
                       share: float = HEAVY_REPORT_SHARE) -> DataFrame:
    """Authors whose estimated share of rows reaches ``share``.

    The candidate table is bounded by ``capacity`` rows per partition and is
    checkpointed to the shared folder; the row total travels in the same
    table (under a null author), so posts are scanned once and one small
    collect gives the report threshold.
    """
    candidates = cut_lineage(heavy_author_candidates(posts, capacity))
    total = candidates.where(F.col("author_id").isNull()).select("rows_seen").collect()
    n = int(total[0][0]) if total else 0
    report = candidates.where(
        F.col("author_id").isNotNull() & (F.col("est_rows") >= F.lit(share * n))
    ).select("author_id", F.col("est_rows").cast("bigint"))
    return report


ship_module(__name__)
