"""Erasing accounts from a lake, for instance after a deletion request.

Everything the accounts wrote and their profiles go from silver posts and users,
bronze pages and raw landed lines. Posts by others stay, also those that answer or
mention an erased account. Only partitions that hold something of the accounts are
rewritten, and their old files go with that.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions.shipping import ship_module
from postlake.plans.silver import SILVER_PARTITIONS, read_silver
from postlake.session import configure
from postlake.sources.payloads import one_json_object
from postlake.sources.sinks import replace_partitions

logger = logging.getLogger(__name__)

BRONZE_PARTITIONS = ("query", "extract_date")


def _among(value: Column, ids: Sequence[str]) -> Column:
    return F.coalesce(value.isin(*ids), F.lit(False))


def _rewrite(
    spark: SparkSession, path: str, partitions: Sequence[str], erased: Column, clean: Callable[[DataFrame], DataFrame], stays: Column | None = None,
    look: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> int:
    """Clean the partitions of a table that hold something to erase; returns how much that was.

    ``erased`` is the number of things to erase in a row; ``stays`` tells whether
    ``clean`` leaves the row in the table (by default all rows). ``look`` adds columns
    that ``erased`` needs.
    """
    stored = spark.read.parquet(path)
    # One small row per partition.
    left = F.count_if(F.lit(True) if stays is None else stays)
    touched = look(stored).groupBy(*partitions).agg(F.sum(erased).alias("n"), left.alias("left")).where("n > 0").collect()
    if not touched:
        return 0
    names = spark.createDataFrame([tuple(r[c] for c in partitions) for r in touched], stored.select(*partitions).schema)
    # A join alone reads every folder before it drops rows; these filters leave most folders unread.
    near = stored
    for c in partitions:
        near = near.where(F.col(c).isin({r[c] for r in touched}))
    kept = clean(near.join(F.broadcast(names), list(partitions), "left_semi")).select(*stored.columns)
    emptied = [{c: r[c] for c in partitions} for r in touched if not r.left]
    if len(emptied) < len(touched):
        replace_partitions(kept, path, partitions, emptied)
    else:
        replace_partitions(stored.limit(0), path, partitions, emptied)
    return sum(r.n for r in touched)


def _without(page: dict, ids: frozenset[str]) -> bool:
    """Take the accounts' posts and profiles out of a decoded page; False if there were none."""
    changed = False
    includes = page.get("includes")
    for holder, name, key in ((page, "data", "author_id"), (includes if isinstance(includes, dict) else {}, "users", "id")):
        rows = holder.get(name)
        if isinstance(rows, list):
            kept = [r for r in rows if not (isinstance(r, dict) and str(r.get(key)) in ids)]
            changed |= len(kept) < len(rows)
            holder[name] = kept
    return changed


def clean_lines(ids: Sequence[str]):
    """Raw lines without the accounts; a line without any of them stays the same text."""
    wanted = frozenset(ids)

    @F.pandas_udf("string")
    def clean(payloads: pd.Series) -> pd.Series:
        def one(payload: str) -> str:
            page = json.loads(payload)
            return json.dumps(page, ensure_ascii=False) if _without(page, wanted) else payload

        return payloads.map(one, na_action="ignore")

    return clean


def erase_accounts(spark: SparkSession, lake: str, ids: Sequence[str]) -> dict[str, int]:
    """Erase accounts from ``posts``, ``users``, ``search_pages`` and ``landed_lines`` under ``lake``.

    Returns how many posts and profiles (for landed lines: how many lines) were
    erased or cleaned per table, and logs it. A broken line that names one of the
    accounts can't be taken apart, so its text goes as a whole. Running again
    changes nothing; ids that occur nowhere and an empty list neither.
    """
    configure(spark)
    ids = sorted(set(ids))
    if not ids:
        return dict.fromkeys(("posts", "users", "search_pages", "landed_lines"), 0)
    counts = {}
    for table, column in (("posts", "author_id"), ("users", "id")):
        hit = _among(F.col(column), ids)
        counts[table] = _rewrite(spark, f"{lake}/{table}", SILVER_PARTITIONS, hit.cast("int"), lambda rows, hit=hit: rows.where(~hit), stays=~hit)

    def others(rows: str, field: str) -> Column:
        return F.filter(rows, lambda r: ~_among(r[field], ids))

    def size(rows: Column | str) -> Column:
        return F.coalesce(F.when(F.size(rows) > 0, F.size(rows)), F.lit(0))

    data, users = others("data", "author_id"), others("includes.users", "id")
    counts["search_pages"] = _rewrite(
        spark, f"{lake}/search_pages", BRONZE_PARTITIONS,
        size("data") - size(data) + size("includes.users") - size(users),
        lambda pages: pages.withColumn("data", data).withColumn("includes", F.col("includes").withField("users", users)),
    )

    whole = one_json_object("payload")
    named = F.arrays_overlap(F.regexp_extract_all("payload", F.lit(r"([\p{L}\p{N}_]+)"), 1), F.array(*map(F.lit, ids)))

    def cleaned(lines: DataFrame) -> DataFrame:
        """Lines with their ``cleaned`` text; each is searched and parsed once."""
        rows = lines.withColumn("named", named)
        rows = rows.withColumn("whole", F.when(F.col("named") & whole, F.col("payload")))
        text = F.when(F.col("whole").isNotNull(), clean_lines(ids)("whole")).when(F.col("named"), "").otherwise(F.col("payload"))
        return rows.withColumn("cleaned", text)

    counts["landed_lines"] = _rewrite(
        spark, f"{lake}/landed_lines", BRONZE_PARTITIONS, (~F.col("cleaned").eqNullSafe(F.col("payload"))).cast("int"),
        lambda lines: cleaned(lines).withColumn("payload", F.col("cleaned")), look=cleaned,
    )
    logger.info("erased rows: %s", counts)
    return counts


def run_erase_accounts(spark: SparkSession, root: str, ids: str) -> DataFrame:
    """Erase accounts (ids parted by commas) from the lake ``root`` and return its silver posts."""
    erase_accounts(spark, root, [i for i in ids.split(",") if i])
    return read_silver(spark, root)


ship_module(__name__)
