"""Sums over the pairs of ids that texts hold, with values from a table of pairs.

Pairs that very many rows hold are few, so their values are sent to every task.
Only the rest is shuffled, and no pair of it is frequent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.session import cut_lineage

# Most pairs whose values are sent to every task.
COMMON_PAIRS = 250_000


def numbered_rows(rows: DataFrame, label: str) -> DataFrame:
    """``rows``, written once with a number each (``row_no``), so that the numbers stay with them."""
    return cut_lineage(rows.withColumn("row_no", F.monotonically_increasing_id()), label)


def pair_sums(rows: DataFrame, values: DataFrame, common: int = COMMON_PAIRS, **sums: Column) -> DataFrame:
    """Sums over the pairs of each numbered row that has any: row_no and ``sums``.

    ``rows`` has ``pairs``, a list of structs with a and b; ``values`` has one row
    per a and b, with how many rows hold the pair (``rows``) and other columns to add up.
    """
    total = values.agg(F.sum("rows").alias("rows")).first().rows or 0
    # Fewer than ``common`` pairs can have more rows than this.
    often = math.ceil(total / common)
    pairs = rows.select("row_no", F.inline("pairs"))
    known = F.broadcast(values.where(F.col("rows") > often))
    rare = pairs.join(known, ["a", "b"], "left_anti").join(values.where(F.col("rows") <= often), ["a", "b"])
    parts = [p.groupBy("row_no").agg(*(F.sum(c).alias(name) for name, c in sums.items())) for p in (pairs.join(known, ["a", "b"]), rare)]
    return parts[0].union(parts[1]).groupBy("row_no").agg(*(F.sum(name).alias(name) for name in sums))
