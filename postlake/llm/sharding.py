"""Shards of nearly equal size by histogram sort.

Documents get a 60-bit key whose high bits come from the text and whose low
bits come from the doc_id, so equal texts lie next to each other. The splitters
between shards are found by counting: a histogram gives the exact number of
bytes below each candidate boundary, and only the bins that hold a splitter are
refined, until every splitter is within tolerance of its target. Splitters rest
on coarse boundaries where they can, so a group of equal texts is cut only if
shards would otherwise be uneven.

Then the rows are exchanged once, in ranges of keys that are much smaller than
a shard on large tables. A task sorts and numbers one range, so none has to
hold a whole shard, and a small table says how many rows of a shard lie in the
ranges before. The driver sees counts for the splitters between shards only,
so what it collects doesn't grow with the table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.llm.tables import read_corpus
from postlake.session import cut_lineage

SHARDS = 24
ROW_BYTES = 8
# Largest distance of a splitter from its target, as a part of one range.
TOLERANCE = 0.002
KEY_BITS, ID_BITS, STEP_BITS = 60, 20, 10
# Usual size of what one task sorts and numbers.
PIECE_BYTES = 256 << 20


def row_size(text: str) -> Column:
    """UTF-8 bytes of the text (none if null) and a fixed part."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def sort_key(text: str, doc_id: str) -> Column:
    high = F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 64 - KEY_BITS + ID_BITS)
    low = F.shiftrightunsigned(F.xxhash64(doc_id), 64 - ID_BITS)
    return F.shiftleft(high, ID_BITS).bitwiseOR(low)


def _histogram(keys: DataFrame, bits: int, inside: set[int]) -> dict[int, list[tuple[int, int]]]:
    """Bytes per bin of ``bits`` key bits, in order, for each of the given bins of the step before."""
    outer, inner = (F.shiftright("key", KEY_BITS - b) for b in (bits - STEP_BITS, bits))
    bins = keys.where(outer.isin(sorted(inside))).groupBy(outer.alias("outer"), inner.alias("bin"))
    found: dict[int, list[tuple[int, int]]] = {b: [] for b in inside}
    for r in bins.agg(F.sum("size").alias("size")).orderBy("bin").collect():
        found[r.outer].append((r.bin, r.size))
    return found


def find_splitters(keys: DataFrame, parts: int, tolerance: float = TOLERANCE) -> list[int]:
    """Keys that cut ``keys`` (key, size) into ``parts`` ranges of nearly equal size.

    A splitter is the first key of the range after it. Each step collects at
    most 2**STEP_BITS bins per splitter. Rows with the same key stay together.
    """
    total = keys.agg(F.sum("size").alias("size")).first().size or 0
    splitters = [0] * (parts - 1)
    # Splitter -> the bin it lies in and the bytes below that bin.
    unsettled = {i: (0, 0) for i in range(parts - 1)} if total else {}
    for bits in range(STEP_BITS, KEY_BITS + 1, STEP_BITS):
        if not unsettled:
            break
        bins = _histogram(keys, bits, {b for b, _ in unsettled.values()})
        for i, (outer, below) in list(unsettled.items()):
            target = total * (i + 1) / parts
            for inner, size in bins[outer]:
                if below + size > target:
                    break
                below += size
            off, edge = min((abs(target - below), inner), (abs(below + size - target), inner + 1))
            if off <= tolerance * total / parts or bits == KEY_BITS:
                splitters[i] = edge << (KEY_BITS - bits)
                del unsettled[i]
            else:
                unsettled[i] = (inner, below)
    return splitters


def _range_of(key: Column, splitters: list[int]) -> Column:
    """Number of splitters at or below the key."""
    return F.coalesce(F.size(F.filter(F.array(*map(F.lit, splitters)), lambda s: s <= key)), F.lit(0)) if splitters else F.lit(0)


def shard_documents(docs: DataFrame, shards: int = SHARDS, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """All rows of ``docs`` as struct ``row``, with size, shard and slot.

    Shards are numbered from 0, as are the slots within a shard, without gaps.
    ``size`` is what shards are balanced by. Null texts count as empty, null
    ids are an id like any other, and repeated rows get slots of their own.
    """
    rows = docs.select(F.struct("*").alias("row"), sort_key(text, doc_id).alias("key"), row_size(text).alias("size"))
    keys = cut_lineage(rows.select("key", "size"), "shard-keys")
    total = keys.agg(F.sum("size").alias("size")).first().size or 0
    shard = _range_of(F.col("key"), find_splitters(keys, shards)).cast("int")
    pieces = max(shards, math.ceil(total / PIECE_BYTES))
    ordered = rows.repartitionByRange(pieces, "key").sortWithinPartitions("key", F.col("row")[doc_id], F.col("row")[text])
    # Written before it is numbered on, so that a repeated task can't place rows differently.
    placed = cut_lineage(ordered.select(
        "row", "size", shard.alias("shard"), F.spark_partition_id().alias("piece"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("place"),
    ), "shard-rows")
    counts = placed.groupBy("shard", "piece").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    earlier = F.sum("n").over(Window.partitionBy("shard").orderBy("piece")) - F.col("n")
    shifts = cut_lineage(counts.select("shard", "piece", (earlier - F.col("first")).alias("shift")), "shard-shifts")
    return placed.join(shifts, ["shard", "piece"]).select("row", "size", "shard", (F.col("place") + F.col("shift")).alias("slot"))


def run_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, with its size and the checksum of its text."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    placed = shard_documents(docs)
    return placed.select(
        "row.doc_id",
        "size",
        F.crc32(F.coalesce("row.text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
