"""Removal of strings that occur more than once, however far apart.

A string of ``length`` bytes that also starts anywhere else is removed at each
of its places. Suffix arrays find these strings. As no array can hold a whole
corpus, texts are cut into pieces such that equal strings always meet:

1. Every string of ``length`` bytes has an anchor, the run of bytes in it with
   the smallest hash. Neighbouring strings mostly share theirs, and form one piece.
2. Equal pieces are counted and kept once. An anchor that occurs once in the
   corpus can't be part of a repeated string, so its piece goes.
3. Pieces with the same anchor go to the same task, which sorts their suffixes
   and compares neighbours.
4. An anchor with more different pieces than one array can hold, such as a
   common line in ever new surroundings, is cut further: its pieces count as
   texts and get longer anchors. Anchors as long as the strings themselves
   leave only equal pieces, so this ends.

What is found goes back to every text that has such a piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.suffix_array import MAX_BYTES, common_prefixes, suffix_array
from postlake.llm.tables import in_small_batches, read_corpus
from postlake.llm.text import mix
from postlake.session import cut_lineage

REPEAT_BYTES = 400
# Strings whose anchors are sought at once.
_STARTS = 1 << 18
_BASE = 0x9E3779B97F4A7C15
# Parts pieces in an array; never part of UTF-8.
_SEPARATOR = b"\xff"


def _anchor_lengths(length: int) -> list[int]:
    """Bytes of an anchor on each level, from short ones to whole strings."""
    return sorted({max(1, length // 4), max(1, length - length // 13), length})


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base & ((1 << 64) - 1), np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def cut_pieces(data: np.ndarray, offsets: np.ndarray, length: int, anchor: int, powers) -> tuple[np.ndarray, ...]:
    """Pieces of texts that lie one after another in ``data`` from ``offsets`` on.

    Returns the start of each piece in ``data``, its number of strings, and the
    hashes of its anchor and of the whole piece.
    """
    up, down = powers
    n, span = len(data), length - anchor + 1
    sums = np.concatenate(([np.uint64(0)], np.cumsum((data + np.uint64(1)) * up[:n], dtype=np.uint64)))
    grams = mix((sums[anchor:] - sums[:-anchor]) * down[: n - anchor + 1])
    # Upper half of the hash and position: of equal hashes the first wins.
    keys = (grams & np.uint64(0xFFFFFFFF << 32)) | np.arange(len(grams), dtype=np.uint64)
    rows = np.concatenate((keys, np.full(-len(keys) % span, ~np.uint64(0)))).reshape(-1, span)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = n - length + 1
    least = np.minimum(behind[:starts], ahead[span - 1 : span - 1 + starts]) & np.uint64(0xFFFFFFFF)
    # Strings that lie within one text.
    text = np.searchsorted(offsets, np.arange(starts), side="right")
    inside = np.flatnonzero(offsets[text] >= np.arange(starts) + length)
    least, text = least[inside].astype(np.int64), text[inside]
    new = np.flatnonzero(np.concatenate((np.ones(min(1, len(inside)), bool), (np.diff(least) != 0) | (np.diff(text) != 0))))
    first, count = inside[new], np.diff(np.concatenate((new, [len(inside)])))
    end = first + count + length - 1
    return first, count, grams[least[new]], mix((sums[end] - sums[first]) * down[first])


def _cutter(length: int, anchor: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = _STARTS + length
        powers = _powers(_BASE, size + 1), _powers(pow(_BASE, -1, 1 << 64), size + 1)
        for batch in batches:
            texts = batch.column(3)
            offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
            data = np.frombuffer(texts.buffers()[2], np.uint8)
            for at in range(int(offsets[0]), int(offsets[-1]) - length + 1, _STARTS):
                part = data[at : min(at + _STARTS + length - 1, int(offsets[-1]))]
                first, count, anchors, pieces = cut_pieces(part, offsets - at, length, anchor, powers)
                text = np.searchsorted(offsets, first + at, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(i).take(pa.array(text)) for i in range(3)),
                        pa.array(first + at - offsets[text], pa.int32()),
                        pa.array(count, pa.int32()),
                        pa.array(anchors.view(np.int64)),
                        pa.array(pieces.view(np.int64)),
                    ],
                    names=["a", "b", "copies", "first", "n", "anchor", "piece"],
                )

    return cut


def repeated_starts(pieces: list[bytes], copies: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where strings start that occur more than once in a list of different pieces.

    Each piece counts ``copies`` times. Returns runs of neighbouring starts:
    index of the piece, first start and end (exclusive).
    """
    text = np.frombuffer(_SEPARATOR.join(pieces), np.uint8)
    order = suffix_array(text)
    shared = common_prefixes(text, order) >= length
    repeated = np.zeros(len(text) + 1, bool)
    repeated[order] = shared | np.concatenate((shared[1:], [False]))
    sizes = np.array([len(p) for p in pieces])
    offsets = np.concatenate(([0], np.cumsum(sizes + 1)))
    for i in np.flatnonzero(copies > 1):
        repeated[offsets[i] : offsets[i + 1]] = True
    for start, size in zip(offsets, sizes):
        repeated[start + max(0, size - length + 1) : start + size + 1] = False
    edges = np.flatnonzero(np.diff(np.concatenate(([False], repeated)).astype(np.int8)))
    first, end = edges[::2], edges[1::2]
    piece = np.searchsorted(offsets, first, side="right") - 1
    return piece, first - offsets[piece], end - offsets[piece]


def _sorter(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, int, bytes]] = []
        size = begun = 0

        def found(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
            piece, lo, hi = repeated_starts([r[3] for r in rows], np.array([r[2] for r in rows]), length)
            keys = np.array([r[:2] for r in rows], np.int64)[piece]
            return pa.RecordBatch.from_arrays(
                [pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(lo, pa.int32()), pa.array(hi, pa.int32())],
                names=["anchor", "piece", "lo", "hi"],
            )

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held and row[:2] == held[-1][:2]:
                    continue
                if held and row[0] != held[-1][0]:
                    begun = len(held)
                if size + len(row[3]) + 1 > MAX_BYTES:
                    # All pieces of the anchor at hand stay together.
                    yield found(held[:begun])
                    held = held[begun:]
                    size, begun = sum(len(r[3]) + 1 for r in held), 0
                held.append(row)
                size += len(row[3]) + 1
        if held:
            yield found(held)

    return find


def _repeats(texts: DataFrame, length: int, anchors: list[int]) -> DataFrame:
    """Runs of repeated strings in ``texts`` (a, b, copies, text): a, b, lo and hi."""
    found = cut_lineage(
        texts.mapInArrow(_cutter(length, anchors[0]), "a long, b long, copies long, first int, n int, anchor long, piece long"),
        "text-pieces",
    )
    pieces = found.groupBy("anchor", "piece").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("a", "b", "first", "n")).alias("at")
    )
    common = pieces.groupBy("anchor").agg(F.sum("copies").alias("rows"), F.count("*").alias("different")).where("rows > 1")
    most = MAX_BYTES // (2 * length)
    wanted = cut_lineage(
        pieces.join(common, "anchor").select("at.*", "anchor", "piece", "copies", (F.col("different") > most).alias("many")),
        "repeated-pieces",
    )
    cut = F.expr(f"substring(text, first + 1, n + {length - 1})")
    told = texts.drop("copies").join(wanted, ["a", "b"]).select("anchor", "piece", "copies", cut.alias("text"), "many")
    crowded = len(anchors) > 1 and not wanted.where("many").isEmpty()
    if crowded:
        told = cut_lineage(told, "piece-texts")
    together = told.where(~F.col("many")).drop("many").repartition("anchor").sortWithinPartitions("anchor", "piece")
    runs = together.mapInArrow(_sorter(length), "anchor long, piece long, lo int, hi int")
    if crowded:
        parts = told.where("many").select(F.col("anchor").alias("a"), F.col("piece").alias("b"), "copies", "text")
        runs = runs.union(_repeats(parts.dropDuplicates(["a", "b"]), length, anchors[1:]))
    return found.join(runs, ["anchor", "piece"]).select("a", "b", (F.col("first") + F.col("lo")).alias("lo"), (F.col("first") + F.col("hi")).alias("hi"))


def _remainder(length: int):
    @F.pandas_udf("kept binary, n_spans long")
    def remainder(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        kept, spans = [], []
        for text, run in zip(texts, runs):
            if text is None:
                kept.append(None)
                spans.append(0)
                continue
            left, end, n = [], 0, 0
            for lo, hi in sorted((r["lo"], r["hi"]) for r in run):
                if lo > end or not n:
                    left.append(text[end:lo])
                    n += 1
                end = max(end, hi + length - 1)
            left.append(text[end:])
            kept.append(b"".join(left))
            spans.append(n)
        return pd.DataFrame({"kept": kept, "n_spans": spans})

    return remainder


def remove_repeats(docs: DataFrame, length: int = REPEAT_BYTES, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """All rows of ``docs`` as struct ``row``, with what is left of each text.

    ``kept`` holds the remaining bytes, which can begin or end within a
    character; ``n_bytes``, ``n_removed`` and ``n_spans`` count the bytes of the
    text, those removed, and the runs removed. All places of a repeated
    string go, the first one too. So repeated rows and copies of texts of
    ``length`` bytes or more lose everything, and shorter texts lose nothing.
    Null texts count as empty; null doc_ids are ids like any other.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = in_small_batches(docs).select(
        F.struct("*").alias("row"),
        F.xxhash64(doc_id, text).alias("a"),
        F.xxhash64(F.lit(length), text, doc_id).alias("b"),
        body.alias("text"),
    )
    texts = rows.where(F.octet_length("text") >= length).select("a", "b", F.lit(1).cast("long").alias("copies"), "text")
    runs = _repeats(texts, length, _anchor_lengths(length))
    runs = runs.groupBy("a", "b").agg(F.collect_set(F.struct("lo", "hi")).alias("runs"))
    left = rows.join(runs, ["a", "b"], "left").withColumn(
        "left", _remainder(length)(F.when(F.col("runs").isNotNull(), F.col("text")), "runs")
    )
    kept = F.coalesce("left.kept", "text")
    return left.select(
        "row",
        F.octet_length("text").cast("long").alias("n_bytes"),
        (F.octet_length("text") - F.octet_length(kept)).cast("long").alias("n_removed"),
        F.col("left.n_spans").alias("n_spans"),
        kept.alias("kept"),
    )


def run_unrepeated_texts(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings that occur more than once, as counts and a checksum."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    return remove_repeats(docs).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
