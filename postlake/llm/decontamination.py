"""Finding benchmark items in training documents, also edited ones.

Runs of four words are seeds. A bitmap of all item seeds, of a fixed size, is
broadcast, so that a document is cut down to the passages around seeds that
items may have. An equi-join on the seeds' hashes pairs passages with items:
one common seed is enough. Each pair is then aligned word by word with the
Smith-Waterman algorithm, which finds the best matching stretch in spite of
changed, added and missing words. Pairs with too few words in common for any
alignment to reach the least score are passed over.

Whether a document holds an item depends on these two texts only. So an item
that leaked into a large part of all documents, or into every one, is found in
each of them, and a stock phrase that makes up enough of a short item is a match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.bitmap import may_be_in, value_bitmap
from postlake.llm.tables import in_small_batches, read_corpus
from postlake.llm.text import lower, shingle_hashes, slices, word_spans
from postlake.session import cut_lineage

SEED_WORDS = 4
# Alignment score per word.
MATCH, MISMATCH, GAP = 1.0, -1.0, -1.0
# A hit has this part of the best possible score of an item, or as much as so many words.
MIN_PART, ENOUGH_WORDS = 0.4, 20


def _word_lists(texts: list[str | None]) -> Iterator[np.ndarray]:
    for _, run in slices(lower(texts)):
        words, bounds, _, _ = word_spans(run)
        yield from (words[a:b] for a, b in zip(bounds[:-1], bounds[1:]))


def _seeds(words: np.ndarray) -> np.ndarray:
    return shingle_hashes(words, SEED_WORDS) if len(words) >= SEED_WORDS else words[:0]


def _items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = list(_word_lists(batch.column(1).to_pylist()))
        columns = [[w.view(np.int64) for w in lists], [np.unique(_seeds(w)).view(np.int64) for w in lists]]
        arrays = [pa.array(c, pa.list_(pa.int64())) for c in columns]
        yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=["item_id", "item_words", "seeds"])


def _passages(bitmap: np.ndarray, margin: int):
    """Stretches of documents around possible item seeds, overlapping ones joined."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[int, int, np.ndarray, np.ndarray]] = []
            for i, words in enumerate(_word_lists(batch.column(1).to_pylist())):
                seeds = _seeds(words)
                hits = np.flatnonzero(may_be_in(bitmap, seeds))
                if not len(hits):
                    continue
                for near in np.split(hits, np.flatnonzero(np.diff(hits) > 2 * margin) + 1):
                    start = max(0, near[0] - margin)
                    rows.append((i, start, words[start : near[-1] + SEED_WORDS + margin], np.unique(seeds[near])))
            places, starts, words, seeds = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(places, pa.int64())),
                    pa.array(starts, pa.int64()),
                    *(pa.array([x.view(np.int64) for x in c], pa.list_(pa.int64())) for c in (words, seeds)),
                ],
                names=["doc_id", "start", "words", "seeds"],
            )

    return find


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Score of the best local alignment and where it ends in the passage (exclusive)."""
    steps = -GAP * np.arange(1, len(passage) + 1)
    above = np.zeros(len(passage) + 1)
    best, end = 0.0, 0
    for word in item:
        row = np.maximum(above[:-1] + np.where(passage == word, MATCH, MISMATCH), above[1:] + GAP)
        row = np.maximum(row, 0)
        # Gaps in the item: each cell may continue any cell to its left.
        row = np.maximum.accumulate(row + steps) - steps
        above = np.concatenate(([0.0], row))
        at = int(row.argmax()) if len(row) else 0
        if len(row) and row[at] > best:
            best, end = float(row[at]), at + 1
    return best, end


def _may_match(item: np.ndarray, passage: np.ndarray) -> bool:
    """False if even a match of every item word that the passage has would score too little for a hit."""
    return MATCH * np.isin(item, passage).sum() >= min(MATCH * len(item) * MIN_PART, MATCH * ENOUGH_WORDS)


def _align_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passages, items = ([np.array(x, np.int64) for x in batch.column(i).to_pylist()] for i in (3, 4))
        found = [align(i, p) if _may_match(i, p) else (0.0, 0) for i, p in zip(items, passages)]
        scores = pa.array([s for s, _ in found], pa.float64())
        parts = pa.array([s / (MATCH * len(i)) for (s, _), i in zip(found, items)], pa.float64())
        ends = pa.array([e for _, e in found], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], scores, parts, ends], names=["doc_id", "item_id", "start", "score", "part", "end"]
        )


def find_items(
    docs: DataFrame, items: DataFrame, text: str = "text", doc_id: str = "doc_id", item_text: str = "text", item_id: str = "item_id"
) -> DataFrame:
    """Documents that hold an item: doc_id, item_id, score, part and end_word.

    ``score`` is the number of matching words less the number of edits, ``part``
    the same as a part of the item's words, ``end_word`` the place in the
    document (in words) where the match ends. One row per document and item,
    the best match. Items of fewer than four words have no seed and match
    nothing, as do null and empty texts. Rows with the same doc_id count as one document.
    """
    docs = in_small_batches(docs).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("text is not null")
    items = items.select(F.col(item_id).cast("long").alias("item_id"), F.col(item_text).alias("text")).where("text is not null")
    known = cut_lineage(
        items.distinct().mapInArrow(_items, "item_id long, item_words array<long>, seeds array<long>"), "leak-items"
    )
    item_seeds = known.select("item_id", "item_words", F.explode("seeds").alias("seed"))
    margin = known.agg(F.max(F.size("item_words")).alias("n")).first().n or 0
    found = docs.mapInArrow(
        _passages(value_bitmap(item_seeds, "seed"), margin), "doc_id long, start long, words array<long>, seeds array<long>"
    )
    passages = cut_lineage(found.withColumn("passage", F.xxhash64("doc_id", "start", "words")), "leak-passages")
    hits = passages.select("passage", F.explode("seeds").alias("seed"))
    pairs = (
        hits.join(item_seeds.select("seed", "item_id", F.xxhash64("item_words").alias("item")), "seed")
        .select("passage", "item_id", "item")
        .distinct()
    )
    wanted = known.select("item_id", F.xxhash64("item_words").alias("item"), "item_words").distinct()
    aligned = (
        pairs.join(wanted, ["item_id", "item"])
        .join(passages.dropDuplicates(["passage"]), "passage")
        .select("doc_id", "item_id", "start", "words", "item_words")
        .mapInArrow(_align_pairs, "doc_id long, item_id long, start long, score double, part double, end long")
    )
    hit = (F.col("part") >= MIN_PART) | (F.col("score") >= MATCH * ENOUGH_WORDS)
    best = F.max(F.struct("score", "part", (F.col("start") + F.col("end")).alias("end_word"))).alias("best")
    return aligned.where(hit).groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def clean_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, all columns kept; rows with the same or no doc_id are judged by their own texts."""
    mark = F.xxhash64("doc_id", "text")
    leaks = find_items(docs.select(mark.alias("doc_id"), "text"), items)
    leaked = cut_lineage(leaks.select(F.col("doc_id").alias("leaked")).distinct(), "leaked-documents")
    rows = docs.select(F.struct("*").alias("row"), mark.alias("mark"))
    return rows.join(leaked, F.col("mark") == F.col("leaked"), "left_anti").select("row.*")


def run_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the match."""
    return find_items(read_corpus(spark, root, "documents"), read_corpus(spark, root, "benchmark"))
