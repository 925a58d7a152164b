"""Near-duplicate documents by improved consistent weighted sampling.

A text is a weighted set of its five-word shingles; a weight is a damped term
frequency times a damped inverse document frequency. Two texts are linked when
their weighted Jaccard similarity (sum of the smaller weights over sum of the
larger ones) is at least 0.8, and a class is a connected component of links.

Candidates come from consistent weighted samples (Ioffe, 2010): two texts draw
the same sample with a probability equal to their similarity. Samples are
joined into bands, and texts that share a whole band are compared on their full
shingle sets. Small band groups are compared pair by pair. In a large group
every text is compared with one leader, the member that shares bands with most
other texts. If all match it, the group is one class and nothing is left to do,
also when a third of all texts are copies of one another.

If some don't, any two members may still be similar. All members of such groups,
matched ones too, go through an exact prefix-filter join: two similar texts have
a shingle in common before which neither has much weight, in an order from rare
to common. Pairs that cannot reach the similarity by what follows their common
shingle are passed over, as are pairs that links already connect; all others
are compared. So no link between members of a large group is lost.

Equal texts are collapsed before any of this, so copies cost one row each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.llm.tables import in_small_batches, read_corpus
from postlake.llm.text import mix, shingles
from postlake.operators.graph import label_components
from postlake.session import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_SAMPLES = 16, 5
# Document frequencies are counted in this many hashed buckets, so the table has a fixed size.
BUCKETS = 1 << 18
# The rarest shingle weighs this much more than one that every text has.
IDF_SPAN = 0.2
# Band groups up to this size are compared pair by pair.
SMALL_GROUP = 12
# Sums of weights may differ by this part with the order of adding.
ROUNDING = 1e-6

_SLOTS = 1 << 16
_CHUNK = 1 << 13


def _distinct_texts(column: pa.Array) -> tuple[list[str], np.ndarray]:
    """The distinct texts of a batch and the place of each row's text among them."""
    encoded = column.dictionary_encode()
    return encoded.dictionary.to_pylist(), encoded.indices.to_numpy(zero_copy_only=False)


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        texts, rows = _distinct_texts(batch.column(0))
        for copies, found in zip(np.bincount(rows, minlength=len(texts)), shingles(texts, SHINGLE_WORDS)):
            total[np.unique(found % np.uint64(BUCKETS)).astype(np.int64)] += copies
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])


def shingle_weights(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Inverse document frequency of each shingle bucket, between 1 and 1 + IDF_SPAN.

    Counts cover all documents. What other shingles add to a bucket on average is taken off.
    """
    texts = docs.select(F.col(text).alias("text")).where(F.col("text").isNotNull())
    n_docs = texts.count()
    rows = (
        texts.mapInArrow(_count_buckets, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    load = np.zeros(BUCKETS)
    load[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    frequency = np.clip(load - (load.sum() - load) / (BUCKETS - 1), 1, max(n_docs, 1))
    return (1 + IDF_SPAN * np.log(max(n_docs, 1) / frequency) / np.log(n_docs + 2)).astype(np.float32)


def weighted_set(found: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles in ascending order and their weights."""
    values, counts = np.unique(found, return_counts=True)
    return values, (1 + np.log(counts)) * idf[(values % np.uint64(BUCKETS)).astype(np.int64)]


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum of smaller weights over sum of larger weights; 0 when both sets are empty."""
    _, at_a, at_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][at_a], b[1][at_b]).sum()
    every = a[1].sum() + b[1].sum() - shared
    return float(shared / every) if every else 0.0


class Sampler:
    """Consistent weighted samples of a set, joined into band hashes."""

    def __init__(self) -> None:
        draw = np.random.default_rng(7)
        self.r = draw.gamma(2, 1, _SLOTS).astype(np.float32)
        self.log_c = np.log(draw.gamma(2, 1, _SLOTS)).astype(np.float32)
        self.beta = draw.random(_SLOTS, np.float32)
        self.turn = draw.integers(1, 1 << 63, (BANDS * BAND_SAMPLES, 1), np.uint64) | np.uint64(1)

    def bands(self, values: np.ndarray, weights: np.ndarray) -> np.ndarray:
        if not len(values):
            return np.empty(0, np.int64)
        log_w, every = np.log(weights).astype(np.float32), np.arange(len(self.turn))
        least = np.full(len(self.turn), np.inf, np.float32)
        chosen = np.zeros(len(self.turn), np.uint64)
        for at in range(0, len(values), _CHUNK):
            part = values[at : at + _CHUNK]
            slot = ((part * self.turn) >> np.uint64(48)).astype(np.int32)
            r, beta = self.r[slot], self.beta[slot]
            t = np.floor(log_w[at : at + _CHUNK] / r + beta)
            log_a = self.log_c[slot] - r * (t - beta + 1)
            best = log_a.argmin(axis=1)
            value = log_a[every, best]
            sample = mix(part[best] + t[every, best].astype(np.int64).astype(np.uint64))
            better = value < least
            least[better], chosen[better] = value[better], sample[better]
        spread = np.arange(1, BAND_SAMPLES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)
        joined = (chosen.reshape(BANDS, BAND_SAMPLES) * spread).sum(axis=1, dtype=np.uint64)
        return mix(joined + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _signatures(docs: DataFrame, idf: np.ndarray) -> DataFrame:
    """One row per document with a text: its id, the text's digest and its bands."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler()
        for batch in batches:
            texts, rows = _distinct_texts(batch.column(1))
            digests = pa.array([hashlib.md5(t.encode("utf-8", "replace")).digest() for t in texts], pa.binary())
            bands = pa.array(
                [sampler.bands(*weighted_set(s, idf)) for s in shingles(texts, SHINGLE_WORDS)], pa.list_(pa.int64())
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), digests.take(pa.array(rows)), bands.take(pa.array(rows))],
                names=["doc_id", "digest", "bands"],
            )

    return docs.where(F.col("text").isNotNull()).mapInArrow(sign, "doc_id long, digest binary, bands array<long>")


def _candidates(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs to compare first, and the members of large groups with their leader.

    ``members``: key of a group, digest of a text, how central the text is.
    """
    groups = (
        members.groupBy("key")
        .agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("central", "digest")).alias("top"))
        .where("n > 1")
        .select("key", "n", F.col("top.digest").alias("leader"))
    )
    known = cut_lineage(members.join(groups, "key"), "dedup-groups")
    small = known.where(F.col("n") <= SMALL_GROUP)
    pairs = small.select("key", F.col("digest").alias("a")).join(small.select("key", F.col("digest").alias("b")), "key")
    large = known.where(F.col("n") > SMALL_GROUP)
    led = large.select(F.least("leader", "digest").alias("a"), F.greatest("leader", "digest").alias("b"))
    return pairs.select("a", "b").unionByName(led).where("a < b").distinct(), large


def _similar(pairs: DataFrame, texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """The pairs whose texts have a weighted Jaccard similarity of at least SIMILARITY."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for column in (batch.column(2), batch.column(3)):
                distinct, rows = _distinct_texts(column)
                sets = [weighted_set(s, idf) for s in shingles(distinct, SHINGLE_WORDS)]
                sides.append([sets[i] for i in rows])
            keep = [weighted_jaccard(x, y) >= SIMILARITY for x, y in zip(*sides)]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    left = texts.select(F.col("digest").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("digest").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(compare, "a binary, b binary")


def _digest(text: str) -> Column:
    return F.unhex(F.md5(F.col(text)))


def _both_ways(links: DataFrame) -> DataFrame:
    """Links as edges (src, dst) in both directions."""
    back = links.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    return links.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(back).distinct()


def _weighted_shingles(texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """One row per text and distinct shingle, with its weight."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, found in enumerate(shingles(batch.column(1).to_pylist(), SHINGLE_WORDS)):
                values, weights = weighted_set(found, idf)
                digests = batch.column(0).take(pa.array(np.full(len(values), i)))
                columns = [digests, pa.array(values.view(np.int64)), pa.array(weights, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, names=["digest", "shingle", "weight"])

    return texts.select("digest", "text").mapInArrow(explode, "digest binary, shingle long, weight double")


def _prefix_pairs(members: DataFrame, texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """All pairs of ``members`` (digest, label) with different labels that may be similar.

    The smaller weights of two similar texts a and b sum up to t / (1 + t) of
    all their weights or more, and all of that lies at or after the first
    shingle they share.
    """
    rows = cut_lineage(_weighted_shingles(texts.join(members, "digest", "left_semi"), idf), "dedup-shingles")
    counts = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    whole = Window.partitionBy("digest")
    onward = whole.orderBy(F.desc("n"), F.desc("shingle")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Shingles of one text only come first in the order; they have no count.
    totals = rows.groupBy("digest").agg(F.sum("weight").alias("total"))
    prefixes = (
        rows.join(counts, "shingle")
        .withColumn("rest", F.sum("weight").over(onward))
        .join(totals, "digest")
        .where(F.col("rest") >= SIMILARITY * (1 - ROUNDING) * F.col("total"))
        .join(members, "digest")
        .select("shingle", "digest", "label", "rest", "total")
    )
    prefixes = cut_lineage(prefixes, "dedup-prefixes")
    mixed = prefixes.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    prefixes = prefixes.join(mixed.select("shingle"), "shingle", "left_semi")
    a, b = (prefixes.select("shingle", *(F.col(c).alias(f"{c}_{x}") for c in prefixes.columns[1:])) for x in "ab")
    least = SIMILARITY / (1 + SIMILARITY) * (1 - ROUNDING) * (F.col("total_a") + F.col("total_b"))
    pairs = a.join(b, "shingle").where((F.col("digest_a") < F.col("digest_b")) & (F.col("label_a") != F.col("label_b")))
    pairs = pairs.where(F.least("rest_a", "rest_b") >= least)
    return pairs.select(F.col("digest_a").alias("a"), F.col("digest_b").alias("b")).distinct()


def _links(signed: DataFrame, docs: DataFrame, idf: np.ndarray) -> DataFrame:
    """Links between different texts, as pairs of digests; they connect all similar texts that share a band."""
    one = signed.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    exploded = one.select("digest", "doc_id", F.explode("bands").alias("key"))
    groups = exploded.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Texts that share a band with another, with their shared bands and how many texts those lead to.
    sharing = exploded.join(groups, "key").groupBy("digest").agg(
        F.first("doc_id").alias("doc_id"), F.sum("n").alias("central"), F.collect_list("key").alias("shared")
    )
    sharing = cut_lineage(sharing, "dedup-shared")
    wanted = sharing.select(F.col("digest").alias("wanted"), F.col("doc_id").alias("wanted_id"))
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text", _digest("text").alias("digest"))
    same = (F.col("digest") == F.col("wanted")) & F.col("doc_id").eqNullSafe(F.col("wanted_id"))
    texts = texts.join(wanted, same, "left_semi").groupBy("digest").agg(F.first("text").alias("text"))
    texts = cut_lineage(texts, "dedup-texts")

    pairs, large = _candidates(sharing.select("digest", "central", F.explode("shared").alias("key")))
    links = cut_lineage(_similar(pairs, texts, idf), "dedup-links")
    led = large.where("digest != leader").withColumns(
        {"a": F.least("leader", "digest"), "b": F.greatest("leader", "digest")}
    )
    unsettled = led.join(links, ["a", "b"], "left_anti").select("key").distinct()
    members = cut_lineage(large.join(unsettled, "key", "left_semi").select("digest").distinct(), "dedup-members")
    if members.isEmpty():
        return links
    labels = label_components(_both_ways(links)).withColumnRenamed("v", "digest")
    members = members.join(labels, "digest", "left").select("digest", F.coalesce("label", "digest").alias("label"))
    members = cut_lineage(members, "dedup-members")
    more = _similar(_prefix_pairs(members, texts, idf), texts, idf)
    return links.unionByName(cut_lineage(more, "dedup-links"))


def near_duplicate_classes(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: doc_id, digest of its text, class_id, class_size and class_digest.

    ``class_id`` is the smallest doc_id of the class and ``class_size`` its
    number of documents. A document without near duplicates has a class of its
    own, and so has every document whose text is null. ``class_digest`` also
    tells classes without any doc_id apart. Empty texts, and texts
    without a word, are only duplicates of equal texts. Repeated rows count as
    copies. A null doc_id takes part; a class of such rows has a null class_id.
    """
    docs = in_small_batches(docs).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    idf = shingle_weights(docs)
    signed = cut_lineage(_signatures(docs, idf), "dedup-signatures")
    links = _links(signed, docs, idf)
    labels = label_components(_both_ways(links)).select(F.col("v").alias("digest"), "label")
    of_text = signed.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    of_text = of_text.join(labels, "digest", "left").withColumn("label", F.coalesce("label", "digest"))
    classes = of_text.groupBy("label").agg(F.min("first_id").alias("class_id"), F.sum("n").alias("class_size"))
    of_text = of_text.join(classes, "label").select("digest", "class_id", "class_size", F.col("label").alias("class_digest"))
    columns = ["doc_id", "digest", "class_id", "class_size", "class_digest"]
    with_text = signed.select("doc_id", "digest").join(of_text, "digest").select(*columns)
    without = docs.where(F.col("text").isNull()).select(
        "doc_id",
        F.lit(None).cast("binary").alias("digest"),
        F.col("doc_id").alias("class_id"),
        F.lit(1).cast("long").alias("class_size"),
        F.lit(None).cast("binary").alias("class_digest"),
    )
    return with_text.unionByName(without)


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The documents with one left of each near-duplicate class, all columns kept.

    The document with the smallest doc_id stays, a null one only if the class
    has no other. Of rows that repeat both id and text, one stays. Documents
    with a null text all stay.
    """
    classes = near_duplicate_classes(docs, text, doc_id).where(F.col("digest").isNotNull())
    first = classes.where(F.col("doc_id").eqNullSafe(F.col("class_id")))
    keep = first.groupBy("class_id", "class_digest", "digest").agg(F.count(F.lit(1)).alias("rows"))
    # Different texts of one class may share the smallest id; then the smaller digest decides.
    keep = keep.groupBy("class_id", "class_digest").agg(F.min(F.struct("digest", "rows")).alias("kept"))
    keep = keep.select(
        F.col("class_id").alias("keep_id"), F.col("kept.digest").alias("keep_digest"), F.col("kept.rows").alias("keep_rows")
    )
    keep = cut_lineage(keep, "dedup-keep")
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).cast("long").alias("doc_id"), _digest(text).alias("digest"))
    kept = rows.join(keep, rows["digest"].eqNullSafe(keep["keep_digest"]) & rows["doc_id"].eqNullSafe(keep["keep_id"]))
    repeated = kept.where("keep_rows > 1").dropDuplicates(["digest", "doc_id"])
    null_text = rows.where(F.col("digest").isNull()).select("row")
    return kept.where("keep_rows = 1").select("row").unionByName(repeated.select("row")).unionByName(null_text).select("row.*")


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(read_corpus(spark, root, "documents")).select("doc_id", "class_id", "class_size")
