"""Selecting text by cross-entropy difference.

Two n-gram models score each document: one of the target texts and one of the
whole corpus as background (Moore and Lewis, 2010). They are matched: same
vocabulary, order and smoothing, and background counts are scaled to the size of
the target. The score of a document is the mean over its tokens of the target
model's loss less the background model's. Low scores mean text like the target.

Tokens are those of a public byte-level vocabulary, and the models look at pairs
of them. Pairs are counted per document in its task and added up by Spark. Both
models are tables that grow with the corpus; documents are scored by joining their
pairs with the difference of the losses.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.pair_sums import numbered_rows, pair_sums
from postlake.llm.tables import in_small_batches, read_corpus
from postlake.llm.token_alignment import BYTE_VOCABULARY, ByteLevel
from postlake.session import cut_lineage

# Weight of the shorter context in each estimate, in tokens.
SMOOTHING = 5.0
# Stands before the first token of a text.
START = -1
# Most pairs whose losses are sent to every task.
COMMON_PAIRS = 1_000_000


@lru_cache(maxsize=1)
def _encoder(path: str) -> ByteLevel:
    return ByteLevel(path)


def token_pairs(vocabulary: str):
    """Number of tokens of a text, and its pairs of neighbouring tokens (a, b) with their number n."""

    @F.arrow_udf("struct<n_tokens:long,pairs:array<struct<a:int,b:int,n:int>>>")
    def count(texts: pa.Array) -> pa.Array:
        encoder, lengths, found = _encoder(vocabulary), [], []
        for text in texts.to_pylist():
            ids = np.array([START, *encoder.encode(text)] if text else [START], np.int64)
            found.append(np.unique(((ids[:-1] + 1) << 32) | ids[1:], return_counts=True))
            lengths.append(len(ids) - 1)
        offsets = np.cumsum([0, *(len(k) for k, _ in found)])
        keys, n = (np.concatenate([np.empty(0, np.int64), *(f[i] for f in found)]) for i in (0, 1))
        columns = [pa.array(c, pa.int32()) for c in ((keys >> 32) - 1, keys & 0xFFFFFFFF, n)]
        pairs = pa.StructArray.from_arrays(columns, names=["a", "b", "n"])
        return pa.StructArray.from_arrays(
            [pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs)], names=["n_tokens", "pairs"]
        )

    return count


def pair_counts(texts: DataFrame) -> DataFrame:
    """How often each pair occurs in all rows of ``texts`` (pairs, is_target) and in those of the target, and in how many rows."""
    pairs = texts.select("is_target", F.inline("pairs"))
    in_target = F.sum(F.when(F.col("is_target"), F.col("n")).otherwise(0))
    counts = pairs.groupBy("a", "b").agg(F.sum("n").alias("n"), in_target.alias("n_target"), F.count(F.lit(1)).alias("rows"))
    return cut_lineage(counts, "pair-counts")


def loss_differences(counts: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """Target loss less background loss of every counted pair: a, b, rows and difference.

    Each estimate leans on that of the single token, which leans on equal shares of
    all tokens of the corpus.
    """
    sizes = [n or 0 for n in counts.agg(F.sum("n_target"), F.sum("n")).first()]
    scale = sizes[0] / sizes[1] if all(sizes) else 1.0
    both = counts.select("a", "b", "rows", "n_target", (F.col("n") * scale).alias("n_corpus"))
    # One row per token of the vocabulary.
    contexts, tokens = (
        both.groupBy(c).agg(*(F.sum(n).alias(f"{n}_{c}") for n in ("n_target", "n_corpus"))) for c in ("a", "b")
    )
    vocabulary = max(1, tokens.count())

    def loss(n: str, size: float):
        single = (F.col(f"{n}_b") + smoothing / vocabulary) / (size + smoothing)
        return -F.log((F.col(n) + smoothing * single) / (F.col(f"{n}_a") + smoothing))

    difference = loss("n_target", sizes[0]) - loss("n_corpus", sizes[1] * scale)
    return both.join(contexts, "a").join(tokens, "b").select("a", "b", "rows", difference.alias("difference"))


def _marked(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` with a column that tells whether their doc_id is in ``ids``, however many ids there are."""
    ids = ids.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("target_id"))
    ids = ids.where("target_id is not null").distinct()
    joined = docs.join(ids.hint("merge"), F.col("doc_id") == F.col("target_id"), "left")
    return joined.select(*docs.columns, F.col("target_id").isNotNull().alias("is_target"))


def score_documents(
    docs: DataFrame, target_ids: DataFrame, vocabulary: str, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """doc_id, n_tokens and score of every document.

    ``target_ids`` (doc_id) names the documents that are the target, ``vocabulary``
    the path of a byte-level tokenizer file on every machine. Null and
    empty texts have no token and a null score; repeated rows are scored, and counted,
    each. Without any target text every score tells how far a document is from equal
    shares of all tokens. An empty table gives no rows.
    """
    docs = in_small_batches(docs).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    tokens = token_pairs(vocabulary)("text").alias("tokens")
    counted = _marked(docs, target_ids).select("doc_id", "is_target", tokens)
    rows = numbered_rows(counted.select("doc_id", "is_target", "tokens.*"), "token-pairs")
    model = cut_lineage(loss_differences(pair_counts(rows)), "pair-losses")
    totals = pair_sums(rows, model, COMMON_PAIRS, total=F.col("n") * F.col("difference"))
    return rows.join(totals, "row_no", "left").select("doc_id", "n_tokens", (F.col("total") / F.col("n_tokens")).alias("score"))


def run_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How much every document reads like those labelled as good."""
    good = read_corpus(spark, root, "labels").where("quality = 1")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY)
    return score_documents(read_corpus(spark, root, "documents"), good, vocabulary)
