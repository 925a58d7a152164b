"""Whitening of embeddings with exact covariances.

Components are rounded to integers, so that sums over any number of rows have no
rounding error and don't depend on their order. The sums of products come from
bit planes: the values of a block of rows, less their smallest, are cut into
bits, and one bit of 64 rows makes a word. The number of ones in the AND of two
words counts the rows that have both bits; weighted by the value of the bits,
these counts add up to the products. The covariance is centred in whole numbers
too, and only then turned into floating point for its eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.tables import read_corpus
from postlake.session import configure, cut_lineage

COMPONENTS = 16
# Steps per unit of a component.
STEPS = 64
# Memory of the bit planes of one block of rows.
_PLANE_BYTES = 8 << 20


def rounded(vector: Column) -> Column:
    """Components as whole steps."""
    return F.transform(vector, lambda c: F.floor(c * F.lit(float(STEPS))))


def _matrix(lists: pa.ListArray) -> np.ndarray:
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(lists), -1 if len(lists) else 0)


def cross_products(x: np.ndarray) -> np.ndarray:
    """Exact sums over the rows of ``x`` (integers) of the products of all pairs of columns."""
    n, dims = x.shape
    least = x.min(axis=0)
    # Python integers where 64 bits may not do.
    widest = int(np.abs(x).max()).bit_length() + 1
    number = np.int64 if 2 * widest + n.bit_length() < 63 else object
    shifted = x - least
    bits = max(1, int(shifted.max()).bit_length())
    padded = np.zeros((dims, -n % 64 + n), np.int64)
    padded[:, :n] = shifted.T
    planes = np.stack([np.packbits((padded >> b) & 1, axis=1).view(np.uint64) for b in range(bits)], axis=1)
    weights = np.array([1 << b for b in range(bits)], number)
    products = np.zeros((dims, dims), number)
    for i in range(dims):
        for b in range(bits):
            both = np.bitwise_count(planes[i:] & planes[i, b]).sum(axis=2, dtype=np.int64)
            products[i, i:] += (both.astype(number) * weights).sum(axis=1) * weights[b]
    products += np.triu(products, 1).T
    # Undo the shift: (s + l)(s' + l') = ss' + ls' + l's + ll'.
    sums, least = shifted.astype(number).sum(axis=0), least.astype(number)
    return products + np.outer(least, sums) + np.outer(sums, least) + n * np.outer(least, least)


def _add_products(dims: int):
    rows_per_block = max(64, _PLANE_BYTES * 8 // (dims * 16))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held, n = np.zeros((dims + 1, dims), object), [], 0

        def block() -> np.ndarray:
            x = np.concatenate(held)
            return np.vstack((cross_products(x), x.astype(object).sum(axis=0)))

        for batch in batches:
            held.append(_matrix(batch.column(0)))
            n += len(held[-1])
            if n >= rows_per_block:
                total, held, n = total + block(), [], 0
        if n:
            total = total + block()
        i, j = np.triu_indices(dims)
        at = np.concatenate((i, np.full(dims, dims))), np.concatenate((j, np.arange(dims)))
        sums = [Decimal(int(v)) for v in total[at]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(at[0], pa.int32()), pa.array(at[1], pa.int32()), pa.array(sums, pa.decimal128(38, 0))], names=["i", "j", "s"]
        )

    return add


@dataclass
class Whitener:
    """What turns rounded vectors into uncorrelated components of variance 1.

    ``axes`` has a column per component: its unit eigenvector over the root of its eigenvalue.
    """

    n: int
    sums: list[int]
    axes: np.ndarray
    explained: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - np.array([s / self.n for s in self.sums])) @ self.axes


def fit(rows: DataFrame, dims: int, components: int = COMPONENTS) -> Whitener | None:
    """Principal components of distinct integer vectors ``x``; none if they don't vary.

    Directions in which the vectors don't vary have no component.
    """
    n = rows.count()
    if not n:
        return None
    parts = rows.select("x").mapInArrow(_add_products(dims), "i int, j int, s decimal(38,0)")
    found = {(r.i, r.j): int(r.s) for r in parts.groupBy("i", "j").agg(F.sum("s").cast("decimal(38,0)").alias("s")).collect()}
    sums = [found[dims, j] for j in range(dims)]
    covariance = np.empty((dims, dims))
    for i in range(dims):
        for j in range(i, dims):
            covariance[i, j] = covariance[j, i] = (n * found[i, j] - sums[i] * sums[j]) / (n * n)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    kept = min(components, int((values > values[0] * dims * np.finfo(float).eps).sum()))
    if not kept:
        return None
    return Whitener(n, sums, vectors[:, :kept] / np.sqrt(values[:kept]), values[:kept] / np.trace(covariance))


def identity_error(rows: DataFrame, whitener: Whitener) -> float:
    """Largest distance between the covariance of whitened vectors and the identity."""
    kept = whitener.axes.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((kept + 1, kept))
        for batch in batches:
            white = whitener.apply(_matrix(batch.column(0)))
            total += np.vstack((white.T @ white, white.sum(axis=0)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(total.size), pa.int32()), pa.array(total.ravel())], names=["at", "s"]
        )

    total = np.zeros((kept + 1) * kept)
    for r in rows.select("x").mapInArrow(add, "at int, s double").groupBy("at").agg(F.sum("s").alias("s")).collect():
        total[r.at] = r.s
    products, means = np.split(total.reshape(kept + 1, kept) / whitener.n, [kept])
    return float(np.abs(products - means.T @ means - np.eye(kept)).max())


def _deviation(whitener: Whitener):
    """Exact squared distance to the mean, times n squared; null beyond 38 digits."""
    n, sums = whitener.n, np.array(whitener.sums, object)

    @F.arrow_udf("decimal(38,0)")
    def deviation(x: pa.Array) -> pa.Array:
        values = _matrix(x)
        far = n * int(np.abs(values).max(initial=0)) + max(map(abs, whitener.sums))
        number = np.int64 if far * far * len(sums) < 1 << 63 else object
        squares = ((n * values.astype(number) - sums.astype(number)) ** 2).sum(axis=1)
        return pa.array([Decimal(int(s)) if s < 10**38 else None for s in squares], pa.decimal128(38, 0))

    return deviation


def whiten(vectors: DataFrame, components: int = COMPONENTS, embedding: str = "embedding") -> DataFrame:
    """Rows of ``vectors`` as struct ``row``, with their whitened components, largest variance first.

    Returns row, whitened (array), deviation (squared distance to the mean
    times n squared, in whole steps), n, explained (share of the variance per
    component) and identity_error. Each distinct rounded vector counts once in
    the fit, so copies don't weigh more. Vectors that are null or empty or hold a null
    or non-finite component are left out, and so are those of another length
    than most. An empty table or vectors without any variance give no rows.
    """
    configure(vectors.sparkSession)
    v = F.col(embedding).cast("array<double>")
    whole = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    rows = vectors.where(v.isNotNull() & (F.size(v) > 0) & whole).select(F.struct("*").alias("row"), rounded(v).alias("x"))
    common = rows.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims = common.dims if common else 0
    rows = rows.where(F.size("x") == dims)
    distinct = cut_lineage(rows.select("x").distinct(), "distinct-vectors")
    whitener = fit(distinct, dims, components) if dims else None
    if whitener is None:
        types = {
            "whitened": "array<double>", "deviation": "decimal(38,0)", "n": "long", "explained": "array<double>", "identity_error": "double",
        }
        return rows.limit(0).select("row", *(F.lit(None).cast(t).alias(c) for c, t in types.items()))

    @F.arrow_udf("array<double>")
    def whitened(x: pa.Array) -> pa.Array:
        white = whitener.apply(_matrix(x))
        ends = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel()))

    return rows.select(
        "row",
        whitened("x").alias("whitened"),
        _deviation(whitener)("x").alias("deviation"),
        F.lit(whitener.n).cast("long").alias("n"),
        F.array(*map(F.lit, whitener.explained.tolist())).alias("explained"),
        F.lit(identity_error(distinct, whitener)).alias("identity_error"),
    )


def run_whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Whitened components of every vector, one per row.

    ``deviation`` is null where it needs more than 64 bits.
    """
    white = whiten(read_corpus(spark, root, "embeddings").select("vec_id", "embedding"))
    return white.select("*", F.posexplode("whitened").alias("at", "value")).select(
        "row.vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        F.expr("try_cast(deviation as bigint)").alias("deviation"),
        F.col("value").alias("whitened"),
        F.get("explained", F.col("at")).alias("explained"),
        "identity_error",
    )
