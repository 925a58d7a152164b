"""Exact nearest neighbours by a block matrix join.

Query and candidate vectors are packed into blocks, and every query block meets
every candidate block once. For such a tile the inner products are first taken
on vectors rounded to 8 bits. The rounding errors are bounded per pair, so a
pair is passed over only if even its upper bound lies below the k-th best lower
bound that its query has seen. What survives is computed again in double
precision on the original vectors. A task keeps the k best of each query in a
heap over all tiles of a query block; the heaps of different tasks are merged by rank.

Work is queries x candidates multiplications, which is what an exact search
of a stated query set costs; memory is one tile per task.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.llm.tables import read_corpus

NEIGHBOURS = 20
QUERY_EVERY = 20
QUERY_BLOCK, CANDIDATE_BLOCK = 1024, 4096
_BLOCKS = "ids binary, dims int, vectors binary"


def _packer(rows_per_block: int):
    """Packs (id, vector) rows into blocks of equally long vectors."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[int, np.ndarray]]] = {}

        def block(dims: int, rows: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
            ids = np.array([r[0] for r in rows], np.int64).tobytes()
            vectors = np.stack([r[1] for r in rows]).tobytes()
            return pa.RecordBatch.from_arrays(
                [pa.array([ids]), pa.array([dims], pa.int32()), pa.array([vectors])], names=["ids", "dims", "vectors"]
            )

        for batch in batches:
            ids, lists = batch.column(0).to_pylist(), batch.column(1)
            values, bounds = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
            for i, key in enumerate(ids):
                vector = values[bounds[i] : bounds[i + 1]].astype(np.float64)
                rows = held.setdefault(len(vector), [])
                rows.append((key, vector))
                if len(rows) == rows_per_block:
                    yield block(len(vector), held.pop(len(vector)))
        for dims, rows in held.items():
            yield block(dims, rows)

    return pack


def _quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit values (as floats, whose products are exact), scale per row, L1 norm of the rounded row."""
    scale = np.abs(x).max(axis=1) / 127
    scale[scale == 0] = 1
    small = np.rint(x / scale[:, None])
    return small, scale, np.abs(small).sum(axis=1) * scale


def product_bounds(queries: np.ndarray, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of all pairs and a bound on the error of each."""
    q, q_scale, q_norm = _quantised(queries)
    c, c_scale, _ = _quantised(candidates)
    exact = np.float32 if q.shape[1] * 127 * 127 < 1 << 24 else np.float64
    products = (q.astype(exact) @ c.astype(exact).T).astype(np.float64) * q_scale[:, None] * c_scale
    # |xy - x'y'| <= |x - x'||y| + |x'||y - y'| with each part rounded by half a step at most.
    error = q_scale[:, None] / 2 * np.abs(candidates).sum(axis=1) + q_norm[:, None] * (c_scale / 2)
    return products, error * (1 + 1e-9) + 1e-300


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, best = None, np.empty(0, np.int64), []

        def found() -> pa.RecordBatch:
            rows = [(int(q), -neg, score) for q, heap in zip(ids, best) for score, neg in heap]
            columns = zip(*rows) if rows else ([], [], [])
            types = (pa.int64(), pa.int64(), pa.float64())
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names=["query_id", "vec_id", "score"]
            )

        for batch in batches:
            for q_ids, dims, q_data, c_ids, c_data in zip(*(c.to_pylist() for c in batch.columns)):
                if q_ids != current:
                    yield found()
                    current, ids = q_ids, np.frombuffer(q_ids, np.int64)
                    queries, best = np.frombuffer(q_data).reshape(-1, dims), [[] for _ in ids]
                others, candidates = np.frombuffer(c_ids, np.int64), np.frombuffer(c_data).reshape(-1, dims)
                products, error = product_bounds(queries, candidates)
                lower = np.where(ids[:, None] == others, -np.inf, products - error)
                if lower.shape[1] > k:
                    bar = np.partition(lower, -k, axis=1)[:, -k]
                else:
                    bar = np.full(len(ids), -np.inf)
                for i, heap in enumerate(best):
                    least = max(bar[i], heap[0][0]) if len(heap) == k else bar[i]
                    near = np.flatnonzero((products[i] + error[i] >= least) & (others != ids[i]))
                    # Summed row by row, so equal vectors get equal scores.
                    scores = (candidates[near] * queries[i]).sum(axis=1)
                    for entry in zip(scores.tolist(), (-others[near]).tolist()):
                        if len(heap) < k:
                            heapq.heappush(heap, entry)
                        elif entry > heap[0]:
                            heapq.heapreplace(heap, entry)
        yield found()

    return search


def _usable(vector: Column) -> Column:
    """A vector with finite components only, of which some aren't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest(
    vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query row.

    Returns query_id, rank (from 1), vec_id and score; of equal scores the
    smaller vec_id comes first. All rows are candidates, but rows with the
    query's own id. Vectors that are null, zero or hold a null or non-finite
    component take no part, nor do rows with a null id; vectors only meet
    vectors of the same length. Repeated rows count once.
    """
    named = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("v"), is_query.alias("q"))
    named = named.where(F.col("id").isNotNull() & _usable(F.col("v")))
    lanes = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A repeated row would take the place of another neighbour among the k best.
    candidates = named.select("id", "v").distinct().mapInArrow(_packer(CANDIDATE_BLOCK), _BLOCKS)
    candidates = candidates.withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes)))
    queries = named.where("q").select("id", "v").distinct().mapInArrow(_packer(QUERY_BLOCK), _BLOCKS)
    queries = queries.select(
        F.col("ids").alias("q_ids"), F.col("dims").alias("q_dims"), F.col("vectors").alias("q_vectors"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long"))).alias("q_lane"),
    )
    tiles = candidates.join(queries, (F.col("lane") == F.col("q_lane")) & (F.col("dims") == F.col("q_dims")))
    tiles = tiles.sortWithinPartitions("q_ids").select("q_ids", "dims", "q_vectors", "ids", "vectors")
    found = tiles.mapInArrow(_search(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The nearest vectors of every twentieth vector."""
    vectors = read_corpus(spark, root, "embeddings")
    return nearest(vectors, F.col("vec_id") % QUERY_EVERY == 0)
