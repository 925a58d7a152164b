"""Keyed incremental recomputation driven by a Structured Streaming source.

Several lake results need exact distinct counts or must absorb rows that
arrive arbitrarily late, which streaming aggregations cannot express (exact
distinct aggregates are rejected on streams, and a watermark would drop late
rows). These jobs use ``foreachBatch`` instead:

1. The micro-batch's rows (already projected to what the result needs) are
   written under ``rows/batch_id=N``, split into parts: days, or buckets of a
   key. Overwriting that folder makes a replayed batch idempotent.
2. The parts the batch touched are recomputed from their stored rows; rows of
   other parts are not read.
3. The result is a table with the same parts, and only the touched ones are
   replaced.

Progress lives in the stream's checkpoint, so a stopped job restarts where it
left off and neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from postlake.functions.columns import id_bucket
from postlake.sources.sinks import write_parquet


def read_parquet_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


@dataclass
class KeyedState:
    """Folders of one incremental job: stored rows, and the result in parts or in whole versions."""

    root: str

    @property
    def rows(self) -> str:
        return f"{self.root}/rows"

    @property
    def results(self) -> str:
        return f"{self.root}/result"

    @property
    def parts(self) -> str:
        return f"{self.root}/parts"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def latest_version(self, spark: SparkSession, before: int | None = None) -> int | None:
        stored = read_parquet_or_none(spark, self.results)
        if stored is None:
            return None
        versions = stored.select("v").distinct()
        if before is not None:
            versions = versions.where(F.col("v") < before)
        row = versions.agg(F.max("v")).collect()[0][0]
        return None if row is None else int(row)

    def result(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        v = self.latest_version(spark, before)
        if v is None:
            return None
        return spark.read.parquet(f"{self.results}/v={v}")


@dataclass
class BatchLog:
    """Rows that micro-batches have left behind, for later ones to look up by id.

    Each batch has its own folder, so replaying a batch replaces what it wrote. Within
    it, rows lie in buckets of ids. Ids grow with time, so a lookup of new ids
    reads the buckets of a few days and no others.
    """

    path: str
    schema: StructType

    def write(self, rows: DataFrame, batch_id: int, id_column: str) -> None:
        bucketed = rows.withColumn("bucket", F.coalesce(id_bucket(id_column), F.lit("none")))
        write_parquet(bucketed, f"{self.path}/batch_id={batch_id}", partition_by=["bucket"], replace="static")

    def _read(self, spark: SparkSession) -> DataFrame:
        schema = StructType([*self.schema.fields, StructField("batch_id", LongType()), StructField("bucket", StringType())])
        return spark.read.schema(schema).parquet(self.path)

    def written_by(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return self._read(spark).where(F.col("batch_id") == batch_id).select(*self.schema.names)

    def earlier(self, ids: DataFrame, batch_id: int, id_column: str) -> DataFrame:
        """Rows of batches before ``batch_id`` whose id is among ``ids``."""
        buckets = [r.bucket for r in ids.select(id_bucket(id_column).alias("bucket")).distinct().collect() if r.bucket]
        spark = ids.sparkSession
        if not batch_id or not buckets:
            return spark.createDataFrame([], self.schema)
        stored = self._read(spark).where((F.col("batch_id") < batch_id) & F.col("bucket").isin(buckets))
        return stored.join(ids.select(id_column).distinct(), id_column, "left_semi").select(*self.schema.names)


def keyed_batch_handler(
    state: KeyedState,
    prepare: Callable[[DataFrame], DataFrame],
    recompute: Callable[[DataFrame], DataFrame],
    part: Column,
) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function of a keyed incremental job.

    ``prepare`` projects a micro-batch to the rows worth keeping; ``recompute``
    turns all stored rows of some parts into the result rows of these parts.
    ``part`` names the part of a row, and can be computed from stored rows and
    from result rows alike. Its values must be few: dates or bucket numbers.
    """
    part = F.coalesce(part.cast("string"), F.lit("none"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = prepare(batch).withColumn("part", part)
        write_parquet(rows, f"{state.rows}/batch_id={batch_id}", partition_by=["part"], replace="static")
        # The stored rows' schema is known, so no file footers are read to infer it.
        schema = StructType([*rows.schema.fields, StructField("batch_id", LongType())])
        stored = spark.read.schema(schema).parquet(state.rows)
        touched = [r.part for r in stored.where(F.col("batch_id") == batch_id).select("part").distinct().collect()]
        if touched:
            scope = stored.where((F.col("batch_id") <= batch_id) & F.col("part").isin(touched))
            fresh = recompute(scope.drop("batch_id", "part")).withColumn("part", part)
            write_parquet(fresh, state.parts, partition_by=["part"])

    return handle


def start_continuous(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, every: str = "1 minute"
) -> StreamingQuery:
    """Run a job as a long-lived stream, one micro-batch per ``every``.

    Same handler and checkpoint as a scheduled run, so a deployment can switch
    between the two without losing or repeating rows.
    """
    return (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=every)
        .start()
    )


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from the checkpoint)."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
