"""Session settings and shared storage locations for lake jobs.

Jobs run on whatever session the caller hands in. ``configure`` sets only
runtime SQL options that every job here relies on: UTC for any
timestamp/date conversion, adaptive execution (runtime broadcast of small
join sides, skew-join splitting, partition coalescing), dynamic partition
overwrite so a job replaces only the partitions it writes, and a limit on the
bytes that go to Python at once, since raw lines and texts can be long.

Scratch output (lineage cuts, intermediate tables, exports without an explicit
target) goes under the folder the cluster names in ``spark.checkpoint.dir``;
that folder is shared by all executors. A private folder is made only when a
local-mode session has none configured, and goes when the process ends.
"""

from __future__ import annotations

import functools
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Runtime options applied to the caller's session by every job entry point.
RUNTIME_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def configure(spark: SparkSession) -> SparkSession:
    for key, value in RUNTIME_OPTIONS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


@functools.cache
def _private_folder() -> tempfile.TemporaryDirectory:
    """One folder for the whole process, removed when it ends."""
    return tempfile.TemporaryDirectory(prefix="postlake-checkpoints-", ignore_cleanup_errors=True)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the running context first, then from ``spark.checkpoint.dir``.
    Only a local-mode session without either gets a private folder; a cluster
    session without one is a configuration error, because a machine-local
    folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        configured = _private_folder().name
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/postlake/{label}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    The result's plan starts at that table, so iterative jobs keep short plans,
    and a lost executor never forces recomputation of earlier steps. One job,
    where an RDD checkpoint would compute the data twice.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)
