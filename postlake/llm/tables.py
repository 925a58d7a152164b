"""Reading corpus tables and settings for rows that hold whole texts."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import postlake
from postlake.session import configure

# Rows that pass through Python together. Texts can be long, so there are few.
BATCH_ROWS = "500"


def in_small_batches(rows: DataFrame) -> DataFrame:
    """The same rows, with the session set to hand few of them to Python at once."""
    spark = configure(rows.sparkSession)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    # Python workers import this package; where it is installed in the same place everywhere, they find it.
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(postlake.__path__[0]).parent))
    return rows


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``<root>/<name>.parquet``, a file or a folder."""
    return in_small_batches(spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet"))
