"""Reading the lake's tables.

A lake root holds one dataset per table, either a single Parquet file
``<root>/<name>.parquet`` or a Parquet directory ``<root>/<name>`` (possibly
partitioned). Reads are lazy, so Catalyst prunes the columns a job does not use
and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from postlake.session import configure
from postlake.sources.schemas import PAGE_TYPE

# The lake's own tables.
TABLES = (
    "watchlist",
    "load_runs",
    "search_pages",
    "page_payloads",
    "posts",
    "accounts",
    "search_responses",
    "term_hits",
)


def _try_read(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet data at ``path``, or None when the path does not exist."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def table_path(root: str, name: str, spark: SparkSession | None = None) -> str:
    """``<root>/<name>.parquet`` when that exists, else the folder ``<root>/<name>``.

    With a session the check is a Spark read, so it works for HDFS and object
    stores as well as local folders.
    """
    root = root.rstrip("/")
    single = f"{root}/{name}.parquet"
    if spark is None:
        local = single[len("file:"):] if single.startswith("file:") else single
        return single if os.path.exists(local) else f"{root}/{name}"
    return single if _try_read(spark, single) is not None else f"{root}/{name}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    configure(spark)
    root = root.rstrip("/")
    found = _try_read(spark, f"{root}/{name}.parquet")
    return found if found is not None else spark.read.parquet(f"{root}/{name}")


def read_stream(spark: SparkSession, root: str, name: str, **options) -> DataFrame:
    """A table as a file stream: new files under it become new micro-batches.

    A table stored as one ``<name>.parquet`` file is streamed from its folder
    with a file-name filter; a table directory is streamed as is. The schema
    is taken from the table itself (file streams need a declared schema).
    """
    configure(spark)
    path = table_path(root, name, spark)
    table = spark.read.parquet(path)
    reader = spark.readStream.schema(table.schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    files = table.inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    if single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))
    return reader.parquet(path)


def read_json_pages(spark: SparkSession, path: str, schema: StructType | None = PAGE_TYPE) -> DataFrame:
    """Bronze pages stored as JSON Lines (one response per line).

    With the declared page schema (the default) a day without posts or
    without replies still has every column; ``schema=None`` infers the schema
    instead, which keeps keys the declared schema does not know. Partition
    folders such as ``extract_date=2024-03-04`` become columns.
    """
    configure(spark)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_partition(spark: SparkSession, root: str, **partition) -> DataFrame:
    """One partition of a partitioned table, keeping the partition columns.

    Reading ``root`` and filtering on the partition columns lets Spark list
    only the matching folders (partition pruning), and ``basePath`` keeps the
    columns when a caller points at a leaf folder directly.
    """
    configure(spark)
    df = spark.read.option("basePath", root).parquet(root)
    for column, value in partition.items():
        df = df.where(F.col(column) == F.lit(value))
    return df
