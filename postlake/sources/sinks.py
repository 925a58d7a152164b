"""Writing lake tables and exports, and reading them back.

Every writer goes through Spark's file committer, so a failed or retried task
never leaves partial files in the target, and a lost executor only reruns its
own tasks. Writers that replace data use Spark's save modes; partitioned
writers use dynamic partition overwrite, so only the partitions that receive
rows are replaced.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# CSV options that make a round trip lossless: quotes are doubled rather than
# backslash-escaped, spaces are kept, null is an unquoted empty field and
# empty text a quoted one ("").
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# On read, the null marker is a NUL character that never stands for a real
# value, so only unquoted empty fields become null and "" stays empty text.
# multiLine keeps quoted newlines inside their value.
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def _limit_files(df: DataFrame, files: int | None) -> DataFrame:
    if files is None:
        return df
    if files < 1:
        raise ValueError("files must be positive")
    return df.coalesce(files)


def grouped(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows of one table partition brought together, so that few tasks write into each.

    Adaptive execution merges small partitions and splits large ones again.
    """
    return df.hint("rebalance", *[F.col(c) for c in partition_by])


def publish_json(
    df: DataFrame,
    dest: str,
    mode: str = "overwrite",
    files: int | None = None,
    partition_by: Sequence[str] = (),
    replace: str = "static",
) -> DataFrame:
    """Write JSON Lines and return the written table read back.

    ``mode`` is a Spark save mode: ``overwrite`` replaces the target,
    ``errorifexists`` fails without touching an existing target. With
    partition columns, ``replace="static"`` replaces the whole target and
    ``replace="dynamic"`` only the partitions that receive rows. Non-ASCII
    text is written as is.
    """
    rows = grouped(df, partition_by) if partition_by else df
    writer = _limit_files(rows, files).write.mode(mode)
    if partition_by:
        writer = writer.option("partitionOverwriteMode", replace).partitionBy(*partition_by)
    writer.json(dest)
    return read_json(df.sparkSession, dest, df.schema)


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def write_csv(df: DataFrame, dest: str, files: int | None = None) -> None:
    _limit_files(df, files).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(dest)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def export_csv(df: DataFrame, dest: str, files: int | None = None) -> DataFrame:
    """Write CSV with a header line per file and return the files read back."""
    write_csv(df, dest, files)
    return read_csv(df.sparkSession, dest, df.schema)


def write_parquet(
    df: DataFrame,
    dest: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    replace: str = "dynamic",
) -> None:
    """Write Parquet; with partition columns only the partitions that receive
    rows are replaced unless ``replace="static"``."""
    writer = (grouped(df, partition_by) if partition_by else df).write.mode(mode)
    if partition_by:
        writer = writer.option("partitionOverwriteMode", replace).partitionBy(*partition_by)
    writer.parquet(dest)


def _sql_literal(value) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if hasattr(value, "isoformat"):
        return f"DATE '{value.isoformat()}'"
    return str(value)


def replace_partitions(
    df: DataFrame,
    dest: str,
    partition_by: Sequence[str],
    emptied: Sequence[dict] = (),
) -> None:
    """Replace the partitions of ``dest`` that ``df`` covers; leave the rest.

    Rows are written with dynamic partition overwrite, which replaces exactly
    the partitions that receive rows. ``emptied`` lists partitions (as
    {column: value}) that the caller owns but that now have no rows; they are
    emptied with a static ``INSERT OVERWRITE ... PARTITION`` so a rerun that
    finds nothing does not leave stale rows behind.
    """
    spark = df.sparkSession
    cols = list(partition_by)
    (
        grouped(df, cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(dest)
    )
    if not emptied:
        return
    table = f"postlake_replace_{uuid.uuid4().hex}"
    data_cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    spark.sql(
        f"CREATE TABLE `{table}` ({data_cols}) USING parquet "
        f"PARTITIONED BY ({', '.join(f'`{c}`' for c in cols)}) LOCATION {_sql_literal(dest)}"
    )
    try:
        nulls = ", ".join(
            f"CAST(NULL AS {f.dataType.simpleString()})" for f in df.schema.fields if f.name not in cols
        )
        for part in emptied:
            spec = ", ".join(f"`{c}` = {_sql_literal(part[c])}" for c in cols)
            spark.sql(f"INSERT OVERWRITE TABLE `{table}` PARTITION ({spec}) SELECT {nulls} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS `{table}`")
