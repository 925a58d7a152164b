"""The raw landing zone: stored response lines before they become bronze.

``page_payloads`` holds one row per line of a stored JSON Lines file. A file
can be stored more than once; lines can be empty or truncated; keys come in
the service's order, extra keys appear, and an id is sometimes a JSON number.

* ``land_raw_pages`` keeps each file's latest stored copy and writes the lines
  unchanged into bronze, partitioned by interval label.
* ``parse_landed_pages`` decodes lines into the declared page schema with
  ``from_json`` and sends lines that are not one JSON object to a quarantine.
* ``schema_drift_report`` lists every key path and value kind that occurs.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, MapType, StringType, StructField, StructType, VariantType

from postlake.functions.columns import n_elements
from postlake.functions.shipping import ship_module
from postlake.sources.schemas import META_FIELDS, METRIC_FIELDS, PAGE_FIELDS, USER_FIELDS
from postlake.sources.sinks import write_parquet

# Keys the declared page schema allows at each level.
TOP_KEYS = PAGE_FIELDS
POST_KEYS = (
    "author_id", "conversation_id", "created_at", "id", "in_reply_to_user_id", "public_metrics", "text",
)
INCLUDES_KEYS = ("users",)

BRONZE_PATH_QUERY = r"bronze/([^/]+)/"
BRONZE_PATH_DATE = r"extract_date=([0-9]{4}-[0-9]{2}-[0-9]{2})"


def latest_file_copies(payloads: DataFrame) -> DataFrame:
    """Only the lines of each file's latest stored copy (greatest landed_at)."""
    latest = payloads.groupBy("file_path").agg(F.max("landed_at").alias("landed_at"))
    return payloads.join(latest, ["file_path", "landed_at"], "left_semi")


def land_raw_pages(payloads: DataFrame, bronze: str) -> DataFrame:
    """Store the latest copy of every file under ``bronze``, by label and term.

    Lines are stored as they are (empty and broken lines included). Only the
    (extract_date, query) partitions that receive a file are replaced, so other
    terms keep their files of the same date. Returns the stored lines read back.
    """
    lines = latest_file_copies(payloads).select(
        F.regexp_extract("file_path", BRONZE_PATH_QUERY, 1).alias("query"),
        F.try_to_date(F.regexp_extract("file_path", BRONZE_PATH_DATE, 1), "yyyy-MM-dd").alias(
            "extract_date"
        ),
        "file_path", "line_no", "landed_at", "payload",
    )
    write_parquet(lines, bronze, partition_by=("extract_date", "query"))
    spark = payloads.sparkSession
    stored = spark.read.schema(lines.schema).parquet(bronze)
    return stored.select(*lines.columns)


# Loose views of a page used to find keys outside the declared schema: every
# object is read as a map, so its keys are visible whatever they are.
_OBJECT = MapType(StringType(), StringType())
_LOOSE_PAGE = StructType([
    StructField("data", ArrayType(_OBJECT)),
    StructField("includes", _OBJECT),
    StructField("meta", _OBJECT),
])

_PAGE_HEAD = StructType([
    StructField("meta", StructType([
        StructField("newest_id", StringType()),
        StructField("next_token", StringType()),
        StructField("oldest_id", StringType()),
        StructField("result_count", LongType()),
    ])),
    StructField("data", ArrayType(StringType())),
    StructField("includes", StructType([StructField("users", ArrayType(StringType()))])),
    StructField("errors", ArrayType(StringType())),
])


def _outside(keys, allowed) -> F.Column:
    allowed_arr = F.array(*[F.lit(k) for k in allowed])
    return F.coalesce(F.exists(keys, lambda k: ~F.array_contains(allowed_arr, k)), F.lit(False))


def one_json_object(payload: str) -> F.Column:
    """Whether a text is exactly one JSON object.

    The text is read as the first of two elements of an array, and as the first
    of two values of an object. Whatever follows the object, such as a second one or
    a stray bracket, makes at least one of them longer or unreadable.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    both = F.from_json(
        F.concat(F.lit("["), payload, F.lit(',{"end":"1"}]')),
        ArrayType(_OBJECT),
        strict,
    )
    within = F.from_json(F.concat(F.lit('{"a":'), payload, F.lit(',"b":"1"}')), _OBJECT, strict)
    alone = (F.size(both) == 2) & both[0].isNotNull() & (F.map_keys(within) == F.array(F.lit("a"), F.lit("b")))
    return F.coalesce(alone, F.lit(False))


_OPEN_PAGE = StructType([
    StructField("data", ArrayType(StructType([
        *[StructField(f, StringType()) for f in POST_KEYS if f != "public_metrics"],
        StructField("public_metrics", _OBJECT),
    ]))),
    StructField("includes", StructType([StructField("users", ArrayType(_OBJECT))])),
])


def decode_open(lines: DataFrame) -> DataFrame:
    """Good raw lines as pages whose counters and user fields are maps.

    Maps keep every key the service sent, whether the declared schema knows it
    or not. ``query`` and ``process_date`` come from the file path.
    """
    return lines.select(
        F.regexp_extract("file_path", BRONZE_PATH_QUERY, 1).alias("query"),
        F.try_to_date(F.regexp_extract("file_path", BRONZE_PATH_DATE, 1), "yyyy-MM-dd").alias("process_date"),
        F.from_json("payload", _OPEN_PAGE).alias("page"),
    )


_TYPED_PAGE = StructType([
    StructField("data", ArrayType(VariantType())),
    StructField("includes", StructType([StructField("users", ArrayType(VariantType()))])),
])


def typed_records(payloads: DataFrame) -> DataFrame:
    """Every post and user of the good raw lines as a VARIANT, which keeps all fields and their JSON types.

    ``record`` can be asked by path, for example
    ``variant_get(record, '$.public_metrics.impression_count', 'bigint')``.
    """
    page = F.from_json("payload", _TYPED_PAGE).alias("page")
    lines = payloads.where(one_json_object("payload")).select("file_path", "line_no", "landed_at", page)
    place = ("file_path", "line_no", "landed_at")
    posts = lines.select(*place, F.lit("post").alias("kind"), F.explode("page.data").alias("record"))
    users = lines.select(*place, F.lit("user").alias("kind"), F.explode("page.includes.users").alias("record"))
    return posts.unionAll(users)


def extra_fields(payloads: DataFrame) -> DataFrame:
    """Fields of landed posts and users that have no column, one row each.

    Returns the line, the kind of record, its id, the field's path, its type
    and its value as text (JSON text for lists and objects).
    """
    spark = payloads.sparkSession
    found = spark.sql(
        """
        with fields as (
          select r.*, key as path, value from {records} r, lateral variant_explode(record)
          union all
          select r.*, 'public_metrics.' || key, value
          from {records} r, lateral variant_explode(try_variant_get(record, '$.public_metrics', 'variant')))
        select file_path, line_no, landed_at, kind, try_variant_get(record, '$.id', 'string') as id, path,
               lower(schema_of_variant(value)) as type, cast(value as string) as value
        from fields
        """,
        records=typed_records(payloads),
    )
    metrics = [f"public_metrics.{m}" for m in METRIC_FIELDS]
    known = F.when(F.col("kind") == "post", F.col("path").isin(*POST_KEYS, *metrics)).otherwise(F.col("path").isin(*USER_FIELDS))
    return found.where(~known)


def other_entries(fields: F.Column, known) -> F.Column:
    """The entries of a map under other keys than ``known``: (name, value) pairs by name."""
    entries = F.transform(
        F.map_entries(fields), lambda e: F.struct(e["key"].alias("name"), e["value"].alias("value"))
    )
    others = F.array_sort(F.filter(entries, lambda e: ~e["name"].isin(*known)))
    return F.coalesce(others, F.array().cast("array<struct<name:string,value:string>>"))


@dataclass
class ParsedPages:
    pages: DataFrame
    quarantine: DataFrame


def parse_landed_pages(payloads: DataFrame) -> ParsedPages:
    """Split raw lines into decoded page summaries and quarantined lines."""
    top_keys = F.json_object_keys("payload")
    lines = payloads.withColumn("_good", one_json_object("payload"))
    quarantine = lines.where(~F.col("_good")).select("file_path", "line_no", "landed_at", "payload")

    head = F.from_json("payload", _PAGE_HEAD)
    loose = F.from_json("payload", _LOOSE_PAGE)
    parsed = lines.where("_good").select(
        "file_path", "line_no", "landed_at", top_keys.alias("_top"), head.alias("h"), loose.alias("l"),
    )
    post_keys = F.flatten(F.transform(F.coalesce("l.data", F.array()), lambda m: F.map_keys(m)))
    metric_keys = F.flatten(F.transform(
        F.coalesce("l.data", F.array()),
        lambda m: F.coalesce(F.json_object_keys(m.getItem("public_metrics")), F.array().cast("array<string>")),
    ))
    user_list = F.from_json(F.col("l.includes").getItem("users"), ArrayType(_OBJECT))
    user_keys = F.flatten(F.transform(F.coalesce(user_list, F.array()), lambda m: F.map_keys(m)))
    extra = (
        _outside(F.col("_top"), TOP_KEYS)
        | _outside(post_keys, POST_KEYS)
        | _outside(metric_keys, METRIC_FIELDS)
        | _outside(F.map_keys("l.includes"), INCLUDES_KEYS)
        | _outside(user_keys, USER_FIELDS)
        | _outside(F.map_keys("l.meta"), META_FIELDS)
    )
    pages = parsed.select(
        "file_path", "line_no", "landed_at",
        F.col("h.meta.result_count").alias("result_count"),
        F.col("h.meta.newest_id").alias("newest_id"),
        F.col("h.meta.oldest_id").alias("oldest_id"),
        F.col("h.meta.next_token").alias("next_token"),
        n_elements("h.data").cast("int").alias("n_posts"),
        n_elements("h.includes.users").cast("int").alias("n_users"),
        n_elements("h.errors").cast("int").alias("n_errors"),
        extra.alias("has_extra_keys"),
    )
    return ParsedPages(pages, quarantine)


def parse_and_quarantine(payloads: DataFrame, quarantine_dest: str) -> tuple[DataFrame, int]:
    """Decode lines, write bad lines to ``quarantine_dest`` and count them.

    A bad line never fails the run; it is kept with its file, line number,
    landing time and raw text for inspection.
    """
    parsed = parse_landed_pages(payloads)
    write_parquet(parsed.quarantine, quarantine_dest)
    n_bad = payloads.sparkSession.read.parquet(quarantine_dest).count()
    return parsed.pages, n_bad


# Kinds of JSON values, as reported by the drift report.
def _kind(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, (int, float)):
        return "number"
    if isinstance(value, str):
        return "string"
    if isinstance(value, _Members):
        return "object"
    return "array"


class _Members(list):
    """Members of an object as (key, value) pairs: a key that is written twice occurs twice."""


def _walk(value, path: str, out: dict) -> None:
    """Count key occurrences under ``value`` (an object or array at ``path``)."""
    if isinstance(value, _Members):
        for key, child in value:
            child_path = f"{path}.{key}" if path else key
            slot = (child_path, _kind(child))
            out[slot] = out.get(slot, 0) + 1
            _walk(child, child_path, out)
    elif isinstance(value, list):
        for item in value:
            _walk(item, f"{path}[]", out)


def key_paths(payload: str | None) -> list[tuple[str, str, int]] | None:
    """(path, kind, occurrences) of every key in one line; None if not one JSON object."""
    if payload is None:
        return None
    try:
        doc = json.loads(payload, object_pairs_hook=_Members)
    except ValueError:
        return None
    if not isinstance(doc, _Members):
        return None
    out: dict = {}
    _walk(doc, "", out)
    return [(p, k, n) for (p, k), n in out.items()]


KEY_PATHS_TYPE = ArrayType(StructType([
    StructField("path", StringType()),
    StructField("kind", StringType()),
    StructField("n", LongType()),
]))


@F.pandas_udf(KEY_PATHS_TYPE)
def _key_paths_udf(payloads: pd.Series) -> pd.Series:
    return payloads.map(
        lambda p: None if (r := key_paths(p)) is None else [{"path": a, "kind": b, "n": c} for a, b, c in r]
    )


def schema_drift_report(payloads: DataFrame) -> DataFrame:
    """Key paths and value kinds found in the raw lines, with line and value counts.

    Each line is walked once in an Arrow-batched Python function (JSON of any
    shape has no fixed schema to hand to ``from_json``); the per-line triples
    are then exploded and aggregated by Spark.
    """
    found = payloads.where(one_json_object("payload")).select(F.explode(_key_paths_udf("payload")).alias("k")).select("k.*")
    return found.groupBy("path", "kind").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("n").cast("bigint").alias("n_values"),
    )


ship_module(__name__)
