"""Allow and block rules for URLs, matched by hashed host and path expressions.

A rule names a host and the beginning of a path. It fits a URL when the URL's
host is the rule's or a subdomain of it and the URL's path starts with the
rule's. Each URL is expanded into expressions: every suffix of its host that
starts at a label, with every beginning of its path that is as long as some
rule's path. Expressions and rules meet in an equi-join on the first four bytes
of their SHA-256 digests; the full digests then confirm the match, and of the
rules that fit the longest one decides.

URLs are judged once per distinct host and path, so a URL or host that fills a
large part of the table costs one row after partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.tables import read_corpus

ALLOW, BLOCK = "allow", "block"
# (host, path, verdict)
DEFAULT_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
PREFIX_DIGITS = 8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

URL_VERDICTS_SQL = r"""
with rules(host, path, verdict) as (
    values ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), urls as (
    select page_id, url,
           case when contains(url, '://') then translate(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's'),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') else '' end as host,
           case when contains(url, '://') then regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1, 's') else '' end as path
    from pages
)
select u.page_id, u.host, u.path,
       (select r.host || r.path from rules r where ends_with('.' || u.host, '.' || r.host) and starts_with(u.path, r.path)
        order by length(r.host || r.path) desc limit 1) as rule,
       coalesce((select r.verdict from rules r where ends_with('.' || u.host, '.' || r.host) and starts_with(u.path, r.path)
        order by length(r.host || r.path) desc limit 1), 'allow') as verdict
from urls u
"""


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    found = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    path = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))
    return F.translate(found, _UPPER, _LOWER), path


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def rule_table(spark: SparkSession, rules: tuple[tuple[str, str, str], ...] = DEFAULT_RULES) -> DataFrame:
    return spark.createDataFrame(list(rules), "host string, path string, verdict string")


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = ALLOW) -> DataFrame:
    """All rows of ``pages`` as struct ``row``, with host, path, rule and verdict.

    ``rule`` is the host and path of the rule that decided, null if none fits;
    then ``verdict`` is ``default``. Of equally long rules the one with the
    longer host wins; if one rule is listed with both verdicts, it blocks.
    Rules with a null field are ignored, as are rules with an empty host.
    """
    rules = rules.where("host != '' and path is not null and verdict is not null")
    rules = rules.groupBy(F.translate("host", _UPPER, _LOWER).alias("r_host"), F.col("path").alias("r_path")).agg(
        F.max("verdict").alias("verdict")
    )
    rules = rules.withColumn("digest", _digest(F.col("r_host"), F.col("r_path")))
    rules = rules.withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))
    # At most one entry per length of a rule's path.
    lengths = sorted(r.n for r in rules.select(F.length("r_path").alias("n")).distinct().collect())

    host, path = url_parts(F.col(url))
    rows = pages.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    begins = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length("path"))
    expressions = (
        rows.select("host", "path")
        .distinct()
        .withColumn("suffix", F.explode(suffixes))
        .withColumn("begin", F.explode(begins))
        .withColumn("digest", _digest(F.col("suffix"), F.col("path").substr(F.lit(1), F.col("begin"))))
        .select("host", "path", F.col("digest").alias("full"), F.substring("digest", 1, PREFIX_DIGITS).alias("prefix"))
    )
    rank = F.struct(
        (F.length("r_host") + F.length("r_path")).alias("size"),
        F.length("r_host").alias("host_size"),
        F.concat("r_host", "r_path").alias("rule"),
        "verdict",
    )
    decided = (
        expressions.join(rules, "prefix")
        .where("full = digest")
        .groupBy(F.col("host").alias("d_host"), F.col("path").alias("d_path"))
        .agg(F.max(rank).alias("best"))
    )
    return rows.join(decided, (F.col("host") == F.col("d_host")) & (F.col("path") == F.col("d_path")), "left").select(
        "row", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )


def run_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    judged = judge_urls(read_corpus(spark, root, "pages").select("page_id", "url"), rule_table(spark))
    return judged.select("row.page_id", "host", "path", "rule", "verdict")
