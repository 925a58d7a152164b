"""All tracked terms in all posts, in one pass.

A term that stands as a whole word in a text has its own words whole there too.
So each text is cut into words once, and words are joined with the first word of
each term; only texts with that word are compared with the term itself. The cost
doesn't grow with the number of terms, as it would with one pattern per scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions.columns import WORD_CHAR_CLASS, event_date

_WORD = f"({WORD_CHAR_CLASS}+)"


def folded(text: Column) -> Column:
    """Text without case, such that texts which a case-insensitive pattern takes for equal are equal."""
    return F.replace(F.lower(F.upper(F.lower(text))), F.lit("̇"), F.lit(""))


def term_mentions(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """Each row of ``posts`` with each of ``terms`` (column ``query``) that its text mentions, as ``term``.

    Gives the same rows as one search per term: the term stands literally in the
    text, ignoring case, with no letter, digit or underscore next to it. Repeated
    rows stay repeated; null texts mention nothing.
    """
    term = F.col("query")
    quoted = F.concat(F.lit("\\Q"), F.replace(term, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    wanted = terms.select("query").distinct().select(
        term.alias("term"),
        # Terms without a word, such as a sign, are compared with every text.
        folded(F.regexp_extract(term, _WORD, 1)).alias("word"),
        F.concat(F.lit(f"(?iu)(?<!{WORD_CHAR_CLASS})"), quoted, F.lit(f"(?!{WORD_CHAR_CLASS})")).alias("pattern"),
    )
    words = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(_WORD), 1), folded))
    spread = posts.where(F.col("text").isNotNull()).select(
        F.struct("*").alias("post"), F.explode(F.concat(F.array(F.lit("")), words)).alias("word")
    )
    found = spread.join(wanted, "word").where(F.rlike("post.text", F.col("pattern")))
    return found.select("post.*", "term")


def share_of_voice(posts: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per creation date, each term's share of the posts that mention any term.

    ``n_missed`` counts the mentioning posts that the term's own search never
    found. A post that mentions two terms counts for both.
    """
    rows = posts.where(F.col("id").isNotNull()).select("id", "text", event_date("created_at").alias("created_date"))
    mentions = term_mentions(rows, watchlist).select("created_date", "id", "term").distinct()
    found = posts.select("id", F.col("query").alias("term"), F.lit(True).alias("found")).distinct()
    counts = mentions.join(found, ["id", "term"], "left").groupBy("created_date", "term").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_if(F.col("found").isNull()).alias("n_missed")
    )
    days = mentions.groupBy(F.col("created_date").alias("day")).agg(F.count_distinct("id").alias("n_any"))
    return counts.join(days, F.col("created_date").eqNullSafe(F.col("day"))).select(
        "created_date", F.col("term").alias("query"), "n_posts", (F.col("n_posts") / F.col("n_any")).alias("share"), "n_missed"
    )
