"""What changes over days and weeks: returning authors, rising words, shared finds.

Distinct values are counted with a partial aggregation before each shuffle.
Windows run only over aggregated rows (one per word and day, or per cohort and
week), never over posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.columns import event_date, words

# Days that a word's use is compared with.
BASE_DAYS = 7


def author_retention(posts: DataFrame) -> DataFrame:
    """Of the authors who first posted in a week, how many posted in each later week.

    Weeks start on Monday. An author's weeks travel as one small set, so posts
    are shuffled once and never joined with themselves.
    """
    week = F.trunc(event_date("created_at"), "week")
    weeks = (
        posts.select("author_id", week.alias("week"))
        .where(F.col("author_id").isNotNull() & F.col("week").isNotNull())
        .groupBy("author_id")
        .agg(F.collect_set("week").alias("weeks"))
    )
    active = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    counts = active.groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no")
    ).agg(F.count(F.lit(1)).alias("n_authors"))
    # Every author of a cohort is active in its week 0.
    size = F.max(F.when(F.col("week_no") == 0, F.col("n_authors"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_size", size).withColumn("share", F.col("n_authors") / F.col("cohort_size"))


def rising_words_daily(posts: DataFrame, n: int = 10) -> DataFrame:
    """Per creation date, the ``n`` words whose use rose most against the week before.

    A word's rise is seven times its posts of the day minus its posts of the
    seven days before. Ties go to the smaller word.
    """
    # A post loaded several times has the same text or a few versions of it. With these in one row,
    # words are plainly counted, and no task holds each word of each post to tell ids apart.
    texts = (
        posts.select(event_date("created_at").alias("created_date"), "id", "text")
        .where(F.col("created_date").isNotNull() & F.col("id").isNotNull())
        .groupBy("created_date", "id")
        .agg(F.collect_set("text").alias("texts"))
    )
    used = texts.select("created_date", F.explode(F.array_distinct(words(F.concat_ws(" ", "texts")))).alias("word"))
    daily = used.groupBy("created_date", "word").agg(F.count(F.lit(1)).alias("n_posts"))
    before = Window.partitionBy("word").orderBy(F.unix_date("created_date")).rangeBetween(-BASE_DAYS, -1)
    rise = BASE_DAYS * F.col("n_posts") - F.coalesce(F.sum("n_posts").over(before), F.lit(0))
    best_first = Window.partitionBy("created_date").orderBy(F.desc("rise"), "word")
    return (
        daily.withColumn("rise", rise)
        .withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= n)
        .select("created_date", "rank", "word", "n_posts", "rise")
    )


def term_overlap(hits: DataFrame) -> DataFrame:
    """Per creation date, how many posts each pair of search terms shares.

    ``n_overlap`` counts the date's posts that any two terms found. It comes
    from the same aggregation as the pairs, as a row without terms. A post's set
    of terms is as small as the list of tracked terms.
    """
    found = (
        hits.where(F.col("id").isNotNull() & F.col("query").isNotNull())
        .groupBy(event_date("created_at").alias("created_date"), "id")
        .agg(F.array_sort(F.collect_set("query")).alias("terms"))
        .where(F.size("terms") > 1)
    )
    pairs = F.flatten(F.transform(
        "terms",
        lambda a, i: F.transform(
            F.slice("terms", i + 2, F.size("terms")), lambda b: F.struct(a.alias("term_a"), b.alias("term_b"))
        ),
    ))
    any_pair = F.array(F.struct(F.lit(None).cast("string").alias("term_a"), F.lit(None).cast("string").alias("term_b")))
    counts = (
        found.select("created_date", F.explode(F.concat(pairs, any_pair)).alias("pair"))
        .groupBy("created_date", "pair.term_a", "pair.term_b")
        .agg(F.count(F.lit(1)).alias("n_shared"))
    )
    overlap = F.max(F.when(F.col("term_a").isNull(), F.col("n_shared"))).over(Window.partitionBy("created_date"))
    return counts.withColumn("n_overlap", overlap).where(F.col("term_a").isNotNull())
