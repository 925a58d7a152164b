"""Learning from posts with Spark MLlib.

* ``like_count_model``: predict ln(1 + likes) of a post from what is known
  when it is posted (its author and its kind: retweet, reply, thread root),
  trained on one part of the posts and evaluated on held-out ones.
* ``post_topics``: cluster post texts into topics (TF-IDF + k-means) and label
  each post with its topic and the topic's leading terms.

Training and scoring are distributed Spark aggregations and MLlib stages;
only model parameters (a few medians, cluster centres) reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.columns import event_date
from postlake.operators.dedup import keep_first, latest_post_rows
from postlake.session import cut_lineage

# Held-out posts: ids ending in 0 or 1. Within the training ids, those ending
# in 2 validate the model's settings before the final fit.
HELD_OUT_PATTERN = "[01]$"
VALIDATION_PATTERN = "2$"
# Candidate minimum numbers of an author's training posts of one kind before
# the author's own median is trusted; None means "never" (kind medians only).
MIN_AUTHOR_POSTS = (5, 10, 20, 40, None)
MEDIAN_ACCURACY = 10_000


def labelled_posts(posts: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per id (latest process_date, then most likes) with y = ln(1 + likes)."""
    order = [F.lit(0) - F.unix_date("process_date"), F.col("like_count").isNull(), F.lit(0) - F.col("like_count")]
    rows = posts.where(F.col("id").isNotNull())
    if columns is not None:
        rows = rows.select(*dict.fromkeys(["id", *columns, "process_date", "like_count"]))
    kept = keep_first(rows, ["id"], order)
    return kept.where(F.col("like_count").isNotNull()).withColumn("y", F.log1p(F.col("like_count").cast("double")))


def post_kind(posts: DataFrame) -> DataFrame:
    """What is known when a post is made: its author and its kind (retweet, reply, root)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return posts.withColumn(
        "kind",
        F.concat_ws(
            "/",
            F.when(text.startswith("RT @"), "rt").otherwise("own"),
            F.when(F.col("in_reply_to_user_id").isNotNull(), "reply").otherwise("post"),
            F.when(F.coalesce(F.col("id") == F.col("conversation_id"), F.lit(False)), "root").otherwise("inner"),
        ),
    )


def _median(col: str = "y"):
    return F.percentile_approx(col, 0.5, MEDIAN_ACCURACY).cast("double")


@dataclass
class MedianModel:
    """Median of y per (author, kind), per kind and overall, learnt from training posts."""

    by_author_kind: DataFrame
    by_kind: DataFrame
    overall: float

    @classmethod
    def fit(cls, rows: DataFrame) -> "MedianModel":
        by_author_kind = rows.where(F.col("author_id").isNotNull()).groupBy("author_id", "kind").agg(
            _median().alias("author_median"), F.count(F.lit(1)).alias("author_n")
        )
        by_kind = rows.groupBy("kind").agg(_median().alias("kind_median"))
        overall = rows.agg(_median()).collect()[0][0]
        return cls(by_author_kind, by_kind, float(overall or 0.0))

    def predictions(self, rows: DataFrame, thresholds) -> DataFrame:
        """One prediction column per candidate threshold."""
        # by_kind has at most eight rows (2 x 2 x 2 kinds), so it is broadcast.
        joined = rows.join(self.by_author_kind, ["author_id", "kind"], "left").join(
            F.broadcast(self.by_kind), "kind", "left"
        )
        fallback = F.coalesce(F.col("kind_median"), F.lit(self.overall))
        cols = {}
        for i, m in enumerate(thresholds):
            if m is None:
                cols[f"p{i}"] = fallback
            else:
                cols[f"p{i}"] = F.when(F.col("author_n") >= m, F.col("author_median")).otherwise(fallback)
        return joined.withColumns(cols)

    def save(self, path: str, min_author_posts: int | None) -> None:
        self.by_author_kind.write.mode("overwrite").parquet(f"{path}/by_author_kind")
        self.by_kind.withColumn("overall", F.lit(self.overall)).withColumn(
            "min_author_posts", F.lit(min_author_posts).cast("int")
        ).write.mode("overwrite").parquet(f"{path}/by_kind")


def like_count_model(posts: DataFrame, model_path: str | None = None) -> DataFrame:
    """Train on ids not held out; return (id, predicted) for held-out ids.

    The model predicts the median of ln(1 + likes) of the author's earlier
    posts of the same kind, falling back to the kind's median, then the
    overall median: medians minimise the absolute error the model is judged
    by. How many posts an author needs before its own median is used is
    chosen on a validation slice of the training ids. Held-out labels are
    never read before scoring.
    """
    # One row per post, small next to silver: written once, read by every step.
    kinds = post_kind(posts).select("id", "author_id", "kind", "process_date", "like_count")
    labelled = cut_lineage(labelled_posts(kinds, ("author_id", "kind")).select("id", "author_id", "kind", "y"), "likes")
    held = F.col("id").rlike(HELD_OUT_PATTERN)
    training = labelled.where(~held)
    validation = F.col("id").rlike(VALIDATION_PATTERN)
    trial = MedianModel.fit(training.where(~validation))
    scored = trial.predictions(training.where(validation), MIN_AUTHOR_POSTS)
    errors = scored.agg(
        *[F.avg(F.abs(F.col(f"p{i}") - F.col("y"))).alias(f"e{i}") for i in range(len(MIN_AUTHOR_POSTS))]
    ).collect()[0]
    best = min(range(len(MIN_AUTHOR_POSTS)), key=lambda i: (errors[i] is None, errors[i] or 0.0))
    chosen = MIN_AUTHOR_POSTS[best]
    model = MedianModel.fit(training)
    if model_path:
        model.save(model_path, chosen)
    test = model.predictions(labelled.where(held).drop("y"), [chosen])
    return test.select("id", F.col("p0").alias("predicted"))


TOPIC_COUNT = 8
TOPIC_TERMS = 5
TOPIC_FEATURES = 1 << 16
# Posts whose words one task holds in memory while topics are learnt.
TOPIC_TASK_POSTS = 100_000
TOKEN_PATTERN = r"[^\p{L}\p{N}_#]+"


def post_topics(posts: DataFrame, k: int = TOPIC_COUNT, features: int = TOPIC_FEATURES) -> DataFrame:
    """Topic of every post, once for each term that found it, with its creation day.

    A post has one topic, that of its latest text. Words are hashed into a
    fixed number of features. A post without text, or with no word besides
    English stop words, says nothing about a topic, so its topic is null.
    """
    finds = latest_post_rows(posts, keys=("query", "id"), columns=("created_at",))
    # The fit makes several passes (IDF, k-means); they read the words of
    # de-duplicated posts from one written table.
    tokens = F.split(F.lower(F.regexp_replace("text", r"@\w+|https?://\S+", " ")), TOKEN_PATTERN)
    texts = latest_post_rows(posts, columns=("text",)).where(F.col("text").isNotNull())
    texts = texts.select("id", F.filter(tokens, lambda w: w != "").alias("tokens"))
    worded = StopWordsRemover(inputCol="tokens", outputCol="words").transform(texts).select("id", "words")
    worded = cut_lineage(worded.where(F.size("words") > 0), "topic-words")
    n_posts = worded.count()
    if not n_posts:
        return finds.select(
            "query", event_date("created_at").alias("created_date"), "id",
            F.lit(None).cast("int").alias("topic"), F.lit(None).cast("array<string>").alias("topic_terms"),
        )
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="tf", numFeatures=features),
        IDF(inputCol="tf", outputCol="tfidf"),
        Normalizer(inputCol="tfidf", outputCol="features"),
        KMeans(featuresCol="features", predictionCol="topic", k=k, seed=11, maxIter=100, tol=1e-3),
    ])
    # k-means keeps its input in memory, where it takes far more room than in files.
    parts = math.ceil(n_posts / TOPIC_TASK_POSTS)
    fitted = pipeline.fit(worded.repartition(parts) if parts > worded.rdd.getNumPartitions() else worded)
    labelled = fitted.transform(worded).select("id", "words", F.col("topic").cast("int"))
    labelled = cut_lineage(labelled, "topic-labels")
    # Words that are frequent in a topic and rare elsewhere lead it.
    counts = labelled.select("topic", F.explode("words").alias("word")).groupBy("topic", "word").count()
    totals = counts.groupBy("word").agg(F.sum("count").alias("total"))
    weight = F.col("count") * F.col("count") / F.col("total")
    order = Window.partitionBy("topic").orderBy(weight.desc(), "word")
    leading = counts.join(totals, "word").withColumn("place", F.row_number().over(order)).where(F.col("place") <= TOPIC_TERMS)
    terms = leading.groupBy("topic").agg(F.array_sort(F.collect_list(F.struct("place", "word")))["word"].alias("topic_terms"))
    named = labelled.select("id", "topic").join(terms, "topic", "left")
    return finds.join(named, "id", "left").select(
        "query", event_date("created_at").alias("created_date"), "id", "topic", "topic_terms"
    )
