"""Mixing sources to target weights by iterative proportional fitting.

Tokens are summed per cell of source, language and topic. The cell weights are
raked: scaled to the target share of each source, then of each language, then
of each topic, again and again, until all three marginals fit. A cell's weight
divided by its tokens says how strongly its documents are wanted; scaled so
that no probability exceeds 1, that is the probability with which a document is
kept. The draw is a hash of the document, so it is the same on every run.

Everything here is DataFrame operations. Documents are read twice, once to
count tokens and once to be drawn; the raking itself works on cells only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.tables import read_corpus
from postlake.session import cut_lineage

DIMENSIONS = ("source", "lang", "topic")
# Target share of a value: its present share to this power, scaled to sum to 1.
# Below 1, small sources, languages and topics gain on large ones; near 1 they
# hardly do. Topics are the most uneven, and no document is drawn twice, so a lower
# power for them would leave little of the common ones.
TEMPERATURE = {"source": 0.7, "lang": 0.7, "topic": 0.9}
# Largest relative distance of a marginal from its target.
TOLERANCE = 1e-4
# Topics by what a text contains; the first pattern that occurs decides.
TOPICS = (
    ("table", r" \| "),
    ("contact", r"\w@\w"),
    ("web", r"https?://"),
    ("figures", r"\d{3}"),
)
OTHER_TOPIC = "prose"


def token_count(text: str) -> Column:
    """Number of runs without white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def topic_of(text: str) -> Column:
    found = F.lit(OTHER_TOPIC)
    for name, pattern in reversed(TOPICS):
        found = F.when(F.col(text).rlike(pattern), name).otherwise(found)
    return found


def tempered_targets(cells: DataFrame, powers: dict[str, float] = TEMPERATURE) -> DataFrame:
    """Target shares (dimension, value, share) from present token shares."""
    every = None
    for name, power in powers.items():
        part = cells.groupBy(F.col(name).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("part"))
        part = part.select(F.lit(name).alias("dimension"), "value", "part")
        every = part if every is None else every.unionByName(part)
    total = every.groupBy("dimension").agg(F.sum("part").alias("total"))
    return every.join(total, "dimension").select("dimension", "value", (F.col("part") / F.col("total")).alias("share"))


def rake(cells: DataFrame, targets: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``cells`` (source, lang, topic, tokens) with a ``weight`` that fits the targets.

    Weights sum to 1. A value without a target gets no weight. Targets that no
    weights can meet together are met as far as raking gets: it stops when a
    sweep brings the marginals no nearer.
    """
    targets = cut_lineage(targets, "mix-targets")
    weighted = cut_lineage(cells.withColumn("weight", F.col("tokens").cast("double")), "mix-cells")
    last = float("inf")
    while True:
        weighted = weighted.withColumn("off", F.lit(0.0))
        for name in DIMENSIONS:
            wanted = targets.where(F.col("dimension") == name).select(F.col("value").alias("wanted"), "share")
            sums = weighted.groupBy(F.col(name).alias("value")).agg(F.sum("weight").alias("sum")).where("sum > 0")
            factors = sums.join(wanted, F.col("value").eqNullSafe(F.col("wanted"))).select(
                "value", (F.col("share") / F.col("sum")).alias("factor")
            )
            weighted = weighted.join(factors, F.col(name).eqNullSafe(F.col("value"))).select(
                *DIMENSIONS,
                "tokens",
                (F.col("weight") * F.col("factor")).alias("weight"),
                F.greatest("off", F.abs(F.log("factor"))).alias("off"),
            )
        weighted = cut_lineage(weighted, "mix-raked")
        # The first sweep also scales tokens to shares, so it never ends the loop.
        off = weighted.agg(F.max("off").alias("off")).first().off or 0.0
        weighted = weighted.drop("off")
        if off <= tolerance or off >= last:
            return weighted
        last = off


def mixed_documents(
    docs: DataFrame,
    targets: DataFrame | None = None,
    seed: int = 0,
    text: str = "text",
    doc_id: str = "doc_id",
    source: str = "source",
    lang: str = "lang",
) -> DataFrame:
    """All rows of ``docs`` as struct ``row``, with topic, tokens, probability and sampled.

    ``targets`` (dimension, value, share) default to the present shares with
    their differences evened out a little. Null sources and languages are values
    like any other. A document without a token has probability 1, as it adds
    nothing to any marginal. Repeated rows are drawn alike.
    """
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(source).alias("source"),
        F.col(lang).alias("lang"),
        topic_of(text).alias("topic"),
        token_count(text).alias("tokens"),
        F.xxhash64(F.lit(seed), doc_id, text).alias("draw"),
    )
    cells = rows.where("tokens > 0").groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens"))
    cells = cut_lineage(cells, "mix-tokens")
    weighted = rake(cells, tempered_targets(cells) if targets is None else targets)
    rates = weighted.select(*(F.col(c).alias(f"cell_{c}") for c in DIMENSIONS), (F.col("weight") / F.col("tokens")).alias("rate"))
    top = rates.agg(F.max("rate").alias("top")).first().top or 1.0
    same_cell = [F.col(c).eqNullSafe(F.col(f"cell_{c}")) for c in DIMENSIONS]
    probability = F.when(F.col("tokens") == 0, 1.0).otherwise(F.coalesce(F.col("rate") / top, F.lit(0.0)))
    # The upper 53 bits of the hash as a number from 0 to 1.
    uniform = F.shiftrightunsigned("draw", 11) * F.lit(2.0**-53)
    return (
        rows.join(rates, same_cell, "left")
        .select("row", "topic", "tokens", probability.alias("probability"), uniform.alias("uniform"))
        .select("row", "topic", "tokens", "probability", (F.col("uniform") < F.col("probability")).alias("sampled"))
    )


def run_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Probability of every document under the target mixture, and whether it was drawn."""
    mixed = mixed_documents(read_corpus(spark, root, "documents"))
    return mixed.select("row.doc_id", "row.source", "row.lang", "topic", "tokens", "probability", "sampled")
