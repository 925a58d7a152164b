"""The reply graph: communities and influence of accounts.

An edge joins the author of a post and the account it replies to (both
present and different). Both algorithms are iterative DataFrame jobs over the
edge list: every round is a join plus an aggregation. The state is written as
a Parquet table in the shared checkpoint folder after every round (components)
or every block of rounds (rank), which cuts its lineage, so long runs neither
grow their plans nor lose work when an executor disappears.
"""

from __future__ import annotations

from pyspark import StorageLevel

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.session import cut_lineage

DAMPING = 0.85
RANK_TOLERANCE = 1e-10
CHECKPOINT_EVERY = 10


def reply_pairs(posts: DataFrame) -> DataFrame:
    return posts.where(
        F.col("author_id").isNotNull()
        & F.col("in_reply_to_user_id").isNotNull()
        & (F.col("author_id") != F.col("in_reply_to_user_id"))
    )


def undirected_edges(posts: DataFrame) -> DataFrame:
    """Distinct (src, dst) pairs in both directions."""
    pairs = reply_pairs(posts).select(F.col("author_id").alias("a"), F.col("in_reply_to_user_id").alias("b"))
    both = pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        pairs.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )
    return both.distinct()


def label_components(edges: DataFrame) -> DataFrame:
    """Label every vertex ``v`` with the smallest vertex of its component.

    ``edges`` holds (src, dst) pairs in both directions, of any orderable type.
    Min-label propagation with pointer jumping: each round a vertex takes the
    smallest label among itself and its neighbours, then jumps to its label's
    label. Labels only decrease and stay inside the component, so rounds go on
    until none changes, and long chains take a logarithmic number of them.
    Minima are taken before the shuffle, so a vertex with very many edges does
    not load one task.
    """
    edges = cut_lineage(edges, "component-edges")
    labels = cut_lineage(
        edges.groupBy(F.col("src").alias("v")).agg(F.min("dst").alias("m")).select(
            "v", F.least("v", "m").alias("label")
        )
    )
    while True:
        via_edges = (
            edges.join(labels.withColumnRenamed("v", "src"), "src")
            .groupBy(F.col("dst").alias("v"))
            .agg(F.min("label").alias("nbr"))
        )
        stepped = cut_lineage(
            labels.join(via_edges, "v").select("v", F.least("label", "nbr").alias("label"), F.col("label").alias("old"))
        )
        jumped = (
            stepped.alias("s")
            .join(stepped.alias("p"), F.col("s.label") == F.col("p.v"))
            .select(F.col("s.v").alias("v"), F.least(F.col("s.label"), F.col("p.label")).alias("label"), F.col("s.old").alias("old"))
        )
        labels = cut_lineage(jumped)
        if labels.where("label != old").isEmpty():
            return labels.select("v", "label")


def connected_components(posts: DataFrame) -> DataFrame:
    """Label every account with the smallest account id of its component."""
    labels = label_components(undirected_edges(posts))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("v").alias("account_id"), F.col("label").alias("component_id"), "component_size"
    )


def weighted_reply_edges(posts: DataFrame) -> DataFrame:
    """Directed author -> replied account edges weighted by distinct post ids."""
    return (
        reply_pairs(posts)
        .groupBy(F.col("author_id").alias("src"), F.col("in_reply_to_user_id").alias("dst"))
        .agg(F.count_distinct("id").alias("w"))
        .where(F.col("w") > 0)
    )


def account_rank(posts: DataFrame, damping: float = DAMPING, tolerance: float = RANK_TOLERANCE) -> DataFrame:
    """PageRank of accounts over the weighted reply graph.

    The fixed point of r(v) = (1-d)/N + d * (sum over u of r(u) w(u,v)/W(u)
    + D/N), where D is the rank held by accounts without outgoing edges.
    Vertices are the accounts on at least one edge; ranks sum to 1.

    What D adds is the same for every account, so it only scales the ranks. The
    rounds therefore work on x(v) = 1 + d * (sum over u of x(u) w(u,v)/W(u)) and
    real edges alone, until the sum of changes is below ``tolerance`` of the sum
    of x; x divided by its sum is the rank.

    Accounts are numbered, and edges stay dealt by their author, so a round
    shuffles nothing but one sum per replied account and task. After some rounds
    the changes shrink by a steady ratio; every second block therefore ends with
    a step to where they lead. Rounds converge from any x, so that only saves rounds.
    """
    edges = cut_lineage(weighted_reply_edges(posts), "rank-edges")
    out_w = edges.groupBy(F.col("src").alias("v")).agg(F.sum("w").alias("out_weight"))
    in_w = edges.groupBy(F.col("dst").alias("v")).agg(F.sum("w").alias("in_weight"))
    vertices = edges.select(F.col("src").alias("v")).unionByName(edges.select(F.col("dst").alias("v"))).distinct()
    vertices = cut_lineage(
        vertices.join(out_w, "v", "left").join(in_w, "v", "left").select(
            F.monotonically_increasing_id().alias("n"),
            "v",
            F.coalesce("out_weight", F.lit(0)).cast("bigint").alias("out_weight"),
            F.coalesce("in_weight", F.lit(0)).cast("bigint").alias("in_weight"),
        )
    )
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = (
        edges.join(vertices.select(F.col("v").alias("src"), F.col("n").alias("a"), "out_weight"), "src")
        .join(vertices.select(F.col("v").alias("dst"), F.col("n").alias("b")), "dst")
        .select("a", "b", (F.col("w") / F.col("out_weight")).alias("p"))
    )
    links = links.repartition(parts, "a").persist(StorageLevel.MEMORY_AND_DISK)
    nodes = vertices.select("n").repartition(parts, "n").persist(StorageLevel.MEMORY_AND_DISK)
    ranks = nodes.select("n", F.lit(1.0).alias("x"))
    blocks, last = 0, None
    while True:
        # A block of rounds is chained lazily and runs as one job when it is
        # written out; convergence is checked between consecutive blocks.
        nxt = ranks
        for _ in range(CHECKPOINT_EVERY):
            flows = links.join(nxt.withColumnRenamed("n", "a"), "a").groupBy(F.col("b").alias("n"))
            sums = flows.agg(F.sum(F.col("x") * F.col("p")).alias("c"))
            # An account that nobody replies to keeps its row.
            nxt = nodes.join(sums, "n", "left").select("n", (1.0 + damping * F.coalesce("c", F.lit(0.0))).alias("x"))
        # The change since the previous block is written with the block, so
        # the convergence check reads two small columns instead of a join.
        block = nxt.join(ranks.withColumnRenamed("x", "before"), "n")
        block = cut_lineage(block.select("n", "x", (F.col("x") - F.col("before")).alias("change")), "ranks")
        sums = block.agg(F.sum(F.abs("change")).alias("change"), F.sum("x").alias("total")).first()
        ranks = block.select("n", "x")
        if sums.total is None or sums.change < tolerance * sums.total:
            break
        blocks += 1
        if blocks % 2 == 0:
            ratio = min(sums.change / last, damping**CHECKPOINT_EVERY)
            ranks = block.select("n", (F.col("x") + F.col("change") * (ratio / (1 - ratio))).alias("x"))
        last = sums.change
    ranks = ranks.select("n", (F.col("x") / F.lit(sums.total)).alias("rank"))
    result = ranks.join(vertices, "n").select(
        F.col("v").alias("account_id"), "rank", "out_weight", "in_weight"
    )
    result = cut_lineage(result, "account-rank")
    links.unpersist()
    nodes.unpersist()
    return result
