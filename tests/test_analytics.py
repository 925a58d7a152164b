"""Approximate, graph and learning jobs against brute-force answers."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from builders import posts_frame
from conftest import data_dir
from postlake.functions.columns import event_date
from postlake.operators import graph, learning, sketches
from postlake.sources.lake import read_table

ROOTS = ("sf0.01", "odd")


def posts(spark, root):
    return read_table(spark, os.path.join(data_dir(), root), "posts")


@pytest.mark.parametrize("root", ROOTS)
def test_distinct_authors_within_bounds(spark, root):
    df = posts(spark, root)
    rows = df.select(event_date("created_at").alias("d"), "author_id").collect()
    authors, counts = defaultdict(set), Counter()
    for r in rows:
        counts[r.d] += 1
        if r.author_id is not None:
            authors[r.d].add(r.author_id)
    for r in sketches.approx_distinct_authors_daily(df).collect():
        e = len(authors[r.created_date])
        assert r.n_rows == counts[r.created_date]
        assert abs(r.n_authors_est - e) <= (1 if e < 20 else 0.05 * e)


@pytest.mark.parametrize("root", ROOTS)
def test_like_quantiles_within_rank_error(spark, root):
    df = posts(spark, root)
    values = defaultdict(list)
    for r in df.select(event_date("created_at").alias("d"), "like_count").collect():
        if r.like_count is not None:
            values[r.d].append(r.like_count)
    for r in sketches.approx_like_quantiles(df).collect():
        v = sorted(values[r.created_date])
        n = len(v)
        assert r.n == n
        for q, x in zip((0.5, 0.9, 0.99), (r.p50, r.p90, r.p99)):
            ranks = [i + 1 for i, y in enumerate(v) if y == x]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("root", ROOTS)
def test_heavy_authors_reported(spark, root):
    df = posts(spark, root)
    counts = Counter(r.author_id for r in df.select("author_id").collect() if r.author_id is not None)
    n = sum(counts.values())
    got = {r.author_id: r.est_rows for r in sketches.approx_top_authors(df.repartition(5)).collect()}
    assert {a for a, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[a] >= 0.005 * n for a in got)
    assert all(abs(got[a] - counts[a]) <= 0.001 * n for a in got)


def test_misra_gries_undercount_is_bounded():
    import pandas as pd

    # Made-up author ids: one heavy hitter among many light ones.
    values = ["h"] * 300 + [f"a{i}" for i in range(700)]
    batches = [pd.DataFrame({"author_id": values[i:i + 100]}) for i in range(0, 1000, 100)]
    out = next(sketches._misra_gries(iter(batches), capacity=9))
    est = dict(zip(out["author_id"], out["est_rows"]))
    assert 300 - 1000 / 10 <= est["h"] <= 300


def components_brute_force(edges):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    label = {}
    for v in sorted(adj):
        if v in label:
            continue
        stack, seen = [v], {v}
        while stack:
            x = stack.pop()
            for y in adj[x]:
                if y not in seen:
                    seen.add(y)
                    stack.append(y)
        root = min(seen)
        for x in seen:
            label[x] = (root, len(seen))
    return label


@pytest.mark.parametrize("root", ROOTS)
def test_components_match_search(spark, root):
    df = posts(spark, root)
    edges = [(r.author_id, r.in_reply_to_user_id) for r in graph.reply_pairs(df).collect()]
    want = components_brute_force(edges)
    got = {r.account_id: (r.component_id, r.component_size) for r in graph.connected_components(df).collect()}
    assert got == want


def test_components_on_a_long_chain(spark):
    from builders import posts_frame

    # A made-up reply chain 0 <- 1 <- ... <- 39 plus a separate pair.
    rows = [{"id": f"p{i}", "author_id": f"{i:03d}", "in_reply_to_user_id": f"{i - 1:03d}", "conversation_id": "c",
             "created_at": "2024-03-04T10:00:00.000Z"} for i in range(1, 40)]
    rows += [{"id": "x", "author_id": "900", "in_reply_to_user_id": "901", "conversation_id": "d",
              "created_at": "2024-03-04T10:00:00.000Z"}]
    got = {r.account_id: (r.component_id, r.component_size)
           for r in graph.connected_components(posts_frame(spark, rows)).collect()}
    assert got["039"] == ("000", 40) and got["901"] == ("900", 2)


def test_account_rank_matches_power_iteration(spark):
    df = posts(spark, "odd")
    edges = graph.weighted_reply_edges(df).collect()
    verts = sorted({e.src for e in edges} | {e.dst for e in edges})
    ix = {v: i for i, v in enumerate(verts)}
    n = len(verts)
    w = np.zeros((n, n))
    for e in edges:
        w[ix[e.src], ix[e.dst]] += e.w
    out = w.sum(1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        lost = r[out == 0].sum()
        flow = (r[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(0)
        r = 0.15 / n + 0.85 * (flow + lost / n)
    got = {row.account_id: row for row in graph.account_rank(df).collect()}
    assert set(got) == set(verts)
    assert abs(sum(x.rank for x in got.values()) - 1.0) < 1e-9
    for v in verts:
        assert got[v].rank == pytest.approx(r[ix[v]], rel=1e-6)
        assert got[v].out_weight == int(w[ix[v]].sum()) and got[v].in_weight == int(w[:, ix[v]].sum())


def test_account_rank_needs_few_rounds(spark, monkeypatch):
    written = []
    cut = graph.cut_lineage
    monkeypatch.setattr(graph, "cut_lineage", lambda df, label="stage": written.append(label) or cut(df, label))
    graph.account_rank(posts(spark, "sf0.01"))
    assert written.count("ranks") <= 8


@pytest.mark.parametrize("root", ROOTS)
def test_like_model_beats_training_median(spark, root, scratch_dir):
    df = posts(spark, root)
    pred = {r.id: r.predicted for r in learning.like_count_model(df, model_path=f"{scratch_dir}/model").collect()}
    labelled = learning.labelled_posts(df).select("id", "y").collect()
    held = {r.id: r.y for r in labelled if r.id[-1] in "01"}
    train = [r.y for r in labelled if r.id[-1] not in "01"]
    assert set(pred) == set(held)
    median = float(np.median(train))
    model_mae = np.mean([abs(pred[i] - y) for i, y in held.items()])
    assert model_mae <= np.mean([abs(median - y) for y in held.values()])
    assert os.path.isdir(f"{scratch_dir}/model/by_kind")


def test_topics_label_every_post_once_per_term(spark):
    df = posts(spark, "sf0.01")
    out = learning.post_topics(df).collect()
    finds = {(r.query, r.id) for r in df.select("query", "id").where("id is not null").distinct().collect()}
    assert len(out) == len(finds) and {(r.query, r.id) for r in out} == finds
    assert len({r.topic for r in out}) > 2


def test_topics_use_rare_words_and_leave_posts_without_text_null(spark):
    rows = [{"id": str(i), "text": "river boat water" if i % 2 else "engine wheel road"} for i in range(20)]
    rows += [{"id": "100", "text": "zyzzyva"}, {"id": "101", "text": None}, {"id": "102", "text": "!!"}, {"id": "103", "text": "It is what it is"}]
    out = {r.id: r.topic for r in learning.post_topics(posts_frame(spark, rows), k=3).collect()}
    assert len(out) == 24 and out["101"] is None and out["102"] is None and out["103"] is None
    assert out["100"] is not None and out["1"] != out["2"] and out["1"] == out["3"]
    wordless = learning.post_topics(posts_frame(spark, rows[-2:])).collect()
    assert [r.topic for r in wordless] == [None, None]
    assert learning.post_topics(posts_frame(spark, rows).limit(0)).collect() == []


def test_topics_are_learnt_in_parts_of_limited_size(spark, monkeypatch):
    monkeypatch.setattr(learning, "TOPIC_TASK_POSTS", 5)
    seen = []
    fit = learning.Pipeline.fit
    monkeypatch.setattr(learning.Pipeline, "fit", lambda self, df: seen.append(df.rdd.getNumPartitions()) or fit(self, df))
    rows = [{"id": str(i), "text": "river boat water" if i % 2 else "engine wheel road"} for i in range(300)]
    assert len(learning.post_topics(posts_frame(spark, rows), k=2).collect()) == 300 and seen == [60]


def test_components_of_a_long_chain(spark):
    """Far more steps from end to end than there are rounds."""
    chain = [(i, i + 1) for i in range(1, 300)] + [(1000, 1001)]
    edges = spark.createDataFrame(chain + [(b, a) for a, b in chain], "src long, dst long")
    labels = {r.v: r.label for r in graph.label_components(edges).collect()}
    assert labels == {**{i: 1 for i in range(1, 301)}, 1000: 1000, 1001: 1000}
