"""Operators on documents against brute force, round trips and held-out accuracy."""

import os
import random
import zlib
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from conftest import data_dir
from postlake.llm import block_search, decontamination, lm_scoring, mixing, near_dedup, sharding, token_alignment, token_planes

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], token_alignment.BYTE_VOCABULARY)
SCHEMA = "doc_id long, text string, lang string, source string, shard string, digest string"


def prose(draw, n):
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(n))


def edited(draw, text, n):
    words = text.split()
    for at in draw.sample(range(len(words)), n):
        words[at] = "changed"
    return " ".join(words)


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: unrelated ones, copies, edited copies, and rows that are odd in some way."""
    draw = random.Random(1)
    texts = [prose(draw, draw.randint(20, 200)) for _ in range(60)]
    texts += [texts[0]] * 30 + [edited(draw, texts[1], 1) for _ in range(30)] + [prose(draw, 30_000), "", None, None, "!", "one two"]
    rows = [(i, t, draw.choice(("en", "de")), f"s{i % 3}", "own", "own") for i, t in enumerate(texts)]
    rows += [rows[5], rows[5], (None, texts[6], None, None, None, None), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_near_duplicate_classes(docs):
    rows = near_dedup.near_duplicate_classes(docs).collect()
    assert len(rows) == docs.count()
    classes = defaultdict(list)
    for r in rows:
        classes[r.class_id].append(r.doc_id)
        assert r.class_id is None or r.doc_id is None or r.class_id <= r.doc_id
    assert len(classes[0]) == 31 and classes[5] == [5, 5, 5] and sorted(classes[6], key=str) == [6, None]
    assert set(classes[1]) == {1, *range(90, 120)}
    assert all(len(c) == 1 for k, c in classes.items() if k not in (0, 1, 5, 6, None))


def test_weighted_jaccard_decides_links(spark):
    """Classes of edited copies against all pairs compared directly."""
    draw = random.Random(4)
    texts = [prose(draw, 100) for _ in range(15)]
    texts += [edited(draw, draw.choice(texts), draw.randint(1, 6)) for _ in range(100)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    idf = near_dedup.shingle_weights(df)
    sets = [near_dedup.weighted_set(s, idf) for s in near_dedup.shingles(texts, near_dedup.SHINGLE_WORDS)]
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if near_dedup.weighted_jaccard(sets[i], sets[j]) >= near_dedup.SIMILARITY and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(df).collect()}
    assert sum(got[i] != label[i] for i in got) <= 2


def test_close_pairs_in_a_large_family_are_found(spark):
    """Texts with a large common part that are similar only in pairs, so that most match no leader."""
    draw = random.Random(6)
    common, texts = prose(draw, 170), []
    for _ in range(150):
        own = prose(draw, 30)
        texts += [f"{common} {own} {prose(draw, 8)}" for _ in range(2)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    idf = near_dedup.shingle_weights(df)
    sets = [near_dedup.weighted_set(s, idf) for s in near_dedup.shingles(texts, near_dedup.SHINGLE_WORDS)]
    assert near_dedup.weighted_jaccard(sets[0], sets[2]) < near_dedup.SIMILARITY < near_dedup.weighted_jaccard(sets[0], sets[1])
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(df).collect()}
    assert got == {i: i - i % 2 for i in range(len(texts))}


def test_chains_inside_a_large_family_are_found(spark):
    """Half of the texts are similar to one other text only, and that one to all the rest."""
    draw = random.Random(7)
    texts = [prose(draw, 200)]
    for _ in range(150):
        near = texts[0].split()[:-14] + prose(draw, 14).split()
        texts += [" ".join(near), " ".join(prose(draw, 14).split() + near[14:])]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.class_id for r in near_dedup.near_duplicate_classes(df).collect()} == {0}


def test_one_document_of_each_class_stays(docs):
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == [*range(60), *range(120, 126)] and ids.count(None) == 1


def test_edited_benchmark_items_are_found(spark, docs):
    draw = random.Random(8)
    items = [(i, prose(draw, draw.randint(15, 50))) for i in range(20)] + [(20, "too short"), (21, None), (21, "")]
    leaks = [(1000 + i, f"{prose(draw, 50)} {edited(draw, t, len(t.split()) // 8)} {prose(draw, 50)}") for i, t in items[:20]]
    every = docs.select("doc_id", "text").unionByName(spark.createDataFrame(leaks, "doc_id long, text string"))
    items = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_items(every, items).collect()}
    assert found == {(1000 + i, i) for i in range(20)}
    clean = decontamination.clean_documents(every, items)
    assert clean.count() == docs.count()
    assert decontamination.find_items(every, items.limit(0)).count() == 0


def test_items_that_every_document_holds_are_found(spark):
    """However common an item is, each copy counts, also edited ones with a single run of four words left."""
    draw = random.Random(9)
    item = prose(draw, 30)
    words = item.split()
    words[4::4] = ["changed"] * len(words[4::4])
    for copies, text in ((3, item), (40, " ".join(words))):
        rows = [(i, f"{prose(draw, 20)} {text} {prose(draw, 20)}") for i in range(copies)]
        df = spark.createDataFrame(rows, "doc_id long, text string")
        found = decontamination.find_items(df, spark.createDataFrame([(1, item)], "item_id long, text string"))
        assert sorted(r.doc_id for r in found.collect()) == list(range(copies))


def test_clean_documents_stay_beside_leaked_ones_of_the_same_id(spark):
    draw = random.Random(10)
    item, clean = prose(draw, 30), [prose(draw, 30) for _ in range(2)]
    df = spark.createDataFrame([(None, item), (None, clean[0]), (1, item), (1, clean[1]), (1, None)], "doc_id long, text string")
    kept = decontamination.clean_documents(df, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(None, clean[0]), (1, clean[1]), (1, None)}


def test_alignment_matches_plain_smith_waterman():
    draw = np.random.default_rng(2)
    for _ in range(20):
        a, b = draw.integers(0, 6, draw.integers(1, 12)), draw.integers(0, 6, draw.integers(1, 15))
        h = np.zeros((len(a) + 1, len(b) + 1))
        for i, x in enumerate(a, 1):
            for j, y in enumerate(b, 1):
                h[i, j] = max(0, h[i - 1, j - 1] + (1 if x == y else -1), h[i - 1, j] - 1, h[i, j - 1] - 1)
        assert decontamination.align(a, b)[0] == h.max()


def test_marginals_reach_their_targets(spark, docs):
    cells = [("a", "x", "t", 50), ("a", "y", "t", 10), ("b", "x", "u", 30), ("b", "y", "t", 10), (None, "y", "u", 5)]
    cells = spark.createDataFrame(cells, "source string, lang string, topic string, tokens long")
    shares = {"source": {"a": 0.5, "b": 0.4, None: 0.1}, "lang": {"x": 0.5, "y": 0.5}, "topic": {"t": 0.7, "u": 0.3}}
    targets = spark.createDataFrame([(d, v, s) for d, of in shares.items() for v, s in of.items()], "dimension string, value string, share double")
    weighted = mixing.rake(cells, targets)
    for name, of in shares.items():
        got = {r[0]: r[1] for r in weighted.groupBy(name).agg(F.sum("weight")).collect()}
        assert got == pytest.approx(of, abs=1e-3)
    mixed = mixing.mixed_documents(docs).collect()
    assert len(mixed) == docs.count() and all(0 <= r.probability <= 1 for r in mixed)
    assert max(r.probability for r in mixed if r.tokens) == pytest.approx(1)


def test_small_sources_gain_on_large_ones(spark):
    rows = [(i, "one two three", "large" if i % 10 else "small", "en") for i in range(200)]
    mixed = mixing.mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string"))
    chance = {r.source: r.probability for r in mixed.select("row.source", "probability").distinct().collect()}
    assert chance["small"] == pytest.approx(1) and chance["large"] < 0.6


def test_scores_tell_held_out_texts_apart(spark):
    draw = random.Random(3)
    kinds = [("good", "water street house garden".split()), ("bad", "xqz kkw vvj zzq".split())]
    rows = [(i, " ".join(draw.choices(kinds[i % 2][1], k=12))) for i in range(200)] + [(200, None), (201, ""), (None, "water")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r.doc_id: r for r in lm_scoring.score_documents(df, df.where("doc_id < 100 and doc_id % 2 = 0"), BYTE_LEVEL).collect()}
    assert len(scores) == 203 and scores[200].score is None and scores[201].n_tokens == 0
    assert max(scores[i].score for i in range(100, 200, 2)) < min(scores[i].score for i in range(101, 200, 2))


def test_scores_equal_plain_models(spark, monkeypatch):
    """Against dictionaries of pair counts, with few pairs sent to every task."""
    monkeypatch.setattr(lm_scoring, "COMMON_PAIRS", 30)
    draw = random.Random(6)
    texts = [prose(draw, draw.randint(1, 30)) for _ in range(40)] + ["a", "a"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    tokenizer = Tokenizer.from_file(BYTE_LEVEL)
    pairs = []
    for text in texts:
        ids = [-1, *tokenizer.encode(" " + text, add_special_tokens=False).ids]
        pairs.append(list(zip(ids, ids[1:])))
    both = [Counter(p for d in side for p in d) for side in (pairs[:9], pairs)]
    size, vocabulary = both[0].total(), len({b for _, b in both[1]})

    def loss(counts, a, b):
        scale = size / counts.total()
        n_a, n_b = (scale * sum(n for p, n in counts.items() if p[i] == x) for i, x in ((0, a), (1, b)))
        single = (n_b + 5 / vocabulary) / (size + 5)
        return -np.log((scale * counts[a, b] + 5 * single) / (n_a + 5))

    want = {i: np.mean([loss(both[0], *p) - loss(both[1], *p) for p in d]) for i, d in enumerate(pairs)}
    got = {r.doc_id: r.score for r in lm_scoring.score_documents(df, df.where("doc_id < 9"), BYTE_LEVEL).collect()}
    assert got == pytest.approx(want)
    assert lm_scoring.score_documents(df.limit(0), df, BYTE_LEVEL).collect() == []


def test_each_text_is_tokenized_once(spark, monkeypatch):
    """Also those of the target."""
    seen, count = spark.sparkContext.accumulator(0), lm_scoring.token_pairs(BYTE_LEVEL).func

    @F.arrow_udf("struct<n_tokens:long,pairs:array<struct<a:int,b:int,n:int>>>")
    def counted(texts: pa.Array) -> pa.Array:
        seen.add(len(texts))
        return count(texts)

    monkeypatch.setattr(lm_scoring, "token_pairs", lambda _: counted)
    df = spark.createDataFrame([(i, f"text {i}") for i in range(20)], "doc_id long, text string")
    assert lm_scoring.score_documents(df, df.where("doc_id < 15"), BYTE_LEVEL).count() == 20
    assert seen.value == 20


def test_shards_are_even_and_gapless(spark, docs):
    many = spark.range(5000).select(F.col("id").alias("doc_id"), F.expr("repeat('x', int(id % 90))").alias("text"))
    for df, shards in ((many, 7), (docs.select("doc_id", "text"), 3), (many.limit(0), 4)):
        slots, sizes = defaultdict(list), defaultdict(int)
        for r in sharding.shard_documents(df, shards).collect():
            slots[r.shard].append(r.slot)
            sizes[r.shard] += r.size
        assert sum(map(len, slots.values())) == df.count()
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        if df is many:
            assert max(sizes.values()) < 1.02 * min(sizes.values()) and len(sizes) == shards


@pytest.mark.parametrize("bits", (False, True))
def test_token_files_round_trip(spark, docs, scratch_dir, bits):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_planes.VOCABULARY)
    extra = [(500, "It's <|endoftext|> ÀÉ ß… 日本 \x1c x\x1fy ²½ a\u0301 .,. Ὀδυσσεύς"), (501, "Straße, été.,"), (502, " \n")]
    every = docs.select("doc_id", "text").unionByName(spark.createDataFrame(extra, "doc_id long, text string"))
    token_planes.write_tokens(every, f"{scratch_dir}/tokens", path, bits=bits)
    got = sorted(token_planes.read_tokens(spark, f"{scratch_dir}/tokens").collect(), key=lambda r: r.start)
    texts = sorted(((r.doc_id is not None, r.doc_id or 0, r.text or "") for r in every.collect()))
    tokenizer, start = Tokenizer.from_file(path), 0
    assert len(got) == len(texts)
    for r, (has_id, doc_id, text) in zip(got, texts):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert (r.doc_id, r.start) == (doc_id if has_id else None, start)
        assert zlib.crc32(ids) == zlib.crc32(r.ids)
        start += len(ids) // 4


def test_words_are_tokenized_once_in_any_case_and_before_any_marks():
    encoder = token_planes.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], token_planes.VOCABULARY))
    model, seen = encoder.model, []
    encoder.model = SimpleNamespace(tokenize=lambda piece: seen.append(piece) or model.tokenize(piece))
    text = "harbour Harbour. HARBOUR, harbour!! (harbour) it's Harbour_ <harbour> harbour"
    assert encoder.encode(text) == encoder.whole(text)
    assert seen.count("harbour") == 1


def test_search_equals_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = [(i, v.tolist()) for i, v in enumerate(draw.normal(size=(300, 12)) * draw.choice([0.01, 1, 50], (300, 1)))]
    vectors[7] = (7, vectors[8][1])
    odd = [(300, None), (301, [0.0] * 12), (302, [float("nan")] * 12), (303, [None] * 12), (304, [1.0]), (None, [1.0] * 12), vectors[3]]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").repartition(3)
    got = defaultdict(list)
    for r in block_search.nearest(df, F.col("vec_id") % 10 == 0, k=5).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    every = {i: np.array(v) for i, v in vectors}
    assert set(got) == set(range(0, 300, 10))
    for q, found in got.items():
        best = sorted((-(every[q] * v).sum(), i) for i, v in every.items() if i != q)[:5]
        assert [i for i, _ in found] == [i for _, i in best]
        assert [s for _, s in found] == pytest.approx([-s for s, _ in best])


def test_repeated_rows_leave_room_for_other_neighbours(spark):
    rows = [(i, [float(i + 1), 1.0]) for i in range(10)]
    df = spark.createDataFrame(rows + [rows[9]] * 4, "vec_id long, embedding array<double>").coalesce(1)
    found = block_search.nearest(df, F.col("vec_id") == 0, k=5).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [9, 8, 7, 6, 5]


def test_pipeline_keeps_columns_and_drops_copies(spark, docs):
    kept = docs.select("doc_id", "text", "lang", "source")
    for name, stage in corpus_pipeline.STAGES[1:]:
        before, kept = kept, corpus_pipeline.cut_lineage(stage(spark, kept, f"{data_dir()}/sf0.001"))
        assert kept.columns[: len(before.columns)] == before.columns
    ids = [r.doc_id for r in kept.collect()]
    assert 0 < len(ids) == len(set(ids))
