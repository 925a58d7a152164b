"""Suffix arrays and the removal of repeated strings against brute force."""

import os
import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from postlake.llm import suffix_dedup
from postlake.llm.suffix_array import common_prefixes, suffix_array

SCHEMA = "doc_id long, text string, a string, runs string"


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.binary(max_size=80), st.text("ab", max_size=80).map(str.encode), st.text("abc", max_size=9).map(lambda t: t.encode() * 9)))
def test_suffix_array_and_common_prefixes(data):
    text = np.frombuffer(data, np.uint8)
    order = suffix_array(text)
    want = sorted(range(len(data)), key=lambda i: data[i:])
    assert order.tolist() == want
    shared = [len(os.path.commonprefix([data[a:], data[b:]])) for a, b in zip(want, want[1:])]
    assert common_prefixes(text, order).tolist() == ([0] if data else []) + shared


def brute_force(texts, length):
    """(bytes removed, runs removed, what is left) of each text."""
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    results = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        results.append((sum(gone), runs, bytes(c for c, g in zip(t, gone) if not g)))
    return results


def check(spark, texts, length, ids=None):
    rows = [(i, t, "own", "own") for i, t in zip(ids or range(len(texts)), texts)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = suffix_dedup.remove_repeats(df, length).collect()
    want = brute_force([(t or "").encode() for t in texts], length)
    key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(((r.row.doc_id, r.n_removed, r.n_spans, bytes(r.kept)) for r in got), key=key) == sorted(
        ((row[0], *w) for row, w in zip(rows, want)), key=key
    )
    assert all(r.n_bytes == len((r.row.text or "").encode()) for r in got)


def passages(draw, n, size):
    return ["".join(draw.choices("abcdeé \n", k=size)) for _ in range(n)]


def test_repeats_equal_brute_force(spark):
    draw = random.Random(1)
    shared = passages(draw, 6, 90)
    texts = ["".join(draw.choice((draw.choice(shared)[draw.randint(0, 60) :], *passages(draw, 1, 50))) for _ in range(draw.randint(1, 8))) for _ in range(80)]
    texts += [texts[0], texts[0], "", None, "x" * 500, "short", "short", "ab" * 300, texts[3]]
    check(spark, texts, 40, ids=[*range(len(texts) - 2), None, 3])


def test_common_passage_in_ever_new_surroundings(spark, monkeypatch):
    """More different pieces around one anchor than an array may hold."""
    monkeypatch.setattr(suffix_dedup, "MAX_BYTES", 4000)
    draw = random.Random(2)
    [line, passage] = passages(draw, 1, 45) + passages(draw, 1, 130)
    texts = ["".join((*passages(draw, 1, 70), draw.choice((line, passage)), *passages(draw, 1, 70))) for _ in range(300)]
    check(spark, texts, 60)


def test_long_text_with_a_distant_repeat(spark):
    draw = random.Random(3)
    [text, own] = passages(draw, 2, 700_000)
    rows = spark.createDataFrame([(1, text + own + text[100_000:100_500])], "doc_id long, text string")
    [row] = suffix_dedup.remove_repeats(rows).collect()
    assert row.n_spans == 2 and row.n_removed == 2 * len(text[100_000:100_500].encode())


def test_empty_table(spark):
    assert suffix_dedup.remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
