"""Alignment of two tokenizers against plain Python."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from postlake.llm import token_alignment
from postlake.llm.incidence import Rows, product

SCHEMA = "doc_id long, text string, pairs string, row_no string"
PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in (token_alignment.BYTE_VOCABULARY, token_alignment.PIECE_VOCABULARY)]


def sparse(dense):
    rows, columns = np.nonzero(dense)
    return Rows(np.searchsorted(rows, np.arange(len(dense) + 1)), columns, dense[rows, columns], dense.shape[1])


@settings(max_examples=100, deadline=None)
@given(st.integers(0, 6), st.integers(1, 6), st.integers(1, 6), st.integers(0, 1000))
def test_products_of_sparse_matrices(n, inner, width, seed):
    draw = np.random.default_rng(seed)
    a, b = draw.integers(0, 3, (n, inner)), draw.integers(0, 3, (width, inner))
    got = product(sparse(a), sparse(b).transposed())
    dense = np.zeros((n, width), int)
    dense[got.row_numbers(), got.columns] = got.values
    assert (dense == a @ b.T).all() and (got.values > 0).all()


def tokens_of(text):
    """(id, first byte, end) of each token of both vocabularies; none where bytes change."""
    whole = b" " + text.encode()
    tokenizer = Tokenizer.from_file(PATHS[0])
    tokenizer.encode_special_tokens = True
    found = tokenizer.encode(" " + text, add_special_tokens=False)
    # A token of a part of a character has the offsets of all of it, so bytes are counted by their letters.
    a = [(i, len(t)) for i, t in zip(found.ids, found.tokens)]
    model = SentencePieceProcessor(model_file=PATHS[1])
    pieces = [(i, model.id_to_piece(i)) for i in model.encode(text)]
    as_bytes = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
    if not text or b"".join(as_bytes) != whole:
        return [], []
    sides = []
    for side in (a, [(i, len(p)) for (i, _), p in zip(pieces, as_bytes)]):
        at, spans = 0, []
        for i, size in side:
            spans.append((i, at, at + size))
            at += size
        sides.append(spans)
    return tuple(sides)


def brute_force(texts):
    rows, holders = [], Counter()
    for text in texts:
        a, b = tokens_of(text or "")
        links = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        ends = sorted({x[2] for x in a} & {y[2] for y in b})
        groups, start = [], 0
        for end in ends:
            inside = [",".join(str(t[0]) for t in side if start <= t[1] and t[2] <= end) for side in (a, b)]
            groups.append("|".join(inside))
            start = end
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""
        rows.append((len(a), len(b), len(groups), links, digest))
        holders.update(set(links))
    best = defaultdict(int)
    for (a, _), n in holders.items():
        best[a] = max(best[a], n)
    return [
        (n_a, n_b, n_groups, len(links), sum(holders[x] == best[x[0]] for x in links), sum(holders[x] for x in links), digest)
        for n_a, n_b, n_groups, links, digest in rows
    ]


TEXTS = [
    "The quick brown fox jumps over the lazy dog.",
    "Übergrößenträger überqueren naïve Straßen – 漢字かな交じり文 🙂🙃!",
    "<|endoftext|> <s> </s> <unk> <0x41> [INST]",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaab",
    "a ▁ mark of spaces",
    "tabs\tand\n\n  lines  \r\n end ",
    "\x00\x1c null and control",
    " ",
    "",
    None,
    "The quick brown fox jumps over the lazy dog.",
    "x" + " " * 1500 + "y",
    "1234567 + 89 = 1234656",
]


def run(spark, texts, tmp_path):
    path = str(tmp_path / "documents.parquet")
    rows = [(None if i == 3 else i, t, "own", "own") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(path)
    return [tuple(r) for r in token_alignment.run_aligned_tokens(spark, str(tmp_path)).collect()]


def test_alignment_equals_brute_force(spark, tmp_path):
    want = [(None if i == 3 else i, *w) for i, w in enumerate(brute_force(TEXTS))]
    assert sorted(run(spark, TEXTS, tmp_path), key=str) == sorted(want, key=str)


def test_rare_pairs_are_joined_by_their_ids(spark, tmp_path, monkeypatch):
    """Only a few pairs go to every task, and matrices are cut into small blocks."""
    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", 20)
    test_alignment_equals_brute_force(spark, tmp_path)


def test_links_of_long_texts_in_blocks(monkeypatch):
    draw = np.random.default_rng(3)
    a, b = (np.unique(np.append(draw.choice(5000, 900), 5000 - 1)) + 1 for _ in range(2))
    whole, *groups = token_alignment.linked(a, b)
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 100)
    cut, *same = token_alignment.linked(a, b)
    for x, y in zip((whole.starts, whole.columns, whole.values, *groups), (cut.starts, cut.columns, cut.values, *same)):
        assert (x == y).all()
    a0, b0 = np.append(0, a[:-1]), np.append(0, b[:-1])
    dense = np.minimum(a[:, None], b) - np.maximum(a0[:, None], b0)
    assert (np.argwhere(dense > 0) == np.stack((whole.row_numbers(), whole.columns), 1)).all()
    assert (dense[dense > 0] == whole.values).all()


def test_real_outputs_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "Straße", "own", "own")], SCHEMA)
    tokens = token_alignment.aligned("text", *PATHS, "a_ids", "b_ids", "links", "groups")
    [row] = docs.select("*", tokens.alias("tokens")).collect()
    assert row.pairs == "own" and row.tokens.n_a == len(row.tokens.a_ids) and row.tokens.n_links == len(row.tokens.links)
    assert sum(link.bytes for link in row.tokens.links) == len(" Straße".encode())
    assert [i for g in row.tokens.groups for i in g.b] == row.tokens.b_ids


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert token_alignment.run_aligned_tokens(spark, str(tmp_path)).collect() == []
