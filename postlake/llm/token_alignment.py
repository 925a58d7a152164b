"""Alignment of the tokens of two tokenizers on the same texts.

A token is a row of a sparse matrix that has a one for each of its bytes. The
product of one tokenizer's matrix and the other's transposed holds, for each
pair of tokens, the number of bytes they share: these pairs are *links*. Where
tokens of both end at the same byte, texts are cut into *groups*, the smallest
stretches that both write as whole tokens. The product of the two matrices of
tokens and groups tells which tokens share one.

How many documents link two ids shows which ids mean the same in both
vocabularies. Pairs that very many documents have are few, so their counts are
sent to every task; the rest is joined by its ids.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from postlake.llm.incidence import Rows, memberships, product
from postlake.llm.pair_sums import COMMON_PAIRS, numbered_rows, pair_sums
from postlake.llm.tables import read_corpus
from postlake.llm.text import slices
from postlake.session import cut_lineage

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
# Bytes of text whose matrices are in memory at once; longer stretches without a common token end stay whole.
BLOCK_BYTES = 1 << 18
_ID_BITS = 24
_TYPES = {
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "links": "array<struct<a:int,b:int,bytes:int>>",
    "pairs": "array<struct<a:int,b:int,n:int>>",
    "groups": "array<struct<a:array<int>,b:array<int>>>",
    "group_text": "string",
}


class ByteLevel:
    """Ids and bytes of a byte-level vocabulary with a leading space before each text."""

    # How such vocabularies split texts before they merge bytes.
    _SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    # The quick encoder can't look ahead over longer white space.
    _WIDE = re.compile(r"\s{1000}")
    _MAY_BE_WIDE = re.compile(r"\s{10}")

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # Visible Latin-1 characters stand for their byte; the others follow from 256 on.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = sorted(set(range(256)) - set(visible))
        as_byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        ids = {bytes(map(as_byte.__getitem__, token)): i for token, i in model["vocab"].items() if set(token) <= as_byte.keys()}
        self.entries = [b""] * self.tokenizer.get_vocab_size()
        for token, i in ids.items():
            self.entries[i] = token
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        # With ids in the order of merges, they serve as ranks.
        in_order = merged == sorted(merged)
        self.quick = tiktoken.Encoding("byte-level", pat_str=self._SPLIT, mergeable_ranks=ids, special_tokens={}) if in_order else None

    def encode(self, text: str) -> list[int]:
        text = " " + text
        # Long white space also shows in every hundredth character, which is quicker to look through.
        if self.quick is None or self._MAY_BE_WIDE.search(text[::100]) and self._WIDE.search(text):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        return self.quick.encode_ordinary(text)


class Pieces:
    """Ids and bytes of a vocabulary of pieces, which adds the leading space itself."""

    def __init__(self, path: str) -> None:
        model = SentencePieceProcessor(model_file=path)
        self.encode = model.encode
        self.entries = [
            bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(model.get_piece_size())
        ]


class Encoder:
    """Both vocabularies."""

    def __init__(self, byte_path: str, piece_path: str) -> None:
        self.sides = ByteLevel(byte_path), Pieces(piece_path)
        self.sizes = [np.array([len(e) for e in side.entries]) for side in self.sides]
        self.marks = GroupMarks(max(map(len, self.sizes)))

    def encode(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both sides; none for an empty text or one that can't be written without change."""
        none = np.empty(0, np.int64)
        if not data:
            return none, none
        ids = [side.encode(data.decode()) for side in self.sides]
        if any(b"".join(map(side.entries.__getitem__, x)) != b" " + data for side, x in zip(self.sides, ids)):
            return none, none
        return np.array(ids[0], np.int64), np.array(ids[1], np.int64)


class GroupMarks:
    """Texts of groups, such as ``5,7|12;8|3,4``: ids of a, then of b."""

    def __init__(self, ids: int) -> None:
        self.ids = ids
        self.table = [f"{mark}{i}" for mark in (",", ";", "|") for i in range(ids)]

    def write(self, a_ids: np.ndarray, a_starts: np.ndarray, b_ids: np.ndarray, b_starts: np.ndarray) -> list[str]:
        """The ids of both sides in the order of groups, with the mark before each."""
        a, b = a_ids.copy(), b_ids.copy()
        a[a_starts[:-1]] += self.ids
        b[b_starts[:-1]] += 2 * self.ids
        codes = np.empty(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + np.repeat(b_starts[:-1], np.diff(a_starts))] = a
        codes[np.arange(len(b)) + np.repeat(a_starts[1:], np.diff(b_starts))] = b
        return list(map(self.table.__getitem__, codes.tolist()))


@lru_cache(maxsize=1)
def _encoder(byte_path: str, piece_path: str) -> Encoder:
    return Encoder(byte_path, piece_path)


def _flat(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(parts) if parts else np.empty(0, np.int64)


def linked(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[Rows, np.ndarray, np.ndarray]:
    """Links of two lists of tokens that cover the same bytes, given where tokens end.

    Returns the product of their byte matrices and the group of each token.
    """
    ended = np.zeros((2, int(a_ends[-1]) + 1 if len(a_ends) else 1), bool)
    ended[0, a_ends] = ended[1, b_ends] = True
    both = ended.all(axis=0)
    common = np.flatnonzero(both)
    a_group, b_group = (np.cumsum(both[ends]) - both[ends] for ends in (a_ends, b_ends))
    # No link crosses a common end, so the matrices can be cut there.
    wanted = np.searchsorted(common, np.arange(BLOCK_BYTES, common[-1] if len(common) else 0, BLOCK_BYTES))
    cuts = np.unique(np.concatenate(([0], common[wanted], common[-1:])))
    a_cuts, b_cuts = np.searchsorted(a_ends, cuts, side="right"), np.searchsorted(b_ends, cuts, side="right")
    parts = []
    for k in range(len(cuts) - 1):
        size = int(cuts[k + 1] - cuts[k])
        ones = np.ones(size, np.int64)
        a, b = (
            Rows(np.concatenate(([0], ends[at[k] : at[k + 1]] - cuts[k])), np.arange(size), ones, size)
            for ends, at in ((a_ends, a_cuts), (b_ends, b_cuts))
        )
        parts.append(product(a, b.transposed()))
    offsets = np.cumsum([0, *(len(p.columns) for p in parts)])
    starts = np.concatenate([[0], *(p.starts[1:] + offset for p, offset in zip(parts, offsets))])
    columns = [p.columns + b_cuts[k] for k, p in enumerate(parts)]
    return Rows(starts, _flat(columns), _flat([p.values for p in parts]), len(b_ends)), a_group, b_group


def _lists(offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _struct(**columns: np.ndarray | pa.Array) -> pa.StructArray:
    arrays = [c if isinstance(c, pa.Array) else pa.array(c, pa.int32()) for c in columns.values()]
    return pa.StructArray.from_arrays(arrays, names=list(columns))


def _align_run(run: list[bytes], encoder: Encoder, outputs: tuple[str, ...]) -> pa.StructArray:
    """Tokens, links and groups of some texts as one row each."""
    tokens = [encoder.encode(data) for data in run]
    bounds = [np.cumsum([0, *(len(t[side]) for t in tokens)]) for side in (0, 1)]
    a_ids, b_ids = (_flat([t[side] for t in tokens]) for side in (0, 1))
    a_ends, b_ends = (np.cumsum(sizes[ids]) for sizes, ids in zip(encoder.sizes, (a_ids, b_ids)))
    links, a_group, b_group = linked(a_ends, b_ends)
    n_groups = int(a_group[-1]) + 1 if len(a_group) else 0
    group_bounds = np.searchsorted(a_group, np.arange(n_groups + 1))
    # The group that follows the tokens before each text.
    text_groups = np.concatenate((a_group, [n_groups]))[bounds[0]]
    link_bounds = links.starts[bounds[0]]
    found = {
        "n_a": np.diff(bounds[0]),
        "n_b": np.diff(bounds[1]),
        "n_groups": np.diff(text_groups),
        "n_links": np.diff(link_bounds),
    }
    if "a_ids" in outputs:
        found["a_ids"] = _lists(bounds[0], pa.array(a_ids, pa.int32()))
    if "b_ids" in outputs:
        found["b_ids"] = _lists(bounds[1], pa.array(b_ids, pa.int32()))
    of_text = np.repeat(np.arange(len(run)), found["n_links"])
    if "links" in outputs:
        a, b = links.row_numbers() - bounds[0][of_text], links.columns - bounds[1][of_text]
        found["links"] = _lists(link_bounds, _struct(a=a, b=b, bytes=links.values))
    if "pairs" in outputs:
        keys = (of_text << 2 * _ID_BITS) | (a_ids[links.row_numbers()] << _ID_BITS) | b_ids[links.columns]
        keys, n = np.unique(keys, return_counts=True)
        mask = (1 << _ID_BITS) - 1
        pairs = _struct(a=(keys >> _ID_BITS) & mask, b=keys & mask, n=n)
        found["pairs"] = _lists(np.searchsorted(keys >> 2 * _ID_BITS, np.arange(len(run) + 1)), pairs)
    if {"groups", "group_text"} & set(outputs):
        a_groups, b_groups = memberships(a_group, n_groups), memberships(b_group, n_groups)
        # Tokens of one group have equal rows in this product, so its first token stands for all.
        shared = product(a_groups.taken(group_bounds[:-1]), b_groups.transposed())
        partners = b_ids[shared.columns]
        if "groups" in outputs:
            a, b = (_lists(starts, pa.array(ids, pa.int32())) for starts, ids in ((group_bounds, a_ids), (shared.starts, partners)))
            found["groups"] = _lists(text_groups, _struct(a=a, b=b))
        if "group_text" in outputs:
            marked = encoder.marks.write(a_ids, group_bounds, partners, shared.starts)
            ends = bounds[0] + bounds[1]
            found["group_text"] = pa.array(["".join(marked[i:j])[1:] for i, j in zip(ends[:-1], ends[1:])], pa.string())
    return _struct(**found)


def aligned(text: Column | str, byte_vocabulary: str, piece_vocabulary: str, *outputs: str) -> Column:
    """Tokens of a text by two vocabularies and how they match, as a struct.

    ``byte_vocabulary`` (a, a byte-level tokenizers file) and
    ``piece_vocabulary`` (b, a sentencepiece file) are paths on every machine.
    Strings of special tokens are plain text. The struct always has the counts
    n_a, n_b, n_groups and n_links; ``outputs`` names what else it holds:

    * ``a_ids``, ``b_ids``: ids in order,
    * ``links``: positions of tokens that overlap, with the bytes they share,
    * ``pairs``: linked ids with their number of links,
    * ``groups``: ids of both sides between common token ends,
    * ``group_text``: the same as text, such as ``5,7|12;8|3,4``.

    Null and empty texts have no tokens, nor have texts that one of the
    vocabularies can't write without change.
    """
    types = dict.fromkeys(("n_a", "n_b", "n_groups", "n_links"), "int") | {name: _TYPES[name] for name in _TYPES if name in outputs}

    @F.arrow_udf("struct<" + ",".join(f"{name}:{kind}" for name, kind in types.items()) + ">")
    def align(texts: pa.Array) -> pa.Array:
        encoder = _encoder(byte_vocabulary, piece_vocabulary)
        runs = [_align_run(run, encoder, outputs) for _, run in slices(texts.to_pylist())]
        return pa.concat_arrays(runs) if runs else _align_run([], encoder, outputs)

    return align(F.col(text) if isinstance(text, str) else text)


def pair_counts(tokens: DataFrame) -> DataFrame:
    """How many rows of ``tokens`` hold each pair of ids in ``pairs``: a, b, rows.

    ``best`` tells whether no other partner of the id a has more.
    """
    counts = cut_lineage(
        tokens.select(F.inline("pairs")).groupBy("a", "b").agg(F.count("*").alias("rows")), "linked-ids"
    )
    # One row per id of a vocabulary.
    highest = counts.groupBy("a").agg(F.max("rows").alias("highest"))
    return counts.join(highest, "a").select("a", "b", "rows", (F.col("rows") == F.col("highest")).alias("best"))


def add_link_strength(tokens: DataFrame) -> DataFrame:
    """``tokens`` (any table with ``pairs``) with two sums over the links of each row.

    ``count_sum`` adds up in how many rows of the table each link's pair of ids
    occurs, ``n_best`` counts links to the commonest partner of their id a, ties
    included. Repeated rows count each time. Rows without links have zeros.
    """
    rows = numbered_rows(tokens, "aligned-texts")
    counts = cut_lineage(pair_counts(rows), "link-strength")
    best = F.when(F.col("best"), F.col("n")).otherwise(0)
    sums = pair_sums(rows, counts, COMMON_PAIRS, n_best=best, count_sum=F.col("n") * F.col("rows"))
    zero = F.lit(0).cast("long")
    return rows.join(sums, "row_no", "left").select(
        *(F.col(c) for c in tokens.columns), F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum")
    )


def run_aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two public vocabularies match in every document, as counts and a checksum of the groups."""
    folder = os.environ["TOKENIZER_DIR"]
    paths = (os.path.join(folder, name) for name in (BYTE_VOCABULARY, PIECE_VOCABULARY))
    docs = read_corpus(spark, root, "documents").select("doc_id", aligned("text", *paths, "pairs", "group_text").alias("tokens"))
    counts = ("n_a", "n_b", "n_groups", "n_links")
    digest = F.when(F.col("tokens.n_a") > 0, F.sha2("tokens.group_text", 256)).otherwise("")
    rows = docs.select("doc_id", *(F.col(f"tokens.{c}").cast("long").alias(c) for c in counts), digest.alias("groups_sha256"), "tokens.pairs")
    return add_link_strength(rows).select("doc_id", *counts, "n_best", "count_sum", "groups_sha256")
