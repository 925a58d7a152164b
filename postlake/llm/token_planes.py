"""Token ids in a compressed binary format.

Texts are encoded in ascending doc_id order. Consecutive documents form a
chunk; the ids of a chunk are cut into blocks of a fixed size, each block is
transposed into planes (all first bytes, all second bytes and so on, or all
first bits and so on), and each plane is compressed with zstandard on its own.
Planes of high bits hardly vary, so they nearly vanish.

A chunk is one row of a Parquet table. Its other columns are the chunk index:
part, chunk, number of ids, doc_ids and their lengths. They can be read alone,
without the planes, and a chunk decodes without any other.
"""

from __future__ import annotations

import math
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from postlake.llm.sharding import row_size
from postlake.llm.tables import in_small_batches, read_corpus
from postlake.session import fresh_dir

END_ID = 2
VOCABULARY = "word_bpe_49k.json"
BLOCK_IDS = 1 << 16
# Usual text of one part, which one task encodes and writes.
PART_BYTES = 24 << 20
# How much of a text helps to part rows of the same doc_id.
START_CHARS = 32
# Words whose ids a worker remembers, twice at most. Results don't depend on it.
REMEMBERED = 300_000
_CHUNKS = "part int, chunk int, n_ids long, doc_ids array<long>, lengths array<long>, planes array<binary>"


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder(dict):
    """Ids, as little-endian 32-bit integers, of words without white space.

    For vocabularies that ignore case, drop white space and never join words across
    it or letters with marks: the ids of a text are then those of its words, and
    repeated words are encoded once, whatever their case and the marks after them.
    """

    # What Python takes for white space and the tokenizer doesn't.
    _SEPARATORS = re.compile("[\x1c-\x1f]")
    # Letters, then marks other than the apostrophe, which can belong to a word.
    _PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@[-`{-~]*)")

    def __init__(self, path: str) -> None:
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [chr(c) for c in range(0xC0, 0x100)]
        self.letters = str.maketrans({c: to_bytes.pre_tokenize_str(c)[0][0] for c in letters})

    def whole(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def word(self, word: str) -> bytes:
        plain = self._PLAIN.fullmatch(word)
        if not plain:
            return self.whole(word)
        letters, marks = plain.groups()
        lower = letters.lower()
        if letters and marks:
            return self[lower] + self[marks]
        if lower != letters:
            return self[lower]
        return _packed([t.id for t in self.model.tokenize(word if word.isascii() else word.translate(self.letters))])

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word)
        if found is None:
            found = self.word(word)
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        if self._SEPARATORS.search(text):
            return self.whole(text)
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """Compressed planes of a block of 32-bit ids: 4 byte planes or 32 bit planes."""
    planes = np.frombuffer(ids.astype("<u4").tobytes(), np.uint8).reshape(-1, 4).T
    if bits:
        planes = np.packbits(np.unpackbits(planes[:, :, None], axis=2).transpose(0, 2, 1).reshape(32, -1), axis=1)
    pack = zstandard.ZstdCompressor(level=1).compress
    return [pack(np.ascontiguousarray(p).tobytes()) for p in planes]


def from_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    """The ids of a block; the number of planes tells how it was written."""
    unpack = zstandard.ZstdDecompressor().decompress
    rows = np.stack([np.frombuffer(unpack(p), np.uint8) for p in planes])
    if len(planes) == 32:
        rows = np.packbits(np.unpackbits(rows, axis=1)[:, :n_ids].reshape(4, 8, n_ids).transpose(0, 2, 1), axis=2)[:, :, 0]
    return np.frombuffer(np.ascontiguousarray(rows.T).tobytes(), "<u4")


def _encode(path: str, end_id: int, bits: bool):
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, chunk = _encoder(path), 0, 0
        doc_ids: list[int | None] = []
        texts: list[bytes] = []
        size = 0

        def packed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            planes = [p for at in range(0, len(ids), BLOCK_IDS) for p in to_planes(ids[at : at + BLOCK_IDS], bits)]
            row = {
                "part": part, "chunk": chunk, "n_ids": len(ids),
                "doc_ids": doc_ids, "lengths": [len(t) // 4 for t in texts], "planes": planes,
            }
            types = (pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary()))
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], names=list(row))

        for batch in batches:
            for at, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                if texts and (size >= 4 * BLOCK_IDS or at != part):
                    yield packed()
                    chunk, doc_ids, texts, size = chunk + 1, [], [], 0
                part = at
                doc_ids.append(doc_id)
                texts.append(encoder.encode(text or "") + end)
                size += len(texts[-1])
        if texts:
            yield packed()

    return encode


def write_tokens(
    docs: DataFrame, target: str, vocabulary: str, end_id: int = END_ID, bits: bool = False,
    text: str = "text", doc_id: str = "doc_id",
) -> None:
    """Encode all documents and write their ids to the new folder ``target``.

    ``vocabulary`` is the path of a tokenizer file on every machine. Null texts
    are empty; each document ends with ``end_id``. Null doc_ids come first,
    documents with the same doc_id are ordered by text.
    """
    rows = in_small_batches(docs).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    total = rows.agg(F.sum(row_size("text")).alias("size")).first().size or 0
    parts = max(1, math.ceil(total / PART_BYTES))
    by_id = F.asc_nulls_first("doc_id")
    # The start of the text lets rows of one doc_id go to several parts.
    sent = rows.repartitionByRange(parts, by_id, F.asc_nulls_first(F.left("text", F.lit(START_CHARS))))
    ordered = sent.sortWithinPartitions(by_id, F.asc_nulls_first("text")).select(F.spark_partition_id().alias("part"), "doc_id", "text")
    ordered.mapInArrow(_encode(vocabulary, end_id, bits), _CHUNKS).write.parquet(target)


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            blocks = math.ceil(row["n_ids"] / BLOCK_IDS)
            per_block = len(row["planes"]) // max(1, blocks)
            ids = b"".join(
                from_planes(row["planes"][b * per_block : (b + 1) * per_block], min(BLOCK_IDS, row["n_ids"] - b * BLOCK_IDS)).tobytes()
                for b in range(blocks)
            )
            ends = np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(starts + row["before"], pa.int64()),
                    pa.array([ids[4 * a : 4 * b] for a, b in zip(starts, ends)], pa.binary()),
                ],
                names=["doc_id", "start", "ids"],
            )


def read_tokens(spark: SparkSession, source: str) -> DataFrame:
    """Documents of a token table: doc_id, start and ids.

    ``start`` counts the ids of all documents before it, ``ids`` are
    little-endian 32-bit integers, the end id included.
    """
    chunks = spark.read.parquet(source)
    # One row per part, then one per chunk within its part.
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select(F.col("part").alias("of_part"), (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    within = Window.partitionBy("part").orderBy("chunk")
    index = chunks.select("part", "chunk", (F.sum("n_ids").over(within) - F.col("n_ids")).alias("in_part"))
    index = index.join(parts, F.col("part") == F.col("of_part")).select(
        "part", "chunk", (F.col("part_start") + F.col("in_part")).alias("before")
    )
    return chunks.join(index, ["part", "chunk"]).select("n_ids", "doc_ids", "lengths", "planes", "before").mapInArrow(
        _decode, "doc_id long, start long, ids binary"
    )


def run_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents, then read start, length and checksum of each back from the files."""
    target = fresh_dir(spark, "tokens")
    write_tokens(read_corpus(spark, root, "documents"), target, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return read_tokens(spark, target).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
