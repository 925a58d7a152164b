"""Rows on their way to few large files, packed so that each writer reads less.

Spark shuffles rows one after another. Many rows packed column by column compress
far better, which counts where one task takes in a large part of a table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from postlake.functions.shipping import ship_module


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for batch in batches:
        files = batch.column(0).to_numpy()
        order = np.argsort(files, kind="stable")
        rows = pa.RecordBatch.from_struct_array(batch.column(1).take(pa.array(order)))
        found, starts = np.unique(files[order], return_index=True)
        packs = []
        for start, end in zip(starts, [*starts[1:], len(order)]):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=options) as stream:
                stream.write_batch(rows.slice(start, end - start))
            packs.append(sink.getvalue().to_pybytes())
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(packs, pa.binary())], names=["file", "pack"])


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pack in batch.column(0):
            yield from pa.ipc.open_stream(pack.as_buffer())


def pack_rows(rows: DataFrame) -> DataFrame:
    """Rows (file int, row struct) as (file, pack), some thousand rows of a file in each."""
    return rows.select("file", "row").mapInArrow(_pack, "file int, pack binary")


def unpack_rows(packs: DataFrame, schema: StructType) -> DataFrame:
    """The rows in ``pack``, in the partitions their packs are in."""
    return packs.select("pack").mapInArrow(_unpack, schema)


ship_module(__name__)
