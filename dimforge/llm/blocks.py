"""Deal documents into blocks of bounded size, and read texts of a block as arrays.

Operators that compare a document with the whole corpus work on blocks: each
block announces the keys it holds once, hash-dealt key buckets answer, and the
answers return to the blocks.  A key that a third of all documents share thus
costs one row per block, not one per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes of text in one block: small enough for a Python worker next to its arrays.
BLOCK_BYTES = 8 * 1024 * 1024
# Orders documents without an id after all others.
NO_ID = 2**63 - 1


def fresh(columns: list[str], *names: str) -> list[str]:
    """Column names built from ``names`` that do not clash with ``columns``."""
    taken = {c.lower() for c in columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        out.append(name)
    return out


def block_count(docs: DataFrame, text: str = "text", block_bytes: int = BLOCK_BYTES) -> int:
    """How many blocks hold the texts of ``docs``, from their total size."""
    total = docs.agg(F.sum(F.octet_length(F.col(f"`{text}`")))).first()[0] or 0
    return int(total // block_bytes) + 1


def dealt(docs: DataFrame, blocks: int, block: str, row: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with a ``row`` number that equal rows share, partitioned by ``block``."""
    number = F.xxhash64(F.col(f"`{key}`"), F.col(f"`{text}`"))
    framed = docs.withColumn(row, number).withColumn(block, F.pmod(F.col(row), F.lit(blocks)).cast("int"))
    return framed.repartition(max(blocks, 1), block)


def byte_rows(column: pa.ChunkedArray | pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each row of a string or binary column; null rows are empty."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    for chunk in chunks:
        large = pa.types.is_large_string(chunk.type) or pa.types.is_large_binary(chunk.type)
        _, offsets, data = chunk.buffers()
        ends = np.frombuffer(offsets, np.int64 if large else np.int32)[chunk.offset : chunk.offset + len(chunk) + 1]
        body = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        valid = chunk.is_valid().to_numpy(zero_copy_only=False)
        for i in range(len(chunk)):
            yield body[ends[i] : ends[i + 1]] if valid[i] else body[:0]


def joined(column: pa.ChunkedArray | pa.Array, mark: bytes, size: int = 1 << 20) -> Iterator[np.ndarray]:
    """The rows of a text column one after the other, each followed by ``mark``, in pieces of about ``size`` bytes."""
    end, parts, held = np.frombuffer(mark, np.uint8), [], 0
    for body in byte_rows(column):
        parts += [body, end]
        held += len(body) + len(end)
        if held >= size:
            yield np.concatenate(parts)
            parts, held = [], 0
    if parts:
        yield np.concatenate(parts)


def integers(column: pa.ChunkedArray, missing: int = NO_ID) -> np.ndarray:
    """An integer column as int64, nulls as ``missing``."""
    return column.cast(pa.int64()).fill_null(missing).to_numpy()


def packed(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values).tobytes()


def unpacked(column: pa.ChunkedArray, dtype) -> list[np.ndarray]:
    """Each row of a binary column as an array of ``dtype``."""
    return [np.frombuffer(v.as_buffer(), dtype) for v in column]


def summed(rows: DataFrame, cells: Callable[[pa.RecordBatch], np.ndarray], kind: str = "double") -> list:
    """``cells`` (one array per batch, all of one length) added up over all ``rows``; empty without rows.

    Each task sends one array, and Spark adds them up cell by cell.
    """

    def run(batches):
        total = None
        for batch in batches:
            if len(batch):
                part = cells(batch)
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch([pa.array([total])], ["cells"])

    parts = rows.mapInArrow(run, f"cells array<{kind}>")
    return [r[0] for r in parts.select(F.posexplode("cells")).groupBy("pos").agg(F.sum("col").alias("sum")).orderBy("pos").select("sum").collect()]


def group_starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins in an ordered array."""
    if not len(ordered):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
