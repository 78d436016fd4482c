"""Packing token sequences of documents into fixed-size training sequences.

Bounded-space online best-fit: documents stream through each task, a fixed
number of sequences stays open, and a piece goes where the least space is left
over; of the documents that arrive together, longer pieces go first. When a new
sequence is needed and all places are taken, the fullest open one closes. Tasks pack independently, so nothing is shuffled and a lost task
is simply run again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.chunks import json_encoder

CAPACITY = 2048
OPEN_SEQUENCES = 16384
#: Pieces sent back to Spark at a time.
ROWS_OUT = 2000

PIECES = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


class BestFit:
    """Open sequences in a bitset keyed by free space: bit f is set while one has f places left."""

    def __init__(self, capacity: int, open_limit: int):
        self.capacity, self.open_limit = capacity, open_limit
        self._free = 0
        self._by_free: dict[int, list[int]] = {}
        self._open = 0
        self.opened = 0

    def _take(self, free: int) -> int:
        stack = self._by_free[free]
        number = stack.pop()
        if not stack:
            del self._by_free[free]
            self._free &= ~(1 << free)
        self._open -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece of this length, and the piece's offset in it."""
        fitting = self._free >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            free, number = self.capacity, self.opened
            self.opened += 1
            if self._open >= self.open_limit and length < self.capacity:
                self._take((self._free & -self._free).bit_length() - 1)
        left = free - length
        if left:
            self._by_free.setdefault(left, []).append(number)
            self._free |= 1 << left
            self._open += 1
        return number, self.capacity - free


def piece_bounds(n: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: only the first may be shorter than the capacity."""
    first = n % capacity or capacity
    if n <= capacity:
        return [(0, n)]
    return [(0, first)] + [(s, capacity) for s in range(first, n, capacity)]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = CAPACITY,
    open_sequences: int = OPEN_SEQUENCES,
) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids, sequence_id, offset.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``ids``
    holds the piece's ids as little-endian unsigned 32-bit integers. Each
    document ends with ``end_id``, so a null or empty text is one piece of one
    id. Documents longer than ``capacity`` are cut; repeated rows are packed
    each, null ids are kept, and an empty table gives no rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = json_encoder(tokenizer_file)
        end = end_id.to_bytes(4, "little")
        fit = BestFit(capacity, open_sequences)
        base = TaskContext.get().partitionId() << 40
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            encoded = [ids + end for ids in encoder.encode(t or "" for t in _texts(batch.column(1)))]
            pieces = [
                (length, row, piece, start)
                for row, ids in enumerate(encoded)
                for piece, (start, length) in enumerate(piece_bounds(len(ids) // 4, capacity))
            ]
            pieces.sort(key=lambda p: -p[0])
            for k in range(0, len(pieces), ROWS_OUT):
                rows = []
                for length, row, piece, start in pieces[k:k + ROWS_OUT]:
                    number, offset = fit.place(length)
                    ids = encoded[row][4 * start:4 * (start + length)]
                    rows.append((doc_ids[row], piece, start, length, ids, base + number, offset))
                yield _pieces(rows)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES)


def _texts(column: pa.Array) -> Iterator[str | None]:
    return (v.as_py() for v in column)


_ARROW = pa.schema(
    [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
     ("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
)


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(_ARROW)
    return pa.record_batch([pa.array(c, t.type) for c, t in zip(columns, _ARROW)], schema=_ARROW)


def packed_sequences(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2,048 ids, ending documents with id 0."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    packed = pack_documents(docs, os.path.join(tokenizers, "byte_bpe_50k.json"), end_id=0)
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
