"""Files of token ids: compressed records of whole documents in ascending doc_id order.

Each file is a Parquet file of records. A record names its documents and their
lengths and holds their ids in independently coded, checksummed blocks, so
records can be read alone and in parallel, and Spark's commit keeps half-written
files of lost executors out.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salesmart.llm.chunks import json_encoder
from salesmart.llm.idcoder import decode_blocks, encode_blocks
from salesmart.session import new_work_dir

#: Ids in a record before it is closed; a longer document has a record of its own.
RECORD_IDS = 1 << 22

_RECORD = pa.schema([("file", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()), ("record", pa.binary())])
_DOCUMENT = pa.schema([("file", pa.int32()), ("offset", pa.int64()), ("doc_id", pa.int64()), ("ids", pa.binary())])


def _pack_record(doc_ids: list[int | None], ids: list[bytes]) -> bytes:
    """Number of documents, length and bytes of the compressed document table, then length and bytes of each block."""
    table = (
        np.array([d is not None for d in doc_ids], np.uint8).tobytes()
        + np.array([d or 0 for d in doc_ids], "<i8").tobytes()
        + np.array([len(i) // 4 for i in ids], "<i8").tobytes()
    )
    parts = [zlib.compress(table), *encode_blocks(np.frombuffer(b"".join(ids), "<u4"))]
    return len(doc_ids).to_bytes(8, "little") + b"".join(len(p).to_bytes(8, "little") + p for p in parts)


def _unpack_record(record: bytes) -> tuple[list[int | None], np.ndarray, bytes]:
    n = int.from_bytes(record[:8], "little")
    parts, at = [], 8
    while at < len(record):
        end = at + 8 + int.from_bytes(record[at:at + 8], "little")
        parts.append(record[at + 8:end])
        at = end
    table = zlib.decompress(parts[0])
    known = np.frombuffer(table, np.uint8, n)
    doc_ids = np.frombuffer(table, "<i8", n, n).tolist()
    counts = np.frombuffer(table, "<i8", n, 9 * n)
    return [d if k else None for d, k in zip(doc_ids, known)], counts, b"".join(b.tobytes() for b in decode_blocks(parts[1:]))


def write_ids(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, files: int | None = None) -> None:
    """Encodes every text, ends it with ``end_id`` and writes the ids under ``path`` in ascending doc_id order.

    ``docs`` needs doc_id and text. Null and empty texts are a single end id;
    rows without a doc_id come first; rows that repeat one stay side by side.
    An empty table writes files without records. ``files`` is at most the
    number of files, by default that of Spark's shuffle partitions.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = json_encoder(tokenizer_file), end_id.to_bytes(4, "little")
        file, first, size = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        found: list[bytes] = []

        def close() -> pa.RecordBatch:
            columns = [[file], [first], [size // 4], [_pack_record(doc_ids, found)]]
            return pa.record_batch([pa.array(c, t.type) for c, t in zip(columns, _RECORD)], schema=_RECORD)

        for batch in batches:
            texts = (t.as_py() or "" for t in batch.column(1))
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(texts)):
                doc_ids.append(doc_id)
                found.append(ids + end)
                size += len(found[-1])
                if size >= 4 * RECORD_IDS:
                    yield close()
                    first, size, doc_ids, found = first + size // 4, 0, [], []
        if doc_ids:
            yield close()

    files = files or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    typed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = typed.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
    records = ordered.mapInArrow(write, "file int, first long, n_ids long, record binary")
    records.write.option("compression", "none").parquet(path)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, first, record in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            doc_ids, counts, ids = _unpack_record(record.as_py())
            ends = np.cumsum(counts)
            starts = ends - counts
            texts = [ids[4 * s:4 * e] for s, e in zip(starts.tolist(), ends.tolist())]
            columns = [[file] * len(texts), starts + first, doc_ids, texts]
            yield pa.record_batch([pa.array(c, t.type) for c, t in zip(columns, _DOCUMENT)], schema=_DOCUMENT)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Documents of written files: doc_id, start and ids.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian
    unsigned 32-bit integers. A damaged block raises an error.
    """
    records = spark.read.parquet(path)
    # One row per file, so one task adds them up.
    sizes = records.groupBy("file").agg(F.sum("n_ids").alias("n"))
    before = sizes.select("file", (F.sum("n").over(W.orderBy("file")) - F.col("n")).alias("before"))
    documents = records.select("file", "first", "record").mapInArrow(_read, "file int, offset long, doc_id long, ids binary")
    return documents.join(before, "file").select("doc_id", (F.col("before") + F.col("offset")).alias("start"), "ids")


def written_ids(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Writes the ids of all documents, each ended with id 2, reads them back and gives their places and checksums."""
    path = new_work_dir(spark, "token-ids")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    write_ids(docs, path, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    return read_ids(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
