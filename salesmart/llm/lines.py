"""Removing lines that an earlier document already holds.

Lines are hashed where the documents are read. Each task settles what it can
among its own documents and sends one document per line key on, so a line that
half of all documents share costs a few rows per task. The hashes are dealt
out by range and sorted by key, document and position; streaming through them
tells first holders from later ones. What comes back per document is a
compressed bitmap of the lines to keep, never text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.bytehash import WHITE, mix, segment_hashes, text_slices

MIN_CHARACTERS = 10

_ROWS = "h1 long, h2 long, doc_id long, version long, line int, state byte"
#: Row states: compare with other documents, already known to repeat, and the row that counts a document's lines.
_OPEN, _REPEATED, _COUNT = 0, 1, 2


def _lines(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every line, and the number of lines in each row; an empty row has one."""
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate((breaks + 1, bounds[:-1])), kind="stable")
    ends = np.sort(np.concatenate((breaks, bounds[1:])), kind="stable")
    return starts, ends, np.diff(np.searchsorted(breaks, bounds)) + 1


def _keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, shortest: int) -> tuple[np.ndarray, ...]:
    """Two hashes of every line's key, and whether the key is long enough."""
    solid = np.flatnonzero(~WHITE[data])
    if not len(solid):
        none = np.zeros(len(starts), np.uint64)
        return none, none, np.zeros(len(starts), bool)
    first = np.searchsorted(solid, starts)
    last = np.searchsorted(solid, ends) - 1
    full = first <= last
    low = np.where(full, solid[np.minimum(first, len(solid) - 1)], starts)
    high = np.where(full, solid[last] + 1, starts)
    characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    long_enough = full & (characters[high] - characters[low] >= shortest)
    return *(segment_hashes(data, low, np.where(long_enough, high, low), k) for k in (0, 1)), long_enough


def _hash_lines(shortest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            known = ids.is_valid().to_numpy(zero_copy_only=False)
            doc_ids = ids.fill_null(0).to_numpy()
            versions = batch.column(1).to_numpy()
            parts = []
            for row, data, bounds in text_slices(batch.column(2)):
                starts, ends, counts = _lines(data, bounds)
                h1, h2, use = _keys(data, starts, ends, shortest)
                rows = np.repeat(np.arange(len(counts)), counts)
                line = np.arange(len(starts)) - np.repeat(np.cumsum(counts) - counts, counts)
                use &= known[row + rows]
                parts.append((h1[use], h2[use], (row + rows)[use], line[use]))
                yield _spread(np.arange(row, row + len(counts)), counts, ids, versions, _COUNT)
            h1, h2, rows, line = (np.concatenate(c) for c in zip(*parts)) if parts else [np.zeros(0, np.int64)] * 4
            order = np.lexsort((line, doc_ids[rows], h2, h1))
            h1, h2, rows, line = h1[order], h2[order], rows[order], line[order]
            repeated = _later_documents(h1, h2, doc_ids[rows], None)[0]
            yield _spread(rows[repeated], line[repeated], ids, versions, _REPEATED)
            rows = rows[~repeated]
            yield _batch(h1[~repeated], h2[~repeated], ids.take(pa.array(rows)), versions[rows], line[~repeated], _OPEN)

    return run


def _spread(rows, lines, ids, versions, state) -> pa.RecordBatch:
    """Rows that need no comparison, with hashes that deal them out evenly."""
    h = mix(mix(versions[rows].view(np.uint64)) + lines.astype(np.uint64))
    return _batch(h, h, ids.take(pa.array(rows)), versions[rows], lines, state)


def _batch(h1, h2, doc_ids, versions, lines, state) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(h1.view(np.int64)), pa.array(h2.view(np.int64)), doc_ids, pa.array(versions),
         pa.array(lines.astype(np.int32)), pa.array(np.full(len(lines), state, np.int8))],
        names=["h1", "h2", "doc_id", "version", "line", "state"],
    )


def _later_documents(h1, h2, doc_ids, carried):
    """Of sorted rows, those whose key an earlier document holds; and the last key's first holder."""
    if not len(h1):
        return np.zeros(0, bool), carried
    new = np.concatenate(([True], (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])))
    first = doc_ids[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
    if carried and carried[:2] == (h1[0], h2[0]):
        run = int(np.argmax(new[1:])) + 1 if new[1:].any() else len(new)
        first[:run] = carried[2]
    return doc_ids != first, (h1[-1], h2[-1], first[-1])


def _first_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Streams sorted hashes and passes on the rows of lines to drop, and of line counts."""
    carried = None
    for batch in batches:
        state = batch.column(5).to_numpy()
        at = np.flatnonzero(state == _OPEN)
        h1, h2 = (batch.column(k).to_numpy()[at] for k in (0, 1))
        later, carried = _later_documents(h1, h2, batch.column(2).take(pa.array(at)).to_numpy(), carried)
        out = np.sort(np.concatenate((np.flatnonzero(state != _OPEN), at[later])))
        rows = batch.take(pa.array(out))
        yield pa.record_batch(
            [rows.column(2), rows.column(3), rows.column(4), pa.array(state[out] == _COUNT)],
            names=["doc_id", "version", "line", "is_count"],
        )


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for n, dropped in zip(batch.column(2).to_pylist(), batch.column(3)):
            bits = np.ones(n, bool)
            bits[dropped.values.to_numpy()] = False
            keep.append(zlib.compress(np.packbits(bits).tobytes(), 1))
        counts = batch.column(3).value_lengths().cast(pa.int64())
        yield pa.record_batch(
            [batch.column(0), batch.column(1), batch.column(2), counts, pa.array(keep, pa.binary())],
            names=["doc_id", "version", "n_lines", "n_dropped", "keep"],
        )


def _versioned(docs: DataFrame, columns: list) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("version"), *columns)


def line_bitmaps(docs: DataFrame, shortest: int = MIN_CHARACTERS) -> DataFrame:
    """Which lines of each document to keep: doc_id, version, n_lines, n_dropped, keep.

    ``docs`` needs doc_id and text; ``version`` is the text's hash, so rows
    that repeat an id with another text keep bitmaps of their own. A line's key
    is the line without outer white space and in lower case. Keys of at least
    ``shortest`` characters stay only in the smallest doc_id that holds them.
    Null and empty texts have one empty line. Documents without an id keep all
    their lines and hold none against others. ``keep`` is a zlib-compressed bit
    per line, highest bit first.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hashed = _versioned(docs, [F.col("text").cast("string")]).mapInArrow(_hash_lines(shortest), _ROWS)
    by_range = F.floor((F.shiftrightunsigned("h1", 40) * parts) / (1 << 24)).cast("int")
    ordered = hashed.repartitionById(parts, by_range).sortWithinPartitions("h1", "h2", "doc_id", "line")
    found = ordered.mapInArrow(_first_holders, "doc_id long, version long, line int, is_count boolean")
    lines = found.groupBy("doc_id", "version").agg(
        F.max(F.when(F.col("is_count"), F.col("line"))).cast("long").alias("n_lines"),
        F.collect_set(F.when(~F.col("is_count"), F.col("line"))).alias("dropped"),
    )
    return lines.mapInArrow(_bitmaps, "doc_id long, version long, n_lines long, n_dropped long, keep binary")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        *others, text, dropped, keep = batch.columns
        texts = []
        for value, n, bits in zip(text, dropped.to_pylist(), keep):
            value = value.as_py()
            if n:
                lines = (value or "").split("\n")
                kept = np.unpackbits(np.frombuffer(zlib.decompress(bits.as_py()), np.uint8), count=len(lines))
                value = "\n".join([line for line, k in zip(lines, kept) if k])
            texts.append(value)
        yield pa.record_batch([*others, pa.array(texts, pa.string())], names=[*batch.schema.names[:-3], "_kept"])


def drop_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``docs`` with text reduced to the kept lines, plus n_lines and n_dropped; other columns stay."""
    names = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    left = _versioned(docs, [F.struct(*names).alias("_row"), F.col("text").cast("string")]).alias("d")
    right = bitmaps.alias("b")
    joined = left.join(
        right, F.col("d.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("d.version") == F.col("b.version")), "left"
    ).select("_row", "n_lines", "n_dropped", "text", F.col("n_dropped").alias("_n"), "keep")
    schema = joined.select("_row", "n_lines", "n_dropped", F.col("text").alias("_kept")).schema
    out = joined.mapInArrow(_apply, schema)
    return out.select("_row.*", F.col("_kept").alias("text"), "n_lines", "n_dropped")


def deduplicated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per document, how many repeat an earlier document's, and a hash of what is left."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    kept = drop_lines(docs, line_bitmaps(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
