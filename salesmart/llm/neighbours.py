"""Nearest neighbours by cosine through collision counting.

Vectors are scaled to length one and projected on random directions; a block
of vectors keeps one sorted array per direction. A query looks at a window
around its own projection in every array and widens all windows step by step,
which is the same as hashing again with wider buckets but needs no new index.
Vectors that fall into enough windows are verified on their original values.
Blocks of queries meet blocks of vectors, so memory is bounded by two blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

DIRECTIONS = 80
#: Share of windows that a vector must fall into before it is verified.
COLLISIONS = 0.7
#: Windows stop widening once this share of a block, and at least this many vectors, are verified.
VERIFIED_SHARE = 0.1
VERIFIED_LEAST = 150
#: Half widths of the windows; the last takes in every vector.
WIDTHS = np.append(0.25 * 1.15 ** np.arange(23), np.inf)
QUERIES_AT_ONCE = 64

_BLOCK = "dims int, block binary"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs usable vectors as blocks of equal length: ids, then values as 64-bit floats."""
    for batch in batches:
        by_dims: dict[int, list] = {}
        for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
            values = vector.values
            if vec_id is None or values is None or not len(values) or values.null_count:
                continue
            values = values.to_numpy()
            if np.isfinite(values).all() and values.any():
                by_dims.setdefault(len(values), []).append((vec_id, values))
        dims, blocks = [], []
        for n, rows in by_dims.items():
            dims.append(n)
            ids = np.array([i for i, _ in rows], np.int64)
            blocks.append(ids.tobytes() + np.stack([v for _, v in rows]).tobytes())
        yield pa.record_batch([pa.array(dims, pa.int32()), pa.array(blocks, pa.binary())], names=["dims", "block"])


def _unpack(block: bytes, dims: int) -> tuple[np.ndarray, np.ndarray]:
    n = len(block) // (8 * (dims + 1))
    return np.frombuffer(block, np.int64, n), np.frombuffer(block, np.float64, n * dims, 8 * n).reshape(n, dims)


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


class Block:
    """Vectors with one sorted array of projections per random direction."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        # Scaled down first, so that squares of very large or small values stay finite.
        self.scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        self.norms = _norms(self.scaled)
        dims = vectors.shape[1]
        self.directions = np.random.default_rng(dims).standard_normal((dims, DIRECTIONS))
        projected = ((self.scaled / self.norms[:, None]) @ self.directions).T
        order = np.argsort(projected, axis=1)
        self.sorted = np.take_along_axis(projected, order, axis=1)
        # Unsigned, so that one comparison tells whether a rank lies in a window.
        self.ranks = np.empty(order.shape, np.uint32 if len(ids) > 65_000 else np.uint16)
        np.put_along_axis(self.ranks, order, np.arange(len(ids), dtype=self.ranks.dtype)[None], axis=1)

    def windows(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end position of every query's window: one per direction and width."""
        centres = units @ self.directions
        low, high = (
            np.stack([np.searchsorted(a, c[:, None] + sign * WIDTHS) for a, c in zip(self.sorted, centres.T)], axis=1)
            for sign in (-1, 1)
        )
        return low.astype(self.ranks.dtype), high.astype(self.ranks.dtype)

    def candidates(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Rows that fall into enough of one query's windows, at the first width that gives enough rows."""
        n = len(self.ids)
        enough = min(n, max(VERIFIED_LEAST, math.ceil(VERIFIED_SHARE * n)))
        needed = math.ceil(COLLISIONS * DIRECTIONS)
        # Narrower windows hold too few entries in all for so many rows to collide so often.
        narrow = int(np.argmax((high - low).sum(axis=0, dtype=np.int64) >= needed * enough))
        wide, found = len(WIDTHS) - 1, np.arange(n)
        while narrow < wide:
            level = (narrow + wide) // 2
            first = low[:, level, None]
            inside = self.ranks - first < high[:, level, None] - first
            rows = np.flatnonzero(np.add.reduce(inside, axis=0, dtype=np.uint8) >= needed)
            if len(rows) >= enough:
                wide, found = level, rows
            else:
                narrow = level + 1
        return found

    def nearest(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For every query the k best candidates' ids and cosines, ties to the smaller id."""
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        norms = _norms(scaled)
        for start in range(0, len(ids), QUERIES_AT_ONCE):
            part = slice(start, start + QUERIES_AT_ONCE)
            for query_id, query, norm, low, high in zip(
                ids[part], scaled[part], norms[part], *self.windows(scaled[part] / norms[part, None])
            ):
                rows = self.candidates(low, high)
                rows = rows[self.ids[rows] != query_id]
                scores = (self.scaled[rows] * query).sum(axis=1) / (self.norms[rows] * norm)
                best = np.lexsort((self.ids[rows], -scores))[:k]
                yield self.ids[rows][best], scores[best]


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = index = None
        for batch in batches:
            for dims, block, queries in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                block = block.as_py()
                if block != last:
                    last, index = block, Block(*_unpack(block, dims))
                query_ids, ids, scores = [], [], []
                asked = _unpack(queries.as_py(), dims)
                for query_id, (found, score) in zip(asked[0], index.nearest(*asked, k)):
                    query_ids.append(np.full(len(found), query_id))
                    ids.append(found)
                    scores.append(score)
                yield pa.record_batch(
                    [pa.array(np.concatenate(c)) for c in (query_ids, ids, scores)], names=["query_id", "vec_id", "score"]
                )

    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k nearest vectors of every query: query_id, rank, vec_id, score.

    Both tables need vec_id and embedding. Score is the cosine in double
    precision; ties go to the smaller vec_id. A row never answers a query of
    its own id. Rows with a null id, and vectors that are null, empty, zero or
    hold null or non-finite values, take no part; vectors of different length
    are not compared. Repeated rows answer as often as they occur; a repeated
    query id asks once, with its smallest vector.
    """
    typed = (F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    asked = queries.select(*typed).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    spread = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = vectors.select(*typed).mapInArrow(_pack, _BLOCK).withColumn("part", F.pmod(F.xxhash64("block"), F.lit(spread)))
    asking = asked.mapInArrow(_pack, _BLOCK).select(
        "dims", F.col("block").alias("queries"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(spread - 1).cast("long"))).alias("part")
    )
    # Spark judges the copied queries by their size before copying and would broadcast them through the driver.
    pairs = blocks.join(asking.hint("merge"), ["part", "dims"]).select("dims", "block", "queries")
    found = pairs.mapInArrow(_search(k), "query_id long, vec_id long, score double")
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest embeddings of every embedding whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), 5)
