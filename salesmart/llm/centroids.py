"""Exact centroid clustering that skips most distances by Ptolemy's inequality.

For any two pivots p and q, a vector v and a centroid c it says that
|vp * cq - vq * cp| / pq is at most the distance vc. Distances from vectors to
the pivots are computed once and stored with the vectors; those from the few
centroids to the pivots are computed anew in every round. A centroid whose
bound, rounded down, exceeds an exact distance already found can't be nearest;
the others are compared exactly, in integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import new_work_dir

CLUSTERS = 16
ROUNDS = 3
DIMENSIONS = 64
#: Components are multiplied by this and rounded down.
SCALE = 64
PIVOTS = 4
#: Vectors compared at a time.
BLOCK = 4096
#: Relative error allowed for in bounds, well above that of the few operations that make them.
SLACK = 1e-12


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """vec_id and integer components (``vector``) of the vectors that can be clustered.

    Left out are null vectors, those of another length, those with null or
    non-finite components, and those with a component so large that squared
    distances could leave 64 bits (2**27 for 64 dimensions).
    """
    largest = math.isqrt((1 << 62) // dimensions) // 2
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = (F.size("embedding") == dimensions) & F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x.cast("double")) * scale < largest, F.lit(False))
    )
    return vectors.where(usable).select(F.col("vec_id").cast("long"), F.transform(scaled, lambda x: x.cast("int")).alias("vector"))


def first_centroids(vectors: DataFrame, clusters: int, seed: int = 1) -> np.ndarray:
    """The vectors with the smallest SHA-256 of seed and id; only these few come to the driver."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(order.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    return np.array([r.vector for r in rows], np.int64)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between all rows of ``a`` and the few rows of ``b``; the squares are exact."""
    return np.sqrt(np.stack([((a - row) ** 2).sum(1) for row in b], 1).astype(float))


def with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Adds ``to_pivots``, the distances to the pivots."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                distances = _distances(_matrix(batch.column(1)).astype(np.int64), pivots)
                column = pa.array(list(distances), pa.list_(pa.float64()))
                yield pa.record_batch([*batch.columns, column], names=["vec_id", "vector", "to_pivots"])

    return vectors.mapInArrow(measure, "vec_id long, vector array<int>, to_pivots array<double>")


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple:
    """The number of every vector's nearest centroid (ties: the smaller), the squared distance, and how many were computed."""
    between, from_centroids = _distances(pivots, pivots), _distances(centroids, pivots)
    bounds = np.zeros((len(vectors), len(centroids)))
    for p, q in combinations(range(len(pivots)), 2):
        if between[p, q]:
            left = np.outer(to_pivots[:, p], from_centroids[:, q])
            right = np.outer(to_pivots[:, q], from_centroids[:, p])
            np.maximum(bounds, (np.abs(left - right) - SLACK * (left + right)) / between[p, q], out=bounds)
    rows = np.arange(len(vectors))
    likely = bounds.argmin(1)
    squares = np.full(bounds.shape, np.iinfo(np.int64).max)
    squares[rows, likely] = ((vectors - centroids[likely]) ** 2).sum(1)
    reached = np.sqrt(squares[rows, likely].astype(float)) * (1 + SLACK)
    open_rows, open_centroids = np.nonzero(bounds * (1 - SLACK) <= reached[:, None])
    other = open_centroids != likely[open_rows]
    open_rows, open_centroids = open_rows[other], open_centroids[other]
    squares[open_rows, open_centroids] = ((vectors[open_rows] - centroids[open_centroids]) ** 2).sum(1)
    best = squares.argmin(1)
    return best, squares[rows, best], len(vectors) + len(open_rows)


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK):
            part = batch.slice(start, BLOCK)
            vectors = _matrix(part.column(1)).astype(np.int64)
            yield part.column(0), vectors, *nearest(vectors, _matrix(part.column(2)), centroids, pivots)[:2]


def next_centroids(vectors: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Every centroid moved to the mean of its vectors, rounded down; those without vectors stay.

    A task sends one row of sums for each centroid and component.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for _, rows, best, _ in _assigned(batches, centroids, pivots):
            np.add.at(total, best, rows)
            count += np.bincount(best, minlength=len(count))
        cluster, place = np.indices(total.shape)
        yield pa.record_batch(
            [cluster.ravel(), place.ravel(), total.ravel(), np.repeat(count, total.shape[1])],
            names=["cluster", "place", "total", "n"],
        )

    means = (
        vectors.mapInArrow(sums, "cluster long, place long, total long, n long")
        .groupBy("cluster", "place")
        .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
        .where("n > 0")
    )
    moved = centroids.copy()
    for r in means.collect():
        moved[r.cluster, r.place] = int(r.total) // r.n
    return moved


def cluster(
    vectors: DataFrame,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    dimensions: int = DIMENSIONS,
    scale: int = SCALE,
    pivots: int = PIVOTS,
) -> DataFrame:
    """One row per usable vector: vec_id, cluster, distance, cluster_inertia, inertia, centroid.

    ``vectors`` needs vec_id and embedding; other columns are ignored. Which
    vectors are usable, ``whole_vectors`` says. ``distance`` is squared; the
    inertias add it up over the cluster and over all (null beyond 64 bits).
    With fewer vectors than clusters each starts one. Repeated rows and null
    ids are clustered like others; a table without usable vectors gives no rows.
    """
    spark = vectors.sparkSession
    folder = new_work_dir(spark, "clusters")
    whole_vectors(vectors, dimensions, scale).write.parquet(f"{folder}/vectors")
    whole = spark.read.parquet(f"{folder}/vectors")
    centroids = first_centroids(whole, clusters)
    if not len(centroids):
        return _with_inertia(spark.createDataFrame([], ASSIGNED), np.zeros((0, dimensions), np.int64))
    fixed = np.unique(centroids, axis=0)[:pivots]
    with_pivot_distances(whole, fixed).write.parquet(f"{folder}/measured")
    measured = spark.read.parquet(f"{folder}/measured")
    for _ in range(rounds):
        centroids = next_centroids(measured, centroids, fixed)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, best, squares in _assigned(batches, centroids, fixed):
            yield pa.record_batch([ids, best.astype(np.int32), squares], names=["vec_id", "cluster", "distance"])

    measured.mapInArrow(assign, ASSIGNED).write.parquet(f"{folder}/assigned")
    return _with_inertia(spark.read.parquet(f"{folder}/assigned"), centroids)


ASSIGNED = "vec_id long, cluster int, distance long"


def _with_inertia(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Adds each cluster's centroid and sums, looked up in a table of one row per cluster."""
    spark = assigned.sparkSession
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()
    inertia = sum(r.total for r in sums)
    rows = [(r.cluster, r.total, inertia, centroids[r.cluster].tolist()) for r in sums]
    table = spark.createDataFrame(rows, "cluster int, total decimal(38,0), everything decimal(38,0), centroid array<long>")
    return assigned.join(F.broadcast(table), "cluster").select(
        "vec_id",
        "cluster",
        "distance",
        F.col("total").try_cast("long").alias("cluster_inertia"),
        F.col("everything").try_cast("long").alias("inertia"),
        "centroid",
    )


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding's cluster out of 16, with the cluster's spread and a hash of its centroid."""
    found = cluster(spark.read.parquet(f"{tables}/embeddings.parquet"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
