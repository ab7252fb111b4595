"""Exact k-means over integer vectors, filtered by rotated coordinates.

Vectors are scaled to integers, so sums, means and distances are exact and a
run gives the same clusters however Spark deals its rows.  The principal axes of
all vectors rotate them once: the leading coordinates are stored with the norm
of the rest.  The distance between leading coordinates plus the squared
difference of the two norms is never more than the real distance.  Each round
compares these lower bounds first and computes integer distances only to the
centroids that can still be the nearest.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxchain.llm.corpus import stored

SIZE, SCALE, CLUSTERS, ROUNDS, SEED = 64, 1024, 8, 10, 3
LEADING = 16
# Larger integers could give distances beyond 64 bits.
LARGEST = 1 << 27
# Share of the lengths involved that rounding may add to a lower bound.
ROUNDING = 1e-9
BATCH_ROWS = 4096


def read_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The table ``embeddings`` under ``root``."""
    return spark.read.schema("vec_id long, embedding array<float>").parquet(root.rstrip("/") + "/embeddings.parquet")


def integer_vectors(table: DataFrame, size: int, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``v``, the integers ``floor(scale * x)`` of each vector with
    ``size`` usable components."""
    scaled = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale))
    usable = (F.size(vector_col) == size) & F.forall(vector_col, lambda x: F.coalesce(
        (F.abs(x.cast("double") * scale) < LARGEST) & ~F.isnan(x.cast("double")), F.lit(False)))
    return table.where(usable).select(F.col(id_col).cast("long").alias("id"), scaled.alias("v"))


def matrix(column) -> np.ndarray:
    """The rows of a list column without nulls, as a matrix of integers."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Orthogonal axes as columns, in descending order of variance."""
    def moments(batches):
        total, n = np.zeros((size + 1, size)), 0
        for batch in batches:
            v = matrix(batch.column(0)).astype(float)
            total += np.concatenate([v.T @ v, v.sum(axis=0)[None]])
            n += len(v)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(total.size)), pa.array(total.ravel()), pa.array(np.full(total.size, n))], names=["place", "total", "n"])

    rows = vectors.select("v").mapInArrow(moments, "place long, total double, n long").groupBy("place").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("place").collect()
    total = np.array([r.total for r in rows]).reshape(size + 1, size) if rows else np.zeros((size + 1, size))
    n = max(1, rows[0].n if rows else 1)
    mean = total[size] / n
    return np.linalg.eigh(total[:size] / n - np.outer(mean, mean))[1][:, ::-1]


def nearest(v: np.ndarray, leading: np.ndarray, rest: np.ndarray, centroids: np.ndarray,
            axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to each vector's nearest centroid, the
    smaller number of equally near ones."""
    kept, rotated = leading.shape[1], centroids @ axes
    norms = np.sqrt((rotated[:, kept:] ** 2).sum(axis=1))
    bounds = ((leading[:, None] - rotated[:, :kept]) ** 2).sum(axis=2) + (rest[:, None] - norms) ** 2
    # Lengths decide how far rounding can lift a bound above the real distance.
    bounds -= ROUNDING * (1 + (leading ** 2).sum(axis=1)[:, None] + rest[:, None] ** 2 + (rotated ** 2).sum(axis=1))
    first = bounds.argmin(axis=1)
    distance = ((v - centroids[first]) ** 2).sum(axis=1)
    best = first.copy()
    for k in range(len(centroids)):
        rows = np.flatnonzero((bounds[:, k] <= distance) & (first != k))
        exact = ((v[rows] - centroids[k]) ** 2).sum(axis=1)
        closer = (exact < distance[rows]) | ((exact == distance[rows]) & (k < best[rows]))
        best[rows[closer]], distance[rows[closer]] = k, exact[closer]
    return best, distance


def cluster(table: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, size: int = SIZE, scale: int = SCALE,
            leading: int = LEADING, seed: int = SEED, id_col: str = "vec_id",
            vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Assign vectors to clusters: ``id``, ``cluster`` and squared ``distance``,
    and the final centroids.

    The first centroids are the vectors with the smallest hashes of seed and
    id; each round assigns all vectors and moves every centroid to the floor of
    its vectors' mean.  Vectors of another size or with null, infinite or
    missing components, or with integers of 2**27 and more, are left out.  Rows
    with equal ids are vectors of their own.  Fewer vectors than clusters give
    fewer clusters, and an empty table none; other columns are ignored.
    """
    vectors = integer_vectors(table, size, scale, id_col, vector_col)
    order = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")), 256)
    chosen = vectors.orderBy(order, "v").limit(clusters).collect()
    centroids = np.array([r.v for r in chosen], np.int64).reshape(-1, size)
    axes = principal_axes(vectors, size)

    def rotate(batches):
        for batch in batches:
            turned = matrix(batch.column(1)) @ axes
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.FixedSizeListArray.from_arrays(turned[:, :leading].ravel(), leading).cast(pa.list_(pa.float64())),
                 pa.array(np.sqrt((turned[:, leading:] ** 2).sum(axis=1)))], names=["id", "v", "leading", "rest"])

    filed = stored(vectors.mapInArrow(rotate, "id long, v array<long>, leading array<double>, rest double"), "rotated_vectors")

    def assigned(batches, centroids):
        for batch in batches:
            for first in range(0, batch.num_rows if len(centroids) else 0, BATCH_ROWS):
                part = batch.slice(first, BATCH_ROWS)
                v = matrix(part.column(1))
                yield part.column(0), v, *nearest(v, matrix(part.column(2)), part.column(3).to_numpy(), centroids, axes)

    for _ in range(rounds):
        def sums(batches, centroids=centroids):
            total = np.zeros((len(centroids), size + 1), np.int64)
            for _, v, best, _ in assigned(batches, centroids):
                for k in range(len(centroids)):
                    total[k, :size] += v[best == k].sum(axis=0)
                    total[k, size] += np.count_nonzero(best == k)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "total"])

        # One number for each component of each centroid reaches the driver.
        rows = filed.mapInArrow(sums, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).collect()
        total = np.zeros(len(centroids) * (size + 1), np.int64)
        total[[r.place for r in rows]] = [r.total for r in rows]
        total = total.reshape(len(centroids), size + 1)
        counts = total[:, size:]
        centroids = np.where(counts > 0, total[:, :size] // np.maximum(counts, 1), centroids)

    def final(batches):
        for ids, _, best, distance in assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(best.astype(np.int32)), pa.array(distance)],
                                             names=["id", "cluster", "distance"])

    return filed.mapInArrow(final, "id long, cluster int, distance long"), centroids


def clustered_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding with its cluster, the clusters' sums of squared
    distances and a digest of each centroid."""
    found, centroids = cluster(read_embeddings(spark, root))
    found = stored(found, "clustered_vectors")
    digests = [(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centroids.tolist())]
    sums = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    rows = [(k, sums[k], sum(sums.values()), digest) for k, digest in digests if k in sums]
    report = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(report), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
