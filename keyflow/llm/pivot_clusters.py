"""k-means over integer vectors, with most distances ruled out by pivots.

The distances of every vector to a few fixed pivots are computed once and kept.  For a
vector x, a centroid c and two pivots p and q, Ptolemy's inequality gives

    d(x, c) * d(p, q) >= |d(x, p) * d(c, q) - d(x, q) * d(c, p)|,

so a round needs only the few distances between centroids and pivots to bound all others
from below.  Bounds are rounded down; every centroid that could still be nearest is then
checked exactly, in 64-bit integers.  The result is that of plain k-means, bit for bit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.tables import read_table, store

# Components of a vector, and the factor that turns them into integers.
DIMENSIONS = 64
SCALE = 1024

# Largest scaled component: squared distances then fit into 64 bits.
LARGEST = 1 << 27

CLUSTERS = 8
ROUNDS = 10

# Share by which bounds are lowered, far above the error of the few double operations in them.
_ROUNDING = 1e-12


def scaled_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, v): the vectors as integers ``floor(SCALE * x)``.

    Left out are vectors that are null, have another length than :data:`DIMENSIONS`, hold a
    null or non-finite component, or one beyond :data:`LARGEST` once scaled.
    """
    def fits(x: Column) -> Column:
        x = x.cast("double") * SCALE
        return x.isNotNull() & ~F.isnan(x) & x.between(-LARGEST, LARGEST)

    return (embeddings.filter((F.size("embedding") == DIMENSIONS) & F.forall("embedding", fits))
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("v")))


def starting_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest seeded digests, in that order."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.select(drawn.alias("drawn"), "v").orderBy("drawn", "v").limit(k).collect()
    return np.array([r["v"] for r in rows], np.int64).reshape(len(rows), DIMENSIONS)


def _squared(v: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Exact squared distances between rows of ``v`` and the row or rows ``w``."""
    apart = v - w
    return np.einsum("ij,ij->i", apart, apart)


def _to_pivots(v: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([_squared(v, p) for p in pivots], 1).astype(np.float64))


def nearest(v: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray,
            pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each vector's nearest centroid (the first of equals), its squared distance, and the
    number of distances that were computed."""
    least = np.zeros((len(v), len(centroids)))
    between, from_centroids = _to_pivots(pivots, pivots), _to_pivots(centroids, pivots)
    for p in range(0, len(pivots) - 1, 2):
        if between[p, p + 1]:
            left = np.outer(to_pivots[:, p], from_centroids[:, p + 1])
            right = np.outer(to_pivots[:, p + 1], from_centroids[:, p])
            bound = (np.abs(left - right) - _ROUNDING * (left + right)) / between[p, p + 1]
            np.maximum(least, bound, out=least)
    least = least * least * (1 - _ROUNDING)
    cluster = least.argmin(1)
    distance, checked = _squared(v, centroids[cluster]), len(v)
    first = cluster.copy()
    for c, centroid in enumerate(centroids):
        rows = np.flatnonzero((first != c) & (least[:, c] <= distance))
        found = _squared(v[rows], centroid)
        closer = (found < distance[rows]) | ((found == distance[rows]) & (c < cluster[rows]))
        cluster[rows[closer]], distance[rows[closer]] = c, found[closer]
        checked += len(rows)
    return cluster, distance, checked


def _matrix(column: pa.Array, width: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), width)


def _with_pivots(pivots: np.ndarray) -> Callable:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _to_pivots(_matrix(batch["v"], DIMENSIONS, np.int64), pivots)
            lists = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * len(pivots), found.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["vec_id", "v", "to_pivots"])
    return add


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray, pivots: np.ndarray) -> tuple:
    v = _matrix(batch["v"], DIMENSIONS, np.int64)
    return v, *nearest(v, _matrix(batch["to_pivots"], len(pivots), np.float64), centroids, pivots)[:2]


def _cluster_sums(centroids: np.ndarray, pivots: np.ndarray) -> Callable:
    """One row per cluster and component of a whole partition: sum and number of vectors."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            v, cluster, _ = _assigned(batch, centroids, pivots)
            counts += np.bincount(cluster, minlength=len(centroids))
            for c in np.unique(cluster):
                sums[c] += v[cluster == c].sum(0)
        c, i = np.indices(sums.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (c, i, sums.ravel(), counts[c])], ["c", "i", "total", "n"])
    return add_up


def _assignments(centroids: np.ndarray, pivots: np.ndarray) -> Callable:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = _assigned(batch, centroids, pivots)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])
    return assign


def pivot_clusters(embeddings: DataFrame, k: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 3) -> DataFrame:
    """Clusters the vectors of ``embeddings`` (vec_id, embedding) around ``k`` centroids.

    The centroids start as vectors drawn by id.  Each of ``rounds`` rounds gives every vector
    to its nearest centroid and moves each centroid to the floor of its vectors' mean; one
    without vectors stays.  Columns: vec_id, cluster (from 0), distance (squared),
    cluster_inertia and inertia (distances summed over the cluster and over all; null beyond
    64 bits), and centroid_sha256, the digest of the final centroid.

    Repeated vectors count each, ids may be null, and a tie goes to the smaller cluster.  With
    fewer than ``k`` vectors there are fewer clusters; without any, the result is empty.
    :func:`scaled_vectors` says which vectors are left out.  Only centroids reach the driver.
    """
    spark = embeddings.sparkSession
    vectors = scaled_vectors(embeddings)
    centroids = pivots = starting_centroids(vectors, k, seed)
    result = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not len(centroids):
        return spark.createDataFrame([], result)
    vectors = store(vectors.mapInArrow(_with_pivots(pivots), "vec_id long, v array<int>, to_pivots array<double>"), "vectors")
    for _ in range(rounds):
        sums = (vectors.mapInArrow(_cluster_sums(centroids, pivots), "c long, i long, total long, n long")
                .groupBy("c", "i").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).filter("n > 0"))
        moved = centroids.copy()
        for c, i, total, n in sums.collect():  # k rows for each component
            moved[c, i] = total // n
        if (moved == centroids).all():
            break  # no later round would move them either
        centroids = moved
    assigned = store(vectors.mapInArrow(_assignments(centroids, pivots), "vec_id long, cluster int, distance long"), "clusters")
    inertias = dict(assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())  # k rows
    total = sum(inertias.values())
    facts = [F.struct(F.lit(c).alias("cluster"), *[F.lit(x).cast("decimal(38,0)").try_cast("long").alias(name) for x, name in
                                                  ((inertia, "cluster_inertia"), (total, "inertia"))],
                      F.lit(hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()).alias("centroid_sha256"))
             for c, inertia in inertias.items()]
    return assigned.join(F.broadcast(spark.range(1).select(F.inline(F.array(*facts)))), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of the whole ``embeddings`` table."""
    return pivot_clusters(read_table(spark, data_dir, "embeddings"))
