"""Clusters of embedding vectors around centroids, in exact integer arithmetic.

Vectors become integer vectors once and are staged. In every round the centroids are put into a
vantage-point tree and broadcast; each task finds the nearest centroid of its vectors and adds
them up, so a round sends one sum per task, centroid and component. Results depend neither on the order of
rows nor on how they are split.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trilha.llm.staging import staged
from trilha.llm.vantage_tree import LARGEST_COMPONENT, VantageTree
from trilha.llm.words import small_batches

BATCH = 4096


def integer_vectors(vectors: DataFrame, size: int, scale: int, id_column: str, vector_column: str) -> DataFrame:
    """id and point: each component x as floor(scale * x).

    Vectors that are null, of another size, or hold a null or non-finite component are left out. So are
    those with a component beyond LARGEST_COMPONENT, whose distances 64 bits can't hold.
    """
    scaled = F.transform(vector_column, lambda x: x.cast("double") * scale)
    usable = F.forall("scaled", lambda x: F.coalesce(F.abs(x) <= LARGEST_COMPONENT, F.lit(False)))  # NaN is largest
    return (
        vectors.where(F.size(vector_column) == size).select(F.col(id_column).alias("id"), scaled.alias("scaled"))
        .where(usable).select("id", F.transform("scaled", lambda x: F.floor(x).cast("long")).alias("point"))
    )


def _points(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _next_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the floor of its vectors' mean; one without vectors stays."""
    spark, (k, size) = points.sparkSession, centroids.shape
    tree = spark.sparkContext.broadcast(VantageTree(centroids))

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, size + 1), np.int64)  # the last column counts vectors
        for batch in small_batches(batches, BATCH):
            own = _points(batch["point"], size)
            nearest, _ = tree.value.nearest(own)
            for cluster in np.unique(nearest):
                members = own[nearest == cluster]
                sums[cluster] += np.append(members.sum(axis=0), len(members))
        cells = np.flatnonzero(np.repeat(sums[:, -1] > 0, size + 1))
        yield pa.record_batch({"cell": pa.array(cells, pa.int64()), "total": pa.array(sums.ravel()[cells], pa.int64())})

    added = points.select("point").mapInArrow(add_up, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total"))
    moved = centroids.copy()
    sums = dict(added.collect())  # at most one row per centroid and component
    tree.destroy()
    for cluster in range(k):
        if count := sums.get(cluster * (size + 1) + size):
            moved[cluster] = [sums[cluster * (size + 1) + i] // count for i in range(size)]
    return moved


def centroid_clusters(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024, seed: int = 3,
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """The cluster of every usable vector (see integer_vectors), after so many rounds.

    The first centroids are the vectors with the smallest SHA-256 of "<seed>:<id>", in that order. Fewer
    vectors than clusters make fewer clusters; an empty table gives no rows. Rows that repeat an id are
    vectors of their own. Returns the id, cluster, distance (squared), cluster_inertia and inertia (its
    sum over the cluster and over all vectors) and centroid_sha256, of the final centroid's components.
    """
    points = staged(integer_vectors(vectors, size, scale, id_column, vector_column), "integer-vectors")
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = points.orderBy(key, "point").limit(clusters).select("point").collect()
    centroids = np.array([row.point for row in first], np.int64).reshape(-1, size)
    if len(centroids):
        for _ in range(rounds):
            centroids = _next_centroids(points, centroids)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = VantageTree(centroids)
        for batch in small_batches(batches, BATCH):
            nearest, distance = tree.nearest(_points(batch["point"], size))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(nearest, pa.int32()), pa.array(distance, pa.int64())], ["id", "cluster", "distance"])

    id_type = points.schema["id"].dataType.simpleString()
    assigned = staged(points.mapInArrow(assign, f"id {id_type}, cluster int, distance long"), "assigned-vectors")
    sums = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    facts = [
        (cluster, total, sum(sums.values()), hashlib.sha256(",".join(map(str, centroids[cluster])).encode()).hexdigest())
        for cluster, total in sums.items()
    ]
    of_cluster = points.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(of_cluster), "cluster").select(  # one row per cluster
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
