"""Clusters of embedding vectors around moving centroids, with distances kept up to date.

Each vector keeps its exact integer dot product with every centroid. When the centroids move, only
the components that changed are multiplied again and added to what is there; the nearest centroid
follows from the products and the centroids' lengths. Distances are squared and Euclidean, ties go
to the centroid with the smaller number.

Only sums per cluster leave the tasks, so a cluster may hold any share of all vectors. The products
are persisted on the executors' disks, the last two rounds of them at a time. Every round reads just the one
before it without a shuffle, so the partitions of a lost executor are computed again on their own.

Vectors of another length, and those with null or non-finite components, are left out. Fewer vectors
than centroids give fewer centroids, none give an empty result. Rows that repeat an id are separate
vectors; a null id can't start a centroid before any other. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulytics.llm.tables import read_table, saved, type_of
from ambulytics.llm.vectors import exact_product, fixed_point, from_binary, integer_matrix, is_finite, to_binary

CENTROIDS = 40
ROUNDS = 5
DIMENSIONS = 64


def _products(change: np.ndarray, parts: np.dtype, sums: np.dtype, first: bool):
    """Vectors with their products after the centroids changed; the first time, all products are still 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if first:
                vectors = integer_matrix(batch.column(1), change.shape[1]).astype(parts)
                products = np.zeros((len(vectors), len(change)), np.int64)
            else:
                vectors = from_binary(batch.column(1), parts, change.shape[1])
                products = from_binary(batch.column(2), sums, len(change)).astype(np.int64)
            for k, moved in enumerate(change):
                at = np.flatnonzero(moved)
                if len(at):
                    products[:, k] += exact_product(vectors[:, at], moved[at, None])[:, 0]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), to_binary(vectors), to_binary(products.astype(sums))], ["id", "vector", "products"]
            )

    return run


def _nearest(products: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid, and the squared distance to it less the vector's own square."""
    distance = (centroids * centroids).sum(1) - 2 * products.astype(np.int64)
    nearest = distance.argmin(1)
    return nearest, distance[np.arange(len(nearest)), nearest]


def _cluster_sums(centroids: np.ndarray, parts: np.dtype, sums: np.dtype):
    """Size and component sums of each cluster, over all vectors of a task."""
    count, width = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, totals = np.zeros(count, np.int64), np.zeros((count, width), np.int64)
        for batch in batches:
            nearest, _ = _nearest(from_binary(batch.column(2), sums, count), centroids)
            sizes += np.bincount(nearest, minlength=count)
            belongs = np.arange(count)[:, None] == nearest
            totals += exact_product(belongs, from_binary(batch.column(1), parts, width))
        used = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array(sizes[used]), pa.array(list(totals[used]), pa.list_(pa.int64()))], ["cluster", "size", "totals"]
        )

    return run


def _assigned(centroids: np.ndarray, parts: np.dtype, sums: np.dtype):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = from_binary(batch.column(1), parts, centroids.shape[1]).astype(np.int64)
            nearest, rest = _nearest(from_binary(batch.column(2), sums, len(centroids)), centroids)
            distance = (vectors * vectors).sum(1) + rest
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(nearest, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    return run


def cluster_vectors(
    vectors: DataFrame, start_order: Column, centroids: int = CENTROIDS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS,
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """One row per vector: id, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    The first vectors in start_order become the first centroids. Each round then moves every centroid
    that has vectors to their mean, rounded down.
    """
    spark = vectors.sparkSession
    kept = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"), start_order.alias("place")).where(
        (F.size("vector") == dimensions) & is_finite(F.col("vector"))
    )
    schema = f"id {type_of(vectors, id_column)}, cluster int, distance bigint"
    first = [r["vector"] for r in kept.orderBy(F.col("place").asc_nulls_last(), "vector").limit(centroids).collect()]
    if not first:
        empty = f"{schema}, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
        return spark.createDataFrame([], empty)
    current = fixed_point(np.array(first))
    # The smallest integers that hold all components, and all products of two vectors.
    widest = kept.agg(F.max(F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector"))))).first()[0]
    bound = abs(int(fixed_point(np.array([-widest]))[0])) + 1
    parts, sums = np.min_scalar_type(-bound), np.min_scalar_type(-dimensions * bound * bound)

    table, change = kept.select("id", "vector"), current
    held: DataFrame | None = None
    for step in range(rounds + 1):
        products = table.mapInArrow(_products(change, parts, sums, held is None), f"id {type_of(vectors, id_column)}, vector binary, products binary")
        table = products.persist(StorageLevel.DISK_ONLY)
        if step == rounds:
            result = saved(table.mapInArrow(_assigned(current, parts, sums), schema), "clusters")
        else:
            totals = [F.sum(F.col("totals")[k]) for k in range(dimensions)]
            moved = current.copy()
            found = table.mapInArrow(_cluster_sums(current, parts, sums), "cluster int, size bigint, totals array<bigint>")
            for row in found.groupBy("cluster").agg(F.sum("size"), *totals).collect():
                moved[row[0]] = [total // row[1] for total in row[2:]]
            current, change = moved, moved - current
        if held is not None:
            held.unpersist()
        held = table
    held.unpersist()

    inertia = dict(result.groupBy("cluster").agg(F.sum("distance")).collect())
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in current.tolist()]
    facts = [(k, inertia[k], sum(inertia.values()), names[k]) for k in sorted(inertia)]
    clusters = spark.createDataFrame(facts, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return result.join(F.broadcast(clusters), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings in 40 clusters; the first centroids are chosen by a hash of the id."""
    by_hash = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    return cluster_vectors(read_table(spark, folder, "embeddings"), by_hash).withColumnRenamed("id", "vec_id")
