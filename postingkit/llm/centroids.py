"""Centroid clustering of vectors in exact integer arithmetic.

The plane halfway between two centroids tells which of them is nearer: one dot
product with its normal, compared with its threshold, gives the answer as a sign.
Each vector passes through such tests as through a tournament, in which every test
eliminates one centroid, and only the distance to the last one left is computed.
All numbers are integers, so neither the order of the rows nor their partitions
change a result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postingkit.llm.rows import kept_columns, quoted
from postingkit.sinks.tables import run_folder, write_table
from postingkit.sources.tables import read_table

#: Column that holds a vector's integers.
WHOLE = "whole_vector"


def largest_component(dimensions: int) -> int:
    """Integers below this size keep every dot product and squared distance within 64 bits."""
    return math.isqrt(2**60 // max(1, dimensions))


def whole_vectors(table: DataFrame, vector: str, dimensions: int, scale: int) -> DataFrame:
    """Rows with a usable vector, and its components as ``floor(scale * x)`` in ``whole_vector``.

    Not usable are NULL vectors, those of another length and those with a component
    that is NULL, not finite or as large as :func:`largest_component` after scaling.
    """
    whole = F.transform(F.col(quoted(vector)), lambda x: x.cast("double") * scale)
    limit = largest_component(dimensions)
    usable = F.forall(whole, lambda x: F.coalesce(F.abs(x) < limit, F.lit(False)))
    rows = table.where((F.size(F.col(quoted(vector))) == dimensions) & usable)
    ints = F.transform(whole, lambda x: F.floor(x).cast("int")).alias(WHOLE)
    return rows.select(*map(quoted, kept_columns(table, [WHOLE])), ints)


def nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Number of each point's nearest centroid, the smaller one if two are equally near."""
    normals = 2 * (centroids[None] - centroids[:, None])
    squares = (centroids**2).sum(axis=1)
    thresholds = squares[None] - squares[:, None]
    best = np.zeros(len(points), np.int64)
    for rival in range(1, len(centroids)):
        side = np.einsum("ij,ij->i", points, normals[best, rival]) - thresholds[best, rival]
        best[side > 0] = rival
    return best


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions).astype(np.int64)


def assign(vectors: DataFrame, centroids: np.ndarray, keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``cluster``, the nearest of ``centroids``, and ``distance``, its squared distance."""
    kept = kept_columns(vectors, ["cluster", "distance", WHOLE], keep)
    source = vectors.select(*map(quoted, kept), WHOLE)
    schema = source.drop(WHOLE).withColumns({"cluster": F.lit(0), "distance": F.lit(0).cast("long")}).schema
    names = [f.name for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = _matrix(batch.column(len(kept)), centroids.shape[1])
                best = nearest(points, centroids)
                distance = ((points - centroids[best]) ** 2).sum(axis=1)
                new = [pa.array(best.astype(np.int32)), pa.array(distance)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *new], names=names)

    return source.mapInArrow(run, schema)


def _means(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of the mean of each centroid's vectors; a centroid without any stays.

    Tasks send one sum for each centroid and component, whatever the number of vectors.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                points = _matrix(batch.column(0), centroids.shape[1])
                best = nearest(points, centroids)
                for c in np.unique(best):
                    members = points[best == c]
                    sums[c] += [*members.sum(axis=0), len(members)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()), pa.array([*sums])], names=["cluster", "sums"])

    parts = vectors.select(WHOLE).mapInArrow(run, "cluster int, sums array<long>").select("cluster", F.posexplode("sums"))
    total = parts.groupBy("cluster", "pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("total"))
    sums = {(r["cluster"], r["pos"]): int(r["total"]) for r in total.collect()}
    return np.array(
        [[sums[c, i] // n for i in range(len(old))] if (n := sums.get((c, len(old)), 0)) else old for c, old in enumerate(centroids)],
        np.int64,
    ).reshape(centroids.shape)


def fit(vectors: DataFrame, order: Column, clusters: int, rounds: int, dimensions: int) -> np.ndarray:
    """Centroids after ``rounds`` of assigning vectors and moving each centroid to its vectors' mean.

    They start as the first vectors by ``order``, ties by the vectors themselves; a
    table of fewer vectors has fewer centroids.  ``vectors`` is read once a round,
    so it should be a stored table.
    """
    first = vectors.orderBy(order.asc_nulls_last(), WHOLE).select(WHOLE).limit(clusters).collect()
    centroids = np.array([r[0] for r in first], np.int64).reshape(-1, dimensions)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _means(vectors, centroids)
    return centroids


def cluster_vectors(
    table: DataFrame, vector: str, order: Column, *, clusters: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024
) -> DataFrame:
    """Cluster the usable vectors of ``table`` (see :func:`whole_vectors`); other rows are left out.

    Adds ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (the
    distances' sums over the cluster and over all) and ``centroid``, the final
    centroid's components.  Repeated rows each count and each get a row; a table
    without usable vectors gives none.  Columns with the name of a new one give way.
    """
    new = ["cluster", "distance", "cluster_inertia", "inertia", "centroid"]
    kept = kept_columns(table, [*new, WHOLE])
    whole = whole_vectors(table, vector, dimensions, scale).withColumn("order", order)
    rows = whole.select(F.struct(*map(quoted, kept)).alias("row"), "order", WHOLE)
    rows = write_table(rows, run_folder(table.sparkSession, "whole_vectors"))
    centroids = fit(rows, F.col("order"), clusters, rounds, dimensions)
    assigned = assign(rows, centroids, ["row"])
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()
    inertia = {r["cluster"]: int(r["total"]) for r in sums}
    final = [(c, total, sum(inertia.values()), centroids[c].tolist()) for c, total in inertia.items()]
    final = table.sparkSession.createDataFrame(final, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(final), "cluster").select("row.*", *new)  # a row for each centroid


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of the 64-part embeddings, started from vectors picked by a hash of their number."""
    table = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    order = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return cluster_vectors(table, "embedding", order).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256")
    )
