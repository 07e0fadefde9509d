"""Cluster vectors around centroids, looking at few full vectors.

A vector approximation table holds, for every vector, the cell of each component:
a few bits, at most eight, instead of a number. From the edges of the cells, lookup tables give the
least and the greatest distance that a vector can have from each centroid. Where one
centroid is surely the nearest, before and after a round, the vector changes
nothing and is not read. Only where intervals overlap, or the nearest centroid
changed, is the full vector fetched by its number. The sums of each cluster
are then corrected by the vectors that moved.

All arithmetic is in whole numbers, so results don't depend on partitions.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hromada.session import new_work_dir, stored

DIMENSIONS = 64
# Cells per component: eight bits, a quarter of the number itself.
CELLS = 256
# Components are multiplied by this and rounded down.
SCALE = 1024
# Larger components would give distances beyond 64 bits.
LARGEST = 1 << 27
# Vectors per file of the table they are fetched from.
BUCKET_ROWS = 1_000_000


def whole_vectors(embeddings: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id`` and ``vector``, its components as whole numbers.

    Vectors of another length, with a NULL, infinite or undefined component, or with one
    beyond ``LARGEST`` after scaling, are left out.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * SCALE)
    fits = F.size("embedding").eqNullSafe(dimensions) & F.forall(
        "scaled", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return embeddings.select("vec_id", "embedding", scaled.alias("scaled")).where(fits).select(
        "vec_id", F.transform("scaled", lambda x: F.floor(x).try_cast("int")).alias("vector"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the ``k`` smallest hashes, in that order."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.select(key.alias("key"), "vector").orderBy("key", "vector").limit(k).collect()
    return np.array([r.vector for r in rows], np.int64)


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The squared distance of every vector from every centroid."""
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


@dataclass(frozen=True)
class Cells:
    """The lower edge of each cell but the first, per component, and the range of all values."""

    edges: np.ndarray  # (components, cells - 1)
    lowest: np.ndarray
    highest: np.ndarray

    @classmethod
    def of(cls, vectors: DataFrame, dimensions: int, cells: int) -> Cells:
        """Cells with about equally many values each; their edges only affect speed."""
        shares = [i / cells for i in range(1, cells)]
        each = vectors.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(
            F.percentile_approx("x", shares, 1000).alias("edges"), F.min("x").alias("low"), F.max("x").alias("high"))
        rows = sorted(each.collect())  # one row per component
        return cls(np.array([r.edges for r in rows], np.int64), *[
            np.array([r[c] for r in rows], np.int64) for c in ("low", "high")])

    def approximate(self, vectors: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, v, "right") for e, v in zip(self.edges, vectors.T)], axis=1).astype(np.uint8)

    def tables(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest squared difference by component, cell and centroid.

        Distances are measured against that from the middle of all centroids. This takes
        the same off each of them, so their order stays, but what is left is a
        straight line in each component: its ends are at the edges of the cell, and
        they lie close together where the centroids do.
        """
        low = np.concatenate([self.lowest[:, None], self.edges], axis=1)[:, :, None]
        # An empty cell may end before it starts; no value is looked up there.
        high = np.concatenate([self.edges - 1, self.highest[:, None]], axis=1)[:, :, None]
        c = centroids.T[:, None, :]
        middle = c.mean(axis=2, keepdims=True).astype(np.int64)
        ends = [(x - c)**2 - (x - middle)**2 for x in (low, high)]
        return np.minimum(*ends), np.maximum(*ends)

    def surely_nearest(self, cells: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """The only centroid that can be the nearest of each vector, or -1."""
        least, greatest = (np.zeros((len(cells), len(centroids)), np.int64) for _ in range(2))
        for at, (near, far) in enumerate(zip(*self.tables(centroids))):
            least += near[cells[:, at]]
            greatest += far[cells[:, at]]
        possible = least <= greatest.min(axis=1, keepdims=True)
        return np.where(possible.sum(axis=1) == 1, possible.argmax(axis=1), -1)


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    """Lists or byte strings of equal length as the rows of a matrix."""
    if pa.types.is_binary(column.type):
        return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(kind)


def _moves(rows: DataFrame, old: np.ndarray | None, new: np.ndarray) -> dict[tuple[int, int], int]:
    """What ``rows`` (``vector``) change in each cluster: by cluster and component the
    change of the sum, and as component -1 that of the number of vectors."""
    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(new), new.shape[1] + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column(0), np.int64)
                padded = np.concatenate([vectors, np.ones((len(vectors), 1), np.int64)], axis=1)
                np.add.at(total, distances(vectors, new).argmin(axis=1), padded)
                if old is not None:
                    np.subtract.at(total, distances(vectors, old).argmin(axis=1), padded)
        cluster, at = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster), pa.array(np.where(at == new.shape[1], -1, at)), pa.array(total[cluster, at])],
            ["cluster", "at", "change"])

    changes = rows.select("vector").mapInArrow(move, "cluster long, at long, change long")
    summed = changes.groupBy("cluster", "at").agg(F.sum(F.col("change").cast("decimal(38,0)")).alias("change"))
    return {(r.cluster, r.at): int(r.change) for r in summed.collect()}  # clusters x components


def _uncertain(approximations: DataFrame, cells: Cells, old: np.ndarray, new: np.ndarray) -> DataFrame:
    """The numbers of vectors that may have another nearest centroid in ``new`` than in ``old``."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = _matrix(batch.column(1), np.uint8)
                before, after = cells.surely_nearest(found, old), cells.surely_nearest(found, new)
                yield batch.select([0]).filter(pa.array((before != after) | (after < 0)))

    return approximations.mapInArrow(choose, "row long")


def _moved(centroids: np.ndarray, totals: dict[tuple[int, int], int]) -> np.ndarray:
    """The mean of each cluster, rounded down; an empty cluster keeps its centroid."""
    moved = centroids.copy()
    for i in range(len(centroids)):
        if count := totals.get((i, -1), 0):
            moved[i] = [totals.get((i, at), 0) // count for at in range(centroids.shape[1])]
    return moved


def settle(vectors: DataFrame, centroids: np.ndarray, rounds: int, cells: int = CELLS) -> np.ndarray:
    """The centroids after ``rounds`` of assigning every vector and taking the means.

    ``vectors`` has a ``row`` number and a ``vector`` of whole numbers, and is stored.
    """
    spark = vectors.sparkSession
    grid = Cells.of(vectors, centroids.shape[1], cells)

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = grid.approximate(_matrix(batch.column(1), np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([r.tobytes() for r in found], pa.binary())], ["row", "cells"])

    approximations = stored(vectors.select("row", "vector").mapInArrow(shorten, "row long, cells binary"), "vector-cells")
    # Vectors lie in buckets by number, so fetching some of them shuffles only their numbers.
    buckets = max(1, -(-vectors.count() // BUCKET_ROWS))
    table = f"vectors_{uuid.uuid4().hex}"
    vectors.select("row", "vector").repartition(buckets, "row").write.option(
        "path", new_work_dir(spark, "vector-buckets")).bucketBy(buckets, "row").saveAsTable(table)
    try:
        old, totals = None, {}
        for _ in range(rounds):
            wanted = vectors if old is None else _uncertain(approximations, grid, old, centroids).join(
                spark.table(table), "row")
            for key, change in _moves(wanted, old, centroids).items():
                totals[key] = totals.get(key, 0) + change
            old, centroids = centroids, _moved(centroids, totals)
            if (old == centroids).all():
                break  # further rounds change nothing
        return centroids
    finally:
        spark.sql(f"DROP TABLE {table}")


def cluster(embeddings: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3,
            dimensions: int = DIMENSIONS) -> DataFrame:
    """Assign every vector to the nearest of ``k`` centroids.

    Reads ``vec_id`` and ``embedding``. The centroids start as the vectors whose ids have
    the smallest hashes and move ``rounds`` times to the mean of their vectors. Of equally
    near centroids the first wins. Returns ``vec_id``, ``cluster``, ``distance`` (squared)
    and ``centroid`` for every vector that ``whole_vectors`` keeps; repeated rows and rows
    without an id count like all others. With fewer vectors than ``k`` there are as many
    centroids; an empty table gives an empty result.
    """
    vectors = stored(whole_vectors(embeddings, dimensions).withColumn("row", F.monotonically_increasing_id()), "vectors")
    centroids = first_centroids(vectors, k, seed)
    if len(centroids):
        centroids = settle(vectors, centroids, rounds)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = distances(_matrix(batch.column(1), np.int64), centroids)
                nearest = found.argmin(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(nearest, pa.int32()), pa.array(found.min(axis=1)),
                     pa.array(list(centroids[nearest]), pa.list_(pa.int64()))], ["vec_id", "cluster", "distance", "centroid"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "vector").mapInArrow(
        assign, f"vec_id {id_type}, cluster int, distance long, centroid array<long>")


def clustered_embeddings(spark, folder: str) -> DataFrame:
    """All vectors of a table folder in eight clusters, with the sums of their distances.

    A sum that does not fit into 64 bits is NULL.
    """
    found = stored(cluster(spark.read.parquet(f"{folder}/embeddings.parquet")), "clustered")
    total = F.sum(F.col("distance").cast("decimal(38,0)"))

    def whole(column: str) -> Column:
        return F.col(column).try_cast("long").alias(column)

    each = found.groupBy("cluster").agg(total.alias("cluster_inertia"))  # one row per cluster
    return found.join(F.broadcast(each), "cluster").crossJoin(F.broadcast(found.agg(total.alias("inertia")))).select(
        "vec_id", "cluster", "distance", whole("cluster_inertia"), whole("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
