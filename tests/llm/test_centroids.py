"""Clusters against plain rounds over all full vectors."""

import hashlib
import math
import random

import numpy as np
import pytest

from hromada.llm import centroids
from hromada.llm.centroids import Cells, cluster, clustered_embeddings, distances, whole_vectors


def plain(rows, k, rounds, seed, dimensions):
    """Clusters by comparing every vector with every centroid in each round."""
    kept = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centres))

    for _ in range(rounds):
        members = [[] for _ in centres]
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centres = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centres)]
    return [(i, nearest(v)[1], nearest(v)[0], centres[nearest(v)[1]]) for i, v in kept]


def made_up(n, dimensions, groups, seed=1):
    """Vectors around a few points, with repeated and unusable rows among them."""
    rng = random.Random(seed)
    points = [[rng.gauss(0, 0.2) for _ in range(dimensions)] for _ in range(groups)]
    rows = [(2**60 + i, [x + rng.gauss(0, 0.05) for x in rng.choice(points)]) for i in range(n)]
    odd = [[0.0] * dimensions, [0.0] * (dimensions - 1), None, [], [None] * dimensions, [float("nan")] * dimensions,
           [float("inf")] + [0.0] * (dimensions - 1)]
    return rows + rows[:5] + [(None, rows[0][1]), (None, rows[1][1])] + list(enumerate(odd))


@pytest.mark.parametrize("n,dimensions,k,rounds", [(300, 64, 8, 10), (200, 3, 5, 4), (2, 64, 8, 3), (50, 2, 3, 0)])
def test_same_clusters_as_plain_rounds(spark, n, dimensions, k, rounds):
    rows = made_up(n, dimensions, 6)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    got = [(r.vec_id, r.cluster, r.distance, r.centroid) for r in cluster(df, k, rounds, dimensions=dimensions).collect()]
    assert sorted(map(str, got)) == sorted(map(str, plain(rows, k, rounds, 3, dimensions)))


def test_ties_and_equal_vectors(spark):
    rows = [(i, [float(i % 2), 0.0]) for i in range(20)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = [(r.vec_id, r.cluster, r.distance, r.centroid) for r in cluster(df, 6, 3, dimensions=2).collect()]
    assert sorted(got) == sorted(plain(rows, 6, 3, 3, 2))


def test_intervals_hold_the_distance_and_settle_most_vectors(spark):
    df = spark.createDataFrame(made_up(2000, 64, 8), "vec_id long, embedding array<float>")
    vectors = whole_vectors(df)
    full = np.array([r.vector for r in vectors.collect()], np.int64)
    cells = Cells.of(vectors, 64, centroids.CELLS)
    centres = full[:160:20]
    short = cells.approximate(full)
    near, far = cells.tables(centres)
    at = np.arange(64)
    exact = distances(full, centres) - ((full - centres.mean(axis=0).astype(int)) ** 2).sum(axis=1)[:, None]
    assert (near[at, short].sum(axis=1) <= exact).all() and (far[at, short].sum(axis=1) >= exact).all()
    sure = cells.surely_nearest(short, centres)
    assert (sure[sure >= 0] == exact.argmin(axis=1)[sure >= 0]).all() and (sure >= 0).mean() > 0.5


def test_sums_and_digests(spark, tmp_path):
    rows = made_up(80, 64, 4)
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    want = plain(rows, 8, 10, 3, 64)
    by_cluster = {c: sum(w[2] for w in want if w[1] == c) for _, c, _, _ in want}
    digests = {c: hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest() for _, c, _, centre in want}
    got = [tuple(r) for r in clustered_embeddings(spark, str(tmp_path)).collect()]
    assert sorted(map(str, got)) == sorted(
        str((i, c, d, by_cluster[c], sum(by_cluster.values()), digests[c])) for i, c, d, _ in want)


def test_an_empty_table_has_no_clusters(spark):
    assert cluster(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
