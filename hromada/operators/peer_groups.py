"""Groups of communities that divide their spending alike."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hromada.operators.partitions import partition_count

# Shares are kept as whole numbers of this size, so sums don't depend on the order of rows.
UNIT = 10**9
# Divisions that are started apart from each other; the tightest one wins.
STARTS = 40
MAX_ROUNDS = 100
POINTS_PER_TASK = 20_000


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The squared distance of every point from every centre: (points, starts, groups)."""
    far = np.zeros((len(points), *centres.shape[:2]))
    for dim in range(points.shape[1]):
        far += (points[:, dim, None, None] - centres[None, :, :, dim]) ** 2
    return far


def _first_centres(points: DataFrame, groups: int, starts: int) -> np.ndarray:
    """Per start, ``groups`` different points far apart: each is the point farthest from those
    chosen before, counting distances by a random weight of the point and start."""
    chosen = points.select(F.explode(F.sequence(F.lit(0), F.lit(starts - 1))).alias("start"), "shares").groupBy("start").agg(
        F.min_by("shares", F.xxhash64("start", "shares")).alias("shares"))
    centres = np.array([r.shares for r in chosen.orderBy("start").collect()], float)[:, None, :]
    dims = centres.shape[2]

    while centres.shape[1] < groups:
        held = centres

        def farthest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                x = np.array(frame["shares"].tolist(), float).reshape(-1, dims)
                # An exponential variate over the squared distance picks points in proportion to it.
                mixed = frame["draw"].to_numpy(np.uint64)[:, None] * (2 * np.arange(starts, dtype=np.uint64) + 1)
                mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
                draw = -np.log((mixed >> np.uint64(11)).astype(float) / 2**53 + 1e-18)
                far = _distances(x, held).min(axis=2)
                key = np.where(far > 0, draw / np.maximum(far, 1e-300), np.inf)
                at = key.argmin(axis=0)
                yield pd.DataFrame({"start": np.arange(starts), "key": key[at, np.arange(starts)],
                                    "shares": [x[i].astype(np.int64) for i in at]})

        drawn = points.select("shares", F.xxhash64("shares", F.lit(held.shape[1])).alias("draw"))
        best = drawn.mapInPandas(farthest, "start int, key double, shares array<long>").groupBy("start").agg(
            F.min_by("shares", F.struct("key", "shares")).alias("shares"))
        more = np.array([r.shares for r in best.orderBy("start").collect()], float)
        centres = np.concatenate([centres, more[:, None, :]], axis=1)
    return centres


def _means(points: DataFrame, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The mean of the points nearest to each centre, and the spread of each start, infinite
    if a centre has no points."""
    starts, groups, dims = centres.shape

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((starts, groups, dims + 1), np.int64)
        spread = np.zeros(starts)
        for frame in frames:
            x = np.array(frame["shares"].tolist(), np.int64).reshape(-1, dims)
            count = frame["copies"].to_numpy()
            far = _distances(x.astype(float), centres)
            near = far.argmin(axis=2)
            weighted = np.concatenate([x, np.ones((len(x), 1), np.int64)], axis=1) * count[:, None]
            for g in range(groups):
                total[:, g] += (near == g).T.astype(np.int64) @ weighted
            spread += (far.min(axis=2) * count[:, None]).sum(axis=0)
        at = np.indices(total.shape).reshape(3, -1)
        yield pd.DataFrame({"start": at[0], "grp": at[1], "dim": at[2], "total": total.ravel(), "spread": spread[at[0]]})

    sums = points.mapInPandas(add, "start int, grp int, dim int, total long, spread double").groupBy(
        "start", "grp", "dim").agg(F.sum("total").alias("total"), F.sum("spread").alias("spread"))
    total, spread = np.zeros((starts, groups, dims + 1)), np.zeros(starts)
    for r in sums.collect():  # starts x groups x dimensions, however many points
        total[r.start, r.grp, r.dim], spread[r.start] = r.total, r.spread
    count = total[:, :, -1:]
    means = np.where(count > 0, total[:, :, :-1] / np.maximum(count, 1), centres)
    return means, np.where((count > 0).all(axis=(1, 2)), spread, np.inf)


def peer_groups(described: DataFrame, k: int = 5) -> DataFrame:
    """Divide cities into ``k`` groups with little spread around their means.

    ``described`` has ``city`` and ``shares``, an array of equal length. With fewer different
    share sets than ``k`` there are as many groups. Groups are numbered by falling size, ties
    by the first city name. Many starts are improved at the same time, one pass over
    the different share sets per round; the tightest division wins. Returns ``city``,
    ``group_id``, ``n_cities`` and ``distance`` from the group's mean.
    """
    whole = described.select("city", F.transform("shares", lambda s: F.round(s * UNIT).cast("long")).alias("shares"))
    # Every round reads all points, so they lie in no more partitions than pay off.
    parts = partition_count(described.sparkSession, described.count(), POINTS_PER_TASK)
    points = whole.groupBy("shares").agg(F.count(F.lit(1)).alias("copies")).repartition(parts).persist()
    try:
        groups = min(k, points.count())
        if not groups:
            return described.sparkSession.createDataFrame([], "city string, group_id int, n_cities long, distance double")
        centres = _first_centres(points, groups, STARTS)
        spread, moving = np.full(len(centres), np.inf), np.arange(len(centres))
        for _ in range(MAX_ROUNDS):
            moved, spread[moving] = _means(points, centres[moving])
            steps = np.abs(moved - centres[moving]).max(axis=(1, 2))
            if steps.max() < 1:
                break
            centres[moving] = moved
            moving = moving[steps > 0]  # a start that stands still stays as it is
        best = centres[spread.argmin()]
    finally:
        points.unpersist()
    listed = F.array(*[F.struct(
        F.sqrt(sum((F.col("shares")[d] - float(c)) ** 2 for d, c in enumerate(centre))).alias("far"), F.lit(i).alias("grp"))
        for i, centre in enumerate(best)])
    placed = whole.select("city", F.array_min(listed).alias("near")).select("city", "near.grp", (F.col("near.far") / UNIT).alias("distance"))
    sizes = placed.groupBy("grp").agg(F.count(F.lit(1)).alias("n_cities"), F.min("city").alias("first"))
    numbered = sizes.select("grp", "n_cities", F.row_number().over(  # one row per group
        Window.orderBy(F.desc("n_cities"), "first")).alias("group_id"))
    return placed.join(F.broadcast(numbered), "grp").select("city", "group_id", "n_cities", "distance")
