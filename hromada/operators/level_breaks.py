"""Months in which a series of amounts moves to a lasting new level."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The smallest stretch of amounts that counts as a level, and the weight of a cut.
SHORTEST = 6
PENALTY = 3


def cut_series(amounts: list[int], shortest: int = SHORTEST, penalty: float = PENALTY) -> list[int]:
    """Where to cut a series of whole numbers into stretches, at the lowest cost.

    The cost is the sum of squared differences from the mean of each stretch, and per
    cut ``penalty * ln(n)`` times the noise, half the mean squared difference between
    neighbours. Of equal costs the fewest cuts win, then the earliest. Works from
    the start: the best division up to each place extends the best ones before it.
    """
    n = len(amounts)
    if n < 2 * shortest:
        return []
    total, squares = [0], [0]
    for x in amounts:
        total.append(total[-1] + x)
        squares.append(squares[-1] + x * x)
    noise = sum((b - a) ** 2 for a, b in zip(amounts, amounts[1:])) / (n - 1) / 2
    per_cut = penalty * math.log(n) * noise

    def spread(a: int, b: int) -> float:
        # Exact until the last step, so that equal amounts give exactly 0.
        return ((squares[b] - squares[a]) * (b - a) - (total[b] - total[a]) ** 2) / (b - a)

    best: list[tuple[float, list[int]] | None] = [None] * (n + 1)
    for end in range(shortest, n + 1):
        found = (spread(0, end), [])
        for start in range(shortest, end - shortest + 1):
            cost, cuts = best[start]
            new = (cost + per_cut + spread(start, end), [*cuts, start])
            close = math.isclose(new[0], found[0], rel_tol=1e-12)
            if (len(new[1]), new[1]) < (len(found[1]), found[1]) if close else new[0] < found[0]:
                found = new
        best[end] = found
    return best[n][1]


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _cuts(series: pd.Series) -> pd.Series:
    return series.map(lambda amounts: cut_series([int(x) for x in amounts]))


def monthly_amounts(values: DataFrame) -> DataFrame:
    """Each month's own amount from year-to-date ``value``s per city and label; NULL where the
    month before is missing. Rounded to 8 decimals, a hundredth of the currency unit."""
    before = Window.partitionBy("city", "label").orderBy("rep_period")
    follows = F.lag("rep_period").over(before) == F.add_months("rep_period", -1)
    amount = F.when(F.month("rep_period") == 1, F.col("value")).when(follows, F.col("value") - F.lag("value").over(before))
    return values.select("city", "label", "rep_period", F.round(amount, 8).alias("amount"))


def level_breaks(monthly: DataFrame) -> DataFrame:
    """One row per cut of each series: its first month, and the mean amount before and after.

    A series has one amount per month at most, so it is small, and series are spread
    over tasks by city and label.
    """
    series = monthly.where("amount is not null").groupBy("city", "label").agg(
        F.sort_array(F.collect_list(F.struct("rep_period", "amount"))).alias("points"))
    whole = F.transform("points", lambda p: F.round(p["amount"] * 100_000_000).cast("long"))
    cut = series.withColumn("whole", whole).withColumn("cuts", _cuts("whole"))
    edges = F.concat(F.array(F.lit(0)), F.col("cuts"), F.array(F.size("points")))

    def mean(start: Column, end: Column) -> Column:
        part = F.slice("whole", start + 1, end - start)
        return F.aggregate(part, F.lit(0).cast("long"), lambda s, x: s + x) / (end - start) / 100_000_000

    placed = cut.withColumn("edges", edges).select("*", F.posexplode("cuts").alias("i", "cut"))
    return placed.select(
        "city", "label", F.get("points", F.col("cut"))["rep_period"].alias("rep_period"),
        mean(F.get("edges", F.col("i")), F.col("cut")).alias("mean_before"),
        mean(F.col("cut"), F.get("edges", F.col("i") + 2)).alias("mean_after"))
