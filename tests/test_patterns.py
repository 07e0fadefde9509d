"""Lasting changes of spending, peer groups and the financing of deficits."""

import math
import random
from datetime import date
from itertools import combinations

import pytest

from hromada.operators.level_breaks import cut_series, level_breaks, monthly_amounts
from hromada.operators.peer_groups import peer_groups


def cheapest(amounts, shortest, penalty):
    """All divisions compared, fewest cuts and then earliest first."""
    n = len(amounts)
    noise = sum((b - a) ** 2 for a, b in zip(amounts, amounts[1:])) / (n - 1) / 2 if n > 1 else 0
    found = []
    for count in range(n // shortest):
        for cuts in combinations(range(shortest, n), count):
            edges = [0, *cuts, n]
            parts = [amounts[a:b] for a, b in zip(edges, edges[1:])]
            if min(map(len, parts)) >= shortest:
                spread = sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts)
                found.append((spread + count * penalty * math.log(n) * noise, count, list(cuts)))
    best = min(found, default=(0, 0, []))
    return min((f[1:] for f in found if math.isclose(f[0], best[0], rel_tol=1e-9, abs_tol=1e-9)), default=(0, []))[1]


def test_cuts_equal_a_search_over_all_divisions():
    rng = random.Random(2)
    for _ in range(150):
        n = rng.randint(0, 14)
        level = 0
        series = [(level := level + rng.choice([0, 0, 0, 40, -40])) + rng.randint(-3, 3) for _ in range(n)]
        assert cut_series(series, 2, 1.0) == cheapest(series, 2, 1.0), series
    assert cut_series([7] * 30) == [] and cut_series([1] * 6 + [100] * 6) == [6]


def test_planted_breaks_are_found(spark):
    """A made-up category doubles in September 2022; one month of 2023 was not reported."""
    rows, total = [], 0.0
    for i in range(36):
        year, month = 2021 + i // 12, i % 12 + 1
        total = (0.0 if month == 1 else total) + (10.0 if i < 20 else 20.0) + 0.1 * (i % 3)
        rows.append(("Town", "Capex", date(year, month, 1), total if i != 28 else None))
        rows.append(("Town", "Interest", date(year, month, 1), 5.0 * month))
    df = spark.createDataFrame(rows, "city string, label string, rep_period date, value double")
    got = level_breaks(monthly_amounts(df)).collect()
    assert [(r.label, r.rep_period) for r in got] == [("Capex", date(2022, 9, 1))]
    assert got[0].mean_before == pytest.approx(sum(10 + 0.1 * (i % 3) for i in range(20)) / 20)
    after = [20 + 0.1 * (i % 3) for i in range(20, 36) if i not in (28, 29)]
    assert got[0].mean_after == pytest.approx(sum(after) / len(after))


def test_planted_groups_are_found_in_any_order(spark):
    rng = random.Random(4)
    centres = [[0.7, 0.1, 0.2], [0.1, 0.8, 0.1], [0.2, 0.2, 0.6]]
    rows = [(f"c{i:03}", [x + rng.uniform(-0.02, 0.02) for x in centres[min(2, i % 6 // 2 if i % 5 else 0)]]) for i in range(150)]
    schema = "city string, shares array<double>"
    first = peer_groups(spark.createDataFrame(rows, schema), 3).collect()
    again = peer_groups(spark.createDataFrame(rows[::-1], schema).repartition(3), 3).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    near = {c: min(range(3), key=lambda g: math.dist(s, centres[g])) for c, s in rows}
    assert len({(near[r.city], r.group_id) for r in first}) == 3 and max(r.distance for r in first) < 0.06
    sizes = {r.group_id: r.n_cities for r in first}
    assert [sizes[g] for g in (1, 2, 3)] == sorted(sizes.values(), reverse=True) and sum(sizes.values()) == 150


def test_fewer_different_cities_than_groups(spark):
    df = spark.createDataFrame([("b", [1.0, 0.0]), ("a", [1.0, 0.0]), ("z", [0.0, 1.0])], "city string, shares array<double>")
    assert sorted(map(tuple, peer_groups(df, 5).collect())) == [("a", 1, 2, 0.0), ("b", 1, 2, 0.0), ("z", 2, 1, 0.0)]
    assert peer_groups(df.limit(0)).count() == 0
