"""Connected components against a plain union-find."""

import random

from hromada.operators.components import connected_components


def _union_find(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def _components(spark, links):
    df = spark.createDataFrame(links, "src long, dst long")
    return {r.node: r.component for r in connected_components(df).collect()}


def test_long_chain_star_and_odd_links(spark):
    order = list(range(400))
    random.Random(1).shuffle(order)
    chain = list(zip(order, order[1:]))
    star = [(1000, 1000 + i) for i in range(1, 50)]
    odd = [(2000, 2000), (2001, None), (2002, 2003), (2003, 2002), (2002, 2003)]
    links = chain + star + odd
    assert _components(spark, links) == _union_find(links)


def test_random_graph_and_no_links(spark):
    rng = random.Random(7)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    assert _components(spark, links) == _union_find(links)
    assert _components(spark, []) == {}
