"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hromada.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node of its component.

    ``links`` has columns ``src`` and ``dst`` in any direction; repeated links,
    self links and links with a NULL end change nothing. The result has one row
    per node with a link to another node: ``node``, ``component``.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to the smallest node around it, then every node hands all its
    smaller neighbours to the smallest of them. Distances shrink geometrically,
    so a chain of several hundred nodes takes about ten rounds. Minima are
    combined before the shuffle, so a node with very many links is no
    bottleneck, and each round is stored on shared storage.
    """
    src, dst = F.col("src"), F.col("dst")
    stars = stored(
        links.where(src != dst).select(F.greatest(src, dst).alias("child"),
                                       F.least(src, dst).alias("parent")).distinct(),
        "components",
    )
    seen = _mark(stars)
    while True:
        stars = stored(_hand_down(_hand_up(stars)), "components")
        mark = _mark(stars)
        if mark == seen:
            break
        seen = mark
    child_rows = stars.select(F.col("child").alias("node"), F.col("parent").alias("component"))
    root_rows = stars.select(F.col("parent").alias("node"), F.col("parent").alias("component"))
    return child_rows.unionByName(root_rows.distinct())


def _mark(stars: DataFrame) -> tuple:
    """A fingerprint of the table: equal tables have equal marks."""
    h = F.xxhash64("child", "parent")
    return tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(h), F.sum(F.shiftright(h, 24))).first())


def _hand_up(stars: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the smallest node around it."""
    ends = stars.select(F.col("child").alias("node"), F.col("parent").alias("other")).unionByName(
        stars.select(F.col("parent").alias("node"), F.col("child").alias("other")))
    lowest = ends.groupBy("node").agg(F.min("other").alias("low"))
    return (
        ends.join(lowest, "node").where(F.col("other") > F.col("node"))
        .select(F.col("other").alias("child"), F.least("node", "low").alias("parent")).distinct()
    )


def _hand_down(stars: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    lowest = stars.groupBy("child").agg(F.min("parent").alias("low"))
    found = stars.join(lowest, "child")
    return (
        found.select("child", F.col("low").alias("parent"))
        .unionByName(found.select(F.col("parent").alias("child"), F.col("low").alias("parent")))
        .where(F.col("child") != F.col("parent")).distinct()
    )
