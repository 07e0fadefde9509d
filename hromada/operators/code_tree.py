"""Sums along the tree of budget classification codes.

A code lies under the codes formed by its leading digits, filled up with zeros. Ledgers
may hold a subtotal row beside its parts; here only the parts are added up, and the
subtotals are compared with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Per side: the codes that are part of a tree, and what one step of each level spans.
LEVELS = {
    "INC": (10_000_000, 99_999_999, (10_000_000, 1_000_000, 10_000, 100)),
    "EXP": (1000, 9999, (1000, 100, 10)),
}


def codes_above(side: Column, code: Column) -> Column:
    """The codes that ``code`` lies under, an empty array for codes outside the tree."""
    above = F.array().cast("array<int>")
    for name, (low, high, spans) in LEVELS.items():
        parents = F.array(*[(code - code % span).cast("int") for span in spans])
        above = F.when((side == name) & code.between(low, high),
                       F.array_distinct(F.filter(parents, lambda p: p != code))).otherwise(above)
    return above


def tree_sums(lines: DataFrame) -> DataFrame:
    """Per budget, month, side and code of the tree: ``amount`` without subtotals,
    ``n_subtotals`` and ``subtotal_amount``.

    ``lines`` has one row per budget, period, side and code. In the order of codes
    everything under a code follows it directly, so the next code tells whether a
    row is a subtotal. No group is larger than the codes of one budget-month.
    """
    place = Window.partitionBy("cod_budget", "rep_period", "side").orderBy("code")
    above = codes_above(F.col("side"), F.col("code"))
    rows = lines.withColumn("above", above).withColumn(
        "is_subtotal", F.coalesce(F.array_contains(F.lead("above").over(place), F.col("code")), F.lit(False)))
    own = F.array(F.col("code"))
    nodes = rows.select(
        "cod_budget", "rep_period", "side", "fakt_amt", "is_subtotal",
        F.explode(F.when(F.col("is_subtotal"), own).otherwise(F.concat(own, "above"))).alias("code"))
    return nodes.groupBy("cod_budget", "rep_period", "side", "code").agg(
        F.sum(F.when(~F.col("is_subtotal"), F.col("fakt_amt"))).alias("amount"),
        F.count_if("is_subtotal").alias("n_subtotals"),
        F.sum(F.when(F.col("is_subtotal"), F.col("fakt_amt"))).alias("subtotal_amount"))


def code_tree_statement(sums_with_city: DataFrame) -> DataFrame:
    """Sums of the tree per community, and by how much published subtotals miss them."""
    zero = F.lit(0).cast("decimal(38,2)")
    gap = F.when(F.col("n_subtotals") > 0, F.coalesce("subtotal_amount", zero) - F.coalesce("amount", zero))
    return sums_with_city.groupBy("city", "rep_period", "side", "code").agg(
        F.sum("amount").cast("decimal(38,2)").alias("amount"), F.sum("n_subtotals").alias("n_subtotals"),
        F.sum(gap).cast("decimal(38,2)").alias("subtotal_gap"))
